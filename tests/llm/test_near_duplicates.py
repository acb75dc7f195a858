import random
import re

import pytest
from pyspark.sql.functions import lit

from tokenlake.llm import near_duplicates
from tokenlake.llm.near_duplicates import group_near_duplicates


def brute_force(texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 85 * len(a | b) and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


def edited(words, n, draw):
    out = list(words)
    for _ in range(n):
        out[draw.randrange(len(out))] = f"edit{draw.randrange(10**6)}"
    return " ".join(out)


@pytest.mark.parametrize("block", [1_000, 7])
def test_groups_match_all_pairs(documents, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    draw = random.Random(4)
    texts = [None, "", " \n", "one", "ONE", "two words", "É one", "é one", "a b c d e", "A B C D E f"]
    for size in (40, 120, 900):
        words = [f"w{draw.randrange(5000)}" for _ in range(size)]
        texts += [edited(words, k % 7, draw) for k in range(24)] + [" ".join(words).upper()] * 3
    rows = group_near_duplicates(documents(texts).withColumn("node", lit(1))).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(texts)


def test_no_rows(documents):
    assert group_near_duplicates(documents([])).count() == 0


def test_repeated_rows_are_grouped_like_single_ones(spark, documents):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words), " ".join([*words[:-1], "end"]), "something else entirely"]
    rows = [(i, t) for i, t in enumerate(texts) for _ in range(5)]
    got = group_near_duplicates(documents(rows)).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, got)) == [(0, 0)] * 5 + [(1, 0)] * 5 + [(2, 2)] * 5
