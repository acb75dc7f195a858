import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tokenlake.llm import repeated_text
from tokenlake.llm.repeated_text import remove_repeats, suffix_ranks


def brute_force(texts, n=200):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d in data:
        for i in range(len(d) - n + 1):
            seen[d[i : i + n]] = seen.get(d[i : i + n], 0) + 1
    out = {}
    for k, d in enumerate(data):
        gone = [False] * len(d)
        for i in range(len(d) - n + 1):
            if seen[d[i : i + n]] > 1:
                gone[i : i + n] = [True] * n
        out[k] = (bytes(b for b, g in zip(d, gone) if not g), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)))
    return out


@pytest.mark.parametrize("crowd, frequent", [(2_000, 1_000), (3, 10)])
def test_matches_a_table_of_all_passages(documents, monkeypatch, crowd, frequent):
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    monkeypatch.setattr(repeated_text, "FREQUENT", frequent)
    draw = random.Random(9)
    word = lambda n: "".join(draw.choices("abcdé ", k=n))
    passage, other = word(420), word(205)
    texts = [None, "", "short", "x" * 199, "y" * 200, "z" * 201, "ab" * 300, word(500), passage, passage + word(90), word(33) + passage[:230] + word(50)]
    texts += [word(draw.randrange(80)) + passage[k * 9 : 300 + k * 11] + word(40) for k in range(12)]
    texts += [word(60) + other + word(60) + other[:199] + "!" for _ in range(5)] + [word(50) + other[:199] + word(9), texts[7], texts[7] + "tail"]
    rows = remove_repeats(documents(texts).withColumn("kept", F.lit(0))).select("row.doc_id", "kept", "n_removed", "n_spans").collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in rows} == brute_force(texts)


def test_repeated_rows_and_no_rows(documents):
    same = [(1, "long enough " * 20), (1, "long enough " * 20), (1, "q" * 150)]
    assert sorted(r.n_removed for r in remove_repeats(documents(same)).collect()) == [0, 240, 240]
    assert remove_repeats(documents([])).count() == 0


@pytest.mark.parametrize("depth", [8, 13, 16, 200])
def test_suffix_ranks_are_those_of_sorted_suffixes(depth):
    draw = random.Random(depth)
    part = bytes(draw.choices(b"ab", k=230))
    for data in (b"", b"a", b"a" * 300, part, part + b"c" + part[:215] + b"\x00\x01" + part + b"d"):
        # Ends compare like zero bytes within the first eight, which no passage of full length notices.
        whole = range(max(0, len(data) - depth + 1))
        rank = suffix_ranks(np.frombuffer(data, np.uint8), depth)[: len(whole)]
        pieces = [data[i : i + depth] for i in whole]
        assert [sorted(pieces).index(p) for p in pieces] == [sorted(rank.tolist()).index(r) for r in rank.tolist()]


def test_comparing_passages_takes_memory_for_a_portion_only():
    """Three texts use each phrase, two of them in the same surroundings."""
    n = 9_999
    draw = random.Random(3)
    same = [draw.randbytes(300) for _ in range(n // 3)]
    columns = {
        "phrase": np.repeat(np.arange(n // 3), 3),
        "uid": np.arange(n),
        "first": np.zeros(n, np.int32),
        "unsettled": np.ones(n, bool),
        "bytes": pa.array([x for s in same for x in (s, s, draw.randbytes(300))], pa.binary()),
    }
    batches = pa.table(columns).to_batches()
    for compare, found, limit in ((repeated_text._settle, n // 3 * 2, 100), (repeated_text._suffixes, n * 101, 80)):
        tracemalloc.start()
        rows = sum(out.num_rows for out in compare(iter(batches)))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert rows == found
        assert peak < limit * 2**20
