import os
import re
from collections import Counter

from tokenlake.llm.quality_rules import judge_documents, judge_texts, learn_limits, measure_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_counts_match_a_plain_loop(documents):
    texts = [
        None, "", " \n\t ", "one", "a b c d e f g h", " ".join("abcdefgh" * 3), "x " * 40, "é ü#*$ \x0b tab\tend\r\n" * 3,
        "same line here\nother\nsame line here\n\n\nsame line here", "  not a break  here",
        " ".join(f"w{i % 37}" for i in range(400)), "q r s t u v w x y " * 2 + " ".join(map(str, range(5000))),
    ]
    got = {r.doc_id: tuple(r)[3:8] for r in measure_texts(documents(texts)).collect()}
    assert got == {i: brute_force(t) for i, t in enumerate(texts)}


def test_each_group_gets_its_own_limits(documents):
    prose = lambda i, mark: " ".join(f"word{(i * 7 + k * k) % 911}{mark}" for k in range(60))
    plain = documents([(i, prose(i, "")) for i in range(250)], source="plain")
    marked = documents([(1000 + i, prose(i, "#" if i % 2 else "##")) for i in range(250)], source="marked")
    odd_one = documents([(5000, prose(1, "##"))], source="plain")
    got = {r.doc_id: r for r in judge_texts(plain.unionByName(marked).unionByName(odd_one)).collect()}
    assert [r.doc_id for r in got.values() if not r.kept] == [5000]
    assert got[5000].failed == ["symbol_rate"] and not got[5000].base_failed


def test_odd_rows(spark, documents):
    docs = documents([None, "", "three short words", "three short words"], lang=None, source=None)
    got = judge_texts(docs.withColumn("n_words", docs.n_chars)).collect()
    assert len(got) == 4 and not any(r.kept for r in got) and all(r.base_failed for r in got)
    assert judge_texts(documents([])).count() == 0


def test_good_documents_stay(spark, data_dir):
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    got = judge_documents(spark, data_dir).join(labels, "doc_id").where("n_words >= 20").collect()
    good = [r.kept for r in got if r.quality == 1]
    poor = [r.kept for r in got if r.quality == 0]
    assert sum(good) >= 0.99 * len(good)
    assert sum(poor) <= 0.1 * len(poor)


def test_limits_follow_the_groups(spark, data_dir):
    limits = learn_limits(measure_texts(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))).collect()
    for name in ("symbol_rate", "repeat_rate", "word_length", "capital_rate"):
        assert len({r[f"{name}_high"] for r in limits}) == len(limits)


def test_equal_texts_are_no_outliers(documents):
    text = " ".join(f"word{i}" for i in range(30))
    assert all(r.kept for r in judge_texts(documents([text] * 3)).collect())
    assert all(r.kept for r in judge_texts(documents([text, text + " 5 %"])).collect())
