import hashlib
from collections import defaultdict

from table_compare import assert_same

from tokenlake.llm import exact_duplicates as E


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def by_hand(pairs):
    groups = defaultdict(list)
    for doc_id, text in pairs:
        groups[lowered(text)].append(doc_id)
    return sorted(
        (i, max(groups[lowered(t)]), len(groups[lowered(t)]), hashlib.sha256(lowered(t).encode()).hexdigest()) for i, t in pairs
    )


def test_equals_grouping_by_hand(spark, documents):
    texts = [None, "", " ", "Same", "sAME", "same ", "É", "é", "İ", "i", "K", "k", "x" * 300_000, "X" * 300_000] + ["common"] * 50
    pairs = list(enumerate(texts + [f"single {i}" for i in range(200)]))
    rows = E.mark_duplicates(documents(pairs)).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == by_hand(pairs)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in rows)


def test_repeated_rows_keep_one(spark, documents):
    rows = E.mark_duplicates(documents([(7, "twice"), (7, "twice"), (3, "Twice"), (9, "once")])).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in rows) == [(3, 7, 3), (7, 7, 3), (7, 7, 3), (9, 9, 1)]
    assert sorted(r.doc_id for r in rows if r.kept) == [7, 9]


def test_frequent_and_rare_texts_give_the_same_result(spark, documents, monkeypatch):
    pairs = [(i, f"text {i % 7 if i % 3 else i}") for i in range(300)]
    results = []
    for support in (0.5, 0.0001):
        monkeypatch.setattr(E, "SUPPORT", support)
        results.append(sorted(map(tuple, E.mark_duplicates(documents(pairs)).collect())))
    assert results[0] == results[1]


def test_empty_table_and_clashing_columns(spark, documents):
    assert E.mark_duplicates(documents([])).collect() == []
    clashing = documents([(1, "a"), (2, "A")]).selectExpr("*", "1 row", "2 digest", "3 short", "4 last", "5 group_size")
    assert [r.doc_id for r in E.drop_duplicates(clashing).collect()] == [2]
    assert E.drop_duplicates(clashing).columns == clashing.columns


def test_documents_equal_sql(spark, corpus_duck, data_dir):
    assert_same(E.mark_documents(spark, data_dir), corpus_duck, E.MARK_DOCUMENTS_SQL)
