import os

import numpy as np

from tokenlake.llm.nearest_vectors import nearest, search_embeddings


def exact(rows, query, k=10):
    own, q = query
    far = sorted((float(np.sqrt(((np.array(v, float) - np.array(q, float)) ** 2).sum())), i) for i, v in rows if i != own)
    return [i for _, i in far[:k]]


def test_small_tables_are_exact_and_odd_vectors_take_no_part(spark):
    good = [(i, [float(i // 2), 1.0]) for i in range(30)]
    odd = [(100, None), (101, [0.0, 0.0]), (102, [None, 1.0]), (103, [float("nan"), 1.0]), (104, [float("inf"), 1.0]), (105, [])]
    table = spark.createDataFrame(good + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest(table, table).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {i: exact(good, (i, v)) for i, v in good}
    assert nearest(table.where("vec_id in (3, 4, 100)"), table.where("vec_id = 3")).count() == 1
    assert nearest(table.where("vec_id >= 100"), table).count() == 0


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(40, 24))[rng.integers(0, 40, 5000)] * 1.5 + rng.normal(size=(5000, 24))).astype("f4")
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest(table, table.where("vec_id % 100 = 0")).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    hits = [len(got[i] & set(exact(rows, rows[i]))) for i in range(0, 5000, 100)]
    assert sum(hits) / len(hits) / 10 >= 0.9


def recall(found, ids, x):
    """Share of the ten nearest rows of ``x`` by brute force that ``found`` has, over its queries."""
    got = {}
    for r in found.collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for query, near in got.items():
        far = ((x - x[ids == query]) ** 2).sum(1)
        far[ids == query] = np.inf
        hits += len(near & set(ids[np.argsort(far, kind="stable")[:10]].tolist()))
    return hits / len(got) / 10


def test_recall_without_clusters(spark):
    x = np.random.default_rng(3).normal(size=(8000, 64))
    x /= np.sqrt((x**2).sum(1, keepdims=True))
    table = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    assert recall(nearest(table, table.where("vec_id % 20 = 0")), np.arange(8000), x) >= 0.9


def test_recall_on_landed_embeddings(spark, data_dir):
    root = os.path.join(os.path.dirname(data_dir), "sf0.1")
    rows = spark.read.parquet(f"{root}/embeddings.parquet").collect()
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    assert recall(search_embeddings(spark, root), ids, x) >= 0.9


def test_every_query_gets_ten(spark, small_dir):
    got = search_embeddings(spark, small_dir).groupBy("query_id").count().collect()
    assert got and all(r["count"] == 10 for r in got)
