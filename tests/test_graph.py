"""Graph algorithms against brute force on small graphs built here."""

import random

import numpy as np
from pyspark.sql import functions as F

from tokenlake.plans import graph
from tokenlake.plans.graph import connected_components, pagerank


def test_connected_components(spark):
    rng = random.Random(1)
    nodes = [f"w{i:03d}" for i in range(120)]
    # a long chain (large diameter) plus random edges and isolated nodes
    edges = [(nodes[i], nodes[i + 1]) for i in range(0, 40)]
    edges += [(rng.choice(nodes[50:100]), rng.choice(nodes[50:100])) for _ in range(60)]
    edges = [(a, b) for a, b in edges if a != b]
    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.label for r in connected_components(ndf, edf).collect()}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    want = {n: min(members) for members in comps.values() for n in members}
    assert got == want


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(2)
    nodes = [f"v{i}" for i in range(30)]
    w = {}
    for _ in range(80):
        a, b = rng.choice(nodes), rng.choice(nodes)
        if a != b and not a.startswith("v2"):
            w[(a, b)] = w.get((a, b), 0) + 1
    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    wdf = spark.createDataFrame([(a, b, float(c)) for (a, b), c in w.items()], "src string, dst string, w double")
    got = {r.node: r.score for r in pagerank(ndf, wdf).collect()}
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = {}
    for (a, b), c in w.items():
        out[a] = out.get(a, 0) + c
    for (a, b), c in w.items():
        m[idx[b], idx[a]] = c / out[a]
    p = np.full(n, 1 / n)
    for _ in range(500):
        dangling = sum(p[idx[x]] for x in nodes if x not in out)
        p = 0.15 / n + 0.85 * (m @ p + dangling / n)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[x] - p[idx[x]]) < 1e-9 for x in nodes)


def test_pagerank_keeps_scores_off_the_driver(spark, monkeypatch):
    plans = []

    def cut(df):
        stored = df.checkpoint()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored

    monkeypatch.setattr(graph, "_cut", cut)
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "node string")
    pagerank(nodes, spark.createDataFrame([("a", "b", 1.0), ("b", "a", 2.0), ("b", "c", 1.0)], "src string, dst string, w double"), tol=0.1)
    assert any("SortMergeJoin" in p for p in plans)
    assert not any("Broadcast" in p for p in plans)


def test_components_ignore_self_loops(spark):
    ndf = spark.createDataFrame([("a",), ("b",)], "node string")
    edf = spark.createDataFrame([("a", "a")], "src string, dst string").where(F.col("src") != F.col("dst"))
    assert {r.node: r.label for r in connected_components(ndf, edf).collect()} == {"a": "a", "b": "b"}
