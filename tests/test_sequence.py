"""Two-level ordered helpers against brute force, on data where one key holds most rows."""

import random

from pyspark.sql import functions as F

from tokenlake.operators.sequence import BLOCK_BUCKET, asof_last, global_rank, global_running_sum, numbered, running_sums


def skewed_rows(n=600, seed=3):
    rng = random.Random(seed)
    rows, seen = [], set()
    while len(rows) < n:
        key = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", "c"])
        block = rng.randrange(0, 5 * BLOCK_BUCKET)
        idx = rng.randrange(0, 4)
        if (key, block, idx) in seen:
            continue
        seen.add((key, block, idx))
        rows.append((key, block, idx, rng.randrange(-50, 50)))
    return rows


def test_numbered_and_running_sums(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "k string, block long, idx int, v long")
    got = numbered(df, ["k"], "block", ["block", "idx"], "pos").collect()
    run = running_sums(df, ["k"], "block", [F.col("block"), F.col("idx")], ["v"]).collect()
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_key.setdefault(r[0], []).append(r)
    want_pos, want_sum = {}, {}
    for k, rs in by_key.items():
        total = 0
        for i, r in enumerate(rs):
            total += r[3]
            want_pos[(k, r[1], r[2])] = i
            want_sum[(k, r[1], r[2])] = total
    assert all(want_pos[(r.k, r.block, r.idx)] == r.pos for r in got)
    assert all(want_sum[(r.k, r.block, r.idx)] == r.v for r in run)


def test_asof_last(spark):
    rows = skewed_rows()
    ev = spark.createDataFrame(rows, "k string, block long, idx int, v long")
    rng = random.Random(5)
    probes = [(i, rng.choice(["hot", "a", "b", "c", "none"]), rng.randrange(-10, 5 * BLOCK_BUCKET + 10)) for i in range(300)]
    pr = spark.createDataFrame(probes, "pid long, k string, block long")
    got = {r.pid: r.v for r in asof_last(ev, pr, ["k"], "block", "idx", "v", "pid").collect()}
    for pid, k, block in probes:
        cands = [r for r in rows if r[0] == k and r[1] <= block]
        want = max(cands, key=lambda r: (r[1], r[2]))[3] if cands else None
        assert got[pid] == want


def test_global_rank_and_running_sum(spark):
    rng = random.Random(11)
    rows = [(f"n{i:04d}", float(rng.randrange(0, 20))) for i in range(500)]
    df = spark.createDataFrame(rows, "node string, score double")
    ranked = global_rank(df, [F.col("score").desc(), F.col("node")], "rank")
    ranked = global_running_sum(ranked, [F.col("rank")], "score", "cum").collect()
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    want_rank = {n: i + 1 for i, (n, _) in enumerate(order)}
    cum, want_cum = 0.0, {}
    for n, s in order:
        cum += s
        want_cum[n] = cum
    assert all(r.rank == want_rank[r.node] for r in ranked)
    assert all(abs(r.cum - want_cum[r.node]) < 1e-9 for r in ranked)


def test_global_rank_is_right_beyond_the_range_sample(spark):
    rows = spark.range(0, 120_000, 1, 8).select(F.xxhash64("id").alias("score"), F.col("id").alias("node"), F.lit("x").alias("extra"))
    ranked = global_rank(rows, [F.col("score"), F.col("node")], "rank", partitions=16).orderBy("score", "node")
    assert [r["rank"] for r in ranked.select("rank").collect()] == list(range(1, 120_001))
