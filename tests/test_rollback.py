"""The rollback rule against a brute-force reading of it, and changelog collapse."""

import random

from pyspark.sql import functions as F

from tokenlake.operators.changelog import collapse_signed_rows
from tokenlake.operators.rollback import drop_retracted, first_retracting_signal, is_retracted
from tokenlake.sources.config import Signal


def brute(arrival_us, block_time, signals):
    return any(s.effective and s.signaled_at_us > arrival_us and block_time > s.rollback_timestamp for s in signals)


def test_step_function_matches_brute_force(spark):
    rng = random.Random(7)
    signals = [Signal(i, "n", rng.randrange(0, 10_000), rng.choice([None, 0, rng.randrange(0, 1000)]), None) for i in range(25)]
    rows = [(rng.randrange(-10, 10_010), rng.randrange(0, 1000)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "a long, t long").withColumn("ts", F.timestamp_micros("a"))
    got = df.select("a", "t", is_retracted(F.col("ts"), F.col("t"), signals).alias("r")).collect()
    assert all(r.r == brute(r.a, r.t, signals) for r in got)
    first = df.select("a", "t", first_retracting_signal(F.col("a"), F.col("t"), signals).alias("s")).collect()
    order = sorted((s for s in signals if s.effective), key=lambda s: (s.signaled_at_us, s.signal_id))
    for r in first:
        want = next((s.signal_id for s in order if s.signaled_at_us > r.a and r.t > s.rollback_timestamp), None)
        assert r.s == want


def test_thousands_of_signals_follow_the_same_rule(spark):
    rng = random.Random(8)
    signals = [Signal(i, "n", rng.randrange(0, 100_000), i // 3 + rng.randrange(1, 50), None) for i in range(2500)]
    rows = [(rng.randrange(-10, 100_010), rng.randrange(0, 900)) for _ in range(200)]
    df = spark.createDataFrame(rows, "a long, t long").withColumn("ts", F.timestamp_micros("a"))
    kept = drop_retracted(df, signals, "ts", "t").select("a", "t").collect()
    assert sorted(map(tuple, kept)) == sorted(r for r in rows if not brute(*r, signals))
    assert df.where(first_retracting_signal(F.col("a"), F.col("t"), signals).isNull()).count() == len(kept)


def test_null_or_zero_cut_and_equal_time_keep_rows(spark):
    signals = [Signal(1, "n", 100, None, None), Signal(2, "n", 100, 0, None), Signal(3, "n", 100, 50, None)]
    df = spark.createDataFrame([(10, 50), (10, 51), (200, 99)], "a long, t long").withColumn("ts", F.timestamp_micros("a"))
    got = [r.r for r in df.select(is_retracted(F.col("ts"), F.col("t"), signals).alias("r")).collect()]
    assert got == [False, True, False]


def test_collapse_signed_rows(spark):
    rows = [("a", 1), ("b", 1), ("b", -1), ("c", 1), ("c", -1), ("c", 1), ("d", -1), ("e", 1), ("e", 1)]
    out = collapse_signed_rows(spark.createDataFrame(rows, "k string, sign int"))
    assert sorted(r.k for r in out.collect()) == ["a", "c", "e"]
