"""Ordered per-key computations that stay parallel when one key is huge.

Running totals, checkpoint numbers and as-of lookups are naturally windows
partitioned by an account or a contract. One account (an exchange, the
token's own treasury) can hold a large share of all rows, and a window puts
its whole partition into one task. Every helper here works in two levels
instead: rows are bucketed by block range, the window runs per (key,
bucket), and a small per-(key, bucket) summary carries what earlier buckets
contribute. The summary has one row per key and bucket, so its window is
bounded by the number of buckets, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenlake.sources.workspace import ensure_checkpoint_dir

# Blocks per bucket: about two weeks of 12-second blocks.
BLOCK_BUCKET = 100_000


def block_bucket(block: Column, size: int = BLOCK_BUCKET) -> Column:
    return F.floor(block / F.lit(size)).cast("long")


def numbered(df: DataFrame, keys: Sequence[str], block: str, order: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: 0-based position of each row within its key, in ``order``.

    ``order`` must start with ``block`` and identify rows within a key.
    """
    b = "__bucket"
    df = df.withColumn(b, block_bucket(F.col(block)))
    counts = df.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("__n"))
    before = counts.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__n").over(Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("__n")
    inner = Window.partitionBy(*keys, b).orderBy(*order)
    df = df.withColumn("__local", F.row_number().over(inner) - 1)
    return (
        df.join(before, [*keys, b])
        .withColumn(out, (F.col("__offset") + F.col("__local")).cast("int"))
        .drop(b, "__offset", "__local")
    )


def running_sums(
    df: DataFrame, keys: Sequence[str], block: str, order: Sequence[Column], values: Sequence[str]
) -> DataFrame:
    """Replace each column in ``values`` by its running total within its key, in ``order``.

    ``order`` must start with ``block`` and identify rows within a key; rows
    with equal order share nothing (ROWS frame).
    """
    b = "__bucket"
    df = df.withColumn(b, block_bucket(F.col(block)))
    totals = df.groupBy(*keys, b).agg(*[F.sum(v).alias(f"__t_{v}") for v in values])
    prior = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, b, *[F.coalesce(F.sum(f"__t_{v}").over(prior), F.lit(0)).alias(f"__o_{v}") for v in values]
    )
    inner = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumns({v: F.sum(v).over(inner) for v in values})
    df = df.join(offsets, [*keys, b])
    return df.withColumns({v: F.col(v) + F.col(f"__o_{v}") for v in values}).drop(
        b, *[f"__o_{v}" for v in values]
    )


def asof_last(
    events: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    block: str,
    tiebreak: str,
    value: str,
    probe_id: str,
) -> DataFrame:
    """For each probe, ``value`` of the latest event of its key with event block <= probe block.

    ``events``: keys, block, tiebreak, value. ``probes``: probe_id, keys, block.
    Returns probe_id, keys, block, value (null when no event qualifies).
    """
    b = "__bucket"
    ev = events.select(*keys, block, tiebreak, value).withColumn(b, block_bucket(F.col(block)))
    pr = probes.select(probe_id, *keys, block).withColumn(b, block_bucket(F.col(block)))

    # Level 1: within a (key, bucket), probes look back over the bucket's events.
    mixed = ev.withColumn(probe_id, F.lit(None).cast("long")).withColumn("__probe", F.lit(1)).unionByName(
        pr.withColumn(tiebreak, F.lit(None).cast(ev.schema[tiebreak].dataType))
        .withColumn(value, F.lit(None).cast(ev.schema[value].dataType))
        .withColumn("__probe", F.lit(2))
    )
    w1 = Window.partitionBy(*keys, b).orderBy(block, "__probe", tiebreak).rowsBetween(Window.unboundedPreceding, 0)
    local = mixed.withColumn("__v", F.last(value, ignorenulls=True).over(w1)).where(F.col("__probe") == 2)

    # Level 2: the last value of every earlier bucket of the key.
    lasts = ev.groupBy(*keys, b).agg(F.max_by(value, F.struct(block, tiebreak)).alias("__last"))
    probe_buckets = pr.select(*keys, b).distinct().withColumn("__last", F.lit(None).cast(ev.schema[value].dataType))
    steps = lasts.withColumn("__probe", F.lit(1)).unionByName(probe_buckets.withColumn("__probe", F.lit(0)))
    w2 = Window.partitionBy(*keys).orderBy(b, "__probe").rowsBetween(Window.unboundedPreceding, 0)
    earlier = steps.withColumn("__prev", F.last("__last", ignorenulls=True).over(w2)).where(F.col("__probe") == 0)

    out = local.join(earlier.select(*keys, b, "__prev"), [*keys, b], "left")
    return out.select(probe_id, *keys, block, F.coalesce("__v", "__prev").alias(value))


def _ranges(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """``df`` in ``n`` ranges of ``order``, numbered in ``__part``.

    Range boundaries come from a sample, so a second evaluation may draw others.
    The rows are therefore stored once, and offsets and local positions both
    read the same ranges.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.repartitionByRange(n, *order).withColumn("__part", F.spark_partition_id()).checkpoint()


def global_rank(df: DataFrame, order: Sequence[Column], out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: 1-based position of each row in a total ``order`` over the whole DataFrame.

    A plain ``row_number()`` over an unpartitioned window moves every row to
    one task. Here the rows are range-partitioned on the order instead; each
    range counts its rows, a prefix sum over the (few) ranges gives offsets,
    and rows are numbered within their range. ``order`` must be total.
    """
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = _ranges(df, order, n)
    counts = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("__n")
    local = ranged.withColumn("__local", F.row_number().over(Window.partitionBy("__part").orderBy(*order)))
    return local.join(offsets, "__part").withColumn(out, (F.col("__offset") + F.col("__local")).cast("int")).drop(
        "__part", "__offset", "__local"
    )


def global_running_sum(df: DataFrame, order: Sequence[Column], value: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: running sum of numeric ``value`` in a total ``order`` over the whole DataFrame.

    Same two-level scheme as :func:`global_rank`: range partitions carry
    offsets from a prefix sum over per-partition totals.
    """
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = _ranges(df, order, n)
    totals = ranged.groupBy("__part").agg(F.sum(value).alias("__t"))
    offsets = totals.withColumn(
        "__offset",
        F.coalesce(F.sum("__t").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("__t")
    w = Window.partitionBy("__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("__local", F.sum(value).over(w))
    return local.join(offsets, "__part").withColumn(out, F.col("__offset") + F.col("__local")).drop(
        "__part", "__offset", "__local"
    )


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate, fetched to the driver."""
    rows = df.limit(2).collect()
    if len(rows) != 1:
        raise ValueError("expected exactly one row")
    return rows[0][0]
