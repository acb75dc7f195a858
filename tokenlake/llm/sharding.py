"""A reproducible global shuffle of rows into equal shards.

Every row gets a number from 0 to n - 1 that depends only on the table's
content. A keyed Feistel network permutes the numbers; the permuted position
gives the shard (position modulo the shard count) and the slot inside it
(position divided by the shard count). Anyone who knows the seed, n and a
row's number can compute where the row went, without reading the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenlake.llm.staging import read_table

# Row numbers are given per bucket, so no task numbers the whole table.
NUMBER_BUCKETS = 8192
# An even number of rounds leaves both halves where they started.
ROUNDS = 6
# Copies of one row are written out in pieces of this many.
COPY_BLOCK = 1 << 20


def number_rows(rows: DataFrame) -> DataFrame:
    """``row`` (struct of all columns), ``number`` from 0 to n - 1, ``total`` = n.

    Rows are counted by content first, so a row repeated any number of times
    costs one record in the shuffle. Numbers run through hash buckets, each
    ordered by the rows' content; only one count per bucket is gathered.
    Column types must be orderable and hashable (no maps).
    """
    counted = (
        rows.select(F.expr("struct(*)").alias("row"))
        .groupBy("row")
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(NUMBER_BUCKETS)))
    )
    in_order = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = (
        counted.groupBy("bucket")
        .agg(F.sum("copies").alias("held"))
        .select(
            "bucket",
            F.coalesce(F.sum("held").over(in_order), F.lit(0)).alias("offset"),
            F.sum("held").over(everywhere).alias("total"),
        )
    )
    earlier = Window.partitionBy("bucket").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.withColumn("before", F.coalesce(F.sum("copies").over(earlier), F.lit(0)))
    # At most NUMBER_BUCKETS rows of three numbers are broadcast.
    placed = placed.join(F.broadcast(offsets), "bucket")
    blocks = placed.withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1, F.lit(COPY_BLOCK).cast("long"))))
    last = F.least(F.col("first") + COPY_BLOCK, F.col("copies")) - 1
    return blocks.withColumn("copy", F.explode(F.sequence("first", last))).select(
        "row", (F.col("offset") + F.col("before") + F.col("copy")).alias("number"), "total"
    )


def permute(number: Column, total: Column, seed: int) -> Column:
    """A keyed bijection of 0 .. total - 1.

    The Feistel network works on a rectangle of ``left * right`` cells, the
    smallest near-square one that holds ``total``. A number that lands outside
    0 .. total - 1 walks on along its cycle until it is inside; it can meet at
    most ``left * right - total`` cells outside, which bounds the walk.
    """
    left = F.ceil(F.sqrt(total.cast("double"))).cast("long")
    right = F.ceil(total / left).cast("long")

    def network(x: Column) -> Column:
        start = F.struct(
            F.floor(x / right).cast("long").alias("a"),
            F.pmod(x, right).alias("b"),
            left.alias("a_size"),
            right.alias("b_size"),
        )

        def one_round(s: Column, k: Column) -> Column:
            mixed = F.pmod(s["a"] + F.pmod(F.xxhash64(k, s["b"]), s["a_size"]), s["a_size"])
            return F.struct(s["b"].alias("a"), mixed.alias("b"), s["b_size"].alias("a_size"), s["a_size"].alias("b_size"))

        keys = F.array(*[F.lit(seed * ROUNDS + i).cast("long") for i in range(ROUNDS)])
        return F.aggregate(keys, start, one_round, lambda s: s["a"] * right + s["b"])

    outside = F.sequence(F.lit(1).cast("long"), F.greatest(left * right - total, F.lit(1)))
    walk = lambda first: F.aggregate(outside, first, lambda x, _: F.when(x < total, x).otherwise(network(x)))
    return F.transform(F.array(network(number)), lambda x: F.when(x < total, x).otherwise(walk(x)))[0]


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 20_240_229) -> DataFrame:
    """All rows with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in its shard).

    Shard sizes differ by one row at most. The same rows, seed and shard count
    give the same result on any cluster and in any input order. Equal rows
    are interchangeable and each gets a place of its own. Columns already
    called shard or slot are replaced; an empty table stays empty.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    keep = [c for c in rows.columns if c not in ("shard", "slot")]
    placed = number_rows(rows.select(*[F.col(f"`{c}`") for c in keep])).select(
        "row", permute(F.col("number"), F.col("total"), seed).alias("position")
    )
    return placed.select(
        *[F.col("row").getField(c).alias(c) for c in keep],
        F.pmod("position", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("position") / shards).cast("long").alias("slot"),
    )


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 24 shuffled shards with row counts at most one apart.

    ``size`` is the text's UTF-8 length plus 8 bytes for its id, and
    ``text_crc32`` its checksum (0 for an empty or missing text).
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + 8).alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shuffle_into_shards(rows, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
