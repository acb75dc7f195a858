"""Streaming jobs over a landing zone, and readers of what they keep current.

``index`` runs (or resumes) the :class:`EventIndexer` of one watched stream;
the reader functions turn its committed tables and partial views into
results. The landing stream is read in arrival order; every job stops after
consuming what is available (``availableNow``) and resumes from its
checkpoint when run again, so a second run over the same landing zone adds
nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake.functions import columns as C
from tokenlake.functions import wide as W
from tokenlake.operators.logs import contract_match
from tokenlake.plans.events import TokenContext
from tokenlake.sources import tables as TB
from tokenlake.streaming.indexer import EventIndexer, Rollback

LATE_SECONDS = 3600


def index(ctx: TokenContext, landing: str, work: str, files_per_batch: int = 1, **options) -> EventIndexer:
    """Index (or resume indexing) a stream from files landed in arrival order; ``options`` go to :class:`EventIndexer`."""
    ix = EventIndexer(ctx, f"{work}/tables", **options)
    ix.run(landing, f"{work}/checkpoint", files_per_batch)
    return ix


def _limb_sum_render(df: DataFrame, keys: list[str], count: str, out: str) -> DataFrame:
    agg = df.groupBy(*keys).agg(
        F.sum(count).alias(count), *[F.sum(f"_l{i}").alias(f"_l{i}") for i in range(W.N_LIMBS)]
    )
    return agg.where(F.col(count) > 0).transform(W.with_rendered(out, W.limb_cols("_l")))


def balances(ix: EventIndexer) -> DataFrame:
    """contract, account, balance from the per-batch signed partial sums."""
    out = _limb_sum_render(ix.view("balances"), ["contract", "account"], "legs", "balance")
    return out.select("contract", "account", "balance")


def hourly_volume(ix: EventIndexer) -> DataFrame:
    """UTC hours of block time with live transfers: count and exact volume."""
    out = _limb_sum_render(ix.view("hourly"), ["window_start"], "transfers", "volume")
    return out.select("window_start", (F.col("window_start") + F.expr("interval 1 hour")).alias("window_end"), "transfers", "volume")


def daily_totals(ix: EventIndexer) -> DataFrame:
    """UTC days with live transfers: count and exact value sum."""
    out = _limb_sum_render(ix.view("daily"), ["day"], "transfers", "value_sum")
    return out.select("day", "transfers", "value_sum")


def reject_monitor(ix: EventIndexer) -> DataFrame:
    """Routed landed rows per landing hour and reason ('ok' for decodable ones)."""
    v = ix.view("rejects_hourly")
    return v.groupBy("hour_start", "reason").agg(F.sum("rows").alias("rows")).where(F.col("rows") > 0)


def current_votes(ix: EventIndexer) -> DataFrame:
    """Each delegate's votes, as the last batch that touched the delegate left them."""
    latest = ix.view("votes").groupBy("contract", "delegate").agg(F.max_by(F.struct("votes", "block_number"), "batch_id").alias("r"))
    return latest.where("r.votes is not null").select("contract", "delegate", "r.votes", "r.block_number")


def sync_position(ix: EventIndexer) -> DataFrame:
    at = ix.committed().position or dict.fromkeys(("block_number", "block_hash", "time"))
    row = (ix.ctx.stream.stream_id, at["block_number"], at["block_hash"], at["time"])
    df = ix.spark.createDataFrame([row], "stream_id string, block_number long, block_hash string, time long")
    return df.select("stream_id", "block_number", "block_hash", C.block_timestamp(F.col("time")).alias("timestamp"))


def rollback_report(out: str) -> Callable[[Rollback], None]:
    """A function for ``on_rollback`` that writes, under ``out``, how many live events each rollback removes and keeps.

    A rollback that is reported again after a restart replaces its row.
    """

    def report(rollback: Rollback) -> None:
        latest = F.lit(rollback.latest_timestamp).cast("long")
        removed = F.coalesce(C.to_unix_time(F.col("timestamp")) > latest, F.lit(False))
        count = lambda which: F.coalesce(F.sum(F.when(which, F.col("sign"))), F.lit(0)).cast("long")
        counts = rollback.changes.agg(count(removed).alias("removed"), count(~removed).alias("kept"))
        row = counts.select(C.block_timestamp(latest).alias("latest_timestamp"), "removed", "kept")
        row.write.mode("overwrite").parquet(f"{out}/stream_id={rollback.stream_id}/signal_id={rollback.signal_id}")

    return report


def read_rollback_report(spark: SparkSession, out: str) -> DataFrame:
    rows = spark.read.schema("latest_timestamp timestamp, removed long, kept long, stream_id string, signal_id long").parquet(out)
    return rows.select("stream_id", "signal_id", "latest_timestamp", "removed", "kept")


def late_arrivals(spark: SparkSession, root: str, landing: str, work: str, files_per_batch: int = 1) -> DataFrame:
    """Per landing hour and watched flag: rows landing over an hour after their block, and the oldest block time.

    A windowed streaming aggregation on the landing time in update mode:
    each batch writes the hours it changed under its own batch folder, and a
    read takes every hour's row from the latest batch that touched it. No
    row is dropped as late, and the last, still open hour is included.
    """
    from tokenlake.sources.config import load_stream

    watched = load_stream(spark, root, "token_events").contract
    out = f"{work}/late_arrivals"
    logs = spark.readStream.schema(TB.CHAIN_LOGS).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    late = logs.where(F.unix_micros("landed_at") - F.col("block_timestamp") * F.lit(1_000_000) > F.lit(LATE_SECONDS * 1_000_000))
    agg = (
        late.groupBy(F.window("landed_at", "1 hour").alias("w"), contract_match(F.col("address"), [watched]).alias("watched"))
        .agg(F.count(F.lit(1)).alias("late_rows"), F.min("block_timestamp").alias("oldest"))
        .select(F.col("w.start").alias("hour_start"), "watched", "late_rows", C.block_timestamp(F.col("oldest")).alias("oldest_block_time"))
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    _mkdirs(spark, out)
    q = (
        agg.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", f"{work}/late_arrivals_checkpoint")
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    rows = spark.read.schema(
        "hour_start timestamp, watched boolean, late_rows long, oldest_block_time timestamp, batch_id long"
    ).option("basePath", out).parquet(out)
    latest = rows.groupBy("hour_start", "watched").agg(F.max_by(F.struct("late_rows", "oldest_block_time"), "batch_id").alias("r"))
    return latest.select("hour_start", "watched", "r.late_rows", "r.oldest_block_time")


def _mkdirs(spark: SparkSession, *paths: str) -> None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        hp.getFileSystem(conf).mkdirs(hp)


def dedup_logs(spark: SparkSession, landing: str, work: str, files_per_batch: int = 1) -> DataFrame:
    """One row per log version (block_hash, log_index): first arrival kept, deliveries counted.

    Each batch writes the earliest copy it has of every version and its
    delivery counts, both under its own batch folder, so a replayed batch
    rewrites instead of duplicating. A read takes the earliest copy over all
    batches, because files may be read in another order than their rows landed.
    """
    versions, counts = f"{work}/versions", f"{work}/deliveries"
    vschema = "block_hash string, log_index int, block_number long, address string, topic0 string, transaction_hash string, first_landed_at timestamp, batch_id long"
    cschema = "block_hash string, log_index int, deliveries long, batch_id long"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        first = (
            batch.groupBy("block_hash", "log_index")
            .agg(
                # earliest arrival first; copies landing at the same instant are ordered by their fields
                F.min(
                    F.struct("landed_at", "block_number", F.lower("address").alias("address"), "topic0", "transaction_hash")
                ).alias("f")
            )
            .select("block_hash", "log_index", "f.block_number", "f.address", "f.topic0", "f.transaction_hash", F.col("f.landed_at").alias("first_landed_at"))
        )
        first.write.mode("overwrite").parquet(f"{versions}/batch_id={batch_id}")
        batch.groupBy("block_hash", "log_index").agg(F.count(F.lit(1)).alias("deliveries")).write.mode("overwrite").parquet(
            f"{counts}/batch_id={batch_id}"
        )

    _mkdirs(spark, versions, counts)
    stream = spark.readStream.schema(TB.CHAIN_LOGS).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    q = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{work}/dedup_checkpoint").trigger(availableNow=True).start()
    q.awaitTermination()
    v = spark.read.schema(vschema).option("basePath", versions).parquet(versions).groupBy("block_hash", "log_index").agg(
        F.min(F.struct("first_landed_at", "block_number", "address", "topic0", "transaction_hash")).alias("f")
    )
    c = spark.read.schema(cschema).option("basePath", counts).parquet(counts).groupBy("block_hash", "log_index").agg(
        F.sum("deliveries").alias("deliveries")
    )
    return v.join(c, ["block_hash", "log_index"]).select(
        "block_hash", "log_index", "f.block_number", "f.address", "f.topic0", "f.transaction_hash", "f.first_landed_at", "deliveries"
    )
