"""Landing-zone quality, reorganisations and indexer positions.

These read the raw landed tables, every copy of every row, and report on
delivery itself: repeats, lag, what each fork signal retracted, and where
each indexing stream stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenlake.functions import columns as C
from tokenlake.operators import decode as D
from tokenlake.operators.logs import latest_per
from tokenlake.operators.rollback import first_retracting_signal, is_retracted
from tokenlake.plans.events import L2, MAINNET, TokenContext, landed_candidates, with_metadata
from tokenlake.sources import tables
from tokenlake.sources.config import METADATA_COLUMNS, load_event_specs, load_signals, load_streams
from tokenlake.sources.sinks import create_empty_table, event_table_name, event_table_schema, write_monthly
from tokenlake.sources.workspace import ensure_checkpoint_dir, fresh_dir

US = 1_000_000
LATE_SECONDS = 3600
POSITIONS = "signal_id long, timestamp timestamp"


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day: rows, distinct rows, distinct log versions and distinct log positions."""
    logs = tables.chain_logs(spark, root)
    # A digest stands for the whole row, so long data does not travel. JSON would cut times to milliseconds.
    whole = F.to_json(F.struct(*[F.unix_micros(c).alias(c) if c == "landed_at" else F.col(c) for c in logs.columns]))
    return logs.groupBy(C.utc_day(F.col("landed_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.unhex(F.sha2(whole, 256))).alias("distinct_rows"),
        F.countDistinct(F.struct("block_hash", "log_index")).alias("distinct_logs"),
        F.countDistinct(F.struct("block_number", "log_index")).alias("distinct_positions"),
    )


def lower_median(values: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Per key, the smallest value v with at least half of the key's rows <= v (``value`` is a long).

    Exact and without collecting a group: a histogram over coarse buckets
    (value // 10**6) finds the bucket holding the middle rank, then a
    histogram of exact values inside that bucket finds the value. Both
    windows run over histogram rows, bounded by distinct buckets per key.
    """
    coarse = values.select(key, value, F.floor(F.col(value) / F.lit(US)).alias("__b"))
    hist = coarse.groupBy(key, "__b").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(key).orderBy("__b").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("__cum", F.sum("__n").over(w)).withColumn("__total", F.sum("__n").over(Window.partitionBy(key)))
    target = F.ceil(F.col("__total") / 2)
    hit = hist.where((F.col("__cum") >= target) & (F.col("__cum") - F.col("__n") < target)).select(
        key, "__b", (target - (F.col("__cum") - F.col("__n"))).alias("__r")
    )
    inside = coarse.join(hit, [key, "__b"]).groupBy(key, value, "__r").agg(F.count(F.lit(1)).alias("__n"))
    w2 = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("__cum", F.sum("__n").over(w2))
    found = inside.where((F.col("__cum") >= F.col("__r")) & (F.col("__cum") - F.col("__n") < F.col("__r")))
    return found.select(key, F.col(value).alias(out))


def ingest_lag_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per block day: rows, exact lower-median lag, maximum lag (seconds) and rows more than an hour late."""
    logs = tables.chain_logs(spark, root)
    lag = logs.select(
        C.utc_day(C.block_timestamp(F.col("block_timestamp"))).alias("day"),
        (F.unix_micros("landed_at") - F.col("block_timestamp") * F.lit(US)).alias("lag_us"),
    )
    stats = lag.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("lag_us").alias("__max"),
        F.count(F.when(F.col("lag_us") > LATE_SECONDS * US, 1)).alias("late_rows"),
    )
    med = lower_median(lag, "day", "lag_us", "__p50")
    return stats.join(med, "day").select(
        "day",
        "rows",
        (F.col("__p50") / F.lit(float(US))).alias("lag_p50"),
        (F.col("__max") / F.lit(float(US))).alias("lag_max"),
        "late_rows",
    )


def contract_activity_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per contract and block month: distinct logs, transactions, ERC-20 and NFT transfers, unknown topics."""
    specs = load_event_specs(spark, root)
    transfer = next(s.topic0 for s in specs if s.name == "Transfer")
    logs = tables.chain_logs(spark, root).select(
        "block_hash", "log_index", "address", "block_timestamp", "transaction_hash", "topics", "landed_at"
    )
    one = latest_per(logs, ["block_hash", "log_index"], [F.col("landed_at").desc()])
    first = F.get("topics", 0)
    is_transfer = first == F.lit(transfer)
    known = first.isin([s.topic0 for s in specs])
    return one.groupBy(
        F.lower("address").alias("contract"), C.month_key(C.block_timestamp(F.col("block_timestamp"))).alias("yyyymm")
    ).agg(
        F.count(F.lit(1)).alias("logs"),
        F.countDistinct("transaction_hash").alias("transactions"),
        F.count(F.when(is_transfer & (F.size("topics") == 3), 1)).alias("erc20_transfers"),
        F.count(F.when(is_transfer & (F.size("topics") == 4), 1)).alias("nft_transfers"),
        F.count(F.when(first.isNull() | ~known, 1)).alias("unknown"),
    )


def _chain_rows(spark: SparkSession, root: str, network: str) -> DataFrame:
    """block_number, block_hash, time (epoch s) and arrival of every landed row of a network."""
    if network == MAINNET:
        return tables.chain_logs(spark, root).select(
            "block_number", "block_hash", F.col("block_timestamp").alias("time"), F.col("landed_at").alias("arrival")
        )
    if network == L2:
        return tables.chain_blocks(spark, root).select(
            F.col("header.number").alias("block_number"),
            F.col("header.hash").alias("block_hash"),
            F.col("header.timestamp").alias("time"),
            F.col("received_at").alias("arrival"),
        )
    raise ValueError(f"unknown network {network!r}")


def reorg_report(spark: SparkSession, root: str) -> DataFrame:
    """Per fork signal: rows and blocks it retracted, and retracted blocks whose version was orphaned."""
    parts = []
    for network in (MAINNET, L2):
        signals = load_signals(spark, root, network)
        rows = _chain_rows(spark, root, network)
        tagged = rows.withColumn(
            "signal_id", first_retracting_signal(F.unix_micros("arrival"), F.col("time"), signals)
        ).where(F.col("signal_id").isNotNull())
        last_hash = rows.groupBy("block_number").agg(F.max_by("block_hash", "arrival").alias("__last"))
        hit = tagged.join(last_hash, "block_number")
        per_block = hit.groupBy("signal_id", "block_number").agg(
            F.count(F.lit(1)).alias("__rows"), F.max((F.col("block_hash") != F.col("__last")).cast("int")).alias("__orph")
        )
        parts.append(
            per_block.groupBy("signal_id").agg(
                F.sum("__rows").alias("retracted_rows"),
                F.count(F.lit(1)).alias("retracted_blocks"),
                F.sum("__orph").alias("orphaned_blocks"),
            )
        )
    counts = parts[0].unionByName(parts[1])
    sig = tables.read_table(spark, root, "fork_signals").select("signal_id", "network")
    out = sig.join(counts, "signal_id", "left").fillna(0, ["retracted_rows", "retracted_blocks", "orphaned_blocks"])
    return out.select(
        "signal_id",
        "network",
        F.col("retracted_rows").cast("long"),
        F.col("retracted_blocks").cast("long"),
        F.col("orphaned_blocks").cast("long"),
    )


def retracted_candidates(ctx: TokenContext) -> DataFrame:
    """Valid watched candidates with the signal that retracts them (first in announcement order)."""
    cand = landed_candidates(ctx).where(F.col("reason").isNull())
    return cand.withColumn(
        "signal_id", first_retracting_signal(F.unix_micros("arrival"), F.col("block_timestamp"), ctx.signals)
    ).where(F.col("signal_id").isNotNull())


def rollback_retractions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cancel what fork signals retract in the event tables under ``out``, and return what was cancelled.

    Every retracted copy of a row is appended to its event's table with sign -1.
    ``<prefix>_positions`` then gets the block time to which each signal moved the
    index back; signals listed there are done and retract nothing again. A
    signal without a cut changes nothing. Returned per signal and log position.
    """
    ctx = TokenContext.load(spark, root)
    out, prefix = out or fresh_dir(spark, "rollback"), ctx.stream.table_prefix
    ensure_checkpoint_dir(spark)
    positions = f"{out}/{prefix}_positions"
    spark.createDataFrame([], POSITIONS).coalesce(1).write.mode("ignore").parquet(positions)
    done = spark.read.schema(POSITIONS).parquet(positions).select("signal_id")
    fork_signals = tables.read_table(spark, root, "fork_signals")
    cut = fork_signals.where((F.col("network") == ctx.stream.network) & (F.col("rollback_timestamp") != 0))
    moved = cut.join(done, "signal_id", "left_anti").select("signal_id", C.block_timestamp(F.col("rollback_timestamp")).alias("timestamp")).checkpoint()

    hit = retracted_candidates(ctx).join(moved.select("signal_id").distinct(), "signal_id", "left_semi")
    hit = with_metadata(hit).transform(D.with_args(ctx.specs)).select("signal_id", "event_name", *METADATA_COLUMNS, "args").checkpoint()
    found = {r["event_name"] for r in hit.select("event_name").distinct().collect()}
    for spec in ctx.specs:
        path = f"{out}/{event_table_name(prefix, spec.name)}"
        create_empty_table(spark, path, event_table_schema(spec))
        if spec.name in found:
            args = [F.col("args")[p.snake].alias(n) for p, n in zip(spec.params, spec.column_names())]
            rows = hit.where(F.col("event_name") == spec.name).select(*METADATA_COLUMNS, *args, F.lit(-1).cast("tinyint").alias("sign"))
            write_monthly(rows, path, ["block_number", "log_index"])
    moved.write.mode("append").parquet(positions)
    return hit.groupBy("signal_id", "block_number", "log_index").agg(
        F.first("event_name").alias("event_name"),
        F.max("transaction_hash").alias("transaction_hash"),
        F.count(F.lit(1)).alias("copies"),
    ).select("signal_id", "event_name", "block_number", "log_index", "transaction_hash", "copies")


def sync_position(spark: SparkSession, root: str) -> DataFrame:
    """Where each watched stream stands after all its input: highest unretracted block, its hash and time."""
    out = None
    for s in load_streams(spark, root).values():
        signals = load_signals(spark, root, s.network)
        rows = _chain_rows(spark, root, s.network).where(F.col("block_number") >= F.lit(s.from_block))
        live = rows.where(~is_retracted(F.col("arrival"), F.col("time"), signals))
        pos = live.agg(
            F.max_by(F.struct("block_number", "block_hash", "time"), F.struct("block_number", "arrival")).alias("p")
        ).select(
            F.lit(s.stream_id).alias("stream_id"),
            F.col("p.block_number").alias("block_number"),
            F.col("p.block_hash").alias("block_hash"),
            C.block_timestamp(F.col("p.time")).alias("timestamp"),
        )
        out = pos if out is None else out.unionByName(pos)
    return out


# DuckDB statement of rollback_retractions, for cross-checking.
ROLLBACK_RETRACTIONS_SQL = """WITH cfg AS (
  SELECT lower(contract) AS c, from_block AS fb, network AS net FROM watched_contracts WHERE stream_id = 'token_events'),
sig AS (
  SELECT signal_id, signaled_at, rollback_timestamp FROM fork_signals
  WHERE network = (SELECT net FROM cfg) AND coalesce(rollback_timestamp, 0) <> 0),
spec AS (
  SELECT event_name, topic0, len(list_filter(params, lambda p: p.indexed)) AS n_idx,
         len(list_filter(params, lambda p: NOT p.indexed)) AS n_data FROM event_specs),
cand AS (
  SELECT l.*, s.event_name, row_number() OVER () AS rid FROM chain_logs l JOIN spec s ON l.topic0 = s.topic0
  WHERE lower(l.address) = (SELECT c FROM cfg) AND l.block_number >= (SELECT fb FROM cfg)
    AND len(topics) = 1 + n_idx
    AND list_bool_and(list_transform(topics, lambda t: coalesce(regexp_full_match(t, '0x[0-9a-fA-F]{64}'), false)))
    AND coalesce(regexp_full_match(data, '0x[0-9a-fA-F]*'), false) AND length(data) >= 2 + 64 * n_data),
hit AS (
  SELECT cand.*, sig.signal_id FROM cand JOIN sig ON sig.signaled_at > cand.landed_at AND cand.block_timestamp > sig.rollback_timestamp
  QUALIFY row_number() OVER (PARTITION BY cand.rid ORDER BY sig.signaled_at, sig.signal_id) = 1)
SELECT signal_id, first(event_name) AS event_name, block_number, log_index, max(transaction_hash) AS transaction_hash, count(*) AS copies
FROM hit GROUP BY signal_id, block_number, log_index"""
DUPLICATE_DELIVERIES_SQL = """SELECT landed_at::DATE AS day, count(*) AS rows,
       count(DISTINCT (block_number, block_hash, block_timestamp, address, topic0, topics, data, transaction_hash,
                       log_index, transaction_index, landed_at)) AS distinct_rows,
       count(DISTINCT (block_hash, log_index)) AS distinct_logs,
       count(DISTINCT (block_number, log_index)) AS distinct_positions
FROM chain_logs GROUP BY 1"""
INGEST_LAG_DAILY_SQL = """WITH lag AS (
  SELECT make_timestamp(block_timestamp * 1000000)::DATE AS day,
         epoch_us(landed_at) - block_timestamp * 1000000 AS lag_us FROM chain_logs)
SELECT day, count(*) AS rows, quantile_disc(lag_us, 0.5) / 1e6 AS lag_p50, max(lag_us) / 1e6 AS lag_max,
       count(*) FILTER (WHERE lag_us > 3600000000) AS late_rows
FROM lag GROUP BY day"""
CONTRACT_ACTIVITY_MONTHLY_SQL = """WITH spec AS (SELECT topic0, event_name FROM event_specs),
one AS (SELECT * FROM chain_logs QUALIFY row_number() OVER (PARTITION BY block_hash, log_index ORDER BY landed_at DESC) = 1)
SELECT lower(address) AS contract,
       (year(make_timestamp(block_timestamp * 1000000)) * 100 + month(make_timestamp(block_timestamp * 1000000)))::INTEGER AS yyyymm,
       count(*) AS logs, count(DISTINCT transaction_hash) AS transactions,
       count(*) FILTER (WHERE topics[1] = (SELECT topic0 FROM spec WHERE event_name = 'Transfer') AND len(topics) = 3) AS erc20_transfers,
       count(*) FILTER (WHERE topics[1] = (SELECT topic0 FROM spec WHERE event_name = 'Transfer') AND len(topics) = 4) AS nft_transfers,
       count(*) FILTER (WHERE topics[1] IS NULL OR topics[1] NOT IN (SELECT topic0 FROM spec)) AS unknown
FROM one GROUP BY 1, 2"""
REORG_REPORT_SQL = """WITH raw AS (
  SELECT 'ethereum-mainnet' AS network, block_number, block_hash, block_timestamp AS time, landed_at AS arrival FROM chain_logs
  UNION ALL
  SELECT 'base-mainnet', header.number, header.hash, header.timestamp, received_at FROM chain_blocks),
rows_ AS (SELECT *, row_number() OVER () AS rid FROM raw),
sig AS (SELECT * FROM fork_signals WHERE coalesce(rollback_timestamp, 0) <> 0),
hit AS (
  SELECT r.*, s.signal_id FROM rows_ r JOIN sig s
    ON s.network = r.network AND s.signaled_at > r.arrival AND r.time > s.rollback_timestamp
  QUALIFY row_number() OVER (PARTITION BY r.rid ORDER BY s.signaled_at, s.signal_id) = 1),
last AS (
  SELECT network, block_number, arg_max(block_hash, arrival) AS last_hash FROM rows_ GROUP BY ALL),
per AS (
  SELECT h.signal_id, count(*) AS retracted_rows, count(DISTINCT h.block_number) AS retracted_blocks,
         count(DISTINCT h.block_number) FILTER (WHERE h.block_hash <> l.last_hash) AS orphaned_blocks
  FROM hit h JOIN last l USING (network, block_number) GROUP BY h.signal_id)
SELECT f.signal_id, f.network, coalesce(retracted_rows, 0) AS retracted_rows,
       coalesce(retracted_blocks, 0) AS retracted_blocks, coalesce(orphaned_blocks, 0) AS orphaned_blocks
FROM fork_signals f LEFT JOIN per USING (signal_id)"""
