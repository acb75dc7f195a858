"""Event-table jobs: DDL from specs, the signed Transfer changelog, compaction, layout and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake.functions import columns as C
from tokenlake.functions import wide as W
from tokenlake.operators import decode as D
from tokenlake.operators.changelog import collapse_signed_rows
from tokenlake.operators.logs import contract_match
from tokenlake.operators.rollback import first_retracting_signal
from tokenlake.plans.analytics import daily_account_deltas, with_running_balance
from tokenlake.plans.events import L2_STREAM, TokenContext, l2_candidates, live_blocks, live_logs, typed_events, with_metadata
from tokenlake.sources import tables
from tokenlake.sources.config import RESERVED_COLUMNS, load_event_specs, load_streams, snake_case_col
from tokenlake.sources.sinks import (
    create_empty_table,
    event_table_name,
    event_table_schema,
    to_json_lines,
    write_monthly,
)
from tokenlake.sources.workspace import fresh_dir, shared_dir

TRANSFER_IDENTITY = ["block_number", "transaction_hash", "contract", "log_index", "timestamp", "from", "to", "value"]
META_DDL = [("block_number", "bigint"), ("transaction_hash", "string"), ("contract", "string"), ("log_index", "int"), ("timestamp", "timestamp")]


def ensure_event_tables(spark: SparkSession, root: str, tables_dir: str | None = None) -> DataFrame:
    """Columns of every event table (prefix_snake_event) derived from the specs; creates missing tables.

    Tables live in ``tables_dir``, by default one folder of the shared folder, where later calls find them.
    """
    tables_dir = tables_dir or f"{shared_dir(spark)}/event_tables"
    streams = load_streams(spark, root)
    for s in streams.values():
        for spec in load_event_specs(spark, root):
            create_empty_table(spark, f"{tables_dir}/{event_table_name(s.table_prefix, spec.name)}", event_table_schema(spec))
    specs = tables.read_table(spark, root, "event_specs")
    param_cols = F.transform(
        "params",
        lambda p: F.struct(
            F.when(snake_case_col(p["name"]).isin(list(RESERVED_COLUMNS)), F.concat(F.lit("arg_"), snake_case_col(p["name"])))
            .otherwise(snake_case_col(p["name"]))
            .alias("column_name"),
            F.lit("string").alias("data_type"),
        ),
    )
    meta = F.array(*[F.struct(F.lit(n).alias("column_name"), F.lit(t).alias("data_type")) for n, t in META_DDL])
    sign = F.array(F.struct(F.lit("sign").alias("column_name"), F.lit("tinyint").alias("data_type")))
    cols = specs.select("event_name", F.concat(meta, param_cols, sign).alias("cols"))
    out = None
    for s in sorted(streams.values(), key=lambda s: s.stream_id):
        part = cols.select(
            F.concat(F.lit(s.table_prefix + "_"), snake_case_col(F.col("event_name"))).alias("table_name"),
            F.posexplode("cols").alias("pos", "c"),
        ).select(
            "table_name",
            (F.col("pos") + 1).cast("int").alias("position"),
            F.col("c.column_name").alias("column_name"),
            F.col("c.data_type").alias("data_type"),
        )
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def signed_transfer_changelog(spark: SparkSession, root: str) -> DataFrame:
    """+1 per landed copy of each valid watched Transfer, -1 per landed copy a fork signal retracts."""
    ctx = TokenContext.load(spark, root)
    spec = ctx.spec("Transfer")
    logs = tables.chain_logs(spark, root).where(
        D.topic_filter(F.col("topic0"), [spec]) & contract_match(F.col("address"), [ctx.stream.contract])
    )
    valid = logs.transform(D.with_routing([spec])).where(F.col("reason").isNull())
    retracted = (
        F.col("block_number") >= F.lit(ctx.stream.from_block)
    ) & first_retracting_signal(F.unix_micros("landed_at"), F.col("block_timestamp"), ctx.signals).isNotNull()
    rows = with_metadata(valid.withColumn("__retracted", retracted)).transform(D.with_params(spec))
    plus = rows.select(*TRANSFER_IDENTITY, F.lit(1).cast("tinyint").alias("sign"))
    minus = rows.where("__retracted").select(*TRANSFER_IDENTITY, F.lit(-1).cast("tinyint").alias("sign"))
    return plus.unionByName(minus)


def collapse_signed_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Live identities of the signed Transfer changelog."""
    return collapse_signed_rows(signed_transfer_changelog(spark, root))


def compact_months(spark: SparkSession, table: str, out: str) -> DataFrame:
    """Rewrite a month-partitioned signed table into ``out`` without its cancelled pairs.

    Each live identity is written once with sign 1. Months whose rows all
    cancel are written as empty partitions, so readers see them emptied.
    The source is left untouched; point readers at ``out`` to switch over.
    Returns yyyymm, rows_before, rows_after.
    """
    src = spark.read.parquet(table)
    live = collapse_signed_rows(src).withColumn("sign", F.lit(1).cast("tinyint"))
    write_monthly(live, out, ["block_number", "log_index"], mode="overwrite")
    before = src.groupBy("yyyymm").agg(F.count(F.lit(1)).alias("rows_before"))
    after = spark.read.schema(src.schema).parquet(out).groupBy("yyyymm").agg(F.count(F.lit(1)).alias("rows_after"))
    report = before.join(after, "yyyymm", "left").fillna(0, ["rows_after"])
    emptied = [r["yyyymm"] for r in report.where(F.col("rows_after") == 0).select("yyyymm").collect()]
    schema = src.drop("yyyymm").schema
    for month in emptied:
        spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").parquet(f"{out}/yyyymm={month}")
    return report


def point_view(spark: SparkSession, name: str, path: str) -> None:
    """Make the view ``name`` read the table at ``path``; every session of the catalog sees the switch at once."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")


def compact_event_table(spark: SparkSession, root: str, view: str = "transfer_changelog") -> DataFrame:
    """Write the signed Transfer changelog by month, compact it into a new location, report the counts.

    Readers use ``view``, which moves to the compacted table once that is complete.
    """
    base = fresh_dir(spark, "compact")
    write_monthly(signed_transfer_changelog(spark, root), f"{base}/changelog", ["block_number", "log_index"])
    point_view(spark, view, f"{base}/changelog")
    report = compact_months(spark, f"{base}/changelog", f"{base}/compacted")
    point_view(spark, view, f"{base}/compacted")
    return report.select(F.col("yyyymm").cast("int"), "rows_before", F.col("rows_after").cast("long"))


def _live_transfers(spark: SparkSession, root: str, extra: list[str] | None = None) -> DataFrame:
    ctx = TokenContext.load(spark, root)
    return typed_events(live_logs(ctx), ctx.spec("Transfer"), extra)


def merge_avg_states(spark: SparkSession, root: str) -> DataFrame:
    """Daily Transfer value averages merged from partial (sum, count) states, never from averages."""
    tr = _live_transfers(spark, root, ["arrival"])
    states = tr.groupBy(C.utc_day(F.col("timestamp")).alias("day"), F.hour("arrival").alias("hour")).agg(
        *[F.sum(p).alias(f"_l{i}") for i, p in enumerate(W.limbs(F.col("value")))], F.count(F.lit(1)).alias("n")
    )
    merged = states.groupBy("day").agg(*[F.sum(f"_l{i}").alias(f"_l{i}") for i in range(W.N_LIMBS)], F.sum("n").alias("transfers"))
    merged = merged.transform(W.with_rendered("value_sum", W.limb_cols("_l")))
    merged = merged.transform(W.with_floor_div("avg_value", F.col("value_sum"), F.col("transfers")))
    return merged.select("day", "value_sum", "transfers", "avg_value")


def active_balance_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per day: wallets active that day, the sum of their running balances, and the floored average."""
    hist = with_running_balance(daily_account_deltas(_live_transfers(spark, root)))
    daily = hist.groupBy("day").agg(
        F.count(F.lit(1)).alias("active_wallets"), *[F.sum(f"_r{i}").alias(f"_s{i}") for i in range(W.N_LIMBS)]
    )
    daily = daily.transform(W.with_rendered("balance_sum", W.limb_cols("_s")))
    daily = daily.transform(W.with_floor_div("avg_balance", F.col("balance_sum"), F.col("active_wallets")))
    return daily.select("day", "active_wallets", "balance_sum", "avg_balance")


def monthly_layout(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write live Transfers by month, block-sorted, and report each month's partition."""
    out = out or fresh_dir(spark, "transfers_by_month")
    tr = _live_transfers(spark, root).withColumn("sign", F.lit(1).cast("tinyint"))
    write_monthly(tr, out, ["block_number", "log_index"])
    back = spark.read.parquet(out)
    return back.groupBy(F.col("yyyymm").cast("int").alias("yyyymm")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("block_number").alias("min_block"), F.max("block_number").alias("max_block")
    )


JSON_KEYS = ["block_number", "transaction_hash", "contract", "log_index", "timestamp", "from", "to", "value", "sign"]


def export_json_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Live Transfers as JSON lines: snake-case keys, text timestamps, amounts as quoted strings."""
    out = out or fresh_dir(spark, "transfers_json")
    tr = _live_transfers(spark, root).withColumns(
        {"timestamp": F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss"), "sign": F.lit(1)}
    )
    lines = to_json_lines(tr, JSON_KEYS).select("block_number", "log_index", "json")
    lines.select("json").write.mode("error").text(out)
    return lines


def events_by_block(spark: SparkSession, root: str) -> DataFrame:
    """One row per winning L2 block with, per event type, the block's decoded events in log order."""
    ctx = TokenContext.load(spark, root, L2_STREAM)
    blocks = live_blocks(ctx)
    heads = blocks.select(
        F.col("header.number").alias("block_number"),
        F.col("header.hash").alias("block_hash"),
        C.block_timestamp(F.col("header.timestamp")).alias("timestamp"),
    )
    logs = l2_candidates(ctx, blocks).where(F.col("reason").isNull()).transform(D.with_args(ctx.specs))
    logs = logs.withColumn(
        "item",
        F.map_concat(
            "args",
            F.create_map(
                F.lit("log_index"), F.col("log_index").cast("string"), F.lit("transaction_hash"), F.col("transaction_hash")
            ),
        ),
    )
    per_event = [
        F.transform(
            F.array_sort(
                F.collect_list(F.when(F.col("event_name") == s.name, F.struct("log_index", "item"))),
                lambda a, b: F.when(a["log_index"] < b["log_index"], -1).when(a["log_index"] > b["log_index"], 1).otherwise(0),
            ),
            lambda x: x["item"],
        ).alias(s.snake)
        for s in ctx.specs
    ]
    grouped = logs.groupBy("block_number").agg(*per_event)
    out = heads.join(grouped, "block_number", "left")
    empty = F.array().cast("array<map<string,string>>")
    names = ["approval", "claim", "delegate_changed", "delegate_votes_changed", "merkle_root_changed", "ownership_transferred", "transfer"]
    present = [s.snake for s in ctx.specs]
    return out.select(
        "block_number",
        "block_hash",
        "timestamp",
        *[F.coalesce(F.col(n), empty).alias(n) if n in present else empty.alias(n) for n in names],
        *[F.coalesce(F.col(n), empty).alias(n) for n in present if n not in names],
    )
