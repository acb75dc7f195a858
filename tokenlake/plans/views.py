"""The watched token's event tables as SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake.plans import duck
from tokenlake.plans.events import MAIN_STREAM, TokenContext, live_logs, typed_events
from tokenlake.plans.tables import META_DDL, active_balance_stats
from tokenlake.sources.sinks import event_table_name


def create_event_views(spark: SparkSession, root: str, stream_id: str = MAIN_STREAM) -> list[str]:
    """Offer the live rows of every event table to SQL, and return the views' names.

    Views are named like the tables; ``transfers_raw`` is a second name of the
    Transfer table, and ``active_balance_stats`` holds the daily statistics.
    An event without rows still has its view and columns.
    """
    ctx = TokenContext.load(spark, root, stream_id)
    live = live_logs(ctx)
    views = {"active_balance_stats": active_balance_stats(spark, root)}
    for spec in ctx.specs:
        rows = typed_events(live, spec).select(*[name for name, _ in META_DDL], *spec.column_names(), F.lit(1).cast("tinyint").alias("sign"))
        views[event_table_name(ctx.stream.table_prefix, spec.name)] = rows
        if spec.name == "Transfer":
            views["transfers_raw"] = rows
    for name, rows in views.items():
        rows.createOrReplaceTempView(name)
    return sorted(views)


def query_events(spark: SparkSession, root: str, statement: str) -> DataFrame:
    """The result of a user's SQL ``statement`` over the event tables."""
    create_event_views(spark, root)
    return spark.sql(statement)


def all_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the Transfer table, asked for in SQL."""
    return query_events(spark, root, "select * from transfers_raw")


ALL_TRANSFERS_SQL = f"""WITH {duck.live_mainnet_ctes()}, tr AS ({duck.transfer_rows()})
SELECT block_number, transaction_hash, contract, log_index, timestamp, "from", "to", v::VARCHAR AS value, 1::TINYINT AS sign FROM tr"""
