"""Row-level operators on landed logs: filters, flattening and version choice.

The flat log shape used throughout is the ``chain_logs`` layout plus an
``arrival`` timestamp (``landed_at`` for landed logs, ``received_at`` for
streamed blocks). Everything here is narrow (no shuffle) except
:func:`latest_per`, which shuffles once on its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FLAT_COLUMNS = (
    "block_number",
    "block_hash",
    "block_timestamp",
    "address",
    "topic0",
    "topics",
    "data",
    "transaction_hash",
    "log_index",
    "transaction_index",
)


def contract_match(address: Column, contracts: Sequence[str]) -> Column:
    """Address equals one of ``contracts`` ignoring case; an empty list keeps everything."""
    wanted = sorted({c.lower() for c in contracts})
    if not wanted:
        return F.lit(True)
    return F.lower(address).isin(wanted)


def filter_contracts(df: DataFrame, contracts: Sequence[str] | str, address: str = "address") -> DataFrame:
    if isinstance(contracts, str):
        contracts = [contracts]
    return df.where(contract_match(F.col(address), contracts))


def filter_block_range(df: DataFrame, from_block: int, block: str = "block_number") -> DataFrame:
    """Keep blocks at or above the start height (inclusive)."""
    return df.where(F.col(block) >= F.lit(from_block))


def flatten_blocks(blocks: DataFrame, with_transaction: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Nested blocks to one row per log, header fields carried along; null or empty logs give none.

    With ``with_transaction`` a struct ``transaction`` holds the first of the
    block's transactions that has the log's hash, null when it has none.
    ``keep`` names further columns of ``blocks`` to carry along.
    """
    sent = F.get(F.filter("transactions", lambda t: t["hash"] == F.col("log.transactionHash")), F.lit(0)).alias("transaction")
    return blocks.select(
        F.col("header.number").alias("block_number"),
        F.col("header.hash").alias("block_hash"),
        F.col("header.timestamp").alias("block_timestamp"),
        F.col("received_at"),
        *keep,
        *([F.col("transactions")] if with_transaction else []),
        F.explode("logs").alias("log"),
    ).select(
        "block_number",
        "block_hash",
        "block_timestamp",
        F.col("log.address").alias("address"),
        F.get(F.col("log.topics"), 0).alias("topic0"),
        F.col("log.topics").alias("topics"),
        F.col("log.data").alias("data"),
        F.col("log.transactionHash").alias("transaction_hash"),
        F.col("log.logIndex").alias("log_index"),
        F.col("log.transactionIndex").alias("transaction_index"),
        "received_at",
        *keep,
        *([sent] if with_transaction else []),
    )


def latest_per(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order`` (e.g. latest arrival first).

    A ``row_number() = 1`` filter, which Spark plans with a partial group
    limit before the shuffle, so repeated rows are cut down map-side.
    Keys here are log positions or block numbers, which hold a handful of
    copies each, so no group is large.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")
