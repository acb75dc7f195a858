"""Readers for the landed chain tables, always with an explicit schema.

Every table lives under one root folder as ``<root>/<name>.parquet`` (a file
or a folder of parquet files). Schemas are fixed: nothing is inferred, so a
stream and a batch job over the same landing zone agree on types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHAIN_LOGS = T.StructType(
    [
        T.StructField("block_number", T.LongType()),
        T.StructField("block_hash", T.StringType()),
        T.StructField("block_timestamp", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("topic0", T.StringType()),
        T.StructField("topics", T.ArrayType(T.StringType())),
        T.StructField("data", T.StringType()),
        T.StructField("transaction_hash", T.StringType()),
        T.StructField("log_index", T.IntegerType()),
        T.StructField("transaction_index", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

CHAIN_TXS = T.StructType(
    [
        T.StructField("block_number", T.LongType()),
        T.StructField("block_hash", T.StringType()),
        T.StructField("transaction_index", T.IntegerType()),
        T.StructField("transaction_hash", T.StringType()),
        T.StructField("from", T.StringType()),
        T.StructField("to", T.StringType()),
        T.StructField("sighash", T.StringType()),
        T.StructField("input", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

BLOCK_LOG = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("topics", T.ArrayType(T.StringType())),
        T.StructField("data", T.StringType()),
        T.StructField("transactionHash", T.StringType()),
        T.StructField("logIndex", T.IntegerType()),
        T.StructField("transactionIndex", T.IntegerType()),
    ]
)

BLOCK_TX = T.StructType(
    [
        T.StructField("from", T.StringType()),
        T.StructField("to", T.StringType()),
        T.StructField("hash", T.StringType()),
        T.StructField("sighash", T.StringType()),
    ]
)

CHAIN_BLOCKS = T.StructType(
    [
        T.StructField(
            "header",
            T.StructType(
                [
                    T.StructField("number", T.LongType()),
                    T.StructField("hash", T.StringType()),
                    T.StructField("timestamp", T.LongType()),
                ]
            ),
        ),
        T.StructField("logs", T.ArrayType(BLOCK_LOG)),
        T.StructField("transactions", T.ArrayType(BLOCK_TX)),
        T.StructField("received_at", T.TimestampType()),
    ]
)

FORK_SIGNALS = T.StructType(
    [
        T.StructField("signal_id", T.LongType()),
        T.StructField("network", T.StringType()),
        T.StructField("signaled_at", T.TimestampType()),
        T.StructField("rollback_timestamp", T.LongType()),
        T.StructField("rollback_block", T.LongType()),
    ]
)

EVENT_SPECS = T.StructType(
    [
        T.StructField("event_name", T.StringType()),
        T.StructField("topic0", T.StringType()),
        T.StructField("signature", T.StringType()),
        T.StructField(
            "params",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("name", T.StringType()),
                        T.StructField("type", T.StringType()),
                        T.StructField("indexed", T.BooleanType()),
                    ]
                )
            ),
        ),
    ]
)

FUNCTION_SPECS = T.StructType(
    [
        T.StructField("selector", T.StringType()),
        T.StructField("function_name", T.StringType()),
        T.StructField("signature", T.StringType()),
        T.StructField(
            "args",
            T.ArrayType(
                T.StructType([T.StructField("name", T.StringType()), T.StructField("type", T.StringType())])
            ),
        ),
    ]
)

WATCHED_CONTRACTS = T.StructType(
    [
        T.StructField("stream_id", T.StringType()),
        T.StructField("network", T.StringType()),
        T.StructField("contract", T.StringType()),
        T.StructField("from_block", T.LongType()),
        T.StructField("table_prefix", T.StringType()),
    ]
)

STATE_PROBES = T.StructType(
    [
        T.StructField("probe_id", T.LongType()),
        T.StructField("network", T.StringType()),
        T.StructField("contract", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("block_number", T.LongType()),
    ]
)

CONTRACT_ACCOUNTS = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("network", T.StringType()),
        T.StructField("address", T.StringType()),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "chain_logs": CHAIN_LOGS,
    "chain_txs": CHAIN_TXS,
    "chain_blocks": CHAIN_BLOCKS,
    "fork_signals": FORK_SIGNALS,
    "event_specs": EVENT_SPECS,
    "function_specs": FUNCTION_SPECS,
    "watched_contracts": WATCHED_CONTRACTS,
    "state_probes": STATE_PROBES,
    "contract_accounts": CONTRACT_ACCOUNTS,
    "events": EVENTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def chain_logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chain_logs")


def chain_txs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chain_txs")


def chain_blocks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chain_blocks")
