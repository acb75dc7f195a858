"""The live event set of a watched token, as a batch view over landed data.

This is what the indexer's tables hold once collapsed: for a mainnet stream,
logs of the watched contract at or above its start block whose first topic is
a registered event, that decode, that no fork signal retracts, one per log
position ``(block_number, log_index)`` with the last-landed copy winning. For
an L2 stream the unit of replacement is the block: per block number the
unretracted block row received last, and its valid logs.

Plan shape: parquet scan with the topic and block predicates pushed down and
only the needed columns read, one narrow stage that filters, routes and
checks validity, then one shuffle on the log position (or block number) to
pick the winning copy. Decoding runs after that shuffle, on winners only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake.functions import columns as C
from tokenlake.operators import decode as D
from tokenlake.operators.logs import contract_match, flatten_blocks, latest_per
from tokenlake.operators.rollback import drop_retracted
from tokenlake.sources import tables
from tokenlake.sources.config import (
    EventSpec,
    Signal,
    Stream,
    load_event_specs,
    load_signals,
    load_stream,
)

MAINNET = "ethereum-mainnet"
L2 = "base-mainnet"
NETWORK_TABLES = {MAINNET: "chain_logs", L2: "chain_blocks"}
MAIN_STREAM = "token_events"
L2_STREAM = "token_events_l2"

META = ["block_number", "log_index", "transaction_hash", "contract", "timestamp"]


@dataclass
class TokenContext:
    """Configuration of one watched stream, read once from the control tables."""

    spark: SparkSession
    root: str
    stream: Stream
    specs: list[EventSpec]
    signals: list[Signal]
    # Addresses to read instead of the stream's own contract; an empty list reads every contract.
    contracts: list[str] | None = None

    @classmethod
    def load(cls, spark: SparkSession, root: str, stream_id: str = MAIN_STREAM, events: list[str] | None = None):
        stream = load_stream(spark, root, stream_id)
        return cls(spark, root, stream, load_event_specs(spark, root, events), load_signals(spark, root, stream.network))

    @classmethod
    def of_contracts(cls, spark: SparkSession, root: str, contracts: list[str], table_prefix: str = "evt"):
        """The registered events of several mainnet contracts, or of every one if none is given, from the first block on."""
        stream = Stream(table_prefix, MAINNET, "", 0, table_prefix)
        return cls(spark, root, stream, load_event_specs(spark, root), load_signals(spark, root, MAINNET), list(contracts))

    def spec(self, name: str) -> EventSpec:
        for s in self.specs:
            if s.name == name:
                return s
        raise KeyError(name)


def network_table(network: str) -> str:
    """Dataset read for a network; the name is required and never defaulted."""
    if network not in NETWORK_TABLES:
        raise ValueError(f"unknown network {network!r}; expected one of {sorted(NETWORK_TABLES)}")
    return NETWORK_TABLES[network]


def landed_candidates(ctx: TokenContext, logs: DataFrame | None = None) -> DataFrame:
    """Landed rows of the watched contract at or above its start block with a registered topic.

    Adds ``arrival``, ``event_name`` and ``reason`` (null when the log decodes).
    """
    if logs is None:
        logs = tables.chain_logs(ctx.spark, ctx.root)
    if ctx.contracts is not None:
        # Contracts outside the watched list are only as good as their topics.
        logs = logs.withColumn("topic0", F.get("topics", F.lit(0)))
    df = logs.where(
        D.topic_filter(F.col("topic0"), ctx.specs)
        & (F.col("block_number") >= F.lit(ctx.stream.from_block))
        & contract_match(F.col("address"), [ctx.stream.contract] if ctx.contracts is None else ctx.contracts)
    ).withColumn("arrival", F.col("landed_at"))
    return df.transform(D.with_routing(ctx.specs))


def live_mainnet_logs(ctx: TokenContext, logs: DataFrame | None = None) -> DataFrame:
    """Valid, unretracted candidates, one per log position, last landed winning."""
    df = landed_candidates(ctx, logs).where(F.col("reason").isNull())
    df = drop_retracted(df, ctx.signals, "arrival", "block_timestamp")
    return latest_per(df, ["block_number", "log_index"], [F.col("arrival").desc()])


def live_blocks(ctx: TokenContext, blocks: DataFrame | None = None) -> DataFrame:
    """Per block number, the unretracted block row received last; of several, that with most logs, then most transactions."""
    if blocks is None:
        blocks = tables.chain_blocks(ctx.spark, ctx.root)
    df = blocks.withColumn("__number", F.col("header.number")).withColumn("__time", F.col("header.timestamp"))
    df = drop_retracted(df, ctx.signals, "received_at", "__time")
    order = [F.col("received_at").desc(), *[F.greatest(F.coalesce(F.size(c), F.lit(0)), F.lit(0)).desc() for c in ("logs", "transactions")]]
    return latest_per(df, ["__number"], order).drop("__number", "__time")


def l2_candidates(ctx: TokenContext, blocks: DataFrame, with_transaction: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    flat = flatten_blocks(blocks, with_transaction, keep).withColumn("arrival", F.col("received_at"))
    df = flat.where(
        D.topic_filter(F.col("topic0"), ctx.specs)
        & (F.col("block_number") >= F.lit(ctx.stream.from_block))
        & contract_match(F.col("address"), [ctx.stream.contract])
    )
    return df.transform(D.with_routing(ctx.specs))


def live_l2_logs(ctx: TokenContext, blocks: DataFrame | None = None) -> DataFrame:
    """Valid logs of the watched contract in the winning version of each block."""
    return l2_candidates(ctx, live_blocks(ctx, blocks)).where(F.col("reason").isNull())


def live_logs(ctx: TokenContext) -> DataFrame:
    if ctx.stream.network == MAINNET:
        return live_mainnet_logs(ctx)
    if ctx.stream.network == L2:
        return live_l2_logs(ctx)
    network_table(ctx.stream.network)
    raise AssertionError


def with_metadata(df: DataFrame) -> DataFrame:
    return df.withColumn("contract", F.lower(F.col("address"))).withColumn(
        "timestamp", C.block_timestamp(F.col("block_timestamp"))
    )


def generic_events(logs: DataFrame, specs: list[EventSpec]) -> DataFrame:
    """event_name, metadata and the args map of each routed, valid log."""
    df = with_metadata(logs).transform(D.with_args(specs))
    return df.select("event_name", *META, "args")


def typed_events(logs: DataFrame, spec: EventSpec, extra: list[str] | None = None) -> DataFrame:
    """Rows of one event with a text column per parameter (event-table names)."""
    df = with_metadata(logs.where(F.col("event_name") == spec.name)).transform(D.with_params(spec))
    return df.select(*META, *(extra or []), *spec.column_names())


def token_events(spark: SparkSession, root: str, stream_id: str = MAIN_STREAM) -> DataFrame:
    """All live events of a watched stream in generic form (event_name, metadata, args)."""
    ctx = TokenContext.load(spark, root, stream_id)
    return generic_events(live_logs(ctx), ctx.specs)


def event_rows(spark: SparkSession, root: str, event: str, stream_id: str = MAIN_STREAM) -> DataFrame:
    """Live rows of one event of a watched stream, typed."""
    ctx = TokenContext.load(spark, root, stream_id)
    return typed_events(live_logs(ctx), ctx.spec(event))


def transfers(spark: SparkSession, root: str, stream_id: str = MAIN_STREAM) -> DataFrame:
    """Live Transfer rows: block_number, log_index, transaction_hash, contract, timestamp, from, to, value."""
    return event_rows(spark, root, "Transfer", stream_id)
