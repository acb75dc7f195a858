"""Decode-level jobs: typed event tables, generic decoding, rejects, routing and filters.

These read landed logs as they are, before any rollback, so each distinct
log version ``(block_hash, log_index)`` appears once, orphaned versions
included. The watched token comes from the ``token_events`` stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake.functions import columns as C
from tokenlake.functions import wide as W
from tokenlake.operators import decode as D
from tokenlake.operators.logs import contract_match, flatten_blocks, latest_per
from tokenlake.plans import duck
from tokenlake.plans.events import MAIN_STREAM, NETWORK_TABLES, TokenContext, network_table, with_metadata
from tokenlake.sources import tables
from tokenlake.sources.config import load_event_specs, load_streams, snake_case_col
from tokenlake.sources.workspace import fresh_dir

VERSION_KEY = ["block_hash", "log_index"]


def _one_per_version(df: DataFrame) -> DataFrame:
    return latest_per(df, VERSION_KEY, [F.col("landed_at").desc()])


def watched_versions(ctx: TokenContext, events: list[str] | None = None) -> DataFrame:
    """Valid logs of the watched contract, any block, one per version, with event_name."""
    specs = [s for s in ctx.specs if events is None or s.name in events]
    logs = tables.chain_logs(ctx.spark, ctx.root)
    df = logs.where(D.topic_filter(F.col("topic0"), specs) & contract_match(F.col("address"), [ctx.stream.contract]))
    df = df.transform(D.with_routing(specs)).where(F.col("reason").isNull())
    return _one_per_version(df)


def decode_event(spark: SparkSession, root: str, event: str) -> DataFrame:
    """Every landed version of one event of the watched token, typed, with sign 1."""
    ctx = TokenContext.load(spark, root, MAIN_STREAM)
    spec = ctx.spec(event)
    df = with_metadata(watched_versions(ctx, [event])).transform(D.with_params(spec))
    return df.select(
        "block_number",
        "block_hash",
        "log_index",
        "transaction_hash",
        "contract",
        "timestamp",
        *spec.column_names(),
        F.lit(1).cast("tinyint").alias("sign"),
    )


def decode_transfer(spark: SparkSession, root: str) -> DataFrame:
    return decode_event(spark, root, "Transfer")


def decode_approval(spark: SparkSession, root: str) -> DataFrame:
    return decode_event(spark, root, "Approval")


def decode_claim(spark: SparkSession, root: str) -> DataFrame:
    return decode_event(spark, root, "Claim")


def decode_delegate_changed(spark: SparkSession, root: str) -> DataFrame:
    return decode_event(spark, root, "DelegateChanged")


def decode_delegate_votes_changed(spark: SparkSession, root: str) -> DataFrame:
    return decode_event(spark, root, "DelegateVotesChanged")


def decode_merkle_root_changed(spark: SparkSession, root: str) -> DataFrame:
    return decode_event(spark, root, "MerkleRootChanged")


def decode_ownership_transferred(spark: SparkSession, root: str) -> DataFrame:
    return decode_event(spark, root, "OwnershipTransferred")


def decode_events(spark: SparkSession, root: str) -> DataFrame:
    """Logs of every contract decoded against every event spec, in generic form."""
    specs = load_event_specs(spark, root)
    logs = tables.chain_logs(spark, root).where(D.topic_filter(F.col("topic0"), specs))
    df = logs.transform(D.with_routing(specs)).where(F.col("reason").isNull())
    df = with_metadata(_one_per_version(df)).transform(D.with_args(specs))
    return df.select(
        "event_name", "block_number", "block_hash", "log_index", "transaction_hash", "contract", "timestamp", "args"
    )


def decode_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the registered-topic logs of the watched token (from its start block) that do not decode, and return them."""
    ctx = TokenContext.load(spark, root, MAIN_STREAM)
    from tokenlake.plans.events import landed_candidates

    df = landed_candidates(ctx).where(F.col("reason").isNotNull())
    rejects = _one_per_version(df).select(
        "block_number", "block_hash", "log_index", "transaction_hash", "event_name", "reason"
    )
    path = f"{out or fresh_dir(spark, 'rejects')}/{ctx.stream.table_prefix}_rejects"
    rejects.write.parquet(path)
    return spark.read.schema(rejects.schema).parquet(path)


def uint256_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct amount word of valid watched Transfer and Approval logs, in base 10."""
    ctx = TokenContext.load(spark, root, MAIN_STREAM)
    specs = [s for s in ctx.specs if s.name in ("Transfer", "Approval")]
    logs = tables.chain_logs(spark, root).where(
        D.topic_filter(F.col("topic0"), specs) & contract_match(F.col("address"), [ctx.stream.contract])
    )
    words = (
        logs.transform(D.with_routing(specs))
        .where(F.col("reason").isNull())
        .select(F.lower(C.data_word(F.col("data"), 0)).alias("word"))
        .distinct()
    )
    out = words.transform(W.with_hex_decimal("value", F.col("word")))
    return out.select(
        "word", "value", F.length("value").cast("int").alias("digits"), W.fits_decimal38(F.col("value")).alias("fits_decimal38")
    )


def route_events(spark: SparkSession, root: str) -> DataFrame:
    """How the watched token's distinct logs route: per event (routed, rejected) and 'unknown'."""
    ctx = TokenContext.load(spark, root, MAIN_STREAM)
    logs = tables.chain_logs(spark, root).where(contract_match(F.col("address"), [ctx.stream.contract]))
    df = _one_per_version(logs.withColumn("first_topic", F.get("topics", 0)).transform(D.with_routing(ctx.specs, "first_topic")))
    return df.groupBy(F.coalesce("event_name", F.lit("unknown")).alias("route")).agg(
        F.count(F.lit(1)).alias("routed"), F.count("reason").alias("rejected")
    )


def filter_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Landed logs of every watched contract, matched ignoring case, rows unchanged."""
    contracts = [s.contract for s in load_streams(spark, root).values()]
    return tables.chain_logs(spark, root).where(contract_match(F.col("address"), contracts))


def filter_topics(spark: SparkSession, root: str) -> DataFrame:
    """Landed logs of the watched contract whose first topic is registered, with the event name."""
    ctx = TokenContext.load(spark, root, MAIN_STREAM)
    first = F.get("topics", 0)
    # topic0 repeats the first topic but can be missing; it lets the scan skip most rows.
    possible = D.topic_filter(F.col("topic0"), ctx.specs) | F.col("topic0").isNull()
    df = tables.chain_logs(spark, root).where(
        possible & D.topic_filter(first, ctx.specs) & contract_match(F.col("address"), [ctx.stream.contract])
    )
    return df.select(
        "block_number",
        "block_hash",
        "log_index",
        "transaction_hash",
        "topic0",
        "landed_at",
        D.route(first, ctx.specs).alias("event_name"),
    )


def filter_block_range(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the watched contract an indexer starting at its configured block keeps and drops."""
    ctx = TokenContext.load(spark, root, MAIN_STREAM)
    df = tables.chain_logs(spark, root).where(contract_match(F.col("address"), [ctx.stream.contract]))
    kept = F.col("block_number") >= F.lit(ctx.stream.from_block)
    agg = df.agg(
        F.count(F.when(kept, 1)).alias("kept_rows"),
        F.min(F.when(kept, F.col("block_number"))).alias("kept_min"),
        F.max(F.when(kept, F.col("block_number"))).alias("kept_max"),
        F.count(F.when(~kept, 1)).alias("dropped_rows"),
        F.min(F.when(~kept, F.col("block_number"))).alias("dropped_min"),
        F.max(F.when(~kept, F.col("block_number"))).alias("dropped_max"),
    )
    return agg.select(
        F.inline(
            F.array(
                F.struct(F.lit("kept").alias("side"), F.col("kept_rows").alias("rows"), F.col("kept_min").alias("min_block"), F.col("kept_max").alias("max_block")),
                F.struct(F.lit("dropped").alias("side"), F.col("dropped_rows").alias("rows"), F.col("dropped_min").alias("min_block"), F.col("dropped_max").alias("max_block")),
            )
        )
    )


def flatten_logs(spark: SparkSession, root: str) -> DataFrame:
    """Every log element of every streamed block row, with the block's header fields."""
    return flatten_blocks(tables.chain_blocks(spark, root))


def scan_network(spark: SparkSession, root: str, network: str) -> DataFrame:
    """What the indexer reads from one named network's dataset, per watched stream of that network.

    One pass: a single aggregate counts distinct blocks and, with conditional
    aggregates, each stream's log rows and block range.
    """
    table = network_table(network)
    streams = [s for s in load_streams(spark, root).values() if s.network == network]
    if not streams:
        raise ValueError(f"no watched stream reads {network}")
    if table == "chain_logs":
        rows = tables.chain_logs(spark, root).select("block_number", "address")
    else:
        rows = tables.chain_blocks(spark, root).select(
            F.col("header.number").alias("block_number"), F.explode_outer("logs.address").alias("address")
        )
    aggs = [F.countDistinct("block_number").alias("blocks")]
    for i, s in enumerate(streams):
        hit = contract_match(F.col("address"), [s.contract])
        aggs += [
            F.count(F.when(hit, 1)).alias(f"logs{i}"),
            F.min(F.when(hit, F.col("block_number"))).alias(f"first{i}"),
            F.max(F.when(hit, F.col("block_number"))).alias(f"last{i}"),
        ]
    one = rows.agg(*aggs)
    per_stream = [
        F.struct(
            F.lit(network).alias("network"),
            F.lit(s.stream_id).alias("stream_id"),
            F.col("blocks").alias("blocks"),
            F.col(f"logs{i}").alias("logs"),
            F.col(f"first{i}").alias("first_block"),
            F.col(f"last{i}").alias("last_block"),
        )
        for i, s in enumerate(streams)
    ]
    return one.select(F.inline(F.array(*per_stream)))


def scan_networks(spark: SparkSession, root: str) -> DataFrame:
    """scan_network for the network of every watched stream."""
    networks = sorted({s.network for s in load_streams(spark, root).values() if s.network in NETWORK_TABLES})
    out = None
    for n in networks:
        part = scan_network(spark, root, n)
        out = part if out is None else out.unionByName(part)
    return out


def snake_case_columns(spark: SparkSession, root: str) -> DataFrame:
    """Column names that event-table and call parameters get: snake_case of each declared name."""
    ev = tables.read_table(spark, root, "event_specs").select(
        F.lit("event").alias("source"), F.col("event_name").alias("owner"), F.posexplode("params").alias("pos", "p")
    )
    fn = tables.read_table(spark, root, "function_specs").select(
        F.lit("function").alias("source"), F.col("function_name").alias("owner"), F.posexplode("args").alias("pos", "p")
    )
    both = ev.select("source", "owner", "pos", F.col("p.name").alias("name")).unionByName(
        fn.select("source", "owner", "pos", F.col("p.name").alias("name"))
    )
    return both.select(
        "source",
        "owner",
        (F.col("pos") + 1).cast("int").alias("position"),
        "name",
        snake_case_col(F.col("name")).alias("snake"),
    )


# DuckDB statement of decode_transfer, for cross-checking.
DECODE_TRANSFER_SQL = f"""WITH cfg AS (SELECT lower(contract) AS c FROM watched_contracts WHERE stream_id = 'token_events'),
{duck.SPEC_CTE},
cand AS (
  SELECT l.*, s.n_idx, s.n_data FROM chain_logs l JOIN spec s ON l.topic0 = s.topic0
  WHERE s.event_name = 'Transfer' AND lower(l.address) = (SELECT c FROM cfg)),
valid AS (
  SELECT * FROM cand WHERE {duck.VALID_CONDITION}
  QUALIFY row_number() OVER (PARTITION BY block_hash, log_index ORDER BY landed_at DESC) = 1)
SELECT block_number, block_hash, log_index, transaction_hash, lower(address) AS contract,
       {duck.ts('block_timestamp')} AS timestamp, {duck.addr('topics[2]')} AS "from", {duck.addr('topics[3]')} AS "to",
       {duck.uint256(duck.word(0))}::VARCHAR AS value, 1::TINYINT AS sign
FROM valid"""
DECODE_REJECTS_SQL = f"""WITH cfg AS (
  SELECT lower(contract) AS c, from_block AS fb FROM watched_contracts WHERE stream_id = 'token_events'),
{duck.SPEC_CTE},
cand AS (
  SELECT l.*, s.event_name, s.n_idx, s.n_data FROM chain_logs l JOIN spec s ON l.topic0 = s.topic0
  WHERE lower(l.address) = (SELECT c FROM cfg) AND l.block_number >= (SELECT fb FROM cfg)),
why AS (
  SELECT *, CASE
      WHEN len(topics) <> 1 + n_idx THEN 'topic_count'
      WHEN NOT list_bool_and(list_transform(topics, lambda t: coalesce(regexp_full_match(t, '0x[0-9a-fA-F]{{64}}'), false)))
           OR NOT coalesce(regexp_full_match(data, '0x[0-9a-fA-F]*'), false) THEN 'bad_hex'
      WHEN length(data) < 2 + 64 * n_data THEN 'short_data' END AS reason
  FROM cand)
SELECT block_number, block_hash, log_index, transaction_hash, event_name, reason FROM why
WHERE reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY block_hash, log_index ORDER BY landed_at DESC) = 1"""
ROUTE_EVENTS_SQL = f"""WITH cfg AS (SELECT lower(contract) AS c FROM watched_contracts WHERE stream_id = 'token_events'),
{duck.SPEC_CTE},
one AS (
  SELECT * FROM chain_logs WHERE lower(address) = (SELECT c FROM cfg)
  QUALIFY row_number() OVER (PARTITION BY block_hash, log_index ORDER BY landed_at DESC) = 1),
r AS (SELECT one.*, spec.event_name, spec.n_idx, spec.n_data FROM one LEFT JOIN spec ON one.topics[1] = spec.topic0)
SELECT coalesce(event_name, 'unknown') AS route, count(*) AS routed,
       count(*) FILTER (WHERE event_name IS NOT NULL AND NOT ({duck.VALID_CONDITION})) AS rejected
FROM r GROUP BY 1"""
FILTER_BLOCK_RANGE_SQL = """WITH cfg AS (SELECT lower(contract) AS c, from_block AS fb FROM watched_contracts WHERE stream_id = 'token_events'),
r AS (SELECT block_number, block_number >= (SELECT fb FROM cfg) AS kept FROM chain_logs WHERE lower(address) = (SELECT c FROM cfg)),
sides AS (SELECT * FROM (VALUES ('kept', true), ('dropped', false)) t(side, kept))
SELECT sides.side, count(r.block_number) AS rows, min(r.block_number) AS min_block, max(r.block_number) AS max_block
FROM sides LEFT JOIN r ON r.kept = sides.kept GROUP BY sides.side"""
UINT256_AMOUNTS_SQL = f"""WITH cfg AS (SELECT lower(contract) AS c FROM watched_contracts WHERE stream_id = 'token_events'),
{duck.SPEC_CTE},
cand AS (
  SELECT l.*, s.n_idx, s.n_data FROM chain_logs l JOIN spec s ON l.topic0 = s.topic0
  WHERE s.event_name IN ('Transfer', 'Approval') AND lower(l.address) = (SELECT c FROM cfg)),
words AS (SELECT DISTINCT lower(substr(data, 3, 64)) AS word FROM cand WHERE {duck.VALID_CONDITION}),
v AS (SELECT word, {duck.uint256('word')}::VARCHAR AS value FROM words)
SELECT word, value, length(value)::INTEGER AS digits, length(value) <= 38 AS fits_decimal38 FROM v"""
