"""Transactions: naming the called function, decoding call arguments, joining events to their transactions.

Function selectors come from the function specs (control data). They are
turned into a literal map, so labelling a transaction is a map lookup inside
the scan stage rather than a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake.functions import columns as C
from tokenlake.functions import wide as W
from tokenlake.operators.logs import contract_match, latest_per
from tokenlake.plans import duck
from tokenlake.plans.events import L2_STREAM, MAIN_STREAM, TokenContext, generic_events, l2_candidates, live_blocks, live_logs
from tokenlake.plans.state import events_of
from tokenlake.sources import tables
from tokenlake.sources.config import FunctionSpec, load_function_specs, load_stream

HEX_INPUT = r"^0x[0-9a-fA-F]*\z"


def selector_names(specs: Sequence[FunctionSpec]) -> Column:
    pairs = []
    for s in specs:
        pairs += [F.lit(s.selector.lower()), F.lit(s.name)]
    return F.create_map(*pairs)


def function_name(sighash: Column, specs: Sequence[FunctionSpec]) -> Column:
    """Function whose selector equals ``sighash`` ignoring case; null when unknown or null."""
    return F.element_at(selector_names(specs), F.lower(sighash))


def distinct_transactions(txs: DataFrame, keys: Sequence[str] = ("transaction_hash",), first: bool = False) -> DataFrame:
    """One row per transaction key; the last-landed copy, or the first with ``first``."""
    order = F.col("landed_at").asc() if first else F.col("landed_at").desc()
    return latest_per(txs, list(keys), [order])


def label_transactions(spark: SparkSession, root: str) -> DataFrame:
    specs = load_function_specs(spark, root)
    txs = distinct_transactions(tables.chain_txs(spark, root).select("transaction_hash", "block_number", "sighash", "landed_at"))
    return txs.select("transaction_hash", "block_number", "sighash", function_name(F.col("sighash"), specs).alias("function_name"))


def _word(input_col: Column, i) -> Column:
    """Argument word i (0-based, after the 4-byte selector): 64 hex digits."""
    if isinstance(i, int):
        return F.substring(input_col, 11 + 64 * i, 64)
    return input_col.substr(F.lit(11) + F.lit(64) * i, F.lit(64))


def _small_uint(word: Column) -> Column:
    """A word's value as a long when it is below 16**12, else null (no offset or length can be larger)."""
    return F.when(F.regexp_like(word, F.lit("^0{52}")), F.conv(F.substring(word, 53, 12), 16, 10).cast("long"))


def _array_layout(input_col: Column, head: int) -> tuple[Column, Column, Column]:
    """(first element word index, element count, valid) of a bytes32[] whose offset is at head word ``head``."""
    offset = _small_uint(_word(input_col, head))
    start = (offset / F.lit(32)).cast("long")
    count = _small_uint(_word(input_col, start))
    words_in = ((F.length(input_col) - F.lit(10)) / F.lit(64)).cast("long")
    valid = (
        offset.isNotNull()
        & (F.pmod(offset, F.lit(32)) == 0)
        & (words_in >= start + 1)
        & count.isNotNull()
        & (words_in >= start + 1 + count)
    )
    return start + 1, count, F.coalesce(valid, F.lit(False))


def _bytes32_list(input_col: Column, first: Column, count: Column) -> Column:
    elems = F.transform(
        F.sequence(F.lit(0).cast("long"), count - 1),
        lambda j: F.concat(F.lit("0x"), F.lower(input_col.substr(F.lit(11) + F.lit(64) * (first + j), F.lit(64)))),
    )
    return F.when(count == 0, F.lit("")).otherwise(F.array_join(elems, ","))


def decode_calls(spark: SparkSession, root: str, functions: Sequence[str] | None = None) -> DataFrame:
    """Arguments of watched-token transactions calling a known state-changing function, as a name -> value map.

    ``functions`` restricts the calls to those of the named functions.
    """
    stream = load_stream(spark, root, MAIN_STREAM)
    specs = [s for s in load_function_specs(spark, root) if functions is None or s.name in functions]
    txs = tables.chain_txs(spark, root).select("transaction_hash", "block_number", "from", "to", "input", "landed_at")
    txs = txs.where(contract_match(F.col("to"), [stream.contract])).withColumn(
        "function_name", function_name(F.substring("input", 1, 10), specs)
    )
    txs = distinct_transactions(txs.where(F.col("function_name").isNotNull()))
    inp = F.col("input")
    uint_heads = sorted({i for s in specs for i, a in enumerate(s.args) if a.type.startswith("uint")})
    for i in uint_heads:
        txs = txs.transform(W.with_hex_decimal(f"__u{i}", _word(inp, i)))
    hex_ok = F.coalesce(F.regexp_like(inp, F.lit(HEX_INPUT)), F.lit(False))
    words_in = (F.length(inp) - F.lit(10)) / F.lit(64)
    args_expr = F.lit(None).cast("map<string,string>")
    valid_expr = F.lit(False)
    for s in reversed(specs):
        valid = hex_ok & (words_in >= F.lit(len(s.args)))
        pairs = []
        for i, a in enumerate(s.args):
            w = _word(inp, i)
            if a.type == "address":
                v = C.word_to_address(w)
            elif a.type.startswith("uint"):
                v = F.col(f"__u{i}")
            elif a.type == "bytes32":
                v = C.word_to_bytes32(w)
            elif a.type == "bool":
                v = C.word_to_bool(w)
            elif a.type == "bytes32[]":
                first, count, ok = _array_layout(inp, i)
                valid = valid & ok
                v = F.when(ok, _bytes32_list(inp, first, count))
            else:
                raise ValueError(a.type)
            pairs += [F.lit(a.name), v]
        m = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")
        is_fn = F.col("function_name") == F.lit(s.name)
        args_expr = F.when(is_fn, m).otherwise(args_expr)
        valid_expr = F.when(is_fn, valid).otherwise(valid_expr)
    out = txs.where(valid_expr).select(
        "transaction_hash", "block_number", F.lower("from").alias("sender"), "function_name", args_expr.alias("args")
    )
    return out


def logs_with_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every live watched-token event with the sender, callee and selector of its transaction (null if missing)."""
    ctx = TokenContext.load(spark, root)
    ev = generic_events(live_logs(ctx), ctx.specs).select("block_number", "log_index", "event_name", "transaction_hash")
    txs = distinct_transactions(
        tables.chain_txs(spark, root).select("block_number", "transaction_hash", "from", "to", "sighash", "landed_at"),
        ["block_number", "transaction_hash"],
    )
    j = ev.join(txs, ["block_number", "transaction_hash"], "left")
    return j.select(
        "block_number",
        "log_index",
        "event_name",
        "transaction_hash",
        F.lower("from").alias("tx_from"),
        F.lower("to").alias("tx_to"),
        F.lower("sighash").alias("sighash"),
    )


def l2_events_with_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every live event of the L2 token with its transaction's sender, callee and function, null when its block lacks it."""
    ctx = TokenContext.load(spark, root, L2_STREAM)
    events = l2_candidates(ctx, live_blocks(ctx), with_transaction=True).where(F.col("reason").isNull())
    return events.select(
        "block_number",
        "log_index",
        "event_name",
        "transaction_hash",
        F.lower("transaction.from").alias("tx_from"),
        F.lower("transaction.to").alias("tx_to"),
        F.lower("transaction.sighash").alias("sighash"),
        function_name(F.col("transaction.sighash"), load_function_specs(spark, root)).alias("function_name"),
    )


def transfers_by_function(spark: SparkSession, root: str) -> DataFrame:
    """Live watched-token transfers grouped by the function their transaction called ('unknown' if none)."""
    specs = load_function_specs(spark, root)
    tr = events_of(spark, root, "Transfer")
    txs = distinct_transactions(
        tables.chain_txs(spark, root).select("block_number", "transaction_hash", "sighash", "landed_at"),
        ["block_number", "transaction_hash"],
    )
    j = tr.join(txs, ["block_number", "transaction_hash"], "left").withColumn(
        "function_name", F.coalesce(function_name(F.col("sighash"), specs), F.lit("unknown"))
    )
    agg = j.groupBy("function_name").agg(
        F.count(F.lit(1)).alias("transfers"),
        *[F.sum(p).alias(f"_l{i}") for i, p in enumerate(W.limbs(F.col("value")))],
        F.countDistinct("from").alias("senders"),
    )
    return agg.transform(W.with_rendered("volume", W.limb_cols("_l"))).select("function_name", "transfers", "volume", "senders")


def function_calls_daily(spark: SparkSession, root: str) -> DataFrame:
    """Calls of each watched-token function per day of first landing, with distinct callers."""
    stream = load_stream(spark, root, MAIN_STREAM)
    specs = load_function_specs(spark, root)
    txs = tables.chain_txs(spark, root).select("transaction_hash", "from", "to", "sighash", "landed_at")
    txs = distinct_transactions(txs.where(contract_match(F.col("to"), [stream.contract])), first=True)
    return txs.groupBy(
        C.utc_day(F.col("landed_at")).alias("day"),
        F.coalesce(function_name(F.col("sighash"), specs), F.lit("unknown")).alias("function_name"),
    ).agg(F.count(F.lit(1)).alias("calls"), F.countDistinct(F.lower("from")).alias("callers"))


# DuckDB statement of label_transactions, for cross-checking.
LABEL_TRANSACTIONS_SQL = """WITH one AS (
  SELECT * FROM chain_txs QUALIFY row_number() OVER (PARTITION BY transaction_hash ORDER BY landed_at DESC) = 1)
SELECT one.transaction_hash, one.block_number, one.sighash, f.function_name
FROM one LEFT JOIN function_specs f ON lower(one.sighash) = lower(f.selector)"""
FUNCTION_CALLS_DAILY_SQL = """WITH one AS (
  SELECT * FROM chain_txs
  WHERE lower("to") = (SELECT lower(contract) FROM watched_contracts WHERE stream_id = 'token_events')
  QUALIFY row_number() OVER (PARTITION BY transaction_hash ORDER BY landed_at) = 1)
SELECT landed_at::DATE AS day, coalesce(f.function_name, 'unknown') AS function_name,
       count(*) AS calls, count(DISTINCT lower(one."from")) AS callers
FROM one LEFT JOIN function_specs f ON lower(one.sighash) = lower(f.selector) GROUP BY 1, 2"""
L2_EVENTS_WITH_TRANSACTIONS_SQL = f"""WITH {duck.live_l2_ctes()},
sent AS (
  SELECT live.*, list_filter(blk.transactions, lambda t: t.hash = live.transaction_hash)[1] AS t
  FROM live JOIN blk ON blk.header.number = live.block_number)
SELECT block_number, log_index, event_name, transaction_hash, lower(t."from"), lower(t."to"), lower(t.sighash),
       (SELECT function_name FROM function_specs f WHERE lower(f.selector) = lower(t.sighash))
FROM sent"""
