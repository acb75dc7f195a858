"""Any-contract ERC-20 indexing and the analytics that run over every token at once.

``index_erc20_all_contracts`` decodes Transfer and Approval of every contract
on mainnet (no contract or block filter), applies rollbacks, keeps one row
per log position, and writes two month-partitioned tables. The approximate
queries use Spark's HyperLogLog and percentile sketches, which merge
map-side, so a token or a day holding a third of all rows is summarised on
every mapper rather than collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake.functions import columns as C
from tokenlake.functions import wide as W
from tokenlake.operators import decode as D
from tokenlake.operators.logs import latest_per
from tokenlake.operators.rollback import drop_retracted
from tokenlake.operators.sequence import scalar
from tokenlake.plans.events import MAINNET
from tokenlake.sources import tables
from tokenlake.sources.config import ZERO_ADDRESS, load_event_specs, load_signals
from tokenlake.sources.sinks import with_month, write_monthly
from tokenlake.sources.workspace import fresh_dir

ERC20_EVENTS = ("Transfer", "Approval")
COLUMNS = ["event_name", "contract", "block_number", "log_index", "transaction_hash", "timestamp", "party_a", "party_b", "value"]


def _zero():
    return F.lit(ZERO_ADDRESS)


def erc20_events(spark: SparkSession, root: str) -> DataFrame:
    """Live Transfer and Approval rows of every mainnet contract, one per log position."""
    specs = load_event_specs(spark, root, list(ERC20_EVENTS))
    signals = load_signals(spark, root, MAINNET)
    logs = tables.chain_logs(spark, root).where(D.topic_filter(F.col("topic0"), specs))
    valid = logs.transform(D.with_routing(specs)).where(F.col("reason").isNull())
    live = latest_per(drop_retracted(valid, signals, "landed_at", "block_timestamp"), ["block_number", "log_index"], [F.col("landed_at").desc()])
    topics, data = F.col("topics"), F.col("data")
    out = live.transform(W.with_hex_decimal("value", C.data_word(data, 0)))
    return out.select(
        "event_name",
        F.lower("address").alias("contract"),
        "block_number",
        "log_index",
        "transaction_hash",
        C.block_timestamp(F.col("block_timestamp")).alias("timestamp"),
        C.word_to_address(C.topic_word(topics, 1)).alias("party_a"),
        C.word_to_address(C.topic_word(topics, 2)).alias("party_b"),
        "value",
    )


def index_erc20_all_contracts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write a table for each of the two events (month-partitioned, block-sorted) and return their rows."""
    out_dir = out_dir or fresh_dir(spark, "erc20")
    rows = with_month(erc20_events(spark, root))
    write_monthly(rows, out_dir, ["block_number", "log_index"], tables="event_name")
    return spark.read.schema(rows.schema).parquet(out_dir).select(*COLUMNS)


def _transfers(spark: SparkSession, root: str) -> DataFrame:
    return erc20_events(spark, root).where(F.col("event_name") == "Transfer")


def daily_transfer_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per contract and day: transfers, exact volume, distinct senders and receivers, mints and burns."""
    tr = _transfers(spark, root)
    agg = tr.groupBy("contract", C.utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("transfers"),
        *[F.sum(p).alias(f"_l{i}") for i, p in enumerate(W.limbs(F.col("value")))],
        F.countDistinct(F.when(F.col("party_a") != _zero(), F.col("party_a"))).alias("senders"),
        F.countDistinct(F.when(F.col("party_b") != _zero(), F.col("party_b"))).alias("receivers"),
        F.count(F.when(F.col("party_a") == _zero(), 1)).alias("mints"),
        F.count(F.when(F.col("party_b") == _zero(), 1)).alias("burns"),
    )
    agg = agg.transform(W.with_rendered("volume", W.limb_cols("_l")))
    return agg.select("contract", "day", "transfers", "volume", "senders", "receivers", "mints", "burns")


def approx_daily_active_wallets(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per day: HyperLogLog++ estimate of distinct wallets moving any ERC-20 token, exact transfer count."""
    tr = _transfers(spark, root).withColumn("day", C.utc_day(F.col("timestamp")))
    legs = tr.select("day", F.posexplode(F.array("party_a", "party_b")).alias("leg", "wallet"))
    return legs.groupBy("day").agg(
        F.approx_count_distinct(F.when(F.col("wallet") != _zero(), F.lower("wallet")), rsd).alias("wallets"),
        F.count(F.when(F.col("leg") == 0, 1)).alias("transfers"),
    )


def approx_holders_by_contract(spark: SparkSession, root: str, lg_size: int = 16) -> DataFrame:
    """Per contract: HyperLogLog estimate of distinct non-zero receivers, exact transfer count.

    A sketch starts as a short list and grows to at most ``2 ** lg_size`` registers (0.4 %
    standard error at 16), so the many contracts with few receivers cost little.
    """
    tr = _transfers(spark, root)
    return tr.groupBy("contract").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col("party_b") != _zero(), F.lower("party_b")), lg_size)).alias("receivers"),
        F.count(F.lit(1)).alias("transfers"),
    )


def heavy_hitter_senders(spark: SparkSession, root: str, k: int = 100, floor_share: float = 0.004) -> DataFrame:
    """Up to k senders with the most ERC-20 transfers, keeping only those with at least ``floor_share`` of all.

    Counts are exact: a per-sender count is a partial aggregate, so it costs
    one shuffle of (sender, count) pairs and a distributed top-k.
    """
    tr = _transfers(spark, root).where(F.col("party_a") != _zero())
    counts = tr.groupBy(F.col("party_a").alias("sender")).agg(F.count(F.lit(1)).alias("transfers"))
    total = scalar(tr.agg(F.count(F.lit(1))))
    top = counts.orderBy(F.col("transfers").desc(), F.col("sender")).limit(k)
    return top.where(F.col("transfers") >= F.lit(total * floor_share)).select("sender", "transfers")


def approx_amount_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Monthly p50, p90 and p99 of watched-token transfer amounts in whole tokens (value / 10**18)."""
    from tokenlake.plans.state import events_of

    tr = events_of(spark, root, "Transfer")
    amt = (W.to_double(F.col("value")) / F.lit(1e18)).alias("amount")
    return (
        tr.select(C.month_key(F.col("timestamp")).alias("yyyymm"), amt)
        .groupBy("yyyymm")
        .agg(
            F.count(F.lit(1)).alias("transfers"),
            F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("__q"),
        )
        .select("yyyymm", "transfers", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"))
    )
