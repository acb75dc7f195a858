"""Who holds a token, and what their decisions move: concentration, delegation turnover, stale approvals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenlake.functions import columns as C
from tokenlake.functions import wide as W
from tokenlake.operators.sequence import global_rank, running_sums
from tokenlake.operators.shares import fewest_above
from tokenlake.plans import duck
from tokenlake.plans.erc20 import erc20_events
from tokenlake.plans.state import balances_of, events_of, transfer_legs
from tokenlake.plans.transactions import decode_calls
from tokenlake.sources.config import ZERO_ADDRESS
from tokenlake.sources.workspace import ensure_checkpoint_dir

LIMBS = [f"_l{i}" for i in range(W.N_LIMBS)]
TOP_HOLDERS = 10


def holder_concentration_by_token(spark: SparkSession, root: str) -> DataFrame:
    """Per ERC-20 contract: holders, what they hold, the share of the ten largest, and how few hold more than half."""
    ensure_checkpoint_dir(spark)
    transfers = erc20_events(spark, root).where("event_name = 'Transfer'").withColumnsRenamed({"party_a": "from", "party_b": "to"})
    holders = balances_of(transfers).where(W.is_positive(F.col("balance"))).checkpoint()
    majority = fewest_above(holders, ["contract"], "balance", [50])
    # Spark keeps ten rows per contract and task before it shuffles.
    largest = Window.partitionBy("contract").orderBy(W.sort_key(F.col("balance")).desc())
    top = holders.withColumn("place", F.row_number().over(largest)).where(F.col("place") <= TOP_HOLDERS)
    top = top.groupBy("contract").agg(*W.sum_text(F.col("balance"), "_l")).select("contract", W.rendered(W.limb_cols("_l")).alias("top"))
    return majority.join(top, "contract").select(
        "contract",
        F.col("members").alias("holders"),
        F.col("total").alias("held"),
        (W.to_double(F.col("top")) / W.to_double(F.col("total"))).alias("top10_share"),
        F.col("fewest").alias("majority_holders"),
    )


def balances_at(transfers: DataFrame, moments: DataFrame) -> DataFrame:
    """``moments`` with the limbs of the account's balance just then: all it received minus all it sent earlier in chain order.

    ``moments`` has contract, account, block_number and log_index, which identify its rows.
    A busy account's history is summed by block range, in parallel.
    """
    keys = ["contract", "account"]
    legs = transfer_legs(transfers, ["block_number", "log_index"]).join(moments.select(*keys).distinct(), keys, "left_semi")
    zero = F.lit(0).cast("decimal(38,0)")
    asked = moments.withColumns({c: zero for c in LIMBS} | {"asked": F.lit(True)})
    history = legs.unionByName(asked, allowMissingColumns=True)
    return running_sums(history, keys, "block_number", [F.col("block_number"), F.col("log_index")], LIMBS).where("asked").drop("asked")


def delegate_turnover_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per month and delegate: balance gained and lost through accounts that changed their delegate, ranked by the net amount."""
    changes = events_of(spark, root, "DelegateChanged").where("from_delegate <> to_delegate")
    moments = changes.select("contract", F.col("delegator").alias("account"), "block_number", "log_index", "timestamp", "from_delegate", "to_delegate")
    moved = balances_at(events_of(spark, root, "Transfer"), moments)
    sides = F.array(F.struct(F.col("to_delegate").alias("delegate"), F.lit(True).alias("gain")), F.struct(F.col("from_delegate").alias("delegate"), F.lit(False).alias("gain")))
    flows = moved.select(C.month_key(F.col("timestamp")).alias("yyyymm"), *LIMBS, F.inline(sides)).where(F.col("delegate") != ZERO_ADDRESS)
    none = F.lit(0).cast("decimal(38,0)")
    sums = flows.groupBy("yyyymm", "delegate").agg(
        *[F.sum(F.when(F.col("gain") == gain, F.col(f"_l{i}")).otherwise(none)).alias(f"{name}{i}") for name, gain in (("g", True), ("o", False)) for i in range(W.N_LIMBS)]
    )
    gained, lost = W.limb_cols("g"), W.limb_cols("o")
    out = sums.select(
        "yyyymm", "delegate", W.rendered(gained).alias("gained"), W.rendered(lost).alias("lost"), W.rendered([g - o for g, o in zip(gained, lost)]).alias("net")
    )
    # Ranked over all months at once, so that no task holds a whole month; each month then starts at 1.
    size = W.sort_key(F.regexp_replace("net", "^-", ""))
    ranked = global_rank(out, [F.col("yyyymm"), size.desc(), F.col("delegate")], "place")
    first = ranked.groupBy("yyyymm").agg(F.min("place").alias("first"))
    return ranked.join(first, "yyyymm").select("yyyymm", "delegate", "gained", "lost", "net", (F.col("place") - F.col("first") + 1).cast("int").alias("rank"))


def approval_spend_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per owner and spender: the latest approval against what the spender has moved since."""
    ensure_checkpoint_dir(spark)
    pair, order = ["owner", "spender"], F.struct("block_number", "log_index")
    approvals = events_of(spark, root, "Approval").groupBy(*pair).agg(F.max_by("value", order).alias("approved"), F.max(order).alias("since"))
    calls = decode_calls(spark, root, ["transferFrom"]).select(
        "transaction_hash", F.col("sender").alias("spender"), *[F.col("args")[a].alias(n) for a, n in (("sender", "from"), ("recipient", "to"), ("amount", "value"))]
    )
    # Stored once: the join compares decoded amounts, which would otherwise be decoded again in every comparison.
    spends = events_of(spark, root, "Transfer").join(calls.checkpoint(), ["transaction_hash", "from", "to", "value"])
    spends = spends.select(F.col("from").alias("owner"), "spender", order.alias("at"), "value")
    later = spends.join(approvals.select(*pair, "since"), pair, "left").where(F.col("since").isNull() | (F.col("at") > F.col("since")))
    used = later.groupBy(*pair).agg(*W.sum_text(F.col("value"), "_l"), F.count(F.lit(1)).alias("spends"), F.max("at.block_number").alias("last_spend_block"))
    both = approvals.join(used, pair, "full").withColumn("approved", F.coalesce("approved", F.lit("0")))
    moved = [F.coalesce(c, F.lit(0)) for c in W.limb_cols("_l")]
    return both.select(
        *pair, "approved", F.col("since.block_number").alias("approved_block"), W.rendered(moved).alias("moved"),
        F.coalesce("spends", F.lit(0)).alias("spends"), "last_spend_block",
        W.rendered([a - m for a, m in zip(W.limbs(F.col("approved")), moved)]).alias("gap"),
    )


_ERC20_TRANSFERS = f"""sig AS (
  SELECT signaled_at, rollback_timestamp FROM fork_signals WHERE network = 'ethereum-mainnet' AND coalesce(rollback_timestamp, 0) <> 0),
{duck.SPEC_CTE},
live AS (
  SELECT * FROM chain_logs l JOIN spec s ON l.topic0 = s.topic0
  WHERE event_name IN ('Transfer', 'Approval') AND {duck.VALID_CONDITION}
    AND NOT EXISTS (SELECT 1 FROM sig WHERE sig.signaled_at > l.landed_at AND l.block_timestamp > sig.rollback_timestamp)
  QUALIFY row_number() OVER (PARTITION BY block_number, log_index ORDER BY landed_at DESC) = 1)"""

# Every holder ranked within its contract, with running sums.
HOLDER_CONCENTRATION_SQL = f"""WITH {_ERC20_TRANSFERS},
tr AS ({duck.transfer_rows()}),
legs AS (SELECT contract, "to" AS account, v AS amt FROM tr UNION ALL SELECT contract, "from", 0::BIGNUM - v FROM tr),
bal AS (SELECT contract, account, sum(amt) AS b FROM legs WHERE account <> {duck.ZERO} GROUP BY 1, 2 HAVING sum(amt) > 0::BIGNUM),
ranked AS (
  SELECT contract, b, row_number() OVER w AS place, sum(b) OVER w AS upto, sum(b) OVER (PARTITION BY contract) AS held
  FROM bal WINDOW w AS (PARTITION BY contract ORDER BY b DESC, account ROWS UNBOUNDED PRECEDING))
SELECT contract, count(*) AS holders, max(held)::VARCHAR AS held,
       max(upto) FILTER (place <= 10)::DOUBLE / max(held)::DOUBLE AS top10_share,
       min(place) FILTER (upto + upto > held) AS majority_holders
FROM ranked GROUP BY contract"""

# Each change looks up all earlier transfers of its delegator.
DELEGATE_TURNOVER_SQL = f"""WITH {duck.live_mainnet_ctes()},
tr AS ({duck.transfer_rows()}),
legs AS (SELECT block_number, log_index, "to" AS account, v AS amt FROM tr UNION ALL SELECT block_number, log_index, "from", 0::BIGNUM - v FROM tr),
dc AS (
  SELECT block_number, log_index, year({duck.ts('block_timestamp')}) * 100 + month({duck.ts('block_timestamp')}) AS yyyymm,
         {duck.addr('topics[2]')} AS delegator, {duck.addr('topics[3]')} AS f, {duck.addr('topics[4]')} AS t
  FROM live WHERE event_name = 'DelegateChanged'),
moved AS (
  SELECT dc.block_number, dc.log_index, yyyymm, f, t, coalesce(sum(amt), 0::BIGNUM) AS b
  FROM dc LEFT JOIN legs ON account = delegator AND account <> {duck.ZERO} AND (legs.block_number, legs.log_index) < (dc.block_number, dc.log_index)
  WHERE f <> t GROUP BY ALL),
sides AS (SELECT yyyymm, t AS delegate, b AS g, 0::BIGNUM AS o FROM moved UNION ALL SELECT yyyymm, f, 0::BIGNUM, b FROM moved),
sums AS (SELECT yyyymm, delegate, sum(g) AS g, sum(o) AS o, sum(g) - sum(o) AS net FROM sides WHERE delegate <> {duck.ZERO} GROUP BY 1, 2)
SELECT yyyymm, delegate, g::VARCHAR AS gained, o::VARCHAR AS lost, net::VARCHAR AS net,
       row_number() OVER (PARTITION BY yyyymm ORDER BY CASE WHEN net < 0::BIGNUM THEN 0::BIGNUM - net ELSE net END DESC, delegate) AS rank
FROM sums"""

APPROVAL_SPEND_GAP_SQL = f"""WITH {duck.live_mainnet_ctes()},
tr AS ({duck.transfer_rows()}),
approvals AS (
  SELECT {duck.addr('topics[2]')} AS owner, {duck.addr('topics[3]')} AS spender, {duck.uint256(duck.word(0))} AS v, block_number, log_index
  FROM live WHERE event_name = 'Approval'),
ap AS (
  SELECT * FROM approvals
  QUALIFY row_number() OVER (PARTITION BY owner, spender ORDER BY block_number DESC, log_index DESC) = 1),
call AS (
  SELECT transaction_hash, lower("from") AS spender, lower(input) AS i FROM chain_txs
  WHERE lower("to") = (SELECT c FROM cfg) AND regexp_full_match(input, '0x[0-9a-fA-F]*') AND length(input) >= 10 + 3 * 64
    AND lower(substr(input, 1, 10)) = (SELECT lower(selector) FROM function_specs WHERE function_name = 'transferFrom')
  QUALIFY row_number() OVER (PARTITION BY transaction_hash ORDER BY landed_at DESC) = 1),
spend AS (
  SELECT "from" AS owner, spender, v, block_number, log_index FROM tr JOIN call USING (transaction_hash)
  WHERE "from" = '0x' || substr(i, 35, 40) AND "to" = '0x' || substr(i, 99, 40) AND v = {duck.uint256('substr(i, 139, 64)')}),
used AS (
  SELECT s.owner, s.spender, sum(s.v) AS moved, count(*) AS n, max(s.block_number) AS last
  FROM spend s LEFT JOIN ap ON s.owner = ap.owner AND s.spender = ap.spender
  WHERE ap.owner IS NULL OR (s.block_number, s.log_index) > (ap.block_number, ap.log_index) GROUP BY 1, 2),
pairs AS (SELECT owner, spender FROM ap UNION SELECT owner, spender FROM spend)
SELECT owner, spender, coalesce(ap.v, 0::BIGNUM)::VARCHAR AS approved, ap.block_number AS approved_block, coalesce(moved, 0::BIGNUM)::VARCHAR AS moved,
       coalesce(n, 0) AS spends, last AS last_spend_block, (coalesce(ap.v, 0::BIGNUM) - coalesce(moved, 0::BIGNUM))::VARCHAR AS gap
FROM pairs LEFT JOIN ap USING (owner, spender) LEFT JOIN used USING (owner, spender)"""
