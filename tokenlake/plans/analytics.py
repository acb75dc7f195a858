"""Analytics over the watched token's live events: holders, supply, claims, delegation.

Inputs are the live event rows of ``plans.events`` (rollbacks applied, one
row per log). Amounts stay exact text; sums go through decimal limbs.
Daily series are built from per-day aggregates first, so windows run over
(account, day) or (day) rows, never over raw transfers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenlake.functions import columns as C
from tokenlake.functions import wide as W
from tokenlake.operators.sequence import global_rank, global_running_sum, scalar
from tokenlake.operators.shares import fewest_above
from tokenlake.plans import duck
from tokenlake.plans.events import MAINNET
from tokenlake.plans.state import (
    allowances,
    balances,
    balances_of,
    current_delegates_of,
    current_votes_of,
    events_of,
    latest_by_chain_order,
    transfer_legs,
)
from tokenlake.sources import tables
from tokenlake.sources.config import ZERO_ADDRESS
from tokenlake.sources.workspace import ensure_checkpoint_dir

LIMBS = [f"_l{i}" for i in range(W.N_LIMBS)]


def _zero():
    return F.lit(ZERO_ADDRESS)


def _limb_sums(value, prefix="_l"):
    return [F.sum(p).alias(f"{prefix}{i}") for i, p in enumerate(W.limbs(value))]


def _running(df: DataFrame, window, prefix="_l", out_prefix="_r"):
    return df.withColumns({f"{out_prefix}{i}": F.sum(f"{prefix}{i}").over(window) for i in range(W.N_LIMBS)})


def _render(df: DataFrame, out: str, prefix="_l") -> DataFrame:
    return df.transform(W.with_rendered(out, W.limb_cols(prefix)))


def _drop_limbs(df: DataFrame, *prefixes: str) -> DataFrame:
    return df.drop(*[f"{p}{i}" for p in prefixes for i in range(W.N_LIMBS)])


def top_holders(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k largest positive balances per contract, ranked numerically, with their share of all positive balances."""
    bal = balances(spark, root).where(W.is_positive(F.col("balance")))
    total = (
        bal.groupBy("contract")
        .agg(*_limb_sums(F.col("balance")))
        .transform(lambda d: _render(d, "__total"))
        .select("contract", W.to_double(F.col("__total")).alias("__total"))
    )
    w = Window.partitionBy("contract").orderBy(W.sort_key(F.col("balance")).desc(), F.col("account"))
    top = bal.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(total, "contract").select(
        "contract",
        F.col("rank").cast("int"),
        "account",
        "balance",
        (W.to_double(F.col("balance")) / F.col("__total")).alias("share"),
    )


def large_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Transfers of at least 10**24 base units (one million 18-decimal tokens), compared exactly."""
    tr = events_of(spark, root, "Transfer")
    big = tr.where(F.length("value") >= 25)
    kind = F.when(F.col("from") == _zero(), "mint").when(F.col("to") == _zero(), "burn").otherwise("transfer")
    return big.select("block_number", "log_index", "timestamp", "from", "to", "value", kind.alias("kind"))


def supply_changes_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day with a mint or burn: minted, burned, and the supply after the day."""
    tr = events_of(spark, root, "Transfer")
    mint, burn = F.col("from") == _zero(), F.col("to") == _zero()
    parts = W.limbs(F.col("value"))
    daily = (
        tr.where(mint | burn)
        .groupBy(C.utc_day(F.col("timestamp")).alias("day"))
        .agg(
            *[F.sum(F.when(mint, p)).alias(f"_m{i}") for i, p in enumerate(parts)],
            *[F.sum(F.when(burn, p)).alias(f"_b{i}") for i, p in enumerate(parts)],
        )
        .fillna(0)
        .withColumns({f"_d{i}": F.col(f"_m{i}") - F.col(f"_b{i}") for i in range(W.N_LIMBS)})
    )
    # One row per day: the running window holds as many rows as the history has days.
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    out = _running(daily, w, "_d", "_s")
    out = _render(_render(_render(out, "minted", "_m"), "burned", "_b"), "supply", "_s")
    return out.select("day", "minted", "burned", "supply")


def daily_account_deltas(transfers: DataFrame) -> DataFrame:
    """contract, account, day and the day's signed limb sums, for every non-zero account that moved."""
    legs = transfer_legs(transfers.withColumn("day", C.utc_day(F.col("timestamp"))), ["day"])
    return legs.groupBy("contract", "account", "day").agg(*[F.sum(c).alias(c) for c in LIMBS])


def with_running_balance(deltas: DataFrame) -> DataFrame:
    """Add ``_r*`` limbs: the balance at the end of each (account, day); one row per day the account moved."""
    w = Window.partitionBy("contract", "account").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return _running(deltas, w, "_l", "_r")


def balance_history(spark: SparkSession, root: str) -> DataFrame:
    """End-of-day balance of each account on each day it sent or received tokens."""
    hist = with_running_balance(daily_account_deltas(events_of(spark, root, "Transfer")))
    out = _render(_render(hist, "delta", "_l"), "balance", "_r")
    return out.select("account", "day", "delta", "balance")


def _day_span(days: DataFrame) -> DataFrame:
    """Every day from the first to the last day in ``days`` (one row per calendar day)."""
    bounds = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))


def holder_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with a positive balance at the end of every day of the history, and first-time users per day."""
    hist = with_running_balance(daily_account_deltas(events_of(spark, root, "Transfer")))
    hist = hist.transform(W.with_rendered("__bal", W.limb_cols("_r"))).select("contract", "account", "day", "__bal")
    pos = W.is_positive(F.col("__bal")).cast("int")
    w = Window.partitionBy("contract", "account").orderBy("day")
    changes = hist.withColumn("__pos", pos).withColumn(
        "__change", F.col("__pos") - F.coalesce(F.lag("__pos").over(w), F.lit(0))
    ).withColumn("__first", (F.row_number().over(w) == 1).cast("int"))
    per_day = changes.groupBy("day").agg(F.sum("__change").alias("__change"), F.sum("__first").alias("new_holders"))
    span = _day_span(per_day)
    filled = span.join(per_day, "day", "left").fillna(0, ["__change", "new_holders"])
    run = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "day", F.sum("__change").over(run).cast("long").alias("holders"), F.col("new_holders").cast("long")
    )


def claim_summary_daily(spark: SparkSession, root: str) -> DataFrame:
    """Claims per day with distinct claimants, amount, and running totals since the first claim."""
    cl = events_of(spark, root, "Claim").withColumn("day", C.utc_day(F.col("timestamp")))
    daily = cl.groupBy("day").agg(
        F.count(F.lit(1)).alias("claims"), F.countDistinct("claimant").alias("claimants"), *_limb_sums(F.col("amount"))
    )
    firsts = cl.groupBy("claimant").agg(F.min("day").alias("day")).groupBy("day").agg(F.count(F.lit(1)).alias("__new"))
    daily = daily.join(firsts, "day", "left").fillna(0, ["__new"])
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    out = _running(daily, w, "_l", "_r").withColumn("cumulative_claimants", F.sum("__new").over(w).cast("long"))
    out = _render(_render(out, "amount", "_l"), "cumulative_amount", "_r")
    return out.select("day", "claims", "claimants", "amount", "cumulative_amount", "cumulative_claimants")


def airdrop_collectors(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that received tokens from claimants after their claim: claimants, amount received, amount those claimed."""
    claims = events_of(spark, root, "Claim").groupBy("claimant").agg(
        F.min(F.struct("block_number", "log_index")).alias("claimed_at"), *_limb_sums(F.col("amount"), "_c")
    )
    claimed = [f"_c{i}" for i in range(W.N_LIMBS)]
    passed_on = (
        events_of(spark, root, "Transfer")
        .where((F.col("to") != F.col("from")) & (F.col("to") != _zero()))
        .join(claims, (F.col("from") == F.col("claimant")) & (F.struct("block_number", "log_index") > F.col("claimed_at")))
    )
    # Each claimant's own claims count once for a collector, however often it sent something.
    pairs = passed_on.groupBy(F.col("to").alias("collector"), "claimant").agg(*_limb_sums(F.col("value")), *[F.max(c).alias(c) for c in claimed])
    out = pairs.groupBy("collector").agg(F.count(F.lit(1)).alias("claimants"), *[F.sum(c).alias(c) for c in [*LIMBS, *claimed]])
    return _render(_render(out, "received", "_l"), "claimed", "_c").select("collector", "claimants", "received", "claimed")


def token_velocity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day with transfers: volume, supply, supply outside contracts, and volume over the latter."""
    tr = events_of(spark, root, "Transfer").withColumn("day", C.utc_day(F.col("timestamp")))
    parts = W.limbs(F.col("value"))
    minted = (F.col("from") == _zero()).cast("int") - (F.col("to") == _zero()).cast("int")
    moved = tr.groupBy("day").agg(*_limb_sums(F.col("value"), "_v"), *[F.sum(F.when(minted > 0, p).when(minted < 0, -p).otherwise(0)).alias(f"_d{i}") for i, p in enumerate(parts)])
    contracts = tables.read_table(spark, root, "contract_accounts").where(F.col("network") == MAINNET).select(F.lower("address").alias("account"))
    held = transfer_legs(tr, ["day"]).join(contracts, "account", "left_semi").groupBy("day").agg(*[F.sum(f"_l{i}").alias(f"_h{i}") for i in range(W.N_LIMBS)])
    daily = moved.join(held, "day", "left").fillna(0)
    daily = daily.withColumns({f"_c{i}": F.col(f"_d{i}") - F.col(f"_h{i}") for i in range(W.N_LIMBS)})
    # One row per day: the running window holds as many rows as the history has days.
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    out = _running(_running(daily, w, "_d", "_s"), w, "_c", "_o")
    out = _render(_render(_render(out, "volume", "_v"), "supply", "_s"), "circulating", "_o")
    velocity = F.when(F.col("circulating") != "0", W.to_double(F.col("volume")) / W.to_double(F.col("circulating")))
    return out.select("day", "volume", "supply", "circulating", velocity.alias("velocity"))


def repeat_claimants(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with two or more Claim events."""
    cl = events_of(spark, root, "Claim")
    agg = cl.groupBy("claimant").agg(
        F.count(F.lit(1)).alias("claims"),
        *_limb_sums(F.col("amount")),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
    ).where(F.col("claims") >= 2)
    return _render(agg, "amount").select("claimant", "claims", "amount", "first_block", "last_block")


def counterparty_pairs(spark: SparkSession, root: str, k: int = 1000) -> DataFrame:
    """The k most frequent (sender, receiver) pairs, mints and burns excluded, with exact volume."""
    tr = events_of(spark, root, "Transfer").where((F.col("from") != _zero()) & (F.col("to") != _zero()))
    pairs = tr.groupBy("from", "to").agg(
        F.count(F.lit(1)).alias("transfers"),
        *_limb_sums(F.col("value")),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
    )
    pairs = _render(pairs, "volume")
    order = [F.col("transfers").desc(), W.sort_key(F.col("volume")).desc(), F.col("from"), F.col("to")]
    top = pairs.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "from", "to", "transfers", "volume", "first_block", "last_block")


def delegation_flows_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly moves of delegators from one delegate to another (the zero address is 'no delegate')."""
    dc = events_of(spark, root, "DelegateChanged").where(F.col("from_delegate") != F.col("to_delegate"))
    return dc.groupBy(C.month_key(F.col("timestamp")).alias("yyyymm"), "from_delegate", "to_delegate").agg(
        F.count(F.lit(1)).alias("moves"), F.countDistinct("delegator").alias("delegators")
    )


def votes_balance_audit(spark: SparkSession, root: str) -> DataFrame:
    """Reported votes of each delegate against the balances currently delegated to it."""
    votes = current_votes_of(events_of(spark, root, "DelegateVotesChanged")).select("contract", "delegate", "votes")
    dels = current_delegates_of(events_of(spark, root, "DelegateChanged"))
    bal = balances(spark, root).select("contract", F.col("account").alias("delegator"), "balance")
    backing = (
        dels.where(F.col("delegate") != _zero())
        .join(bal, ["contract", "delegator"], "left")
        .groupBy("contract", "delegate")
        .agg(F.count(F.lit(1)).alias("delegators"), *_limb_sums(F.coalesce(F.col("balance"), F.lit("0"))))
    )
    both = votes.join(backing, ["contract", "delegate"], "full_outer")
    both = both.withColumn("votes", F.coalesce("votes", F.lit("0"))).fillna(0, ["delegators"])
    both = both.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("decimal(38,0)")) for c in LIMBS})
    both = _render(both, "delegated_balance")
    vl = W.limbs(F.col("votes"))
    both = both.transform(W.with_rendered("difference", [v - F.col(c) for v, c in zip(vl, LIMBS)]))
    return both.select("delegate", "votes", F.col("delegators").cast("long"), "delegated_balance", "difference")


def delegate_power_share(spark: SparkSession, root: str) -> DataFrame:
    """Delegates with votes, ranked largest first, with share and cumulative share of all votes."""
    votes = current_votes_of(events_of(spark, root, "DelegateVotesChanged")).where(W.is_positive(F.col("votes")))
    dels = current_delegates_of(events_of(spark, root, "DelegateChanged"))
    counts = dels.groupBy("contract", "delegate").agg(F.count(F.lit(1)).alias("delegators"))
    total = (
        votes.groupBy("contract")
        .agg(*_limb_sums(F.col("votes")))
        .transform(lambda d: _render(d, "__total"))
        .select("contract", W.to_double(F.col("__total")).alias("__total"))
    )
    ranked = global_rank(votes, [W.sort_key(F.col("votes")).desc(), F.col("delegate")], "rank")
    out = ranked.join(total, "contract").join(counts, ["contract", "delegate"], "left").fillna(0, ["delegators"])
    out = out.withColumn("share", W.to_double(F.col("votes")) / F.col("__total"))
    out = global_running_sum(out, [F.col("rank")], "share", "cumulative_share")
    return out.select("rank", "delegate", "votes", "share", "cumulative_share", F.col("delegators").cast("long"))


QUORUM_THRESHOLDS = ((0.04, 4), (0.10, 10), (0.50, 50))


def voting_power_quorum(spark: SparkSession, root: str) -> DataFrame:
    """Per month end and threshold: fewest delegates (largest first) whose votes exceed the threshold of all votes."""
    ensure_checkpoint_dir(spark)
    ev = events_of(spark, root, "DelegateVotesChanged").withColumn("yyyymm", C.month_key(F.col("timestamp"))).checkpoint()
    monthly = latest_by_chain_order(ev, ["contract", "delegate", "yyyymm"], ["new_balance"])
    months = ev.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).select(
        F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("interval 1 month"))).alias("m")
    ).select(C.month_key(F.col("m")).alias("yyyymm"))
    last_month = scalar(months.agg(F.max("yyyymm")))
    # Each delegate carries its latest value into every later month (bounded by the months of history).
    first_seen = monthly.groupBy("contract", "delegate").agg(F.min("yyyymm").alias("__first"))
    grid = (
        first_seen.withColumn("__last", F.lit(last_month))
        .select(
            "contract",
            "delegate",
            F.explode(
                F.sequence(
                    F.to_date(F.concat(F.col("__first").cast("string"), F.lit("01")), "yyyyMMdd"),
                    F.to_date(F.concat(F.col("__last").cast("string"), F.lit("01")), "yyyyMMdd"),
                    F.expr("interval 1 month"),
                )
            ).alias("m"),
        )
        .select("contract", "delegate", C.month_key(F.col("m")).alias("yyyymm"))
    )
    filled = grid.join(monthly.select("contract", "delegate", "yyyymm", "new_balance"), ["contract", "delegate", "yyyymm"], "left")
    w = Window.partitionBy("contract", "delegate").orderBy("yyyymm").rowsBetween(Window.unboundedPreceding, 0)
    state = filled.withColumn("votes", F.last("new_balance", ignorenulls=True).over(w)).where(W.is_positive(F.col("votes")))
    found = fewest_above(state, ["yyyymm"], "votes", [percent for _, percent in QUORUM_THRESHOLDS])
    # Months where no delegate holds votes have total 0 and no delegates.
    thresholds = F.array(*[F.struct(F.lit(share).alias("threshold"), F.lit(percent).alias("percent")) for share, percent in QUORUM_THRESHOLDS])
    return months.select("yyyymm", F.inline(thresholds)).join(found, ["yyyymm", "percent"], "left").select(
        "yyyymm",
        "threshold",
        F.coalesce("total", F.lit("0")).alias("total_votes"),
        F.coalesce("members", F.lit(0)).alias("delegates_with_votes"),
        F.coalesce("fewest", F.lit(0)).alias("min_delegates"),
    )


def unlimited_approvals(spark: SparkSession, root: str) -> DataFrame:
    """Spenders holding at least one outstanding allowance of 2**256 - 1."""
    al = allowances(spark, root).where(F.col("allowance") == F.lit(W.MAX_UINT256_TEXT))
    return al.groupBy("spender").agg(
        F.count(F.lit(1)).alias("owners"), F.min("block_number").alias("first_block"), F.max("block_number").alias("last_block")
    )


def spender_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per spender: finite approved total, unlimited count, and what owners' balances actually let it move."""
    al = allowances(spark, root)
    bal = balances(spark, root).select("contract", F.col("account").alias("owner"), "balance")
    j = al.join(bal, ["contract", "owner"], "left").withColumn("balance", F.coalesce("balance", F.lit("0")))
    usable = F.when(W.is_negative(F.col("balance")), F.lit("0")).otherwise(F.col("balance"))
    j = j.withColumn("__exposure", W.least(F.col("allowance"), usable))
    unlimited = F.col("allowance") == F.lit(W.MAX_UINT256_TEXT)
    agg = (
        j.groupBy("spender")
        .agg(
            F.max(W.is_positive(F.col("allowance")).cast("int")).alias("__any"),
            *[F.sum(F.when(~unlimited, p)).alias(f"_a{i}") for i, p in enumerate(W.limbs(F.col("allowance")))],
            F.count(F.when(unlimited, 1)).alias("unlimited"),
            *_limb_sums(F.col("__exposure"), "_e"),
        )
        .where(F.col("__any") == 1)
    )
    agg = _render(_render(agg, "approved_sum", "_a"), "exposure_sum", "_e")
    return agg.select("spender", "approved_sum", "unlimited", "exposure_sum")


def holder_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cohorts of first-time users and how many of them are active in each later month."""
    tr = events_of(spark, root, "Transfer").withColumn("yyyymm", C.month_key(F.col("timestamp")))
    users = tr.select("yyyymm", F.explode(F.array("from", "to")).alias("account")).where(F.col("account") != _zero())
    active = users.distinct()
    cohorts = active.groupBy("account").agg(F.min("yyyymm").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    per = active.join(cohorts, "account").where(F.col("yyyymm") >= F.col("cohort"))
    counts = per.groupBy("cohort", "yyyymm").agg(F.count(F.lit(1)).alias("active"))
    months = lambda c: (F.floor(F.col(c) / 100) * 12 + F.col(c) % 100)
    return counts.join(sizes, "cohort").select(
        "cohort",
        "yyyymm",
        (months("yyyymm") - months("cohort")).cast("int").alias("months_since"),
        "cohort_size",
        "active",
    )


def daily_activity_trend(spark: SparkSession, root: str) -> DataFrame:
    """Ordinary least-squares line through daily transfer counts, days without transfers counted as 0."""
    tr = events_of(spark, root, "Transfer").withColumn("day", C.utc_day(F.col("timestamp")))
    daily = tr.groupBy("day").agg(F.count(F.lit(1)).alias("y"))
    span = _day_span(daily)
    first = scalar(daily.agg(F.min("day")))
    pts = span.join(daily, "day", "left").fillna(0, ["y"]).select(
        F.datediff("day", F.lit(first)).cast("double").alias("x"), F.col("y").cast("double").alias("y")
    )
    return pts.agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_r2("y", "x").alias("r2"),
    )



# DuckDB statements of the same results, for cross-checking.
_TR = f"""WITH {duck.live_mainnet_ctes()},
tr AS ({duck.transfer_rows()}),
legs AS (
  SELECT "to" AS account, timestamp::DATE AS day, v AS amt FROM tr WHERE "to" <> {duck.ZERO}
  UNION ALL SELECT "from", timestamp::DATE, 0::BIGNUM - v FROM tr WHERE "from" <> {duck.ZERO})"""
BALANCE_HISTORY_SQL = f"""{_TR},
daily AS (SELECT account, day, sum(amt) AS delta FROM legs GROUP BY ALL)
SELECT account, day, delta::VARCHAR AS delta,
       sum(delta) OVER (PARTITION BY account ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::VARCHAR AS balance
FROM daily"""
HOLDER_COUNTS_DAILY_SQL = f"""{_TR},
daily AS (SELECT account, day, sum(amt) AS delta FROM legs GROUP BY ALL),
bal AS (
  SELECT account, day, sum(delta) OVER (PARTITION BY account ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM daily),
span AS (SELECT unnest(range((SELECT min(day) FROM daily), (SELECT max(day) FROM daily) + 1, INTERVAL 1 DAY))::DATE AS day),
grid AS (SELECT span.day, a.account FROM span CROSS JOIN (SELECT DISTINCT account FROM daily) a),
at_day AS (SELECT g.day, g.account, bal.b FROM grid g ASOF LEFT JOIN bal ON g.account = bal.account AND g.day >= bal.day),
firsts AS (SELECT account, min(day) AS day FROM daily GROUP BY account)
SELECT span.day,
       (SELECT count(*) FROM at_day WHERE at_day.day = span.day AND at_day.b > 0::BIGNUM) AS holders,
       (SELECT count(*) FROM firsts WHERE firsts.day = span.day) AS new_holders
FROM span"""
SUPPLY_CHANGES_DAILY_SQL = f"""WITH {duck.live_mainnet_ctes()},
tr AS ({duck.transfer_rows()}),
d AS (
  SELECT timestamp::DATE AS day,
         coalesce(sum(v) FILTER (WHERE "from" = {duck.ZERO}), 0::BIGNUM) AS minted,
         coalesce(sum(v) FILTER (WHERE "to" = {duck.ZERO}), 0::BIGNUM) AS burned
  FROM tr WHERE "from" = {duck.ZERO} OR "to" = {duck.ZERO} GROUP BY 1)
SELECT day, minted::VARCHAR AS minted, burned::VARCHAR AS burned,
       sum(minted - burned) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::VARCHAR AS supply
FROM d"""
REPEAT_CLAIMANTS_SQL = f"""WITH {duck.live_mainnet_ctes()},
cl AS (SELECT {duck.addr('topics[2]')} AS claimant, {duck.uint256(duck.word(0))} AS amount, block_number FROM live WHERE event_name = 'Claim')
SELECT claimant, count(*) AS claims, sum(amount)::VARCHAR AS amount, min(block_number) AS first_block, max(block_number) AS last_block
FROM cl GROUP BY claimant HAVING count(*) >= 2"""
LARGE_TRANSFERS_SQL = f"""WITH {duck.live_mainnet_ctes()},
tr AS ({duck.transfer_rows()})
SELECT block_number, log_index, timestamp, "from", "to", v::VARCHAR AS value,
       CASE WHEN "from" = {duck.ZERO} THEN 'mint' WHEN "to" = {duck.ZERO} THEN 'burn' ELSE 'transfer' END AS kind
FROM tr WHERE v >= '1000000000000000000000000'::BIGNUM"""
UNLIMITED_APPROVALS_SQL = f"""WITH {duck.live_mainnet_ctes()},
ap AS (
  SELECT lower(address) AS contract, {duck.addr('topics[2]')} AS owner, {duck.addr('topics[3]')} AS spender,
         {duck.uint256(duck.word(0))}::VARCHAR AS allowance, block_number, log_index
  FROM live WHERE event_name = 'Approval'),
latest AS (SELECT * FROM ap QUALIFY row_number() OVER (PARTITION BY contract, owner, spender ORDER BY block_number DESC, log_index DESC) = 1)
SELECT spender, count(*) AS owners, min(block_number) AS first_block, max(block_number) AS last_block
FROM latest WHERE allowance = '{2**256 - 1}' GROUP BY spender"""
DELEGATION_FLOWS_MONTHLY_SQL = f"""WITH {duck.live_mainnet_ctes()},
dc AS (
  SELECT (year(make_timestamp(block_timestamp * 1000000)) * 100 + month(make_timestamp(block_timestamp * 1000000)))::INTEGER AS yyyymm,
         {duck.addr('topics[2]')} AS delegator, {duck.addr('topics[3]')} AS from_delegate, {duck.addr('topics[4]')} AS to_delegate
  FROM live WHERE event_name = 'DelegateChanged')
SELECT yyyymm, from_delegate, to_delegate, count(*) AS moves, count(DISTINCT delegator) AS delegators
FROM dc WHERE from_delegate <> to_delegate GROUP BY ALL"""
AIRDROP_COLLECTORS_SQL = f"""WITH {duck.live_mainnet_ctes()},
tr AS ({duck.transfer_rows()}),
cl AS (
  SELECT {duck.addr('topics[2]')} AS claimant, {duck.uint256(duck.word(0))} AS amount, block_number, log_index
  FROM live WHERE event_name = 'Claim'),
passed AS (
  SELECT * FROM tr WHERE "to" <> "from" AND "to" <> {duck.ZERO} AND EXISTS (
    SELECT 1 FROM cl WHERE cl.claimant = tr."from" AND (cl.block_number, cl.log_index) < (tr.block_number, tr.log_index))),
received AS (SELECT "to" AS collector, count(DISTINCT "from") AS claimants, sum(v) AS received FROM passed GROUP BY ALL),
claimed AS (
  SELECT p.collector, sum(cl.amount) AS claimed
  FROM (SELECT DISTINCT "to" AS collector, "from" AS claimant FROM passed) p JOIN cl USING (claimant) GROUP BY ALL)
SELECT collector, claimants, received::VARCHAR, claimed::VARCHAR FROM received JOIN claimed USING (collector)"""
TOKEN_VELOCITY_DAILY_SQL = f"""WITH {duck.live_mainnet_ctes()},
tr AS (SELECT *, timestamp::DATE AS day FROM ({duck.transfer_rows()})),
days AS (SELECT day, sum(v) AS volume FROM tr GROUP BY ALL),
code AS (SELECT DISTINCT lower(address) AS a FROM contract_accounts WHERE network = 'ethereum-mainnet'),
legs AS (
  SELECT day, "to" AS account, v FROM tr UNION ALL SELECT day, "from", 0::BIGNUM - v FROM tr),
moves AS (
  SELECT day, sum(CASE WHEN account = {duck.ZERO} THEN 0::BIGNUM - v ELSE 0::BIGNUM END) AS supply,
         sum(CASE WHEN account <> {duck.ZERO} AND account IN (SELECT a FROM code) THEN v ELSE 0::BIGNUM END) AS held
  FROM legs GROUP BY day),
sums AS (
  SELECT d.day, d.volume, sum(m.supply) AS supply, sum(m.supply) - sum(m.held) AS circulating
  FROM days d JOIN moves m ON m.day <= d.day GROUP BY ALL)
SELECT day, volume::VARCHAR, supply::VARCHAR, circulating::VARCHAR,
       CASE WHEN circulating::VARCHAR <> '0' THEN volume::VARCHAR::DOUBLE / circulating::VARCHAR::DOUBLE END AS velocity
FROM sums"""
