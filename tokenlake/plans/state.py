"""Token state answered from the live event tables, for all accounts at once.

Each function answers what a token contract's view function would return
(balanceOf, totalSupply, allowance, delegates, getVotes, checkpoints, ...)
but for every account in one distributed job instead of one RPC call per
account. "Latest" always means last in chain order ``(block_number,
log_index)``. Amounts are exact base-10 text (see ``functions.wide``).

Aggregations are hash- or sort-aggregates with map-side partial
aggregation, so an account holding a third of all transfers is combined on
every mapper before the shuffle and never lands whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake.functions import wide as W
from tokenlake.operators.sequence import asof_last, numbered, running_sums
from tokenlake.plans import duck
from tokenlake.plans.events import L2, L2_STREAM, MAIN_STREAM, TokenContext, live_logs, typed_events
from tokenlake.sources import tables
from tokenlake.sources.config import ZERO_ADDRESS


def _zero():
    return F.lit(ZERO_ADDRESS)


def _chain_order():
    return F.struct("block_number", "log_index")


def events_of(spark: SparkSession, root: str, event: str, stream_id: str = MAIN_STREAM) -> DataFrame:
    ctx = TokenContext.load(spark, root, stream_id)
    return typed_events(live_logs(ctx), ctx.spec(event))


def transfer_legs(transfers: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Two signed legs per transfer: +value to the receiver, -value from the sender.

    Columns: contract, account, limbs ``_l0..`` of the signed amount, plus ``extra``.
    """
    extra = extra or []
    legs = transfers.select(
        "contract",
        *extra,
        "value",
        F.inline(
            F.array(
                F.struct(F.col("to").alias("account"), F.lit(False).alias("neg")),
                F.struct(F.col("from").alias("account"), F.lit(True).alias("neg")),
            )
        ),
    ).where(F.col("account") != _zero())
    parts = W.signed_limbs(F.col("value"), F.col("neg"))
    return legs.select("contract", "account", *extra, *[p.alias(f"_l{i}") for i, p in enumerate(parts)])


def sum_legs(legs: DataFrame, keys: list[str], out: str = "balance") -> DataFrame:
    agg = legs.groupBy(*keys).agg(*[F.sum(f"_l{i}").alias(f"_l{i}") for i in range(W.N_LIMBS)])
    return agg.transform(W.with_rendered(out, W.limb_cols("_l"))).drop(*[f"_l{i}" for i in range(W.N_LIMBS)])


def balances_of(transfers: DataFrame) -> DataFrame:
    """contract, account, balance: received minus sent, exact and signed, zero address excluded."""
    return sum_legs(transfer_legs(transfers), ["contract", "account"])


def balances(spark: SparkSession, root: str) -> DataFrame:
    return balances_of(events_of(spark, root, "Transfer"))


def l2_balances(spark: SparkSession, root: str) -> DataFrame:
    return balances_of(events_of(spark, root, "Transfer", L2_STREAM))


def supply_of(transfers: DataFrame) -> DataFrame:
    mint = F.col("from") == _zero()
    burn = F.col("to") == _zero()
    parts = W.limbs(F.col("value"))
    agg = transfers.groupBy("contract").agg(
        *[F.sum(F.when(mint, p)).alias(f"_m{i}") for i, p in enumerate(parts)],
        *[F.sum(F.when(burn, p)).alias(f"_b{i}") for i, p in enumerate(parts)],
    )
    m = [F.coalesce(F.col(f"_m{i}"), F.lit(0)) for i in range(W.N_LIMBS)]
    b = [F.coalesce(F.col(f"_b{i}"), F.lit(0)) for i in range(W.N_LIMBS)]
    out = (
        agg.transform(W.with_rendered("minted", m))
        .transform(W.with_rendered("burned", b))
        .transform(W.with_rendered("total_supply", [x - y for x, y in zip(m, b)]))
    )
    return out.select("contract", "minted", "burned", "total_supply")


def total_supply(spark: SparkSession, root: str) -> DataFrame:
    return supply_of(events_of(spark, root, "Transfer"))


def latest_by_chain_order(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, the values of the last row in chain order, plus that row's block_number."""
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*values, "block_number"), _chain_order()).alias("__last"))
    return agg.select(*keys, *[F.col(f"__last.{v}").alias(v) for v in values], F.col("__last.block_number").alias("block_number"))


def allowances(spark: SparkSession, root: str) -> DataFrame:
    ev = events_of(spark, root, "Approval")
    out = latest_by_chain_order(ev, ["contract", "owner", "spender"], ["value"])
    return out.select("contract", "owner", "spender", F.col("value").alias("allowance"), "block_number")


def current_delegates_of(ev: DataFrame) -> DataFrame:
    out = latest_by_chain_order(ev, ["contract", "delegator"], ["to_delegate"])
    return out.select("contract", "delegator", F.col("to_delegate").alias("delegate"), F.col("block_number").alias("since_block"))


def current_delegates(spark: SparkSession, root: str) -> DataFrame:
    return current_delegates_of(events_of(spark, root, "DelegateChanged"))


def current_votes_of(ev: DataFrame) -> DataFrame:
    out = latest_by_chain_order(ev, ["contract", "delegate"], ["new_balance"])
    return out.select("contract", "delegate", F.col("new_balance").alias("votes"), "block_number")


def current_votes(spark: SparkSession, root: str) -> DataFrame:
    return current_votes_of(events_of(spark, root, "DelegateVotesChanged"))


def vote_checkpoints(spark: SparkSession, root: str) -> DataFrame:
    """One checkpoint per (delegate, block with a change): the block's last new_balance, numbered from 0."""
    ev = events_of(spark, root, "DelegateVotesChanged")
    per_block = ev.groupBy("contract", "delegate", "block_number").agg(
        F.max_by("new_balance", "log_index").alias("votes")
    )
    out = numbered(per_block, ["contract", "delegate"], "block_number", ["block_number"], "pos")
    return out.select("contract", "delegate", "pos", F.col("block_number").alias("from_block"), "votes")


def num_checkpoints(spark: SparkSession, root: str) -> DataFrame:
    ev = events_of(spark, root, "DelegateVotesChanged")
    return ev.groupBy("contract", "delegate").agg(F.countDistinct("block_number").alias("checkpoints"))


def _latest_with_changes(ev: DataFrame, value: str, out: str) -> DataFrame:
    agg = ev.groupBy("contract").agg(
        F.max_by(F.struct(value, "block_number"), _chain_order()).alias("__last"), F.count(F.lit(1)).alias("changes")
    )
    return agg.select("contract", F.col(f"__last.{value}").alias(out), "changes", F.col("__last.block_number").alias("block_number"))


def current_owner(spark: SparkSession, root: str) -> DataFrame:
    return _latest_with_changes(events_of(spark, root, "OwnershipTransferred"), "new_owner", "owner")


def current_merkle_root(spark: SparkSession, root: str) -> DataFrame:
    return _latest_with_changes(events_of(spark, root, "MerkleRootChanged"), "merkle_root", "merkle_root")


def _probes(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "state_probes").withColumn("contract", F.lower("contract"))


def _per_network(spark: SparkSession, root: str, event: str) -> DataFrame:
    """Live rows of one event on both watched chains, tagged with the network."""
    main = events_of(spark, root, event, MAIN_STREAM).withColumn("network", F.lit("ethereum-mainnet"))
    l2 = events_of(spark, root, event, L2_STREAM).withColumn("network", F.lit(L2))
    return main.unionByName(l2)


def past_total_supply(spark: SparkSession, root: str) -> DataFrame:
    """Supply (minted minus burned) as of each probed block, for probes without an account."""
    probes = _probes(spark, root).where(F.col("account").isNull())
    tr = _per_network(spark, root, "Transfer")
    mint, burn = F.col("from") == _zero(), F.col("to") == _zero()
    moves = tr.where(mint | burn)
    # Signed supply delta per transfer: +value for mints, -value for burns (0 for zero-to-zero).
    parts = [
        F.when(mint, p).otherwise(F.lit(0)) - F.when(burn, p).otherwise(F.lit(0))
        for p in W.limbs(F.col("value"))
    ]
    deltas = moves.groupBy("network", "contract", "block_number").agg(
        *[F.sum(p).alias(f"_l{i}") for i, p in enumerate(parts)]
    )
    names = [f"_l{i}" for i in range(W.N_LIMBS)]
    rows = deltas.withColumn("__probe", F.lit(0)).withColumn("probe_id", F.lit(None).cast("long")).unionByName(
        probes.select("network", "contract", "block_number", "probe_id")
        .withColumns({n: F.lit(0).cast("decimal(38,0)") for n in names})
        .withColumn("__probe", F.lit(1))
    )
    run = running_sums(
        rows, ["network", "contract"], "block_number", [F.col("block_number"), F.col("__probe"), F.col("probe_id")], names
    )
    out = run.where(F.col("__probe") == 1).transform(W.with_rendered("supply", W.limb_cols("_l")))
    return out.select("probe_id", "block_number", "supply")


def past_votes(spark: SparkSession, root: str) -> DataFrame:
    """Votes of each probed account as of the probed block; '0' when it had none yet."""
    probes = _probes(spark, root).where(F.col("account").isNotNull()).withColumn("account", F.lower("account"))
    ev = _per_network(spark, root, "DelegateVotesChanged").select(
        "network", "contract", F.col("delegate").alias("account"), "block_number", "log_index", "new_balance"
    )
    out = asof_last(ev, probes, ["network", "contract", "account"], "block_number", "log_index", "new_balance", "probe_id")
    return out.select("probe_id", "account", "block_number", F.coalesce("new_balance", F.lit("0")).alias("votes"))


def cross_chain_holders(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with a positive balance on both chains, with both balances and their sum."""
    main = balances(spark, root).where(W.is_positive(F.col("balance")))
    l2 = l2_balances(spark, root).where(W.is_positive(F.col("balance")))
    both = main.select(F.lower("account").alias("account"), F.col("balance").alias("mainnet_balance")).join(
        l2.select(F.lower("account").alias("account"), F.col("balance").alias("l2_balance")), "account"
    )
    return both.transform(W.with_sum("total", F.col("mainnet_balance"), F.col("l2_balance")))


# DuckDB statements of the same results, for cross-checking.
BALANCES_SQL = duck.balances_sql(duck.live_mainnet_ctes())
L2_BALANCES_SQL = duck.balances_sql(duck.live_l2_ctes())
TOTAL_SUPPLY_SQL = f"""WITH {duck.live_mainnet_ctes()},
tr AS ({duck.transfer_rows()})
SELECT contract,
       coalesce(sum(v) FILTER (WHERE "from" = {duck.ZERO}), 0::BIGNUM)::VARCHAR AS minted,
       coalesce(sum(v) FILTER (WHERE "to" = {duck.ZERO}), 0::BIGNUM)::VARCHAR AS burned,
       (coalesce(sum(v) FILTER (WHERE "from" = {duck.ZERO}), 0::BIGNUM)
        - coalesce(sum(v) FILTER (WHERE "to" = {duck.ZERO}), 0::BIGNUM))::VARCHAR AS total_supply
FROM tr GROUP BY contract"""
ALLOWANCES_SQL = f"""WITH {duck.live_mainnet_ctes()},
ap AS (
  SELECT lower(address) AS contract, {duck.addr('topics[2]')} AS owner, {duck.addr('topics[3]')} AS spender,
         {duck.uint256(duck.word(0))}::VARCHAR AS allowance, block_number, log_index
  FROM live WHERE event_name = 'Approval')
SELECT contract, owner, spender, allowance, block_number FROM ap
QUALIFY row_number() OVER (PARTITION BY contract, owner, spender ORDER BY block_number DESC, log_index DESC) = 1"""
CURRENT_VOTES_SQL = f"""WITH {duck.live_mainnet_ctes()},
dv AS (
  SELECT lower(address) AS contract, {duck.addr('topics[2]')} AS delegate,
         {duck.uint256(duck.word(1))}::VARCHAR AS votes, block_number, log_index
  FROM live WHERE event_name = 'DelegateVotesChanged')
SELECT contract, delegate, votes, block_number FROM dv
QUALIFY row_number() OVER (PARTITION BY contract, delegate ORDER BY block_number DESC, log_index DESC) = 1"""
CURRENT_DELEGATES_SQL = f"""WITH {duck.live_mainnet_ctes()},
dc AS (
  SELECT lower(address) AS contract, {duck.addr('topics[2]')} AS delegator, {duck.addr('topics[4]')} AS delegate,
         block_number, log_index
  FROM live WHERE event_name = 'DelegateChanged')
SELECT contract, delegator, delegate, block_number AS since_block FROM dc
QUALIFY row_number() OVER (PARTITION BY contract, delegator ORDER BY block_number DESC, log_index DESC) = 1"""
VOTE_CHECKPOINTS_SQL = f"""WITH {duck.live_mainnet_ctes()},
dv AS (
  SELECT lower(address) AS contract, {duck.addr('topics[2]')} AS delegate, block_number, log_index,
         {duck.uint256(duck.word(1))}::VARCHAR AS votes
  FROM live WHERE event_name = 'DelegateVotesChanged'),
per_block AS (
  SELECT * FROM dv QUALIFY row_number() OVER (PARTITION BY contract, delegate, block_number ORDER BY log_index DESC) = 1)
SELECT contract, delegate,
       (row_number() OVER (PARTITION BY contract, delegate ORDER BY block_number) - 1)::INTEGER AS pos,
       block_number AS from_block, votes
FROM per_block"""
NUM_CHECKPOINTS_SQL = f"""WITH {duck.live_mainnet_ctes()}
SELECT lower(address) AS contract, {duck.addr('topics[2]')} AS delegate, count(DISTINCT block_number) AS checkpoints
FROM live WHERE event_name = 'DelegateVotesChanged' GROUP BY ALL"""
PAST_VOTES_SQL = f"""WITH {duck.live_mainnet_ctes(prefix='m_')}, {duck.live_l2_ctes(prefix='b_')},
dv AS (
  SELECT 'ethereum-mainnet' AS network, lower(address) AS contract, {duck.addr('topics[2]')} AS account,
         block_number, log_index, {duck.uint256(duck.word(1))}::VARCHAR AS votes
  FROM m_live WHERE event_name = 'DelegateVotesChanged'
  UNION ALL
  SELECT 'base-mainnet', lower(address), {duck.addr('topics[2]')}, block_number, log_index, {duck.uint256(duck.word(1))}::VARCHAR
  FROM b_live WHERE event_name = 'DelegateVotesChanged'),
pr AS (SELECT probe_id, network, lower(contract) AS contract, lower(account) AS account, block_number FROM state_probes WHERE account IS NOT NULL),
hit AS (
  SELECT pr.probe_id, dv.votes FROM pr JOIN dv
    ON dv.network = pr.network AND dv.contract = pr.contract AND dv.account = pr.account AND dv.block_number <= pr.block_number
  QUALIFY row_number() OVER (PARTITION BY pr.probe_id ORDER BY dv.block_number DESC, dv.log_index DESC) = 1)
SELECT pr.probe_id, pr.account, pr.block_number, coalesce(hit.votes, '0') AS votes FROM pr LEFT JOIN hit USING (probe_id)"""
PAST_TOTAL_SUPPLY_SQL = f"""WITH {duck.live_mainnet_ctes(prefix='m_')}, {duck.live_l2_ctes(prefix='b_')},
tr AS (
  SELECT 'ethereum-mainnet' AS network, * FROM ({duck.transfer_rows('m_live')})
  UNION ALL SELECT 'base-mainnet' AS network, * FROM ({duck.transfer_rows('b_live')})),
moves AS (
  SELECT network, contract, block_number,
         (CASE WHEN "from" = {duck.ZERO} THEN v ELSE 0::BIGNUM END) - (CASE WHEN "to" = {duck.ZERO} THEN v ELSE 0::BIGNUM END) AS d
  FROM tr WHERE "from" = {duck.ZERO} OR "to" = {duck.ZERO}),
pr AS (SELECT probe_id, network, lower(contract) AS contract, block_number FROM state_probes WHERE account IS NULL)
SELECT pr.probe_id, pr.block_number, coalesce(sum(moves.d), 0::BIGNUM)::VARCHAR AS supply
FROM pr LEFT JOIN moves ON moves.network = pr.network AND moves.contract = pr.contract AND moves.block_number <= pr.block_number
GROUP BY pr.probe_id, pr.block_number"""
