"""Owners of non-fungible tokens across all mainnet contracts.

NFT transfers share the topic of ERC-20 transfers but index the token's id,
so they carry a fourth topic and are left out of the ERC-20 tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake.functions import columns as C
from tokenlake.functions import wide as W
from tokenlake.operators.logs import latest_per
from tokenlake.operators.rollback import drop_retracted
from tokenlake.plans import duck
from tokenlake.plans.events import MAINNET
from tokenlake.sources import tables
from tokenlake.sources.config import load_event_specs, load_signals

NFT_TOPICS = 4


def nft_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Live NFT transfers, one per log position: contract, token_word (hex), to, block_number, log_index."""
    (spec,) = load_event_specs(spark, root, ["Transfer"])
    topics, topic0 = F.col("topics"), F.col("topic0")
    # The scan can filter by the plain column; where that is missing, the first topic decides.
    logs = tables.chain_logs(spark, root).where((topic0 == spec.topic0) | topic0.isNull())
    well_formed = reduce(lambda a, b: a & b, [C.hex_is_valid_topic(F.get(topics, i)) for i in range(NFT_TOPICS)])
    valid = logs.where((F.get(topics, 0) == spec.topic0) & (F.size(topics) == NFT_TOPICS) & well_formed)
    valid = valid.select("address", "topics", "block_number", "log_index", "block_timestamp", "landed_at")
    unretracted = drop_retracted(valid, load_signals(spark, root, MAINNET), "landed_at", "block_timestamp")
    return latest_per(unretracted, ["block_number", "log_index"], [F.col("landed_at").desc()]).select(
        F.lower("address").alias("contract"),
        F.lower(C.topic_word(topics, 3)).alias("token_word"),
        C.word_to_address(C.topic_word(topics, 2)).alias("to"),
        "block_number",
        "log_index",
    )


def nft_current_owners(spark: SparkSession, root: str) -> DataFrame:
    """Per contract and token: the receiver of its latest transfer, that transfer's block, and all its transfers.

    A burned token stays, owned by the zero address.
    """
    latest = F.max_by(F.struct("to", "block_number"), F.struct("block_number", "log_index"))
    owners = nft_transfers(spark, root).groupBy("contract", "token_word").agg(latest.alias("last"), F.count(F.lit(1)).alias("transfers"))
    owners = owners.transform(W.with_hex_decimal("token_id", F.col("token_word")))
    return owners.select("contract", "token_id", F.col("last.to").alias("owner"), F.col("last.block_number").alias("since_block"), "transfers")


NFT_CURRENT_OWNERS_SQL = f"""WITH sig AS (
  SELECT signaled_at, rollback_timestamp FROM fork_signals
  WHERE network = 'ethereum-mainnet' AND coalesce(rollback_timestamp, 0) <> 0),
moved AS (
  SELECT * FROM chain_logs l
  WHERE topics[1] = (SELECT topic0 FROM event_specs WHERE event_name = 'Transfer') AND len(topics) = 4
    AND list_bool_and(list_transform(topics, lambda t: coalesce(regexp_full_match(t, '0x[0-9a-fA-F]{{64}}'), false)))
    AND NOT EXISTS (SELECT 1 FROM sig WHERE sig.signaled_at > l.landed_at AND l.block_timestamp > sig.rollback_timestamp)
  QUALIFY row_number() OVER (PARTITION BY block_number, log_index ORDER BY landed_at DESC) = 1),
named AS (
  SELECT lower(address) AS contract, {duck.uint256('substr(topics[4], 3, 64)')}::VARCHAR AS token_id,
         {duck.addr('topics[3]')} AS owner, block_number, log_index
  FROM moved)
SELECT contract, token_id, owner, block_number AS since_block, count(*) OVER (PARTITION BY contract, token_id) AS transfers
FROM named
QUALIFY row_number() OVER (PARTITION BY contract, token_id ORDER BY block_number DESC, log_index DESC) = 1"""
