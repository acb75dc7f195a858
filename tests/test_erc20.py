"""Events of all tokens: the written tables hold the live rows, and sketches stay close to exact counts."""

import os

from pyspark.sql import functions as F

from tokenlake.plans import erc20
from tokenlake.sources.config import ZERO_ADDRESS


def test_each_event_has_its_own_table(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "erc20")
    rows = erc20.index_erc20_all_contracts(spark, small_dir, out)
    live = erc20.erc20_events(spark, small_dir).select(*rows.columns)
    assert rows.count() == live.count() > 0 and rows.exceptAll(live).isEmpty()
    transfers = spark.read.parquet(f"{out}/event_name=Transfer")
    assert transfers.count() == live.where("event_name = 'Transfer'").count()
    assert "yyyymm" in transfers.columns


def test_receivers_are_close_to_the_exact_count(spark, data_dir):
    transfers = erc20.erc20_events(spark, data_dir).where("event_name = 'Transfer'")
    receiver = F.when(F.col("party_b") != ZERO_ADDRESS, F.col("party_b"))
    exact = {r.contract: r.n for r in transfers.groupBy("contract").agg(F.countDistinct(receiver).alias("n")).collect()}
    got = {r.contract: r.receivers for r in erc20.approx_holders_by_contract(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[c] - n) <= 0.02 * n for c, n in exact.items())
