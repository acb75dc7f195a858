"""Daily volumes as they were known when the day ended, against what late logs and rollbacks made of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenlake.functions import columns as C
from tokenlake.functions import wide as W
from tokenlake.operators.logs import latest_per
from tokenlake.operators.rollback import is_retracted, was_retracted_by
from tokenlake.plans import duck
from tokenlake.plans.events import TokenContext, landed_candidates, typed_events

DAY_SECONDS = 86_400


def daily_volume_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Per day: transfers and volume known at its end and finally, and the difference.

    All days are judged in one pass. Every version of a log is asked which version was valid
    at the end of the day it belongs to, and which one is valid now (a null ``known_us``).
    The versions of one log meet in one task; there are a handful of each.
    """
    ctx = TokenContext.load(spark, root)
    position = ["block_number", "log_index"]
    logs = landed_candidates(ctx).where(F.col("reason").isNull())
    day_end = (F.floor(F.col("block_timestamp") / DAY_SECONDS) + 1) * DAY_SECONDS * 1_000_000
    logs = logs.withColumn("day_end", day_end.cast("long"))
    logs = logs.withColumn("day_ends", F.collect_set("day_end").over(Window.partitionBy(*position)))
    asked = logs.withColumn("known_us", F.explode(F.array_append("day_ends", F.lit(None).cast("long"))))
    gone = F.when(F.col("known_us").isNull(), is_retracted(F.col("arrival"), F.col("block_timestamp"), ctx.signals)).otherwise(
        (F.unix_micros("arrival") >= F.col("known_us")) | was_retracted_by(F.col("known_us"), F.col("arrival"), F.col("block_timestamp"), ctx.signals)
    )
    valid = latest_per(asked.where(~gone), [*position, "known_us"], [F.col("arrival").desc()])
    own_day = valid.where(F.col("known_us").isNull() | (F.col("known_us") == F.col("day_end")))
    transfers = typed_events(own_day, ctx.spec("Transfer"), ["known_us"])

    final, parts = F.col("known_us").isNull(), W.limbs(F.col("value"))
    sums = transfers.groupBy(C.utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.when(~final, 1)).alias("first_transfers"),
        F.count(F.when(final, 1)).alias("final_transfers"),
        *[F.coalesce(F.sum(F.when(~final, p)), F.lit(0)).alias(f"a{i}") for i, p in enumerate(parts)],
        *[F.coalesce(F.sum(F.when(final, p)), F.lit(0)).alias(f"b{i}") for i, p in enumerate(parts)],
    )
    first, last = W.limb_cols("a"), W.limb_cols("b")
    return sums.select(
        "day", "first_transfers", "final_transfers", W.rendered(first).alias("first_volume"), W.rendered(last).alias("final_volume"),
        W.rendered([b - a for a, b in zip(first, last)]).alias("revision"),
    )


# The live transfers are worked out anew for the end of every day.
DAILY_VOLUME_REVISIONS_SQL = f"""WITH {duck.live_mainnet_ctes()},
days AS (SELECT DISTINCT date_trunc('day', {duck.ts('block_timestamp')}) + INTERVAL 1 DAY AS day_end FROM valid),
known AS (
  SELECT v.*, day_end FROM days JOIN valid v ON v.landed_at < day_end
  WHERE NOT EXISTS (SELECT 1 FROM sig WHERE sig.signaled_at < day_end AND sig.signaled_at > v.landed_at AND v.block_timestamp > sig.rollback_timestamp)
  QUALIFY row_number() OVER (PARTITION BY day_end, v.block_number, v.log_index ORDER BY v.landed_at DESC) = 1),
early AS (SELECT * FROM known WHERE date_trunc('day', {duck.ts('block_timestamp')}) + INTERVAL 1 DAY = day_end),
f AS (SELECT timestamp::DATE AS day, count(*) AS n, sum(v) AS v FROM ({duck.transfer_rows('early')}) GROUP BY 1),
l AS (SELECT timestamp::DATE AS day, count(*) AS n, sum(v) AS v FROM ({duck.transfer_rows()}) GROUP BY 1)
SELECT day, coalesce(f.n, 0) AS first_transfers, coalesce(l.n, 0) AS final_transfers,
       coalesce(f.v, 0::BIGNUM)::VARCHAR AS first_volume, coalesce(l.v, 0::BIGNUM)::VARCHAR AS final_volume,
       (coalesce(l.v, 0::BIGNUM) - coalesce(f.v, 0::BIGNUM))::VARCHAR AS revision
FROM f FULL JOIN l USING (day)"""
