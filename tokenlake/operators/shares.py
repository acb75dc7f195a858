"""How few of a group's largest values make up a given share of its total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenlake.functions import wide as W
from tokenlake.sources.workspace import ensure_checkpoint_dir


def _passes(percent: Column, totals: Sequence[Column], parts: Sequence[Column]) -> Column:
    """True where the sum in limbs ``parts`` is above ``percent`` of the one in ``totals``."""
    hundred = F.lit(100).cast("decimal(3,0)")
    return W.exceeds_zero([p * hundred - t * percent.cast("decimal(3,0)") for p, t in zip(parts, totals)])


def _running(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Add what the rows before each one hold: count ``n_before`` and limbs ``b0``..; rows carry ``n`` and ``s0``.."""
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    sums = {f"b{i}": F.coalesce(F.sum(f"s{i}").over(before), F.lit(0)) for i in range(W.N_LIMBS)}
    return df.withColumns(sums | {"n_before": F.coalesce(F.sum("n").over(before), F.lit(0))})


def _crossing(df: DataFrame) -> DataFrame:
    """The rows at which the running sum first passes the share."""
    total, before = W.limb_cols("t"), W.limb_cols("b")
    upto = [b + s for b, s in zip(before, W.limb_cols("s"))]
    return df.where(_passes(F.col("percent"), total, upto) & ~_passes(F.col("percent"), total, before))


def fewest_above(df: DataFrame, keys: Sequence[str], value: str, percents: Sequence[int]) -> DataFrame:
    """For each group and percentage: the smallest number of values that together exceed it.

    ``value`` holds positive base-10 text. Returns ``keys``, ``percent``, ``total`` (exact
    text), ``members`` (rows of the group) and ``fewest``.

    No task sorts a whole group. Values are first summed by size class, their number of
    digits and first three digits, which gives a few thousand rows per group at most. Only the class in
    which the sum passes the share is looked at value by value, equal values as one row.
    """
    ensure_checkpoint_dir(df.sparkSession)
    size = F.concat(F.lpad(F.length("value").cast("string"), 3, "0"), F.rpad(F.left("value", F.lit(3)), 3, "0"))
    same = df.groupBy(*keys, F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n")).withColumn("size", size)
    same = same.withColumns({f"s{i}": p * F.col("n").cast("decimal(18,0)") for i, p in enumerate(W.limbs(F.col("value")))}).checkpoint()
    add = [F.sum(f"s{i}").cast("decimal(38,0)").alias(f"s{i}") for i in range(W.N_LIMBS)]
    classes = same.groupBy(*keys, "size").agg(F.sum("n").alias("n"), *add)
    group = Window.partitionBy(*keys)
    classes = classes.withColumns({f"t{i}": F.sum(f"s{i}").over(group) for i in range(W.N_LIMBS)} | {"members": F.sum("n").over(group)})
    classes = _running(classes, keys, F.col("size").desc()).withColumn("percent", F.explode(F.array(*[F.lit(p) for p in percents])))
    totals = [f"t{i}" for i in range(W.N_LIMBS)]
    passed = _crossing(classes).select(*keys, "size", "percent", "members", *totals, F.col("n_before").alias("n_above"), *[F.col(f"b{i}").alias(f"a{i}") for i in range(W.N_LIMBS)])

    inside = _running(same.join(passed, [*keys, "size"]), [*keys, "percent"], W.sort_key(F.col("value")).desc())
    inside = inside.withColumns({f"b{i}": F.col(f"b{i}") + F.col(f"a{i}") for i in range(W.N_LIMBS)})
    last = _crossing(inside).transform(W.with_rendered("total", W.limb_cols("t")))
    # Of equal values, the number that is needed: estimated in floating point, then settled exactly.
    above = last.transform(W.with_rendered("above", W.limb_cols("b")))
    guess = (W.to_double(F.col("total")) * F.col("percent") / 100 - W.to_double(F.col("above"))) / W.to_double(F.col("value"))
    low = F.greatest(F.lit(1), F.floor(guess) - F.lit(1))
    single = W.limbs(F.col("value"))
    needed = [
        F.when(_passes(F.col("percent"), W.limb_cols("t"), [b + v * F.col("low").cast("decimal(18,0)") + v * F.lit(k) for b, v in zip(W.limb_cols("b"), single)]), F.col("low") + k)
        for k in range(4)
    ]
    return above.withColumn("low", low.cast("long")).select(
        *keys, "percent", "total", F.col("members").cast("long").alias("members"),
        (F.col("n_above") + F.col("n_before") + F.coalesce(*needed, F.col("n"))).cast("long").alias("fewest"),
    )
