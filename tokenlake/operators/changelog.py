"""Signed changelogs: rows carry ``sign`` +1 when written and -1 when cancelled.

A row's identity is every column except the sign (and storage columns such
as ``batch_id``). Live rows are the identities whose signs sum above zero;
one row comes out per live identity, however large the sum. Collapsing is a
hash aggregate on the identity with map-side partial sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NON_IDENTITY = ("sign", "batch_id")


def identity_columns(df: DataFrame, exclude: Sequence[str] = NON_IDENTITY) -> list[str]:
    return [c for c in df.columns if c not in exclude]


def collapse_signed_rows(df: DataFrame, sign: str = "sign", exclude: Sequence[str] = NON_IDENTITY) -> DataFrame:
    """Live identities of a signed changelog (no sign column in the output)."""
    keys = identity_columns(df, tuple(exclude) + (sign,))
    return df.groupBy(*keys).agg(F.sum(sign).alias("__net")).where(F.col("__net") > 0).drop("__net")


def net_signs(df: DataFrame, sign: str = "sign", exclude: Sequence[str] = NON_IDENTITY) -> DataFrame:
    """Identity columns plus ``net``, the sum of signs, for every identity."""
    keys = identity_columns(df, tuple(exclude) + (sign,))
    return df.groupBy(*keys).agg(F.sum(sign).alias("net"))


def cancellations(live: DataFrame, copies: str | None = None) -> DataFrame:
    """-1 rows that cancel ``live`` rows: one per row, or ``copies`` per row when given."""
    if copies is None:
        return live.withColumn("sign", F.lit(-1).cast("tinyint"))
    rep = live.withColumn("__rep", F.explode(F.array_repeat(F.lit(1), F.col(copies).cast("int")))).drop("__rep", copies)
    return rep.withColumn("sign", F.lit(-1).cast("tinyint"))
