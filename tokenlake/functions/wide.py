"""Exact unsigned and signed 256-bit integers with native Spark expressions.

Token amounts are 256-bit words, but Spark decimals stop at 38 digits. Values
are therefore stored as base-10 text (what an indexer writes anyway) and
computed on as a short list of ``decimal(38,0)`` limbs of 18 digits each:

    value = sum(limb[i] * 10**(18 * i))

Limbs may carry any sign while they are summed; rendering normalises the
carries. A sum of N values keeps every limb below N * 10**18, so groups of
up to about 10**16 rows stay exact, far inside the 34 significant digits that
Spark keeps through negation. Every negation here is a subtraction, because
Spark's unary minus on a wide decimal rounds.

Carry propagation is a chain: each step needs the previous carry twice.
Written as one nested Column it would grow exponentially. Decoding a hex
word, which runs once per log, is therefore a DataFrame transform adding one
projection per step over longs: the projections stay separate in the
optimized plan and whole-stage codegen fuses those of one word. Rendering limb sums,
which runs once per aggregated row, uses the ``aggregate`` higher-order
function instead, which keeps the expression small. Nothing is a Python UDF.

Column functions: ``limbs``, ``signed_limbs``, ``rendered``, ``sort_key``,
``signed_sort_key``, ``compare``, ``to_double``, ``fits_decimal38``.
DataFrame transforms (``df.transform(...)``): ``with_hex_decimal``,
``with_rendered``, ``with_sum``, ``with_difference``, ``with_floor_div``.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Limbs used for arithmetic: 18 decimal digits each; 4 full limbs plus a top
# limb that takes whatever digits are left, which covers sums far beyond 2**256.
LIMB_DIGITS = 18
N_LIMBS = 5
_LIMB_BASE = 10**LIMB_DIGITS
_DEC = "decimal(38,0)"
_LOW_DIGITS = LIMB_DIGITS * (N_LIMBS - 1)

# Hex word to decimal text: eight 32-bit limbs in, ten base 10**8 digits out.
_B8 = 10**8
_HEX_LIMBS = 8
_OUT_DIGITS = 10

MAX_UINT256 = 2**256 - 1
MAX_UINT256_TEXT = str(MAX_UINT256)
ZERO_TEXT = "0"

_tags = itertools.count()


def _tag() -> str:
    return f"__w{next(_tags)}_"


def _base_digits(n: int, base: int, count: int) -> list[int]:
    out = []
    for _ in range(count):
        out.append(n % base)
        n //= base
    return out


# _POW[k][j] is base 10**8 digit j of 2**(32k).
_POW = [_base_digits(2 ** (32 * k), _B8, _OUT_DIGITS) for k in range(_HEX_LIMBS)]


def _strip_zeros(text: Column) -> Column:
    """Remove leading zeros, keeping a single '0' for zero."""
    return F.regexp_replace(text, r"^0+(?=.)", "")


def _dec0() -> Column:
    return F.lit(0).cast(_DEC)


def _neg(c: Column) -> Column:
    return _dec0() - c


def _drop_tagged(df: DataFrame, tag: str) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(tag)])


def with_hex_decimal(out: str, word: Column) -> Callable[[DataFrame], DataFrame]:
    """Add ``out``: 64 hex digits (either case, no 0x) read as an unsigned integer in base 10.

    The word is cut into eight 32-bit limbs with ``conv``; base 10**8 output
    digit j is the carry-propagated sum of limb[k] * (digit j of 2**(32k)).
    Every intermediate fits a long. A null word gives null. Each stage is one
    projection written as SQL text, which keeps plan building cheap. The digits
    are joined by a higher-order function, which ends the generated method there:
    two numbers in one method would make it too long for the JVM to compile.
    """

    def run(df: DataFrame) -> DataFrame:
        t = _tag()
        df = df.withColumn(f"{t}w", F.lpad(word, 64, "0"))
        limbs_sql = [
            f"CAST(conv(substring(`{t}w`, {57 - 8 * k}, 8), 16, 10) AS BIGINT) AS `{t}L{k}`" for k in range(_HEX_LIMBS)
        ]
        df = df.selectExpr("*", *limbs_sql)
        sums = []
        for j in range(_OUT_DIGITS):
            terms = [f"`{t}L{k}` * {_POW[k][j]}" for k in range(_HEX_LIMBS) if _POW[k][j]]
            sums.append(f"CAST({' + '.join(terms) if terms else '0'} AS BIGINT) AS `{t}s{j}`")
        df = df.selectExpr("*", *sums)
        carry = "0"
        for j in range(_OUT_DIGITS):
            # One projection per carry step; the step's total is a single add, so it is
            # written out for both the digit and the carry rather than stored.
            total = f"(`{t}s{j}` + {carry})"
            df = df.selectExpr("*", f"pmod({total}, {_B8}) AS `{t}d{j}`", f"{total} div {_B8} AS `{t}c{j}`")
            carry = f"`{t}c{j}`"
        digits = ", ".join(f"`{t}d{j}`" for j in reversed(range(_OUT_DIGITS)))
        df = df.withColumn(out, _strip_zeros(F.expr(f"IF(`{t}w` IS NULL, NULL, array_join(transform(array({digits}), d -> lpad(CAST(d AS STRING), 8, '0')), ''))")))
        return _drop_tagged(df, t)

    return run


def limbs(value: Column) -> list[Column]:
    """Signed base-10 text ('-' allowed, up to about 110 digits) as decimal limbs."""
    neg = value.startswith("-")
    mag = F.when(neg, value.substr(F.lit(2), F.length(value))).otherwise(value)
    low = F.lpad(F.right(mag, F.lit(_LOW_DIGITS)), _LOW_DIGITS, "0")
    out = []
    for i in range(N_LIMBS - 1):
        start = _LOW_DIGITS - LIMB_DIGITS * (i + 1) + 1
        out.append(F.substring(low, start, LIMB_DIGITS).cast(_DEC))
    top = (
        F.when(F.length(mag) > _LOW_DIGITS, mag.substr(F.lit(1), F.length(mag) - _LOW_DIGITS))
        .otherwise(F.lit("0"))
        .cast(_DEC)
    )
    out.append(top)
    return [F.when(neg, _neg(x)).otherwise(x) for x in out]


def signed_limbs(value: Column, negative: Column) -> list[Column]:
    """Limbs of a base-10 text value, negated where ``negative`` is true."""
    return [F.when(negative, _neg(x)).otherwise(x) for x in limbs(value)]


def sum_limbs(parts: Sequence[Column], prefix: str) -> list[Column]:
    """Aggregate expressions that sum each limb, aliased ``prefix0..``."""
    return [F.sum(p).alias(f"{prefix}{i}") for i, p in enumerate(parts)]


def sum_text(value: Column, prefix: str) -> list[Column]:
    """Aggregates summing a signed base-10 text column; render with ``limb_cols(prefix)``."""
    return sum_limbs(limbs(value), prefix)


def limb_cols(prefix: str) -> list[Column]:
    return [F.col(f"{prefix}{i}") for i in range(N_LIMBS)]


def _normalised_text(parts: Column) -> Column:
    """struct(top, text) for an array of signed limbs: digits carried into [0, 10**18).

    ``aggregate`` walks the limbs from the lowest, so the expression stays
    linear in the number of limbs whatever the carry chain.
    """
    base = F.lit(_LIMB_BASE).cast("decimal(19,0)")

    def step(acc: Column, x: Column) -> Column:
        t = (x + acc["carry"]).cast(_DEC)
        d = F.pmod(t, base)
        return F.struct(
            ((t - d) / base).cast(_DEC).alias("carry"),
            F.concat(F.lpad(d.cast("string"), LIMB_DIGITS, "0"), acc["text"]).alias("text"),
        )

    init = F.struct(_dec0().alias("carry"), F.lit("").alias("text"))
    return F.aggregate(parts, init, step)


def _text_of(norm: Column) -> Column:
    top = norm["carry"]
    return _strip_zeros(F.concat(F.when(top > 0, top.cast("string")).otherwise(F.lit("")), norm["text"]))


def rendered(parts: Sequence[Column]) -> Column:
    """Signed base-10 text of sum(parts[i] * 10**(18 i)), '-' for negatives, no leading zeros.

    Meant for aggregated rows (one call per output row); it is interpreted
    rather than code-generated, which keeps generated code small.
    """
    arr = F.array(*[F.coalesce(p.cast(_DEC), _dec0()) for p in parts])
    pos = _normalised_text(arr)
    neg = _normalised_text(F.transform(arr, _neg))
    return F.when(pos["carry"] >= 0, _text_of(pos)).otherwise(F.concat(F.lit("-"), _text_of(neg)))


def exceeds_zero(parts: Sequence[Column]) -> Column:
    """True where sum(parts[i] * 10**(18 i)) is positive; limbs may carry any sign."""
    norm = _normalised_text(F.array(*[F.coalesce(p.cast(_DEC), _dec0()) for p in parts]))
    above = lambda n: (n["carry"] > 0) | ((n["carry"] == 0) & n["text"].rlike("[1-9]"))
    return F.exists(F.array(norm), above)


def with_rendered(out: str, parts: Sequence[Column]) -> Callable[[DataFrame], DataFrame]:
    """Add ``out``: the :func:`rendered` text of the limbs."""

    def run(df: DataFrame) -> DataFrame:
        return df.withColumn(out, rendered(parts))

    return run


def with_sum(out: str, a: Column, b: Column) -> Callable[[DataFrame], DataFrame]:
    """Add ``out`` = a + b for signed base-10 texts."""
    return with_rendered(out, [x + y for x, y in zip(limbs(a), limbs(b))])


def with_difference(out: str, a: Column, b: Column) -> Callable[[DataFrame], DataFrame]:
    """Add ``out`` = a - b for signed base-10 texts."""
    return with_rendered(out, [x - y for x, y in zip(limbs(a), limbs(b))])


def with_scaled(out: str, a: Column, k: int) -> Callable[[DataFrame], DataFrame]:
    """Add ``out`` = a * k for a signed base-10 text and a small integer (|k| < 10**12)."""
    return with_rendered(out, [x * F.lit(k).cast("decimal(13,0)") for x in limbs(a)])


def with_floor_div(out: str, a: Column, n: Column) -> Callable[[DataFrame], DataFrame]:
    """Add ``out`` = floor(a / n) for a signed base-10 text a and a positive long n < 10**18."""

    def run(df: DataFrame) -> DataFrame:
        t = _tag()
        base = F.lit(_LIMB_BASE).cast("decimal(19,0)")
        df = df.withColumn(f"{t}neg", is_negative(a)).withColumn(f"{t}n", n.cast(_DEC))
        mag = limbs(F.regexp_replace(a, "^-", ""))
        df = df.withColumns({f"{t}m{i}": m for i, m in enumerate(mag)})
        rem: Column = _dec0()
        for i in reversed(range(N_LIMBS)):
            df = df.withColumn(f"{t}cur{i}", rem * base + F.col(f"{t}m{i}"))
            cur = F.col(f"{t}cur{i}")
            df = df.withColumn(f"{t}r{i}", F.pmod(cur, F.col(f"{t}n")))
            df = df.withColumn(f"{t}q{i}", ((cur - F.col(f"{t}r{i}")) / F.col(f"{t}n")).cast(_DEC))
            rem = F.col(f"{t}r{i}")
        quot = [F.col(f"{t}q{i}") for i in range(N_LIMBS)]
        # floor of a negative quotient with a remainder rounds away from zero
        bump = F.when(F.col(f"{t}neg") & (rem > 0), F.lit(1)).otherwise(F.lit(0)).cast(_DEC)
        signed = [F.when(F.col(f"{t}neg"), _neg(q)).otherwise(q) for q in quot]
        signed[0] = signed[0] - bump
        df = df.transform(with_rendered(out, signed))
        return _drop_tagged(df, t)

    return run


def is_negative(a: Column) -> Column:
    return a.startswith("-")


def is_positive(a: Column) -> Column:
    return ~a.startswith("-") & (a != ZERO_TEXT)


def sort_key(a: Column, width: int = 120) -> Column:
    """Text that orders non-negative base-10 values numerically."""
    return F.lpad(a, width, "0")


def signed_sort_key(a: Column, width: int = 120) -> Column:
    """Text that orders signed base-10 values numerically (negatives first)."""
    mag = F.regexp_replace(a, "^-", "")
    # The nines' complement of a padded magnitude reverses its order.
    comp = F.translate(F.lpad(mag, width, "0"), "0123456789", "9876543210")
    return F.when(is_negative(a), F.concat(F.lit("0"), comp)).otherwise(
        F.concat(F.lit("1"), F.lpad(a, width, "0"))
    )


def compare(a: Column, b: Column) -> Column:
    """-1, 0 or 1 as signed base-10 texts a < b, a = b, a > b."""
    ka, kb = signed_sort_key(a), signed_sort_key(b)
    return F.when(ka < kb, -1).when(ka > kb, 1).otherwise(0)


def least(a: Column, b: Column) -> Column:
    return F.when(compare(a, b) <= 0, a).otherwise(b)


def to_double(a: Column) -> Column:
    """Nearest double of a signed base-10 text, for shares and ratios."""
    return a.cast("double")


def fits_decimal38(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "^-", "")) <= 38
