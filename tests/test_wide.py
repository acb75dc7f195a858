"""Exact 256-bit arithmetic against Python integers."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tokenlake.functions import wide as W

EDGES = [0, 1, 2**64 - 1, 2**64, 10**38 - 1, 10**38, 2**128 - 1, 2**128, 2**255, 2**256 - 1]
u256 = st.integers(min_value=0, max_value=2**256 - 1)
signed = st.integers(min_value=-(2**260), max_value=2**260)


def test_edge_amounts_decode(spark):
    rows = [(format(v, "064x"), str(v)) for v in EDGES] + [(format(v, "064X"), str(v)) for v in EDGES]
    df = spark.createDataFrame(rows, "w string, v string").transform(W.with_hex_decimal("d", F.col("w")))
    assert all(r.d == r.v for r in df.collect())


def test_several_words_decode_in_methods_that_the_jvm_compiles(spark):
    # The JVM interprets methods of over 8,000 bytes, which is many times slower.
    df = spark.range(3).select(*[F.when(F.col("id") > 0, F.lpad(F.hex(F.col("id") * n), 64, "0")).alias(f"w{n}") for n in (1, 2, 3)])
    for n in (1, 2, 3):
        df = df.transform(W.with_hex_decimal(f"d{n}", F.col(f"w{n}")))
    df = df.select("d1", "d2", "d3")
    assert sorted(map(tuple, df.collect()), key=str) == [("1", "2", "3"), ("2", "4", "6"), (None, None, None)]
    stages = df._jdf.queryExecution().debug().codegenToSeq()
    assert max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())) < 8000


@settings(max_examples=5, deadline=None)
@given(st.lists(u256, min_size=1, max_size=60))
def test_hex_decode_matches_python(spark, values):
    rows = [(format(v, "064x"),) for v in values]
    out = spark.createDataFrame(rows, "w string").transform(W.with_hex_decimal("d", F.col("w"))).collect()
    assert [int(r.d) for r in out] == values
    assert all(r.d == str(int(r.w, 16)) for r in out)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), signed), min_size=1, max_size=80))
def test_grouped_sums_are_exact(spark, rows):
    df = spark.createDataFrame([(k, str(v)) for k, v in rows], "k int, v string")
    out = df.groupBy("k").agg(*W.sum_text(F.col("v"), "_s")).transform(W.with_rendered("s", W.limb_cols("_s")))
    want = {}
    for k, v in rows:
        want[k] = want.get(k, 0) + v
    assert {r.k: r.s for r in out.collect()} == {k: str(v) for k, v in want.items()}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(signed, signed, st.integers(1, 10**15)), min_size=1, max_size=40))
def test_add_sub_compare_floor_div(spark, rows):
    df = spark.createDataFrame([(str(a), str(b), n) for a, b, n in rows], "a string, b string, n long")
    df = (
        df.transform(W.with_sum("s", F.col("a"), F.col("b")))
        .transform(W.with_difference("d", F.col("a"), F.col("b")))
        .transform(W.with_floor_div("q", F.col("a"), F.col("n")))
        .withColumn("c", W.compare(F.col("a"), F.col("b")))
    )
    for r in df.collect():
        a, b = int(r.a), int(r.b)
        assert r.s == str(a + b)
        assert r.d == str(a - b)
        assert r.q == str(a // r.n)
        assert r.c == (a > b) - (a < b)


def test_sort_keys_order_numerically(spark):
    values = [-(2**200), -5, -1, 0, 1, 9, 10, 2**64, 2**256 - 1]
    df = spark.createDataFrame([(str(v),) for v in values], "v string")
    got = [int(r.v) for r in df.orderBy(W.signed_sort_key(F.col("v"))).collect()]
    assert got == sorted(values)


def test_fits_decimal38(spark):
    df = spark.createDataFrame([(str(10**38 - 1),), (str(10**38),)], "v string")
    assert [r.f for r in df.select(W.fits_decimal38(F.col("v")).alias("f")).collect()] == [True, False]
