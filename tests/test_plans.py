"""Plan checks: filters reach the scan, decoding stays in the JVM, columns are pruned."""

from tokenlake.plans import decoding, state


def plan(df):
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_decode_has_no_python_and_pushes_topic_filter(spark, data_dir):
    text = plan(decoding.decode_transfer(spark, data_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "PushedFilters" in text and "EqualTo(topic0,0xddf252ad" in text


def test_balances_prunes_columns(spark, data_dir):
    text = plan(state.balances(spark, data_dir))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert scan
    assert all("transaction_index" not in line and "block_hash" not in line for line in scan)
    assert "IsNotNull(block_number)" in text or "GreaterThanOrEqual(block_number" in text
