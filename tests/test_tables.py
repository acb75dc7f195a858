"""Event-table jobs: DDL is idempotent, JSON lines round-trip, compaction keeps live rows."""

import json
import os

from pyspark.sql import functions as F

from tokenlake.plans import tables as TJ
from tokenlake.plans.quality import rollback_retractions
from tokenlake.plans.state import events_of
from tokenlake.sources.sinks import write_monthly


def test_ensure_event_tables_twice_changes_nothing(spark, small_dir, scratch_dir):
    first = sorted(TJ.ensure_event_tables(spark, small_dir, scratch_dir).collect())
    listing = sorted(os.listdir(scratch_dir))
    second = sorted(TJ.ensure_event_tables(spark, small_dir, scratch_dir).collect())
    assert first == second and sorted(os.listdir(scratch_dir)) == listing
    assert spark.read.parquet(f"{scratch_dir}/tok_evt_transfer").count() == 0
    names = {r.table_name for r in first}
    assert "tok_evt_delegate_votes_changed" in names and len(names) == 14
    cols = [r.column_name for r in sorted(first) if r.table_name == "tok_evt_transfer"]
    assert cols == ["block_number", "transaction_hash", "contract", "log_index", "timestamp", "from", "to", "value", "sign"]


def test_json_lines_round_trip(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "json")
    lines = {(r.block_number, r.log_index): r.json for r in TJ.export_json_rows(spark, small_dir, out).collect()}
    written = [json.loads(x.value) for x in spark.read.text(out).collect()]
    assert len(written) == len(lines)
    tr = events_of(spark, small_dir, "Transfer").collect()
    for r in tr:
        obj = json.loads(lines[(r.block_number, r.log_index)])
        assert list(obj) == TJ.JSON_KEYS
        assert obj["value"] == r.value and isinstance(obj["value"], str)
        assert obj["timestamp"] == r.timestamp.strftime("%Y-%m-%d %H:%M:%S")
        assert (obj["from"], obj["to"], obj["sign"]) == (r["from"], r["to"], 1)


def test_compaction_keeps_exactly_the_live_rows(spark, small_dir, scratch_dir):
    report = TJ.compact_event_table(spark, small_dir).collect()
    live = TJ.collapse_signed_transfers(spark, small_dir).withColumn("yyyymm", (F.year("timestamp") * 100 + F.month("timestamp")))
    per_month = {r.yyyymm: r["count"] for r in live.groupBy("yyyymm").count().collect()}
    assert all(r.rows_after == per_month.get(r.yyyymm, 0) for r in report)
    assert all(r.rows_before >= r.rows_after for r in report)
    assert spark.newSession().table("transfer_changelog").count() == live.count()


def test_fully_cancelled_table_compacts_to_empty(spark, scratch_dir):
    rows = spark.sql("select 1L block_number, 0 log_index, timestamp'2024-05-01' timestamp, inline(array(struct(1Y sign), struct(-1Y sign)))")
    write_monthly(rows, f"{scratch_dir}/old", ["block_number"])
    report = TJ.compact_months(spark, f"{scratch_dir}/old", f"{scratch_dir}/new").collect()
    assert [(r.yyyymm, r.rows_before, r.rows_after) for r in report] == [(202405, 2, 0)]
    assert spark.read.parquet(f"{scratch_dir}/new").count() == 0


def test_rollbacks_are_appended_once(spark, small_dir, scratch_dir):
    def minus_rows():
        names = [n for n in os.listdir(scratch_dir) if n.startswith("tok_evt_") and n != "tok_evt_positions"]
        assert len(names) == 7
        return {n: [r.sign for r in spark.read.parquet(f"{scratch_dir}/{n}").collect()] for n in names}

    first = rollback_retractions(spark, small_dir, scratch_dir).collect()
    written = minus_rows()
    assert first and sum(map(len, written.values())) == sum(r.copies for r in first)
    assert {sign for signs in written.values() for sign in signs} == {-1}
    moved = spark.read.parquet(f"{scratch_dir}/tok_evt_positions")
    assert {r.signal_id for r in first} <= {r.signal_id for r in moved.collect()}
    assert rollback_retractions(spark, small_dir, scratch_dir).count() == 0
    assert minus_rows() == written
