import datetime as dt

from pyspark.sql import functions as F

from tokenlake.functions import columns as C
from tokenlake.plans.loading import load_json_events
from tokenlake.sources.config import EventSpec, Param

CLAIM = EventSpec("Claim", "0xc", "Claim(address,uint256)", (Param("claimant", "address", True), Param("paidAmount", "uint256")))
PAUSED = EventSpec("Paused", "0xp", "Paused()")
REST = '"contract":"0xAB","blockNumber":7,"transactionHash":"0x1","logIndex":%d'


def test_times_are_floored_to_seconds(spark):
    row = spark.sql("select timestamp'1969-12-31 23:59:59.5' t, '2024-01-31T12:00:00.987Z' iso, 'soon' bad")
    got = row.select(C.to_unix_time(F.col("t")), F.unix_seconds(C.parse_timestamp(F.col("iso"))), C.parse_timestamp(F.col("bad"))).first()
    assert tuple(got) == (-1, 1706702400, None)


def test_lines_go_to_their_tables_or_to_quarantine(spark, tmp_path):
    # Made-up lines; the amount has 78 digits.
    amount = "9" * 78
    good = [
        ("Claim", '{"claimant":"0xc1","paidAmount":"%s","timestamp":"2024-01-31T12:00:00.000Z",%s}' % (amount, REST % 0)),
        ("Claim", '{ %s , "timestamp" : "2024-01-31T14:00:00+02:00", "paidAmount":"5", "claimant":"0xc2" }' % (REST % 1)),
        ("Claim", '{"claimant":"0xc3","paidAmount":"0","timestamp":1706702400,%s}' % (REST % 2)),
        ("Paused", '{"timestamp":"2024-01-31 12:00:00",%s}' % (REST % 3)),
    ]
    bad = [
        ("Claim", good[0][1][:60], "not_json"),
        ("Claim", None, "not_json"),
        ("Claim", '{"claimant":"0xc1","timestamp":1706702400,%s}' % (REST % 4), "missing_field"),
        ("Claim", '{"claimant":"0xc1","paidAmount":"1","timestamp":"soon",%s}' % (REST % 5), "missing_field"),
        ("Minted", good[0][1], "unknown_event"),
        (None, good[0][1], "unknown_event"),
    ]
    lines = spark.createDataFrame(good + [b[:2] for b in bad], "event_name string, line string")
    rows = load_json_events(lines, [CLAIM, PAUSED], "t", str(tmp_path)).orderBy("log_index").collect()
    assert [(r.event_name, r.args) for r in rows] == [
        ("Claim", {"claimant": "0xc1", "paid_amount": amount}),
        ("Claim", {"claimant": "0xc2", "paid_amount": "5"}),
        ("Claim", {"claimant": "0xc3", "paid_amount": "0"}),
        ("Paused", {}),
    ]
    assert {(r.block_number, r.contract, r.timestamp.astimezone(dt.timezone.utc).isoformat()) for r in rows} == {(7, "0xab", "2024-01-31T12:00:00+00:00")}
    aside = spark.read.parquet(f"{tmp_path}/t_quarantine").select("event_name", "line", "reason").collect()
    assert sorted(map(tuple, aside), key=str) == sorted(bad, key=str)
