"""The streaming indexer against the batch definition of the live event set."""

import dataclasses
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tokenlake.plans.events import MAINNET, TokenContext, generic_events, live_logs
from tokenlake.plans.state import balances_of, current_votes_of, typed_events
from tokenlake.streaming import indexer, jobs
from tokenlake.sources.config import EventSpec, Param, Signal, Stream
from tokenlake.streaming.indexer import EventIndexer


def land(spark, src, arrival, out):
    """Write the table again as one file per arrival month, in arrival order."""
    df = spark.read.parquet(src)
    months = [r[0] for r in df.select(F.date_format(arrival, "yyyyMM")).distinct().orderBy(1).collect()]
    os.makedirs(out)
    for i, m in enumerate(months):
        stage = os.path.join(out + "-stage", f"{i:04d}")
        df.where(F.date_format(arrival, "yyyyMM") == m).coalesce(1).write.parquet(stage)
        for f in glob.glob(os.path.join(stage, "*.parquet")):
            shutil.copy(f, os.path.join(out, f"{i:04d}.parquet"))
    return out


def norm(df):
    return sorted(
        df.select("event_name", "block_number", "log_index", "transaction_hash", "contract", "timestamp", F.to_json("args").alias("a")).collect()
    )


@pytest.fixture(scope="module")
def mainnet(spark, small_dir, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("mainnet"))
    landing = land(spark, f"{small_dir}/chain_logs.parquet", "landed_at", f"{base}/landing")
    ctx = TokenContext.load(spark, small_dir, "token_events")
    ix = EventIndexer(ctx, f"{base}/tables")
    ix.run(landing, f"{base}/checkpoint", 4)
    return ix, landing, base, ctx


def test_stream_equals_batch(mainnet):
    ix, _, _, ctx = mainnet
    assert norm(ix.live_events()) == norm(generic_events(live_logs(ctx), ctx.specs))


def test_streamed_balances_equal_batch(mainnet):
    ix, _, _, ctx = mainnet
    want = balances_of(typed_events(live_logs(ctx), ctx.spec("Transfer"))).collect()
    assert sorted(jobs.balances(ix).collect()) == sorted(want)


def test_views_answer_sql(mainnet):
    ix, _, _, ctx = mainnet
    assert len(ix.create_views()) == len(ctx.specs)
    got = ix.spark.sql(f"select `from`, `to`, value from {ix.prefix}_transfer").count()
    assert got == live_logs(ctx).where("event_name = 'Transfer'").count() > 0


def test_later_landings_first_give_the_same_tables(mainnet, tmp_path):
    ix, landing, _, ctx = mainnet
    again = EventIndexer(ctx, str(tmp_path))
    again.ensure_tables()
    for n, file in enumerate(sorted(glob.glob(f"{landing}/*.parquet"))[:-4:-1]):
        again.process_batch(ix.spark.read.schema(ix.source_schema()).parquet(file), n)
    rest = sorted(glob.glob(f"{landing}/*.parquet"))[:-3]
    again.process_batch(ix.spark.read.schema(ix.source_schema()).parquet(*rest), 3)
    again.drain()
    assert norm(again.live_events()) == norm(ix.live_events())


def test_restart_and_replay_add_nothing(mainnet):
    ix, landing, base, _ = mainnet
    before = ix.committed()
    ix.run(landing, f"{base}/checkpoint", 4)
    assert ix.committed().batch_id == before.batch_id
    batch = ix.spark.read.schema(ix.source_schema()).parquet(landing)
    ix.process_batch(batch, before.source_batch)
    assert ix.committed().batch_id == before.batch_id


def test_signal_known_late_appends_cancellations(spark, small_dir, tmp_path):
    base = str(tmp_path)
    landing = land(spark, f"{small_dir}/chain_logs.parquet", "landed_at", f"{base}/landing")
    known = TokenContext.load(spark, small_dir, "token_events")
    logs = spark.read.parquet(f"{small_dir}/chain_logs.parquet")
    last_us, mid = logs.agg(F.max(F.unix_micros("landed_at")), F.percentile_approx("block_timestamp", 0.5)).first()
    # A made-up rollback announced after every landing, cutting the chain in the middle.
    extra = Signal(10_000, known.stream.network, last_us + 86_400_000_000, int(mid), None)
    ix = EventIndexer(known, f"{base}/tables")
    ix.run(landing, f"{base}/checkpoint", 6)
    with_extra = dataclasses.replace(known, signals=known.signals + [extra])
    late = EventIndexer(with_extra, f"{base}/tables")
    late.drain()
    assert late.signed_rows().where(F.col("sign") < 0).count() > 0
    assert norm(late.live_events()) == norm(generic_events(live_logs(with_extra), with_extra.specs))


LOG = "block_number long, at long, landed long, address string, value long"
SPEC = EventSpec("Transfer", "0x" + "d" * 64, "Transfer(address,address,uint256)", (Param("from", "address", True), Param("to", "address", True), Param("value", "uint256")))


def made_up_logs(spark, rows):
    """Landed Transfers of made-up contracts: (block, block time, landing time, contract, value)."""
    topics = F.array(F.lit(SPEC.topic0), *[F.lit("0x" + d * 64) for d in "12"])
    return spark.createDataFrame(rows, LOG).select(
        "block_number", F.concat(F.lit("0x"), F.col("landed").cast("string")).alias("block_hash"), F.col("at").alias("block_timestamp"), "address",
        F.lit(SPEC.topic0).alias("topic0"), topics.alias("topics"), F.concat(F.lit("0x"), F.lpad(F.hex("value"), 64, "0")).alias("data"),
        F.lit("0xt").alias("transaction_hash"), F.lit(0).alias("log_index"), F.lit(0).alias("transaction_index"), F.timestamp_seconds("landed").alias("landed_at"),
    )


def made_up_stream(spark, signals, contracts=("0xA",)):
    signals = [Signal(i, MAINNET, at * 1_000_000, cut, None) for i, (at, cut) in enumerate(signals, 1)]
    return TokenContext(spark, "", Stream("made-up", MAINNET, "", 0, "t"), [SPEC], signals, list(contracts))


def values(ix):
    return sorted((r.block_number, int(r.args["value"])) for r in ix.live_events().collect())


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 0, 2)])
def test_older_version_returns_when_a_newer_one_is_retracted(spark, tmp_path, order):
    # Block 5 has time 50. Its second version lands before the signal of time 300 and is cut off; the first one landed
    # with a block time before the cut. The last file brings a lower block late.
    files = [[(5, 50, 100, "0xa", 1)], [(5, 90, 200, "0xa", 2), (6, 95, 210, "0xa", 3)], [(4, 40, 400, "0xa", 4)]]
    ix = EventIndexer(made_up_stream(spark, [(300, 60)]), str(tmp_path))
    ix.ensure_tables()
    for n, i in enumerate(order):
        ix.process_batch(made_up_logs(spark, files[i]), n)
    ix.drain()
    assert values(ix) == [(4, 4), (5, 1)]
    assert jobs.sync_position(ix).select("block_number", "block_hash").collect() == [(5, "0x100")]


def test_several_contracts_share_tables_and_position(spark, tmp_path):
    rows = [(1, 10, 11, "0xA", 1), (2, 20, 21, "0xb", 2), (3, 30, 31, "0xC", 3)]
    for contracts, found in (["0xa"], [1]), (["0xB", "0xa"], [1, 2]), ([], [1, 2, 3]):
        ix = EventIndexer(made_up_stream(spark, [], contracts), f"{tmp_path}/{len(found)}", views=())
        ix.ensure_tables()
        ix.process_batch(made_up_logs(spark, rows), 0)
        assert [v for _, v in values(ix)] == found
        assert ix.committed().position["block_number"] == 3


def test_rollback_function_sees_each_signal_once_and_can_stop_the_batch(spark, tmp_path):
    rows = [(1, 10, 11, "0xa", 1), (2, 20, 21, "0xa", 2), (2, 20, 45, "0xa", 5), (3, 30, 55, "0xa", 3)]
    seen, fail = [], [3]

    def hook(rollback):
        if rollback.signal_id in fail:
            raise RuntimeError("made-up failure")
        seen.append((rollback.signal_id, rollback.latest_timestamp, sorted(int(r.args["value"]) for r in rollback.live.collect())))

    ix = EventIndexer(made_up_stream(spark, [(30, None), (40, 15), (50, 5)]), str(tmp_path), on_rollback=hook, views=())
    ix.ensure_tables()
    with pytest.raises(RuntimeError):
        ix.process_batch(made_up_logs(spark, rows), 0)
    assert ix.committed().batch_id == -1 and values(ix) == []
    seen.clear()
    fail.clear()
    ix.process_batch(made_up_logs(spark, rows), 0)
    ix.drain()
    assert seen == [(1, None, [1, 2]), (2, 15, [1, 2]), (3, 5, [1, 5])]
    assert values(ix) == [(3, 3)]


def test_rollback_report_counts_removed_and_kept_events(spark, tmp_path):
    rows = [(1, 10, 11, "0xa", 1), (2, 20, 21, "0xa", 2), (2, 20, 45, "0xa", 5), (3, 30, 55, "0xa", 3)]
    hook = jobs.rollback_report(f"{tmp_path}/report")
    ix = EventIndexer(made_up_stream(spark, [(30, None), (40, 15), (50, 5)]), f"{tmp_path}/tables", on_rollback=hook, views=())
    ix.ensure_tables()
    ix.process_batch(made_up_logs(spark, rows), 0)
    got = jobs.read_rollback_report(spark, f"{tmp_path}/report").select("signal_id", F.unix_seconds("latest_timestamp"), "removed", "kept")
    assert sorted(map(tuple, got.collect())) == [(1, None, 0, 2), (2, 15, 1, 1), (3, 5, 2, 0)]


def test_a_batch_writes_one_file_of_versions_per_block_range(spark, tmp_path):
    rows = [(100_000 * (i % 5) + i, i, i + 1, "0xa", i) for i in range(40)]
    ix = EventIndexer(made_up_stream(spark, []), str(tmp_path), views=())
    ix.ensure_tables()
    ix.process_batch(made_up_logs(spark, rows).repartition(8), 0)
    assert len(glob.glob(f"{ix.path('versions')}/batch_id=0/bucket=*/*.parquet")) == 5
    assert len(values(ix)) == 40


def test_a_batch_decodes_its_logs_once(spark, tmp_path, monkeypatch):
    decoded, decode = [], indexer.landed_candidates
    monkeypatch.setattr(indexer, "landed_candidates", lambda *args: decoded.append(args) or decode(*args))
    ix = EventIndexer(made_up_stream(spark, []), str(tmp_path))
    ix.ensure_tables()
    logs = made_up_logs(spark, [(1, 10, 11, "0xa", 1), (2, 20, 21, "0xa", 2)])
    # Made up for the test: the data of block 2 is cut short.
    short = F.when(F.col("block_number") == 2, "0x12").otherwise(F.col("data"))
    ix.process_batch(logs.withColumn("data", short), 0)
    assert len(decoded) == 1
    assert values(ix) == [(1, 1)]
    assert sorted((r.reason, r.rows) for r in jobs.reject_monitor(ix).collect()) == [("ok", 1), ("short_data", 1)]
    assert [r.reason for r in spark.read.parquet(ix.path("rejects")).collect()] == ["short_data"]


@pytest.mark.parametrize("stream_id", ["token_events", "token_events_l2"])
def test_decoding_runs_in_methods_that_the_jvm_compiles(spark, small_dir, stream_id):
    # The JVM interprets methods of over 8,000 bytes, which is many times slower.
    ix = EventIndexer(TokenContext.load(spark, small_dir, stream_id), "")
    table = "chain_blocks" if ix.blocks_stream else "chain_logs"
    logs = ix._decoded(spark.read.schema(ix.source_schema()).parquet(f"{small_dir}/{table}.parquet"))
    stages = logs._jdf.queryExecution().debug().codegenToSeq()
    assert max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())) < 8000


def test_votes_return_to_the_earlier_value_after_a_rollback(spark, small_dir, tmp_path):
    ctx = TokenContext.load(spark, small_dir, "token_events_l2")
    ix = EventIndexer(ctx, str(tmp_path), views=["votes"])
    ix.ensure_tables()
    ix.process_batch(spark.read.schema(ix.source_schema()).parquet(f"{small_dir}/chain_blocks.parquet"), 0)
    ix.drain()
    votes = lambda: sorted(jobs.current_votes(ix).collect())
    events = lambda: typed_events(live_logs(ctx), ctx.spec("DelegateVotesChanged"))
    assert votes() == sorted(current_votes_of(events()).collect())
    cut = events().agg(F.percentile_approx(F.unix_seconds("timestamp"), 0.5)).first()[0]
    ix.rollback_after(cut)
    assert votes() == sorted(current_votes_of(events().where(F.unix_seconds("timestamp") <= cut)).collect()) != []


def test_l2_stream_equals_batch(spark, small_dir, tmp_path):
    base = str(tmp_path)
    landing = land(spark, f"{small_dir}/chain_blocks.parquet", "received_at", f"{base}/landing")
    ctx = TokenContext.load(spark, small_dir, "token_events_l2")
    ix = EventIndexer(ctx, f"{base}/tables")
    ix.run(landing, f"{base}/checkpoint", 6)
    assert norm(ix.live_events()) == norm(generic_events(live_logs(ctx), ctx.specs))


def test_manual_rollback_is_idempotent(spark, small_dir, tmp_path):
    base = str(tmp_path)
    landing = land(spark, f"{small_dir}/chain_logs.parquet", "landed_at", f"{base}/landing")
    ctx = TokenContext.load(spark, small_dir, "token_events")
    ix = EventIndexer(ctx, f"{base}/tables")
    ix.run(landing, f"{base}/checkpoint", 12)
    cut = ix.live_events().agg(F.percentile_approx(F.unix_seconds("timestamp"), 0.5)).first()[0]
    before = ix.live_events().count()
    ix.rollback_after(None)
    ix.rollback_after(0)
    assert ix.live_events().count() == before
    ix.rollback_after(cut)
    after = ix.live_events()
    assert after.where(F.unix_seconds("timestamp") > cut).count() == 0
    assert after.count() == ix.live_events().where(F.unix_seconds("timestamp") <= cut).count() > 0
    kept = after.count()
    ix.rollback_after(cut)
    assert ix.live_events().count() == kept


def test_first_arrival_is_kept_whatever_order_files_are_read_in(spark, tmp_path):
    # Made-up deliveries: log 0 is delivered three times, and the file with its first arrival is read second.
    files = [[(0, 30, "0xLATE"), (1, 31, "0xB")], [(0, 10, "0xFIRST"), (0, 20, "0xAGAIN")], [(2, 40, "0xC")]]
    for n, rows in enumerate(files):
        logs = spark.createDataFrame(rows, "log_index int, at long, address string")
        logs = logs.select(F.lit("0x1").alias("block_hash"), "log_index", "address", F.timestamp_seconds("at").alias("landed_at"))
        logs.coalesce(1).write.parquet(f"{tmp_path}/landing/{n}")
        for file in glob.glob(f"{tmp_path}/landing/{n}/*.parquet"):
            os.utime(file, (1_000_000 + n, 1_000_000 + n))
    got = jobs.dedup_logs(spark, f"{tmp_path}/landing/*", f"{tmp_path}/work")
    rows = got.select("log_index", "address", F.unix_seconds("first_landed_at"), "deliveries").collect()
    assert sorted(map(tuple, rows)) == [(0, "0xfirst", 10, 3), (1, "0xb", 31, 1), (2, "0xc", 40, 1)]
