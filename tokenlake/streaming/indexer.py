"""Restartable indexing of contract events from a landing stream, with rollbacks.

The indexer is a Structured Streaming query whose ``foreachBatch`` keeps event
tables current. What arrived is never forgotten: every version of a log (or, for
block streams, of a block) is stored with the time it arrived, and the valid one
follows from the stored versions and the fork signals alone. So the tables do not
depend on the order in which files land, and when a newer version is retracted, an
older valid one returns. Under ``<base>/<prefix>_``:

* ``<event>``: one table per event spec, metadata + parameters + ``sign``, stored
  as ``batch_id=N/yyyymm=M``: a changelog of +1 and -1 rows.
* ``versions``: decoded events of every version, partitioned by block range.
* ``rejects``: registered-topic logs that do not decode, with why.
* ``blocks``: per batch, each block version seen and its latest arrival.
* ``views/<name>``: per-batch signed partial aggregates (balances, hourly and
  daily volume, reject counts); a read sums the partials. ``views/votes`` holds the
  votes of each delegate that a batch touched, worked out from ``vote_changes``.
* ``sync_status``: written last in every batch; it marks the batch committed.

Tables are read up to the last committed batch. A batch writes only its own
``batch_id`` folders, with overwrite, so replaying it after a crash rewrites the
same rows. A committed batch is skipped.

A batch reads the stored versions of the logs it brings, and of those that a newly
announced signal retracts. It writes the difference between the events valid before
and after. Signals announced after the last landed row are applied by :meth:`drain`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenlake.functions import columns as C
from tokenlake.functions import wide as W
from tokenlake.operators import decode as D
from tokenlake.operators.rollback import is_retracted
from tokenlake.operators.sequence import block_bucket
from tokenlake.plans.events import L2, MAINNET, TokenContext, l2_candidates, landed_candidates
from tokenlake.sources import tables as TB
from tokenlake.sources.config import METADATA_COLUMNS, ZERO_ADDRESS, EventSpec, Signal
from tokenlake.sources.sinks import event_table_name, event_table_schema

ROWS_PER_TASK = 1_000_000
VOTE_SHARDS = 64
IDENTITY = ["event_name", "block_number", "log_index", "transaction_hash", "contract", "timestamp", "args_json"]
UNIT = ["block_number", "position"]
SIZES = ["n_logs", "n_transactions"]
EVENTS = "array<struct<event_name: string, log_index: int, transaction_hash: string, contract: string, args_json: string>>"
# Fields of a version in the order that decides between versions: the largest is valid.
VERSION = f"arrival_us long, n_logs int, n_transactions int, time long, events {EVENTS}"
VERSIONS = f"block_number long, position int, {VERSION}, bucket long, batch_id long"
STATUS = (
    "stream_id string, source_batch long, high_us long, applied array<long>, "
    "position struct<block_number: long, arrival_us: long, block_hash: string, time: long>, batch_id long"
)
BLOCKS = "block_number long, block_hash string, time long, arrival_us long, batch_id long"
REJECTS = (
    "block_number long, block_hash string, log_index int, transaction_hash string, event_name string, reason string, "
    "arrival timestamp, batch_id long"
)
VOTE_CHANGES = "contract string, delegate string, block_number long, log_index int, votes string, sign long, shard int, batch_id long"
LIMBS = ", ".join(f"_l{i} decimal(38,0)" for i in range(W.N_LIMBS))
TOTALS = {
    "balances": f"contract string, account string, legs long, {LIMBS}, batch_id long",
    "hourly": f"window_start timestamp, transfers long, {LIMBS}, batch_id long",
    "daily": f"day date, transfers long, {LIMBS}, batch_id long",
}
VIEWS = TOTALS | {
    "rejects_hourly": "hour_start timestamp, reason string, rows long, batch_id long",
    "votes": "contract string, delegate string, votes string, block_number long, batch_id long",
}


@dataclass
class Committed:
    """What the last committed batch left; ``position`` is the highest valid block with its last arrival."""

    batch_id: int = -1
    source_batch: int = -1
    high_us: int | None = None
    applied: frozenset[int] = frozenset()
    position: dict | None = None


@dataclass(frozen=True)
class Rollback:
    """A fork signal about to be applied: live events after ``latest_timestamp`` (epoch seconds) will be retracted.

    Without a saved timestamp it is None, and nothing is retracted. ``changes`` holds the signed event rows up to that
    moment. Their signs sum to 1 for every valid event, so sums over them count events without collapsing the rows.
    """

    stream_id: str
    signal_id: int
    latest_timestamp: int | None
    changes: DataFrame

    @property
    def live(self) -> DataFrame:
        """The events valid just before the rollback."""
        return collapsed(self.changes)


def collapsed(changes: DataFrame) -> DataFrame:
    """Live events of signed rows, those whose signs sum above zero: event_name, metadata, args map."""
    live = changes.groupBy(*IDENTITY).agg(F.sum("sign").alias("net")).where("net > 0")
    return live.select(*IDENTITY[:-1], F.from_json("args_json", "map<string,string>").alias("args"))


class EventIndexer:
    """Keeps the event tables of one watched stream current from its landing stream.

    ``on_rollback`` is called at every fork signal, in the order of announcement, with a
    :class:`Rollback`; then the events are retracted. If it fails, the stream stops with its
    error and the batch stays uncommitted, so after a restart the batch's calls are made again.
    ``views`` names the views to maintain.
    """

    def __init__(self, ctx: TokenContext, base: str, on_rollback: Callable[[Rollback], None] | None = None, views: Sequence[str] = tuple(VIEWS)):
        self.ctx = ctx
        self.spark: SparkSession = ctx.spark
        self.base = base.rstrip("/")
        self.prefix = ctx.stream.table_prefix
        self.on_rollback = on_rollback
        self.views = set(views)
        if ctx.stream.network not in (MAINNET, L2):
            raise ValueError(f"no landing format for network {ctx.stream.network!r}")
        self.blocks_stream = ctx.stream.network == L2

    # ----- layout -------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.base}/{self.prefix}_{name}"

    def table_path(self, spec: EventSpec) -> str:
        return self.path(spec.snake)

    def source_schema(self) -> T.StructType:
        return TB.CHAIN_BLOCKS if self.blocks_stream else TB.CHAIN_LOGS

    def _folder(self, path: str):
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hadoop

    def ensure_tables(self) -> None:
        """Create the folder of every table if absent (an empty folder reads as an empty table)."""
        names = [s.snake for s in self.ctx.specs] + ["versions", "rejects", "blocks", "sync_status", "vote_changes"]
        for name in names + [f"views/{v}" for v in VIEWS]:
            files, path = self._folder(self.path(name))
            files.mkdirs(path)

    # ----- reading ------------------------------------------------------
    def _read(self, path: str, schema: T.StructType | str, upto: int | None) -> DataFrame:
        df = self.spark.read.schema(schema).option("basePath", path).parquet(path)
        return df if upto is None else df.where(F.col("batch_id") <= F.lit(upto))

    def committed(self) -> Committed:
        rows = self._read(self.path("sync_status"), STATUS, None).orderBy(F.col("batch_id").desc()).limit(1).collect()
        if not rows:
            return Committed()
        r = rows[0]
        position = r["position"].asDict() if r["position"] else None
        return Committed(int(r["batch_id"]), int(r["source_batch"]), r["high_us"], frozenset(r["applied"] or []), position)

    def signed_rows(self, upto: int | None = None) -> DataFrame:
        """Event rows in generic identity form, with their sign: all committed ones, or those written up to a batch."""
        upto, out = self.committed().batch_id if upto is None else upto, None
        for spec in self.ctx.specs:
            schema = T.StructType([*event_table_schema(spec), T.StructField("batch_id", T.LongType()), T.StructField("yyyymm", T.IntegerType())])
            pairs = [c for p, name in zip(spec.params, spec.column_names()) for c in (F.lit(p.snake), F.col(name))]
            args = F.to_json(F.create_map(*pairs)) if pairs else F.lit("{}")
            rows = self._read(self.table_path(spec), schema, upto).select(
                F.lit(spec.name).alias("event_name"), *METADATA_COLUMNS, args.alias("args_json"), F.col("sign").cast("int").alias("sign")
            )
            out = rows if out is None else out.unionByName(rows)
        return out

    def live_events(self) -> DataFrame:
        """Committed live events: event_name, metadata, args map."""
        return collapsed(self.signed_rows())

    def create_views(self) -> list[str]:
        """Make each event table's live rows a temporary view, named like the table, for use in SQL."""
        live = self.live_events()
        names = []
        for spec in self.ctx.specs:
            args = [F.col("args")[p.snake].alias(n) for p, n in zip(spec.params, spec.column_names())]
            names.append(event_table_name(self.prefix, spec.name))
            live.where(F.col("event_name") == spec.name).select(*METADATA_COLUMNS, *args).createOrReplaceTempView(names[-1])
        return names

    def view(self, name: str) -> DataFrame:
        return self._read(self.path(f"views/{name}"), VIEWS[name], self.committed().batch_id)

    # ----- versions -----------------------------------------------------
    def _decoded(self, batch: DataFrame) -> DataFrame:
        """The routed logs of ``batch``: where they stand, and their event, or the reason why they have none."""
        if self.blocks_stream:
            logs = l2_candidates(self.ctx, self._sized(batch), keep=SIZES)
        else:
            logs = landed_candidates(self.ctx, batch).withColumns({n: F.lit(0) for n in SIZES})
        valid = F.col("reason").isNull()
        # Rejected logs keep nothing to decode. The filter also ends the generated method of the checks above it, which
        # the JVM would not compile if it held the decoding too.
        logs = logs.withColumns({"topics": F.filter("topics", lambda _: valid), "data": F.when(valid, F.col("data"))})
        logs = logs.transform(D.with_args(self.ctx.specs))
        event = F.struct("event_name", "log_index", "transaction_hash", F.lower("address").alias("contract"), F.to_json("args").alias("args_json"))
        return logs.select(
            "block_number", "block_hash", "log_index", "transaction_hash", "event_name", "reason", "arrival", *SIZES,
            F.col("block_timestamp").alias("time"), F.when(valid, event).alias("event"),
        )

    @staticmethod
    def _sized(blocks: DataFrame) -> DataFrame:
        return blocks.withColumns({n: F.greatest(F.coalesce(F.size(n[2:]), F.lit(0)), F.lit(0)) for n in SIZES})

    def _versions(self, batch: DataFrame, logs: DataFrame) -> DataFrame:
        """The versions that ``batch`` brings; ``logs`` are its decoded logs."""
        valid, us = logs.where(F.col("reason").isNull()), F.unix_micros("arrival").alias("arrival_us")
        if not self.blocks_stream:
            versions = valid.select("block_number", F.col("log_index").alias("position"), us, *SIZES, "time", F.array("event").alias("events"))
        else:
            # A block without events is a version too: it can replace one with events.
            keys = ["block_number", "position", "arrival_us", *SIZES, "time"]
            empty = self._sized(batch).select(
                F.col("header.number").alias("block_number"), F.lit(0).alias("position"), F.unix_micros("received_at").alias("arrival_us"),
                *SIZES, F.col("header.timestamp").alias("time"), F.lit(None).cast(EVENTS[6:-1]).alias("event"),
            )
            filled = valid.select("block_number", F.lit(0).alias("position"), us, *SIZES, "time", "event")
            versions = empty.unionByName(filled).groupBy(*keys).agg(F.sort_array(F.collect_set("event")).alias("events"))
        return versions.withColumn("bucket", block_bucket(F.col("block_number")))

    @staticmethod
    def _valid(signals: Sequence[Signal]) -> F.Column:
        """The version, unless one of ``signals`` retracts it."""
        gone = is_retracted(F.timestamp_micros("arrival_us"), F.col("time"), signals)
        return F.when(~gone, F.struct("arrival_us", "n_logs", "n_transactions", "time", "events"))

    @staticmethod
    def _events_of(units: DataFrame, signs: dict[str, int]) -> DataFrame:
        """Event rows in identity form, with the sign of the version column that holds them."""
        def rows(version: str, sign: int) -> F.Column:
            row = lambda e: F.struct(F.lit(sign).alias("sign"), F.col(version)["time"].alias("time"), e.alias("event"))
            return F.coalesce(F.transform(F.col(version)["events"], row), F.array().cast(f"array<struct<sign int, time long, event {EVENTS[6:-1]}>>"))

        found = units.select("block_number", F.inline(F.concat(*[rows(v, sign) for v, sign in signs.items()])))
        return found.select("block_number", "event.*", C.block_timestamp(F.col("time")).alias("timestamp"), "sign").select(*IDENTITY, "sign")

    def _stored(self, upto: int) -> DataFrame:
        return self._read(self.path("versions"), VERSIONS, upto).drop("batch_id")

    def _changes(self, new: DataFrame, upto: int, applied: Sequence[Signal], due: Sequence[Signal]) -> DataFrame:
        """Signed event rows that turn the tables of batch ``upto`` into those with ``new`` versions and ``due`` signals."""
        stored, units = self._stored(upto), new.select(*UNIT, "bucket")
        cuts = [s.rollback_timestamp for s in due if s.effective]
        if cuts:
            gone = is_retracted(F.timestamp_micros("arrival_us"), F.col("time"), due)
            units = units.unionByName(stored.where((F.col("time") > min(cuts)) & gone).select(*UNIT, "bucket"))
        buckets = [r["bucket"] for r in units.select("bucket").distinct().collect()]
        touched = stored.where(F.col("bucket").isin(buckets)).join(units.select(*UNIT), UNIT, "left_semi")
        before, after = self._valid(applied), self._valid([*applied, *due])
        both = touched.select(*UNIT, before.alias("before"), after.alias("after")).unionByName(
            new.select(*UNIT, F.lit(None).cast(f"struct<{VERSION}>").alias("before"), after.alias("after"))
        )
        units = both.groupBy(*UNIT).agg(F.max("before").alias("before"), F.max("after").alias("after")).where("not (before <=> after)")
        return self._events_of(units, {"before": -1, "after": 1}).groupBy(*IDENTITY).agg(F.sum("sign").alias("sign")).where("sign <> 0")

    # ----- one batch ----------------------------------------------------
    def process_batch(self, batch: DataFrame, source_batch: int) -> None:
        """foreachBatch body; safe to call again for the same source batch id.

        Commits are numbered by the indexer itself (``batch_id`` of the
        tables), not by the stream, so :meth:`drain` can commit between runs.
        """
        state = self.committed()
        if source_batch <= state.source_batch:
            return
        top = batch.agg(F.max(F.unix_micros(self._arrival()))).first()[0]
        self._advance(batch, source_batch, state, max((x for x in (state.high_us, top) if x is not None), default=None))

    def rollback_after(self, cut: int | None, announced_us: int | None = None) -> None:
        """Retract, as one committed batch, live rows whose block time is after ``cut`` (epoch seconds).

        A manual rollback to a saved position: rows that landed before
        ``announced_us`` (default: after everything landed so far) are
        cancelled with -1 rows; a null or 0 cut changes nothing, and running
        it twice retracts nothing the second time.
        """
        if cut in (None, 0):
            return
        state = self.committed()
        at = announced_us if announced_us is not None else (state.high_us or 0) + 1
        ids = [s.signal_id for s in self.ctx.signals]
        self.ctx.signals.append(Signal(min(ids + [0]) - 1, self.ctx.stream.network, at, int(cut), None))
        self._advance(self._nothing(), state.source_batch, state, max(at, state.high_us or 0))

    def drain(self) -> None:
        """Apply every known signal not applied yet, as one more committed batch with no new rows."""
        state = self.committed()
        if any(s.signal_id not in state.applied for s in self.ctx.signals):
            self._advance(self._nothing(), state.source_batch, state, 2**62)

    def _nothing(self) -> DataFrame:
        return self.spark.createDataFrame([], self.source_schema())

    def _arrival(self) -> str:
        return "received_at" if self.blocks_stream else "landed_at"

    def _advance(self, batch: DataFrame, source_batch: int, state: Committed, high: int | None) -> None:
        """Write ``batch`` and the signals announced up to ``high``, then commit both.

        With a rollback function the rows are taken in steps that end where a signal was
        announced, so that the function sees the events of that moment.
        """
        known = sorted(self.ctx.signals, key=lambda s: (s.signaled_at_us, s.signal_id))
        applied = [s for s in known if s.signal_id in state.applied]
        due = [s for s in known if s.signal_id not in state.applied and high is not None and s.signaled_at_us <= high]
        last = state.batch_id + 1
        if self.on_rollback is None:
            self._write_batch(batch, last, applied, due)
        else:
            at = F.col(self._arrival())
            ends = [F.timestamp_micros(F.lit(s.signaled_at_us)) for s in due]
            self._write_batch(batch.where(at < ends[0]) if due else batch, last, applied, [])
            for i, signal in enumerate(due):
                before = applied + due[:i]
                latest = signal.rollback_timestamp if signal.effective else None
                self.on_rollback(Rollback(self.ctx.stream.stream_id, signal.signal_id, latest, self.signed_rows(last)))
                rows = batch.where((at >= ends[i]) & (at < ends[i + 1])) if i + 1 < len(due) else batch.where(at >= ends[i])
                last += 1
                self._write_batch(rows, last, before, [signal])
        self._commit(last, source_batch, high, state, applied + due, any(s.effective for s in due))

    def _write_batch(self, batch: DataFrame, batch_id: int, applied: Sequence[Signal], due: Sequence[Signal]) -> None:
        # Decoding costs most, so it is done once, for all tables. A log is its own version, a block's logs are gathered first.
        tasks = self.spark.sparkContext.defaultParallelism
        logs = self._decoded(batch).persist()
        new = self._versions(batch, logs)
        if self.blocks_stream:
            new = new.coalesce(tasks).persist()
        # The batch's table writes are independent jobs; Spark runs them side by
        # side when they are submitted from several threads, each as soon as its rows are known.
        with ThreadPoolExecutor(max_workers=8) as pool:
            writes = [pool.submit(self._write, self._block_versions(batch), "blocks", batch_id)]
            stored = self._changes(new, batch_id - 1, applied, due).coalesce(tasks).persist()
            # A bucket's rows meet in one task, or every task would write a file for every bucket.
            writes.append(pool.submit(self._write, new.hint("rebalance", "bucket"), "versions", batch_id, ["bucket"]))
            writes += [pool.submit(w) for w in self._reject_writes(logs, batch_id)]
            counts = {r["event_name"]: r["count"] for r in stored.groupBy("event_name").count().collect()}
            # Size the batch's writes to its changes: a few hundred rows need one task
            # per table, a large batch gets one task per ROWS_PER_TASK rows.
            changes = stored.coalesce(max(1, -(-sum(counts.values()) // ROWS_PER_TASK)))
            writes += [pool.submit(w) for w in self._view_writes(stored, changes, batch_id, set(counts))]
            writes += [pool.submit(w) for w in self._table_writes(changes, batch_id, set(counts))]
            for f in writes:
                f.result()
        for df in (stored, new, logs):
            df.unpersist()

    # ----- writing ------------------------------------------------------
    def _write(self, df: DataFrame, name: str, batch_id: int, partition: Sequence[str] = ()) -> None:
        """Overwrite this batch's folder of a table: replaying the batch rewrites the same rows."""
        df.write.mode("overwrite").option("compression", "zstd").partitionBy(*partition).parquet(f"{self.path(name)}/batch_id={batch_id}")

    def _needs_write(self, name: str, batch_id: int, changed: bool) -> bool:
        """Tables without changes get no folder, unless a failed attempt at the batch left one."""
        files, path = self._folder(f"{self.path(name)}/batch_id={batch_id}")
        return changed or files.exists(path)

    def _table_writes(self, changes: DataFrame, batch_id: int, changed: set[str]) -> list[Callable]:
        """One write per event table with signed rows."""
        writes = []
        for spec in self.ctx.specs:
            if not self._needs_write(spec.snake, batch_id, spec.name in changed):
                continue
            args = F.from_json("args_json", "map<string,string>")
            rows = changes.where(F.col("event_name") == spec.name).withColumn("__args", args)
            out = rows.select(
                *METADATA_COLUMNS,
                *[F.col("__args")[p.snake].alias(n) for p, n in zip(spec.params, spec.column_names())],
                F.col("sign").cast("tinyint").alias("sign"),
                C.month_key(F.col("timestamp")).alias("yyyymm"),
            ).sortWithinPartitions("yyyymm", "block_number", "log_index")
            writes.append(lambda out=out, name=spec.snake: self._write(out, name, batch_id, ["yyyymm"]))
        return writes

    def _reject_writes(self, logs: DataFrame, batch_id: int) -> list[Callable]:
        """The writes that need the decoded logs only: those rejected, and the counts by hour and reason."""
        rejects = logs.where(F.col("reason").isNotNull()).select("block_number", "block_hash", "log_index", "transaction_hash", "event_name", "reason", "arrival")
        writes = [lambda: self._write(rejects, "rejects", batch_id)]
        if "rejects_hourly" in self.views and not self.blocks_stream:
            hour, reason = F.date_trunc("hour", "arrival").alias("hour_start"), F.coalesce("reason", F.lit("ok")).alias("reason")
            hourly = logs.groupBy(hour, reason).agg(F.count(F.lit(1)).alias("rows"))
            writes.append(lambda: self._write(hourly, "views/rejects_hourly", batch_id))
        return writes

    def _view_writes(self, stored: DataFrame, changes: DataFrame, batch_id: int, changed: set[str]) -> list[Callable]:
        """One write per view with changes. The totals are summed by all tasks of ``stored``; ``changes`` has the same rows in few tasks."""
        frames = {}
        with_map = lambda df: df.withColumn("__a", F.from_json("args_json", "map<string,string>"))
        if self.views & set(TOTALS):
            tr = with_map(stored).where("event_name = 'Transfer'").select("contract", "timestamp", "sign", *[F.col("__a")[p].alias(p) for p in ("from", "to", "value")])
            signed = [p * F.col("sign").cast("decimal(38,0)") for p in W.limbs(F.col("value"))]
            legs = tr.select(
                "contract", "sign", *[s.alias(f"_v{i}") for i, s in enumerate(signed)],
                F.inline(F.array(F.struct(F.col("to").alias("account"), F.lit(1).alias("dir")), F.struct(F.col("from").alias("account"), F.lit(-1).alias("dir")))),
            ).where(F.col("account") != F.lit(ZERO_ADDRESS))
            frames["balances"] = legs.groupBy("contract", "account").agg(
                F.sum("sign").cast("long").alias("legs"),
                *[F.sum(F.col(f"_v{i}") * F.col("dir").cast("decimal(38,0)")).alias(f"_l{i}") for i in range(W.N_LIMBS)],
            )
            for name, key in (("hourly", F.date_trunc("hour", "timestamp").alias("window_start")), ("daily", C.utc_day(F.col("timestamp")).alias("day"))):
                frames[name] = tr.groupBy(key).agg(F.sum("sign").cast("long").alias("transfers"), *[F.sum(s).alias(f"_l{i}") for i, s in enumerate(signed)])
        frames = {n: df for n, df in frames.items() if n in self.views and self._needs_write(f"views/{n}", batch_id, "Transfer" in changed)}
        writes = [lambda df=df, n=n: self._write(df, f"views/{n}", batch_id) for n, df in frames.items()]
        if "votes" in self.views and self._needs_write("views/votes", batch_id, "DelegateVotesChanged" in changed):
            moved = with_map(changes).where("event_name = 'DelegateVotesChanged'").select(
                "contract", F.col("__a")["delegate"].alias("delegate"), "block_number", "log_index", F.col("__a")["new_balance"].alias("votes"), "sign"
            )
            moved = moved.withColumn("shard", F.pmod(F.hash("delegate"), F.lit(VOTE_SHARDS)))
            writes.append(lambda: self._write(moved, "vote_changes", batch_id, ["shard"]))
            writes.append(lambda: self._write(self._votes(moved, batch_id - 1), "views/votes", batch_id))
        return writes

    def _votes(self, moved: DataFrame, upto: int) -> DataFrame:
        """The latest valid votes of every delegate in ``moved``, null if none is left; reads only these delegates' changes."""
        delegate = ["contract", "delegate"]
        shards = [r["shard"] for r in moved.select("shard").distinct().collect()]
        past = self._read(self.path("vote_changes"), VOTE_CHANGES, upto).where(F.col("shard").isin(shards)).drop("batch_id")
        rows = past.join(moved.select(*delegate), delegate, "left_semi").unionByName(moved)
        net = rows.groupBy(*delegate, "block_number", "log_index", "votes").agg(F.sum("sign").alias("sign"))
        latest = F.max(F.when(F.col("sign") > 0, F.struct("block_number", "log_index", "votes"))).alias("latest")
        return net.groupBy(*delegate).agg(latest).select(*delegate, "latest.votes", "latest.block_number")

    def _block_versions(self, batch: DataFrame) -> DataFrame:
        header = {"block_number": "header.number", "block_hash": "header.hash", "time": "header.timestamp"}
        columns = header if self.blocks_stream else {"block_number": "block_number", "block_hash": "block_hash", "time": "block_timestamp"}
        rows = batch.select(*[F.col(c).alias(n) for n, c in columns.items()], F.unix_micros(self._arrival()).alias("arrival_us"))
        return rows.where(F.col("block_number") >= self.ctx.stream.from_block).groupBy(*columns).agg(F.max("arrival_us").alias("arrival_us"))

    def _commit(self, batch_id: int, source_batch: int, high: int | None, state: Committed, applied: Sequence[Signal], rolled_back: bool) -> None:
        """Save the position: the highest valid block, and of its versions the one that arrived last."""
        blocks = self._read(self.path("blocks"), BLOCKS, batch_id)
        if not rolled_back:
            blocks = blocks.where(F.col("batch_id") > state.batch_id)
        valid = blocks.where(~is_retracted(F.timestamp_micros("arrival_us"), F.col("time"), applied))
        best = valid.agg(F.max(F.struct("block_number", "arrival_us", "block_hash", "time")).alias("p")).first()["p"]
        saved = None if rolled_back else state.position
        found = [tuple(p.values()) for p in (saved, best and best.asDict()) if p]
        row = (self.ctx.stream.stream_id, source_batch, high, sorted(s.signal_id for s in applied), max(found, default=None))
        self._write(self.spark.createDataFrame([row], STATUS.removesuffix(", batch_id long")), "sync_status", batch_id)

    # ----- running ------------------------------------------------------
    def run(self, source: str, checkpoint: str, max_files_per_trigger: int = 1) -> None:
        """Index everything available at ``source`` (files landed in arrival order), then stop."""
        self.ensure_tables()
        stream = (
            self.spark.readStream.schema(self.source_schema())
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source)
        )
        query = (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        self.drain()
