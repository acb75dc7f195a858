"""Removal of long passages that occur more than once, anywhere in the corpus.

Looking for repeats means asking, for every position, whether the next 200
bytes also start elsewhere: the question a suffix array answers. For a
repetitive corpus the array need not be built position by position. Prefix-free
parsing cuts each text where a rolling hash triggers, so equal passages are cut
into equal phrases, and compares phrases first:

* the dictionary holds each phrase with its surroundings once, with its count;
* the parse says where each text uses it.

A phrase that occurs once settles all positions around it, and so does one
whose surroundings are the same everywhere. Only where equal phrases stand in
different surroundings are suffixes themselves compared, by a suffix array of
those dictionary entries. Each passage of 200 bytes lies inside one entry, so
the array is sorted that deep and no deeper, and the parse adds how often an
entry is used. A phrase with thousands of different surroundings would make
one large array; its suffixes are matched by a hash of their 200 bytes, spread
over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake.llm.fingerprints import mix, prefix_sums, span_hashes, texts, window_hashes
from tokenlake.llm.staging import materialize, read_table

LENGTH = 200
# Bytes that the rolling hash covers. Each passage of LENGTH bytes has a trigger, its smallest rolling hash.
TRIGGER = 64
HIGH_HALF = np.uint64(0xFFFFFFFF00000000)
# Surroundings of one phrase that a task compares; with more, their suffixes are spread over all tasks.
# A task also holds no more than this many at once, because sorting their suffixes takes about a hundred times their size.
CROWD = 2_000
# A key is frequent if it holds more than one in this many rows, so there are never more frequent keys than this.
FREQUENT = 1_000


def parse(data: np.ndarray, length: int = LENGTH, trigger: int = TRIGGER) -> tuple[np.ndarray, ...]:
    """The phrases of one text: trigger positions, and the first and last passage start that each settles."""
    if len(data) < length:
        none = np.empty(0, np.int64)
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    sums = prefix_sums(data)
    rolling = window_hashes(sums, trigger)
    width = length - trigger + 1
    # The smallest hash in each window, by doubling. Half a hash decides, and of equal ones the first, which the position says.
    best, reach = (rolling & HIGH_HALF) | np.arange(len(rolling), dtype=np.uint64), 1
    while reach < width:
        step = min(reach, width - reach)
        best = np.minimum(best[:-step], best[step:])
        reach += step
    best = (best & ~HIGH_HALF).astype(np.int64)
    first = np.flatnonzero(np.append(True, best[1:] != best[:-1]))
    last = np.append(first[1:], len(best)) - 1
    anchor = best[first]
    around = span_hashes(sums, first, last + length)
    context = mix(around ^ mix(((anchor - first) * length + last - anchor + 1).astype(np.uint64)))
    return anchor, first, last, rolling[anchor], context


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        uids, parts = [], []
        for uid, data in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
            found = parse(data)
            uids.append(np.full(len(found[0]), uid, np.int64))
            parts.append(found)
        columns = [np.concatenate(p) for p in zip(*parts)] if parts else [np.empty(0, np.int64)] * 5
        _, first, last, phrase, context = columns
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([*uids, np.empty(0, np.int64)])), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)),
             pa.array(phrase.view(np.int64)), pa.array(context.view(np.int64))],
            names=["uid", "first", "last", "phrase", "context"],
        )


def _passages(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of dictionary entries in turn; then where each passage starts in them, its entry and offset there."""
    content = table.column("bytes").to_pylist()
    data, size = np.frombuffer(b"".join(content), np.uint8), np.array([len(x) for x in content], np.int64)
    count = size - LENGTH + 1
    entry = np.repeat(np.arange(len(size)), count)
    offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return data, offset + np.repeat(np.cumsum(size) - size, count), entry, offset


def suffix_ranks(data: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """The place of each suffix of ``data`` in the order of their first ``depth`` (8 or more) bytes; equal ones share the first place.

    Suffixes are sorted by 8 bytes, then by twice as many each time, using the
    places of the suffixes further on; those that already stand alone stay put.
    """
    words = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(8, np.uint8)), 8)[: len(data)]
    key = np.ascontiguousarray(words).view(">u8")[:, 0].astype(np.uint64)
    rank, tied, reach = np.zeros(len(data), np.int64), np.arange(len(data)), 8
    while len(tied):
        order = np.argsort(key)
        tied, key, group = tied[order], key[order], rank[tied[order]]
        at = np.arange(len(tied))
        opens = np.append(True, key[1:] != key[:-1])
        first = np.maximum.accumulate(np.where(opens, at, 0))
        group_first = np.maximum.accumulate(np.where(np.append(True, group[1:] != group[:-1]), at, 0))
        rank[tied] = group + first - group_first
        if reach >= depth:
            break
        alone = opens & np.append(opens[1:], True)
        tied = tied[~alone]
        step = min(reach, depth - reach)
        beyond = np.append(rank, np.full(step, -1))[tied + step] + 1
        key = rank[tied] * (len(data) + 1) + beyond
        reach += step
    return rank


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per suffix of the entries, for phrases with too many entries to compare in one task."""
    for table in (pa.Table.from_batches([b.slice(at, CROWD)]) for b in batches for at in range(0, b.num_rows, CROWD)):
        data, start, entry, offset = _passages(table)
        rank = span_hashes(prefix_sums(data), start, start + LENGTH)
        start = table.column("first").to_numpy()[entry] + offset
        yield pa.RecordBatch.from_arrays(
            [pa.array(rank.view(np.int64)), pa.array(table.column("uid").to_numpy()[entry]), pa.array(start.astype(np.int32)),
             pa.array(table.column("unsettled").to_numpy()[entry])],
            names=["rank", "uid", "start", "unsettled"],
        )


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries sorted by phrase -> (uid, first, last) of unsettled suffixes that equal another entry's."""

    def equal(table: pa.Table) -> pa.RecordBatch:
        data, start, entry, offset = _passages(table)
        rank = suffix_ranks(data)[start]
        order = np.argsort(rank, kind="stable")
        same = rank[order][1:] == rank[order][:-1]
        again = np.zeros(len(rank), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        again &= table.column("unsettled").to_numpy()[entry]
        at = np.flatnonzero(again)
        opens = np.append(True, (np.diff(at) > 1) | (np.diff(entry[at]) > 0))[: len(at)]
        low, high = at[opens], at[np.append(opens[1:], True)[: len(at)]]
        first = table.column("first").to_numpy()
        return pa.RecordBatch.from_arrays(
            [pa.array(table.column("uid").to_numpy()[entry[low]]), pa.array((first[entry[low]] + offset[low]).astype(np.int32)),
             pa.array((first[entry[high]] + offset[high]).astype(np.int32))],
            names=["uid", "first", "last"],
        )

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        phrase = table.column("phrase").to_numpy()
        # The last phrase may go on in the next batch.
        done, at = int(np.searchsorted(phrase, phrase[-1])) if len(phrase) else 0, 0
        while at < done:
            # Whole phrases, as many as fit, or one.
            end = int(np.searchsorted(phrase, phrase[min(at + CROWD, done)]))
            end = end if end > at else int(np.searchsorted(phrase, phrase[at], "right"))
            yield equal(table.slice(at, end - at))
            at = end
        held = table.slice(done)
    if held is not None and held.num_rows:
        yield equal(held)


def _join_counted(rows: DataFrame, counted: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` joined with ``counted``, which has one row per key and in ``uses`` how many of ``rows`` have it.

    Rows of frequent keys stay where they are, so that none of these keys fills one task.
    """
    frequent = F.broadcast(counted.where(F.col("uses") > rows.count() / FREQUENT))
    others = rows.join(frequent.select(*keys), keys, "left_anti").join(counted, keys)
    return rows.join(frequent, keys).unionByName(others).drop("uses")


def repeated_starts(rows: DataFrame) -> DataFrame:
    """uid and spans of passage starts (first, last) whose passage occurs more than once in ``rows`` (uid, text)."""
    binary = rows.select("uid", F.col("text").cast("binary").alias("text"))
    phrases = materialize(binary.mapInArrow(_phrases, "uid long, first int, last int, phrase long, context long"), "repeat-phrases")
    dictionary = (
        phrases.groupBy("phrase")
        .agg(F.count(F.lit(1)).alias("uses"), F.min("context").alias("low"), F.max("context").alias("high"))
        .where("uses > 1")
        .select("phrase", "uses", (F.col("low") == F.col("high")).alias("same"))
    )
    shared = materialize(_join_counted(phrases, materialize(dictionary, "repeat-dictionary"), ["phrase"]), "repeat-shared")
    settled = shared.where("same").select("uid", "first", "last")

    mixed = shared.where("not same")
    entries = mixed.groupBy("phrase", "context").agg(F.count(F.lit(1)).alias("uses"), F.min(F.struct("uid", "first", "last")).alias("at"))
    entries = materialize(entries, "repeat-entries")
    repeated = entries.where("uses > 1").select("phrase", "context", "uses")
    again = _join_counted(mixed, repeated, ["phrase", "context"]).select("uid", "first", "last")
    crowded = entries.groupBy("phrase").agg((F.count(F.lit(1)) > CROWD).alias("crowded"))
    asked = (
        entries.join(crowded, "phrase")
        .select("at.uid", F.struct("phrase", "crowded", "at.first", "at.last", (F.col("uses") == 1).alias("unsettled")).alias("span"))
        .groupBy("uid")
        .agg(F.collect_list("span").alias("spans"))
    )
    slices = (
        binary.join(asked, "uid")
        .select("uid", "text", F.explode("spans").alias("s"))
        .select("s.phrase", "uid", "s.first", "s.unsettled", F.expr(f"substring(text, s.first + 1, s.last - s.first + {LENGTH})").alias("bytes"), "s.crowded")
    )
    slices = materialize(slices, "repeat-slices")
    few = slices.where("not crowded").drop("crowded").repartition("phrase").sortWithinPartitions("phrase")
    few = few.mapInArrow(_settle, "uid long, first int, last int")
    suffixes = slices.where("crowded").drop("crowded").mapInArrow(_suffixes, "rank long, uid long, start int, unsettled boolean")
    equal = suffixes.groupBy("rank").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1").select("rank")
    many = suffixes.where("unsettled").join(equal, "rank").select("uid", F.col("start").alias("first"), F.col("start").alias("last"))
    return settled.unionByName(again).unionByName(few).unionByName(many)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, text, first, last of repeated passages) -> (row, kept bytes, number of bytes and of spans removed)."""
    for batch in batches:
        kept, removed, spans = [], [], []
        marks = batch.column("marks")
        first, last = (part.to_numpy() for part in marks.flatten().flatten())
        ends = np.cumsum(pc.fill_null(pc.list_value_length(marks), 0).to_numpy())
        for data, low, high in zip(texts(batch.column("text")), np.append(0, ends), ends):
            size = len(data) + 1
            edge = np.bincount(first[low:high], minlength=size) - np.bincount(last[low:high] + LENGTH, minlength=size)
            gone = np.cumsum(edge[:-1]) > 0
            kept.append(data[~gone].tobytes())
            removed.append(int(gone.sum()))
            spans.append(int((np.diff(np.append(False, gone).astype(np.int8)) == 1).sum()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
            names=["row", "kept", "n_removed", "n_spans"],
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``row`` (struct of all columns but text), ``kept`` (bytes left), ``n_removed`` and ``n_spans`` for every row.

    A byte goes if any 200-byte string that covers it starts a second time
    somewhere, in the same text or another; all copies go, and nothing is
    judged on what is left. Matches stay inside one text. Missing and empty
    texts, and those under 200 bytes, lose nothing.
    """
    rest = [f"`{c}`" for c in docs.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    # A row is known by a hash of its id and text; rows equal in both share their marks, as they should.
    rows = docs.select(F.struct(*rest).alias("row"), F.xxhash64("doc_id", text).alias("uid"), text.alias("text"))
    marks = repeated_starts(rows.select("uid", "text"))
    marks = materialize(marks.groupBy("uid").agg(F.collect_set(F.struct("first", "last")).alias("marks")), "repeat-marks")
    marked = rows.join(marks, "uid", "left").select("row", F.col("text").cast("binary").alias("text"), "marks")
    row_type = marked.schema["row"].dataType.simpleString()
    return marked.mapInArrow(_cut, f"row {row_type}, kept binary, n_removed long, n_spans long")


def strip_documents(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once repeated passages are gone."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "row.doc_id",
        (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
