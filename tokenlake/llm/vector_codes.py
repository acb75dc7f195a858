"""Short codes for vectors: every part of a vector is named by the nearest entry of its codebook.

Codebooks are learnt by ball k-means in exact integers. The parts assigned to an
entry lie in a ball around it. Only entries within twice the ball's radius can be
nearer to one of them, and for one part only those within twice its own distance
to the entry: a ring that is empty in the core of the ball, where parts stay
without further work. The result equals a search through all entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake.llm.staging import materialize, read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Components are compared as whole numbers of 1 / SCALE.
SCALE = 256
# Components must be smaller than this, so that squared distances fit 64 bits.
LARGEST = 2**16


def nearest_entries(x: np.ndarray, book: np.ndarray, guess: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``x`` the nearest row of ``book`` (the first of equals) and its squared distance.

    ``guess`` names an entry for each row. It decides how much work there is, not the result.
    """
    gaps = ((book[:, None] - book) ** 2).sum(-1)
    near = np.argsort(gaps, axis=1, kind="stable")
    reach = 4 * ((x - book[guess]) ** 2).sum(1)
    ring = np.empty(len(x), int)
    by_ball = np.argsort(guess, kind="stable")
    edges = np.searchsorted(guess[by_ball], np.arange(len(book) + 1))
    for ball, (low, high) in enumerate(zip(edges, edges[1:])):
        rows = by_ball[low:high]
        if len(rows):
            neighbours = np.sort(gaps[ball][gaps[ball] <= reach[rows].max()])
            ring[rows] = np.searchsorted(neighbours, reach[rows], side="right")
    best, far = guess.copy(), reach // 4
    open_rows = np.flatnonzero(ring > 1)
    if len(open_rows):
        tried = ring[open_rows]
        first = np.cumsum(tried) - tried
        row = np.repeat(open_rows, tried)
        entry = near[guess[row], np.arange(len(row)) - np.repeat(first, tried)]
        distance = ((x[row] - book[entry]) ** 2).sum(1)
        far[open_rows] = np.minimum.reduceat(distance, first)
        best[open_rows] = np.minimum.reduceat(np.where(distance == far[row], entry, len(book)), first)
    return best, far


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    """The batch's vectors, cut into parts: rows x parts x components."""
    return batch.column("v").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, PARTS, -1)


def _codes(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, PARTS).astype(np.int64)


def _assign(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """``rows`` with each part's nearest entry in ``code`` and the summed squared distances in ``error``."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, guess = _vectors(batch), _codes(batch)
            found = [nearest_entries(x[:, p], books[p], guess[:, p]) for p in range(PARTS)]
            code = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
            batch = batch.set_column(batch.schema.get_field_index("code"), "code", pa.array([c.tobytes() for c in code], pa.binary()))
            yield batch.set_column(batch.schema.get_field_index("error"), "error", pa.array(sum(far for _, far in found)))

    return rows.mapInArrow(assign, rows.schema)


def _centred(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` with every used entry moved to the floored mean of its parts."""
    shape = (*books.shape[:2], books.shape[2] + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            x, code = _vectors(batch), _codes(batch)
            for p in range(PARTS):
                np.add.at(totals[p], code[:, p], np.column_stack([x[:, p], np.ones(len(x), np.int64)]))
        slots = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(totals.ravel()[slots])], names=["slot", "total"])

    sums = rows.select("v", "code").mapInArrow(add, "slot long, total long")
    totals = np.zeros(shape, object)
    for r in sums.groupBy("slot").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        totals[np.unravel_index(r["slot"], shape)] = int(r["total"])
    used = totals[..., -1] > 0
    moved = books.copy()
    moved[used] = totals[used][:, :-1] // totals[used][:, -1:]
    return moved


def _first_vectors(rows: DataFrame) -> np.ndarray:
    """The vectors of the ``ENTRIES`` smallest vec_ids; of a repeated id, the smallest vector."""

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[int]] = {}
        for batch in batches:
            ids = batch.column("vec_id").to_numpy()
            for i in np.flatnonzero(np.isin(ids, np.unique(ids)[:ENTRIES])):
                vector = batch.column("v")[i].as_py()
                found[int(ids[i])] = min(found.get(int(ids[i]), vector), vector)
            found = dict(sorted(found.items())[:ENTRIES])
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.list_(pa.int32()))], names=["vec_id", "v"])

    per_task = rows.where("vec_id is not null").select("vec_id", "v").mapInArrow(smallest, "vec_id long, v array<int>")
    firsts = per_task.groupBy("vec_id").agg(F.min("v").alias("v")).orderBy("vec_id").limit(ENTRIES).collect()
    return np.array([r["v"] for r in firsts], np.int64)


def whole_vectors(vectors: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the vector ``v`` in whole numbers of 1 / ``SCALE``, rounded down.

    Vectors that are missing, or hold a null, NaN, infinite or too large component, are left out.
    """
    v = F.col("embedding").cast("array<double>")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return vectors.where(F.col("embedding").isNotNull()).where(sound).select(*keep, F.transform(v, lambda x: F.floor(x * SCALE).cast("int")).alias("v"))


def compress(vectors: DataFrame, keep: list[str]) -> tuple[DataFrame, np.ndarray]:
    """Rows with the columns ``keep``, ``code`` and ``error``, and the codebooks (parts x entries x components).

    ``vectors`` has vec_id and embedding. Besides the rows that :func:`whole_vectors`
    leaves out, vectors whose length differs from the most common one (the longer of
    equally common ones) take no part. Repeated rows count each, but give one first entry.
    With fewer than ``ENTRIES`` vectors the codebooks are shorter; without any there is no row.
    """
    rows = materialize(whole_vectors(vectors, list(dict.fromkeys(["vec_id", *keep]))), "whole-vectors")
    common = rows.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = common["width"] if common else 0
    if width % PARTS:
        raise ValueError(f"vectors of {width} components cannot be cut into {PARTS} equal parts")
    rows = rows.where(F.size("v") == width).withColumns({"code": F.lit(bytes(PARTS)), "error": F.lit(0).cast("long")})
    books = _first_vectors(rows) if width else np.zeros((0, 0), np.int64)
    books = books.reshape(len(books), PARTS, width // PARTS).swapaxes(0, 1)
    if not books.size:
        return rows.where(F.lit(False)).select(*keep, "code", "error"), books
    for _ in range(ROUNDS):
        rows = materialize(_assign(rows, books), "vector-codes")
        books = _centred(rows, books)
    return materialize(_assign(rows, books).select(*keep, "code", "error"), "vector-codes"), books


def compress_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The code of every vector, with its error and that of all vectors of its label."""
    rows, books = compress(read_table(spark, root, "embeddings"), ["vec_id", "label"])
    by_label = materialize(rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    checksum = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(checksum).alias("codebooks_sha256")
    )
