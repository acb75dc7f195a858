"""Groups of near-duplicate documents, found by circulant MinHash and confirmed on full shingle sets.

A MinHash signature usually takes one permutation per coordinate. Here two
serve for all: the first scatters the shingles over a ring, the second orders
the ring, and shifting it by one place gives the next coordinate. The values
for a shingle are therefore one slice of a table.

Bands of the signature put similar documents into the same buckets. Documents
that buckets connect form a group of candidates, and inside a group every
pair is compared on full shingle sets, in blocks of bounded size. Exact copies
are folded into one document before all that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake.llm.fingerprints import BLANK, LOWER, mix, prefix_sums, runs, span_hashes, texts
from tokenlake.llm.staging import materialize, read_table
from tokenlake.plans.graph import connected_components

SHINGLE = 5
SIMILAR_PERCENT = 85
BANDS = 40
# A pair at exactly the similarity asked for shares no band less often than this; closer pairs far less often still.
MISSED = 1e-4
RING = 1 << 20
# Documents compared at once; a larger group is compared block by block.
BLOCK = 1_000


def shingles(data: np.ndarray) -> np.ndarray:
    """Sorted hashes of a text's distinct 5-word shingles; a shorter text is one shingle, a blank one none."""
    data = LOWER[data]
    start, end = runs(~BLANK[data])
    if not len(start):
        return np.empty(0, np.uint64)
    words = span_hashes(prefix_sums(data), start, end)
    size = min(SHINGLE, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(out)]
    out = np.sort(mix(out))
    return out[np.append(True, out[1:] != out[:-1])]


def band_rows(percent: int) -> int:
    """Signature coordinates per band: as many as keep missed pairs below ``MISSED``."""
    rows = 1
    while (1 - (percent / 100) ** (rows + 1)) ** BANDS < MISSED:
        rows += 1
    return rows


def _ring(width: int) -> np.ndarray:
    order = np.random.default_rng(23).permutation(RING).astype(np.uint32)
    return sliding_window_view(np.append(order, order[:width]), width)


def signature(shingle_set: np.ndarray, ring: np.ndarray) -> np.ndarray:
    places = (mix(shingle_set) % np.uint64(RING)).astype(np.int64)
    return np.min([ring[places[i : i + 128]].min(0) for i in range(0, len(places), 128)], 0)


def _sketch(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """doc_id, text -> doc_id, n_shingles, two halves of the set's digest, one hash per band."""
    ring = _ring(BANDS * rows)
    salt = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    for batch in batches:
        counts, first, second, bands = [], [], [], []
        for data in texts(batch.column(1)):
            found = shingles(data)
            counts.append(len(found))
            first.append(int(found.sum(dtype=np.uint64).view(np.int64)))
            second.append(int(mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64)))
            if len(found):
                value = salt.copy()
                for part in signature(found, ring).reshape(BANDS, rows).T:
                    value = mix(value + part)
                bands.append(value.view(np.int64))
            else:
                bands.append(np.empty(0, np.int64))
        ends = np.append(0, np.cumsum([len(b) for b in bands])).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*bands, np.empty(0, np.int64)])))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()), lists],
            names=["doc_id", "n_shingles", "digest_a", "digest_b", "bands"],
        )


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the smallest position it is linked with, directly or through others."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(n), sizes)
    often = np.bincount(column) > 1
    keep = often[column]
    row, column = row[keep], (np.cumsum(often) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((n, n), np.float32)
    step = 2048
    for low in range(0, int(often.sum()), step):
        a, b = np.searchsorted(column, [low, low + step])
        part = np.zeros((n, step), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        shared += part @ part.T
    link = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
    np.fill_diagonal(link, True)
    label = np.arange(n)
    while True:
        lower = np.where(link, label, n).min(1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Rows of (key, node, text), sorted by key -> links (src, dst) that connect what is similar."""

    def links(nodes: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        ids = np.array(nodes, np.int64)
        to = ids[_linked(sets, percent)]
        differ = ids != to
        return pa.RecordBatch.from_arrays([pa.array(ids[differ]), pa.array(to[differ])], names=["src", "dst"])

    key, nodes, sets, seen = None, [], [], set()
    for batch in batches:
        for k, node, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts(batch.column(2))):
            if k != key and nodes:
                yield links(nodes, sets)
                nodes, sets = [], []
                seen.clear()
            key = k
            # A repeated row is compared once.
            row = node, hash(data.tobytes())
            if row in seen:
                continue
            seen.add(row)
            nodes.append(node)
            sets.append(shingles(data))
    if nodes:
        yield links(nodes, sets)


def _candidate_groups(nodes: DataFrame) -> DataFrame:
    """node, label for every node that shares a bucket with another, directly or through others."""
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    leaders = buckets.groupBy("bucket").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last").drop("last")
    # A node has a leader in each of its buckets. All of them are joined to the lowest, which many nodes share.
    led = buckets.join(leaders, "bucket").where("node > leader").groupBy("node").agg(F.collect_set("leader").alias("leaders"))
    lowest = led.select(F.array_min("leaders").alias("dst"), F.explode(F.array_append("leaders", F.col("node"))).alias("src"))
    edges = materialize(lowest.where("src > dst").select("src", "dst").distinct(), "near-candidates")
    members = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    return connected_components(members, edges)


def group_near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id of the group) for every row of ``docs``.

    Texts are linked when their sets of 5-word shingles have a Jaccard
    similarity of ``percent`` hundredths or more, and groups follow links. Upper-case ASCII
    letters count as lower case. A missing or blank text is alone.
    """
    plain = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    sketches = materialize(
        plain.mapInArrow(lambda batches: _sketch(batches, band_rows(percent)), "doc_id long, n_shingles long, digest_a long, digest_b long, bands array<long>"), "near-sketches"
    )
    content = ["digest_a", "digest_b", "n_shingles"]
    firsts = sketches.where("n_shingles > 0").groupBy(*content).agg(F.min("doc_id").alias("node"))
    firsts = materialize(firsts, "near-firsts")
    distinct = sketches.join(firsts.select("node"), sketches["doc_id"] == F.col("node"), "left_semi").select(F.col("doc_id").alias("node"), "bands")
    groups = _candidate_groups(distinct)

    blocks = groups.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = groups.join(blocks, "label").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # With several blocks, each pair of blocks is compared once; a single block is compared with itself.
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: (i != F.col("own")) | (F.col("blocks") == 1))
    tasks = placed.select("node", "label", "own", F.explode(others).alias("other"))
    tasks = tasks.select("node", F.concat_ws("/", "label", F.least("own", "other"), F.greatest("own", "other")).alias("key"))
    compared = tasks.join(plain, F.col("node") == F.col("doc_id")).select("key", "node", "text").repartition("key").sortWithinPartitions("key")
    links = materialize(compared.mapInArrow(lambda batches: _compare(batches, percent), "src long, dst long").distinct(), "near-links")
    found = connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")).distinct(), links)

    named = firsts.join(found, "node", "left").select(*content, F.coalesce("label", "node").alias("component_id"))
    grouped = sketches.drop("bands").where("n_shingles > 0").join(named, content).select("doc_id", "n_shingles", "component_id")
    alone = sketches.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.unionByName(alone)


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's near-duplicate group; the document with the smallest id is kept."""
    groups = group_near_duplicates(read_table(spark, root, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
