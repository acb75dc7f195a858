"""Approximate nearest neighbours with partitions learnt from a neighbour graph.

A bounded sample of vectors is linked to its nearest neighbours, and the graph
is cut into equal parts that keep neighbours together. A small classifier
learns to name the part of any vector. It places every row of the table, and
sends a query to the parts where its neighbours most probably are; there exact
distances decide. How many parts that takes is measured on the sample: few for
clustered vectors, most of them for vectors without clusters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenlake.llm.staging import materialize, read_table

# Vectors that the graph and the classifier are fitted on, chosen by a hash of their ids.
SAMPLE = 6_000
PARTS = 64
# Least sampled vectors per part; a small table gets fewer parts.
PART_SAMPLE = 40
GRAPH_LINKS = 12
# Share of the true nearest vectors that the searched parts hold on the sample, so that new queries stay above 0.9.
RECALL = 0.97
# Rows of one part that a task reads; a larger part is spread over several tasks.
TASK_ROWS = 20_000


def neighbour_graph(x: np.ndarray, links: int = GRAPH_LINKS) -> np.ndarray:
    """Row i lists the ``links`` nearest other rows of ``x``."""
    norms = (x**2).sum(1)
    out = []
    for low in range(0, len(x), 1000):
        far = norms - 2 * x[low : low + 1000] @ x.T
        far[np.arange(len(far)), np.arange(low, low + len(far))] = np.inf
        out.append(np.argpartition(far, min(links, len(x) - 1) - 1, axis=1)[:, :links])
    return np.concatenate(out)


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 10) -> np.ndarray:
    """A part for each row: equal sizes (within a tenth), and as many graph links inside parts as local moves find."""
    order = [np.arange(len(x))]
    while len(order) < parts:
        largest = max(range(len(order)), key=lambda i: len(order[i]))
        rows = order.pop(largest)
        centred = x[rows] - x[rows].mean(0)
        along = centred @ np.linalg.svd(centred.T @ centred)[0][:, 0]
        ranked = rows[np.argsort(along, kind="stable")]
        order += [ranked[: len(rows) // 2], ranked[len(rows) // 2 :]]
    part = np.empty(len(x), int)
    for i, rows in enumerate(order):
        part[rows] = i
    most = int(np.ceil(1.1 * len(x) / parts))
    for _ in range(rounds):
        votes = np.zeros((len(x), parts))
        np.add.at(votes, (np.repeat(np.arange(len(x)), graph.shape[1]), part[graph].ravel()), 1)
        best = votes.argmax(1)
        gain = votes[np.arange(len(x)), best] - votes[np.arange(len(x)), part]
        sizes = np.bincount(part, minlength=parts)
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if sizes[best[i]] < most:
                sizes[part[i]] -= 1
                sizes[best[i]] += 1
                part[i] = best[i]
    return part


def fit_router(x: np.ndarray, part: np.ndarray, parts: int, steps: int = 200) -> np.ndarray:
    """Weights of a softmax classifier from vectors (with a constant appended) to parts."""
    scale = 1 / max(np.sqrt((x**2).sum(1).mean()), 1e-300)
    x = np.column_stack([x * scale, np.ones(len(x))])
    truth = np.eye(parts)[part]
    weights, mean, square = (np.zeros((x.shape[1], parts)) for _ in range(3))
    for step in range(1, steps + 1):
        z = x @ weights
        p = np.exp(z - z.max(1, keepdims=True))
        grad = x.T @ (p / p.sum(1, keepdims=True) - truth) / len(x)
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        weights -= 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    weights[:-1] *= scale
    return weights


def probes_needed(x: np.ndarray, weights: np.ndarray, k: int) -> int:
    """How many of its most probable parts a row of ``x`` must search to find ``RECALL`` of its ``k`` nearest others."""
    score = x @ weights[:-1] + weights[-1]
    place = np.argsort(np.argsort(-score, axis=1, kind="stable"), axis=1)
    near = neighbour_graph(x, min(k, len(x) - 1))
    return int(np.quantile(np.take_along_axis(place, score.argmax(1)[near], 1), RECALL, method="inverted_cdf")) + 1


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), float).reshape(len(column), -1)


def _router(weights: np.ndarray, probes: int = 1, sizes: np.ndarray | None = None, least: int = 0):
    """A function from vectors to their ``probes`` most probable parts, or with ``sizes`` more if these hold under ``least`` rows."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def parts(vectors: pa.Array) -> pa.Array:
        x = _matrix(vectors)
        ranked = np.argsort(-(x @ weights[:-1] + weights[-1]), axis=1, kind="stable") if len(x) else []
        if sizes is None:
            return pa.array([r[:probes].tolist() for r in ranked], pa.list_(pa.int32()))
        enough = [max(probes, int(np.searchsorted(np.cumsum(sizes[r]), least)) + 1) for r in ranked]
        return pa.array([r[:n].tolist() for r, n in zip(ranked, enough)], pa.list_(pa.int32()))

    return parts


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows sorted by key, queries before candidates -> each query's nearest candidates in each batch."""
        key, ids, queries = None, [], []
        for batch in batches:
            keys = batch.column("key").to_pylist()
            edges = [0, *[i for i in range(1, len(keys)) if keys[i] != keys[i - 1]], len(keys)]
            for low, high in zip(edges, edges[1:]):
                if low == high:
                    continue
                if keys[low] != key:
                    key, ids, queries = keys[low], [], []
                part = batch.slice(low, high - low)
                vectors, own = _matrix(part.column("v")), part.column("id").to_numpy()
                n = int(np.sum(part.column("candidate").to_numpy(zero_copy_only=False) == 0))
                ids += own[:n].tolist()
                queries += list(vectors[:n])
                rows, own = vectors[n:], own[n:]
                found = []
                for query, q in zip(ids, queries):
                    far = np.sqrt(((rows - q) ** 2).sum(1))
                    far[own == query] = np.inf
                    best = np.lexsort((own, far))[:k] if len(far) < 4 * k else None
                    if best is None:
                        near = np.flatnonzero(far <= np.partition(far, k)[k])
                        best = near[np.lexsort((own[near], far[near]))[:k]]
                    found += [(query, int(own[i]), float(far[i])) for i in best if far[i] < np.inf]
                if found:
                    q, v, d = zip(*found)
                    yield pa.RecordBatch.from_arrays([pa.array(q, pa.int64()), pa.array(v, pa.int64()), pa.array(d, pa.float64())], names=["query_id", "vec_id", "score"])

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id, score: for each of ``queries`` the ``k`` nearest of ``vectors`` found.

    Both have vec_id and embedding. A query's own id is no candidate. Rows whose
    vector is missing, zero, or holds a null, infinite or NaN take no part.
    Ties go to the smaller id. With fewer than k candidates, all are returned.
    """
    v = F.col("embedding").cast("array<double>")
    sound = (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    sound_rows = lambda df: df.where(F.col("embedding").isNotNull()).where(sound).select(F.col("vec_id").alias("id"), F.col("embedding").alias("v"))
    rows, asked = sound_rows(vectors), sound_rows(queries)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not sample:
        return empty
    x = np.unique(np.array([r.v for r in sample], float), axis=0)
    parts = max(1, min(PARTS, len(x) // PART_SAMPLE))
    part = balanced_parts(x, neighbour_graph(x), parts) if parts > 1 else np.zeros(len(x), int)
    weights = fit_router(x, part, parts)
    probes = probes_needed(x, weights, k) if parts > 1 else 1

    placed = materialize(rows.withColumn("part", _router(weights)("v")[0]), "vector-parts")
    sizes = np.zeros(parts, int)
    for r in placed.groupBy("part").count().collect():
        sizes[r["part"]] = r["count"]
    splits = F.array(*[F.lit(int(-(-s // TASK_ROWS)) or 1) for s in sizes])
    key = lambda block: (F.col("part") * 1_000_000 + block).alias("key")
    blocks = splits[F.col("part")]
    candidates = placed.select(key(F.pmod(F.xxhash64("id"), blocks)), F.lit(1).alias("candidate"), "id", "v")
    sent = asked.withColumn("part", F.explode(_router(weights, probes, sizes, k + 1)("v")))
    sent = sent.withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))).select(key(F.col("block")), F.lit(0).alias("candidate"), "id", "v")
    together = sent.unionByName(candidates).repartition("key").sortWithinPartitions("key", "candidate")
    found = together.mapInArrow(_search(k), "query_id long, vec_id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one, searched among all."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
