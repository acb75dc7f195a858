"""Graph analytics over the watched token's transfer graph.

Iterative algorithms run as a loop of DataFrame joins and aggregates. Every
iteration's result is checkpointed to the session's checkpoint folder, which
cuts the lineage (so a lost executor recomputes one iteration, not all of
them) and keeps plans from growing with the iteration count. Convergence
checks are single aggregated numbers fetched to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake.operators.sequence import global_rank, scalar
from tokenlake.plans.state import events_of
from tokenlake.sources.config import ZERO_ADDRESS
from tokenlake.sources.workspace import ensure_checkpoint_dir

DAMPING = 0.85
TOLERANCE = 1e-12


def _zero():
    return F.lit(ZERO_ADDRESS)


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def _transfers(spark: SparkSession, root: str) -> DataFrame:
    return events_of(spark, root, "Transfer").select("from", "to", "block_number", "log_index")


def _nodes(tr: DataFrame) -> DataFrame:
    return (
        tr.select(F.explode(F.array("from", "to")).alias("node")).where(F.col("node") != _zero()).distinct()
    )


def _edges(tr: DataFrame) -> DataFrame:
    """Transfers between two different non-zero addresses."""
    return tr.where((F.col("from") != _zero()) & (F.col("to") != _zero()) & (F.col("from") != F.col("to")))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """node, label: the smallest node of its undirected component.

    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of its
    label. Rounds grow with the logarithm of the diameter, not the diameter.
    Labels only ever fall, so the loop ends, and it ends with exact components.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    und = edges.select(F.col("src"), F.col("dst")).unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    und = _cut(und)
    labels = _cut(nodes.select("node", F.col("node").alias("label")))
    while True:
        pushed = und.join(labels, und["src"] == labels["node"]).select(und["dst"].alias("node"), labels["label"])
        step = _cut(labels.unionByName(pushed).groupBy("node").agg(F.min("label").alias("label")))
        hop = step.select(F.col("node").alias("via"), F.col("label").alias("via_label"))
        jumped = step.join(hop, step["label"] == hop["via"], "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("via_label"), F.col("label"))).alias("label")
        )
        jumped = _cut(jumped)
        changed = scalar(
            jumped.join(labels.withColumnRenamed("label", "old"), "node").agg(
                F.count(F.when(F.col("label") != F.col("old"), 1))
            )
        )
        labels = jumped
        if changed == 0:
            return labels


def wallet_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each wallet's connected cluster in the undirected transfer graph, named by its smallest address."""
    tr = _transfers(spark, root)
    edges = _edges(tr).select(F.col("from").alias("src"), F.col("to").alias("dst"))
    labels = connected_components(_nodes(tr), edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("account"), F.col("label").alias("cluster"), "cluster_size")


def pagerank(nodes: DataFrame, weights: DataFrame, damping: float = DAMPING, tol: float = TOLERANCE) -> DataFrame:
    """node, score: stationary PageRank; ``weights`` is (src, dst, w). Mass of nodes without out-edges is spread evenly.

    The joins are shuffled: a broadcast would bring the scores of all nodes to the driver in every iteration.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    n = scalar(nodes.agg(F.count(F.lit(1))))
    out = weights.groupBy("src").agg(F.sum("w").alias("out"))
    trans = _cut(weights.join(out.hint("merge"), "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")))
    starts = nodes.join(out.withColumnRenamed("src", "node").hint("merge"), "node", "left")
    rank = _cut(starts.select("node", F.col("out").isNull().alias("sink"), F.lit(1.0 / n).alias("score"), F.lit(0.0).alias("old")))
    while True:
        sunk = F.coalesce(F.sum(F.when(F.col("sink"), F.col("score"))), F.lit(0.0))
        dangling, delta = rank.agg(sunk, F.sum(F.abs(F.col("score") - F.col("old")))).first()
        if delta < tol:
            return rank.select("node", "score")
        flow = trans.join(rank.hint("merge"), trans["src"] == rank["node"]).groupBy("dst").agg(
            F.sum(F.col("p") * F.col("score")).alias("inflow")
        )
        score = F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce(F.col("inflow"), F.lit(0.0)) + F.lit(dangling / n))
        rank = _cut(rank.join(flow.hint("merge"), rank["node"] == flow["dst"], "left").select("node", "sink", score.alias("score"), F.col("score").alias("old")))


def transfer_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of wallets in the directed transfer graph, edges weighted by transfer count."""
    tr = _transfers(spark, root)
    weights = _edges(tr).groupBy(F.col("from").alias("src"), F.col("to").alias("dst")).agg(F.count(F.lit(1)).cast("double").alias("w"))
    ranks = pagerank(_nodes(tr), weights)
    ranked = global_rank(ranks, [F.col("score").desc(), F.col("node")], "rank")
    return ranked.select(F.col("node").alias("account"), "score", "rank")


def funds_flow_hops(spark: SparkSession, root: str, max_hops: int = 4) -> DataFrame:
    """Wallets reachable from the busiest sender by time-ordered transfer paths of at most ``max_hops``.

    ``arrive`` holds, per wallet, the earliest chain position reachable with
    at most k transfers; a path may only leave a wallet by a transfer later
    than its arrival. A wallet's hops is the first k that reaches it, and
    first_block the block of that earliest arrival.
    """
    ensure_checkpoint_dir(spark)
    tr = _cut(_edges(_transfers(spark, root)).select("from", "to", F.struct("block_number", "log_index").alias("pos")))
    top = tr.groupBy("from").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), F.col("from")).limit(1)
    source = top.collect()
    if not source:
        return spark.createDataFrame([], "account string, hops int, first_block bigint")
    src = source[0]["from"]
    start = F.struct(F.lit(-1).cast("long").alias("block_number"), F.lit(-1).cast("int").alias("log_index"))
    arrive = spark.range(1).select(F.lit(src).alias("node"), start.alias("pos"))
    found = None
    for k in range(1, max_hops + 1):
        step = (
            tr.join(arrive, tr["from"] == arrive["node"])
            .where(tr["pos"] > arrive["pos"])
            .groupBy(tr["to"].alias("node"))
            .agg(F.min(tr["pos"]).alias("pos"))
        )
        step = _cut(step)
        fresh = step.where(F.col("node") != F.lit(src))
        if found is not None:
            fresh = fresh.join(found.select("node"), "node", "left_anti")
        fresh = fresh.select("node", F.lit(k).alias("hops"), F.col("pos.block_number").alias("first_block"))
        found = _cut(fresh if found is None else found.unionByName(fresh))
        arrive = _cut(arrive.unionByName(step).groupBy("node").agg(F.min("pos").alias("pos")))
    return found.select(F.col("node").alias("account"), F.col("hops").cast("int"), "first_block")
