"""Iterative graph algorithms on DataFrames: PageRank and connected components.

Both cut the lineage after each round or block of steps with
``DataFrame.checkpoint()`` (reliable storage under ``spark.checkpoint.dir``), so the plan never
grows without bound and a lost executor only recomputes from the last checkpoint.

Each step is a join of the edge list with the current per-node values and a partially aggregated
``groupBy`` on the destination, so a node with a huge in-degree still receives one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import ensure_rdd_checkpoint_dir, materialize


def _nodes(edges: DataFrame, src: str, dst: str) -> DataFrame:
    return edges.select(F.col(src).alias("node")).union(edges.select(F.col(dst).alias("node"))).distinct()


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str | None = None,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 300,
    block: int = 8,
) -> DataFrame:
    """PageRank of every node of a weighted directed graph: ``node, pagerank`` summing to 1.

    Dangling nodes (no out-edges) spread their rank uniformly. This equals iterating
    ``y = (1 - d)/N + d * P^T y`` without the dangling term and normalising ``y`` to sum 1, because
    both fixed points solve the same linear system up to a scalar; the unnormalised form needs no
    global sum per step. Iteration stops when the L1 change of one step falls below ``tol``.
    The joins are left to Spark: adaptive execution turns a step's join into a broadcast join
    only when the measured size of the node vector is small, and otherwise shuffles both sides.
    """
    spark = edges.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), w.alias("w"))
    e = e.groupBy("src", "dst").agg(F.sum("w").alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("_out"))
    links = e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p")).checkpoint()
    nodes = _nodes(edges, src, dst).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node"), F.lit(0.0).alias("pagerank"))
    base = (1.0 - damping) / n

    def step(y: DataFrame) -> DataFrame:
        inflow = links.join(y, links.src == y.node).groupBy("dst").agg(F.sum(F.col("y") * F.col("p")).alias("_in"))
        return nodes.join(inflow, nodes.node == inflow.dst, "left").select(
            nodes.node, (F.lit(base) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("y"))

    y = nodes.select("node", F.lit(1.0 / n).alias("y")).checkpoint()
    done = 0
    while done < max_iter:
        for _ in range(block - 1):
            y = step(y)
        prev = y.checkpoint()
        y = step(prev).checkpoint()
        done += block
        delta = y.join(prev.withColumnRenamed("y", "_prev"), "node").agg(
            F.sum(F.abs(F.col("y") - F.col("_prev")))).first()[0]
        if delta is None or delta < tol:
            break
    else:
        raise RuntimeError(f"PageRank still changes by {delta:g} after {done} steps; raise max_iter or tol")
    total = y.agg(F.sum("y")).first()[0]
    return y.select("node", (F.col("y") / F.lit(total)).alias("pagerank"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component``: the smallest node (by value order) of each node's component, edges
    taken in both directions.

    Every node holds a label, at first itself. A round gives each node the smallest label of its
    neighbours' labels, passes that on to the node its own label names, and replaces labels by
    their labels, so the number of rounds grows with the logarithm of the longest chain. It ends
    when a round changes nothing; labels only ever fall, so it always ends.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    both = e.union(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).filter(F.col("a") != F.col("b")).distinct()
    both = materialize(both)
    labels = materialize(_nodes(edges, src, dst).select("node", F.col("node").alias("label")))
    while True:
        two_up = labels.select(F.col("node").alias("label"), F.col("label").alias("up"))
        known = labels.join(two_up, "label").select("node", "label", "up")
        nearest = (both.join(known.select(F.col("node").alias("a"), "up"), "a")
                   .groupBy(F.col("b").alias("node")).agg(F.min("up").alias("low")))
        told = known.join(nearest, "node", "left").select(
            "node", "label", F.least("up", F.coalesce("low", "up")).alias("low"))
        offers = told.select("node", "low", F.col("label").alias("was")).union(
            told.select(F.col("label").alias("node"), "low", F.lit(None).cast(labels.schema["label"].dataType)))
        labels = materialize(offers.groupBy("node").agg(F.min("low").alias("label"), F.max("was").alias("was")))
        if labels.filter(F.col("label") != F.col("was")).isEmpty():
            return labels.select("node", F.col("label").alias("component"))
        labels = labels.select("node", "label")
