"""Iterative graph algorithms over edge DataFrames.

Every iteration is a join and an aggregation over the whole graph; ranks and
labels are checkpointed to the shared checkpoint folder so the lineage stays
short and a lost executor recomputes one iteration, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumspark.session import checkpoint_root
from forumspark.sources.tables import stored


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 500) -> DataFrame:
    """PageRank of a weighted directed graph given as (src, dst, weight).

    rank(v) = (1 - d)/N + d * (sum over u->v of rank(u) w(u,v)/out(u)
    + sum over nodes without out-edges of rank(u)/N); ranks sum to 1.
    Iterates until the L1 change falls below ``tol`` and raises RuntimeError when
    that takes more than ``max_iter`` iterations.  Returns (node, rank).
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    out = e.groupBy("src").agg(F.sum("weight").alias("_out"))
    norm = (e.join(out, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("_p"))
            .checkpoint())
    nodes = (e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node")))
             .distinct())
    nodes = (nodes.join(out.select(F.col("src").alias("node"), F.lit(False).alias("_d")), "node", "left")
             .select("node", F.coalesce("_d", F.lit(True)).alias("_dangling")))
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    rank = nodes.select("node", "_dangling", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling = rank.agg(F.sum(F.when(F.col("_dangling"), F.col("rank")))).first()[0] or 0.0
    for _ in range(max_iter):
        contrib = (norm.join(rank.select(F.col("node").alias("src"), "rank"), "src")
                   .groupBy("dst").agg(F.sum(F.col("_p") * F.col("rank")).alias("_c")))
        new = (rank.join(contrib, F.col("node") == F.col("dst"), "left")
               .select("node", "_dangling",
                       (F.lit((1.0 - damping) / n)
                        + F.lit(damping) * (F.coalesce("_c", F.lit(0.0)) + F.lit(dangling / n))).alias("rank"),
                       F.col("rank").alias("_prev"))
               .checkpoint())
        delta, dangling = new.agg(F.sum(F.abs(F.col("rank") - F.col("_prev"))),
                                  F.sum(F.when(F.col("_dangling"), F.col("rank")))).first()
        dangling = dangling or 0.0
        rank = new.select("node", "_dangling", "rank")
        if delta < tol:
            return rank.select("node", "rank")
    raise RuntimeError(f"ranks still change by {delta:.3g} after {max_iter} iterations")


def _lowest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of every node, as a stored table (node, low)."""
    return stored(edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("low")), "graph-lowest")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has a column ``node``; ``edges`` has (a, b), read as undirected;
    edges with a null end and loops are ignored.  Each round links the larger
    neighbours of every node, then the smaller ones, to its smallest neighbour,
    until every component is a star around its smallest node.  The number of
    rounds grows with the logarithm of the node count, also on long chains.
    Returns (node, component).
    """
    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
                   "graph-links")
    seen = None
    while True:
        mark = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if mark == seen:
            break
        seen = mark
        # Larger neighbours: u > v becomes (u, smallest of v and its neighbours).
        low = _lowest(links)
        large = stored(links.join(low, F.col("v") == F.col("node"), "left")
                       .select("u", F.coalesce("low", "v").alias("v")).distinct(), "graph-links")
        # Smaller neighbours: all of them and u itself go to the smallest one.
        low = _lowest(large)
        small = large.join(low, F.col("u") == F.col("node")).where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        links = stored(small.union(low.select("node", "low")).distinct(), "graph-links")
    return (nodes.select("node").distinct().join(links, F.col("node") == F.col("u"), "left")
            .select("node", F.coalesce("v", "node").alias("component")))
