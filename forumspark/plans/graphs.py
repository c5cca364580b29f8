"""Graph analyses: influence of answerers and communities of tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumspark.operators import tags as tag_ops
from forumspark.operators.graph import connected_components, pagerank
from forumspark.plans.common import Forum

LINK_MIN_QUESTIONS = 3


def expert_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of users in the graph of who answers whose questions.

    An edge runs from a question's owner to the owner of each answer to it
    (both known and different); repeated pairs add weight.
    """
    cur = Forum(spark, data_dir).current
    q = cur.where(F.col("_PostTypeId") == 1).select(F.col("_Id").alias("_QId"),
                                                     F.col("_OwnerUserId").alias("src"))
    # Answers are counted per (question, answerer) first, so a question that
    # draws a large share of all answers meets the questions table as few rows.
    a = (cur.where((F.col("_PostTypeId") == 2) & F.col("_OwnerUserId").isNotNull())
         .groupBy("_ParentId", F.col("_OwnerUserId").alias("dst")).agg(F.count(F.lit(1)).alias("_n")))
    edges = (a.join(q, F.col("_ParentId") == F.col("_QId"))
             .where(F.col("src").isNotNull() & (F.col("src") != F.col("dst")))
             .groupBy("src", "dst").agg(F.sum("_n").cast("double").alias("weight")))
    return pagerank(edges).select(F.col("node").alias("user_id"), "rank")


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of tags linked by at least three shared questions."""
    cur = Forum(spark, data_dir).current
    q = cur.where(F.col("_PostTypeId") == 1)
    tags = F.array_sort(F.array_distinct(tag_ops.parse_tags("_Tags")))
    nodes = q.select(F.explode(tags).alias("node")).distinct()
    pairs = F.flatten(F.transform(
        tags, lambda x, i: F.transform(F.slice(tags, i + 2, F.greatest(F.size(tags), F.lit(1))),
                                       lambda y: F.struct(x.alias("a"), y.alias("b")))))
    links = (q.select(F.explode(pairs).alias("p")).select("p.a", "p.b")
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") >= LINK_MIN_QUESTIONS).select("a", "b"))
    comp = connected_components(nodes, links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("_Tags"), "component", "component_size")
