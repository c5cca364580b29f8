"""Tag operators: parse, explode, count and rank tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumspark.functions.tags import parse_tags


def tag_arrays(posts: DataFrame) -> DataFrame:
    """``_Id`` and ``tags``, the parsed array of each post's ``_Tags``."""
    return posts.select("_Id", parse_tags("_Tags").alias("tags"))


def explode_tags(df: DataFrame, column: str = "_Tags") -> DataFrame:
    """One row per tag occurrence, the tag under the same column name, now last.

    Untagged rows vanish; a tag repeated in one post gives repeated rows.
    """
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.explode(parse_tags(column)).alias(column))


def distinct_question_tags(posts: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per (question, distinct tag) for ``_PostTypeId`` 1 posts."""
    cols = ["_Id"] + (extra or [])
    return (posts.where(F.col("_PostTypeId") == 1)
            .select(*cols, F.explode(F.array_distinct(parse_tags("_Tags"))).alias("_Tags")))


def tag_counts(posts: DataFrame) -> DataFrame:
    """``_Tags`` and ``counts``: occurrences of each tag over all given posts.

    Counting is partial per task before the shuffle, so a hot tag costs one
    row per task, not one row per post.
    """
    return (explode_tags(posts.select("_Tags"))
            .groupBy("_Tags").agg(F.count(F.lit(1)).alias("counts")))


def top_tags(posts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most used tags with ``counts`` and ``rank``, ties by tag ascending.

    The result has at most ``n`` rows, so it is safe to broadcast.
    """
    counted = tag_counts(posts)
    top = counted.orderBy(F.desc("counts"), F.asc("_Tags")).limit(n)
    w = Window.orderBy(F.desc("counts"), F.asc("_Tags"))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))
