"""Questions, answers and comments linked through their keys and top tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumspark.operators.skew import join_spread
from forumspark.operators.tags import explode_tags

QUESTION, ANSWER = 1, 2


def questions_with_tags(posts: DataFrame, top: DataFrame, with_body: bool = True) -> DataFrame:
    """One row per (question, occurrence of a top tag): ``_Id, _Body, _Tags``.

    ``top`` is a bounded tag list (``_Tags``), joined by broadcast.
    """
    cols = ["_Id", "_Body", "_Tags"] if with_body else ["_Id", "_Tags"]
    questions = posts.where(F.col("_PostTypeId") == QUESTION).select(*cols)
    return explode_tags(questions).join(F.broadcast(top.select("_Tags")), "_Tags", "left_semi")


def answers_for_tags(posts: DataFrame, top: DataFrame, answer_columns: list[str] | None = None,
                     answers: DataFrame | None = None) -> DataFrame:
    """One row per (answer, top-tag row of its question): answer columns plus the question's ``_Tags``.

    The answers of a question that draws a large share of them are spread over
    many tasks.
    """
    cols = answer_columns or ["_Id", "_Body", "_OwnerUserId"]
    if answers is None:
        answers = posts.where(F.col("_PostTypeId") == ANSWER)
    q = questions_with_tags(posts, top, with_body=False).withColumnRenamed("_Id", "_QuestionId")
    rows = answers.select(*dict.fromkeys([*cols, "_ParentId", "_Id"]))
    return join_spread(rows, "_ParentId", "_Id", q, "_QuestionId").select(*cols, "_Tags")


def comments_on(comments: DataFrame, tagged_posts: DataFrame) -> DataFrame:
    """Comments joined to tagged post rows (``_Id, _Tags``): ``_Id, _PostId, _Text, _Tags``.

    The comments of a post that draws a large share of them are spread over
    many tasks.
    """
    t = tagged_posts.select(F.col("_Id").alias("_TaggedId"), "_Tags")
    rows = comments.select("_Id", "_PostId", "_Text")
    return join_spread(rows, "_PostId", "_Id", t, "_TaggedId").select("_Id", "_PostId", "_Text", "_Tags")


def accepted_answers(posts: DataFrame) -> DataFrame:
    """Posts whose ``_Id`` is some post's ``_AcceptedAnswerId``, each once, columns unchanged."""
    ids = posts.select(F.col("_AcceptedAnswerId").alias("_Accepted")).where(F.col("_Accepted").isNotNull())
    return posts.join(ids, F.col("_Id") == F.col("_Accepted"), "left_semi")


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """One row, ``distinct_values``: distinct values of ``column``, NULL counting as one."""
    return df.select(column).distinct().agg(F.count(F.lit(1)).alias("distinct_values"))


def cap_rows(df: DataFrame, n: int, order: list) -> DataFrame:
    """The first ``n`` rows under ``order``; all rows when ``n`` is None or 0."""
    if not n:
        return df
    return df.orderBy(*order).limit(n)
