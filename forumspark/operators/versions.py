"""Current versions of feed tables that carry repeats and later versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POST_COLUMNS = [
    "_Id", "_PostTypeId", "_ParentId", "_AcceptedAnswerId", "_OwnerUserId",
    "_OwnerDisplayName", "_CreationDate", "_Title", "_Tags", "_Body", "_Score",
    "_ViewCount", "_AnswerCount", "_CommentCount", "_FavoriteCount",
    "_LastEditorUserId", "_LastEditorDisplayName", "_LastEditDate",
    "_LastActivityDate", "_ClosedDate", "_CommunityOwnedDate", "_ContentLicense",
]

COMMENT_COLUMNS = ["_Id", "_PostId", "_Score", "_Text", "_CreationDate",
                   "_UserDisplayName", "_UserId", "_ContentLicense"]

USER_COLUMNS = ["_Id", "_Reputation", "_CreationDate", "_DisplayName", "_LastAccessDate",
                "_WebsiteUrl", "_Location", "_AboutMe", "_Views", "_UpVotes",
                "_DownVotes", "_AccountId"]


def latest_by_key(df: DataFrame, key: str, order: list) -> DataFrame:
    """One row per ``key``: the first row under ``order`` (a list of sort columns).

    Plans as one shuffle on ``key`` with a per-key limit of one row, which
    Spark also applies before the shuffle to drop repeats early.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def current_posts(posts: DataFrame) -> DataFrame:
    """Per ``_Id`` the row with the latest ``_LastActivityDate``, columns unchanged.

    Rows equal in ``_Id`` and ``_LastActivityDate`` are copies, so the choice
    among them does not matter and the result is unique.
    """
    return latest_by_key(posts, "_Id", [F.col("_LastActivityDate").desc()])


def latest_versions(posts: DataFrame) -> DataFrame:
    """(``_Id``, ``_LastActivityDate``) of every post's current version.

    Aggregates two narrow columns with map-side combining; used to pick the
    current version from rows processed before any shuffle.
    """
    return posts.groupBy("_Id").agg(F.max("_LastActivityDate").alias("_LastActivityDate"))


def distinct_comments(comments: DataFrame) -> DataFrame:
    """One row per comment ``_Id``; rows sharing an ``_Id`` are copies."""
    return comments.dropDuplicates(["_Id"])
