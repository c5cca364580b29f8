"""Inputs shared by the forum analyses, read from one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumspark.operators import tags as tag_ops
from forumspark.operators.sentiment import score_text
from forumspark.operators.versions import current_posts, distinct_comments, latest_versions
from forumspark.sources.tables import read_table, stored

TOP_TAGS = 20


class Forum:
    """Lazy views of one forum data folder.

    ``posts`` is the raw feed; ``current`` holds one row per post, its latest
    version.  Sentiment is scored on the raw rows before any shuffle and the
    current version is chosen by key, so post bodies never cross the network.
    """

    def __init__(self, spark: SparkSession, data_dir: str, facts: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._facts = facts

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def posts(self) -> DataFrame:
        return self.table("posts")

    @property
    def current(self) -> DataFrame:
        return current_posts(self.posts) if self._facts is None else self._facts

    def with_facts(self, *columns: str) -> Forum:
        """The same forum with the given short columns of its current posts written once.

        For analyses that use them several times: each use then reads a narrow
        table instead of choosing the versions of all posts again.
        """
        facts = self.current.select("_Id", "_LastActivityDate", *columns)
        return Forum(self.spark, self.data_dir, stored(facts, "post-facts"))

    @property
    def comments(self) -> DataFrame:
        return distinct_comments(self.table("post_comments"))

    @property
    def users(self) -> DataFrame:
        return self.table("forum_users")

    @property
    def lexicon(self) -> DataFrame:
        return self.table("lexicon")

    def top_tags(self, n: int = TOP_TAGS) -> DataFrame:
        """The ``n`` most used tags over current posts; at most ``n`` rows, broadcast."""
        return F.broadcast(tag_ops.top_tags(self.current.select("_Id", "_Tags", "_LastActivityDate"), n))

    def post_scores(self, where=None, rows: DataFrame | None = None, latest: DataFrame | None = None) -> DataFrame:
        """Scores of current post bodies: ``_Id`` and the four scores.

        ``where`` is a row filter on the raw feed that the wanted current
        versions pass (a post type, an owner set, a sample), which limits the
        scoring work without changing any result.  ``latest`` names the versions
        to score (_Id, _LastActivityDate) where they are known already.
        """
        raw = self.posts if rows is None else rows
        if where is not None:
            raw = raw.where(where)
        if latest is None:
            latest = latest_versions(self.posts) if self._facts is None else self._facts
        return score_text(raw, "_Id", "_Body", self.lexicon, version="_LastActivityDate", latest=latest)

    def comment_scores(self, comments: DataFrame | None = None) -> DataFrame:
        """Scores of comment texts: ``_Id`` and the four scores."""
        raw = self.table("post_comments") if comments is None else comments
        return score_text(raw, "_Id", "_Text", self.lexicon)
