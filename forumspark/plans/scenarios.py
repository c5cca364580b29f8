"""The five analysis scenarios, one by its number or all in one run.

1 counts the most used tags, 2 reads the tone of questions and answers by tag,
3 the tone of the comments on them, 4 profiles the most active answerers of each
tag, and 5 the users with the highest reputation and the forum as a whole.
"""

from __future__ import annotations

import os
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumspark.operators.experts import top_per_group, top_users
from forumspark.operators.tags import explode_tags
from forumspark.plans.common import Forum
from forumspark.plans.forum import EXPERTS_PER_TAG, TOP_USERS, expert_report, overall_summary
from forumspark.session import work_path
from forumspark.sources.tables import stored, write_csv_report


def _sums(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """``items`` and ``total``, the sum of compound scores, per key."""
    return rows.groupBy(*keys).agg(F.sum("items").alias("items"), F.sum("total").alias("total"))


class ScoredForum:
    """What the scenarios read, each table written when it is first needed.

    Every text is scored once per run, whichever scenarios use it.  Scores are
    summed per question, owner or commented post before they meet tags, so that
    no hot question reaches a join row by row.
    """

    def __init__(self, forum: Forum):
        self.forum = forum

    @cached_property
    def top_tags(self) -> DataFrame:
        return F.broadcast(stored(self.forum.top_tags(), "top-tags"))

    @cached_property
    def posts(self) -> DataFrame:
        """Current posts with their scores, without text."""
        facts = self.forum.current.select("_Id", "_PostTypeId", "_ParentId", "_OwnerUserId", "_Tags")
        return stored(facts.join(self.forum.post_scores(), "_Id"), "scored-posts")

    @cached_property
    def comments(self) -> DataFrame:
        """Sums of comment scores per commented post."""
        scored = self.forum.comments.select("_Id", "_PostId").join(self.forum.comment_scores(), "_Id")
        return stored(_sums(scored.select("_PostId", F.lit(1).alias("items"), F.col("compound").alias("total")), "_PostId"), "scored-comments")

    @property
    def questions(self) -> DataFrame:
        """One row per question and occurrence of a top tag."""
        rows = self.posts.where("_PostTypeId = 1").select(F.col("_Id").alias("_Question"), F.lit(1).alias("items"), F.col("compound").alias("total"), "_Tags")
        return explode_tags(rows).join(self.top_tags.select("_Tags"), "_Tags", "left_semi")

    @cached_property
    def answers(self) -> DataFrame:
        """Sums of answer scores per top tag of the question and answerer."""
        rows = self.posts.where("_PostTypeId = 2").select("_ParentId", "_OwnerUserId", F.lit(1).alias("items"), F.col("compound").alias("total"))
        tags = self.questions.select("_Question", "_Tags")
        per_question = _sums(rows, "_ParentId", "_OwnerUserId").join(tags, F.col("_ParentId") == F.col("_Question"))
        return stored(_sums(per_question, "_Tags", F.col("_OwnerUserId").alias("UserId")), "answers-by-tag")


def _rows(scenario: int, result: str, sums: DataFrame, tag: bool = False, user: bool = False, mean: bool = True) -> DataFrame:
    return sums.select(
        F.lit(scenario).alias("scenario"), F.lit(result).alias("result"),
        (F.col("_Tags") if tag else F.lit(None).cast("string")).alias("_Tags"),
        (F.col("UserId") if user else F.lit(None).cast("bigint")).alias("UserId"),
        F.col("items").cast("bigint").alias("items"),
        (F.col("total") / F.col("items") if mean else F.lit(None).cast("double")).alias("average_compound"))


def _tag_counts(s: ScoredForum, reports: str) -> list[DataFrame]:
    return [_rows(1, "top_tags", s.top_tags.withColumnRenamed("counts", "items"), tag=True, mean=False)]


def _post_tone(s: ScoredForum, reports: str) -> list[DataFrame]:
    return [_rows(2, "questions", _sums(s.questions, "_Tags"), tag=True), _rows(2, "answers", _sums(s.answers, "_Tags"), tag=True)]


def _comment_tone(s: ScoredForum, reports: str) -> list[DataFrame]:
    tags = s.questions.select("_Question", "_Tags")
    parents = s.posts.where("_PostTypeId = 2").select(F.col("_Id").alias("_PostId"), "_ParentId")
    on_answers = _sums(s.comments.join(parents, "_PostId"), "_ParentId").withColumnRenamed("_ParentId", "_PostId")
    by_tag = lambda sums: _sums(sums.join(tags, F.col("_PostId") == F.col("_Question")), "_Tags")
    return [_rows(3, "question_comments", by_tag(s.comments), tag=True), _rows(3, "answer_comments", by_tag(on_answers), tag=True)]


def _tag_experts(s: ScoredForum, reports: str) -> list[DataFrame]:
    best = top_per_group(s.answers.where("UserId is not null"), "_Tags", "items", "UserId", EXPERTS_PER_TAG)
    # At most 50 experts for each of 20 tags.
    known = s.forum.users.select(F.col("_Id").alias("UserId")).join(F.broadcast(best), "UserId")
    return [_rows(4, "experts", known, tag=True, user=True)]


def _reputation(s: ScoredForum, reports: str) -> list[DataFrame]:
    top = top_users(s.forum.users, TOP_USERS)
    experts = expert_report(s.posts, top, os.path.join(reports, "expert_sentiment"))
    overall = s.posts.select("positive", "negative", "neutral", "compound")
    overall = write_csv_report(overall_summary(overall), os.path.join(reports, "overall_sentiment"))
    mean = lambda report, n: report.select("*", F.col(n).alias("items"), (F.col("average_compound") * F.col(n)).alias("total"))
    return [_rows(5, "reputation_experts", mean(experts, "total_posts"), user=True),
            _rows(5, "overall", mean(overall, "total_count").where("items > 0"))]


SCENARIOS = {1: _tag_counts, 2: _post_tone, 3: _comment_tone, 4: _tag_experts, 5: _reputation}


def run_scenarios(spark: SparkSession, data_dir: str, scenario: int | None = None, reports: str | None = None) -> DataFrame:
    """Counts and mean compound sentiment of one scenario, or of all when no number is given.

    One row per scenario, result and group that isn't empty; ``_Tags`` and ``UserId``
    are null where a result isn't grouped by them.  Scenario 5 writes its two CSV
    reports under ``reports``, by default a new folder of the shared one.
    """
    if scenario is not None and scenario not in SCENARIOS:
        raise ValueError(f"unknown scenario {scenario}; expected a number from 1 to 5")
    chosen = SCENARIOS if scenario is None else [scenario]
    shared = ScoredForum(Forum(spark, data_dir))
    reports = reports or work_path(spark, "scenario-reports")
    return reduce(DataFrame.unionByName, [rows for n in chosen for rows in SCENARIOS[n](shared, reports)])


def all_scenarios_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five scenarios in one run."""
    return run_scenarios(spark, data_dir)
