"""Taking newer dumps into the forum, as one job of several steps that can stop anywhere."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumspark.operators import tags as tag_ops
from forumspark.operators.sentiment import score_text
from forumspark.operators.versions import latest_versions
from forumspark.plans.common import TOP_TAGS, Forum
from forumspark.plans.ingest import dump_rows, merge_posts, unusable_lines
from forumspark.session import work_path
from forumspark.sources.tables import latest_version, write_parquet

STEPS = ("quarantine", "posts", "scores_before", "scores_after", "report")


def finished_step(spark: SparkSession, folder: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table of a step: read if an earlier run finished it, else built and written.

    A step that was stopped leaves a folder without a commit marker, which is
    never read; the next run writes beside it.
    """
    done = latest_version(spark, folder)
    return spark.read.parquet(done) if done else write_parquet(build(), folder)


def refresh_from_dumps(spark: SparkSession, data_dir: str, job: str) -> dict[str, DataFrame]:
    """Merge the newer dumps' posts into the forum and compare its top tags before and after.

    ``job`` is the folder of this refresh, one for each delivery of dumps: run the
    same job again after a stop and it goes on behind its last finished step.
    Returns the steps' tables: ``quarantine`` (dump lines that are no usable rows),
    ``posts`` (the merged posts), ``scores_before`` and ``scores_after`` (_Id and
    compound of old questions, and of questions that a dump added or changed)
    and ``report``.
    """
    f = Forum(spark, data_dir)
    lines = f.table("dump_lines")
    done: dict[str, DataFrame] = {}

    def compound(posts, latest):
        rows = posts.where("_PostTypeId = 1")
        return score_text(rows, "_Id", "_Body", f.lexicon, version="_LastActivityDate", latest=latest).select("_Id", "compound")

    def changed():
        # A question of the dumps is new or has a later version; all others keep their score.
        return done["posts"].where("_PostTypeId = 1").join(latest_versions(f.posts), ["_Id", "_LastActivityDate"], "left_anti")

    build = {
        "quarantine": lambda: unusable_lines(lines),
        "posts": lambda: merge_posts(f.posts, dump_rows(lines, "posts")),
        "scores_before": lambda: compound(f.posts, latest_versions(f.posts)),
        "scores_after": lambda: compound(changed(), latest_versions(changed())),
        "report": lambda: tag_changes(f.current, done["posts"], done["scores_before"], done["scores_after"]),
    }
    for name in STEPS:
        done[name] = finished_step(spark, os.path.join(job, name), build[name])
    return done


def tag_changes(before: DataFrame, after: DataFrame, scores: DataFrame, newer_scores: DataFrame) -> DataFrame:
    """Questions and mean compound of each top tag of ``after``, in both tables of current posts.

    ``newer_scores`` has the posts of ``after`` that ``before`` lacks or holds in an
    older version; ``scores`` has those of ``before``.
    """
    top = F.broadcast(tag_ops.top_tags(after.select("_Tags"), TOP_TAGS).select("_Tags"))
    newer = newer_scores.select(F.col("_Id").alias("_Newer"), F.col("compound").alias("_now"))

    def by_tag(posts, scored, when):
        rows = posts.where("_PostTypeId = 1").select("_Id", "_Tags").join(scored, "_Id", "left")
        tagged = tag_ops.explode_tags(rows.select("compound", "_Tags")).join(top, "_Tags", "left_semi")
        return tagged.groupBy("_Tags").agg(F.count(F.lit(1)).alias(f"questions_{when}"), F.avg("compound").alias(f"compound_{when}"))

    known = (scores.join(newer, F.col("_Id") == F.col("_Newer"), "full")
             .select(F.coalesce("_Id", "_Newer").alias("_Id"), F.coalesce("_now", "compound").alias("compound")))
    both = top.join(by_tag(before, scores, "before"), "_Tags", "left").join(by_tag(after, known, "after"), "_Tags", "left")
    return (both.fillna(0, ["questions_before", "questions_after"])
            .select("_Tags", "questions_before", "questions_after", "compound_before", "compound_after"))


def dump_refresh_report(spark: SparkSession, data_dir: str, job: str | None = None) -> DataFrame:
    """How the newer dumps change each top tag's question count and tone; also leaves the merged posts in the job's folder."""
    return refresh_from_dumps(spark, data_dir, job or work_path(spark, "dump-refresh"))["report"]
