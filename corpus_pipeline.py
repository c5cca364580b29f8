"""From raw documents to token ids: rules, line and document dedup, decontamination, encoding.

Each stage takes (spark, docs, data_dir) and works on what the stage before it
kept.  Verdicts hold for single rows, also where a doc_id is null or repeated.
``run`` writes every stage's result under the session's shared folder and
reads it back for the next one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumspark.llm.contamination import judge_contamination
from forumspark.llm.lines import frequent_lines, text_without
from forumspark.llm.neardup import near_duplicates
from forumspark.llm.pieces import encode_documents, with_digests
from forumspark.llm.quality import judge_quality
from forumspark.operators.broadcast import broadcast_if_small
from forumspark.sources.tables import read_table, stored

# Document ids sent whole to every task at most (8 bytes each).
MAX_IDS = 4_000_000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _row_by_row(stage: Stage) -> Stage:
    """The stage with a doc_id of its own for every row, and the given ones in its result.

    Unique ids serve as they are.  Otherwise the documents are written once with
    new ids in the order of the given ones, null last.
    """
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
            return stage(spark, docs, data_dir)
        ordered = docs.withColumn("_given_id", F.col("doc_id")).orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
        keyed = stored(ordered.withColumn("doc_id", F.monotonically_increasing_id()), "keyed-documents")
        return stage(spark, keyed, data_dir).withColumn("doc_id", F.col("_given_id")).select(*docs.columns)
    return run


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't among ``rejected``, with all their columns."""
    rejected = stored(rejected.select(F.col("doc_id").alias("_rejected")).distinct(), "rejected-documents")
    return docs.join(broadcast_if_small(rejected, MAX_IDS), F.col("doc_id").eqNullSafe(F.col("_rejected")), "left_anti")


@_row_by_row
def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return _without(docs, judge_quality(docs).where("not kept"))


@_row_by_row
def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take frequent lines out of the texts; documents of which nothing is left go."""
    joined = docs.join(frequent_lines(docs), F.col("doc_id").eqNullSafe(F.col("of")), "left")
    text = text_without("text", "removed")
    return (joined.withColumn("text", text).where(F.col("removed").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
            .withColumn("n_chars", F.when(F.col("removed").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))
            .select(*docs.columns))


@_row_by_row
def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where("not kept"))


@_row_by_row
def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return _without(docs, judge_contamination(docs, read_table(spark, data_dir, "benchmark")).where("contaminated"))


def encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with their count and digests."""
    return with_digests(encode_documents(docs)).drop("decoded")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``data_dir``; returns the encoded documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
