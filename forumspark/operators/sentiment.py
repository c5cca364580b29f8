"""Sentiment scoring of text columns over whole tables.

Scoring happens where the rows are read: each text is stripped of HTML and
scored inside its own row, and only its key and four numbers leave the task.
The bodies themselves are shuffled only where few of the tasks that read them
would hold most rows.  The word list goes to every task.

Scores follow the VADER rules: ``neg``, ``neu`` and ``pos`` rounded to 3
places and ``compound`` to 4, all as Python's ``round`` would.  An empty or
NULL text scores four zeros.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from forumspark.functions.html import plain_text
from forumspark.functions import vader
from forumspark.operators.broadcast import broadcast_if_small

SCORE_COLUMNS = ["negative", "neutral", "positive", "compound"]

# Set it to deal all texts to that many tasks before scoring; unset, rows stay in their splits unless these are very uneven.
PARTITIONS_KEY = "forumspark.scoring.partitions"

# Rows that one task may always score alone, and rows of a task where uneven splits are dealt anew.
FEW_ROWS = 10_000
TASK_ROWS = 100_000


def lexicon_lookup(lexicon: DataFrame) -> DataFrame:
    """The lexicon as (token, valence), one row per token, size-checked for broadcast."""
    lex = lexicon.select(F.col("token").alias("lex_token"),
                         F.col("valence").cast("double").alias("lex_valence"))
    return broadcast_if_small(lex)


def dealt(rows: DataFrame) -> DataFrame:
    """``rows`` over as many tasks as the session asks for, or as they are read."""
    parts = rows.sparkSession.conf.get(PARTITIONS_KEY, None)
    return rows.repartition(int(parts)) if parts else rows


def spread(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` over enough tasks to keep the whole session busy; by ``keys`` where their own splits would not.

    A Parquet file can be split only between its row groups, so a large table in
    few of them would be scored by as few tasks.  Counting rows reads no text.
    """
    spark = rows.sparkSession
    if spark.conf.get(PARTITIONS_KEY, None):
        return dealt(rows)
    splits = rows.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("rows"))
    largest, total = splits.agg(F.max("rows"), F.sum("rows")).first()
    tasks = spark.sparkContext.defaultParallelism
    if not total or largest <= FEW_ROWS or largest * tasks < 2 * total:
        return rows
    return rows.repartition(max(2 * tasks, total // TASK_ROWS), *keys)


def _scored(rows: DataFrame, carry: list[str], text: str, lexicon: DataFrame, html: bool = True) -> DataFrame:
    """The ``carry`` columns of every row and the four scores of its text, without markup if it is HTML."""
    spark = rows.sparkSession
    words = lexicon.select("token", F.col("valence").cast("double")).toArrow()
    valences = spark.sparkContext.broadcast(dict(zip(*[c.to_pylist() for c in words.columns])))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = vader.scorer(valences.value)
        for batch in batches:
            texts = batch.column(len(carry)).to_pylist()
            found = [scores(plain_text(t) if html else t or "") for t in texts]
            columns = [pa.array(c, pa.float64()) for c in zip(*found)] if found else [pa.array([], pa.float64())] * len(SCORE_COLUMNS)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(carry)], *columns], names=[*carry, *SCORE_COLUMNS])

    read = rows.select(*carry, F.col(text).alias("_text"))
    schema = StructType([*read.select(*carry).schema, *[StructField(c, DoubleType()) for c in SCORE_COLUMNS]])
    return read.mapInArrow(score, schema)


def score_latest(docs: DataFrame, key: str, text: str, lexicon: DataFrame, version: str) -> DataFrame:
    """One row per key for its latest version among ``docs``, which are read once: key, version and the four scores of its HTML text.

    Rows without a key or a version are skipped.
    """
    known = docs.where(F.col(key).isNotNull() & F.col(version).isNotNull()).select(key, version, text)
    scored = _scored(spread(known, [key, version]), [key, version], text, lexicon)
    return scored.groupBy(key).agg(F.max(version).alias(version), *[F.max_by(c, version).alias(c) for c in SCORE_COLUMNS])


def score_text(docs: DataFrame, key: str, text: str, lexicon: DataFrame,
               html: bool = True, version: str | None = None,
               latest: DataFrame | None = None) -> DataFrame:
    """Score one text column: one row per key with negative, neutral, positive, compound.

    ``docs`` may hold identical copies of a row.  When ``version`` is given,
    ``latest`` holds one row per key naming the version to score (key, version);
    rows of other versions are skipped.  Any row filter applied to ``docs`` that
    the current version passes keeps the result exact, because versions are
    chosen by ``latest`` rather than among the filtered rows.
    """
    carry = [key] + ([version] if version else [])
    scored = _scored(spread(docs.select(*carry, F.col(text)), carry), carry, text, lexicon, html)
    if version:
        chosen = latest.select(F.col(key), F.col(version).alias("_keep"))
        scored = scored.join(chosen, key).where(F.col(version) == F.col("_keep")).drop(version, "_keep")
    return scored.dropDuplicates([key])


def polarity_flags(compound: Column | str = "compound") -> list[Column]:
    """``overall_is_positive`` (compound > 0.05) and ``overall_is_negative`` (< -0.05)."""
    c = F.col(compound) if isinstance(compound, str) else compound
    return [F.when(c > 0.05, 1).otherwise(0).alias("overall_is_positive"),
            F.when(c < -0.05, 1).otherwise(0).alias("overall_is_negative")]


def with_sentiment(df: DataFrame, key: str, text: str, lexicon: DataFrame, html: bool = True) -> DataFrame:
    """Every row and column of ``df`` plus the four scores and two polarity flags of ``text``.

    Rows sharing a key are expected to share the text (as after a fan-out over
    tags); each key is scored once and the scores are joined back, so a text is
    never counted once per copy.
    """
    scores = score_text(df.select(key, text), key, text, lexicon, html=html)
    return df.join(scores, key, "left").select(
        *df.columns, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in SCORE_COLUMNS],
        *polarity_flags(F.coalesce(F.col("compound"), F.lit(0.0))))
