"""The sentiment word list in its tab-separated text form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lexicon_text(spark: SparkSession, path: str) -> DataFrame:
    """(token, valence) from a UTF-8 text file, one entry per line.

    Only the first two tab-separated fields are used; there is no quoting or
    escaping, so tokens holding quote marks, '<' or ':' stay literal.  Blank
    lines are skipped.
    """
    lines = spark.read.text(path).where(F.col("value") != "")
    parts = F.split(F.col("value"), "\t", 3)
    return lines.select(parts[0].alias("token"), parts[1].cast("double").alias("valence"))
