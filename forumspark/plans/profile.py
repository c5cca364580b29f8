"""Schema and size report of the main forum tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumspark.sources.tables import read_table

PROFILED = ["forum_users", "posts", "post_comments"]


def forum_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (table, column): position, name, Spark type name and the table's row count.

    Column lists come from the stored schemas; row counts are aggregates run
    by Spark over the whole tables, repeated rows included.
    """
    parts = []
    for name in PROFILED:
        df = read_table(spark, data_dir, name)
        cols = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                                  F.lit(f.dataType.simpleString()).alias("data_type"))
                         for i, f in enumerate(df.schema.fields)])
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), F.inline(cols), "row_count"))
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", F.col("position").cast("int"), "column_name", "data_type", "row_count")
