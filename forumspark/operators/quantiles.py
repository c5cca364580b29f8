"""Exact per-group medians without gathering a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumspark.operators.broadcast import broadcast_if_small
from forumspark.sources.tables import stored


def exact_median(df: DataFrame, group: str, value: str, partitions: int | None = None) -> DataFrame:
    """Per ``group``: ``n`` (non-NULL values) and ``median`` of ``value``.

    The rows are range-partitioned on (group, value), so a group holding a
    large share of all rows is spread over many tasks.  Each task numbers its
    sorted rows; a small table of per-(task, group) counts turns those numbers
    into ranks within the group; only the one or two middle rows of each group
    are kept.  The median of an even count is the mean of the two middle values.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(F.col(group).alias("_g"), F.col(value).cast("double").alias("_x")).where(
        F.col("_x").isNotNull())
    # Written once: both uses below must see the same numbers.
    ordered = stored(rows.repartitionByRange(n_parts, "_g", "_x").sortWithinPartitions("_g", "_x")
                     .withColumn("_m", F.monotonically_increasing_id()), "ordered-values")
    ordered = ordered.withColumn("_p", F.shiftright(F.col("_m"), 33))
    spans = ordered.groupBy("_p", "_g").agg(F.min("_m").alias("_m0"), F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("_g").orderBy("_p")
    spans = (spans.withColumn("_before", F.coalesce(F.sum("_c").over(
        w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_n", F.sum("_c").over(Window.partitionBy("_g"))))
    spans = broadcast_if_small(spans.select("_p", "_g", "_m0", "_before", "_n"))
    ranked = ordered.join(spans, ["_p", "_g"]).withColumn(
        "_r", F.col("_before") + (F.col("_m") - F.col("_m0")))
    lo = F.floor((F.col("_n") - 1) / 2)
    hi = F.ceil((F.col("_n") - 1) / 2)
    middle = ranked.where((F.col("_r") == lo) | (F.col("_r") == hi))
    return (middle.groupBy("_g").agg(F.max("_n").alias("n"), F.avg("_x").alias("median"))
            .withColumnRenamed("_g", group))
