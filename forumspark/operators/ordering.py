"""Row numbers over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumspark.sources.tables import stored

ROW_BITS = 33


def numbered(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with ``place``, each row's number from 0 in ascending order, null first.

    The order must tell all rows apart.  Rows are range-partitioned and numbered
    within their partition; the sizes of the partitions, one row each, make up the
    rest.  A group of any size is spread over many tasks this way.
    """
    rows = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_spot", F.monotonically_increasing_id()), "ordered-rows")
    part = F.shiftright("_spot", ROW_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return (rows.join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn("place", F.col("_before") + F.col("_spot").bitwiseAND(F.lit((1 << ROW_BITS) - 1))).drop("_spot", "_part", "_before"))
