"""Joins in which one key may hold a large share of all rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that a single task takes, and the number of keys that are looked at for more.
ROWS_PER_TASK = 200_000
HEAVY_KEYS = 200


def heavy_keys(rows: DataFrame, key: str) -> list[tuple]:
    """(key, parts) of the keys that need more than one task: at most HEAVY_KEYS, the most frequent ones.

    Any other key holds less than a HEAVY_KEYS-th of the rows.  Counting combines
    within tasks first, so a heavy key costs one row per task here.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    most = counts.orderBy(F.desc("_n"), key).limit(HEAVY_KEYS).where(F.col("_n") > ROWS_PER_TASK).collect()
    return [(r[key], math.ceil(r["_n"] / ROWS_PER_TASK)) for r in most]


def join_spread(rows: DataFrame, key: str, spread_by: str, lookup: DataFrame, lookup_key: str) -> DataFrame:
    """Inner join of ``rows`` with the few ``lookup`` rows of each key, heavy keys dealt over several tasks.

    The rows of a heavy key are dealt by ``spread_by``, a column that tells them
    apart, and its lookup rows are repeated for every part.  The parts depend on
    values only, so that a task which runs again deals its rows alike.
    """
    heavy = heavy_keys(rows.select(key), key)
    on = F.col(key) == F.col(lookup_key)
    if not heavy:
        return rows.join(lookup, on)
    parts = F.broadcast(rows.sparkSession.createDataFrame(heavy, f"_heavy {rows.schema[key].dataType.simpleString()}, _parts int"))
    dealt = (rows.join(parts, F.col(key) == F.col("_heavy"), "left")
             .withColumn("_part", F.pmod(F.xxhash64(spread_by), F.coalesce("_parts", F.lit(1))).cast("int")).drop("_heavy", "_parts"))
    every = F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)
    repeated = lookup.join(parts, F.col(lookup_key) == F.col("_heavy"), "left").withColumn("_copy", F.explode(every)).drop("_heavy", "_parts")
    return dealt.join(repeated, on & (F.col("_part") == F.col("_copy"))).drop("_part", "_copy")
