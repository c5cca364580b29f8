"""Preparation of a labelled numeric table: projection, bins, split and scaling."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The six features drawn in the pair plot, in plot order.
PLOTTED = ["Area", "Perimeter", "AspectRation", "Eccentricity", "roundness", "Compactness"]

# All sixteen measurement columns of the bean table, in table order.
BEAN_FEATURES = ["Area", "Perimeter", "MajorAxisLength", "MinorAxisLength", "AspectRation",
                 "Eccentricity", "ConvexArea", "EquivDiameter", "Extent", "Solidity", "roundness",
                 "Compactness", "ShapeFactor1", "ShapeFactor2", "ShapeFactor3", "ShapeFactor4"]

SPLIT_BUCKETS = 1 << 16


def feature_projection(df: DataFrame, features: list[str], label: str, row_id: str) -> DataFrame:
    """``row_id``, the features as doubles and the label."""
    return df.select(row_id, *[F.col(c).cast("double").alias(c) for c in features], label)


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Rows per class with ``rank`` 1 for the largest, ties by class ascending."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    w = Window.orderBy(F.desc("count"), F.asc(label))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def pair_bins(df: DataFrame, features: list[str], label: str, bins: int = 10) -> DataFrame:
    """Per-class counts on a ``bins`` x ``bins`` grid for each feature pair, plus histograms.

    Each feature's range is its global min to max; the maximum falls in the
    last bin and a constant feature in bin 0.  Histogram rows have NULL
    ``feature_y`` and ``y_bin``.  Only non-empty cells are returned.
    """
    bounds = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in features],
                    *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in features]).first()

    def bin_of(c):
        lo, hi = bounds[f"lo_{c}"], bounds[f"hi_{c}"]
        x = F.col(c).cast("double")
        if lo is None or hi is None or hi == lo:
            return F.when(x.isNotNull(), F.lit(0))
        b = F.floor(F.lit(float(bins)) * (x - F.lit(lo)) / F.lit(hi - lo)).cast("int")
        # least() skips NULLs, so a missing value is kept NULL explicitly.
        return F.when(x.isNotNull(), F.least(b, F.lit(bins - 1)))

    cells = [F.struct(F.lit(x).alias("feature_x"), F.lit(y).alias("feature_y"),
                      F.col(f"_b_{x}").alias("x_bin"), F.col(f"_b_{y}").alias("y_bin"))
             for x, y in itertools.combinations(features, 2)]
    cells += [F.struct(F.lit(x).alias("feature_x"), F.lit(None).cast("string").alias("feature_y"),
                       F.col(f"_b_{x}").alias("x_bin"), F.lit(None).cast("int").alias("y_bin"))
              for x in features]
    binned = df.select(label, *[bin_of(c).alias(f"_b_{c}") for c in features])
    exploded = binned.select(label, F.inline(F.array(*cells)))
    kept = exploded.where(F.col("x_bin").isNotNull()
                          & (F.col("feature_y").isNull() | F.col("y_bin").isNotNull()))
    return kept.groupBy(label, "feature_x", "feature_y", "x_bin", "y_bin").agg(
        F.count(F.lit(1)).alias("count"))


def train_test_split(df: DataFrame, row_id: str, test_fraction: float = 0.2, seed: int = 0) -> DataFrame:
    """Adds ``split``: exactly ceil(test_fraction * n) rows are 'test', the rest 'train'.

    Rows are ordered by a seeded hash of the row id; the first ones are the
    test set.  Rows are counted per hash prefix (a bounded table of at most
    65,536 counts), and only the prefix holding the cut is ranked row by row,
    so no step orders the whole table in one task.
    """
    h = F.xxhash64(F.col(row_id), F.lit(seed))
    keyed = df.withColumn("_h", h).withColumn(
        "_bucket", F.shiftrightunsigned(F.col("_h"), 48).cast("int"))
    counts = sorted(keyed.groupBy("_bucket").count().collect())
    n = sum(r["count"] for r in counts)
    need = math.ceil(test_fraction * n)
    cut_bucket, before = None, 0
    for r in counts:
        if before + r["count"] >= need:
            cut_bucket = r["_bucket"]
            break
        before += r["count"]
    if need == 0 or cut_bucket is None:
        label = F.lit("train") if need == 0 else F.lit("test")
        return keyed.drop("_h", "_bucket").withColumn("split", label)
    remaining = need - before
    outside = keyed.where(F.col("_bucket") != cut_bucket).withColumn(
        "split", F.when(F.col("_bucket") < cut_bucket, "test").otherwise("train"))
    w = Window.orderBy("_h", row_id)
    inside = (keyed.where(F.col("_bucket") == cut_bucket)
              .withColumn("split", F.when(F.row_number().over(w) <= remaining, "test").otherwise("train")))
    return outside.unionByName(inside).drop("_h", "_bucket")


def standardize(df: DataFrame, features: list[str], by: str = "split",
                fit_on: str | None = None) -> DataFrame:
    """Z-scores of ``features``: (x - mean) / population deviation, a zero deviation counting as 1.

    Statistics are fitted per value of ``by`` (each split on its own rows), or
    on the rows where ``by`` equals ``fit_on`` and applied to all rows.  The
    fitted table has one row per group and is broadcast.
    """
    stats_cols = []
    for c in features:
        stats_cols += [F.avg(F.col(c).cast("double")).alias(f"_m_{c}"),
                       F.stddev_pop(F.col(c).cast("double")).alias(f"_s_{c}")]
    if fit_on is None:
        stats = df.groupBy(by).agg(*stats_cols)
        joined = df.join(F.broadcast(stats), by)
    else:
        stats = df.where(F.col(by) == fit_on).agg(*stats_cols)
        row = stats.first()
        joined = df.select("*", *[F.lit(row[c]).alias(c) for c in stats.columns])
    out = []
    for c in features:
        sd = F.col(f"_s_{c}")
        sd = F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)
        out.append(((F.col(c).cast("double") - F.col(f"_m_{c}")) / sd).alias(c))
    keep = [c for c in df.columns if c not in features]
    return joined.select(*keep, *out)
