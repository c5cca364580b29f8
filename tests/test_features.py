"""Bean feature preparation: projection, bins, exact split, standardisation, ARFF."""

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from forumspark.operators.features import BEAN_FEATURES, PLOTTED, pair_bins, standardize, train_test_split
from forumspark.plans import beans
from forumspark.sources.arff import read_arff


def test_split_is_exact_disjoint_and_repeatable(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "bean_samples.parquet"))
    n = df.count()
    a = {r.sample_id: r.split for r in train_test_split(df, "sample_id", 0.2, 0).collect()}
    b = {r.sample_id: r.split for r in train_test_split(df, "sample_id", 0.2, 0).collect()}
    assert a == b and len(a) == n
    assert sum(1 for v in a.values() if v == "test") == math.ceil(0.2 * n)


@pytest.mark.parametrize("n", [1, 2, 7, 10, 101])
def test_split_sizes_small(spark, n):
    df = spark.createDataFrame([(i,) for i in range(n)], "id long")
    rows = train_test_split(df, "id", 0.2, 0).collect()
    assert len(rows) == n and sum(r.split == "test" for r in rows) == math.ceil(0.2 * n)


def test_standardize_per_split(spark, odd):
    df = spark.read.parquet(os.path.join(odd, "bean_samples.parquet"))
    z = beans.split_and_standardize(df)
    for part in ("train", "test"):
        rows = z.where(F.col("split") == part)
        for c in BEAN_FEATURES:
            m, sd, k = rows.agg(F.avg(c), F.stddev_pop(c), F.countDistinct(c)).first()
            if k >= 2:
                assert abs(m) < 1e-9 and abs(sd - 1) < 1e-9, (part, c)
    assert z.where(F.col("Area").isNull()).count() == df.where(F.col("Area").isNull()).count()


def test_constant_feature_scales_by_one(spark):
    df = spark.createDataFrame([(1, "train", 5.0), (2, "train", 5.0), (3, "test", None)], "id long, split string, x double")
    got = {r.id: r.x for r in standardize(df, ["x"]).collect()}
    assert got == {1: 0.0, 2: 0.0, 3: None}


def test_pair_bins_against_python(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "bean_samples.parquet"))
    got = {(r.Class, r.feature_x, r.feature_y, r.x_bin, r.y_bin): r["count"] for r in pair_bins(df, PLOTTED, "Class").collect()}
    rows = df.select("Class", *PLOTTED).collect()
    lo = {c: min(r[c] for r in rows if r[c] is not None) for c in PLOTTED}
    hi = {c: max(r[c] for r in rows if r[c] is not None) for c in PLOTTED}

    def b(c, x):
        if x is None:
            return None
        if hi[c] == lo[c]:
            return 0
        return min(int(math.floor(10 * (float(x) - lo[c]) / (hi[c] - lo[c]))), 9)

    want = {}
    for r in rows:
        for i, x in enumerate(PLOTTED):
            bx = b(x, r[x])
            if bx is None:
                continue
            key = (r.Class, x, None, bx, None)
            want[key] = want.get(key, 0) + 1
            for y in PLOTTED[i + 1:]:
                by = b(y, r[y])
                if by is not None:
                    key = (r.Class, x, y, bx, by)
                    want[key] = want.get(key, 0) + 1
    assert got == want


def test_arff_reader(spark):
    folder = tempfile.mkdtemp(prefix="arff-")
    path = os.path.join(folder, "sample.arff")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("% comment\n@RELATION sample\n@ATTRIBUTE Area INTEGER\n@ATTRIBUTE Perimeter REAL\n"
                 "@ATTRIBUTE Class {X,Y}\n@DATA\n1,2.5,X\n\n2,?,'Y'\n")
    df = read_arff(spark, path)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "double", "string"]
    assert sorted(tuple(r) for r in df.collect()) == [(1, 2.5, "X"), (2, None, "Y")]


def test_classifier_accuracy(spark, sf001):
    pred = beans.bean_classifier(spark, sf001)
    truth = spark.read.parquet(os.path.join(sf001, "bean_samples.parquet")).select("sample_id", "Class")
    joined = pred.join(truth, "sample_id").collect()
    n_test = math.ceil(0.2 * truth.count())
    assert len(joined) == n_test
    assert sum(r.predicted == r.Class for r in joined) / n_test >= 0.9
