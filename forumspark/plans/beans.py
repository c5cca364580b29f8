"""Preparation and classification of the labelled bean-shape measurements."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumspark.operators.features import (BEAN_FEATURES, PLOTTED, class_counts, feature_projection,
                                           pair_bins, standardize, train_test_split)
from forumspark.sources.arff import read_arff
from forumspark.sources.tables import read_table, stored, write_parquet

LABEL, ROW_ID = "Class", "sample_id"


def _beans(spark, data_dir):
    return read_table(spark, data_dir, "bean_samples")


def bean_feature_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six plotted features and the class, keeping the row id."""
    return feature_projection(_beans(spark, data_dir), PLOTTED, LABEL, ROW_ID)


def bean_class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct classes."""
    return _beans(spark, data_dir).select(LABEL).distinct()


def bean_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples per class, the class count plot's data."""
    return class_counts(_beans(spark, data_dir), LABEL)


def bean_feature_pair_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair-plot content: per class, 10 x 10 grid counts per feature pair and a histogram per feature."""
    return pair_bins(_beans(spark, data_dir), PLOTTED, LABEL, 10)


def bean_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable, unstratified 80/20 split (seed 0): ``sample_id, split``."""
    return train_test_split(_beans(spark, data_dir), ROW_ID, 0.2, 0).select(ROW_ID, "split")


def split_and_standardize(beans: DataFrame) -> DataFrame:
    """Split 80/20 and standardise every feature within each split, as the notebook does."""
    split = train_test_split(beans, ROW_ID, 0.2, 0)
    z = standardize(split, BEAN_FEATURES, by="split")
    return z.select(ROW_ID, "split", *BEAN_FEATURES, LABEL)


def bean_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of all sixteen features, each split fitted on its own rows."""
    return split_and_standardize(_beans(spark, data_dir))


def prepare_from_arff(spark: SparkSession, arff_path: str, output_dir: str) -> dict[str, DataFrame]:
    """The notebook end to end from an ARFF file.

    Loads the file with its declared types, counts classes (written as the
    ``class_counts`` table), splits 80/20, standardises each split and writes
    ``train`` and ``test`` Parquet tables under ``output_dir``.  Returns the
    class counts and the scaled rows.
    """
    beans = read_arff(spark, arff_path)
    counts = write_parquet(class_counts(beans, LABEL), os.path.join(output_dir, "class_counts"))
    back = write_parquet(split_and_standardize(beans), os.path.join(output_dir, "scaled"), partition_by=["split"])
    for part in ("train", "test"):
        write_parquet(back.where(F.col("split") == part).drop("split"), os.path.join(output_dir, part))
    return {"class_counts": counts,
            "scaled": back.select(ROW_ID, "split", *BEAN_FEATURES, LABEL)}


def _model_inputs(split: DataFrame):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import Imputer, StandardScaler, StringIndexer, VectorAssembler
    imputed = [f"_i_{c}" for c in BEAN_FEATURES]
    stages = [
        Imputer(inputCols=BEAN_FEATURES, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        StringIndexer(inputCol=LABEL, outputCol="label", handleInvalid="keep"),
    ]
    cast = split.select(ROW_ID, "split", LABEL, *[F.col(c).cast("double").alias(c) for c in BEAN_FEATURES])
    return Pipeline(stages=stages), cast


def _classifiers():
    from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression, NaiveBayes,
                                           RandomForestClassifier)
    return {
        "logistic_regression": LogisticRegression(maxIter=100, regParam=1e-4),
        "decision_tree": DecisionTreeClassifier(maxDepth=10, seed=0),
        "random_forest": RandomForestClassifier(numTrees=50, maxDepth=10, seed=0),
        "gaussian_naive_bayes": NaiveBayes(modelType="gaussian"),
    }


def _fit_predict(split: DataFrame, estimators: dict) -> dict[str, DataFrame]:
    """Fit the shared preparation on train rows, then each estimator; predict the test rows.

    The prepared training rows are cached while the estimators iterate over
    them and released afterwards.
    """
    from pyspark.ml.feature import IndexToString
    prep, data = _model_inputs(split)
    train = data.where(F.col("split") == "train")
    prep_model = prep.fit(train)
    labels = prep_model.stages[3].labels
    ready = prep_model.transform(train).select("features", "label").cache()
    test = prep_model.transform(data.where(F.col("split") == "test"))
    out = {}
    try:
        for name, est in estimators.items():
            model = est.fit(ready)
            to_name = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
            scored = to_name.transform(model.transform(test)).select(ROW_ID, LABEL, "predicted")
            out[name] = stored(scored, "predictions")
    finally:
        ready.unpersist()
    return out


def bean_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression trained on the train split; the predicted class of every test sample.

    Missing features are filled with the training medians, so rows with
    NULLs are predicted too.
    """
    beans = _beans(spark, data_dir)
    split = train_test_split(beans, ROW_ID, 0.2, 0)
    from pyspark.ml.classification import LogisticRegression
    out = _fit_predict(split, {"lr": LogisticRegression(maxIter=100, regParam=1e-4)})["lr"]
    return out.select(ROW_ID, "predicted")


def bean_classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy and macro F1 of several classifiers trained on the same split."""
    beans = _beans(spark, data_dir)
    split = train_test_split(beans, ROW_ID, 0.2, 0)
    parts = []
    for name, pred in _fit_predict(split, _classifiers()).items():
        per_class = pred.groupBy(LABEL).agg(
            F.sum(F.when(F.col("predicted") == F.col(LABEL), 1).otherwise(0)).alias("_tp"),
            F.count(F.lit(1)).alias("_support"))
        predicted = pred.groupBy(F.col("predicted").alias(LABEL)).agg(F.count(F.lit(1)).alias("_pred"))
        stats = per_class.join(predicted, LABEL, "left").select(
            "_tp", "_support", F.coalesce("_pred", F.lit(0)).alias("_pred"))
        f1 = F.when(F.col("_support") + F.col("_pred") > 0,
                    2.0 * F.col("_tp") / (F.col("_support") + F.col("_pred"))).otherwise(0.0)
        parts.append(stats.agg(
            F.lit(name).alias("algorithm"),
            (F.sum("_tp") / F.sum("_support")).alias("accuracy"),
            F.avg(f1).alias("macro_f1"),
            F.sum("_support").alias("test_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
