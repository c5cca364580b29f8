"""Reading the forum tables and writing reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from forumspark.session import checkpoint_root, work_path


# Values come back as they were: padded, quoted and with line breaks.
_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """The version numbers under ``path`` and whether each was written to its end."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = hadoop(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath() for s in fs.listStatus(root)] if fs.exists(root) else []
    return {int(p.getName().split("=")[1]): fs.exists(hadoop(p, "_SUCCESS")) for p in names if p.getName().startswith("version=")}


def version_number(folder: str) -> int:
    return int(os.path.basename(folder).split("=")[1])


def complete_versions(spark: SparkSession, path: str, after: int = 0) -> list[str]:
    """The folders of the complete versions of ``path`` with a number above ``after``, in order."""
    return [os.path.join(path, f"version={n:08d}") for n, complete in sorted(_versions(spark, path).items()) if complete and n > after]


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version of the table or report at ``path``."""
    return next(reversed(complete_versions(spark, path)), None)


def next_version(spark: SparkSession, path: str) -> str:
    """A folder for the next version of ``path``.

    A rerun replaces a result by writing a newer version, which counts once it is
    complete.  Nothing under ``path`` is ever removed: readers and stopped runs
    lose no file, and whoever owns the folder decides when old versions go.
    """
    return os.path.join(path, f"version={max(_versions(spark, path), default=0) + 1:08d}")


def write_csv_report(df: DataFrame, path: str, order: list | None = None) -> DataFrame:
    """Write a small report as one CSV part file with a header, as the newest version of ``path``.

    The rows are sorted inside the single partition, so the file order is the
    report order.  Returns the report read back with its own schema.
    """
    one = df.repartition(1)
    if order:
        one = one.sortWithinPartitions(*order)
    target = next_version(df.sparkSession, path)
    one.write.options(**_CSV).csv(target)
    return df.sparkSession.read.schema(df.schema).options(multiLine=True, **_CSV).csv(target)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the newest version of the Parquet table at ``path``; returns it read back with the written schema.

    Partition columns come back with their declared types rather than types
    guessed from folder names.
    """
    target = next_version(df.sparkSession, path)
    df.write.partitionBy(*partition_by or []).parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Later steps then start from a finished table: a lost executor costs a
    re-read, nothing upstream is computed twice, and Spark deals the rows anew
    for a join, so that it can split a hot key.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
