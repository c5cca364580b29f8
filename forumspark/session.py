"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "forumspark", master: str | None = None,
                  shuffle_partitions: int | None = None, scoring_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the analyses are tuned for.

    ``scoring_partitions`` spreads the scoring of texts over that many tasks.
    Without it they are spread only where few of the tasks that read them hold most.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time; skew-join splitting keeps a hot key from becoming one straggler.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if scoring_partitions:
        builder = builder.config("forumspark.scoring.partitions", str(scoring_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    On a cluster ``spark.checkpoint.dir`` names storage every executor can
    reach, and it is used as is.  Without it, the context's own checkpoint
    folder is used, and only when neither exists (a local run) a fresh folder
    is made and registered with the context.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all machines of the cluster share")
    root = tempfile.mkdtemp(prefix="forumspark-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one job's outputs."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
