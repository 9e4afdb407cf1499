"""Spark session defaults and the shared work folder.

Operators that loop (hierarchy walks, dependency chains) cut their lineage
with reliable checkpoints, and workflows that write keep their scratch output
in the same shared folder.  That folder is the one the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets
a fresh folder of its own, because on one machine a local folder is shared by
every task.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "planledger", extra: dict | None = None) -> SparkSession:
    """Session with the settings the operators are tuned for.

    Adaptive execution re-plans joins from runtime sizes (a shuffled join
    whose side turns out small becomes a broadcast) and splits skewed join
    partitions, so one hot cost center or account does not pin one task.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and scratch tables.

    Reads ``spark.checkpoint.dir`` (or a directory already given to the
    SparkContext).  A local-mode session without one gets a new folder; a
    cluster session without one is an error, since a machine-local folder is
    not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="planledger-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared work folder."""
    root = checkpoint_root(spark)
    return os.path.join(root.replace("file:", "", 1) if root.startswith("file:") else root,
                        f"{name}-{uuid.uuid4().hex[:12]}")
