"""Shared working folders for jobs that write tables during a run."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables (``spark.checkpoint.dir``).

    On a local master with no setting, a private temporary folder is created and set as the
    checkpoint directory; on a cluster the setting is required, since a machine-local
    folder would not be visible to every executor.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    base = tempfile.mkdtemp(prefix="chainmetrics-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared root for one run's tables."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"
