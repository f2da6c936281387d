"""Where jobs keep intermediate data: the cluster's shared checkpoint folder.

Jobs that write intermediate tables or outputs of their own put them in a fresh
folder below the session's checkpoint directory (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``), which a cluster points at shared storage.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from xmlredact.sources import fs as xfs


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (a shared folder) before running jobs that stage data")
    return root


def work_dir(spark: SparkSession, prefix: str) -> str:
    """A new folder for one run, below the checkpoint root."""
    return xfs.fresh_dir(xfs.as_uri(checkpoint_root(spark)), prefix)
