"""Materialising intermediate results so later stages neither recompute nor re-read.

A job that reuses a result (checked documents feed both the quarantine list and
the record parse) writes it once as parquet under its own run folder, which also
cuts the lineage: a lost executor then costs a re-read, not a re-decompression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialize(df: DataFrame, uri: str) -> DataFrame:
    """Write ``df`` to ``uri`` as parquet and return a DataFrame reading it back."""
    df.write.mode("overwrite").parquet(uri)
    return df.sparkSession.read.parquet(uri)


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Repartition ``df`` round-robin when it has fewer partitions than the cluster has cores.

    A table stored as one large parquet row group is read by one task; spreading
    it first lets the parsing, masking and Python helpers run on every core.  Inputs
    that already arrive in enough partitions are left as they are (no shuffle).
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n) if df.rdd.getNumPartitions() < n else df
