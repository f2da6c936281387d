"""Helpers shared by the corpus operators: Arrow batches, stored intermediate tables, folds."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Ids that are broadcast at most; more are joined through a shuffle.
BROADCAST_IDS = 2_000_000


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """A batch's texts; null counts as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def text_bytes(docs: DataFrame, *ids: str) -> DataFrame:
    """Whole-number id columns, and ``text`` as UTF-8; null counts as empty."""
    return docs.select(*(F.col(c).cast("long").alias(c) for c in ids), F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def list_array(counts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Consecutive runs of ``values`` as an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values))


def binary_array(sizes: np.ndarray, data: bytes) -> pa.Array:
    """Consecutive runs of ``data`` as an Arrow binary column."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def crc_fold(key: Column, folds: int) -> Column:
    """The crc32 of a key's text, modulo ``folds``; null keys count as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to clash with no column."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate data that all executors share.

    It is the one that ``spark.checkpoint.dir`` names; only where that is unset, as in
    tests on one machine, a folder below the warehouse is used.
    """
    context = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir")
    if context._jsc.sc().getCheckpointDir().isEmpty():
        context.setCheckpointDir(named or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")
    return named or context._jsc.sc().getCheckpointDir().get()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table in the shared folder, and read from there."""
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder; Spark removes it when unused."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def sized(ids: DataFrame, most: int = BROADCAST_IDS) -> DataFrame:
    """A table of ids for a join, to be broadcast if a count shows that it is small."""
    return F.broadcast(ids) if ids.count() <= most else ids
