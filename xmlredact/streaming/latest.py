"""Maintain the latest version of each booking from a stream of pushes.

State is a streaming aggregation keyed by ``PNRid`` that keeps the greatest
``(name_time, fileName)`` seen (null time lowest); it lives in the checkpoint's
state store, survives restarts, and has no watermark, so no row is ever dropped
for lateness.  Each batch appends its updated keys to an update log
(``updates/epoch=N``, replaced if the epoch is replayed); the current table is the
greatest version per key over the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from xmlredact.operators.bookings import version_order, with_name_time
from xmlredact.sources import fs as xfs


def latest_updates(pushes: DataFrame) -> DataFrame:
    """Streaming aggregation: per ``PNRid`` the latest ``fileName`` and ``name_time``."""
    d = with_name_time(pushes)
    order = version_order(F.col("name_time"), F.col("fileName"))
    best = d.groupBy("PNRid").agg(F.max_by(F.struct("fileName", "name_time"), order).alias("r"))
    return best.select("PNRid", "r.fileName", "r.name_time")


def start_latest(pushes: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    def run(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(xfs.join(xfs.as_uri(table), "updates", f"epoch={epoch}"))

    return (
        latest_updates(pushes)
        .writeStream.outputMode("update")
        .foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def current_latest(spark: SparkSession, table: str) -> DataFrame:
    """The latest version per booking over the whole update log."""
    log = spark.read.parquet(xfs.join(xfs.as_uri(table), "updates"))
    order = version_order(F.col("name_time"), F.col("fileName"))
    best = log.groupBy("PNRid").agg(F.max_by(F.struct("fileName", "name_time"), order).alias("r"))
    return best.select("PNRid", "r.fileName", "r.name_time")
