"""Count landing files and bytes per hour of arrival.

Tumbling one-hour windows of the file modification time, aligned to the hour in
UTC.  There is no watermark, so a late file still counts in its own window; the
per-window state is one small row per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from xmlredact.functions.names import base_name
from xmlredact.streaming.new_files import new_files


def hourly_arrivals(files: DataFrame, time_col: str = "modificationTime") -> DataFrame:
    """``window_start, files, archives, bytes`` per hour (works on batch or stream input)."""
    w = F.window(time_col, "1 hour")
    is_zip = base_name(F.col("path")).endswith(".zip")
    return files.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(is_zip, 1)).alias("archives"),
        F.sum("length").alias("bytes"),
    ).select(F.col("w.start").alias("window_start"), "files", "archives", "bytes")


def start_hourly_arrivals(spark, seen: str, output: str, checkpoint: str) -> StreamingQuery:
    """Stream the files noted in the table ``seen`` and keep the hourly counts as a parquet table."""
    counts = hourly_arrivals(new_files(spark, seen))

    def run(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    return counts.writeStream.outputMode("complete").foreachBatch(run).option("checkpointLocation", checkpoint).start()
