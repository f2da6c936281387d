"""A stream of the files that land in a folder, whatever their names and ages.

Spark's own file stream skips names that start with ``_`` or ``.``, as pushes can.  So the files of
the folder are noted in a table, each once, and Spark streams that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xmlredact.sources import fs as xfs
from xmlredact.sources.files import list_files

FILES = "path string, modificationTime timestamp, length long"


def note_new_files(spark: SparkSession, folder: str, seen: str, suffix: str = "", max_files: int | None = None) -> None:
    """Append to the table ``seen`` the files of ``folder`` that it lacks and whose name ends in ``suffix``.

    Call it whenever files may have landed, by one caller at a time.  If it is stopped midway, the
    next call adds the rest.  ``max_files`` bounds the files of one micro-batch.  Files must be moved
    into the folder whole, since each is read once.
    """
    xfs.make_dirs(seen)
    listed = list_files(spark, folder).filter(F.col("name").endswith(suffix))
    known = spark.read.schema(FILES).parquet(seen).select("path")
    new = listed.select("path", F.col("modified_at").alias("modificationTime"), "length").join(known, "path", "left_anti")
    rows = new.sort("modificationTime", "path").write.mode("append")
    rows.option("maxRecordsPerFile", max_files or 0).parquet(seen)


def new_files(spark: SparkSession, seen: str) -> DataFrame:
    """``path, modificationTime, length`` of each file noted in the table ``seen``, as a stream."""
    xfs.make_dirs(seen)
    # by default, Spark drops what was noted a week before the newest
    return spark.readStream.schema(FILES).option("maxFilesPerTrigger", 1).option("maxFileAge", "36500d").parquet(seen)
