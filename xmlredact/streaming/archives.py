"""Mask archives continuously as they land in a watched folder.

Spark's checkpoint keeps which rows of the table of new files were read, so each archive is
processed exactly once across restarts.  Each micro-batch runs the
flagship job on its new archives and publishes ``batch_<epoch>.zip`` atomically;
a batch interrupted midway is replayed with the same epoch after a restart and
replaces whatever it had staged, so no record is lost or repeated and no partial
output is ever visible.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from xmlredact.functions.names import base_name
from xmlredact.operators.masking import mask_fields
from xmlredact.plans.jobs import ROOT_ATTRIBUTES, extract_archives, quarantine_report, staged_documents
from xmlredact.plans.staging import materialize
from xmlredact.sinks.zip_files import write_zip
from xmlredact.sources import fs as xfs
from xmlredact.sources.archives import archive_catalog
from xmlredact.sources.records import infer_schema, parse_records
from xmlredact.streaming.new_files import new_files

def mask_batch(
    batch: DataFrame,
    epoch: int,
    output: str,
    staging: str,
    row_tag: str,
    fields: str,
) -> None:
    """Run the masking job on one micro-batch of archive paths."""
    archives = batch.select("path", base_name(F.col("path")).alias("name"))
    if archives.isEmpty():
        return
    run_dir = xfs.join(staging, f"epoch-{epoch:06d}")
    xfs.make_dirs(run_dir)
    catalog = materialize(archive_catalog(archives), xfs.join(run_dir, "catalog"))
    manifest = materialize(extract_archives(catalog, run_dir, "per_archive"), xfs.join(run_dir, "manifest"))
    checked = staged_documents(run_dir, manifest)
    quarantine_report(catalog, checked).write.mode("overwrite").json(xfs.join(run_dir, "quarantine"))
    if checked.filter("well_formed").isEmpty():
        return
    schema = infer_schema(checked, row_tag)
    masked = mask_fields(parse_records(checked, row_tag, schema, checked=True).select("record.*"), fields)
    write_zip(masked, output, row_tag, archive=f"batch_{epoch:06d}.zip", root_attributes=ROOT_ATTRIBUTES)


def start_archive_stream(
    spark: SparkSession,
    seen: str,
    output: str,
    staging: str,
    checkpoint: str,
    row_tag: str = "pnr",
    fields: str = "",
    batch_hook: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start the continuous masking of the archives that ``note_new_files`` notes in the table ``seen``.

    ``batch_hook`` runs when a batch has written its output, before Spark notes it as done.
    """
    output, staging = xfs.as_uri(output), xfs.as_uri(staging)

    def run(batch: DataFrame, epoch: int) -> None:
        mask_batch(batch, epoch, output, staging, row_tag, fields)
        if batch_hook is not None:
            batch_hook(batch, epoch)

    return (
        new_files(spark, seen)
        .writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .start()
    )
