"""Reports and extraction jobs over a landing folder of ZIP archives.

Archives are the files whose name ends in ``.zip`` exactly (case-sensitive).
Every function opens archives inside Spark tasks (see ``sources.archives``); the
catalog of entries is written once below the session's checkpoint directory and
reused, so no archive is decompressed twice for one report.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xmlredact.plans import jobs
from xmlredact.plans.staging import materialize
from xmlredact.plans.workspace import work_dir
from xmlredact.sources import fs as xfs
from xmlredact.sources.archives import archive_status, entry_documents, file_entries, unsafe_name
from xmlredact.sources.documents import check_documents
from xmlredact.sources.files import list_files, select_archives

log = logging.getLogger(__name__)


def landing_listing(spark: SparkSession, landing: str) -> DataFrame:
    """Every file directly in ``landing``: ``name, length, modified_at``."""
    return list_files(spark, landing).select("name", "length", "modified_at")


def archive_select(spark: SparkSession, landing: str) -> DataFrame:
    """The archives of ``landing`` (content not opened): ``name, length``."""
    return select_archives(list_files(spark, landing)).select("name", "length")


def catalog(spark: SparkSession, landing: str) -> DataFrame:
    """The entry catalog of every archive of ``landing`` (materialised once)."""
    return jobs.catalog_archives(spark, landing, work_dir(spark, "catalog"))


def report_unreadable(cat: DataFrame, folder: str) -> DataFrame:
    """Write the unreadable archives (``archive, error``) to ``folder`` and return them."""
    bad = archive_status(cat).filter(~F.col("readable")).select("archive", "error")
    bad.write.mode("overwrite").json(folder)
    out = cat.sparkSession.read.schema("archive string, error string").json(folder)
    log.warning("unreadable archives listed in %s", folder)
    return out


def archive_entry_inventory(spark: SparkSession, landing: str) -> DataFrame:
    """One row per file entry of each readable archive: ``archive, entry, size``."""
    run = work_dir(spark, "inventory")
    cat = jobs.catalog_archives(spark, landing, run)
    report_unreadable(cat, xfs.join(run, "unreadable"))
    return file_entries(cat).select("archive", "entry", "size")


def archive_validate(spark: SparkSession, landing: str) -> DataFrame:
    """Classify every landing file: skipped, damaged, empty, unsafe or ok (with entry count)."""
    files = list_files(spark, landing)
    status = archive_status(catalog(spark, landing)).select(
        F.col("archive").alias("name"), "readable", "entries", "unsafe_entries"
    )
    joined = files.select("name").join(status, "name", "left")
    st = (
        F.when(~F.col("name").endswith(".zip"), "skipped")
        .when(~F.col("readable"), "damaged")
        .when(F.col("entries") == 0, "empty")
        .when(F.col("unsafe_entries") > 0, "unsafe")
        .otherwise("ok")
    )
    return joined.select(
        "name",
        st.alias("status"),
        F.when(F.col("readable"), F.col("entries")).cast("bigint").alias("entries"),
    )


def unsafe_entry_names(spark: SparkSession, landing: str) -> DataFrame:
    """File entries of readable archives whose names would escape the target folder."""
    return file_entries(catalog(spark, landing)).filter("unsafe").select("archive", "entry")


def duplicate_entry_names(spark: SparkSession, landing: str) -> DataFrame:
    """Entry names found in two or more readable archives: ``entry, archives, copies``."""
    return jobs.entry_clashes(catalog(spark, landing))


def extract_archives_flat(spark: SparkSession, landing: str, target: str) -> DataFrame:
    """Unzip all archives into ``target``; clashing and unsafe names are refused and reported.

    Returns the manifest ``target, archive, size``; the refused names are written
    to ``target``'s sibling run folder (``clashes``, ``unsafe``).
    """
    run = work_dir(spark, "extract-flat")
    cat = jobs.catalog_archives(spark, landing, run)
    jobs.entry_clashes(cat).write.mode("overwrite").json(xfs.join(run, "clashes"))
    file_entries(cat).filter("unsafe").select("archive", "entry").write.mode("overwrite").json(xfs.join(run, "unsafe"))
    report_unreadable(cat, xfs.join(run, "unreadable"))
    manifest = jobs.extract_archives(cat, target, "flat")
    m = materialize(manifest, xfs.join(run, "manifest"))
    return m.select("target", "archive", "size")


def extract_archives_per_folder(spark: SparkSession, landing: str, target: str) -> DataFrame:
    """Unzip each archive into ``target/xml/<stem>/``; returns ``archive, entry, target, size``."""
    run = work_dir(spark, "extract")
    cat = jobs.catalog_archives(spark, landing, run)
    file_entries(cat).filter("unsafe").select("archive", "entry").write.mode("overwrite").json(xfs.join(run, "unsafe"))
    report_unreadable(cat, xfs.join(run, "unreadable"))
    m = materialize(jobs.extract_archives(cat, target, "per_archive"), xfs.join(run, "manifest"))
    return m.select("archive", "entry", "target", "size")


def quarantine_report(spark: SparkSession, landing: str) -> DataFrame:
    """Everything a masking run would refuse, without extracting anything.

    One row per refusal: ``kind`` (``damaged_archive``, ``unsafe_entry`` or
    ``malformed_document``), ``archive``, ``entry`` (null for a whole archive) and
    ``reason``.  Entry texts are read inside tasks straight from the archives.
    """
    cat = catalog(spark, landing)
    damaged = archive_status(cat).filter(~F.col("readable")).select(
        F.lit("damaged_archive").alias("kind"), "archive", F.lit(None).cast("string").alias("entry"),
        F.col("error").alias("reason"),
    )
    unsafe = file_entries(cat).filter("unsafe").select(
        F.lit("unsafe_entry").alias("kind"), "archive", "entry", F.lit("absolute or escaping name").alias("reason")
    )
    readable = archive_status(cat).filter("readable").select(F.col("archive_path").alias("path"), F.col("archive").alias("name"))
    # whole texts must not meet a join: Spark takes them for small and would gather them on the driver
    docs = entry_documents(readable.repartition(spark.sparkContext.defaultParallelism)).filter(~unsafe_name(F.col("entry")))
    malformed = check_documents(docs).filter(~F.col("well_formed")).select(
        F.lit("malformed_document").alias("kind"), "archive", "entry", F.lit("not well-formed XML 1.0").alias("reason")
    )
    return damaged.unionByName(unsafe).unionByName(malformed)
