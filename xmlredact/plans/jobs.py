"""The masking jobs.

* ``mask_xml``         a folder of XML files -> one masked ``merged.xml``;
* ``mask_archives``    a landing folder of ZIP archives -> masked
                       ``merged_xml.zip`` (the flagship), optionally sharded;
* ``mask_archives_per_archive``  each archive -> a masked archive of the same name;
* ``extract_archives`` unzip archives into one folder per archive or one shared folder;
* ``find_records``     records by booking id, with the file each came from.

Every job reads with Spark, masks with one projection, and publishes its output
only after all of its stages succeeded.  Damaged archives, unsafe entry names and
malformed documents are quarantined (reported with their paths), never half-read.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from xml.sax.saxutils import escape

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xmlredact.functions.keys import parse_key_text
from xmlredact.functions.names import base_name, decode_file_uri, push_time
from xmlredact.operators.masking import mask_fields
from xmlredact.plans.staging import materialize
from xmlredact.sinks.joined import PART_BYTES, write_documents
from xmlredact.sinks.xml_files import XSI_NAMESPACE, document_frame, empty_document, merge_xml
from xmlredact.sinks.zip_files import write_zip
from xmlredact.sources import fs as xfs
from xmlredact.sources.archives import (
    archive_catalog,
    archive_stem,
    file_entries,
    write_entries,
)
from xmlredact.sources.documents import check_documents, parsed_record_count, read_document_paths, read_documents
from xmlredact.sources.files import list_files, match_files, select_archives
from xmlredact.sources.large_documents import SPLIT_BYTES, read_large_documents, root_of
from xmlredact.sources.records import TEXT_SCHEMA, XML_OPTIONS, infer_schema, parse_records

log = logging.getLogger(__name__)

ROOT_ATTRIBUTES = {"xmlns:xsi": XSI_NAMESPACE}
#: Bytes of a document that are worth a task of their own.
LEAST_SPLIT = 1 << 20


# ------------------------------------------------------------------ extraction

def catalog_archives(spark: SparkSession, landing: str, run_dir: str, suffix: str = ".zip") -> DataFrame:
    """List ``landing``, open every ``suffix`` archive and keep the catalog in ``run_dir``."""
    archives = select_archives(list_files(spark, landing), suffix)
    return materialize(archive_catalog(archives), xfs.join(run_dir, "catalog"))


def entry_clashes(catalog: DataFrame) -> DataFrame:
    """Entry names found in two or more readable archives: ``entry, archives, copies``."""
    entries = file_entries(catalog)
    return (
        entries.groupBy("entry")
        .agg(
            F.array_sort(F.collect_set("archive")).alias("archives"),
            F.count(F.lit(1)).alias("copies"),
        )
        .filter(F.size("archives") >= 2)
    )


def extract_archives(
    catalog: DataFrame,
    target: str,
    layout: str = "per_archive",
) -> DataFrame:
    """Write the safe file entries of readable archives below ``target``.

    ``per_archive`` writes ``xml/<stem>/<entry>``; ``flat`` writes ``<entry>`` and
    refuses every copy of a name found in more than one archive.  When an archive
    holds a name several times, later entries go to folders ``repeat-2`` and on.  Returns the
    manifest ``archive, entry, target, size`` of written files (an action runs).
    """
    entries = file_entries(catalog).filter(~F.col("unsafe"))
    copy = F.row_number().over(Window.partitionBy("archive_path", "entry").orderBy("number"))
    own_name = F.when(F.col("copy") > 1, F.concat(F.lit("repeat-"), "copy", F.lit("/"), "entry")).otherwise(F.col("entry"))
    entries = entries.withColumn("copy", copy).withColumn("file", own_name)
    if layout == "per_archive":
        plan = entries.withColumn(
            "target", F.concat(F.lit("xml/"), archive_stem(F.col("archive")), F.lit("/"), F.col("file"))
        )
    elif layout == "flat":
        clashing = entry_clashes(catalog).select("entry")
        plan = entries.join(clashing, "entry", "left_anti").withColumn("target", F.col("file"))
    else:
        raise ValueError(f"unknown layout {layout!r}")
    written = write_entries(plan.select("archive_path", "entry", "number", "target", "pieces"), xfs.as_uri(target))
    return written.select(base_name(F.col("archive_path")).alias("archive"), "entry", "target", "size")


def quarantine_report(catalog: DataFrame, checked_docs: DataFrame | None = None) -> DataFrame:
    """What a run refused: damaged archives, unsafe entries and malformed documents."""
    damaged = catalog.filter(~F.col("readable")).select(
        F.lit("damaged_archive").alias("kind"), F.col("archive").alias("name"), "error"
    ).distinct()
    unsafe = file_entries(catalog).filter("unsafe").select(
        F.lit("unsafe_entry").alias("kind"), F.concat_ws("!", "archive", "entry").alias("name"), F.lit(None).cast("string").alias("error")
    )
    out = damaged.unionByName(unsafe)
    if checked_docs is not None:
        bad = checked_docs.filter(~F.col("well_formed")).select(
            F.lit("malformed_document").alias("kind"), F.col("path").alias("name"), F.lit(None).cast("string").alias("error")
        )
        out = out.unionByName(bad)
    return out


# ------------------------------------------------------------------ masking

def masked_records(
    checked_docs: DataFrame,
    row_tag: str,
    fields: str | Iterable[str],
    schema: T.StructType | None = None,
) -> DataFrame:
    """Parse the well-formed checked documents and mask ``fields`` of their records.

    When no record is found (no input, or a row tag that matches nothing) the result
    has no columns and no rows, and a warning is logged.
    """
    schema = schema or infer_schema(checked_docs, row_tag)
    if not schema.fields:
        log.warning("no <%s> records found; the output will be an empty document", row_tag)
        return checked_docs.sparkSession.createDataFrame([], T.StructType([]))
    recs = parse_records(checked_docs, row_tag, schema, checked=True)
    return mask_fields(recs.select("record.*"), fields)


def in_push_order(checked_docs: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Well-formed documents in ranges of push time (added as ``/time``, nulls last) and path.

    A partition has about ``part_bytes`` of text, however many documents there are.  Documents are
    dealt out before their records are parsed, as Spark reads its input twice to find the ranges.
    """
    docs = checked_docs.filter("well_formed").withColumn("/time", push_time(base_name(F.col("path"))))
    size = docs.agg(F.sum(F.octet_length("xml"))).first()[0] or 0
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // part_bytes))
    return docs.repartitionByRange(tasks, F.asc_nulls_last("/time"), F.asc("path"))


def mask_documents(
    docs: DataFrame,
    dst: str,
    work: str,
    row_tag: str = "pnr",
    fields: str | Iterable[str] = (),
    schema: T.StructType | None = None,
    order_by_push_time: bool = False,
) -> str:
    """Mask documents (``path, xml``) into ``dst/merged.xml``; quarantine to ``dst/quarantine``.

    ``work`` is a folder for this run's intermediate data (it holds unmasked text).
    With ``order_by_push_time`` records follow the push time in their file's name,
    then the path, then their order in the file.
    """
    checked = materialize(check_documents(docs), xfs.join(work, "documents"))
    checked.filter(~F.col("well_formed")).select("path").write.mode("overwrite").json(
        xfs.join(xfs.as_uri(dst), "quarantine")
    )
    schema = schema or infer_schema(checked, row_tag)
    if not schema.fields:
        log.warning("no <%s> records found; writing an empty document", row_tag)
        target = xfs.join(xfs.as_uri(dst), "merged.xml")
        xfs.write_bytes_atomic(target, empty_document(row_tag + "s", ROOT_ATTRIBUTES))
        return target
    if order_by_push_time:
        recs = parse_records(in_push_order(checked), row_tag, schema, checked=True)
        recs = recs.sortWithinPartitions(F.asc_nulls_last("/time"), "path", "position")
    else:
        recs = parse_records(checked, row_tag, schema, checked=True)
    masked = mask_fields(recs.select("record.*"), fields)
    return merge_xml(masked, dst, row_tag, root_attributes=ROOT_ATTRIBUTES)


def mask_xml(
    spark: SparkSession,
    src: str,
    dst: str,
    staging: str,
    row_tag: str = "pnr",
    fields: str | Iterable[str] = (),
    order_by_push_time: bool = False,
    schema: T.StructType | None = None,
) -> str:
    """Mask every file below ``src`` (any name, recursively) into ``dst/merged.xml``."""
    work = xfs.fresh_dir(staging, "mask-xml")
    docs = read_documents(spark, src)
    return mask_documents(docs, dst, work, row_tag, fields, schema, order_by_push_time=order_by_push_time)


def stage_archives(spark: SparkSession, landing: str, staging: str) -> tuple[str, DataFrame, DataFrame]:
    """Extract the landing archives into a fresh run folder: ``(run_dir, catalog, manifest)``."""
    run_dir = xfs.fresh_dir(staging, "run")
    catalog = catalog_archives(spark, landing, run_dir)
    manifest = materialize(extract_archives(catalog, run_dir, "per_archive"), xfs.join(run_dir, "manifest"))
    return run_dir, catalog, manifest


def staged_documents(run_dir: str, manifest: DataFrame) -> DataFrame:
    """Checked documents (``archive, entry, path, xml, ...``) of a staged run, materialised."""
    paths = manifest.select("archive", "entry", F.concat(F.lit(run_dir.rstrip("/") + "/"), F.col("target")).alias("path"))
    return materialize(check_documents(read_document_paths(paths)), xfs.join(run_dir, "documents"))


def mask_archives(
    spark: SparkSession,
    landing: str,
    output: str,
    staging: str,
    row_tag: str = "pnr",
    fields: str | Iterable[str] = (),
    shards: int = 1,
    schema: T.StructType | None = None,
) -> dict:
    """Unzip, mask and re-zip every ``.zip`` archive of ``landing`` (the flagship job).

    1. list ``landing`` and open every archive in parallel (checksums verified);
    2. extract safe entries of readable archives into ``staging/run-*/xml/<stem>/``;
    3. check every document; quarantine damaged archives, unsafe entries and
       malformed documents to ``staging/run-*/quarantine``;
    4. infer one record schema (leaves as text), parse, mask ``fields``;
    5. write ``output/merged_xml.zip`` holding ``xml_masked/merged.xml`` (or
       ``shards`` numbered archives), and the same document uncompressed as
       ``output/xml_masked/merged.xml``, published only when every step succeeded.

    A known record ``schema`` skips step 4's inference pass.

    The staging run folder holds unmasked data; it is kept for audit and is the
    caller's to remove.
    """
    run_dir, catalog, manifest = stage_archives(spark, landing, staging)
    checked = staged_documents(run_dir, manifest)
    quarantine_report(catalog, checked).write.mode("overwrite").json(xfs.join(run_dir, "quarantine"))
    masked = masked_records(checked, row_tag, fields, schema)
    written = write_zip(masked, output, row_tag, shards=shards, root_attributes=ROOT_ATTRIBUTES, plain_copy=True)
    return {"run_dir": run_dir, "archives": written}


def mask_archives_per_archive(
    spark: SparkSession,
    landing: str,
    output: str,
    staging: str,
    row_tag: str = "pnr",
    fields: str | Iterable[str] = (),
    schema: T.StructType | None = None,
) -> dict:
    """Mask every readable archive into ``output/<same name>``, keeping entry names.

    Each entry's well-formed document becomes an entry of the same name holding its
    masked records (in file order) under a ``<row_tag>s`` root.  A known record
    ``schema`` skips the inference pass.
    """
    from xmlredact.sinks.zip_files import write_archives, write_empty_archives
    from xmlredact.sources.archives import archive_status

    run_dir, catalog, manifest = stage_archives(spark, landing, staging)
    checked = staged_documents(run_dir, manifest)
    quarantine_report(catalog, checked).write.mode("overwrite").json(xfs.join(run_dir, "quarantine"))
    # Without any record nothing is masked; a schema of no use keeps the steps the same.
    schema = schema or infer_schema(checked, row_tag)
    schema = schema if schema.fields else TEXT_SCHEMA
    recs = parse_records(checked, row_tag, schema, checked=True)
    # Key names hold a slash, which no XML name can, so neither fields nor masks meet them.
    keys = ("/archive", "/entry", "/position")
    keyed = recs.select(*[F.col(k[1:]).alias(k) for k in keys], "record.*")
    masked = mask_fields(keyed, fields)
    written = write_archives(masked, output, row_tag, keys, root_attributes=ROOT_ATTRIBUTES)
    # A readable archive whose documents were all refused still gets its (empty) archive.
    readable = archive_status(catalog).filter("readable").select("archive")
    write_empty_archives(readable.join(written.select("archive").distinct(), "archive", "left_anti"), output)
    return {"run_dir": run_dir, "archives": written}


def verify_archives(spark: SparkSession, run_dir: str, output: str, row_tag: str = "pnr") -> DataFrame:
    """Check a per-archive masked output against the documents its run staged.

    Reads every archive of ``output`` back (each entry parsed in pieces inside a
    task), counts the ``row_tag`` records of each entry and compares them with the
    well-formed documents staged in ``run_dir``.  One row per source or output entry:
    ``archive, entry, input_records, output_records, status`` where status is
    ``ok``, ``missing`` (records staged, no output entry), ``unexpected`` (an
    output entry without a staged document), ``malformed`` (the output entry is
    not well-formed XML) or ``count_mismatch``.
    """
    from xmlredact.sources.archives import entry_checks

    staged = spark.read.parquet(xfs.join(run_dir, "documents")).filter("well_formed")
    expected = staged.select("archive", "entry", parsed_record_count(F.col("root"), F.col("tags"), row_tag).alias("input_records"))
    outputs = select_archives(list_files(spark, output))
    found = entry_checks(outputs).select(
        "archive",
        "entry",
        "well_formed",
        F.when(F.col("well_formed"), parsed_record_count(F.col("root"), F.col("tags"), row_tag)).alias("output_records"),
    )
    both = expected.join(found, ["archive", "entry"], "full")
    inp = F.coalesce("input_records", F.lit(0))
    status = (
        F.when(F.col("well_formed").isNull() & (inp > 0), "missing")
        .when(F.col("well_formed").isNull(), "ok")
        .when(~F.col("well_formed"), "malformed")
        .when(F.col("input_records").isNull(), "unexpected")
        .when(F.col("output_records") != F.col("input_records"), "count_mismatch")
        .otherwise("ok")
    )
    return both.select(
        "archive",
        "entry",
        F.col("input_records").cast("bigint").alias("input_records"),
        F.col("output_records").cast("bigint").alias("output_records"),
        status.alias("status"),
    )


def verify_merged(spark: SparkSession, run_dir: str, output: str, row_tag: str = "pnr") -> DataFrame:
    """Check a merged masked output (one or more numbered archives) against its run.

    Every entry of every archive in ``output`` is parsed in pieces inside a task;
    the ``row_tag`` records under its root are summed and compared with the records
    of the well-formed documents staged in ``run_dir``.  One row: ``archives``,
    ``entries``, ``malformed_entries``, ``input_records``, ``output_records`` and
    ``status`` (``ok``, ``malformed`` or ``count_mismatch``).
    """
    from xmlredact.sources.archives import entry_checks

    staged = spark.read.parquet(xfs.join(run_dir, "documents")).filter("well_formed")
    expected = staged.select(F.sum(parsed_record_count(F.col("root"), F.col("tags"), row_tag))).scalar()
    found = entry_checks(select_archives(list_files(spark, output))).agg(
        F.count_distinct("archive").alias("archives"),
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(~F.col("well_formed"), 1)).alias("malformed_entries"),
        F.sum(F.when(F.col("well_formed"), parsed_record_count(F.col("root"), F.col("tags"), row_tag))).alias("output_records"),
    )
    inp = F.coalesce(expected, F.lit(0)).cast("bigint")
    out = F.coalesce("output_records", F.lit(0)).cast("bigint")
    status = F.when(F.col("malformed_entries") > 0, "malformed").when(out != inp, "count_mismatch").otherwise("ok")
    return found.select(
        F.col("archives").cast("bigint").alias("archives"),
        F.col("entries").cast("bigint").alias("entries"),
        F.col("malformed_entries").cast("bigint").alias("malformed_entries"),
        inp.alias("input_records"),
        out.alias("output_records"),
        status.alias("status"),
    )


# ------------------------------------------------------------------ splitting

def split_document(spark: SparkSession, src: str, dst: str, row_tag: str, field: str, prefix: str, split_bytes: int = SPLIT_BYTES) -> dict[str, int]:
    """Split one document of any size into one for each value of a ``field`` of its records.

    Records are copied as they are into ``dst/<prefix><text of the field>.xml``, in their order,
    and those without the field into ``dst/<prefix>none.xml``; a ``/`` in the text becomes
    ``%2F``.  Each document has the root of ``src`` with its attributes.  Returns the records of each.
    A task takes at most ``split_bytes`` of ``src``.

    Documents of an earlier run are replaced; one that no record belongs to any more is left
    without records.  A record that is not well-formed stops the run before anything is replaced.
    """
    root = root_of(src)
    fs, path = xfs.resolve(xfs.as_uri(src))
    each = -(-fs.get_file_info(path).size // spark.sparkContext.defaultParallelism)
    records = check_documents(read_large_documents(spark, [src], row_tag, min(split_bytes, max(each, LEAST_SPLIT))))
    value = F.from_xml("xml", f"`{field}` string", XML_OPTIONS).getField(field)
    name = F.concat(F.lit(prefix), F.coalesce(F.regexp_replace(value, "/", "%2F"), F.lit("none")), F.lit(".xml"))
    refused = F.raise_error(F.concat(F.lit("not well-formed: the record at byte "), F.col("offset").cast("string")))
    named = records.select(name.alias("document"), "offset", F.when(F.col("well_formed"), F.col("xml")).otherwise(refused).alias("xml"))
    # each task has a range of the document, in order, so the parts of each new one are in order, too
    ordered = named.sortWithinPartitions("document", "offset")
    attributes = {k: escape(v, {'"': "&quot;"}) for k, v in root.attributes.items()}
    head, tail = document_frame(root.name, attributes)
    xfs.make_dirs(xfs.as_uri(dst))
    earlier = list_files(spark, dst).filter(F.col("name").startswith(prefix) & F.col("name").endswith(".xml"))
    return write_documents(ordered, dst, head, tail, plain=str, always=[r.name for r in earlier.select("name").collect()])


# ------------------------------------------------------------------ look-up

def find_records(docs: DataFrame, key_values: Iterable[str], row_tag: str = "pnr") -> DataFrame:
    """Records whose ``PNRid`` text, read as a 64-bit integer, equals one of ``key_values``.

    Returns ``PNRid, recordLocator, file`` (the decoded path of the record's file).
    Texts that are not integers match nothing and raise nothing.
    """
    wanted = sorted({v for v in (_as_long(k) for k in key_values) if v is not None})
    recs = parse_records(docs, row_tag, TEXT_SCHEMA)
    key = F.col("record.PNRid").try_cast("bigint")
    hits = recs.filter(key.isin(wanted)) if wanted else recs.limit(0)
    return hits.select(
        key.alias("PNRid"),
        F.col("record.recordLocator").alias("recordLocator"),
        decode_file_uri(F.col("path")).alias("file"),
    )


def _as_long(text: str) -> int | None:
    t = text.strip()
    sign = -1 if t.startswith("-") else 1
    digits = t[1:] if t[:1] in "+-" else t
    if digits.isascii() and digits.isdigit():
        v = sign * int(digits)
        if -(2**63) <= v < 2**63:
            return v
    return parse_key_text(text)


def lookup_records(spark: SparkSession, src: str, key_values: Iterable[str], row_tag: str = "pnr") -> DataFrame:
    """Find records by booking id in every file below ``src``, a folder or a pattern such as ``xml/*``."""
    return find_records(read_documents(spark, src), key_values, row_tag)


def read_matching(spark: SparkSession, patterns: Iterable[str], staging: str, row_tag: str = "pnr") -> DataFrame:
    """``path, position, record`` for all records of the files that match any of ``patterns``.

    A pattern that matches a folder, such as ``xml/*``, stands for all files below it.  Each file is read once, however many patterns it matches.  Malformed documents add no
    records; their paths are listed in ``quarantine`` in a new folder below ``staging``.
    """
    run_dir = xfs.fresh_dir(staging, "read")
    docs = read_document_paths(match_files(spark, patterns, inside=True).select("path"))
    checked = materialize(check_documents(docs), xfs.join(run_dir, "documents"))
    checked.filter(~F.col("well_formed")).select("path").write.mode("overwrite").json(xfs.join(run_dir, "quarantine"))
    return parse_records(checked, row_tag, TEXT_SCHEMA, checked=True)
