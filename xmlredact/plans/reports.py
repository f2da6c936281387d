"""Reports and jobs over a folder of the booking tables.

Each function takes a Spark session and ``tables``, a folder holding the parquet
tables the masking pipeline produces or consumes:

* ``landing_files``  the landing folder as bytes (``path, modified_at, length, content``);
* ``xml_entries``    extracted documents (``path, archive, entry, size, xml``);
* ``pnr_records``    records as the XML reader yields them, with ``fileName`` lineage;
* ``mask_requests``  masking job requests (``request_id, row_tag, fields_to_mask, ...``);
* ``key_lookups``    look-up requests by booking id (``lookup_id, pnr_key, ...``).

Functions that write output put it in a fresh folder below the session's
checkpoint directory and read it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xmlredact.functions.keys import parse_key
from xmlredact.functions.names import (
    archive_time,
    base_name,
    decode_file_uri,
    name_locator,
    push_folder_month,
    push_time,
)
from xmlredact.operators import audit, bookings, history, people, privacy, profiling, requests as req
from xmlredact.operators.bookings import array_size
from xmlredact.operators.masking import mask_fields
from xmlredact.operators.remarks import redact_remarks
from xmlredact.plans import jobs
from xmlredact.plans.delivery import archive_of, deliver_records
from xmlredact.plans.examples import masked_examples
from xmlredact.plans.staging import materialize, spread
from xmlredact.plans.workspace import work_dir
from xmlredact.sinks import tables as tbl
from xmlredact.sinks.xml_files import XSI_NAMESPACE, merge_xml, with_xml_names, write_xml
from xmlredact.sinks.zip_files import write_zip
from xmlredact.sources import fs as xfs
from xmlredact.sources.documents import check_documents
from xmlredact.sources.files import list_files
from xmlredact.sources.large_documents import read_large_documents
from xmlredact.sources.leaves import document_leaves
from xmlredact.sources.records import TEXT_SCHEMA, XML_OPTIONS, parse_records
from xmlredact.sources.archives import entry_documents
from xmlredact.sources.typed import typed_fields

# The mask list of the original masking prototype: three top-level paths, two
# traveler names, and two paths that match nothing in booking records.
PROTOTYPE_MASK_LIST = (
    "PNRid,recordLocator,GDS,aa,Travelers.Traveler.middleName,"
    "Travelers.Traveler.firstName,Segment.segmentNumber"
)

# What tells who a booking belongs to.
PERSONAL_FIELDS = "PNRid,recordLocator,Agency.agentEmail,Travelers,Remarks"

ROOT_ATTRIBUTES = {"xmlns:xsi": XSI_NAMESPACE}


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def records(spark: SparkSession, tables: str) -> DataFrame:
    return spread(table(spark, tables, "pnr_records"))


def documents(spark: SparkSession, tables: str) -> DataFrame:
    """Extracted documents as ``path, archive, entry, xml``."""
    return spread(table(spark, tables, "xml_entries").select("path", "archive", "entry", "xml"))


# ------------------------------------------------------------- record reports

def approx_distinct_pnrs_daily(spark: SparkSession, tables: str) -> DataFrame:
    return bookings.approx_distinct_daily(records(spark, tables))


def approx_top_bookings(spark: SparkSession, tables: str) -> DataFrame:
    return bookings.heavy_hitters(records(spark, tables), 0.01)


def duplicate_records(spark: SparkSession, tables: str) -> DataFrame:
    return bookings.duplicate_records(records(spark, tables))


def file_name_decode(spark: SparkSession, tables: str) -> DataFrame:
    return bookings.file_names(records(spark, tables))


def flatten_segments(spark: SparkSession, tables: str) -> DataFrame:
    return bookings.flatten_segments(records(spark, tables))


def nested_project_travelers(spark: SparkSession, tables: str) -> DataFrame:
    return bookings.flatten_travelers(records(spark, tables))


KEY_FILTER_VALUES = ("338500000000001", "410000000000007", "410000000000042", " 410000000000009", "x1")


def key_filter(spark: SparkSession, tables: str) -> DataFrame:
    return bookings.filter_keys(records(spark, tables), KEY_FILTER_VALUES).select("PNRid", "fileName", "recordLocator")


def latest_pnr_version(spark: SparkSession, tables: str) -> DataFrame:
    latest = bookings.latest_versions(records(spark, tables), ["fileName", "name_time", "recordLocator", "Travelers"])
    return latest.select(
        "PNRid", "fileName", "name_time", "recordLocator", array_size(F.col("Travelers.Traveler")).alias("travelers")
    )


def pnr_file_index(spark: SparkSession, tables: str) -> DataFrame:
    return bookings.file_index(records(spark, tables))


def pnr_push_counts_top(spark: SparkSession, tables: str) -> DataFrame:
    return bookings.top_pushed(records(spark, tables), 10)


def preview_records(spark: SparkSession, tables: str) -> DataFrame:
    return bookings.preview(records(spark, tables), 20)


def booking_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every state of every booking, written as a table; rows without a push time are listed beside it."""
    run = work_dir(spark, "history")
    return materialize(history.booking_history(records(spark, tables), run), xfs.join(run, "history"))


def pseudonymize_bookings(spark: SparkSession, tables: str, secret: str) -> DataFrame:
    """Write records and look-ups with keyed tokens for all that names a booking or a traveler."""
    run = work_dir(spark, "pseudonyms")
    lookups = materialize(privacy.pseudonymize_lookups(table(spark, tables, "key_lookups"), secret), xfs.join(run, "lookups"))
    return materialize(privacy.pseudonymize_records(records(spark, tables), lookups, secret), xfs.join(run, "records"))


def reidentification_risk(spark: SparkSession, tables: str) -> DataFrame:
    return privacy.reidentification_risk(records(spark, tables))


def k_anonymous_export(spark: SparkSession, tables: str) -> DataFrame:
    """Masked travelers, written as a table in which nobody stands out among fewer than five bookings."""
    return materialize(privacy.coarsen_birth_dates(records(spark, tables)), xfs.join(work_dir(spark, "k-anonymous"), "travelers"))


def masked_test_set(spark: SparkSession, tables: str) -> DataFrame:
    """Few masked records for test systems, which show all pairs of structural traits."""
    run = work_dir(spark, "test-set")
    return masked_examples(documents(spark, tables), xfs.join(run, "output"), xfs.join(run, "staging"), PERSONAL_FIELDS)


def person_bookings(spark: SparkSession, tables: str) -> DataFrame:
    """All bookings of each person; writes their contacts, and the travelers that can't be told apart."""
    run = work_dir(spark, "people")
    travelers = materialize(people.known_travelers(records(spark, tables)), xfs.join(run, "travelers"))
    travelers.filter("not known").drop("known").write.parquet(xfs.join(run, "set-aside"))
    contacts = materialize(people.person_contacts(travelers), xfs.join(run, "contacts"))
    return people.person_bookings(travelers, contacts)


def remark_redact(spark: SparkSession, tables: str) -> DataFrame:
    """Remarks without the names, e-mail addresses and card numbers in them."""
    masked = redact_remarks(F.col("Remarks.Remark"), F.col("Travelers.Traveler"))
    return records(spark, tables).select("PNRid", "fileName", masked.alias("remarks"))


def residual_pii_scan(spark: SparkSession, tables: str) -> DataFrame:
    return audit.residual_pii(records(spark, tables))


# ------------------------------------------------------------- masking reports

def _masked(spark: SparkSession, tables: str, fields: str) -> DataFrame:
    return mask_fields(records(spark, tables), fields)


def mask_top_level(spark: SparkSession, tables: str) -> DataFrame:
    return _masked(spark, tables, "recordLocator").select("PNRid", "fileName", "recordLocator", "platformID")


def mask_non_string(spark: SparkSession, tables: str) -> DataFrame:
    return _masked(spark, tables, "GDS").select("PNRid", "fileName", "GDS", "etrHits")


def mask_depth2(spark: SparkSession, tables: str) -> DataFrame:
    m = _masked(spark, tables, "Agency.agentEmail")
    return m.select(
        "PNRid",
        "fileName",
        F.col("Agency.agentEmail").alias("agentEmail"),
        F.col("Agency.iataNumber").alias("iataNumber"),
        F.col("Agency.pseudoCity").alias("pseudoCity"),
    )


def mask_across_arrays(spark: SparkSession, tables: str) -> DataFrame:
    m = _masked(spark, tables, "Travelers.Traveler.firstName")
    return m.select(
        "PNRid",
        "fileName",
        F.col("Travelers.Traveler.firstName").alias("first_names"),
        F.col("Travelers.Traveler.lastName").alias("last_names"),
    )


def mask_deep_path(spark: SparkSession, tables: str) -> DataFrame:
    m = _masked(spark, tables, "Segments.Segment.Fare.basis")
    return m.select(
        "PNRid",
        "fileName",
        F.col("Segments.Segment.Fare.basis").alias("bases"),
        F.col("Segments.Segment.Fare.Total.currency").alias("currencies"),
    )


def mask_attribute_leaf(spark: SparkSession, tables: str) -> DataFrame:
    m = _masked(spark, tables, "Travelers.Traveler.Phone.value")
    return m.select(
        "PNRid",
        "fileName",
        F.col("Travelers.Traveler.Phone.value").alias("phones"),
        F.col("Travelers.Traveler.Phone.kind").alias("kinds"),
    )


def mask_subtree(spark: SparkSession, tables: str) -> DataFrame:
    m = _masked(spark, tables, "Travelers")
    trav = F.transform(
        F.col("Travelers.Traveler"),
        lambda t: F.when(
            t.isNotNull(),
            F.struct(
                t.firstName.alias("firstName"),
                t.middleName.alias("middleName"),
                t.lastName.alias("lastName"),
                t.birthDate.alias("birthDate"),
                t.email.alias("email"),
                t.Phone.value.alias("phone"),
                t.Phone.kind.alias("phone_kind"),
            ),
        ),
    )
    return m.select("PNRid", "fileName", trav.alias("travelers"))


def mask_text_value(spark: SparkSession, tables: str) -> DataFrame:
    return _masked(spark, tables, "Remarks.Remark").select("PNRid", "fileName", F.col("Remarks.Remark").alias("remarks"))


FIELD_LIST_EXAMPLE = (
    " recordLocator,Travelers.Traveler.firstName, TRAVELERS.traveler.lastName,Travelers.Traveler.email,"
    "Agency.agentEmail,Remarks.Remark,nosuch.path,Segment.segmentNumber"
)


def mask_field_list(spark: SparkSession, tables: str) -> DataFrame:
    m = _masked(spark, tables, FIELD_LIST_EXAMPLE)
    return m.select(
        "PNRid",
        "fileName",
        "recordLocator",
        F.col("Agency.agentEmail").alias("agent_email"),
        F.col("Travelers.Traveler.firstName").alias("first_names"),
        F.col("Travelers.Traveler.lastName").alias("last_names"),
        F.col("Travelers.Traveler.email").alias("emails"),
        F.col("Remarks.Remark").alias("remarks"),
        "GDS",
        F.col("Segments.Segment.segmentNumber").alias("segment_numbers"),
    )


def mask_coverage_report(spark: SparkSession, tables: str) -> DataFrame:
    return audit.coverage_report(records(spark, tables), PROTOTYPE_MASK_LIST)


# ------------------------------------------------------------- requests & look-ups

def mask_request_parse(spark: SparkSession, tables: str) -> DataFrame:
    return req.parse_requests(table(spark, tables, "mask_requests"))


def mask_path_resolve(spark: SparkSession, tables: str) -> DataFrame:
    return req.resolve_requests(table(spark, tables, "mask_requests"), records(spark, tables).schema)


def mask_requests_batch(spark: SparkSession, tables: str) -> DataFrame:
    out = work_dir(spark, "mask-requests")
    return req.run_requests(table(spark, tables, "mask_requests"), records(spark, tables), out)


def row_tag_check(spark: SparkSession, tables: str) -> DataFrame:
    checked = check_documents(documents(spark, tables).select("path", "xml"))
    return req.row_tag_counts(table(spark, tables, "mask_requests"), checked)


def lookup_key_normalize(spark: SparkSession, tables: str) -> DataFrame:
    return bookings.normalize_keys(table(spark, tables, "key_lookups"))


def lookup_keys_batch(spark: SparkSession, tables: str) -> DataFrame:
    return bookings.lookup_counts(table(spark, tables, "key_lookups"), records(spark, tables))


# ------------------------------------------------------------- document reports

def document_size_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.size_quantiles(table(spark, tables, "xml_entries"))


def entry_name_parse(spark: SparkSession, tables: str) -> DataFrame:
    e = table(spark, tables, "xml_entries").select("path", base_name(F.col("entry")).alias("base"))
    return e.select("path", "base", push_time("base").alias("name_time"), name_locator("base").alias("locator"))


def late_entries(spark: SparkSession, tables: str, max_lateness_s: int = 259_200) -> DataFrame:
    e = table(spark, tables, "xml_entries").select(
        "path",
        archive_time(F.col("archive")).alias("archive_time"),
        push_time(base_name(F.col("entry"))).alias("name_time"),
    )
    late = (F.unix_timestamp("archive_time") - F.unix_timestamp("name_time")).cast("bigint")
    return e.select("*", late.alias("lateness_s")).filter(F.col("lateness_s") > max_lateness_s)


def xml_document_check(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every document; the paths of malformed ones go to a quarantine list."""
    checked = check_documents(documents(spark, tables).select("path", "xml"))
    out = work_dir(spark, "document-check")
    checked.filter(~F.col("well_formed")).select("path").write.mode("overwrite").json(xfs.join(out, "quarantine"))
    records_ = F.when(
        F.col("well_formed"), F.coalesce(F.try_element_at("tags", F.lit("pnr")), F.lit(0))
    ).cast("bigint")
    return checked.select("path", "well_formed", "root", records_.alias("records"))


def _parsed(spark: SparkSession, tables: str) -> DataFrame:
    return parse_records(documents(spark, tables), "pnr", TEXT_SCHEMA)


def xml_parse_records(spark: SparkSession, tables: str) -> DataFrame:
    """All records with their main fields as text; the paths of malformed documents go to a quarantine list."""
    run = work_dir(spark, "parse")
    checked = materialize(check_documents(documents(spark, tables).select("path", "xml")), xfs.join(run, "documents"))
    checked.filter(~F.col("well_formed")).select("path").write.mode("overwrite").json(xfs.join(run, "quarantine"))
    r = parse_records(checked, "pnr", TEXT_SCHEMA, checked=True)
    return r.select(
        "path",
        "position",
        F.col("record.PNRid").alias("PNRid"),
        F.col("record.recordLocator").alias("recordLocator"),
        array_size(F.col("record.Travelers.Traveler")).alias("travelers"),
        array_size(F.col("record.Segments.Segment")).alias("segments"),
    )


def text_preserving_read(spark: SparkSession, tables: str) -> DataFrame:
    r = _parsed(spark, tables)
    return r.select(
        "path",
        "position",
        F.col("record.PNRid").alias("PNRid"),
        F.col("record.Agency.iataNumber").alias("iataNumber"),
        F.col("record.Segments.Segment.flightNumber").alias("flight_numbers"),
    )


def source_file_tag(spark: SparkSession, tables: str) -> DataFrame:
    r = _parsed(spark, tables)
    decoded = decode_file_uri(F.col("path"))
    return r.select(
        F.col("record.PNRid").alias("PNRid"),
        F.regexp_extract(decoded, r"/xml/([^/]+)/", 1).alias("folder"),
        base_name(decoded).alias("file_name"),
    )


LOOKUP_VALUES = ("338500000000001", "410000000000007", "410000000000042", "x1")


def lookup_records(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.find_records(documents(spark, tables).select("path", "xml"), LOOKUP_VALUES)


def mask_dotted_name(spark: SparkSession, tables: str) -> DataFrame:
    r = _parsed(spark, tables).select("path", "position", "record.*")
    m = mask_fields(r, "Travelers.Traveler.`loyalty.number`")
    trav = F.col("Travelers.Traveler")
    has = F.exists(F.coalesce(trav, F.array()), lambda t: t.getField("loyalty.number").isNotNull())
    return m.filter(has).select(
        "path",
        "position",
        F.transform(trav, lambda t: t.getField("loyalty.number")).alias("loyalty"),
        F.transform(trav, lambda t: t.getField("firstName")).alias("first_names"),
    )


def _leaves(spark: SparkSession, tables: str) -> DataFrame:
    """Record leaves of every document, walked once and kept as parquet for the report."""
    leaves = document_leaves(documents(spark, tables), "pnr", carry=("path", "archive"))
    return materialize(leaves, xfs.join(work_dir(spark, "leaves"), "leaves"))


def xml_schema_infer(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.schema_paths(_leaves(spark, tables))


def leaf_paths_by_archive(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.leaf_paths_by_group(_leaves(spark, tables), "archive")


def numeric_text_changes(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.numeric_text_changes(_leaves(spark, tables))


def sensitive_path_suggest(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.sensitive_paths(_leaves(spark, tables))


def xml_ingest_table(spark: SparkSession, tables: str) -> DataFrame:
    """Parse every document into a nested table partitioned by push date."""
    out = work_dir(spark, "ingest")
    checked = check_documents(documents(spark, tables).select("path", "xml"))
    checked.filter(~F.col("well_formed")).select("path").write.mode("overwrite").json(xfs.join(out, "quarantine"))
    recs = parse_records(checked, "pnr", TEXT_SCHEMA, checked=True)
    dated = recs.select(
        "path", "position", F.to_date(push_time(base_name(decode_file_uri(F.col("path"))))).alias("push_date"), "record"
    )
    t = tbl.write_partitioned(dated, xfs.join(out, "table"), ["push_date"])
    return t.select(
        "path",
        "position",
        "push_date",
        F.col("record.PNRid").alias("PNRid"),
        F.col("record.recordLocator").alias("recordLocator"),
        array_size(F.col("record.Travelers.Traveler")).alias("travelers"),
    )


def typed_records_read(spark: SparkSession, tables: str) -> DataFrame:
    """Records with numbers as numbers; texts that are none are listed with their file and field."""
    run = work_dir(spark, "typed")
    checked = materialize(check_documents(documents(spark, tables).select("path", "xml")), xfs.join(run, "documents"))
    checked.filter(~F.col("well_formed")).select("path").write.mode("overwrite").json(xfs.join(run, "quarantine"))
    typed = materialize(typed_fields(parse_records(checked, "pnr", TEXT_SCHEMA, checked=True)), xfs.join(run, "typed"))
    typed.select("path", "position", F.explode("refused").alias("r")).select("path", "position", "r.*").write.json(xfs.join(run, "refused"))
    return typed.drop("refused")


def lookup_masked_delivery(spark: SparkSession, tables: str) -> DataFrame:
    """Deliver the records that desks asked for, with names masked, and read the archives back."""
    run = work_dir(spark, "delivery")
    out = xfs.join(run, "desks")
    requests = table(spark, tables, "key_lookups").select(F.col("asked_by").alias("desk"), parse_key("pnr_key").alias("id")).distinct()
    fields = "Travelers.Traveler.firstName,Travelers.Traveler.lastName"
    deliver_records(documents(spark, tables).select("path", "xml"), requests, out, run, fields)
    folder = F.regexp_extract("_file", "/([^/]+)/[^/]+\\z", 1)
    back = read_zipped_xml(spark, out).withColumn("archive", F.concat(folder, F.lit(".zip")))
    desks = requests.select(F.col("desk").alias("asked_by"), archive_of(F.col("desk")).alias("archive")).distinct()
    return back.join(desks, "archive").select(
        "asked_by",
        "PNRid",
        "recordLocator",
        F.col("Travelers.Traveler.firstName").alias("first_names"),
        F.col("Travelers.Traveler.lastName").alias("last_names"),
    )


# ------------------------------------------------------------- writers

# Schema to read written booking XML back: the fields the checks compare.
READ_BACK_SCHEMA = T.StructType(
    [
        T.StructField("PNRid", T.StringType()),
        T.StructField("fileName", T.StringType()),
        T.StructField("recordLocator", T.StringType()),
        T.StructField(
            "Travelers",
            T.StructType([T.StructField("Traveler", T.ArrayType(T.StructType([T.StructField("firstName", T.StringType())])))]),
        ),
        T.StructField(
            "Segments",
            T.StructType([T.StructField("Segment", T.ArrayType(T.StructType([T.StructField("_xsi:type", T.StringType())])))]),
        ),
    ]
)


def read_xml_folder(
    spark: SparkSession, path: str, schema: T.StructType, row_tag: str = "pnr", recursive: bool = False
) -> DataFrame:
    """Records of the well-formed XML files that this package wrote, as columns of ``schema``.

    ``path`` is a file or a folder.  Many tasks read ranges of each file, so a merged document may
    have any size.  ``_file`` and ``_offset`` tell where a record begins.
    """
    if path.endswith(".xml"):
        files = [path]
    else:
        listed = list_files(spark, path, recursive).filter(F.col("name").endswith(".xml"))
        files = [r.path for r in listed.select("path").toLocalIterator()]
    cuts = read_large_documents(spark, files, row_tag)
    record = F.from_xml("xml", schema, {**XML_OPTIONS, "mode": "FAILFAST"})
    return cuts.select(F.col("path").alias("_file"), F.col("offset").alias("_offset"), record.alias("_record")).select("_file", "_offset", "_record.*")


def xml_write(spark: SparkSession, tables: str) -> DataFrame:
    out = xfs.join(work_dir(spark, "xml-write"), "xml")
    write_xml(with_xml_names(records(spark, tables)), out, "pnr", root_attributes=ROOT_ATTRIBUTES)
    back = read_xml_folder(spark, out, READ_BACK_SCHEMA)
    return back.select(
        F.col("PNRid").cast("bigint").alias("PNRid"),
        "fileName",
        "recordLocator",
        F.col("Travelers.Traveler.firstName").alias("first_names"),
        F.col("Segments.Segment").getField("_xsi:type").alias("segment_types"),
    )


def xml_merge(spark: SparkSession, tables: str) -> DataFrame:
    out = work_dir(spark, "xml-merge")
    merged = merge_xml(with_xml_names(records(spark, tables)), out, "pnr", root_attributes=ROOT_ATTRIBUTES)
    back = read_xml_folder(spark, merged, READ_BACK_SCHEMA)
    return back.select(
        F.col("PNRid").cast("bigint").alias("PNRid"),
        "fileName",
        "recordLocator",
        array_size(F.col("Travelers.Traveler")).alias("travelers"),
    )


def read_zip_records(spark: SparkSession, folder: str, schema: T.StructType = TEXT_SCHEMA, row_tag: str = "pnr") -> DataFrame:
    """Records (``path, position, record``) of every document inside the ZIP archives of ``folder``.

    Each document is parsed whole; suited to archives of many small documents.
    """
    archives = list_files(spark, folder).filter(F.col("name").endswith(".zip"))
    return parse_records(entry_documents(archives), row_tag, schema)


def read_zipped_xml(spark: SparkSession, folder: str, schema: T.StructType = TEXT_SCHEMA, row_tag: str = "pnr") -> DataFrame:
    """Records of the XML documents inside the ZIP archives of ``folder``, as rows of ``schema``.

    The archives are extracted below the checkpoint directory by tasks, then read
    in ranges by many tasks, which suits large merged documents.  Archives this package wrote hold well-formed documents only.
    """
    run = work_dir(spark, "read-zip")
    cat = jobs.catalog_archives(spark, folder, run)
    jobs.extract_archives(cat, run, "per_archive").count()
    return read_xml_folder(spark, xfs.join(run, "xml"), schema, row_tag, recursive=True)


def zip_write(spark: SparkSession, tables: str) -> DataFrame:
    out = work_dir(spark, "zip-write")
    write_zip(with_xml_names(records(spark, tables)), out, "pnr", root_attributes=ROOT_ATTRIBUTES)
    back = read_zipped_xml(spark, out)
    return back.select(
        F.col("PNRid").cast("bigint").alias("PNRid"),
        "recordLocator",
        array_size(F.col("Travelers.Traveler")).alias("travelers"),
        array_size(F.col("Segments.Segment")).alias("segments"),
    )


LEAK_AUDIT_FIELDS = {
    "recordLocator": "recordLocator",
    "firstName": "Travelers.Traveler.firstName",
    "lastName": "Travelers.Traveler.lastName",
}


class LeakFound(RuntimeError):
    """Raised when original values of masked fields occur in a written document."""


def mask_leak_audit(spark: SparkSession, tables: str, fail_on_leak: bool = False) -> DataFrame:
    """Mask, write one document, and search it for the original values.

    Findings are written to ``<run>/findings``; with ``fail_on_leak`` the run raises
    :class:`LeakFound` naming the first findings when there are any.
    """
    out = work_dir(spark, "leak-audit")
    recs = records(spark, tables)
    masked = mask_fields(recs, ",".join(LEAK_AUDIT_FIELDS.values()))
    merged = merge_xml(with_xml_names(masked), out, "pnr", root_attributes=ROOT_ATTRIBUTES)
    # text holds no unescaped "<", but it may hold line breaks
    lines = spark.read.text(merged, lineSep="<").select(audit.decode_entities(F.col("value")).alias("line"))
    found = audit.leak_audit(recs, LEAK_AUDIT_FIELDS, lines)
    path = xfs.join(out, "findings")
    found.write.mode("overwrite").parquet(path)
    findings = spark.read.parquet(path)
    if fail_on_leak and not findings.isEmpty():
        sample = [f"{r.field}: {r.value}" for r in findings.limit(20).collect()]
        raise LeakFound(f"{findings.count()} original values found in {merged} (see {path}), among them {sample}")
    return findings


def masked_table_export(spark: SparkSession, tables: str) -> DataFrame:
    out = xfs.join(work_dir(spark, "masked-export"), "table")
    t = tbl.export_masked(records(spark, tables), out, PROTOTYPE_MASK_LIST)
    return t.select(
        "PNRid",
        "fileName",
        "recordLocator",
        "GDS",
        F.col("Travelers.Traveler.firstName").alias("first_names"),
        F.col("Travelers.Traveler.middleName").alias("middle_names"),
        F.col("Travelers.Traveler.lastName").alias("last_names"),
    )


UPSERT_MASK_LIST = "recordLocator,Travelers.Traveler.firstName,Travelers.Traveler.lastName"


def masked_pnr_upsert(spark: SparkSession, tables: str) -> DataFrame:
    path = xfs.join(work_dir(spark, "pnr-upsert"), "current")
    t = tbl.masked_monthly_upsert(
        spark,
        records(spark, tables),
        path,
        UPSERT_MASK_LIST,
        push_folder_month(F.col("fileName")),
        ["fileName", "recordLocator", "Travelers"],
    )
    return t.select("PNRid", "fileName", "recordLocator", F.col("Travelers.Traveler.firstName").alias("first_names"))
