"""Reference SQL (DuckDB dialect) stating what some reports return.

Each constant is a query over the booking tables registered as views under their
own names.  The tests run them and compare their rows with the Spark reports of
the same name, so the reports are checked against an independent statement of
their result.
"""

# mask(v): every character except space, tab, LF, VT, FF and CR becomes 'x'.
_MASK = "regexp_replace(CAST({v} AS VARCHAR), '[^ \\t\\n\\x0B\\f\\r]', 'x', 'g')"


def _mask(v: str) -> str:
    return _MASK.format(v=v)


# Push time in the decoded base name 'yyyy-MM-dd HH-mm-ssZ-<loc>.xml' of fileName.
_BASE = "regexp_extract(url_decode(fileName), '[^/]*$')"
_NAME_TIME = (
    f"CASE WHEN regexp_full_match({_BASE}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}Z-.+[.]xml') "
    f"THEN try_strptime(substr({_BASE}, 1, 19), '%Y-%m-%d %H-%M-%S') END"
)

KEY_FILTER_SQL = """
SELECT PNRid, fileName, recordLocator
FROM pnr_records
WHERE PNRid IN (338500000000001, 410000000000007, 410000000000042, 410000000000009)
"""

PREVIEW_RECORDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY PNRid, fileName, recordLocator NULLS LAST) AS INTEGER) AS rank,
       PNRid, fileName, recordLocator
FROM pnr_records
ORDER BY rank
LIMIT 20
"""

PNR_PUSH_COUNTS_TOP_SQL = """
WITH c AS (SELECT PNRid, count(*) AS pushes FROM pnr_records GROUP BY PNRid)
SELECT CAST(row_number() OVER (ORDER BY pushes DESC, PNRid) AS INTEGER) AS rank,
       PNRid, pushes, CAST(pushes AS DOUBLE) / (SELECT count(*) FROM pnr_records) AS share
FROM c
ORDER BY rank
LIMIT 10
"""

PNR_FILE_INDEX_SQL = f"""
WITH r AS (SELECT PNRid, fileName, {_NAME_TIME} AS name_time FROM pnr_records)
SELECT PNRid, count(*) AS records, count(DISTINCT fileName) AS files,
       min(name_time) AS first_push, max(name_time) AS last_push
FROM r GROUP BY PNRid
"""

BOOKING_HISTORY_SQL = f"""
WITH r AS (
  SELECT PNRid, fileName, recordLocator, GDS, platformID, etrHits, {_NAME_TIME} AS name_time FROM pnr_records),
marked AS (
  SELECT *, row_number() OVER w AS n,
         (row_number() OVER w = 1 OR (recordLocator, GDS, platformID, etrHits) IS DISTINCT FROM
          (lag(recordLocator) OVER w, lag(GDS) OVER w, lag(platformID) OVER w, lag(etrHits) OVER w)) AS opens
  FROM r WHERE name_time IS NOT NULL
  WINDOW w AS (PARTITION BY PNRid ORDER BY name_time, fileName, recordLocator NULLS FIRST, GDS NULLS FIRST,
               platformID NULLS FIRST, etrHits NULLS FIRST)),
versions AS (
  SELECT *, sum(CAST(opens AS BIGINT)) OVER (PARTITION BY PNRid ORDER BY n) AS version FROM marked)
SELECT PNRid, CAST(version AS BIGINT) AS version, min(name_time) AS valid_from,
       lead(min(name_time)) OVER (PARTITION BY PNRid ORDER BY version) AS valid_to,
       any_value(recordLocator) AS recordLocator, any_value(GDS) AS GDS, any_value(platformID) AS platformID,
       any_value(etrHits) AS etrHits, count(*) AS pushes
FROM versions GROUP BY PNRid, version
"""

REIDENTIFICATION_RISK_SQL = f"""
WITH t AS (SELECT PNRid, unnest(Travelers.Traveler) AS t FROM pnr_records),
c AS (
  SELECT count(DISTINCT PNRid) AS bookings, count(*) AS travelers FROM t WHERE t IS NOT NULL
  GROUP BY t.birthDate, {_mask("t.firstName")}, {_mask("t.lastName")})
SELECT bookings, count(*) AS combinations, CAST(sum(travelers) AS BIGINT) AS travelers FROM c GROUP BY bookings
"""

# Each step gives the travelers of rare combinations the next coarser form, all at once.
K_ANONYMOUS_EXPORT_SQL = f"""
WITH t AS (SELECT PNRid, GDS, platformID, unnest(Travelers.Traveler) AS t FROM pnr_records),
s0 AS (SELECT PNRid, GDS, platformID, t.birthDate AS b, {_mask("t.firstName")} AS f, {_mask("t.lastName")} AS l FROM t WHERE t IS NOT NULL),
n0 AS (SELECT *, count(DISTINCT PNRid) OVER (PARTITION BY b, f, l) < 5 AS rare FROM s0),
s1 AS (SELECT PNRid, GDS, platformID, CASE WHEN rare THEN substr(b, 1, 7) ELSE b END AS b, f, l FROM n0),
n1 AS (SELECT *, count(DISTINCT PNRid) OVER (PARTITION BY b, f, l) < 5 AS rare FROM s1),
s2 AS (SELECT PNRid, GDS, platformID, CASE WHEN rare THEN substr(b, 1, 4) ELSE b END AS b, f, l FROM n1),
n2 AS (SELECT *, count(DISTINCT PNRid) OVER (PARTITION BY b, f, l) < 5 AS rare FROM s2),
s3 AS (SELECT PNRid, GDS, platformID, CASE WHEN NOT rare THEN b END AS b, f, l FROM n2),
n3 AS (SELECT *, count(DISTINCT PNRid) OVER (PARTITION BY b, f, l) < 5 AS rare FROM s3)
SELECT CASE WHEN NOT rare THEN b END AS birth_date, CASE WHEN NOT rare THEN f END AS first_name,
       CASE WHEN NOT rare THEN l END AS last_name, GDS, platformID
FROM n3
"""

_PLAIN = "nullif(lower(trim({v}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '')"

# "reach" holds every contact that a chain of travelers of the same names leads to.
PERSON_BOOKINGS_SQL = f"""
WITH RECURSIVE t AS (SELECT PNRid, unnest(Travelers.Traveler) AS t FROM pnr_records),
p AS (
  SELECT PNRid, {_PLAIN.format(v="t.firstName")} AS f, {_PLAIN.format(v="t.lastName")} AS l,
         {_PLAIN.format(v="t.email")} AS e, {_PLAIN.format(v="t.Phone.value")} AS h FROM t WHERE t IS NOT NULL),
k AS (SELECT PNRid, f, l, coalesce(e, h) AS a, coalesce(h, e) AS b FROM p
      WHERE f IS NOT NULL AND l IS NOT NULL AND coalesce(e, h) IS NOT NULL),
links AS (SELECT f, l, a, b FROM k UNION SELECT f, l, b, a FROM k),
reach AS (
  SELECT f, l, a, b FROM links
  UNION
  SELECT r.f, r.l, r.a, n.b FROM reach r JOIN links n ON n.f = r.f AND n.l = r.l AND n.a = r.b),
least AS (SELECT f, l, a, least(a, min(b)) AS contact FROM reach GROUP BY f, l, a)
SELECT k.f AS first_name, k.l AS last_name, contact, PNRid, count(*) AS travelers
FROM k JOIN least m ON m.f = k.f AND m.l = k.l AND m.a = k.a GROUP BY ALL
"""

LATEST_PNR_VERSION_SQL = f"""
WITH r AS (SELECT *, {_NAME_TIME} AS name_time FROM pnr_records),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY PNRid ORDER BY name_time DESC NULLS LAST, fileName DESC) AS rn
  FROM r)
SELECT PNRid, fileName, name_time, recordLocator,
       CAST(coalesce(len(Travelers.Traveler), 0) AS INTEGER) AS travelers
FROM ranked WHERE rn = 1
"""

STREAM_LATEST_PNR_SQL = f"""
WITH r AS (SELECT *, {_NAME_TIME} AS name_time FROM pnr_records),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY PNRid ORDER BY name_time DESC NULLS LAST, fileName DESC) AS rn
  FROM r)
SELECT PNRid, fileName, name_time FROM ranked WHERE rn = 1
"""

MASKED_PNR_UPSERT_SQL = f"""
WITH r AS (SELECT *, {_NAME_TIME} AS name_time FROM pnr_records),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY PNRid ORDER BY name_time DESC NULLS LAST, fileName DESC) AS rn
  FROM r)
SELECT PNRid, fileName, {_mask("recordLocator")} AS recordLocator,
       list_transform(Travelers.Traveler, lambda t: {_mask("t.firstName")}) AS first_names
FROM ranked WHERE rn = 1
"""

DUPLICATE_RECORDS_SQL = """
SELECT PNRid, fileName, count(*) AS copies
FROM pnr_records
GROUP BY PNRid, fileName, recordLocator, GDS, platformID, BookingDateTime, etrHits,
         Agency, Travelers, Segments, Remarks, xmlns, xmlns_xsi
HAVING count(*) >= 2
"""

FILE_NAME_DECODE_SQL = f"""
SELECT fileName, url_decode(fileName) AS decoded, {_BASE} AS base, {_NAME_TIME} AS name_time,
       CASE WHEN {_NAME_TIME} IS NOT NULL THEN regexp_extract({_BASE}, '^.{{19}}Z-(.+)[.]xml$', 1) END AS locator
FROM (SELECT DISTINCT fileName FROM pnr_records)
"""

FLATTEN_SEGMENTS_SQL = """
SELECT PNRid, fileName, CAST(i AS INTEGER) AS position, s.xsi_type AS segment_type,
       s.segmentNumber AS segmentNumber, s.carrier AS carrier, s.flightNumber AS flightNumber,
       s.origin AS origin, s.destination AS destination, s.departure AS departure,
       s.Fare.Total.value AS fare_total, s.Fare.Total.currency AS currency
FROM (SELECT PNRid, fileName, unnest(Segments.Segment) AS s,
             unnest(generate_series(1, len(Segments.Segment))) AS i
      FROM pnr_records WHERE Segments.Segment IS NOT NULL)
"""

NESTED_PROJECT_TRAVELERS_SQL = """
SELECT PNRid, fileName, CAST(i AS INTEGER) AS position, t.firstName AS firstName,
       t.middleName AS middleName, t.lastName AS lastName, t.email AS email,
       t.Phone.value AS phone, t.Phone.kind AS phone_kind
FROM (SELECT PNRid, fileName, unnest(Travelers.Traveler) AS t,
             unnest(generate_series(1, len(Travelers.Traveler))) AS i
      FROM pnr_records WHERE Travelers.Traveler IS NOT NULL)
"""

MASK_TOP_LEVEL_SQL = f"""
SELECT PNRid, fileName, {_mask("recordLocator")} AS recordLocator, platformID FROM pnr_records
"""

MASK_NON_STRING_SQL = f"""
SELECT PNRid, fileName, {_mask("GDS")} AS GDS, etrHits FROM pnr_records
"""

MASK_DEPTH2_SQL = f"""
SELECT PNRid, fileName, {_mask("Agency.agentEmail")} AS agentEmail,
       Agency.iataNumber AS iataNumber, Agency.pseudoCity AS pseudoCity
FROM pnr_records
"""

MASK_ACROSS_ARRAYS_SQL = f"""
SELECT PNRid, fileName,
       list_transform(Travelers.Traveler, lambda t: {_mask("t.firstName")}) AS first_names,
       list_transform(Travelers.Traveler, lambda t: t.lastName) AS last_names
FROM pnr_records
"""

MASK_DEEP_PATH_SQL = f"""
SELECT PNRid, fileName,
       list_transform(Segments.Segment, lambda s: {_mask("s.Fare.basis")}) AS bases,
       list_transform(Segments.Segment, lambda s: s.Fare.Total.currency) AS currencies
FROM pnr_records
"""

MASK_ATTRIBUTE_LEAF_SQL = f"""
SELECT PNRid, fileName,
       list_transform(Travelers.Traveler, lambda t: {_mask("t.Phone.value")}) AS phones,
       list_transform(Travelers.Traveler, lambda t: t.Phone.kind) AS kinds
FROM pnr_records
"""

MASK_TEXT_VALUE_SQL = f"""
SELECT PNRid, fileName, list_transform(Remarks.Remark, lambda r: {_mask("r")}) AS remarks FROM pnr_records
"""

MASK_SUBTREE_SQL = f"""
SELECT PNRid, fileName,
       list_transform(Travelers.Traveler, lambda t: CASE WHEN t IS NULL THEN NULL ELSE struct_pack(
           firstName := {_mask("t.firstName")}, middleName := {_mask("t.middleName")},
           lastName := {_mask("t.lastName")}, birthDate := {_mask("t.birthDate")},
           email := {_mask("t.email")}, phone := {_mask("t.Phone.value")},
           phone_kind := {_mask("t.Phone.kind")}) END) AS travelers
FROM pnr_records
"""

MASK_FIELD_LIST_SQL = f"""
SELECT PNRid, fileName, {_mask("recordLocator")} AS recordLocator,
       {_mask("Agency.agentEmail")} AS agent_email,
       list_transform(Travelers.Traveler, lambda t: {_mask("t.firstName")}) AS first_names,
       list_transform(Travelers.Traveler, lambda t: {_mask("t.lastName")}) AS last_names,
       list_transform(Travelers.Traveler, lambda t: {_mask("t.email")}) AS emails,
       list_transform(Remarks.Remark, lambda r: {_mask("r")}) AS remarks,
       GDS,
       list_transform(Segments.Segment, lambda s: s.segmentNumber) AS segment_numbers
FROM pnr_records
"""

MASKED_TABLE_EXPORT_SQL = f"""
SELECT {_mask("PNRid")} AS PNRid, fileName, {_mask("recordLocator")} AS recordLocator,
       {_mask("GDS")} AS GDS,
       list_transform(Travelers.Traveler, lambda t: {_mask("t.firstName")}) AS first_names,
       list_transform(Travelers.Traveler, lambda t: {_mask("t.middleName")}) AS middle_names,
       list_transform(Travelers.Traveler, lambda t: t.lastName) AS last_names
FROM pnr_records
"""


def _coverage(path: str, leaf: str | None) -> str:
    if leaf is None:
        return f"SELECT '{path}' AS path, false AS resolved, CAST(0 AS BIGINT) AS masked, CAST(0 AS BIGINT) AS nulls"
    if "." not in leaf:
        return (
            f"SELECT '{path}' AS path, true AS resolved, count({leaf}) AS masked, "
            f"count(*) - count({leaf}) AS nulls FROM pnr_records"
        )
    arr, field = leaf.rsplit(".", 1)
    return (
        f"SELECT '{path}' AS path, true AS resolved, "
        f"CAST(coalesce(sum(len(list_filter({arr}, lambda t: t.{field} IS NOT NULL))), 0) AS BIGINT) AS masked, "
        f"CAST(sum(CASE WHEN {arr} IS NULL THEN 1 ELSE len(list_filter({arr}, lambda t: t IS NULL OR t.{field} IS NULL)) END) AS BIGINT) AS nulls "
        f"FROM pnr_records"
    )


MASK_COVERAGE_REPORT_SQL = "\nUNION ALL\n".join(
    [
        _coverage("PNRid", "PNRid"),
        _coverage("recordLocator", "recordLocator"),
        _coverage("GDS", "GDS"),
        _coverage("aa", None),
        _coverage("Travelers.Traveler.middleName", "Travelers.Traveler.middleName"),
        _coverage("Travelers.Traveler.firstName", "Travelers.Traveler.firstName"),
        _coverage("Segment.segmentNumber", None),
    ]
)

RESIDUAL_PII_SCAN_SQL = """
WITH r AS (
  SELECT PNRid, fileName, coalesce(Remarks.Remark, []) AS remarks,
         list_distinct(list_filter(
           flatten(list_transform(coalesce(Travelers.Traveler, []),
                                  lambda t: [trim(t.firstName), trim(t.lastName), trim(t.email)])),
           lambda v: v IS NOT NULL AND length(v) >= 3)) AS vals
  FROM pnr_records),
h AS (
  SELECT PNRid, fileName,
         CAST(coalesce(list_sum(list_transform(remarks,
              lambda rm: len(list_filter(vals, lambda v: contains(lower(rm), lower(v)))))), 0) AS BIGINT) AS hits
  FROM r)
SELECT PNRid, fileName, hits FROM h WHERE hits > 0
"""

_KEY_TEXT = "regexp_replace(pnr_key, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')"

LOOKUP_KEY_NORMALIZE_SQL = f"""
WITH k AS (SELECT lookup_id, pnr_key, {_KEY_TEXT} AS t FROM key_lookups)
SELECT lookup_id,
       CASE WHEN regexp_full_match(t, '[0-9]{{1,18}}') THEN CAST(t AS BIGINT) END AS pnr,
       CASE WHEN pnr_key IS NULL THEN 'null'
            WHEN t = '' THEN 'empty'
            WHEN NOT regexp_full_match(t, '[0-9]{{1,18}}') THEN 'not_a_number' END AS reason
FROM k
"""

LOOKUP_KEYS_BATCH_SQL = f"""
WITH k AS (SELECT lookup_id, {_KEY_TEXT} AS t FROM key_lookups),
v AS (SELECT lookup_id, CAST(t AS BIGINT) AS pnr FROM k WHERE regexp_full_match(t, '[0-9]{{1,18}}')),
a AS (SELECT PNRid, count(*) AS records, count(DISTINCT fileName) AS files,
             min(fileName) AS first_file, max(fileName) AS last_file
      FROM pnr_records GROUP BY PNRid)
SELECT lookup_id, pnr, coalesce(a.records, 0) AS records, coalesce(a.files, 0) AS files,
       a.first_file, a.last_file
FROM v LEFT JOIN a ON a.PNRid = v.pnr
"""

_ENTRY_BASE = "regexp_extract(entry, '[^/]*$')"
_RECORD_NAME = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}-[0-9]{2}-[0-9]{2}Z-.+[.]xml'"
_BATCH_NAME = "'batch_[0-9]{8}_[0-9]{6}_[0-9]{3}[.]xml'"
_PUSH_TIME = (
    f"CASE WHEN regexp_full_match(base, {_RECORD_NAME}) THEN try_strptime(substr(base, 1, 19), '%Y-%m-%d %H-%M-%S') "
    f"WHEN regexp_full_match(base, {_BATCH_NAME}) THEN try_strptime(substr(base, 7, 15), '%Y%m%d_%H%M%S') END"
)

ENTRY_NAME_PARSE_SQL = f"""
WITH e AS (SELECT path, {_ENTRY_BASE} AS base FROM xml_entries)
SELECT path, base, {_PUSH_TIME} AS name_time,
       CASE WHEN regexp_full_match(base, {_RECORD_NAME}) THEN regexp_extract(base, '^.{{19}}Z-(.+)[.]xml$', 1) END AS locator
FROM e
"""

LATE_ENTRIES_SQL = f"""
WITH e AS (SELECT path, archive, {_ENTRY_BASE} AS base FROM xml_entries),
t AS (SELECT path,
             CASE WHEN regexp_matches(archive, '^PUSH_[0-9]{{8}}_[0-9]{{6}}_')
                  THEN try_strptime(substr(archive, 6, 15), '%Y%m%d_%H%M%S') END AS archive_time,
             {_PUSH_TIME} AS name_time
      FROM e)
SELECT path, archive_time, name_time, CAST(epoch(archive_time) - epoch(name_time) AS BIGINT) AS lateness_s
FROM t
WHERE archive_time IS NOT NULL AND name_time IS NOT NULL AND epoch(archive_time) - epoch(name_time) > 259200
"""

XML_WRITE_SQL = """
SELECT PNRid, fileName, recordLocator,
       list_transform(Travelers.Traveler, lambda t: t.firstName) AS first_names,
       list_transform(Segments.Segment, lambda s: s.xsi_type) AS segment_types
FROM pnr_records
"""

XML_MERGE_SQL = """
SELECT PNRid, fileName, recordLocator, CAST(coalesce(len(Travelers.Traveler), 0) AS INTEGER) AS travelers
FROM pnr_records
"""

ZIP_WRITE_SQL = """
SELECT PNRid, recordLocator, CAST(coalesce(len(Travelers.Traveler), 0) AS INTEGER) AS travelers,
       CAST(coalesce(len(Segments.Segment), 0) AS INTEGER) AS segments
FROM pnr_records
"""

# Report lambda name: reference SQL.
REPORT_SQL = {
    "key_filter": KEY_FILTER_SQL,
    "preview_records": PREVIEW_RECORDS_SQL,
    "pnr_push_counts_top": PNR_PUSH_COUNTS_TOP_SQL,
    "pnr_file_index": PNR_FILE_INDEX_SQL,
    "booking_history": BOOKING_HISTORY_SQL,
    "reidentification_risk": REIDENTIFICATION_RISK_SQL,
    "k_anonymous_export": K_ANONYMOUS_EXPORT_SQL,
    "person_bookings": PERSON_BOOKINGS_SQL,
    "latest_pnr_version": LATEST_PNR_VERSION_SQL,
    "stream_latest_pnr": STREAM_LATEST_PNR_SQL,
    "masked_pnr_upsert": MASKED_PNR_UPSERT_SQL,
    "duplicate_records": DUPLICATE_RECORDS_SQL,
    "file_name_decode": FILE_NAME_DECODE_SQL,
    "flatten_segments": FLATTEN_SEGMENTS_SQL,
    "nested_project_travelers": NESTED_PROJECT_TRAVELERS_SQL,
    "mask_top_level": MASK_TOP_LEVEL_SQL,
    "mask_non_string": MASK_NON_STRING_SQL,
    "mask_depth2": MASK_DEPTH2_SQL,
    "mask_across_arrays": MASK_ACROSS_ARRAYS_SQL,
    "mask_deep_path": MASK_DEEP_PATH_SQL,
    "mask_attribute_leaf": MASK_ATTRIBUTE_LEAF_SQL,
    "mask_text_value": MASK_TEXT_VALUE_SQL,
    "mask_subtree": MASK_SUBTREE_SQL,
    "mask_field_list": MASK_FIELD_LIST_SQL,
    "masked_table_export": MASKED_TABLE_EXPORT_SQL,
    "mask_coverage_report": MASK_COVERAGE_REPORT_SQL,
    "residual_pii_scan": RESIDUAL_PII_SCAN_SQL,
    "lookup_key_normalize": LOOKUP_KEY_NORMALIZE_SQL,
    "lookup_keys_batch": LOOKUP_KEYS_BATCH_SQL,
    "entry_name_parse": ENTRY_NAME_PARSE_SQL,
    "late_entries": LATE_ENTRIES_SQL,
    "xml_write": XML_WRITE_SQL,
    "xml_merge": XML_MERGE_SQL,
    "zip_write": ZIP_WRITE_SQL,
}
