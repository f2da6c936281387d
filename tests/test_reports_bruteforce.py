"""Reports without reference SQL, checked against brute-force Python over the odd tables."""

from __future__ import annotations

import html
import math
import os
import re
import xml.etree.ElementTree as ET
from collections import Counter

import duckdb
import pytest

from xmlredact.functions.paths import parse_mask_list
from xmlredact.operators.masking import resolve_steps
from xmlredact.plans import reports


@pytest.fixture(scope="module")
def tables(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def rows(tables, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("pnr_records", "xml_entries", "mask_requests", "key_lookups", "landing_files"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    return con.execute(sql).fetchall()


def local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def parsed_docs(tables):
    """path -> list of record elements (None for a malformed document)."""
    out = {}
    for path, text in rows(tables, "SELECT path, xml FROM xml_entries"):
        try:
            root = ET.fromstring(text.encode("utf-8"))
        except ET.ParseError:
            out[path] = None
            continue
        if local(root.tag) == "pnr":
            out[path] = [root]
        elif local(root.tag) == "pnrs":
            out[path] = [c for c in root if local(c.tag) == "pnr"]
        else:
            out[path] = []
    return out


def child(el, name):
    for c in el:
        if local(c.tag).lower() == name.lower():
            return c
    return None


def children(el, name):
    return [c for c in el if local(c.tag).lower() == name.lower()] if el is not None else []


def text_of(el):
    return None if el is None else "".join(el.itertext())


def test_document_check(spark, tables):
    docs = parsed_docs(tables)
    got = {r.path: r for r in reports.xml_document_check(spark, tables).collect()}
    assert set(got) == set(docs)
    for path, recs in docs.items():
        assert got[path].well_formed == (recs is not None), path


def test_parse_records(spark, tables):
    docs = parsed_docs(tables)
    expected = Counter()
    for path, recs in docs.items():
        for pos, rec in enumerate(recs or [], start=1):
            trav = children(child(rec, "Travelers"), "Traveler")
            segs = children(child(rec, "Segments"), "Segment")
            expected[(path, pos, text_of(child(rec, "PNRid")), text_of(child(rec, "recordLocator")), len(trav), len(segs))] += 1
    got = Counter(tuple(r) for r in reports.xml_parse_records(spark, tables).collect())
    assert got == expected


def test_text_preserving_read(spark, tables):
    docs = parsed_docs(tables)
    expected = Counter()
    for path, recs in docs.items():
        for pos, rec in enumerate(recs or [], start=1):
            segs = child(rec, "Segments")
            flights = None if segs is None else tuple(text_of(child(s, "flightNumber")) for s in children(segs, "Segment"))
            expected[(path, pos, text_of(child(rec, "PNRid")), text_of(child(child(rec, "Agency"), "iataNumber")) if child(rec, "Agency") is not None else None, flights)] += 1
    got = Counter(
        (r.path, r.position, r.PNRid, r.iataNumber, None if r.flight_numbers is None else tuple(r.flight_numbers))
        for r in reports.text_preserving_read(spark, tables).collect()
    )
    assert got == expected


def test_lookup_records(spark, tables):
    wanted = {338500000000001, 410000000000007, 410000000000042}
    expected = Counter()
    for path, recs in parsed_docs(tables).items():
        for rec in recs or []:
            t = text_of(child(rec, "PNRid"))
            try:
                v = int(t.strip()) if t is not None else None
            except ValueError:
                v = None
            if v in wanted:
                expected[(v, text_of(child(rec, "recordLocator")), path)] += 1
    got = Counter(tuple(r) for r in reports.lookup_records(spark, tables).collect())
    assert got == expected


def test_numeric_text_changes(spark, tables):
    expected = Counter()

    def walk(el, prefix, path, pos):
        kids = list(el)
        if not kids:
            t = text_of(el) or ""
            if re.fullmatch(r"[+-]?[0-9]{1,18}", t) and str(int(t)) != t:
                expected[(path, pos, ".".join(prefix), t, int(t))] += 1
            return
        for k in kids:
            walk(k, prefix + [local(k.tag)], path, pos)

    for path, recs in parsed_docs(tables).items():
        for pos, rec in enumerate(recs or [], start=1):
            walk(rec, [], path, pos)
    got = Counter(tuple(r) for r in reports.numeric_text_changes(spark, tables).collect())
    assert got == expected


def test_row_tag_check(spark, tables):
    counts = Counter()
    for _, text in rows(tables, "SELECT path, xml FROM xml_entries"):
        try:
            root = ET.fromstring(text.encode("utf-8"))
        except ET.ParseError:
            continue
        counts[local(root.tag)] += 1
        for c in root:
            counts[local(c.tag)] += 1
    got = {r.request_id: (r.records, r.usable) for r in reports.row_tag_check(spark, tables).collect()}
    for rid, tag in rows(tables, "SELECT request_id, row_tag FROM mask_requests"):
        n = 0 if tag is None or not tag.strip() else counts.get(tag, 0)
        assert got[rid] == (n, n > 0)


def test_mask_request_parse(spark, tables):
    got = {r.request_id: r for r in reports.mask_request_parse(spark, tables).collect()}
    for rid, tag, fields in rows(tables, "SELECT request_id, row_tag, fields_to_mask FROM mask_requests"):
        r = got[rid]
        if tag is None or not tag.strip():
            assert (r.valid, r.reason, r.paths) == (False, "missing row_tag", None)
        elif fields is None or not fields.strip():
            assert (r.valid, r.reason, r.paths) == (False, "missing fields_to_mask", None)
        else:
            assert r.valid and r.reason is None
            assert r.paths == [list(m.steps) for m in parse_mask_list(fields)]


def test_mask_path_resolve(spark, tables):
    schema = reports.records(spark, tables).schema
    got = {(r.request_id, r.position): r for r in reports.mask_path_resolve(spark, tables).collect()}
    n = 0
    for rid, fields in rows(tables, "SELECT request_id, fields_to_mask FROM mask_requests"):
        items = [x.strip(" \t\n\x0b\x0c\r") for x in (fields or "").split(",")] if fields is not None else []
        items = [x for x in items if x]
        for pos, item in enumerate(items, start=1):
            found = resolve_steps(schema, parse_mask_list([item])[0].steps)
            r = got[(rid, pos)]
            n += 1
            assert r.item == item
            if found:
                path, _ = found[0]
                assert r.resolved == ".".join(path) and r.kind in ("leaf", "struct")
            else:
                assert (r.resolved, r.kind) == (None, "unknown")
    assert len(got) == n


def test_approx_distinct_daily_within_five_percent(spark, tables):
    exact = dict(
        rows(
            tables,
            r"""
            WITH b AS (SELECT PNRid, regexp_extract(url_decode(fileName), '[^/]*$') AS base FROM pnr_records)
            SELECT CAST(try_strptime(substr(base, 1, 19), '%Y-%m-%d %H-%M-%S') AS DATE) AS day, count(DISTINCT PNRid)
            FROM b WHERE regexp_full_match(base, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}-[0-9]{2}-[0-9]{2}Z-.+[.]xml')
            GROUP BY 1 HAVING day IS NOT NULL
            """,
        )
    )
    got = {r.day: r.distinct_pnrs for r in reports.approx_distinct_pnrs_daily(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_heavy_hitters_bounds(spark, tables):
    counts = dict(rows(tables, "SELECT PNRid, count(*) FROM pnr_records GROUP BY PNRid"))
    total = sum(counts.values())
    got = {r.PNRid: r.share for r in reports.approx_top_bookings(spark, tables).collect()}
    for pid, n in counts.items():
        if n / total > 0.01:
            assert pid in got and abs(got[pid] - n / total) <= 0.001
        if n / total < 0.005:
            assert pid not in got


def test_size_quantiles_rank(spark, tables):
    sizes = sorted(s for (s,) in rows(tables, "SELECT size FROM xml_entries"))
    r = reports.document_size_quantiles(spark, tables).first()
    n = len(sizes)
    for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
        assert v in sizes
        target = math.ceil(q * n)
        ranks = [i + 1 for i, s in enumerate(sizes) if s == v]
        assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
    assert r.max == sizes[-1]


def test_schema_paths(spark, tables):
    got = {r.path: (r.repeated, r.type) for r in reports.xml_schema_infer(spark, tables).collect()}
    assert got["PNRid"][1] == "bigint"
    assert got["Segments.Segment.Fare.Total._VALUE"][1] == "double"
    assert got["Segments.Segment._xsi:type"] == (True, "string")
    assert got["Travelers.Traveler.firstName"][0] is True
    assert "Travelers.Traveler.`loyalty.number`" in got
    assert "Travelers.Traveler.FirstName" not in got
    assert "Segments.Segment.Fare" not in got


def test_leak_audit_matches_python_search(spark, tables):
    found = reports.mask_leak_audit(spark, tables)
    got = {(r.value, r.field) for r in found.collect()}
    recs = reports.records(spark, tables).collect()
    values = set()
    for r in recs:
        if r.recordLocator is not None:
            values.add((r.recordLocator, "recordLocator"))
        for t in (r.Travelers.Traveler if r.Travelers and r.Travelers.Traveler else []):
            if t is not None:
                values |= {(t.firstName, "firstName"), (t.lastName, "lastName")}
    values = {(v, f) for v, f in values if v is not None and len(v) >= 4}
    # The written document, each tag with the text behind it.
    root = spark.sparkContext.getCheckpointDir().replace("file:", "")
    merged = sorted(
        (os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs if f == "merged.xml" and "leak-audit" in d),
        key=os.path.getmtime,
    )[-1]
    pieces = {html.unescape(piece) for piece in open(merged, encoding="utf-8").read().split("<")}
    expected = {(v, f) for v, f in values if any(v in piece for piece in pieces)}
    assert got == expected


def test_leak_audit_finds_values_with_line_breaks(spark, tmp_path):
    # a made-up booking
    people = "struct<Traveler: array<struct<firstName: string, lastName: string>>>"
    rows = [(1, "f", "AB\n<CD", ([("Anna", "Berg\nLi")],), (["to AB\n<CD &", "Berg Li"],))]
    schema = f"PNRid long, fileName string, recordLocator string, Travelers {people}, Remarks struct<Remark: array<string>>"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "pnr_records.parquet"))
    assert [tuple(r) for r in reports.mask_leak_audit(spark, str(tmp_path)).collect()] == [("AB\n<CD", "recordLocator")]


def _steps(item: str) -> list[str]:
    return [s.replace("`", "") for s in re.findall(r"(?:`[^`]*`|[^.`])+", item)]


def _items(fields: str) -> list[str]:
    seen, out = set(), []
    for x in fields.split(","):
        x = x.strip(" \t\n\x0b\x0c\r")
        if x and x.lower() not in seen:
            seen.add(x.lower())
            out.append(x)
    return out


def _arrow_leaves(dtype, prefix):
    import pyarrow as pa

    while pa.types.is_list(dtype):
        dtype = dtype.value_type
    if not pa.types.is_struct(dtype):
        return [prefix]
    out = []
    for f in dtype:
        if f.name.lower() not in ("xmlns", "xmlns_xsi", "xsi_type"):
            out.extend(_arrow_leaves(f.type, prefix + (f.name,)))
    return out


def _arrow_resolve(schema, steps):
    """Schema leaf paths an item reaches (a struct expands to its leaves)."""
    import pyarrow as pa

    nodes = [((), pa.struct(list(schema)))]
    for step in steps:
        nxt = []
        for path, dtype in nodes:
            while pa.types.is_list(dtype):
                dtype = dtype.value_type
            if pa.types.is_struct(dtype):
                nxt.extend((path + (f.name,), f.type) for f in dtype if f.name.lower() == step.lower())
        nodes = nxt
    leaves = []
    for path, dtype in nodes:
        leaves.extend(_arrow_leaves(dtype, path))
    return leaves


def _count_values(value, rest) -> int:
    if isinstance(value, list):
        return sum(_count_values(v, rest) for v in value)
    if not rest:
        return 0 if value is None else 1
    if value is None:
        return 0
    return _count_values(value.get(rest[0]), rest[1:])


def test_request_batch_statistics(spark, tables):
    import pyarrow.parquet as pq

    from xmlredact.operators import requests as req

    data = pq.read_table(os.path.join(tables, "pnr_records.parquet"))
    recs = data.to_pylist()
    got = {
        r.request_id: (r.records, r.masked, r.unknown)
        for r in req.request_stats(reports.table(spark, tables, "mask_requests"), reports.records(spark, tables)).collect()
    }
    want = {}
    for rid, tag, fields in rows(tables, "SELECT request_id, row_tag, fields_to_mask FROM mask_requests"):
        items = _items(fields) if fields is not None else []
        if tag != "pnr" or not items:
            continue
        reached, unknown = set(), []
        for item in items:
            steps = _steps(item)
            if not _arrow_resolve_any(data.schema, steps):
                unknown.append(item)
            reached.update(_arrow_resolve(data.schema, steps))
        masked = sum(_count_values(r.get(p[0]), p[1:]) for r in recs for p in reached)
        want[rid] = (len(recs), masked, unknown)
    assert got == want


def _arrow_resolve_any(schema, steps) -> bool:
    """Whether an item names any field at all (a struct with only protected leaves counts)."""
    import pyarrow as pa

    nodes = [pa.struct(list(schema))]
    for step in steps:
        nxt = []
        for dtype in nodes:
            while pa.types.is_list(dtype):
                dtype = dtype.value_type
            if pa.types.is_struct(dtype):
                nxt.extend(f.type for f in dtype if f.name.lower() == step.lower())
        nodes = nxt
    return bool(nodes)
