"""Documents: well-formedness, record parsing with positions, leaves, look-ups."""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pytest
from pyspark.sql.types import ArrayType, StringType, StructType

from xmlredact.plans.jobs import find_records, read_matching
from xmlredact.sources.documents import check_documents, inspect_document, read_documents
from xmlredact.sources.leaves import record_leaves
from xmlredact.sources.records import TEXT_SCHEMA, infer_schema, parse_records

# Made-up booking documents: a single record, a batch, damaged and empty files,
# entities, CDATA, an empty element, a differently cased element name.
SINGLE = (
    '<?xml version="1.0" encoding="utf-8"?>\n'
    '<pnr xmlns="urn:x" xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance">'
    "<PNRid>0410</PNRid><recordLocator> A&amp;B </recordLocator>"
    "<Travelers><Traveler><FirstName>ANA</FirstName><middleName/></Traveler>"
    "<Traveler><firstName><![CDATA[B<o>]]></firstName></Traveler></Travelers>"
    '<Segments><Segment xsi:type="Air"><flightNumber>007</flightNumber></Segment></Segments>'
    "</pnr>"
)
BATCH = "<pnrs><pnr><PNRid>1</PNRid></pnr><other/><pnr><PNRid>x1</PNRid></pnr><pnr><PNRid>+1</PNRid></pnr></pnrs>"
MISMATCHED = "<pnrs><pnr><PNRid>5</PNRid></pnr><pnr><PNRid>6</PNRid></pnrx></pnrs>"
CUT = "<pnr><PNRid>7</PNRid>"
EMPTY = ""
OTHER_ROOT = "<booking><pnr><PNRid>8</PNRid></pnr></booking>"

DOCS = [("a/single.xml", SINGLE), ("a/batch.xml", BATCH), ("b/bad.xml", MISMATCHED), ("b/cut.xml", CUT),
        ("b/empty.xml", EMPTY), ("c/other.xml", OTHER_ROOT)]


def python_well_formed(text: str) -> bool:
    try:
        ET.fromstring(text.encode("utf-8"))
        return True
    except ET.ParseError:
        return False


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "path string, xml string")


def test_check_matches_python_parser(docs):
    rows = {r.path: r for r in check_documents(docs).collect()}
    for path, text in DOCS:
        assert rows[path].well_formed == python_well_formed(text), path
    assert rows["a/batch.xml"].root == "pnrs" and rows["a/batch.xml"].tags["pnr"] == 3
    assert rows["a/single.xml"].tags == {"pnr": 1, "PNRid": 1, "recordLocator": 1, "Travelers": 1, "Segments": 1}
    assert inspect_document(None) == (False, None, None, None)


def test_parse_positions_text_and_quarantine(docs):
    recs = parse_records(docs, "pnr", TEXT_SCHEMA)
    got = sorted((r.path, r.position, r.record.PNRid) for r in recs.collect())
    assert got == [("a/batch.xml", 1, "1"), ("a/batch.xml", 2, "x1"), ("a/batch.xml", 3, "+1"), ("a/single.xml", 1, "0410")]
    single = recs.filter("path = 'a/single.xml'").first().record
    assert single.recordLocator == " A&B "
    assert [t.firstName for t in single.Travelers.Traveler] == ["ANA", "B<o>"]
    assert single.Travelers.Traveler[0].middleName == ""
    assert single.Segments.Segment[0]["_xsi:type"] == "Air"
    assert single.Segments.Segment[0].flightNumber == "007"
    assert single["_xmlns"] == "urn:x"


def test_find_records_reads_keys_as_integers(docs):
    rows = find_records(docs, ["1", "410", "x1", " 7 "]).collect()
    assert sorted((r.PNRid, r.file) for r in rows) == [(1, "a/batch.xml"), (1, "a/batch.xml"), (410, "a/single.xml")]


def test_record_leaves_naming():
    leaves = {(pos, ".".join(steps)): (value, attr, rep) for pos, steps, value, attr, rep in record_leaves(SINGLE, "pnr")}
    assert leaves[(1, "_xmlns")] == ("urn:x", True, False)
    assert leaves[(1, "Segments.Segment._xsi:type")] == ("Air", True, False)
    assert leaves[(1, "Travelers.Traveler.middleName")] == ("", False, True)
    assert leaves[(1, "recordLocator")] == (" A&B ", False, False)
    assert record_leaves(MISMATCHED, "pnr") == [] and record_leaves(OTHER_ROOT, "pnr") == []
    assert [p for p, *_ in record_leaves(BATCH, "pnr")] == [1, 2, 3]


def test_read_documents_lists_every_name(spark, scratch):
    import os

    for rel, text in [("x/_hidden.xml", SINGLE), (".dot.xml", BATCH), ("y z/a+b.xml", CUT)]:
        path = os.path.join(scratch, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
    rows = read_documents(spark, scratch).collect()
    assert sorted(os.path.relpath(r.path.replace("file://", ""), scratch) for r in rows) == [
        ".dot.xml", "x/_hidden.xml", "y z/a+b.xml"
    ]
    assert {r.xml for r in rows} == {SINGLE, BATCH, CUT}


def test_documents_are_decoded_as_declared_or_refused(spark, tmp_path):
    # Made-up documents, some of them damaged on purpose.
    def declared(encoding: str) -> str:
        return f'<?xml version="1.0" encoding="{encoding}"?><pnr><n>Zoé</n></pnr>'

    files = {
        "latin.xml": declared("ISO-8859-1").encode("latin-1"),
        "wide.xml": declared("UTF-16").encode("utf-16"),
        "mark.xml": declared("utf-8").encode("utf-8-sig"),
        "plain.xml": "<pnr><n>Zoé</n></pnr>".encode(),
        "invalid.xml": "<pnr><n>Zoé</n></pnr>".encode("latin-1"),
        "unknown.xml": declared("no-such-code").encode(),
        "entity.xml": b'<!DOCTYPE pnr [<!ENTITY e "Zo&#233;">]><pnr><n>&e;</n></pnr>',
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    checked = check_documents(read_documents(spark, str(tmp_path)))
    good = {r.path.rsplit("/", 1)[1] for r in checked.where("well_formed").collect()}
    assert good == {"latin.xml", "wide.xml", "mark.xml", "plain.xml", "entity.xml"}
    records = parse_records(checked, "pnr", StructType().add("n", "string"), checked=True).select("record.n").collect()
    assert [r.n for r in records] == ["Zoé"] * 5


ENTITIES = """<!DOCTYPE pnr [<!ENTITY who "ANA &amp; B"><!ENTITY both "<a>1</a><a>&who;</a>"><!ENTITY % unused "x">]>
<pnr kind="&who;"><n> &who;<![CDATA[<&who;>]]>&#13;</n>&both;</pnr>"""


def test_entities_of_a_document_keep_their_text(spark):
    outside = '<!DOCTYPE pnr [<!ENTITY e SYSTEM "other.xml">]><pnr><n>&e;</n></pnr>'
    nested = "".join(f'<!ENTITY e{n} "{f"&e{n - 1};" * 10}">' for n in range(1, 12))
    bomb = f'<!DOCTYPE pnr [<!ENTITY e0 "{"x" * 50}">{nested}]><pnr>&e11;</pnr>'
    docs = spark.createDataFrame([("in", ENTITIES), ("out", outside), ("bomb", bomb)], "path string, xml string")
    schema = StructType().add("_kind", "string").add("n", "string").add("a", ArrayType(StringType()))
    (row,) = parse_records(docs, "pnr", schema).collect()
    assert (row.path, row.record._kind, row.record.n, row.record.a) == ("in", "ANA & B", " ANA & B<&who;>\r", ["1", "ANA & B"])
    assert infer_schema(docs, "pnr").names == ["_kind", "a", "n"]


def test_leaves_of_decoded_text_ignore_the_declared_encoding():
    for encoding in ("ISO-8859-1", "UTF-16", "utf-8"):
        text = f'<?xml version="1.0" encoding="{encoding}"?><pnr><n>Zoé</n></pnr>'
        assert [leaf[2] for leaf in record_leaves(text, "pnr")] == ["Zoé"]


def test_patterns_may_name_folders(spark, tmp_path):
    for name, key in (("a/x/1.xml", 1), ("a/2.xml", 2), ("b/3.xml", 3), ("4.xml", 4)):
        path = tmp_path / "xml" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(f"<pnr><PNRid>{key}</PNRid></pnr>")
    read = lambda *patterns: sorted(r.record.PNRid for r in read_matching(spark, [f"{tmp_path}/xml/{p}" for p in patterns], f"{tmp_path}/out").collect())
    assert read("*") == ["1", "2", "3", "4"] and read("a*") == ["1", "2"] and read("a*", "*/3.xml", "b/*") == ["1", "2", "3"]
