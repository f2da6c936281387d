"""Documents read in byte ranges hold the same records as when read whole."""

from __future__ import annotations

import random
import re
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from xmlredact.plans import jobs, reports
from xmlredact.plans.jobs import split_document
from xmlredact.sinks.joined import write_documents
from xmlredact.sources import large_documents
from xmlredact.sources.large_documents import RangeScan, read_large_documents, tag_pattern

# A made-up document with all that can look like a record but is none.
TRICKY = """<?xml version="1.0" encoding="utf-8"?>
<!-- <pnr>not this</pnr> --><pnrs xmlns:xsi="urn:x" note="&lt;pnr>"><pnr/><pnr a="x>y" b='"/>'>é<![CDATA[</pnr><pnr>]]></pnr>
<pnr
 ><pnr>inner</pnr><!-- </pnr> --></pnr ><pnrx>no</pnrx><?pi <pnr> ?><pnr><n>]]&gt; --&gt; ?&gt;</n></pnr>
<other>text</other><pnr a=""></pnr></pnrs><!-- end </pnrs> -->
"""


def test_any_cut_gives_the_same_records(tmp_path):
    import pyarrow.fs as pafs

    data = TRICKY.encode()
    (tmp_path / "d.xml").write_bytes(data)
    want = [ET.tostring(e, encoding="unicode").strip() for e in ET.fromstring(data) if e.tag == "pnr"]
    pattern = tag_pattern("pnr")
    with pafs.LocalFileSystem().open_input_file(str(tmp_path / "d.xml")) as file:
        for size in range(1, len(data) + 1):
            found, state, depth = [], 0, 0
            for start in range(0, len(data), size):
                scan = RangeScan(file, start, min(start + size, len(data)), pattern, state, depth)
                found += list(scan)
                # what the range does to the state does not depend on whether records are cut out
                counted = RangeScan(file, start, min(start + size, len(data)), pattern, state, depth + 1000)
                assert not list(counted)
                state, depth = counted.state, counted.depth - 1000
            assert (state, depth) == (0, 0)
            assert all(data[at : at + len(xml)] == xml for at, xml in found)
            assert [ET.tostring(ET.fromstring(xml), encoding="unicode").strip() for _, xml in found] == [re.sub(' xmlns:xsi="urn:x"', "", w) for w in want], size


@pytest.mark.parametrize("split_bytes", [50, 1000, 1 << 20])
def test_records_of_several_documents(spark, tmp_path, split_bytes):
    pick = random.Random(2)
    want = set()
    for name in "ab":
        records = [f"<pnr><PNRid>{n}</PNRid><r>{'Zoé ' * pick.randrange(90)}</r></pnr>" for n in range(60)]
        text = f'<?xml version="1.0" encoding="iso-8859-1"?><pnrs>{"".join(records)}</pnrs>'
        (tmp_path / f"{name}.xml").write_bytes(text.encode("latin-1"))
        want |= {(name, text.index(r), r) for r in records}
    (tmp_path / "none.xml").write_text("<pnrs/>")
    rows = read_large_documents(spark, [f"{tmp_path}/{n}.xml" for n in ("a", "b", "none")], split_bytes=split_bytes).collect()
    assert {(r.path.rsplit("/")[-1][0], r.offset, r.xml) for r in rows} == want and len(rows) == 120


def test_documents_that_cannot_be_cut_are_refused(spark, tmp_path):
    # Made-up documents, damaged on purpose.
    for text in ("", "<pnrs><pnr></pnr>", "<pnrs><pnr>", "<pnrs><!-- <pnr/></pnrs>", '<!DOCTYPE pnrs [<!ENTITY e "x">]><pnrs/>', "no xml"):
        (tmp_path / "bad.xml").write_text(text)
        with pytest.raises(ValueError):
            read_large_documents(spark, [f"{tmp_path}/bad.xml"])


def test_split_by_a_field(spark, tmp_path):
    text = '<pnrs xmlns:x="u&amp;v"><pnr><GDS>1</GDS><n x:k="1">A</n></pnr><pnr><gds>2/3</gds></pnr><pnr><n>B</n></pnr><pnr><GDS>1</GDS></pnr></pnrs>'
    (tmp_path / "merged.xml").write_text(text)
    out = tmp_path / "out"
    assert split_document(spark, f"{tmp_path}/merged.xml", str(out), "pnr", "GDS", "gds_") == {"gds_1.xml": 2, "gds_2%2F3.xml": 1, "gds_none.xml": 1}
    root = ET.parse(out / "gds_1.xml").getroot()
    assert root.tag == "pnrs" and [e.tag for e in root] == ["pnr", "pnr"] and root[0][1].attrib == {"{u&v}k": "1"}
    (tmp_path / "merged.xml").write_text("<pnrs><pnr><GDS>2</GDS></pnr></pnrs>")
    split_document(spark, f"{tmp_path}/merged.xml", str(out), "pnr", "GDS", "gds_")
    assert {p.name: len(ET.parse(p).getroot()) for p in out.glob("*.xml")} == {"gds_1.xml": 0, "gds_2%2F3.xml": 0, "gds_none.xml": 0, "gds_2.xml": 1}


def test_a_document_is_split_by_a_task_for_each_range(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "LEAST_SPLIT", 1)
    (tmp_path / "merged.xml").write_text("<pnrs>" + "".join(f"<pnr><GDS>{i % 3}</GDS><n>{i}</n></pnr>" for i in range(400)) + "</pnrs>")
    tasks = []

    def write(records, *args, **named):
        tasks.append(records.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])
        return write_documents(records, *args, **named)

    monkeypatch.setattr(jobs, "write_documents", write)
    assert sum(split_document(spark, f"{tmp_path}/merged.xml", str(tmp_path / "out"), "pnr", "GDS", "gds_", 300).values()) == 400
    assert tasks[0] <= 10  # records of 30 bytes or more
    for i in range(3):
        assert [int(e.findtext("n")) for e in ET.parse(tmp_path / f"out/gds_{i}.xml").getroot()] == list(range(i, 400, 3))


def test_written_documents_are_read_by_many_tasks(spark, tmp_path, capsys):
    path = tmp_path / "merged.xml"
    path.write_text("<pnrs>" + "".join(f"<pnr><PNRid>{i}</PNRid><!-- <pnr> --></pnr>" for i in range(50)) + "</pnrs>")
    found = reports.read_xml_folder(spark, str(path), reports.READ_BACK_SCHEMA)
    found.explain()
    assert "FileScan xml" not in capsys.readouterr().out  # which takes a file as a whole
    assert sorted(int(r.PNRid) for r in found.select("PNRid").collect()) == list(range(50))


def test_a_task_reads_few_ranges(spark):
    ranges = [("a", start, start + 100) for start in range(0, 5000, 100)] + [("b", 0, 10), ("c", 0, 10)]
    found = large_documents._ranges(spark, ranges, "path string, start long, stop long", 100)
    tasks = found.groupBy(F.spark_partition_id()).agg(F.sum(F.col("stop") - F.col("start")).alias("size")).collect()
    assert max(t.size for t in tasks) == 100 and sum(t.size for t in tasks) == 5020
