"""Archives and the end-to-end jobs, on archives built in the test."""

from __future__ import annotations

import io
import os
import xml.etree.ElementTree as ET
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from xmlredact.plans import jobs, landing
from xmlredact.plans.jobs import in_push_order
from xmlredact.sources.files import list_files

# Made-up booking records; the locators and names are unique markers for the leak test.
def record(pid: str, loc: str, first: str, last: str) -> str:
    return (
        f"<pnr><PNRid>{pid}</PNRid><recordLocator>{loc}</recordLocator>"
        f"<Travelers><Traveler><firstName>{first}</firstName><lastName>{last}</lastName></Traveler></Travelers>"
        f'<Segments><Segment xsi:type="Air" xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance">'
        f"<segmentNumber>1</segmentNumber></Segment></Segments></pnr>"
    )


def doc(*records: str) -> str:
    if len(records) == 1:
        return '<?xml version="1.0" encoding="utf-8"?>\n' + records[0]
    return "<pnrs>" + "".join(records) + "</pnrs>"


def make_zip(path: str, entries: dict[str, str | None], method=zipfile.ZIP_DEFLATED) -> None:
    with zipfile.ZipFile(path, "w", method) as zf:
        for name, text in entries.items():
            if text is None:
                zf.writestr(zipfile.ZipInfo(name), b"")  # a directory entry
            else:
                zf.writestr(name, text.encode("utf-8"))


@pytest.fixture()
def landing_dir(tmp_path):
    d = tmp_path / "landing"
    d.mkdir()
    make_zip(str(d / "a.zip"), {
        "d/": None,
        "d/2024-01-01 00-00-01Z-AAA111.xml": doc(record("1", "SECRETLOCA", "ALPHAFIRST", "OMEGALAST")),
        "_b.xml": doc(record("2", "SECRETLOCB", "BETAFIRST", "BETALAST"), record("3", "SECRETLOCC", "GAMMAFIRST", "GAMMALAST")),
        "same.xml": doc(record("4", "SECRETLOCD", "DELTAFIRST", "DELTALAST")),
        "broken.xml": "<pnr><PNRid>9</PNRid></pnx>",
    })
    make_zip(str(d / "unzip_1.zip"), {"same.xml": doc(record("5", "SECRETLOCE", "EPSFIRST", "EPSLAST"))}, zipfile.ZIP_STORED)
    make_zip(str(d / "unsafe.zip"), {"../outside.xml": doc(record("6", "L6", "F6", "G6")), "ok.xml": doc(record("7", "SECRETLOCF", "ZETAFIRST", "ZETALAST"))})
    make_zip(str(d / "empty.zip"), {})
    good = io.BytesIO()
    make_zip(good, {"x.xml": doc(record("8", "L8", "F8", "G8"))})
    (d / "cut.zip").write_bytes(good.getvalue()[:-30])
    (d / "B.ZIP").write_bytes(good.getvalue())
    (d / "notes.txt").write_text("not an archive")
    (d / "not_a_zip.zip").write_text("<pnr/>")
    return str(d)


def test_validate_and_inventory(spark, landing_dir):
    status = {r.name: (r.status, r.entries) for r in landing.archive_validate(spark, landing_dir).collect()}
    assert status == {
        "a.zip": ("ok", 4),
        "unzip_1.zip": ("ok", 1),
        "unsafe.zip": ("unsafe", 2),
        "empty.zip": ("empty", 0),
        "cut.zip": ("damaged", None),
        "not_a_zip.zip": ("damaged", None),
        "B.ZIP": ("skipped", None),
        "notes.txt": ("skipped", None),
    }
    inv = sorted((r.archive, r.entry) for r in landing.archive_entry_inventory(spark, landing_dir).collect())
    assert ("a.zip", "d/") not in inv and ("a.zip", "d/2024-01-01 00-00-01Z-AAA111.xml") in inv
    assert len(inv) == 7
    assert [tuple(r) for r in landing.unsafe_entry_names(spark, landing_dir).collect()] == [("unsafe.zip", "../outside.xml")]
    dup = landing.duplicate_entry_names(spark, landing_dir).collect()
    assert [(r.entry, r.archives, r.copies) for r in dup] == [("same.xml", ["a.zip", "unzip_1.zip"], 2)]
    assert sorted(r.name for r in landing.archive_select(spark, landing_dir).collect()) == [
        "a.zip", "cut.zip", "empty.zip", "not_a_zip.zip", "unsafe.zip", "unzip_1.zip"
    ]


def test_extract_layouts(spark, landing_dir, tmp_path):
    per = landing.extract_archives_per_folder(spark, landing_dir, str(tmp_path / "per")).collect()
    targets = sorted(r.target for r in per)
    assert "xml/unzip_1/same.xml" in targets and "xml/a/same.xml" in targets
    assert "xml/a/_b.xml" in targets and not any("outside" in t for t in targets)
    for r in per:
        assert os.path.getsize(tmp_path / "per" / r.target) == r.size
    assert not (tmp_path / "outside.xml").exists()
    flat = landing.extract_archives_flat(spark, landing_dir, str(tmp_path / "flat")).collect()
    assert "same.xml" not in {r.target for r in flat}
    assert not (tmp_path / "flat" / "same.xml").exists()
    assert {r.target for r in flat} == {"d/2024-01-01 00-00-01Z-AAA111.xml", "_b.xml", "broken.xml", "ok.xml"}


def read_output(path: str) -> tuple[list[str], str]:
    with zipfile.ZipFile(path) as zf:
        names = zf.namelist()
        text = zf.read(names[0]).decode("utf-8")
    return names, text


def test_flagship_masks_quarantines_and_leaks_nothing(spark, landing_dir, tmp_path):
    out, staging = str(tmp_path / "out"), str(tmp_path / "staging")
    fields = "PNRid,recordLocator,Travelers.Traveler.firstName,Travelers.Traveler.lastName,aa"
    jobs.mask_archives(spark, landing_dir, out, staging, "pnr", fields)
    names, text = read_output(os.path.join(out, "merged_xml.zip"))
    assert names == ["xml_masked/merged.xml"]
    with open(os.path.join(out, "xml_masked", "merged.xml"), encoding="utf-8") as fh:
        assert fh.read() == text
    root = ET.fromstring(text)
    recs = root.findall("pnr")
    assert root.tag == "pnrs" and len(recs) == 6  # 4 from a.zip (broken.xml refused), 1 + 1 from the others
    assert sorted(r.find("recordLocator").text for r in recs) == ["xxxxxxxxxx"] * 6
    for marker in ["SECRETLOC", "FIRST", "LAST", "ALPHA", "OMEGA"]:
        assert marker not in text
    assert {r.find("Segments/Segment").get("{http://www.w3.org/2001/XMLSchema-instance}type") for r in recs} == {"Air"}
    # A rerun with other input replaces the output.
    other = tmp_path / "landing2"
    other.mkdir()
    make_zip(str(other / "z.zip"), {"z.xml": doc(record("99", "ZZZZ", "ZF", "ZL"))})
    jobs.mask_archives(spark, str(other), out, staging, "pnr", fields)
    _, text2 = read_output(os.path.join(out, "merged_xml.zip"))
    assert len(ET.fromstring(text2).findall("pnr")) == 1


def test_flagship_sharded_and_empty(spark, landing_dir, tmp_path):
    out = str(tmp_path / "out")
    jobs.mask_archives(spark, landing_dir, out, str(tmp_path / "st"), "pnr", "recordLocator", shards=3)
    zips = sorted(p for p in os.listdir(out) if p.endswith(".zip"))
    assert 1 <= len(zips) <= 3
    total = sum(len(ET.fromstring(read_output(os.path.join(out, z))[1]).findall("pnr")) for z in zips)
    assert total == 6
    empty = tmp_path / "nothing"
    empty.mkdir()
    out2 = str(tmp_path / "out2")
    jobs.mask_archives(spark, str(empty), out2, str(tmp_path / "st2"), "pnr", "recordLocator")
    _, text = read_output(os.path.join(out2, "merged_xml.zip"))
    assert ET.fromstring(text).tag == "pnrs" and len(ET.fromstring(text)) == 0


def test_listing_is_not_recursive_and_keeps_hidden_names(spark, landing_dir):
    os.makedirs(os.path.join(landing_dir, "sub"), exist_ok=True)
    with open(os.path.join(landing_dir, "sub", "x.zip"), "w") as fh:
        fh.write("x")
    with open(os.path.join(landing_dir, "_hidden.zip"), "w") as fh:
        fh.write("x")
    names = {r.name for r in list_files(spark, landing_dir).collect()}
    assert "_hidden.zip" in names and "x.zip" not in names


def test_mask_xml_folder_order_and_empty(spark, tmp_path):
    src = tmp_path / "xml"
    (src / "p").mkdir(parents=True)
    # Made-up push files: names carry push times out of path order, one has none.
    files = {
        "p/2024-03-01 00-00-00Z-CCC.xml": doc(record("3", "C", "Cf", "Cl")),
        "p/2024-01-01 00-00-00Z-AAA.xml": doc(record("1", "A", "Af", "Al")),
        "p/batch_20240201_000000_001.xml": doc(record("2", "B1", "Bf", "Bl"), record("22", "B2", "Bf", "Bl")),
        "p/_untimed.xml": doc(record("4", "D", "Df", "Dl")),
        "p/bad.xml": "<pnr>",
    }
    for rel, text in files.items():
        (src / rel).write_text(text, encoding="utf-8")
    merged = jobs.mask_xml(spark, str(src), str(tmp_path / "out"), str(tmp_path / "st"), "pnr",
                           "Travelers.Traveler.firstName", order_by_push_time=True)
    root = ET.parse(merged.replace("file://", "")).getroot()
    assert [r.find("PNRid").text for r in root.findall("pnr")] == ["1", "2", "22", "3", "4"]
    assert {r.find("Travelers/Traveler/firstName").text for r in root.findall("pnr")} == {"xx"}
    quarantined = spark.read.json(str(tmp_path / "out" / "quarantine")).collect()
    assert [r.path.endswith("bad.xml") for r in quarantined] == [True]
    empty = tmp_path / "none"
    empty.mkdir()
    merged = jobs.mask_xml(spark, str(empty), str(tmp_path / "out2"), str(tmp_path / "st2"), "pnr", "a")
    root = ET.parse(merged.replace("file://", "")).getroot()
    assert root.tag == "pnrs" and len(root) == 0


def test_push_order_takes_more_tasks_for_more_text(spark):
    names = [f"/d/2024-01-{1 + i % 28:02d} 10-00-{i % 60:02d}Z-AAAAAA.xml" if i % 5 else f"/d/{i}.xml" for i in range(600)]
    docs = spark.createDataFrame([(n, "<pnr/>" * 10, i % 50 != 7) for i, n in enumerate(names)], "path string, xml string, well_formed boolean")
    rows = in_push_order(docs, part_bytes=600).withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 588 and max(Counter(r.task for r in rows).values()) <= 40
    order = sorted(rows, key=lambda r: (r["/time"] is None, r["/time"], r.path))
    assert [r.task for r in order] == sorted(r.task for r in rows)


def test_checksum_failure_makes_archive_damaged(spark, tmp_path):
    d = tmp_path / "land"
    d.mkdir()
    buf = io.BytesIO()
    make_zip(buf, {"a.xml": doc(record("1", "LOCATOR1", "F", "L")), "b.xml": doc(record("2", "LOCATOR2", "F", "L"))},
             zipfile.ZIP_STORED)
    data = bytearray(buf.getvalue())
    at = data.find(b"LOCATOR2")
    data[at] = ord("X")  # corrupt one stored byte: the entry's checksum no longer matches
    (d / "crc.zip").write_bytes(bytes(data))
    status = {r.name: (r.status, r.entries) for r in landing.archive_validate(spark, str(d)).collect()}
    assert status == {"crc.zip": ("damaged", None)}
    assert landing.archive_entry_inventory(spark, str(d)).count() == 0


def test_per_archive_keeps_names_entries_and_order(spark, landing_dir, tmp_path):
    out = tmp_path / "out"
    jobs.mask_archives_per_archive(spark, landing_dir, str(out), str(tmp_path / "st"), "pnr", "recordLocator")
    assert sorted(p for p in os.listdir(out) if p.endswith(".zip")) == ["a.zip", "empty.zip", "unsafe.zip", "unzip_1.zip"]
    with zipfile.ZipFile(out / "a.zip") as zf:
        assert sorted(zf.namelist()) == ["_b.xml", "d/2024-01-01 00-00-01Z-AAA111.xml", "same.xml"]
        batch = ET.fromstring(zf.read("_b.xml"))
    assert [r.find("PNRid").text for r in batch.findall("pnr")] == ["2", "3"]
    assert {r.find("recordLocator").text for r in batch.findall("pnr")} == {"xxxxxxxxxx"}
    with zipfile.ZipFile(out / "unsafe.zip") as zf:
        assert zf.namelist() == ["ok.xml"]
    with zipfile.ZipFile(out / "empty.zip") as zf:
        assert zf.namelist() == []


def test_quarantine_report(spark, landing_dir):
    rows = {(r.kind, r.archive, r.entry) for r in landing.quarantine_report(spark, landing_dir).collect()}
    assert rows == {
        ("damaged_archive", "cut.zip", None),
        ("damaged_archive", "not_a_zip.zip", None),
        ("unsafe_entry", "unsafe.zip", "../outside.xml"),
        ("malformed_document", "a.zip", "broken.xml"),
    }


def test_quarantine_report_joins_no_texts(spark, landing_dir, capsys):
    landing.quarantine_report(spark, landing_dir).explain()
    assert "Join" not in capsys.readouterr().out


def test_verify_archives_finds_missing_extra_and_changed_entries(spark, landing_dir, tmp_path):
    out = tmp_path / "out"
    run = jobs.mask_archives_per_archive(spark, landing_dir, str(out), str(tmp_path / "st"), "pnr", "recordLocator")
    clean = {(r.archive, r.entry): (r.input_records, r.output_records, r.status)
             for r in jobs.verify_archives(spark, run["run_dir"], str(out)).collect()}
    assert clean == {
        ("a.zip", "_b.xml"): (2, 2, "ok"),
        ("a.zip", "d/2024-01-01 00-00-01Z-AAA111.xml"): (1, 1, "ok"),
        ("a.zip", "same.xml"): (1, 1, "ok"),
        ("unsafe.zip", "ok.xml"): (1, 1, "ok"),
        ("unzip_1.zip", "same.xml"): (1, 1, "ok"),
    }
    # Damage the output: one record dropped, one entry lost, one entry cut short, one stray archive.
    with zipfile.ZipFile(out / "a.zip") as zf:
        kept = {n: zf.read(n).decode() for n in zf.namelist()}
    batch = ET.fromstring(kept["_b.xml"])
    batch.remove(batch.findall("pnr")[1])
    make_zip(str(out / "a.zip"), {"_b.xml": ET.tostring(batch, encoding="unicode"), "same.xml": kept["same.xml"][:-5]})
    make_zip(str(out / "stray.zip"), {"x.xml": doc(record("9", "L9", "F9", "G9")), "other.xml": "<other><pnr/></other>"})
    rows = {(r.archive, r.entry): (r.input_records, r.output_records, r.status)
            for r in jobs.verify_archives(spark, run["run_dir"], str(out)).collect()}
    assert rows == {
        ("a.zip", "_b.xml"): (2, 1, "count_mismatch"),
        ("a.zip", "d/2024-01-01 00-00-01Z-AAA111.xml"): (1, None, "missing"),
        ("a.zip", "same.xml"): (1, None, "malformed"),
        ("unsafe.zip", "ok.xml"): (1, 1, "ok"),
        ("unzip_1.zip", "same.xml"): (1, 1, "ok"),
        ("stray.zip", "x.xml"): (None, 1, "unexpected"),
        ("stray.zip", "other.xml"): (None, 0, "unexpected"),
    }


def test_flagship_with_a_given_schema_skips_inference(spark, landing_dir, tmp_path):
    from xmlredact.sources.records import TEXT_SCHEMA

    out = tmp_path / "out"
    jobs.mask_archives(spark, landing_dir, str(out), str(tmp_path / "st"), "pnr", "recordLocator", schema=TEXT_SCHEMA)
    with zipfile.ZipFile(out / "merged_xml.zip") as zf:
        merged = ET.fromstring(zf.read("xml_masked/merged.xml"))
    recs = merged.findall("pnr")
    assert sorted(r.find("PNRid").text for r in recs) == ["1", "2", "3", "4", "5", "7"]
    assert {r.find("recordLocator").text for r in recs} == {"xxxxxxxxxx"}


def test_verify_merged_counts_all_shards(spark, landing_dir, tmp_path):
    out = tmp_path / "out"
    run = jobs.mask_archives(spark, landing_dir, str(out), str(tmp_path / "st"), "pnr", "recordLocator", shards=3)
    (r,) = jobs.verify_merged(spark, run["run_dir"], str(out)).collect()
    assert (r.archives, r.malformed_entries, r.input_records, r.output_records, r.status) == (3, 0, 6, 6, "ok")
    # Cut one shard's document short inside a new archive of the same name.
    name = sorted(p for p in os.listdir(out) if p.endswith(".zip"))[0]
    with zipfile.ZipFile(out / name) as zf:
        (entry,) = zf.namelist()
        text = zf.read(entry).decode()
    make_zip(str(out / name), {entry: text[: len(text) // 2]})
    (r,) = jobs.verify_merged(spark, run["run_dir"], str(out)).collect()
    assert (r.malformed_entries, r.status) == (1, "malformed")


def test_per_archive_record_fields_named_like_its_keys(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    text = "<pnrs><pnr><entry>one</entry><archive>two</archive><position>3</position></pnr></pnrs>"
    make_zip(str(tmp_path / "landing/a.zip"), {"x.xml": text, "y.xml": text})
    jobs.mask_archives_per_archive(spark, str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "st"), "pnr", "entry")
    with zipfile.ZipFile(tmp_path / "out/a.zip") as zf:
        assert sorted(zf.namelist()) == ["x.xml", "y.xml"]
        found = ET.fromstring(zf.read("x.xml")).find("pnr")
    assert {e.tag: e.text for e in found} == {"entry": "xxx", "archive": "two", "position": "3"}


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_entries_of_the_same_name_are_all_masked_once(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    with zipfile.ZipFile(tmp_path / "landing/a.zip", "w") as zf:
        for pid in "123":
            zf.writestr("x.xml", doc(record(pid, "LOC", "F", "L")))
    jobs.mask_archives(spark, str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "st"), "pnr", "recordLocator")
    merged = ET.parse(tmp_path / "out/xml_masked/merged.xml").getroot()
    assert sorted(r.find("PNRid").text for r in merged.findall("pnr")) == ["1", "2", "3"]


def test_per_archive_without_any_record(spark, tmp_path):
    src = tmp_path / "landing"
    src.mkdir()
    make_zip(str(src / "a.zip"), {"x.xml": "<other/>"})
    jobs.mask_archives_per_archive(spark, str(src), str(tmp_path / "out"), str(tmp_path / "s"), "pnr", "PNRid")
    assert zipfile.ZipFile(tmp_path / "out" / "a.zip").namelist() == []
