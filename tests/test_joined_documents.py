"""Documents that many tasks write together open as one, in order and with every record."""

from __future__ import annotations

import re
import shutil
import subprocess
import zipfile
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from xmlredact.plans.jobs import extract_archives
from xmlredact.sinks.joined import join_parts, write_documents, write_parts
from xmlredact.sinks.xml_files import merge_xml
from xmlredact.sinks.zip_files import write_zip
from xmlredact.sources.archives import archive_catalog
from xmlredact.sources.files import list_files
from xmlredact.sources.zip_pieces import joined_crc


@given(st.binary(max_size=300), st.binary(max_size=300))
def test_checksums_of_pieces_give_that_of_the_whole(a, b):
    assert joined_crc(zlib.crc32(a), zlib.crc32(b), len(b)) == zlib.crc32(a + b)


def test_one_entry_from_many_tasks(spark, tmp_path):
    rows = spark.range(0, 20_000, 1, 7).selectExpr("id as PNRid", "concat('é <', id) as n")
    ((name, entry, records),) = write_zip(rows, str(tmp_path), plain_copy=True)
    assert (name, entry, records) == ("merged_xml.zip", "xml_masked/merged.xml", 20_000)
    with zipfile.ZipFile(tmp_path / name) as zf:
        assert zf.namelist() == [entry] and zf.testzip() is None
        text = zf.read(entry).decode()
    assert text == (tmp_path / entry).read_text()
    assert sorted(map(int, re.findall("<PNRid>([0-9]+)<", text))) == list(range(20_000))
    if shutil.which("unzip"):
        assert subprocess.run(["unzip", "-t", tmp_path / name], capture_output=True).returncode == 0
    # nothing but the two files is left
    assert sorted(p.name for p in tmp_path.rglob("*") if p.is_file() and not p.name.endswith(".crc")) == ["merged.xml", "merged_xml.zip"]


def test_order_holds_across_tasks(spark, tmp_path):
    rows = spark.range(0, 5000, 1, 5).selectExpr("(id * 7919) % 5000 as PNRid", "if(id % 9 = 0, null, id % 50) as t")
    target = merge_xml(rows, str(tmp_path), order_by=[F.asc_nulls_last("t"), F.asc("PNRid")], columns=["PNRid"])
    found = list(map(int, re.findall("<PNRid>([0-9]+)<", open(target.removeprefix("file://")).read())))
    want = sorted(rows.collect(), key=lambda r: (r.t is None, r.t, r.PNRid))
    assert found == [r.PNRid for r in want]


@pytest.mark.parametrize("rows", [0, 1, 40])
def test_a_document_for_each_key(spark, tmp_path, rows):
    records = spark.range(0, rows, 1, 3).selectExpr("cast(id % 4 as string) document", "concat('<a>', id, '</a>') xml")
    records = records.sortWithinPartitions("document")
    got = write_documents(records, str(tmp_path), b"<as>", b"</as>", plain=lambda k: f"{k}.xml", archive=lambda k: f"{k}.zip", always=["9"])
    assert got == {"9": 0} | {str(k): len(range(k, rows, 4)) for k in range(min(4, rows))}
    for key in got:
        text = (tmp_path / f"{key}.xml").read_text()
        assert sorted(map(int, re.findall("<a>([0-9]+)", text))) == (list(range(int(key), rows, 4)) if key != "9" else [])
        assert zipfile.ZipFile(tmp_path / f"{key}.zip").read("merged.xml").decode() == text


def test_no_task_copies_a_whole_document(spark, tmp_path):
    rows = spark.range(0, 3000, 1, 3).selectExpr("'all' document", "concat('<a>', id, '</a>') xml")
    parts = write_parts(rows, str(tmp_path), zipped=True, plain=True, part_bytes=500)
    documents = spark.createDataFrame([("all", "all.zip", "merged.xml", "all.xml")], "document string, archive string, entry string, plain string")
    (joined,) = join_parts(documents, parts, str(tmp_path), b"<as>", b"</as>", part_bytes=500)
    copies = spark.read.parquet(f"{tmp_path}/manifest").selectExpr("inline(copies)").collect()
    assert len(copies) > 100 and max(c.size for c in copies) < 600
    files = {m.name: tmp_path / m.file for m in joined.made}
    text = files["all.xml"].read_text()
    assert joined.records == 3000 and list(map(int, re.findall("<a>([0-9]+)", text))) == list(range(3000))
    assert zipfile.ZipFile(files["all.zip"]).read("merged.xml").decode() == text


def test_many_tasks_check_and_extract_one_entry(spark, tmp_path):
    rows = spark.range(0, 3000, 1, 6).selectExpr("'all' document", "concat('<a>', id, '</a>') xml")
    write_documents(rows, str(tmp_path), b"<as>", b"</as>", archive=lambda k: f"{k}.zip", part_bytes=5000)
    with zipfile.ZipFile(tmp_path / "all.zip") as zf:
        text = zf.read("merged.xml")
    target = tmp_path / "out" / "merged.xml"
    target.parent.mkdir()
    target.write_bytes(b"x" * 99_999)  # of an earlier run, and longer
    catalog = archive_catalog(list_files(spark, str(tmp_path)).filter("name = 'all.zip'"), large=1000).cache()
    (entry,) = catalog.collect()
    assert entry.readable and len(entry.pieces) > 6 and max(p.size for p in entry.pieces) < 5100
    (written,) = extract_archives(catalog, str(target.parent), "flat").collect()
    assert written.size == len(text) and target.read_bytes() == text

    # damaged on purpose: one byte of a piece in the middle
    data = bytearray((tmp_path / "all.zip").read_bytes())
    data[len(data) // 3] ^= 255
    (tmp_path / "all.zip").write_bytes(data)
    (entry,) = archive_catalog(list_files(spark, str(tmp_path)).filter("name = 'all.zip'"), large=1000).collect()
    assert not entry.readable and entry.error
