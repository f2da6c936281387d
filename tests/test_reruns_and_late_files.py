"""Reruns replace earlier output; late files count; fields of batch documents are kept."""

from __future__ import annotations

import os
import time
import zipfile

import pytest

from xmlredact.sinks.zip_files import write_zip
from xmlredact.sources.records import infer_schema, parse_records
from xmlredact.streaming import arrivals
from xmlredact.streaming.new_files import new_files, note_new_files

# Made-up booking documents: one record, and a batch in which an element repeats.
ONE = "<?xml version='1.0'?>\n<pnr><PNRid>1</PNRid><A><b>x</b></A></pnr>"
BATCH = "<pnrs><pnr><PNRid>2</PNRid><Only>q</Only><A><b>1</b><b>2</b></A></pnr><pnr><PNRid>3</PNRid></pnr></pnrs>"


@pytest.mark.parametrize("texts", [[BATCH], [ONE, BATCH]])
def test_fields_found_only_in_batches_are_kept(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "path string, xml string")
    rows = {r["record"]["PNRid"]: r["record"] for r in parse_records(docs, "pnr", infer_schema(docs)).collect()}
    assert len(rows) == len(texts) + 1
    assert rows["2"]["Only"] == "q" and rows["2"]["A"]["b"] == ["1", "2"]


def test_fewer_shards_leave_no_records_of_an_earlier_run(spark, tmp_path):
    for shards, rows in ((8, 40), (3, 20), (1, 10)):
        records = spark.range(rows).selectExpr("cast(id as string) as PNRid")
        write_zip(records, str(tmp_path), shards=shards, plain_copy=True)
        found = 0
        for path in tmp_path.glob("*.zip"):
            with zipfile.ZipFile(path) as z:
                found += sum(z.read(n).count(b"<PNRid>") for n in z.namelist())
        assert found == rows
        assert sum(p.read_bytes().count(b"<PNRid>") for p in tmp_path.glob("xml_masked/*.xml")) == rows


def test_files_of_any_age_and_name_are_streamed_once(spark, tmp_path):
    watched = tmp_path / "landing"
    watched.mkdir()

    def land(name, days):
        (watched / name).write_bytes(b"zip")
        then = time.time() - days * 86400
        os.utime(watched / name, (then, then))

    def run(table):
        note_new_files(spark, str(watched), str(tmp_path / "seen"), ".zip", max_files=2)
        landed = new_files(spark, str(tmp_path / "seen"))
        query = landed.writeStream.foreachBatch(lambda batch, _: batch.write.mode("append").parquet(str(tmp_path / table)))
        query = query.option("checkpointLocation", str(tmp_path / "files")).start()
        query.processAllAvailable()
        query.stop()
        return sorted(r.path.rsplit("/", 1)[1] for r in spark.read.parquet(str(tmp_path / table)).collect())

    for name, days in (("new.zip", 0), ("old.zip", 30), ("_x.zip", 1), (".y.zip", 2), ("note.txt", 0)):
        land(name, days)
    assert run("landed") == [".y.zip", "_x.zip", "new.zip", "old.zip"]
    land("_late.zip", 60)  # after a restart from the checkpoint
    assert run("landed") == [".y.zip", "_late.zip", "_x.zip", "new.zip", "old.zip"]
    assert spark.read.parquet(str(tmp_path / "seen")).count() == 5
    note_new_files(spark, str(watched), str(tmp_path / "all"))
    query = arrivals.start_hourly_arrivals(spark, str(tmp_path / "all"), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    query.processAllAvailable()
    query.stop()
    assert spark.read.parquet(str(tmp_path / "out")).selectExpr("sum(files)", "sum(archives)").first() == (6, 5)


def test_leaf_types_are_inferred_on_request(spark):
    docs = spark.createDataFrame([("a.xml", "<pnrs><pnr><n>-12</n><t>x</t></pnr><pnr><n>007</n><t>y</t></pnr></pnrs>")], "path string, xml string")
    for infer_types, numbers in ((False, {"-12", "007"}), (True, {-12, 7})):
        schema = infer_schema(docs, infer_types=infer_types)
        records = [r["record"] for r in parse_records(docs, "pnr", schema).collect()]
        assert {r["n"] for r in records} == numbers and {r["t"] for r in records} == {"x", "y"}
