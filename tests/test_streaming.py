"""Streaming jobs: state across restarts, late rows, exactly-once alerts."""

from __future__ import annotations

import datetime as dt
import re
import zipfile

import pytest
from pyspark.sql.utils import StreamingQueryException

from xmlredact.streaming import arrivals, latest
from xmlredact.streaming.archives import start_archive_stream
from xmlredact.streaming.new_files import note_new_files

PUSH_SCHEMA = "PNRid bigint, fileName string"


def push(day: int, loc: str) -> str:
    # Made-up lineage URIs of booking pushes (percent-encoded spaces).
    return f"file:///staging/PUSH_202401{day:02d}_00_00/2024-01-{day:02d}%2000-00-00Z-{loc}.xml"


def test_latest_keeps_newest_across_restart_and_late_rows(spark, tmp_path):
    feed, table, ckpt = str(tmp_path / "feed"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    batches = [
        [(1, push(5, "A")), (2, push(3, "B")), (3, "file:///staging/other.xml")],
        [(1, push(2, "A")), (2, push(9, "B")), (2, push(9, "B"))],  # a late older push for 1
        [(3, push(1, "C")), (1, push(5, "A"))],
    ]

    def start():
        stream = spark.readStream.schema(PUSH_SCHEMA).option("maxFilesPerTrigger", "1").parquet(feed + "/*")
        return latest.start_latest(stream, table, ckpt)

    spark.createDataFrame(batches[0], PUSH_SCHEMA).write.parquet(f"{feed}/b0")
    q = start()
    q.processAllAvailable()
    spark.createDataFrame(batches[1], PUSH_SCHEMA).write.parquet(f"{feed}/b1")
    q.processAllAvailable()
    q.stop()  # restart from the checkpoint: state must survive
    spark.createDataFrame(batches[2], PUSH_SCHEMA).write.parquet(f"{feed}/b2")
    q = start()
    q.processAllAvailable()
    q.stop()
    got = {r.PNRid: (r.fileName, r.name_time) for r in latest.current_latest(spark, table).collect()}
    assert got == {
        1: (push(5, "A"), dt.datetime(2024, 1, 5)),
        2: (push(9, "B"), dt.datetime(2024, 1, 9)),
        3: (push(1, "C"), dt.datetime(2024, 1, 1)),
    }


def test_hourly_arrivals(spark):
    files = spark.createDataFrame(
        [
            ("file:///l/a.zip", dt.datetime(2024, 1, 1, 10, 5), 10),
            ("file:///l/b.ZIP", dt.datetime(2024, 1, 1, 10, 59, 59), 20),
            ("file:///l/c.zip", dt.datetime(2024, 1, 1, 11, 0), 5),
            ("file:///l/late.zip", dt.datetime(2024, 1, 1, 10, 30), 1),
        ],
        "path string, modificationTime timestamp, length bigint",
    )
    got = sorted(tuple(r) for r in arrivals.hourly_arrivals(files).collect())
    assert got == [(dt.datetime(2024, 1, 1, 10), 3, 2, 31), (dt.datetime(2024, 1, 1, 11), 1, 1, 5)]


def test_a_stop_after_a_batch_has_written_repeats_no_record(spark, tmp_path):
    landing, seen, out = tmp_path / "landing", str(tmp_path / "seen"), tmp_path / "out"
    landing.mkdir()
    out.mkdir()
    stops = [1]

    def hook(_batch, epoch):
        if epoch in stops:
            stops.remove(epoch)
            raise RuntimeError("stopped")

    def start():
        return start_archive_stream(spark, seen, str(out), str(tmp_path / "s"), str(tmp_path / "c"), "pnr", "name", hook)

    query = start()
    for group in range(3):
        for n in range(group * 3, group * 3 + 3):
            with zipfile.ZipFile(landing / f"{n}.zip", "w") as zf:  # made-up bookings
                zf.writestr("a.xml", f"<pnr><id>{n}</id><name>Ann</name></pnr>")
        note_new_files(spark, str(landing), seen, ".zip", max_files=2)
        try:
            query.processAllAvailable()
        except StreamingQueryException:
            query = start()
            query.processAllAvailable()
    query.stop()
    text = ""
    for path in out.glob("*.zip"):
        with zipfile.ZipFile(path) as zf:
            text += "".join(zf.read(name).decode() for name in zf.namelist())
    assert not stops and sorted(re.findall("<id>(.)</id>", text)) == list("012345678") and "Ann" not in text
