"""Running a table of masking requests: one masked table per runnable request."""

from __future__ import annotations

import os

from xmlredact.operators import requests as req

RECORD_SCHEMA = "PNRid bigint, recordLocator string, Travelers struct<Traveler: array<struct<firstName: string>>>"


def test_run_requests_writes_each_runnable_request_and_lists_the_rest(spark, tmp_path):
    # Made-up booking records and requests.
    records = spark.createDataFrame(
        [(1, "ABC123", ([("Ann",), ("Bo",)],)), (2, None, None), (2, "ZZ 9", ([(None,)],))], RECORD_SCHEMA
    )
    requests = spark.createDataFrame(
        [
            (10, "pnr", "recordLocator, travelers.traveler.FIRSTNAME"),
            (11, "pnr", "PNRid,nosuch"),
            (12, "PNR", "recordLocator"),
            (13, "  ", "recordLocator"),
            (14, None, "recordLocator"),
            (15, "pnr", " , ,"),
            (16, "pnr", None),
        ],
        "request_id bigint, row_tag string, fields_to_mask string",
    )
    out = str(tmp_path / "out")
    stats = {r.request_id: (r.records, r.masked, r.unknown) for r in req.run_requests(requests, records, out).collect()}
    assert stats == {10: (3, 4, []), 11: (3, 3, ["nosuch"])}
    assert sorted(p for p in os.listdir(out) if p.startswith("request_id=")) == ["request_id=10", "request_id=11"]
    written = [f for f in os.listdir(os.path.join(out, "request_id=10")) if f.endswith(".parquet")]
    assert written and all(f.endswith(".zstd.parquet") for f in written)
    ten = {r.PNRid: r for r in spark.read.parquet(os.path.join(out, "request_id=10")).collect()}
    assert ten[1].recordLocator == "xxxxxx"
    assert [t.firstName for t in ten[1].Travelers.Traveler] == ["xxx", "xx"]
    assert ten[2].recordLocator in (None, "xx x")
    eleven = spark.read.parquet(os.path.join(out, "request_id=11"))
    assert sorted(r.PNRid for r in eleven.collect()) == ["x", "x", "x"]
    skipped = {r.request_id: r.reason for r in spark.read.json(os.path.join(out, "skipped")).collect()}
    assert skipped == {
        12: "row tag is not pnr",
        13: "missing row_tag",
        14: "missing row_tag",
        15: "no mask paths",
        16: "no mask paths",
    }
