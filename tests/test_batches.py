"""Tasks hold few texts at a time, however many a batch has.  All documents are made up for the test."""

from __future__ import annotations

import tracemalloc
from types import SimpleNamespace

import pyarrow as pa

from xmlredact.sinks import joined, zip_files
from xmlredact.sources import documents


def test_checks_hold_few_texts_at_a_time():
    texts = pa.array(["<pnrs><pnr>" + "x" * 100_000 + "</pnr></pnrs>"] * 200 + [None, "<a>"])
    tracemalloc.start()
    checked = documents._check_batch(texts).to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5_000_000 < texts.nbytes
    assert [c["well_formed"] for c in checked] == [True] * 200 + [False] * 2
    assert dict(checked[0]["tags"]) == {"pnrs": 1, "pnr": 1}


def test_writers_hold_few_records_at_a_time(scratch, monkeypatch):
    monkeypatch.setattr(joined, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    texts = pa.array(["<pnr>" + "x" * 100_000 + "</pnr>"] * 400)
    names = pa.array(["a"] * 400)
    batch = pa.RecordBatch.from_arrays([names, names, names, texts], ["document", "archive", "entry", "xml"])
    for write in (joined._part_writer(scratch, True, True, 1 << 30), zip_files._archive_writer(scratch, "pnr", None, ("archive", "entry"))):
        tracemalloc.start()
        written = [row for b in write(iter([batch])) for row in b.to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 15_000_000 < texts.nbytes
        assert [r["records"] for r in written] == [400]
