"""Records are cut out of archives, and nothing else changes.  All bookings are made up for the test."""

from __future__ import annotations

import io
import zipfile

import pytest

from xmlredact.plans.erasure import RecordSpans, erase_records

A, B, C = (f'<pnr x="1"><n>Zoé</n><PNRid>{i}</PNRid></pnr>' for i in (" 01", 2, 3))
OTHER = "<pnr><x><PNRid>1</PNRid></x></pnr>"
BATCH = f'<?xml version="1.0"?>\n<!-- {A} --><pnrs a="b">\n {A}\t{B}<![CDATA[<pnr>]]>{A}{OTHER}<pnr/><other>{A}</other>{C}<pnr><pnrID>1</pnrID></pnr></pnrs>\n<!-- end -->'
LEFT = f'<?xml version="1.0"?>\n<!-- {A} --><pnrs a="b">\n \t{B}<![CDATA[<pnr>]]>{OTHER}<pnr/><other>{A}</other>{C}</pnrs>\n<!-- end -->'


@pytest.mark.parametrize("encoding", ["utf-8", "utf-16", "iso-8859-1"])
def test_spans_in_any_encoding(encoding):
    text = BATCH.replace("1.0\"", f'1.0" encoding="{encoding}"')
    data = text.encode(encoding)
    spans = RecordSpans("pnr", "PNRid").read(io.BytesIO(data))
    wide = "utf-16-le" if encoding == "utf-16" else encoding
    found = [data[s["start"] : s["stop"]].decode(wide) for s in spans]
    assert found == [A, B, A, OTHER, "<pnr/>", C, "<pnr><pnrID>1</pnrID></pnr>"]
    assert [s["keys"] for s in spans] == [[" 01"], ["2"], [" 01"], [], [], ["3"], ["1"]]
    assert RecordSpans("pnr", "PNRid").read(io.BytesIO(data[:-30])) is None
    assert RecordSpans("pnr", "PNRid").read(io.BytesIO(b"")) is None


def _zip(path, entries):
    with zipfile.ZipFile(path, "w") as zf:
        for n, (name, text) in enumerate(entries):
            info = zipfile.ZipInfo(name, (2024, 1, 1 + n, 0, 0, 0))
            info.compress_type = zipfile.ZIP_DEFLATED if n % 2 else zipfile.ZIP_STORED
            zf.writestr(info, text)


def _entries(path):
    with zipfile.ZipFile(path) as zf:
        return [(i.filename, zf.read(i).decode(), i.date_time, i.compress_type) for i in zf.infolist()]


def test_only_erased_records_go_and_a_second_run_changes_nothing(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    big = "<pnrs>" + f"{A}{C}" * 30_000 + "</pnrs>"
    _zip(src / "a b.zip", [("d/", ""), ("d/x.xml", BATCH), ("x.xml", A), ("y.xml", C), ("big.xml", big)])
    _zip(src / "b.zip", [("../out.xml", C), ("bad.xml", "<pnr><PNRid>3</PNRid>"), ("c.xml", C)])
    _zip(src / "none.zip", [])
    (src / "broken.zip").write_text("no archive")
    (src / "notes.txt").write_text("text")
    ids = spark.createDataFrame([(1,), (1,), (99,), (None,)], "id long")
    one, two = tmp_path / "one", tmp_path / "two"
    erased = erase_records(spark, str(src), str(one), str(tmp_path / "s"), ids)
    assert erased.groupBy("archive", "entry").count().count() == 3 and erased.count() == 3 + 1 + 30_000
    assert sorted(p.name for p in one.glob("*.zip")) == ["a b.zip", "b.zip", "none.zip"]
    before, after = _entries(src / "a b.zip"), _entries(one / "a b.zip")
    assert [(n, t, z) for n, _, t, z in after] == [(n, t, z) for n, _, t, z in before]
    assert [text for _, text, *_ in after] == ["", LEFT, "<pnrs></pnrs>", C, "<pnrs>" + C * 30_000 + "</pnrs>"]
    assert [(n, text) for n, text, *_ in _entries(one / "b.zip")] == [("c.xml", C)]
    listed = spark.read.json(str(next((tmp_path / "s").glob("erase-*/quarantine"))))
    assert sorted(r.kind for r in listed.collect()) == ["damaged_archive", "malformed_document", "unsafe_entry"]

    assert erase_records(spark, str(one), str(two), str(tmp_path / "s"), ids).count() == 0
    for path in one.glob("*.zip"):
        assert (two / path.name).read_bytes() == path.read_bytes()
