"""Whole records are recovered from damaged files, and only these.  All bookings are made up for the test."""

from __future__ import annotations

import io
import zipfile

import pytest

from xmlredact.plans.salvage import salvage_records
from xmlredact.sinks.zip_files import ForwardStream
from xmlredact.sources.damaged import decoded, entry_pieces, local_entries, whole_records

A, B = '<pnr a=">"><n x:t="1">Zoé</n><PNRid>1</PNRid></pnr>', "<pnr><PNRid/></pnr >"
BROKEN = f"<pnrs>{A}<pnr><PNRid>2</PNRid><pnr/>{B}<pnr><a></pnr>{A}</a><!-- {A} --><![CDATA[{A}]]><pnrs/><!-- {A}<!-- -->{B}<pnr><b><!-- </pnr> --></b></pnr><pnr><PNRid>3"
WHOLE = [A, B, A, A, B, "<pnr><b><!-- </pnr> --></b></pnr>"]


@pytest.mark.parametrize("size", [1, 2, 13, 10_000])
def test_records_in_pieces(size):
    pieces = [BROKEN[i : i + size] for i in range(0, len(BROKEN), size)]
    assert list(whole_records(pieces, "pnr")) == WHOLE
    assert list(whole_records([], "pnr")) == []


def test_records_with_undecodable_bytes_are_not_whole():
    data = f"<pnrs>{A}{B}".encode() + b"<pnr>\xff</pnr>" + A.encode()
    assert list(whole_records(decoded([data[:20], data[20:25], b"", data[25:]]), "pnr")) == [A, B, A]
    assert list(whole_records(decoded([f"<pnrs>{A}{B}".encode("utf-16")]), "pnr")) == [A, B]
    assert list(decoded([b'<?xml version="1.0" encoding="nosuch"?><pnr></pnr>'])) == []


def _archive(entries, forward=False):
    out = io.BytesIO()
    with zipfile.ZipFile(ForwardStream(out) if forward else out, "w") as zf:
        for n, (name, text) in enumerate(entries):
            zf.writestr(name, text, zipfile.ZIP_DEFLATED if n % 2 else zipfile.ZIP_STORED)
    return out.getvalue()


@pytest.mark.parametrize("forward", [False, True])
def test_entries_are_found_without_a_directory(forward):
    texts = [("a.xml", A * 3), ("é.xml", B * 9000), ("c.xml", B), ("d.xml", A)]
    data = _archive(texts, forward)
    f = io.BytesIO(data)
    found = list(local_entries(f))
    assert [(e.name, e.intact) for e in found] == [(name, True) for name, _ in texts]
    read = [b"".join(p for p, _ in entry_pieces(f, e.start, e.size, e.method)).decode() for e in found]
    assert read == [text for _, text in texts]
    cut = list(local_entries(io.BytesIO(data[: found[2].start + 5])))
    assert [(e.name, e.size, e.intact) for e in cut[2:]] == [("c.xml", 5, True)]
    wrong = bytearray(data)
    wrong[found[0].start + 3] ^= 1
    wrong[found[1].start + 9] ^= 255
    assert [e.intact for e in local_entries(io.BytesIO(wrong))][:1] == [False]


def test_damaged_archives_become_readable(spark, tmp_path):
    src, out, work = tmp_path / "in", tmp_path / "out", tmp_path / "s"
    src.mkdir()
    (src / "good.zip").write_bytes(_archive([("ok.xml", A), ("bad.xml", BROKEN), ("none.xml", "<pnr>"), ("../out.xml", A + A)]))
    whole = _archive([("d/", ""), ("d/x.xml", f"<pnrs>{A}{B}</pnrs>"), ("x.xml", A), ("../y.xml", A), ("last.xml", B * 3 + "<pnr>" * 3)])
    (src / "cut.zip").write_bytes(whole[: whole.index(b"last.xml") + 8 + len(B) * 2 + 7])
    wrong = bytearray(_archive([("one.xml", A), ("two.xml", B)]))
    wrong[wrong.index(b"Zo")] ^= 1
    (src / "wrong.zip").write_bytes(wrong)
    (src / "text.zip").write_text(A)
    (src / "cut.ZIP").write_bytes(whole[:200])
    found = salvage_records(spark, str(src), str(out), str(work))
    got = sorted((r.archive, r.entry, r.position, r.xml) for r in found.collect())
    want = [("good.zip", "bad.xml", n, x) for n, x in enumerate(WHOLE, 1)]
    want += [("cut.zip", "d/x.xml", 1, A), ("cut.zip", "d/x.xml", 2, B), ("cut.zip", "x.xml", 1, A), ("cut.zip", "last.xml", 1, B), ("cut.zip", "last.xml", 2, B)]
    assert got == sorted([*want, ("wrong.zip", "two.xml", 1, B)])
    listed = {(r.archive, r.entry) for r in spark.read.json(str(next(work.glob("salvage-*/nothing-found")))).collect()}
    assert listed == {("good.zip", "none.xml"), ("wrong.zip", "one.xml"), ("text.zip", None)}
    with zipfile.ZipFile(out / "cut.zip") as zf:
        assert zf.testzip() is None and sorted(zf.namelist()) == ["d/x.xml", "last.xml", "x.xml"]
        assert A in zf.read("x.xml").decode()
    assert salvage_records(spark, str(out), str(out), str(work)).count() == 0
    with zipfile.ZipFile(out / "cut.zip") as zf:
        assert zf.namelist() == []
