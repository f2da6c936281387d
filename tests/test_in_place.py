"""Text is masked where it stands, and nothing else changes.  All bookings are made up for the test."""

from __future__ import annotations

import io
import zipfile

import pytest

from xmlredact.plans import in_place
from xmlredact.plans.in_place import TextMasker, mask_archives_in_place

BEFORE = """<?xml version="1.0" encoding="%s"?>\r
<!DOCTYPE pnrs [<!ENTITY who "Zoé L&#38;amp;e"><!ENTITY all "<name k='1'>Ann</name>!">]>\r
<!-- <pnr><name>Bo</name></pnr> --><pnrs><name>Out</name>\r
<pnr id="name"><Name>Zoé  Li\r\n\tx</Name ><note>Zoé &who;</note><name/><name a='b>'>&#65;&lt;&#32;&who; <b>c &amp;d</b><!-- Ann --><?p Ann?></name>
<people><p><name>Ann</name></p><p><name><![CDATA[&amp; <b> ]] Ann]]></name><name>]]&gt;</name></p>&all;</people><x.y>1 2</x.y></pnr>\r
<other><name>Ann</name></other></pnrs>
<!-- end -->"""
AFTER = (
    BEFORE.replace("Zoé  Li\r\n\tx</Name >", "xxx  xx\r\n\tx</Name >")
    .replace("'b>'>&#65;&lt;&#32;&who; <b>c &amp;d</b>", "'b>'>xx&#32;xxx xxx <b>x xx</b>")
    .replace("<p><name>Ann</name></p>", "<p><name>xxx</name></p>")
    .replace("[&amp; <b> ]] Ann]", "[xxxxx xxx xx xxx]")
    .replace("<name>]]&gt;</name>", "<name>xxx</name>")
    .replace("<x.y>1 2<", "<x.y>x x<")
)
PATHS = [("name",), ("people", "p", "name"), ("x.y",), ("nosuch",)]


def _masked(data: bytes) -> bytes:
    out = io.BytesIO()
    TextMasker("pnr", PATHS).copy(io.BytesIO(data), out)
    return out.getvalue()


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig", "utf-16", "iso-8859-1", "windows-1252"])
@pytest.mark.parametrize("piece", [1, 7, 1 << 20])
def test_only_listed_text_changes(encoding, piece, monkeypatch):
    monkeypatch.setattr(in_place, "_PIECE", max(piece, 60))
    data = (BEFORE % encoding.removesuffix("-sig")).encode(encoding)
    once = _masked(data)
    assert once.decode(encoding) == AFTER % encoding.removesuffix("-sig")
    assert _masked(once) == once


def test_a_reference_to_elements_is_masked_inside():
    doc = b'<!DOCTYPE pnr [<!ENTITY all "<name k=\'1\'>Ann</name>!">]><pnr>&all;<a>&all;</a></pnr>'
    assert _masked(doc).endswith(b'<pnr><name k="1">xxx</name>!<a>&all;</a></pnr>')


def test_archives_keep_all_but_the_masked_text(spark, tmp_path):
    src, one, two = tmp_path / "in", tmp_path / "one", tmp_path / "two"
    src.mkdir()
    long = "<pnr><name>" + "Ann Li " * 400_000 + "</name></pnr>"
    with zipfile.ZipFile(src / "a b.zip", "w") as zf:
        for name, text in [("d/", ""), ("d/x.xml", "<pnr>\r\n<Name>Zoé</Name></pnr>"), ("long.xml", long), ("bad.xml", "<pnr>"), ("../out.xml", "<pnr/>")]:
            zf.writestr(name, text)
    (src / "broken.zip").write_text("no archive")
    mask_archives_in_place(spark, str(src), str(one), str(tmp_path / "s"), "aa, NAME,")
    with zipfile.ZipFile(one / "a b.zip") as zf:
        assert [(i.filename, zf.read(i).decode()) for i in zf.infolist()] == [
            ("d/", ""),
            ("d/x.xml", "<pnr>\r\n<Name>xxx</Name></pnr>"),
            ("long.xml", long.replace("Ann Li", "xxx xx")),
        ]
    assert [p.name for p in one.glob("*.zip")] == ["a b.zip"]
    listed = spark.read.json(str(next((tmp_path / "s").glob("in-place-*/quarantine"))))
    assert sorted(r.kind for r in listed.collect()) == ["damaged_archive", "malformed_document", "unsafe_entry"]
    mask_archives_in_place(spark, str(one), str(two), str(tmp_path / "s"), "name")
    assert (two / "a b.zip").read_bytes() == (one / "a b.zip").read_bytes()
