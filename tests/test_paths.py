"""Paths without a scheme, and patterns of files and folders."""

from __future__ import annotations

import re
from pathlib import Path

from xmlredact.plans import jobs
from xmlredact.sources import fs as xfs
from xmlredact.sources.files import match_files, pattern_regex

FILES = {  # made up for these tests
    "a/one.xml": "<pnr><PNRid>1</PNRid></pnr>",
    "a/_two +x.xml": "<pnrs><pnr><PNRid>2</PNRid></pnr><pnr><PNRid>007</PNRid></pnr></pnrs>",
    "b/one.xml": "<pnr><PNRid>4</PNRid></pnr>",
    "b/one.XML": "<pnr><PNRid>5</PNRid></pnr>",
    "b/bad.xml": "<pnr><PNRid>6</pnr>",
    "c/deep/one.xml": "<pnr><PNRid>7</PNRid></pnr>",
}


def write(root: str) -> None:
    for name, text in FILES.items():
        path = Path(root, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)


def test_plain_paths_are_on_the_default_file_system(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    try:
        conf.set("fs.defaultFS", "hdfs://store:8020/")
        assert xfs.as_uri("/landing/x") == "hdfs://store:8020/landing/x"
        assert xfs.as_uri("x") == f"hdfs://store:8020/user/{spark.sparkContext.sparkUser()}/x"
        assert xfs.as_uri("file:///landing") == "file:///landing"
    finally:
        conf.set("fs.defaultFS", before)
    assert xfs.as_uri("/landing/x") == "file:///landing/x"


def test_pattern_regex():
    def matches(pattern, text):
        return re.fullmatch(pattern_regex(pattern), text) is not None

    assert matches("P{07,08}*/?.xml", "P08_x/a.xml")
    assert not matches("P{07,08}*/?.xml", "P09/a.xml")
    assert not matches("*.xml", "a/b.xml") and not matches("*.xml", "a.xmlx") and not matches("a.b", "axb")
    assert matches("a,b}", "a,b}")


def test_matching_files_are_read_once(spark, scratch):
    write(f"{scratch}/in")
    patterns = [f"{scratch}/in/{{a,b}}/*.xml", f"{scratch}/in/a/_*"]
    for order in (patterns, patterns[::-1]):
        recs = jobs.read_matching(spark, order, f"{scratch}/staging").select("path", "position", "record.PNRid")
        got = sorted((r.path.split("/in/")[1], r.position, r.PNRid) for r in recs.collect())
        assert got == [("a/_two +x.xml", 1, "2"), ("a/_two +x.xml", 2, "007"), ("a/one.xml", 1, "1"), ("b/one.xml", 1, "4")]
    quarantined = spark.read.json(f"{scratch}/staging/*/quarantine").distinct().collect()
    assert [r.path.split("/in/")[1] for r in quarantined] == ["b/bad.xml"]
    assert match_files(spark, []).isEmpty()


def test_lookup_in_a_pattern_of_folders(spark, scratch):
    write(f"{scratch}/in")
    found = jobs.lookup_records(spark, f"{scratch}/in/*", ["7", "4"]).collect()
    assert sorted((r.PNRid, r.file.split("/in/")[1]) for r in found) == [(4, "b/one.xml"), (7, "a/_two +x.xml"), (7, "c/deep/one.xml")]
