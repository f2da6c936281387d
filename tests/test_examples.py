"""Few records show all pairs of traits.  All records are made up for the test."""

from __future__ import annotations

import itertools
import random
import xml.etree.ElementTree as ET

import pytest

from xmlredact.operators.examples import example_records, record_traits
from xmlredact.plans.examples import masked_examples


def _plain_traits(element, above=""):
    found, seen = set(), set()
    for child in element:
        path = f"{above}/{child.tag.lower()}"
        found.add(("filled" if len(child) or (child.text or "").strip(" \t\r\n") else "empty", path))
        if path in seen:
            found.add(("repeated", path))
        seen.add(path)
        found |= _plain_traits(child, path)
    return found


def _plain_choice(docs):
    records = {}
    for path, text in docs:
        try:
            root = ET.fromstring(text)
        except ET.ParseError:
            continue
        own = [root] if root.tag == "pnr" else [c for c in root if c.tag == "pnr"] if root.tag == "pnrs" else []
        records |= {(path, n): _plain_traits(r) for n, r in enumerate(own, 1)}
    paths = {p for traits in records.values() for _, p in traits}
    full = {k: t | {("absent", p) for p in paths - {p for _, p in t}} for k, t in records.items()}
    pairs = {k: set(itertools.combinations(sorted(t), 2)) for k, t in full.items()}
    taken, shown = [], set()
    while pairs:
        best = min(pairs, key=lambda k: (-len(pairs[k] - shown), k))
        if not pairs[best] - shown:
            break
        taken.append((len(taken) + 1, *best, len(pairs[best] - shown)))
        shown |= pairs[best]
    return taken


def _element(rng, depth):
    inside = "".join(_element(rng, depth + 1) for _ in range(rng.randrange(3))) if depth < 2 else ""
    name = rng.choice("abcA" if depth else "abcdefg")
    return f"<{name}>{inside}{rng.choice(['', ' ', '<![CDATA[x]]>', chr(160), '<!-- x -->'])}</{name}>"


@pytest.mark.parametrize("offered", [1, 3, 64])
def test_choice_equals_a_plain_one(spark, offered):
    rng = random.Random(3)
    docs = [("0.xml", "<pnr/>"), ("bad.xml", "<pnr><z/>"), ("none.xml", None), ("other.xml", "<x><pnr><y/></pnr></x>")]
    for n in range(60):
        records = ["<pnr>" + "".join(_element(rng, 0) for _ in range(rng.randrange(5))) + "</pnr>" for _ in range(1 + n % 3)]
        docs.append((f"{n % 7}é{n}.xml", records[0] if len(records) == 1 else f"<pnrs><q/>{''.join(records)}</pnrs>"))
    traits = record_traits(spark.createDataFrame(docs, "path string, xml string").repartition(5), "pnr")
    assert sorted(r.path for r in traits.filter("position is null").collect()) == ["bad.xml", "none.xml"]
    assert example_records(traits, offered) == _plain_choice([d for d in docs if d[1]])


def test_written_examples_are_masked(spark, tmp_path):
    docs = [("a.xml", "<pnrs><pnr><n>Ann</n></pnr><pnr><n>Bo</n></pnr></pnrs>"), ("b.xml", "<pnr><n/><m>1</m></pnr>"), ("c.xml", "<pnr>")]
    taken = masked_examples(spark.createDataFrame(docs, "path string, xml string"), str(tmp_path / "out"), str(tmp_path / "s"), "n")
    assert [tuple(r) for r in taken.orderBy("rank").collect()] == [(1, "a.xml", 1, 1), (2, "b.xml", 1, 1)]
    root = ET.parse(tmp_path / "out" / "merged.xml").getroot()
    assert root.tag == "pnrs" and sorted((r.findtext("n"), r.findtext("m")) for r in root) == [("", "1"), ("xxx", None)]
    assert [r.path for r in spark.read.json(str(tmp_path / "s" / "quarantine")).collect()] == ["c.xml"]
    empty = spark.createDataFrame([], "path string, xml string")
    assert masked_examples(empty, str(tmp_path / "out"), str(tmp_path / "s2"), "n").count() == 0
    assert len(ET.parse(tmp_path / "out" / "merged.xml").getroot()) == 0
