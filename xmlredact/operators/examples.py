"""Few records that show every two structural traits which occur together in any record."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from xml.parsers import expat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xmlredact.sources.documents import local_name

#: Records that each task offers at once.
OFFERED = 64
_TRAITS = pa.schema([("path", pa.string()), ("position", pa.int32()), ("traits", pa.list_(pa.string()))])
_OFFERS = pa.schema([("path", pa.string()), ("position", pa.int32()), ("traits", pa.list_(pa.string())), ("gain", pa.int64())])


def document_traits(text: str | None, row_tag: str) -> list[list[str]] | None:
    """The sorted traits of each record of a document, none if it is malformed.

    A trait is ``empty``, ``filled`` or ``repeated`` with an element's path below the record, in
    lower case: the element has neither child elements nor text, it has either, or its parent has
    two of them.
    """
    records: list[set[str]] = []
    open_elements: list[dict] = []  # path below the record, names of children, whether filled
    level = None

    def start(name: str, _attributes: dict) -> None:
        nonlocal level
        depth = len(open_elements)
        if depth == 0:
            level = {row_tag: 0, row_tag + "s": 1}.get(local_name(name))
        else:
            open_elements[-1]["filled"] = True
        path = None
        if depth == level and local_name(name) == row_tag:
            records.append(set())
            path = ""
        elif depth and open_elements[-1]["path"] is not None:
            above = open_elements[-1]
            path = f"{above['path']}/{name.lower()}"
            if path in above["children"]:
                records[-1].add(f"repeated {path}")
            above["children"].add(path)
        open_elements.append({"path": path, "children": set(), "filled": False})

    def end(_name: str) -> None:
        done = open_elements.pop()
        if done["path"]:
            records[-1].add(f"{'filled' if done['filled'] else 'empty'} {done['path']}")

    def chars(data: str) -> None:
        if data.strip(" \t\r\n"):
            open_elements[-1]["filled"] = True

    parser = expat.ParserCreate("utf-8")
    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, chars
    try:
        parser.Parse((text or "").encode("utf-8"), True)
    except expat.ExpatError:
        return None
    return [sorted(r) for r in records]


def record_traits(docs: DataFrame, row_tag: str) -> DataFrame:
    """``path``, ``position`` and ``traits`` of each record; one row without a position for a malformed document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path, text in zip(batch.column("path").to_pylist(), batch.column("xml").to_pylist()):
                found = document_traits(text, row_tag)
                rows += [(path, None, None)] if found is None else [(path, n, traits) for n, traits in enumerate(found, 1)]
            yield pa.RecordBatch.from_pylist([dict(zip(_TRAITS.names, r)) for r in rows], _TRAITS)

    return docs.select("path", "xml").mapInArrow(run, "path string, position int, traits array<string>")


class _Pairs:
    """Which pairs of traits are still to be shown.  Paths that a record lacks count as traits too."""

    def __init__(self, paths: list[str]):
        self._paths = paths
        self._number = {f"{kind} {path}": n for n, (path, kind) in enumerate((p, k) for p in paths for k in ("absent", "empty", "filled", "repeated"))}
        self._missing = ~np.eye(len(self._number), dtype=bool)

    def _places(self, traits: list[str]) -> tuple:
        present = {t.split(" ", 1)[1] for t in traits}
        numbers = [self._number[t] for t in traits] + [self._number[f"absent {p}"] for p in self._paths if p not in present]
        return np.ix_(numbers, numbers)

    def gain(self, traits: list[str]) -> int:
        return int(np.count_nonzero(self._missing[self._places(traits)])) // 2

    def show(self, traits: list[str]) -> None:
        self._missing[self._places(traits)] = False


def _order(row: dict) -> tuple:
    return -row["gain"], row["path"], row["position"]


def _offers(kinds: DataFrame, pairs: _Pairs, offered: int) -> list[dict]:
    """The best records of each task, and for each task the gain that none of its others exceeds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[dict] = []
        for batch in batches:
            rows = [row | {"gain": pairs.gain(row["traits"])} for row in batch.to_pylist()]
            best = heapq.nsmallest(offered + 1, best + [r for r in rows if r["gain"]], key=_order)
        if len(best) > offered:
            best[-1] = {"gain": best[-1]["gain"]}  # only a bound
        yield pa.RecordBatch.from_pylist(best, _OFFERS)

    found = kinds.mapInArrow(run, "path string, position int, traits array<string>, gain long")
    return [row.asDict() for row in found.collect()]


def example_records(traits: DataFrame, offered: int = OFFERED) -> list[tuple[int, str, int, int]]:
    """``(rank, path, position, new_pairs)`` of the records taken, in order.

    Each is the record with the most pairs of traits that none before it shows; of equal ones that
    with the least path, then position.  It ends when no pair is missing.

    ``traits`` comes from ``record_traits`` and should be written, as each round reads it.  Records
    of equal traits are represented by the first.  Gains only shrink, so the driver goes on with
    the best records that tasks have offered until another could be as good; it never holds more
    than these and the pairs of traits, whose number depends on the schema alone.
    """
    paths = traits.select(F.explode("traits").alias("t")).select(F.substring_index("t", " ", -1).alias("p")).distinct()
    pairs = _Pairs(sorted(r.p for r in paths.collect()))
    kinds = traits.filter("position is not null").groupBy("traits").agg(F.min(F.struct("path", "position")).alias("first"))
    kinds = kinds.select("first.path", "first.position", "traits").checkpoint()
    taken: list[tuple[int, str, int, int]] = []
    while rows := _offers(kinds, pairs, offered):
        bound = max((r["gain"] for r in rows if r["path"] is None), default=0)
        rows = [r for r in rows if r["path"] is not None]
        fresh = True
        while rows:
            best = min(rows, key=_order)
            if not best["gain"] or (best["gain"] <= bound and not fresh):
                break
            taken.append((len(taken) + 1, best["path"], best["position"], best["gain"]))
            pairs.show(best["traits"])
            rows = [r | {"gain": pairs.gain(r["traits"])} for r in rows]
            fresh = False
    return taken
