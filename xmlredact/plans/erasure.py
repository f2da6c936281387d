"""Erase bookings from archives and leave everything else in them as it was.

Documents are neither parsed into fields nor written anew: the bytes of a record are cut out,
all others are copied.  One pass over the entries finds where records lie and whose they are; a
join, which may have any number of ids to erase, decides what to cut; a second pass copies each
archive without it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import BinaryIO
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xmlredact.plans.jobs import catalog_archives, quarantine_report
from xmlredact.plans.staging import materialize
from xmlredact.sinks.rewritten import rewrite_archives
from xmlredact.sources import fs as xfs
from xmlredact.sources.archives import archive_status, file_entries, open_zip
from xmlredact.sources.documents import local_name

_PIECE = 1 << 20
SPANS = "well_formed boolean, spans array<struct<start: long, stop: long, is_root: boolean, keys: array<string>>>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("is_root", pa.bool_()), ("keys", pa.list_(pa.string()))]))


class RecordSpans:
    """Where the records of a document begin and end, in bytes, and the text of their key elements.

    Records are the root if it is named ``row_tag``, or the children of that name of a root named
    ``row_tag + "s"``.  The document is read in pieces and in its own encoding.
    """

    def __init__(self, row_tag: str, key: str):
        self._row_tag, self._key = row_tag, key.lower()
        self._depth, self._level, self._text = 0, None, None
        self._closed = False
        self.spans: list[dict] = []
        self._parser = parser = expat.ParserCreate()
        parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = self._start, self._end, self._chars
        parser.DefaultHandlerExpand = self._other

    def _other(self, _data: str = "") -> None:
        """A record ends where anything begins after its end tag."""
        if self._closed:
            self.spans[-1]["stop"], self._closed = self._parser.CurrentByteIndex, False

    def _start(self, name: str, _attributes: dict) -> None:
        self._other()
        name = local_name(name)
        if self._depth == 0:
            self._level = {self._row_tag: 0, self._row_tag + "s": 1}.get(name)
        if self._depth == self._level and name == self._row_tag:
            self.spans.append({"start": self._parser.CurrentByteIndex, "stop": None, "is_root": self._level == 0, "keys": []})
        elif self._level is not None and self.spans and self._depth == self._level + 1 and name.lower() == self._key:
            self._text = []
        self._depth += 1

    def _chars(self, data: str) -> None:
        self._other()
        if self._text is not None:
            self._text.append(data)

    def _end(self, name: str) -> None:
        self._other()
        self._depth -= 1
        if self._text is not None and self._depth == self._level + 1:
            self.spans[-1]["keys"].append("".join(self._text))
            self._text = None
        self._closed = self._depth == self._level and local_name(name) == self._row_tag

    def read(self, document: BinaryIO) -> list[dict] | None:
        """All spans, or none if the document is not well-formed."""
        size = 0
        try:
            while data := document.read(_PIECE):
                self._parser.Parse(data, False)
                size += len(data)
            self._parser.Parse(b"", True)
        except (expat.ExpatError, LookupError, ValueError):
            return None
        if self._closed:
            self.spans[-1]["stop"] = size
        return self.spans


def record_spans(entries: DataFrame, row_tag: str, key: str) -> DataFrame:
    """``archive_path``, ``number``, ``well_formed`` and ``spans`` of each entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path, number in zip(batch.column("archive_path").to_pylist(), batch.column("number").to_pylist()):
                with open_zip(path) as archive, archive.open(archive.infolist()[number]) as document:
                    found.append(RecordSpans(row_tag, key).read(document))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f is not None for f in found]), pa.array(found, _SPANS)], ["archive_path", "number", "well_formed", "spans"]
            )

    tasks = entries.sparkSession.sparkContext.defaultParallelism
    spread = entries.select("archive_path", "number").repartition(tasks, "archive_path", "number")
    return spread.mapInArrow(run, f"archive_path string, number long, {SPANS}")


def _pieces(source: BinaryIO, size: float = math.inf) -> Iterator[bytes]:
    while size > 0 and (data := source.read(min(_PIECE, size))):
        yield data
        size -= len(data)


def copy_without(source: BinaryIO, target: BinaryIO, cuts: list[tuple[int, int]]) -> None:
    """Copy all bytes but those of ``cuts``, which are in order and apart."""
    at = 0
    for start, stop in cuts:
        target.writelines(_pieces(source, start - at))
        at = source.seek(stop)
    target.writelines(_pieces(source))


def survey_archives(spark: SparkSession, landing: str, run_dir: str, row_tag: str, key: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Look through all archives of ``landing`` and list in ``run_dir/quarantine`` what can't be rewritten.

    Returns the spans of records in each entry, the entries' names, and the readable archives
    (``archive_path``, ``name``) with the numbers of their ``malformed`` documents.
    """
    catalog = catalog_archives(spark, landing, run_dir)
    entries = file_entries(catalog)
    found = materialize(record_spans(entries.filter("not unsafe"), row_tag, key), xfs.join(run_dir, "spans"))
    names = entries.select("archive_path", "number", "archive", "entry", "unsafe")
    checked = found.join(names, ["archive_path", "number"]).withColumn("path", F.concat_ws("!/", "archive_path", "entry"))
    quarantine_report(catalog, checked).write.mode("overwrite").json(xfs.join(run_dir, "quarantine"))
    malformed = found.filter("not well_formed").groupBy("archive_path").agg(F.collect_list("number").alias("malformed"))
    readable = archive_status(catalog).filter("readable").select("archive_path", F.col("archive").alias("name"))
    return found, names, readable.join(malformed, "archive_path", "left")


def erase_records(spark: SparkSession, landing: str, output: str, staging: str, erased: DataFrame, row_tag: str = "pnr", key: str = "PNRid") -> DataFrame:
    """Write every archive of ``landing`` into ``output``, without the records of erased bookings.

    ``erased`` has one column, the ids to erase as whole numbers.  A record goes if the text of a
    ``key`` child, read as a whole number, is one of them; names match ignoring case.  All other
    bytes of a document stay, and entries keep their names, times and order.  A document whose
    root is an erased record becomes an empty ``<row_tag>s``.  A second run changes nothing.

    Damaged archives, entries with unsafe names and malformed documents are not written; they are
    listed in ``quarantine`` in a new folder below ``staging``.  Archives are moved into place,
    over earlier ones, after all are complete.  Returns the erased records: ``archive``, ``entry``,
    ``start`` and ``stop``.
    """
    run_dir = xfs.fresh_dir(staging, "erase")
    found, names, archives = survey_archives(spark, landing, run_dir, row_tag, key)
    ids = erased.select(F.col(erased.columns[0]).cast("long").alias("id")).distinct()
    spans = found.select("archive_path", "number", F.explode("spans").alias("span")).select("archive_path", "number", "span.*")
    keyed = spans.withColumn("id", F.explode("keys")).withColumn("id", F.col("id").try_cast("long"))
    hit = keyed.join(ids, "id", "left_semi").drop("keys", "id").distinct()
    hit = materialize(hit, xfs.join(run_dir, "erased"))

    # an archive's records are no more than its own documents hold
    cuts = hit.groupBy("archive_path").agg(F.collect_list(F.struct("number", "start", "stop", "is_root")).alias("edits"))
    empty = f"<{row_tag}s></{row_tag}s>".encode()

    def cut(source: BinaryIO, target: BinaryIO, edits: list[dict]) -> None:
        if any(e["is_root"] for e in edits):
            target.write(empty)  # a document needs a root
        else:
            copy_without(source, target, sorted((e["start"], e["stop"]) for e in edits))

    rewrite_archives(archives.join(cuts, "archive_path", "left"), output, cut)
    return hit.join(names, ["archive_path", "number"]).select("archive", "entry", "start", "stop")
