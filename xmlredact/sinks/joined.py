"""Large documents, plain or in ZIP archives, that many tasks write together.

Each task writes a part of a document: its share of the records as plain text, as a run of
complete deflate blocks, or both.  Deflate blocks that end on a whole byte can stand one
after the other, so an archive's only entry is joined from parts as bytes, with a checksum
that follows from theirs.  On a file system that every task has mounted, parts are copied to
their places in the document side by side, so no task reads a document as a whole.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from xmlredact.sources import fs as xfs
from xmlredact.sources.batches import slices
from xmlredact.sources.zip_pieces import MOST_PIECES, PIECE, PIECES_FIELD, joined

PART_SCHEMA = "document string, part int, number int, file string, records bigint, size bigint, packed bigint, crc bigint"
MANIFEST_SCHEMA = "document string, records bigint, made array<struct<name string, file string>>, copies array<struct<source string, target string, place bigint, size bigint>>"
_PART_ARROW = pa.schema([("document", pa.string()), ("part", pa.int32()), ("number", pa.int32()), ("file", pa.string())] + [(n, pa.int64()) for n in ("records", "size", "packed", "crc")])
_MADE_ARROW = pa.struct([("name", pa.string()), ("file", pa.string())])
_COPY_ARROW = pa.struct([("source", pa.string()), ("target", pa.string()), ("place", pa.int64()), ("size", pa.int64())])
_MANIFEST_ARROW = pa.schema([("document", pa.string()), ("records", pa.int64()), ("made", pa.list_(_MADE_ARROW)), ("copies", pa.list_(_COPY_ARROW))])
_COPY_BYTES = 8 << 20
#: Plain text of a part, after which the next record begins another one.
PART_BYTES = 64 << 20


def deflated(data: bytes, last: bool = False) -> bytes:
    """Deflate blocks that end on a whole byte; ``last`` marks the end of the entry."""
    packer = zlib.compressobj(wbits=-15)
    return packer.compress(data) + packer.flush(zlib.Z_FINISH if last else zlib.Z_FULL_FLUSH)


class _Part:
    """One task's share of one document, or a piece of it."""

    def __init__(self, fs, folder: str, document: str, number: int, zipped: bool, plain: bool):
        self.document, self.number, self.file = document, number, f"part-{uuid.uuid4().hex}"
        self.records = self.size = self.packed = self.crc = 0
        self._packer = zlib.compressobj(wbits=-15) if zipped else None
        self._zipped = fs.open_output_stream(f"{folder}/{self.file}.deflate") if zipped else None
        self._plain = fs.open_output_stream(f"{folder}/{self.file}.xml") if plain else None

    def _pack(self, data: bytes) -> None:
        self._zipped.write(data)
        self.packed += len(data)

    def add(self, record: bytes) -> None:
        self.records, self.size = self.records + 1, self.size + len(record)
        if self._plain:
            self._plain.write(record)
        if self._zipped:
            self.crc = zlib.crc32(record, self.crc)
            self._pack(self._packer.compress(record))

    def close(self) -> tuple:
        if self._zipped:
            self._pack(self._packer.flush(zlib.Z_FULL_FLUSH))
            self._zipped.close()
        if self._plain:
            self._plain.close()
        return self.document, TaskContext.get().partitionId(), self.number, self.file, self.records, self.size, self.packed, self.crc


def _part_writer(folder: str, zipped: bool, plain: bool, part_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, inside = xfs.resolve(folder)
        part, done = None, []
        for batch in slices(batches, "xml"):
            for document, xml in zip(batch.column("document").to_pylist(), batch.column("xml").to_pylist()):
                if part is None or part.document != document or part.size >= part_bytes:
                    if part:
                        done.append(part.close())
                    part = _Part(fs, inside, document, len(done), zipped, plain)
                part.add(xml.encode("utf-8") + b"\n")
        if part:
            done.append(part.close())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), _PART_ARROW.types)] if done else [pa.array([], t) for t in _PART_ARROW.types], schema=_PART_ARROW)

    return run


def write_parts(records: DataFrame, folder: str, zipped: bool, plain: bool, part_bytes: int = PART_BYTES) -> DataFrame:
    """Write ``document, xml`` rows as parts in ``folder``; return the parts, of about ``part_bytes`` at most.

    Records stay in the order of their partitions, and of the rows in each.  The rows of a
    document have to follow each other within a partition.
    """
    manifest = xfs.join(folder, "parts")
    records.select("document", "xml").mapInArrow(_part_writer(folder, zipped, plain, part_bytes), PART_SCHEMA).write.parquet(manifest)
    return records.sparkSession.read.schema(PART_SCHEMA).parquet(manifest)


def zip_frame(entry: str, pieces: list[tuple[int, int, int]]) -> tuple[bytes, bytes]:
    """What stands before and after the packed data of an archive with one entry.

    ``pieces`` are runs of deflate blocks that can be unpacked on their own: packed size, size and
    checksum of each.  The directory notes them, which other programs skip.  Sizes are always in
    the fields of 64 bits, so that they have no limit.
    """
    each = -(-len(pieces) // MOST_PIECES)
    pieces = [reduce(joined, pieces[i : i + each]) for i in range(0, len(pieces), each)]
    packed, size, crc = reduce(joined, pieces)
    index = struct.pack("<2H", PIECES_FIELD, struct.calcsize(PIECE) * len(pieces)) + b"".join(struct.pack(PIECE, *p) for p in pieces)
    name, wide, deflate, utf8, day = entry.encode("utf-8"), 0xFFFFFFFF, 8, 0x0800, 0x21  # 1 January 1980
    common = struct.pack("<5H3L", 45, utf8, deflate, 0, day, crc, wide, wide)
    head = b"PK\3\4" + common + struct.pack("<2H", len(name), 20) + name + struct.pack("<2H2Q", 1, 16, size, packed)
    unix, readable = 3 << 8 | 45, 0o100644 << 16
    directory = b"PK\1\2" + struct.pack("<H", unix) + common + struct.pack("<5H2L", len(name), 28 + len(index), 0, 0, 0, readable, wide)
    directory += name + struct.pack("<2H3Q", 1, 24, size, packed, 0) + index
    start = len(head) + packed
    end = b"PK\6\6" + struct.pack("<Q2H2L4Q", 44, unix, 45, 0, 0, 1, 1, len(directory), start)
    end += b"PK\6\7" + struct.pack("<LQL", 0, start + len(directory), 1)
    end += b"PK\5\6" + struct.pack("<4H2LH", 0, 0, 0xFFFF, 0xFFFF, wide, wide, 0)
    return head, directory + end


def _copy(fs, paths: list[str], out) -> None:
    for path in paths:
        with fs.open_input_stream(path) as part:
            while data := part.read(_COPY_BYTES):
                out.write(data)


def _copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            with open(row["source"], "rb") as part, open(row["target"], "r+b") as out:
                out.seek(row["place"])
                while data := part.read(_COPY_BYTES):
                    out.write(data)
        yield batch.select(["size"])


def join_parts(documents: DataFrame, parts: DataFrame, folder: str, head: bytes, tail: bytes, part_bytes: int = PART_BYTES) -> list[Row]:
    """Join the parts of each of ``documents`` between ``head`` and ``tail``; return ``document, records, made``.

    ``documents`` has a unique ``document``; ``archive`` and ``entry``, the archive to write and the
    name in it; and ``plain``, the plain file to write.  Null writes nothing.  A document without
    parts is written without records.  ``made`` has the ``name`` of each and the ``file`` that holds
    it, both below ``folder``.

    On a mounted file system, one task lays out a document of more than ``part_bytes`` and many copy
    parts to their places.  Other stores take a file only from one writer, so there one task copies
    all parts of a document.
    """
    in_places = isinstance(xfs.resolve(folder)[0], pafs.LocalFileSystem)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, inside = xfs.resolve(folder)

        def write(name: str, first: bytes, kind: str, own: list[dict], last: bytes, made: list, copies: list) -> None:
            file = f"joined-{uuid.uuid4().hex}"
            made.append({"name": name, "file": file})
            sources, sizes = [f"{inside}/{p['file']}.{kind}" for p in own], [p["size" if kind == "xml" else "packed"] for p in own]
            if not in_places or sum(sizes) <= part_bytes:
                with fs.open_output_stream(f"{inside}/{file}") as out:
                    out.write(first)
                    _copy(fs, sources, out)
                    out.write(last)
                return
            place = len(first)
            for source, size in zip(sources, sizes):
                copies.append({"source": source, "target": f"{inside}/{file}", "place": place, "size": size})
                place += size
            with open(f"{inside}/{file}", "wb") as out:
                out.write(first)
                out.seek(place)
                out.write(last)

        for batch in batches:
            for row in batch.to_pylist():
                own, made, copies = row["parts"] or [], [], []
                if row["plain"]:
                    write(row["plain"], head, "xml", own, tail, made, copies)
                if row["archive"]:
                    first, last = deflated(head), deflated(tail, last=True)
                    pieces = [(len(first), len(head), zlib.crc32(head)), *((p["packed"], p["size"], p["crc"]) for p in own), (len(last), len(tail), zlib.crc32(tail))]
                    before, after = zip_frame(row["entry"], pieces)
                    write(row["archive"], before + first, "deflate", own, last + after, made, copies)
                done = {"document": row["document"], "records": sum(p["records"] for p in own), "made": made, "copies": copies}
                yield pa.RecordBatch.from_pylist([done], schema=_MANIFEST_ARROW)

    # a part is a short row, and has up to 64 MB of a document
    own = parts.groupBy("document").agg(F.sort_array(F.collect_list(F.struct("part", "number", "file", "records", "size", "packed", "crc"))).alias("parts"))
    plan = documents.join(own, "document", "left").select("document", "archive", "entry", "plain", "parts")
    manifest, spark = xfs.join(folder, "manifest"), documents.sparkSession
    tasks = spark.sparkContext.defaultParallelism
    plan.repartition(tasks, "document").mapInArrow(run, MANIFEST_SCHEMA).write.parquet(manifest)
    layout = spark.read.schema(MANIFEST_SCHEMA).parquet(manifest)
    copies = layout.select(F.explode("copies").alias("c")).select("c.*")
    size = F.aggregate("copies", F.lit(0).cast("bigint"), lambda total, c: total + c.size)
    made = layout.select("document", "records", "made", F.size("copies").alias("copies"), size.alias("size")).collect()
    if many := sum(r.copies for r in made):
        tasks = max(tasks, sum(r.size for r in made) // part_bytes)
        copies.repartition(min(many, tasks)).mapInArrow(_copy_parts, "size bigint").agg(F.sum("size")).collect()
    return made


def write_documents(
    records: DataFrame,
    out_dir: str,
    head: bytes,
    tail: bytes,
    plain: Callable[[str], str] | None = None,
    archive: Callable[[str], str] | None = None,
    entry: str = "merged.xml",
    always: Iterable[str] = (),
    part_bytes: int = PART_BYTES,
) -> dict[str, int]:
    """Write ``document, xml`` rows as one file for each document; return the records of each.

    ``plain`` and ``archive`` name a document's files below ``out_dir``; what is left out is not
    written.  An archive holds its document as ``entry``.  Documents of ``always`` are written even
    without records.  See ``write_parts`` for the order of rows.

    Tasks write and join parts of about ``part_bytes`` of plain text.

    Files are moved into place, over earlier ones, after all of them are complete.
    """
    spark, out_uri = records.sparkSession, xfs.as_uri(out_dir)
    run_dir = xfs.fresh_dir(out_uri, ".joined")
    parts = write_parts(records, run_dir, zipped=archive is not None, plain=plain is not None, part_bytes=part_bytes)
    # one row for each file that is moved below
    keys = sorted({*always, *(r.document for r in parts.select("document").distinct().collect())})
    rows = [(k, archive and archive(k), entry, plain and plain(k)) for k in keys]
    documents = spark.createDataFrame(rows, "document string, archive string, entry string, plain string")
    written = join_parts(documents, parts, run_dir, head, tail, part_bytes)
    for made in (m for r in written for m in r.made):
        xfs.replace_file(xfs.join(run_dir, made.file), xfs.join(out_uri, made.name))
    xfs.remove_own_dir(run_dir)
    return {r.document: r.records for r in written}
