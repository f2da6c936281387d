"""The records of XML documents that are too large for one task.

Tasks take byte ranges of a document and find the borders of records themselves.  A range may
start inside a record, a comment, a CDATA section or a processing instruction, where a tag is
no tag.  A first pass therefore notes for each range what it does to either of these states;
from the start of the document on, this gives the state in which each range begins.  A second
pass cuts out the records that begin in each range.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from xmlredact.sources import fs as xfs

#: Bytes of a document that one task takes.
SPLIT_BYTES = 64 << 20
#: Bytes read beyond a range at first, for what begins in it and ends later.
BEYOND = 64 << 10

#: States of a place in a document: ordinary text, or a section that a certain mark ends.
TEXT, COMMENT, CDATA, INSTRUCTION = range(4)
BEGINS = {b"<!--": COMMENT, b"<![CDATA[": CDATA, b"<?": INSTRUCTION}
ENDS = {COMMENT: b"-->", CDATA: b"]]>", INSTRUCTION: b"?>"}


class Root(NamedTuple):
    name: str
    attributes: dict[str, str]
    encoding: str


def root_of(uri: str) -> Root:
    """Name, attributes and encoding of a document, from its beginning.

    Raises ``ValueError`` for a document that can't be read in ranges: one that has no root,
    declares entities of its own, or has an encoding in which ASCII characters aren't single bytes.
    """
    found: list[Root] = []
    encoding, entities = ["utf-8"], []
    parser = expat.ParserCreate()
    parser.XmlDeclHandler = lambda _version, named, _standalone: encoding.append(named or "utf-8")
    parser.EntityDeclHandler = lambda *definition: entities.append(definition)
    parser.StartElementHandler = lambda name, attributes: found or found.append(Root(name, attributes, encoding[-1]))
    fs, path = xfs.resolve(uri)
    with fs.open_input_stream(path) as data:
        while not found and (piece := data.read(BEYOND)):
            if piece[:2] in (b"\xff\xfe", b"\xfe\xff"):
                raise ValueError(f"{uri} is in UTF-16, which can't be read in ranges")
            try:
                parser.Parse(piece, False)
            except expat.ExpatError as error:
                if not found:
                    raise ValueError(f"{uri} is not well-formed: {error}") from error
    if not found or entities:
        raise ValueError(f"{uri} {'declares entities of its own' if entities else 'has no root element'}")
    return found[0]


def tag_pattern(tag: str) -> re.Pattern[bytes]:
    """Marks that begin a section, and the tags of ``tag`` elements.  ``cut`` is a tag whose end is not read yet."""
    name = re.escape(tag.encode("utf-8"))
    # one "<" in front of all, so that the search skips to the next
    return re.compile(
        rb"<(?:!--|!\[CDATA\[|\?|(?P<end>/" + name + rb"\s*>)|(?P<start>" + name + rb"(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*>)|(?P<cut>" + name + rb"(?=[\s/>])))"
    )


def read_range(file, start: int, stop: int) -> bytes:
    """The bytes between two places of a file, and some after them for what ends there."""
    return file.read_at(stop - start + BEYOND, start)


class RangeScan:
    """The part of a document between two places, entered in a known state.

    ``depth`` counts the open elements of the tag.  ``data`` saves a read where scans share what
    ``read_range`` gave.  Iteration gives the place and bytes of each
    such element that begins in the range and is not inside of another; afterwards, ``state`` and
    ``depth`` are those at the end of the range.
    """

    def __init__(self, file, start: int, stop: int, pattern: re.Pattern[bytes], state: int = TEXT, depth: int = 0, data: bytes | None = None):
        self._file, self._start, self._size, self._pattern = file, start, stop - start, pattern
        self.state, self.depth = state, depth
        self._data = read_range(file, start, stop) if data is None else data

    def _read_on(self) -> None:
        more = self._file.read_at(max(BEYOND, len(self._data)), self._start + len(self._data))
        if not more:
            raise ValueError(f"the document ends within the record at byte {self._start}, or one after it")
        self._data += more

    def __iter__(self) -> Iterator[tuple[int, bytes]]:
        at, begun = 0, None
        while True:
            if self.state:
                mark = ENDS[self.state]
                found = self._data.find(mark, at)
                place, after = found, found + len(mark)
            else:
                match = self._pattern.search(self._data, at)
                place, after = match.span() if match else (-1, -1)
            if begun is None and not 0 <= place < self._size:
                return
            if place < 0 or not self.state and match.lastgroup == "cut":
                self._read_on()
                continue
            at = after
            if self.state:
                self.state = TEXT
            elif match.lastgroup is None:
                self.state = BEGINS[match[0]]
            elif match.lastgroup == "end":
                self.depth -= 1
                if begun is not None and self.depth == 0:
                    yield self._start + begun, self._data[begun:after]
                    begun = None
            elif match[0].endswith(b"/>"):
                if self.depth == 0:
                    yield self._start + place, match[0]
            else:
                begun = place if self.depth == 0 else begun
                self.depth += 1


def _tasks(rows: list[tuple], most: int) -> list[list[tuple]]:
    """Ranges (``path, start, stop, ...``) in groups of neighbours that have at most ``most`` bytes, or one range."""
    groups, held = [], most
    for row in rows:
        size = row[2] - row[1]
        if held + size > most:
            groups.append([])
            held = 0
        groups[-1].append(row)
        held += size
    return groups


def _ranges(spark: SparkSession, rows: list[tuple], schema: str, split_bytes: int) -> DataFrame:
    """The ranges as rows, each group of ``_tasks`` in a partition of its own."""
    total = sum(row[2] - row[1] for row in rows)
    groups = _tasks(rows, min(split_bytes, total // spark.sparkContext.defaultParallelism + 1))
    dealt = spark.sparkContext.parallelize(groups, max(1, len(groups)))
    return spark.createDataFrame(dealt.flatMap(list), schema)


def _range_effects(ranges: DataFrame, tag: str) -> dict[tuple[str, int], list[list[int]]]:
    """For each range, the state at its end and the change of depth, by the state at its start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = tag_pattern(tag)
        for batch in batches:
            effects = []
            for path, start, stop in zip(*(batch.column(c).to_pylist() for c in ("path", "start", "stop"))):
                fs, name = xfs.resolve(path)
                with fs.open_input_file(name) as file:
                    data = read_range(file, start, stop)
                    # so deep that no record can begin: only the change counts
                    scans = [RangeScan(file, start, stop, pattern, state, 1 << 40, data) for state in range(4)]
                    for scan in scans:
                        for _ in scan:
                            pass
                effects.append([[s.state, s.depth - (1 << 40)] for s in scans])
            yield pa.RecordBatch.from_arrays([batch.column("path"), batch.column("start"), pa.array(effects, pa.list_(pa.list_(pa.int64())))], ["path", "start", "effects"])

    # one short row for each range
    return {(r.path, r.start): r.effects for r in ranges.mapInArrow(run, "path string, start long, effects array<array<long>>").collect()}


def _closed(uri: str, size: int, root: Root) -> bool:
    """Whether the document ends with its root's end tag, but for comments and white space."""
    fs, path = xfs.resolve(uri)
    with fs.open_input_file(path) as file:
        tail = file.read_at(min(size, BEYOND), max(0, size - BEYOND))
    name = re.escape(root.name.encode(root.encoding))
    return re.search(rb"(</" + name + rb"\s*>|<" + name + rb"[^<>]*/>)(\s|<!--((?!-->).)*-->|<\?((?!\?>).)*\?>)*\Z", tail, re.DOTALL) is not None


def read_large_documents(spark: SparkSession, uris: Iterable[str], row_tag: str = "pnr", split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """``path``, ``offset`` and ``xml`` of every ``row_tag`` element of some documents of any size.

    An element inside of another one of the same name is part of that.  ``offset`` is its first
    byte, so it gives the order of records.  Memory is needed for a range and the longest record.
    Raises ``ValueError`` for a document that is cut short or can't be read in ranges (``root_of``).
    """
    documents = []
    for uri in map(xfs.as_uri, uris):
        fs, path = xfs.resolve(uri)
        documents.append((uri, fs.get_file_info(path).size, root_of(uri)))
    cuts = [(uri, start, min(start + split_bytes, size)) for uri, size, _ in documents for start in range(0, size, split_bytes)]
    schema = "path string, start long, stop long"
    effects = _range_effects(_ranges(spark, cuts, schema, split_bytes), row_tag) if cuts else {}
    plan = []
    for uri, size, root in documents:
        state, depth = TEXT, 0
        for start in range(0, size, split_bytes):
            plan.append((uri, start, min(start + split_bytes, size), state, depth, root.encoding))
            state, change = effects[uri, start][state]
            depth += change
        if state != TEXT or depth or not _closed(uri, size, root):
            raise ValueError(f"{uri} is cut short")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = tag_pattern(row_tag)

        def batch_of(path: str, rows: list[tuple[int, str]]) -> pa.RecordBatch:
            offsets, texts = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array([path] * len(rows)), pa.array(offsets, pa.int64()), pa.array(texts, pa.string())], ["path", "offset", "xml"])

        for batch in batches:
            for row in batch.to_pylist():
                fs, name = xfs.resolve(row["path"])
                with fs.open_input_file(name) as file:
                    rows, held = [], 0
                    for offset, data in RangeScan(file, row["start"], row["stop"], pattern, row["state"], row["depth"]):
                        rows.append((offset, data.decode(row["encoding"])))
                        held += len(data)
                        if held >= 4 << 20:
                            yield batch_of(row["path"], rows)
                            rows, held = [], 0
                    if rows:
                        yield batch_of(row["path"], rows)

    return _ranges(spark, plan, f"{schema}, state int, depth long, encoding string", split_bytes).mapInArrow(run, "path string, offset long, xml string")
