"""XML documents: reading files as text and checking them.

A *documents* DataFrame has one row per file with ``path`` and ``xml`` (its text).
It can come from a folder (``read_documents``), from a table that already holds the
text, or from freshly extracted archives.

Well-formedness is judged per document by the standard library's expat parser (a
conforming XML 1.0 checker) inside an Arrow UDF.  Spark's own XML
parser recovers from errors record by record, which would let a damaged document
contribute part of its records; the jobs quarantine such documents whole instead.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from xml.parsers import expat
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from xmlredact.sources import fs as xfs
from xmlredact.sources.batches import slices
from xmlredact.sources.files import list_files, match_files

_BATCH_BYTES = 8 << 20
# Text whose elements or check results a Python worker holds at a time.
_CHECK_BYTES = 1 << 20
_DECLARED_ENCODING = re.compile(rb"""<\?xml[^>]*?\sencoding\s*=\s*["']([A-Za-z][\w.-]*)["']""")

# How a document begins in these encodings, with a byte order mark or without.
_BEGINNINGS = {
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
    codecs.BOM_UTF8: "utf-8",
    b"<\0": "utf-16-le",
    b"\0<": "utf-16-be",
}

CHECK_TYPE = T.StructType(
    [
        T.StructField("well_formed", T.BooleanType()),
        T.StructField("root", T.StringType()),
        T.StructField("tags", T.MapType(T.StringType(), T.LongType())),
        T.StructField("expanded", T.StringType()),
    ]
)


def declared_encoding(data: bytes) -> str:
    """The encoding that a document names in its first line, else UTF-8."""
    declared = _DECLARED_ENCODING.match(data)
    return declared[1].decode("ascii") if declared else "utf-8"


def byte_encoding(beginning: bytes) -> str:
    """The encoding of a document's bytes from any place on; a byte order mark is a character of it."""
    return next((e for mark, e in _BEGINNINGS.items() if beginning.startswith(mark)), None) or declared_encoding(beginning)


def decode_document(data: bytes) -> str | None:
    """A document's text by its byte order mark or declared encoding, else as UTF-8.

    Null when the bytes are not valid in that encoding, or Python does not know it.
    """
    if data.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        encoding = "utf-16"
    elif data.startswith(codecs.BOM_UTF8):
        encoding = "utf-8-sig"
    else:
        encoding = declared_encoding(data)
    try:
        return data.decode(encoding)
    except (LookupError, ValueError):
        return None


def _read_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Batches are flushed by size, so many large files never sit in one batch.
    for batch in batches:
        first, texts, held = 0, [], 0
        for row, path in enumerate(batch.column("path").to_pylist(), 1):
            fs, p = xfs.resolve(path)
            with fs.open_input_stream(p) as fh:
                data = fh.read()
            texts.append(decode_document(data))
            held += len(data)
            if held >= _BATCH_BYTES or row == batch.num_rows:
                columns = [*batch.slice(first, len(texts)).columns, pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "xml"])
                first, texts, held = row, [], 0


def read_document_paths(paths: DataFrame, partitions: int | None = None) -> DataFrame:
    """Add ``xml``, the text of the file named in ``path``, reading in parallel tasks.

    The rows are spread round-robin over ``partitions`` tasks (default: four per
    core) before reading, so listings that arrive in few partitions still read in
    parallel.  A file that does not decode has a null ``xml`` and is judged malformed.
    """
    n = partitions or 4 * paths.sparkSession.sparkContext.defaultParallelism
    schema = T.StructType([*paths.schema.fields, T.StructField("xml", T.StringType())])
    return paths.repartition(n).mapInArrow(_read_paths, schema)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder`` (recursively, any name) as ``path, xml``.

    ``folder`` may be a pattern of files and folders, such as ``xml/*``.
    """
    pattern = any(c in folder for c in "*?{")
    files = match_files(spark, [folder], inside=True) if pattern else list_files(spark, folder, recursive=True)
    return read_document_paths(files.select("path"))


def local_name(name: str) -> str:
    return name.rsplit(":", 1)[-1]


class DocumentInspector:
    """Incremental well-formedness check that also counts root and root-child names.

    Feed the document's bytes in pieces (``feed``); after the final piece
    ``well_formed``, ``root`` and ``tags`` describe it.  Memory stays bounded by the
    parser's needs, not by the document's size.  ``encoding`` overrides the declared one.

    ``entities`` tells whether the document declares entities of its own.  One that refers
    to text outside of it counts as malformed, as that text is not at hand.
    """

    def __init__(self, encoding: str | None = None) -> None:
        self.depth = 0
        self.root: str | None = None
        self.tags: dict[str, int] = {}
        self.well_formed = True
        self.entities = False
        self._parser = expat.ParserCreate(encoding)
        self._parser.EntityDeclHandler = self._entity
        self._parser.ExternalEntityRefHandler = lambda *_reference: 0
        self._parser.StartElementHandler = self._start
        self._parser.EndElementHandler = self._end

    def _start(self, name, _attrs) -> None:
        if self.depth <= 1:
            ln = local_name(name)
            if self.depth == 0:
                self.root = ln
            self.tags[ln] = self.tags.get(ln, 0) + 1
        self.depth += 1

    def _end(self, _name) -> None:
        self.depth -= 1

    def _entity(self, *_definition) -> None:
        self.entities = True

    def feed(self, data: bytes, final: bool = False) -> bool:
        """Parse the next piece; returns whether the document is still well-formed."""
        if self.well_formed:
            try:
                self._parser.Parse(data, final)
            except expat.ExpatError:
                self.well_formed = False
            if final or not self.well_formed:
                self._parser = None  # it refers to this object, so both would stay with all of their text
        return self.well_formed

    def result(self) -> tuple[bool, str | None, dict | None]:
        if not self.well_formed:
            return False, None, None
        return True, self.root, self.tags


def expand_entities(text: str) -> str:
    """A well-formed document written anew, with its own entities replaced by what they stand for.

    Spark's parser leaves such references out.  Elements, attributes and text stay as they are.
    """
    out: list[str] = []

    def start(name: str, attributes: dict[str, str]) -> None:
        out.append(f"<{name}{''.join(f' {k}={quoteattr(v)}' for k, v in attributes.items())}>")

    parser = expat.ParserCreate("utf-8")
    parser.StartElementHandler = start
    parser.EndElementHandler = lambda name: out.append(f"</{name}>")
    parser.CharacterDataHandler = lambda data: out.append(escape(data, {"\r": "&#13;"}))
    parser.Parse(text.encode("utf-8"), True)
    return "".join(out)


def inspect_document(text: str | None) -> tuple[bool, str | None, dict | None, str | None]:
    """``(well_formed, root local name, {local name: count}, expanded)`` for the root and its children.

    ``expanded`` is the text without entities of its own, null if it declares none.
    """
    if text is None:
        return False, None, None, None
    inspector = DocumentInspector("utf-8")  # the text is decoded already
    good = inspector.feed(text.encode("utf-8"), True)
    return *inspector.result(), expand_entities(text) if good and inspector.entities else None


_CHECK_ARROW = pa.struct([("well_formed", pa.bool_()), ("root", pa.string()), ("tags", pa.map_(pa.string(), pa.int64())), ("expanded", pa.string())])


def _check_batch(xml: pa.Array) -> pa.Array:
    def checked(text: str | None) -> dict:
        good, root, tags, expanded = inspect_document(text)
        return {"well_formed": good, "root": root, "tags": None if tags is None else list(tags.items()), "expanded": expanded}

    pieces = slices([pa.RecordBatch.from_arrays([xml], ["xml"])], "xml", _CHECK_BYTES)
    return pa.concat_arrays([pa.array([], _CHECK_ARROW), *(pa.array(map(checked, p.column("xml").to_pylist()), _CHECK_ARROW) for p in pieces)])


# Marked non-deterministic only so that the optimizer evaluates it once per
# document instead of copying it into every expression that reads its fields.
_check = arrow_udf(_check_batch, CHECK_TYPE).asNondeterministic()


def check_column(xml: Column | str) -> Column:
    """``struct<well_formed, root, tags, expanded>`` of a document text column."""
    return _check(F.col(xml) if isinstance(xml, str) else xml)


def check_documents(docs: DataFrame) -> DataFrame:
    """Add ``well_formed`` and ``root``, plus ``tags``: counts of root and root-child local names.

    The ``xml`` of a document that declares entities of its own has them replaced by
    their text.  Documents already checked are returned unchanged.
    """
    if "well_formed" in docs.columns:
        return docs
    checked = docs.withColumn("_check", check_column("xml"))
    return checked.withColumn("xml", F.coalesce("_check.expanded", "xml")).select(
        "*", "_check.well_formed", "_check.root", "_check.tags"
    ).drop("_check")


def record_count(tags: Column, row_tag: str) -> Column:
    """Records a checked document holds: the root or children of the root named ``row_tag``."""
    return F.coalesce(F.try_element_at(tags, F.lit(row_tag)), F.lit(0)).cast("bigint")


def parsed_record_count(root: Column, tags: Column, row_tag: str) -> Column:
    """Records the parser reads from a checked document: 1 for a ``row_tag`` root, the
    ``row_tag`` children of a ``row_tag + "s"`` root, else 0."""
    children = F.coalesce(F.try_element_at(tags, F.lit(row_tag)), F.lit(0))
    return (
        F.when(root == row_tag, F.lit(1))
        .when(root == row_tag + "s", children)
        .otherwise(F.lit(0))
        .cast("bigint")
    )
