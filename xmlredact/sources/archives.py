"""ZIP archives, opened inside Spark tasks.

Spark has no ZIP codec, so archives are read with Python's ``zipfile`` in
``mapInArrow`` tasks that open each archive by path.  No archive bytes travel
through Spark rows or the driver, and one archive never has to fit in memory.

An archive is *readable* when it opens as a ZIP and every entry decompresses with a
correct checksum.  Directory entries (names ending in ``/``) are not file entries.
An entry name is *unsafe* when it starts with ``/`` or ``\\`` or has a ``..`` step.
"""

from __future__ import annotations

import os
import re
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from xmlredact.sources import fs as xfs
from xmlredact.sources.documents import DocumentInspector, decode_document
from xmlredact.sources.zip_pieces import LARGE_ENTRY, entry_pieces, unpacked

_CHUNK = 1 << 20

WRITTEN_SCHEMA = "archive_path string, entry string, target string, size bigint"
_WRITTEN_ARROW = pa.schema(
    [
        ("archive_path", pa.string()),
        ("entry", pa.string()),
        ("target", pa.string()),
        ("size", pa.int64()),
    ]
)


def is_unsafe_name(name: str) -> bool:
    return name.startswith(("/", "\\")) or ".." in re.split(r"[/\\]", name)


class _RandomAccess:
    """A ``pyarrow`` input file as ``zipfile`` expects it: a bad seek raises ``OSError``."""

    def __init__(self, f):
        self._f = f

    def seek(self, pos: int, whence: int = 0) -> int:
        try:
            return self._f.seek(pos, whence)
        except pa.ArrowInvalid as exc:
            raise OSError(str(exc)) from exc

    def read(self, n: int = -1) -> bytes:
        return self._f.read() if n is None or n < 0 else self._f.read(n)

    def tell(self) -> int:
        return self._f.tell()

    def seekable(self) -> bool:
        return True

    def close(self) -> None:
        self._f.close()


def open_zip(uri: str) -> zipfile.ZipFile:
    fs, p = xfs.resolve(uri)
    return zipfile.ZipFile(_RandomAccess(fs.open_input_file(p)))


def inspect_archive(uri: str) -> tuple[bool, str | None, list[tuple[str, int, bool]]]:
    """``(readable, error, [(entry, size, unsafe)])`` after checking every checksum.

    A single-task check of one archive; ``archive_catalog`` spreads the same work
    over entries.
    """
    try:
        with open_zip(uri) as zf:
            infos = zf.infolist()
            for info in infos:
                _verify(zf, info)
            files = [
                (i.filename, i.file_size, is_unsafe_name(i.filename))
                for i in infos
                if not i.filename.endswith("/")
            ]
        return True, None, files
    except Exception as exc:  # any failure to open or decompress means damaged
        return False, f"{type(exc).__name__}: {exc}", []


def _verify(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> None:
    """Decompress one entry; ``zipfile`` raises when its checksum does not match."""
    with zf.open(info) as fh:
        while fh.read(_CHUNK):
            pass


_PIECE_ARROW = pa.struct([(n, pa.int64()) for n in ("start", "packed", "place", "size", "crc")])
_PIECE_SCHEMA = "struct<start bigint, packed bigint, place bigint, size bigint, crc bigint>"
_DIRECTORY_ARROW = pa.schema(
    [
        ("archive_path", pa.string()),
        ("archive", pa.string()),
        ("opened", pa.bool_()),
        ("error", pa.string()),
        ("entry", pa.string()),
        ("size", pa.int64()),
        ("is_dir", pa.bool_()),
        ("number", pa.int64()),
        ("pieces", pa.list_(_PIECE_ARROW)),
    ]
)
DIRECTORY_SCHEMA = (
    "archive_path string, archive string, opened boolean, error string, entry string, size bigint, is_dir boolean, number bigint, "
    f"pieces array<{_PIECE_SCHEMA}>"
)


def _open_file(uri: str) -> pa.NativeFile:
    fs, p = xfs.resolve(uri)
    return fs.open_input_file(p)


def _directories(batches: Iterator[pa.RecordBatch], large: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cols = {k: [] for k in _DIRECTORY_ARROW.names}

        def add(*vals):
            for k, v in zip(_DIRECTORY_ARROW.names, vals):
                cols[k].append(v)

        for path, name in zip(batch.column("path").to_pylist(), batch.column("name").to_pylist()):
            try:
                with open_zip(path) as zf:
                    infos = zf.infolist()
            except Exception as exc:  # not a ZIP, or its directory is damaged
                add(path, name, False, f"{type(exc).__name__}: {exc}", None, None, None, None, None)
                continue
            if not infos:
                add(path, name, True, None, None, None, None, None, None)
            for number, i in enumerate(infos):
                add(path, name, True, None, i.filename, i.file_size, i.filename.endswith("/"), number, entry_pieces(i, large))
        yield pa.RecordBatch.from_pydict(cols, schema=_DIRECTORY_ARROW)


def _checks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    zf, open_path = None, None
    try:
        for batch in batches:
            errors = []
            for path, number, piece in zip(*(batch.column(c).to_pylist() for c in ("archive_path", "number", "piece"))):
                error = None
                try:
                    if path != open_path and number is not None:
                        if zf is not None:
                            zf.close()
                        zf, open_path = None, path
                        zf = open_zip(path)
                    if piece:
                        with _open_file(path) as file:
                            for _ in unpacked(file, zf.infolist()[number], piece):
                                pass
                    elif number is not None:
                        _verify(zf, zf.infolist()[number])
                except Exception as exc:  # a damaged entry makes its archive damaged
                    error = f"{type(exc).__name__}: {exc}"
                errors.append(error)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(errors, pa.string())], [*batch.schema.names, "entry_error"])
    finally:
        if zf is not None:
            zf.close()


def unsafe_name(entry: F.Column) -> F.Column:
    """Spark form of ``is_unsafe_name``: absolute, or with a ``..`` step between separators."""
    return entry.startswith("/") | entry.startswith("\\") | F.exists(F.split(entry, r"[/\\]"), lambda s: s == "..")


def archive_catalog(archives: DataFrame, partitions: int | None = None, large: int = LARGE_ENTRY) -> DataFrame:
    """Open every archive (``path``, ``name`` columns) in parallel tasks.

    One row per file entry of each archive (``archive_path, archive, readable,
    error, entry, size, unsafe, number, pieces``); an unreadable archive, or one without file
    entries, gives one row with a null ``entry``.  ``number`` is the entry's place in
    the archive's directory, which tells entries of the same name apart.  Directories are read per archive
    (cheap); checksums are verified per entry, spread over ``partitions`` tasks by
    archive and number, so one very large archive is checked by many tasks.  So is an entry of more
    than ``large`` bytes if it was packed in ``pieces``.
    Every archive is listed and decompressed once: write the result rather than recomputing it.
    """
    spark = archives.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    listed = archives.select("path", "name").mapInArrow(lambda batches: _directories(batches, large), DIRECTORY_SCHEMA)
    checked = (
        listed.withColumn("piece", F.explode_outer("pieces"))
        .repartition(n, "archive_path", "number", "piece.start")
        .sortWithinPartitions("archive_path")
        .mapInArrow(_checks, f"{DIRECTORY_SCHEMA}, piece {_PIECE_SCHEMA}, entry_error string")
    )
    # the first damaged entry tells why an archive isn't readable
    damage = F.min_by("entry_error", F.when(F.col("entry_error").isNotNull(), F.col("number"))).over(Window.partitionBy("archive_path"))
    own_row = F.col("entry").isNotNull() & ~F.col("is_dir")
    place = F.row_number().over(Window.partitionBy("archive_path").orderBy((~own_row).cast("int"), "number"))
    rows = checked.select("*", damage.alias("damage"), own_row.alias("own_row"), place.alias("row"))
    # of an archive without file entries, one row stays
    kept = rows.filter(F.when(F.col("own_row"), F.coalesce(F.col("piece.place"), F.lit(0)) == 0).otherwise(F.col("row") == 1))
    own = {c: F.when(F.col("own_row"), F.col(c)).alias(c) for c in ("entry", "size", "number", "pieces")}
    return kept.select(
        "archive_path",
        "archive",
        (F.col("opened") & F.col("damage").isNull()).alias("readable"),
        F.coalesce("error", "damage").alias("error"),
        own["entry"],
        own["size"],
        F.when(F.col("own_row"), unsafe_name(F.col("entry"))).alias("unsafe"),
        own["number"],
        own["pieces"],
    )


def archive_status(catalog: DataFrame) -> DataFrame:
    """One row per archive: ``archive_path, archive, readable, error, entries, unsafe_entries``."""
    return catalog.groupBy("archive_path", "archive").agg(
        F.first("readable").alias("readable"),
        F.first("error").alias("error"),
        F.count("entry").alias("entries"),
        F.count(F.when(F.col("unsafe"), 1)).alias("unsafe_entries"),
    )


def file_entries(catalog: DataFrame) -> DataFrame:
    """File entries of readable archives (unsafe names included)."""
    return catalog.filter(F.col("readable") & F.col("entry").isNotNull())


def _write_piece(archive: str, info: zipfile.ZipInfo, piece: dict, target: str) -> None:
    """Write a piece of an entry to its place in a file that other tasks write, too."""
    with _open_file(archive) as file, open(os.open(target, os.O_CREAT | os.O_WRONLY, 0o666), "wb") as out:
        out.truncate(info.file_size)  # an earlier file may be longer
        out.seek(piece["place"])
        for data in unpacked(file, info, piece):
            out.write(data)


def _write_entries(target_root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zf, open_path = None, None
        try:
            for batch in batches:
                out = {k: [] for k in _WRITTEN_ARROW.names}
                for path, entry, number, target, piece in zip(
                    batch.column("archive_path").to_pylist(),
                    batch.column("entry").to_pylist(),
                    batch.column("number").to_pylist(),
                    batch.column("target").to_pylist(),
                    batch.column("piece").to_pylist(),
                ):
                    if path != open_path:
                        if zf is not None:
                            zf.close()
                        zf, open_path = open_zip(path), path
                    dest = xfs.join(target_root, target)
                    fs, p = xfs.resolve(dest)
                    parent = p.rsplit("/", 1)[0]
                    fs.create_dir(parent, recursive=True)
                    if piece:
                        _write_piece(path, zf.infolist()[number], piece, p)
                        if piece["place"] == 0:
                            for k, v in zip(_WRITTEN_ARROW.names, (path, entry, target, zf.infolist()[number].file_size)):
                                out[k].append(v)
                        continue
                    tmp = f"{parent}/.{uuid.uuid4().hex}.part"
                    size = 0
                    with zf.open(zf.infolist()[number]) as src, fs.open_output_stream(tmp) as dst:
                        while chunk := src.read(_CHUNK):
                            dst.write(chunk)
                            size += len(chunk)
                    fs.move(tmp, p)
                    for k, v in zip(_WRITTEN_ARROW.names, (path, entry, target, size)):
                        out[k].append(v)
                yield pa.RecordBatch.from_pydict(out, schema=_WRITTEN_ARROW)
        finally:
            if zf is not None:
                zf.close()

    return run


def write_entries(plan: DataFrame, target_root: str, partitions: int | None = None) -> DataFrame:
    """Write planned entries (``archive_path, entry, number, target``) below ``target_root``.

    Rows are spread by ``(archive_path, number)``, so one large archive is extracted
    by many tasks; each task opens an archive once for all of its entries.  Each
    file is written under a temporary name and renamed, so retries are safe.  On a mounted file
    system, an entry whose row has ``pieces`` is written by many tasks, each piece to its place.
    Returns the manifest ``archive_path, entry, target, size`` (lazy).
    """
    n = partitions or plan.sparkSession.sparkContext.defaultParallelism
    in_places = "pieces" in plan.columns and isinstance(xfs.resolve(target_root)[0], pafs.LocalFileSystem)
    piece = F.explode_outer("pieces") if in_places else F.lit(None).cast(_PIECE_SCHEMA)
    rows = plan.select("archive_path", "entry", "number", "target", piece.alias("piece"))
    spread = rows.repartition(n, "archive_path", "number", "piece.start").sortWithinPartitions("archive_path")
    return spread.mapInArrow(
        _write_entries(target_root), WRITTEN_SCHEMA
    )


def archive_stem(name_col) -> F.Column:
    """Archive name without its final ``.zip`` (only that suffix is removed)."""
    return F.regexp_replace(name_col, r"\.zip\z", "")


_ENTRY_DOC_ARROW = pa.schema(
    [("archive", pa.string()), ("entry", pa.string()), ("path", pa.string()), ("xml", pa.string())]
)


_BATCH_BYTES = 8 << 20


def _entry_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Batches are flushed by size, so a large archive never sits whole in one batch.
    out = {k: [] for k in _ENTRY_DOC_ARROW.names}
    held = 0
    for batch in batches:
        for path, name in zip(batch.column("path").to_pylist(), batch.column("name").to_pylist()):
            with open_zip(path) as zf:
                for info in zf.infolist():
                    if info.filename.endswith("/"):
                        continue
                    out["archive"].append(name)
                    out["entry"].append(info.filename)
                    out["path"].append(f"{path}!/{info.filename}")
                    out["xml"].append(decode_document(zf.read(info)))
                    held += info.file_size
                    if held >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pydict(out, schema=_ENTRY_DOC_ARROW)
                        out = {k: [] for k in _ENTRY_DOC_ARROW.names}
                        held = 0
    if out["path"]:
        yield pa.RecordBatch.from_pydict(out, schema=_ENTRY_DOC_ARROW)


def entry_documents(archives: DataFrame) -> DataFrame:
    """The file entries of archives (``path``, ``name`` columns) as documents.

    Returns ``archive, entry, path, xml`` where ``path`` is ``<archive uri>!/<entry>``.  Entries
    that are not valid in their encoding have a null ``xml``.
    """
    return archives.select("path", "name").mapInArrow(
        _entry_documents, "archive string, entry string, path string, xml string"
    )


_ENTRY_CHECK_ARROW = pa.schema(
    [
        ("archive", pa.string()),
        ("entry", pa.string()),
        ("well_formed", pa.bool_()),
        ("root", pa.string()),
        ("tags", pa.map_(pa.string(), pa.int64())),
    ]
)


def _entry_checks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, name in zip(batch.column("path").to_pylist(), batch.column("name").to_pylist()):
            out = {k: [] for k in _ENTRY_CHECK_ARROW.names}
            with open_zip(path) as zf:
                for info in zf.infolist():
                    if info.filename.endswith("/"):
                        continue
                    inspector = DocumentInspector()
                    with zf.open(info) as src:
                        while (chunk := src.read(_CHUNK)) and inspector.feed(chunk):
                            pass
                    inspector.feed(b"", True)
                    ok, root, tags = inspector.result()
                    for k, v in zip(_ENTRY_CHECK_ARROW.names, (name, info.filename, ok, root, list((tags or {}).items()) if ok else None)):
                        out[k].append(v)
            yield pa.RecordBatch.from_pydict(out, schema=_ENTRY_CHECK_ARROW)


def entry_checks(archives: DataFrame) -> DataFrame:
    """Check every file entry of archives (``path``, ``name`` columns) without loading it.

    Each entry is decompressed and parsed in pieces inside a task, so an entry of
    any size is checked in bounded memory.  Returns ``archive, entry, well_formed,
    root, tags`` (``tags``: counts of root and root-child local names), the columns
    of a checked document minus its text.
    """
    return archives.select("path", "name").mapInArrow(
        _entry_checks, "archive string, entry string, well_formed boolean, root string, tags map<string,bigint>"
    )
