"""Writing records as XML documents inside ZIP archives.

Each record is serialised on the JVM with ``to_xml``; tasks then compress their
records side by side (see ``joined``).  With ``shards=1`` the output is a single
``merged_xml.zip`` whose only entry is ``xml_masked/merged.xml``; with more shards,
archives are numbered.  Archives are written to a fresh folder and moved into place
only after the whole job succeeds, so readers never see a partial run and a rerun
replaces the earlier archives.
"""

from __future__ import annotations

import io
import re
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xmlredact.operators.masking import quote
from xmlredact.sinks.joined import write_documents
from xmlredact.sinks.xml_files import document_frame, in_shards
from xmlredact.sources import fs as xfs
from xmlredact.sources.batches import slices

MANIFEST_SCHEMA = "archive string, entry string, records bigint"
_MANIFEST_ARROW = pa.schema([("archive", pa.string()), ("entry", pa.string()), ("records", pa.int64())])


class ForwardStream(io.RawIOBase):
    """A forward-only writable view of an output stream; ZIP then uses data descriptors."""

    def __init__(self, out):
        self._out, self._pos = out, 0

    def writable(self):
        return True

    def write(self, b):
        self._out.write(bytes(b))
        self._pos += len(b)
        return len(b)

    def tell(self):
        return self._pos


def archive_name(base: str, shards: int, index: int) -> str:
    if shards == 1:
        return base
    stem = base[:-4] if base.endswith(".zip") else base
    return f"{stem}_{index:05d}.zip"


def plain_name(entry: str, shards: int, index: int) -> str:
    """Name of the plain copy of a shard's document (the entry path, numbered when sharded)."""
    if shards == 1:
        return entry
    stem = entry[:-4] if entry.endswith(".xml") else entry
    return f"{stem}_{index:05d}.xml"


def _earlier(folder: str, first_shard: str, single: str) -> set[str]:
    """Files in ``folder`` that a write under these names has made, with one shard or more."""
    fs, d = xfs.resolve(folder)
    numbered = re.compile(re.escape(first_shard).replace("00000", r"\d{5,}"))
    found = fs.get_file_info(pafs.FileSelector(d, recursive=False, allow_not_found=True))
    return {f.base_name for f in found if f.base_name == single or numbered.fullmatch(f.base_name)}


def write_zip(
    df: DataFrame,
    out_dir: str,
    row_tag: str = "pnr",
    shards: int = 1,
    order_by: list | None = None,
    archive: str = "merged_xml.zip",
    entry: str = "xml_masked/merged.xml",
    root_attributes: dict[str, str] | None = None,
    plain_copy: bool = False,
) -> list[tuple[str, str, int]]:
    """Write ``df`` as ``shards`` ZIP archives in ``out_dir``; return ``(archive, entry, records)``.

    An archive holds one document, which many tasks write together.  Output of an earlier run
    under the same names is replaced as a whole: archives that this run has no use for are left
    with an empty document.

    With ``plain_copy`` the document is also written uncompressed at the entry's path below
    ``out_dir`` (``xml_masked/merged.xml``), in the same pass.
    """
    numbers = [str(i) for i in range(shards)]
    frame = document_frame(row_tag + "s", root_attributes)
    written = write_documents(
        in_shards(df, row_tag, shards, order_by),
        out_dir,
        *frame,
        archive=lambda i: archive_name(archive, shards, int(i)),
        plain=(lambda i: plain_name(entry, shards, int(i))) if plain_copy else None,
        entry=entry,
        always=numbers,
    )
    # an earlier run with another number of shards leaves files that this one doesn't replace
    out_uri, empty = xfs.as_uri(out_dir), b"".join(frame)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr(entry, empty)
    for name in _earlier(out_uri, archive_name(archive, 2, 0), archive) - {archive_name(archive, shards, int(i)) for i in numbers}:
        xfs.write_bytes_atomic(xfs.join(out_uri, name), buf.getvalue())
    folder, _, base = entry.rpartition("/")
    now = {plain_name(base, shards, int(i)) for i in numbers} if plain_copy else set()
    for name in _earlier(xfs.join(out_uri, folder), plain_name(base, 2, 0), base) - now:
        xfs.write_bytes_atomic(xfs.join(out_uri, folder, name), empty)
    return [(archive_name(archive, shards, int(i)), entry, written[i]) for i in numbers]


def _archive_writer(run_dir: str, row_tag: str, root_attrs, key_cols):
    head, tail = document_frame(row_tag + "s", root_attrs)
    archive_col, entry_col = key_cols[0], key_cols[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, d = xfs.resolve(run_dir)
        out = {"archive": [], "entry": [], "records": []}
        state = {"name": None, "stream": None, "zip": None, "tmp": None, "entry": None, "fh": None, "n": 0}

        def close_entry():
            if state["fh"] is not None:
                state["fh"].write(tail)
                state["fh"].close()
                out["archive"].append(state["name"])
                out["entry"].append(state["entry"])
                out["records"].append(state["n"])
                state["fh"], state["entry"], state["n"] = None, None, 0

        def close_archive():
            close_entry()
            if state["zip"] is not None:
                state["zip"].close()
                state["stream"].close()
                fs.move(state["tmp"], f"{d}/{state['name']}")
                state["zip"], state["stream"], state["name"] = None, None, None

        for batch in slices(batches, "xml"):
            for name, entry, text in zip(
                batch.column(archive_col).to_pylist(), batch.column(entry_col).to_pylist(), batch.column("xml").to_pylist()
            ):
                if name != state["name"]:
                    close_archive()
                    state["tmp"] = f"{d}/.{uuid.uuid4().hex}.part"
                    state["stream"] = fs.open_output_stream(state["tmp"])
                    state["zip"] = zipfile.ZipFile(ForwardStream(state["stream"]), "w", zipfile.ZIP_DEFLATED)
                    state["name"] = name
                if entry != state["entry"]:
                    close_entry()
                    state["fh"] = state["zip"].open(entry, "w", force_zip64=True)
                    state["fh"].write(head)
                    state["entry"] = entry
                state["fh"].write(text.encode("utf-8"))
                state["fh"].write(b"\n")
                state["n"] += 1
        close_archive()
        yield pa.RecordBatch.from_pydict(out, schema=_MANIFEST_ARROW)

    return run


def write_archives(
    df: DataFrame,
    out_dir: str,
    row_tag: str,
    keys: tuple[str, str, str] = ("archive", "entry", "position"),
    root_attributes: dict[str, str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Write one archive per ``keys[0]`` value, one entry per ``keys[1]``, records ordered by ``keys[2]``.

    Records are shuffled by archive and sorted within tasks, so each task streams
    whole archives; an archive is one file and is written by one task.  Archives
    are published into ``out_dir`` only after the job succeeds (moved in by the
    driver, as Spark's own output committer does).  Returns the manifest
    ``archive, entry, records``, also kept as parquet in ``out_dir/_manifest``.
    """
    record_cols = [c for c in df.columns if c not in keys]
    xml = df.select(*keys, F.to_xml(
        F.struct(*[F.col(quote(c)) for c in record_cols]), {"rowTag": row_tag, "validateName": "false"}
    ).alias("xml"))
    return write_record_texts(xml, out_dir, row_tag, keys, root_attributes, partitions)


def write_record_texts(
    xml: DataFrame,
    out_dir: str,
    row_tag: str,
    keys: tuple[str, str, str] = ("archive", "entry", "position"),
    root_attributes: dict[str, str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """``write_archives`` for records that are XML already, in the column ``xml``."""
    archive_col, entry_col, order_col = keys
    df = xml
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ordered = xml.repartition(n, archive_col).sortWithinPartitions(archive_col, entry_col, order_col)
    out_uri = xfs.as_uri(out_dir)
    run_dir = xfs.fresh_dir(out_uri, ".zip-run")
    manifest = ordered.mapInArrow(
        _archive_writer(run_dir, row_tag, root_attributes, (archive_col, entry_col)), MANIFEST_SCHEMA
    )
    manifest.write.mode("overwrite").parquet(xfs.join(run_dir, "_manifest"))
    fs, d = xfs.resolve(run_dir)
    for info in fs.get_file_info(pafs.FileSelector(d, recursive=False)):
        if info.type == pafs.FileType.File and not info.base_name.startswith("."):
            xfs.replace_file(xfs.prefix_of(run_dir) + info.path, xfs.join(out_uri, info.base_name))
    final = xfs.join(out_uri, "_manifest")
    df.sparkSession.read.parquet(xfs.join(run_dir, "_manifest")).write.mode("overwrite").parquet(final)
    xfs.remove_own_dir(run_dir)
    return df.sparkSession.read.parquet(final)


def _empty_writer(out_dir: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, d = xfs.resolve(out_dir)
        names = []
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                buf = io.BytesIO()
                zipfile.ZipFile(buf, "w").close()
                tmp = f"{d}/.{uuid.uuid4().hex}.part"
                with fs.open_output_stream(tmp) as out:
                    out.write(buf.getvalue())
                fs.move(tmp, f"{d}/{name}")
                names.append(name)
        yield pa.RecordBatch.from_pydict({"archive": names}, schema=pa.schema([("archive", pa.string())]))

    return run


def write_empty_archives(names: DataFrame, out_dir: str) -> int:
    """Write an archive without entries for every ``archive`` name (in tasks); return the count."""
    return names.select("archive").mapInArrow(_empty_writer(xfs.as_uri(out_dir)), "archive string").count()
