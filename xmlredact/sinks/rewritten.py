"""Write archives anew with changed documents; names, times, order and compression stay."""

from __future__ import annotations

import uuid
import warnings
import zipfile
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame

from xmlredact.sinks.zip_files import ForwardStream
from xmlredact.sources import fs as xfs
from xmlredact.sources.archives import is_unsafe_name, open_zip

Change = Callable[[BinaryIO, BinaryIO, list[dict]], None]


def _copy(source: zipfile.ZipFile, target: zipfile.ZipFile, info: zipfile.ZipInfo, change: Change, edits: list[dict]) -> None:
    entry = zipfile.ZipInfo(info.filename, info.date_time)
    for kept in ("compress_type", "external_attr", "create_system", "comment"):
        setattr(entry, kept, getattr(info, kept))
    with source.open(info) as data, target.open(entry, "w", force_zip64=info.file_size >= 1 << 31) as written:
        if not info.is_dir():
            change(data, written, edits)


def _copies(archives: DataFrame, folder: str, change: Change) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        warnings.filterwarnings("ignore", "Duplicate name", UserWarning)  # such entries stay as they are
        fs, inside = xfs.resolve(folder)
        for batch in batches:
            for row in batch.to_pylist():
                malformed, edits = set(row["malformed"] or ()), {}
                for edit in row.get("edits") or ():
                    edits.setdefault(edit["number"], []).append(edit)
                attempt = f"{inside}/.{uuid.uuid4().hex}"
                with open_zip(row["archive_path"]) as source, fs.open_output_stream(attempt) as out, zipfile.ZipFile(ForwardStream(out), "w") as target:
                    for number, info in enumerate(source.infolist()):
                        if number not in malformed and not is_unsafe_name(info.filename):
                            _copy(source, target, info, change, edits.get(number, []))
                fs.move(attempt, f"{inside}/{row['name']}")
            yield pa.RecordBatch.from_arrays([batch.column("name")], ["name"])

    tasks = archives.sparkSession.sparkContext.defaultParallelism
    return archives.repartition(tasks, "archive_path").mapInArrow(run, "name string")


def rewrite_archives(archives: DataFrame, output: str, change: Change) -> None:
    """Write each archive (``archive_path``, ``name``) into ``output``, over an earlier one of its name.

    ``change(source, target, edits)`` copies one document; ``edits`` are those rows of the archive's
    optional column ``edits`` whose ``number`` is the entry's place in the archive.  Entries whose
    place is in ``malformed`` and those with unsafe names are left out.  Archives are moved into
    place after all are complete.
    """
    out_uri = xfs.as_uri(output)
    copies = xfs.fresh_dir(out_uri, ".rewrite")
    for row in _copies(archives, copies, change).collect():
        xfs.replace_file(xfs.join(copies, row.name), xfs.join(out_uri, row.name))
    xfs.remove_own_dir(copies)
