"""Recover whole records from the archives and documents that masking runs refuse."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xmlredact.plans.erasure import record_spans
from xmlredact.plans.jobs import ROOT_ATTRIBUTES, catalog_archives
from xmlredact.plans.staging import materialize
from xmlredact.sinks.zip_files import write_empty_archives, write_record_texts
from xmlredact.sources import fs as xfs
from xmlredact.sources.archives import file_entries, open_zip, unsafe_name
from xmlredact.sources.damaged import decoded, entry_pieces, local_entries, whole_records
from xmlredact.sources.files import list_files

_BATCH_BYTES = 16 << 20
_PIECE = 1 << 18
_PLACES = "archive_path string, number long, entry string, start long, size long, method int, intact boolean"
_FOUND = pa.schema([("archive_path", pa.string()), ("number", pa.int64()), ("position", pa.int32()), ("xml", pa.string())])


def _damaged_entries(archives: DataFrame) -> DataFrame:
    """Where the entries of damaged archives (``archive_path``) lie."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path in batch.column("archive_path").to_pylist():
                fs, inside = xfs.resolve(path)
                with fs.open_input_file(inside) as f:
                    rows += [(path, number, *entry) for number, entry in enumerate(local_entries(f))]
            columns = zip(*rows) if rows else [[]] * 7
            types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.bool_()]
            names = ["archive_path", "number", "entry", "start", "size", "method", "intact"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    tasks = archives.sparkSession.sparkContext.defaultParallelism
    return archives.repartition(tasks, "archive_path").mapInArrow(run, _PLACES)


def _search(entries: DataFrame, row_tag: str) -> DataFrame:
    """The whole records of each entry; those of readable archives have no ``start``."""

    def pieces(row: dict) -> Iterator[bytes]:
        if row["start"] is None:
            with open_zip(row["archive_path"]) as archive, archive.open(archive.infolist()[row["number"]]) as document:
                while data := document.read(_PIECE):
                    yield data
        else:
            fs, inside = xfs.resolve(row["archive_path"])
            with fs.open_input_file(inside) as f:
                yield from (piece for piece, _ in entry_pieces(f, row["start"], row["size"], row["method"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                for position, text in enumerate(whole_records(decoded(pieces(row)), row_tag), 1):
                    found.append({"archive_path": row["archive_path"], "number": row["number"], "position": position, "xml": text})
                    held += len(text)
                    if held > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(found, _FOUND)
                        found, held = [], 0
        yield pa.RecordBatch.from_pylist(found, _FOUND)

    tasks = entries.sparkSession.sparkContext.defaultParallelism
    spread = entries.select("archive_path", "number", "start", "size", "method").repartition(tasks, "archive_path", "number")
    return spread.mapInArrow(run, "archive_path string, number long, position int, xml string")


def salvage_records(spark: SparkSession, landing: str, output: str, staging: str, row_tag: str = "pnr") -> DataFrame:
    """Write the whole records of damaged archives and malformed documents as archives into ``output``.

    A damaged archive is read from its start up to where it breaks off; its complete entries with a
    wrong checksum are left out.  Of a readable archive only malformed documents are searched.
    Entries with unsafe names are left out.  A record counts if it is well-formed by itself.

    The archives have the names of the damaged ones, and a masking run can read them.  One of an
    earlier run that has no records any more is left empty.  ``nothing-found``, in a new folder
    below ``staging``, lists the entries without a whole record, and damaged archives without any
    entry.  Returns ``archive``, ``entry``, ``number`` (the entry's place), ``position`` and ``xml``.
    """
    run_dir = xfs.fresh_dir(staging, "salvage")
    catalog = catalog_archives(spark, landing, run_dir)
    archives = catalog.select("archive_path", "archive").distinct()
    sound = file_entries(catalog).filter("not unsafe")
    malformed = record_spans(sound, row_tag, "").filter("not well_formed").select("archive_path", "number")
    malformed = malformed.join(sound.select("archive_path", "number", "entry"), ["archive_path", "number"])
    damaged = _damaged_entries(catalog.filter("not readable").select("archive_path").distinct())
    damaged = damaged.filter(~unsafe_name(F.col("entry")) & ~F.col("entry").endswith("/"))
    places = materialize(malformed.unionByName(damaged, allowMissingColumns=True), xfs.join(run_dir, "searched"))

    found = _search(places.filter("intact is null or intact"), row_tag)
    found = found.join(places.select("archive_path", "number", "entry"), ["archive_path", "number"]).join(archives, "archive_path")
    found = materialize(found.select("archive", "entry", "number", "position", "xml"), xfs.join(run_dir, "records"))

    searched = places.select("archive_path", "number", "entry").join(archives, "archive_path").drop("archive_path")
    unopened = catalog.filter("not readable").join(places, "archive_path", "left_anti").select(F.lit(None).cast("long").alias("number"), F.lit(None).cast("string").alias("entry"), "archive")
    none = searched.join(found, ["archive", "number"], "left_anti").unionByName(unopened.distinct())
    none.select("archive", "entry").write.json(xfs.join(run_dir, "nothing-found"))

    keyed = found.select("archive", "entry", F.struct("number", "position").alias("place"), "xml")
    xfs.make_dirs(output)
    earlier = list_files(spark, output).filter(F.col("name").endswith(".zip")).select(F.col("name").alias("archive"))
    write_empty_archives(earlier.join(found, "archive", "left_anti"), output)
    write_record_texts(keyed, output, row_tag, ("archive", "entry", "place"), ROOT_ATTRIBUTES)
    return found
