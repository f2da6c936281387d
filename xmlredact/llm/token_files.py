"""Token files: flat unsigned integers with 64-bit document offsets, to be memory-mapped.

A part holds consecutive documents in three files of little-endian integers without any
header: ``.ids`` (token ids, 16-bit where the vocabulary allows it, else 32-bit),
``.offsets`` (where each document starts in the part, and the part's end) and ``.docs``
(document ids).  The manifest lists the parts that belong to a write; files of attempts
that were lost are in no manifest.  Prefix sums over it give each part's place in the whole.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from xmlredact.llm import bpe
from xmlredact.llm.common import binary_array, checkpointed, texts_of
from xmlredact.sources.batches import slices

#: Stands for a null document id.
NO_ID = -(2**63)
#: Tokens read back at a time.
READ_TOKENS = 2_000_000


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if ":" in uri.split("/")[0] else posixpath.abspath(uri))


def write(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write all documents in ascending order of ``doc_id``; returns the manifest.

    ``folder`` must be one that all executors share.  Every document ends with ``end_id``.
    A null text counts as empty, a null ``doc_id`` comes first; repeated rows are written
    each.  Manifest columns: ``part``, ``name``, ``width``, ``n_docs``, ``n_tokens`` and
    ``base``, the number of tokens in all parts before.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, name = bpe.load(tokenizer), TaskContext.get().partitionId(), uuid.uuid4().hex
        store, path = _store(folder)
        store.create_dir(path, recursive=True)
        files, n_docs, n_tokens = [], 0, 0
        for batch in slices(batches, "text"):
            if not files:
                files = [store.open_output_stream(f"{path}/{name}{end}") for end in (".ids", ".offsets", ".docs")]
                files[1].write(np.zeros(1, "<i8"))
            counts, ids = coder.encode(texts_of(batch))
            ids = np.insert(ids, np.cumsum(counts), end_id)
            files[0].write(ids)
            files[1].write((n_tokens + np.cumsum(counts + 1)).astype("<i8"))
            files[2].write(batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8"))
            n_docs, n_tokens = n_docs + batch.num_rows, n_tokens + len(ids)
        for f in files:
            f.close()
        if files:
            yield pa.RecordBatch.from_pylist([{"part": part, "name": f"{folder}/{name}", "width": coder.dtype.itemsize, "n_docs": n_docs, "n_tokens": n_tokens}])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    parts = checkpointed(ordered.mapInArrow(run, "part long, name string, width long, n_docs long, n_tokens long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each part
    return parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read(manifest: DataFrame) -> DataFrame:
    """All documents of a manifest's files.

    Returns ``doc_id``, ``start`` (tokens of all documents before), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit integers).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in batch.to_pylist()):
            store, path = _store(part["name"])
            local = isinstance(store, fs.LocalFileSystem)
            mapped = [pa.memory_map(path + end) if local else store.open_input_file(path + end) for end in (".ids", ".offsets", ".docs")]
            offsets = np.frombuffer(mapped[1].read(), "<i8")
            docs = np.frombuffer(mapped[2].read(), "<i8")
            width, a = part["width"], 0
            while a < len(docs):
                b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + READ_TOKENS, "right")) - 1)
                ids = np.frombuffer(mapped[0].read_at(int(offsets[b] - offsets[a]) * width, int(offsets[a]) * width), f"<u{width}")
                n = np.diff(offsets[a : b + 1])
                columns = [pa.array(docs[a:b], mask=docs[a:b] == NO_ID), pa.array(part["base"] + offsets[a:b]), pa.array(n), binary_array(n * 4, ids.astype("<u4").tobytes())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])
                a = b

    parts = manifest.count()
    spread = manifest.coalesce(1).repartition(max(1, parts))  # a file or so for each task
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
