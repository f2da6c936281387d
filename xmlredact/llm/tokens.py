"""Token ids, decoded texts and token counts of whole documents.

All functions read only the id and text columns, whatever else the table holds.  A null
text counts as empty; an empty text has no tokens.  Repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xmlredact.llm import bpe
from xmlredact.llm.common import list_array, stored, texts_of
from xmlredact.sources.batches import slices

#: Pieces joined where texts are read, and documents, about, in which the commonest are looked up.
COMMON, SAMPLED = 1 << 17, 10_000


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = bpe.load(tokenizer)
        for batch in slices(batches, "text"):
            counts, ids = coder.encode(texts_of(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), list_array(counts, ids.astype(np.int32))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``ids`` as given, with ``text``, what the ids stand for.

    Bytes that are not UTF-8 become replacement characters; null ids count as none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = bpe.load(tokenizer)
        for batch in batches:
            # a few rows at a time, so that long texts don't pile up
            for k in range(0, batch.num_rows, 512):
                part = batch.slice(k, 512)
                texts = [coder.decode(ids.values.to_numpy()).decode("utf-8", "replace") if ids.is_valid else "" for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    encoded = encoded.select("doc_id", "ids")
    return encoded.mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")


def _frequencies(docs: DataFrame, tokenizer: str, known: dict[str, int]) -> DataFrame:
    """One row per document: ``n_known``, the ids of its ``known`` pieces, and the times of all others.

    ``row`` tells repeated documents apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, row = bpe.load(tokenizer), TaskContext.get().partitionId() << 33
        for batch in slices(batches, "text"):
            ids, pieces, times, sizes = [], [], [], []
            for text in texts_of(batch):
                found, special = coder.frequencies(text)
                ids.append(special + sum(known[p] * n for p, n in found.items() if p in known))
                rare = [p for p in found if p not in known]
                pieces += rare
                times += map(found.__getitem__, rare)
                sizes.append(len(rare))
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            rows = pa.array(np.arange(row, row + batch.num_rows))
            row += batch.num_rows
            lists = [pa.ListArray.from_arrays(ends, pa.array(v, t)) for v, t in ((pieces, pa.string()), (times, pa.int64()))]
            yield pa.RecordBatch.from_arrays([rows, batch.column("doc_id"), batch.column("n_bytes"), pa.array(ids, pa.int64()), *lists], names)

    names = ["row", "doc_id", "n_bytes", "n_known", "pieces", "times"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    sized = docs.select("doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
    return sized.mapInArrow(run, f"row long, doc_id {kind}, n_bytes long, n_known long, pieces array<string>, times array<long>")


def _with_ids(pieces: DataFrame, tokenizer: str) -> DataFrame:
    """Distinct pieces (``piece``) with the number of ids of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = bpe.load(tokenizer)
        for batch in batches:
            counts, _ = coder.merge([p.encode() for p in batch.column("piece").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("piece"), pa.array(np.asarray(counts, np.int64))], ["piece", "n_ids"])

    return pieces.select("piece").mapInArrow(run, "piece string, n_ids long")


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of each whole text.

    The ids of each distinct piece of text are counted once; the counts are joined to the times
    that each document has the piece, and summed.  No document's ids are made.

    Most pieces of a text are common ones.  The commonest of a sample are joined where the text is
    read, so that only rare pieces are shuffled.  The sample has no influence on the counts.
    """
    docs = docs.select("doc_id", "text")
    sample = docs.sample(min(1.0, SAMPLED / max(1, docs.count())), seed=7)
    common = _frequencies(sample, tokenizer, {}).select(F.explode("pieces").alias("piece")).groupBy("piece").count()
    common = common.orderBy(F.desc("count"), "piece").limit(COMMON)
    known = {r["piece"]: r["n_ids"] for r in _with_ids(common, tokenizer).collect()}

    found = stored(_frequencies(docs, tokenizer, known), "pieces")
    rare = found.select("row", F.explode(F.arrays_zip("pieces", "times")).alias("p")).select("row", F.col("p.pieces").alias("piece"), "p.times")
    counts = _with_ids(rare.select("piece").distinct(), tokenizer)
    sums = rare.join(counts, "piece").groupBy("row").agg(F.sum(F.col("times") * F.col("n_ids")).alias("n_rare"))
    total = F.col("n_known") + F.coalesce("n_rare", F.lit(0))
    return found.join(sums, "row", "left").select("doc_id", "n_bytes", total.alias("n_tokens"), (total > limit).alias("over_limit"))
