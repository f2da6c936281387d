"""Packing documents into training sequences of several context sizes.

Whole windows of a long document stand alone.  What is left of each document goes to the
smallest context size that holds it; windows of each size are packed from the longest
down, and their gaps are filled from the shorter sizes, cutting a document where none
fits.

Documents are packed where they are read, a run of a few megabytes at a time, so nothing
is shuffled and a lost task packs its documents again in the same way.  Afterwards, the
sequences of each size are numbered over all tasks and dealt to steps that hold the same
number of tokens.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from xmlredact.llm import bpe
from xmlredact.llm.common import binary_array, stored, texts_of
from xmlredact.sources.batches import slices

#: Context sizes; all are powers of two, so a full sequence of any of them needs no padding.
SIZES = (256, 512, 1024, 2048)
#: Tokens in one training step.
STEP_TOKENS = 32 * 2048

Piece = tuple[int, int, int]  # document, start, length


def plan(lengths: list[int], sizes: tuple[int, ...] = SIZES) -> list[tuple[int, list[Piece]]]:
    """Sequences as (context size, pieces) for documents of the given lengths.

    All sequences but the last are full; an unfilled window is cut into full ones of
    smaller sizes, which leaves less than the smallest size to pad.
    """
    longest = sizes[-1]
    out = [(longest, [(d, k, longest)]) for d, n in enumerate(lengths) for k in range(0, n - longest + 1, longest)]
    rest = sorted((n % longest, d, n - n % longest) for d, n in enumerate(lengths) if n % longest)
    while rest:
        n, d, start = rest.pop()
        size = next(s for s in sizes if s >= n)
        pieces, room = [(d, start, n)], size - n
        while room and rest:
            if k := bisect_right(rest, room, key=lambda r: r[0]):
                n, d, start = rest.pop(k - 1)
            else:
                n, d, start = rest.pop(0)
                insort(rest, (n - room, d, start + room))
                n = room
            pieces.append((d, start, n))
            room -= n
        out += [(size, pieces)] if not room else _cut(pieces, size - room, sizes)
    return out


def _cut(pieces: list[Piece], total: int, sizes: tuple[int, ...]) -> list[tuple[int, list[Piece]]]:
    """An unfilled window as full sequences of smaller sizes and one that needs padding."""
    out, pieces = [], pieces[::-1]
    while total:
        size = next((s for s in reversed(sizes) if s <= total), total)
        own, room = [], size
        while room:
            d, start, n = pieces.pop()
            if n > room:
                pieces.append((d, start + room, n - room))
            own.append((d, start, min(n, room)))
            room -= min(n, room)
        out.append((size if size in sizes else sizes[-1], own))
        total -= size
    return out


def pack(docs: DataFrame, tokenizer: str, end_id: int, sizes: tuple[int, ...] = SIZES) -> DataFrame:
    """The pieces of all documents, each with its place in a sequence.

    Returns ``doc_id``, ``start``, ``length``, ``ids`` (little-endian unsigned 32-bit
    integers), ``doc_tokens``, ``sequence_id``, ``offset``, ``context`` (the size of the
    sequence), and ``share`` and ``turn``: the task that packed the sequence, and its number
    among those of its size there (see ``with_steps``).  Every document ends with ``end_id``, so a null or empty text
    is one piece of one token.  Rows are told apart by position: repeated rows are packed
    each, and other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, share = bpe.load(tokenizer), TaskContext.get().partitionId()
        sequences, dealt = share << 33, Counter()
        for batch in slices(batches, "text"):
            counts, ids = coder.encode(texts_of(batch))
            ids = np.insert(ids.astype("<u4"), np.cumsum(counts), end_id)
            counts += 1
            base = np.cumsum(counts) - counts
            rows = []
            for size, pieces in plan(counts.tolist(), sizes):
                offset = 0
                for d, start, n in pieces:
                    rows.append((d, start, n, sequences, offset, size, dealt[size]))
                    offset += n
                dealt[size] += 1
                sequences += 1
            d, start, length, sequence, offset, size, turn = np.array(rows, np.int64).reshape(-1, 7).T
            begins = base[d] + start
            for k in range(0, len(d), 4096):
                s = slice(k, k + 4096)
                data = b"".join(ids[a : a + n].tobytes() for a, n in zip(begins[s].tolist(), length[s].tolist()))
                columns = [batch.column("doc_id").take(pa.array(d[s])), start[s], length[s], binary_array(length[s] * 4, data), counts[d[s]], sequence[s], offset[s], size[s], np.full(len(d[s]), share), turn[s]]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names)

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "context", "share", "turn"]
    kinds = {"doc_id": docs.schema["doc_id"].dataType.simpleString(), "ids": "binary"}
    return docs.select("doc_id", "text").mapInArrow(run, ", ".join(f"{n} {kinds.get(n, 'long')}" for n in names))


def with_steps(pieces: DataFrame, sizes: tuple[int, ...] = SIZES) -> DataFrame:
    """Packed pieces with the training ``step`` of each, in place of ``share`` and ``turn``.

    Sequences of one context size are numbered from task to task and dealt to steps in that order:
    every step holds ``STEP_TOKENS`` tokens, but for the last of each size.  Steps of different
    sizes have different numbers.  The pieces are written once.
    """
    pieces = stored(pieces, "pieces")
    before = Window.partitionBy("context").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    # a row for each task and size
    counts = pieces.where("offset = 0").groupBy("context", "share").count()
    bases = counts.select("context", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    size = F.array_position(F.lit(list(sizes)), F.col("context").cast("int")) - 1
    step = F.floor((F.col("base") + F.col("turn")) * F.col("context") / STEP_TOKENS) * len(sizes) + size
    return pieces.join(F.broadcast(bases), ["context", "share"]).withColumn("step", step).drop("share", "turn", "base")
