"""Which of many values occur anywhere in a large text.

A value can begin at any place of the text.  Tasks therefore hash what stands at every place
and look it up in a bit set made of all values.  Only what is found there is joined with the
values, so the text itself is neither shuffled nor compared with each value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the set for each value, and the powers of two that bound its size.
BITS_A_VALUE, LEAST_BITS, MOST_BITS = 32, 20, 29
#: Bytes of text hashed at a time.
SLAB = 1 << 20
#: Bits in one row of Spark's bitmap functions.
_BUCKET = 1 << 15
#: An odd number, its inverse modulo 2**64, and one that mixes.
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


class StretchHashes:
    """Hashes of any stretches of some bytes, each from two running sums."""

    def __init__(self, data: np.ndarray, bits: int):
        self._shift = np.uint64(64 - bits)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * _powers(_BASE, max(1, len(data)))[: len(data)], out=self._sums[1:])
        self._back = _powers(_INVERSE, len(data) + 1) * _MIX

    def __call__(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return ((self._sums[ends] - self._sums[starts]) * self._back[starts]) >> self._shift


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column without nulls, and where each row begins, with the end of the last."""
    column = column.cast(pa.binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8))[ends[0] : ends[-1]], ends - ends[0]


def _value_slots(values: DataFrame, bits: int, first: int) -> DataFrame:
    """``slot``: the bits of each value (binary, of ``first`` bytes or more) as a whole and of its beginning."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = _bytes_of(batch.column("value"))
            hashes = StretchHashes(data, bits)
            slots = np.unique(np.concatenate([hashes(ends[:-1], ends[1:]), hashes(ends[:-1], ends[:-1] + first)]))
            yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int64))], ["slot"])

    return values.select("value").mapInArrow(run, "slot long")


def _bit_set(values: DataFrame, bits: int, first: int) -> np.ndarray:
    place = F.col("slot") + 1  # Spark counts from one
    buckets = _value_slots(values, bits, first).groupBy(F.bitmap_bucket_number(place).alias("bucket"))
    out = np.zeros((1 << bits) // 8, np.uint8)
    for row in buckets.agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toLocalIterator():
        start = (row.bucket - 1) * _BUCKET // 8
        out[start : start + _BUCKET // 8] = np.frombuffer(row.bits, np.uint8)
    return out


def values_in_text(values: DataFrame, text: DataFrame, min_length: int) -> DataFrame:
    """The rows of ``values`` whose ``value`` occurs in a ``line`` of ``text``.

    Values are unique and have at least ``min_length`` characters, one or more.  Upper and lower case differ.
    """
    spark = values.sparkSession
    as_bytes = values.select(F.col("value").cast("binary").alias("value"))
    # the lengths that occur, not the values
    known = as_bytes.agg(F.count("value").alias("n"), F.sort_array(F.collect_set(F.octet_length("value"))).alias("lengths")).first()
    if not known.n:
        return values
    bits = min(MOST_BITS, max(LEAST_BITS, (known.n * BITS_A_VALUE).bit_length()))
    lengths, longest = known.lengths, known.lengths[-1]
    shared = spark.sparkContext.broadcast(_bit_set(as_bytes, bits, min_length))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bit_set = shared.value

        def held(slots: np.ndarray) -> np.ndarray:
            return (bit_set[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

        for batch in batches:
            data, ends = _bytes_of(batch.column("line"))
            for start in range(0, len(data), SLAB):
                slab = data[start : start + SLAB + longest]
                places = min(SLAB, len(slab) - min_length + 1)
                if places <= 0:
                    continue
                hashes = StretchHashes(slab, bits)
                begun = np.flatnonzero(held(hashes(slice(0, places), slice(min_length, min_length + places))))
                room = ends[np.searchsorted(ends, begun + start, "right")] - start - begun
                found: set[bytes] = set()
                for length in lengths:
                    at = begun[room >= length]
                    at = at[held(hashes(at, at + length))]
                    found.update(slab[a : a + length].tobytes() for a in at.tolist())
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary())], ["found"])

    lines = text.filter(F.length("line") >= min_length).select(F.col("line").cast("binary").alias("line"))
    found = lines.mapInArrow(run, "found binary").distinct()
    return values.join(found, F.col("value").cast("binary") == F.col("found"), "left_semi")
