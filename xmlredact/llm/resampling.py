"""Importance resampling: draw the documents that look most like a target collection.

Texts are compared by hashed word runs.  A bucket of runs that is more common in the target
than among the documents has a positive gain; a document's weight is the mean gain of its
runs.  Gumbel noise added to the weight makes the highest scores a random draw without
replacement, in which a document's chance follows its weight.

Words are cut in UTF-8: one table of 256 bytes lower-cases letters and blanks separators.
The crc32 of a run starts from that of the run one word shorter.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from xmlredact.llm.common import stored, text_bytes
from xmlredact.sources.batches import slices

#: Lower-cases A-Z; what is neither a letter, a digit nor part of a longer character is a space.
WORD_BYTES = bytes(c if c > 0x7F or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())


def word_runs(text: bytes, longest: int) -> tuple[int, np.ndarray]:
    """The number of words, and the crc32 of every run of one to ``longest`` words joined by spaces."""
    words = text.translate(WORD_BYTES).split()
    seeds, found = [0] * len(words), []
    for n in range(longest):
        runs = list(map(crc32, words[n:], seeds))
        found += runs
        seeds = map(crc32, repeat(b" "), runs)
    return len(words), np.array(found, np.int64)


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many word runs of all texts fall in each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                found.update((word_runs(text, longest)[1] % buckets).tolist())
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(found.keys(), pa.int64()), "n": pa.array(found.values(), pa.int64())})

    counts = np.zeros(buckets, np.int64)
    # one row for each bucket at most
    for bucket, n in text_bytes(docs).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of each bucket's share in the target over that in the source, floored.

    Every bucket counts one run more than it has, so that none is empty.
    """
    s_all, t_all = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _weights(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``doc_id``, its words and runs, and the floored mean of their gains."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for text in batch.column("text").to_pylist():
                words, runs = word_runs(text, longest)
                rows.append((words, len(runs), int(gains[runs % len(gains)].sum()) // max(1, len(runs))))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    return text_bytes(docs, "doc_id").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def draw(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, longest: int = 2, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """One row per row of ``docs``: its likeness to ``target`` and its rank in the draw.

    Returns ``doc_id``, ``n_features`` (word runs, repeats counted), ``weight``, ``score`` and
    ``rank``.  Of the documents with ``least_words`` words or more, ``percent`` in a hundred
    (rounded down) are drawn: those of the highest scores, of equal ones those of the smallest
    ids.  All others have a null rank.  The noise in a score depends on ``seed`` and the id
    alone, so a rerun draws the same documents.

    Null texts count as empty and have weight 0; so has every text without words.  A null id
    counts as empty text and as the smallest.  Rows repeated with one id are drawn one by one.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digits, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stored(_weights(docs, gains, longest).withColumn("score", F.col("weight") + noise), "draw")

    able = scored.where(F.col("n_words") >= least_words)
    drawn = able.count() * percent // 100
    # Scores are whole numbers within a few ten thousands of 0, so their counts fit in one task.
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = able.groupBy("score").count().select("score", F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("before"))
    placed = scored.join(F.broadcast(levels.where(F.col("before") < drawn)), "score", "left").withColumn("able", F.col("n_words") >= least_words)
    rank = F.col("before") + F.row_number().over(Window.partitionBy("score", "able").orderBy("doc_id"))
    return placed.withColumn("rank", rank).select("doc_id", "n_features", "weight", "score", F.when(F.col("able") & (F.col("rank") <= drawn), F.col("rank")).alias("rank"))
