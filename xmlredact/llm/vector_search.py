"""Exact top-k search by integer inner product, in three phases with a uniform threshold.

A score is the sum of partial scores over a few groups of components, each a list of its
own.  First, the best entries of every list are gathered from one block of vectors in a few
and scored; the k-th best of these is a safe cutoff, as more vectors can only raise it.
Second, with the cutoff sent to all blocks, every entry that reaches its equal share of the
cutoff in some list is collected: an entry below that share in all lists cannot reach the
cutoff.  Where the lengths of two vectors rule that out, they are not multiplied.  Third, the
scores of the collected entries are resolved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from xmlredact.llm.common import checkpointed

LISTS = 4
#: Vectors in a block.
BLOCK = 2048
#: Blocks of queries broadcast at a time, about a megabyte each.
SENT = 32
#: One block of vectors in so many gives the cutoff, and the first of each partition.
GATHERED = 8
#: Share of entries from which on it costs less to score all.
MANY = 0.01
LOWEST = -(2**62)


def _blocks(vectors: DataFrame, prefix: str) -> DataFrame:
    """Vectors packed into matrices: ``ids``, ``data`` (packed integers) and ``width``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, BLOCK):
                part = batch.slice(k, BLOCK)
                rows = part.column("vector").to_pylist()
                data = np.zeros((len(rows), max(map(len, rows))), "<i8")
                for i, row in enumerate(rows):
                    data[i, : len(row)] = row
                ids = part.column("vec_id").to_numpy(zero_copy_only=False).astype("<i8")
                yield pa.RecordBatch.from_pylist([{f"{prefix}ids": ids.tolist(), f"{prefix}data": data.tobytes(), f"{prefix}width": data.shape[1]}])

    return vectors.mapInArrow(run, f"{prefix}ids array<long>, {prefix}data binary, {prefix}width long")


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; by floating point where that is exact."""
    largest = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2**53 else a @ b.T


def _matrices(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids and vectors of a block of queries and a block of candidates, equally wide."""
    width = max(row["q_width"], row["c_width"])
    q, c = (np.pad(np.frombuffer(row[x + "data"], "<i8").reshape(-1, row[x + "width"]), ((0, 0), (0, width - row[x + "width"]))) for x in ("q_", "c_"))
    return np.array(row["q_ids"], np.int64), np.array(row["c_ids"], np.int64), q, c


def _lists(width: int) -> list[np.ndarray]:
    return np.array_split(np.arange(width), LISTS)


def reaching(q: np.ndarray, c: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, int]:
    """Which entries (query, candidate) reach the query's share in some list, and the products made for that.

    A partial score is at most the product of both lengths.
    """
    enough, products = np.zeros((len(q), len(c)), bool), 0
    for d in _lists(q.shape[1]):
        longest = [np.linalg.norm(x[:, d].astype(float), axis=1) * (1 + 1e-9) for x in (q, c)]
        rows = np.flatnonzero(longest[0] * longest[1].max(initial=0) >= share)
        least = np.divide(share[rows], longest[0][rows], out=np.zeros(len(rows)), where=share[rows] > 0).min(initial=np.inf)
        columns = np.flatnonzero(longest[1] >= least)
        enough[np.ix_(rows, columns)] |= _product(q[rows][:, d], c[columns][:, d]) >= share[rows, None]
        products += len(rows) * len(columns)
    return enough, products


def _best(q_ids: np.ndarray, c_ids: np.ndarray, q: np.ndarray, c: np.ndarray, wanted: np.ndarray, k: int) -> pa.RecordBatch:
    """The k best of the ``wanted`` entries for each query, ties to the smaller id."""
    rows, columns = np.nonzero(wanted & (q_ids[:, None] != c_ids))
    if len(rows) > MANY * wanted.size:
        score = _product(q, c)[rows, columns]
    else:
        score = np.einsum("ij,ij->i", q[rows], c[columns])
    order = np.lexsort((c_ids[columns], -score, rows))
    rows, columns, score = rows[order], columns[order], score[order]
    first = np.searchsorted(rows, rows)
    top = np.arange(len(rows)) - first < k
    return pa.RecordBatch.from_arrays([pa.array(x[top]) for x in (q_ids[rows], c_ids[columns], score)], ["query_id", "vec_id", "score"])


def search(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's k nearest vectors.

    Both tables hold ``vec_id`` and ``vector``, an array of whole numbers; a shorter vector
    counts as filled up with zeros.  Rows with a null id, vector or component take no part.
    A query's own id is no candidate.  Ids repeated among the queries count once; repeated
    candidates are listed each.  Equal scores go to the smaller id.
    """
    whole = "vec_id is not null and size(vector) > 0 and forall(vector, x -> x is not null)"
    both = [t.select("vec_id", F.col("vector").cast("array<long>")).where(whole) for t in (vectors, queries)]
    number = F.monotonically_increasing_id().alias("q_block")
    asked = checkpointed(_blocks(both[1].dropDuplicates(["vec_id"]).coalesce(max(1, queries.sparkSession.sparkContext.defaultParallelism // 4)), "q_").select("*", number))
    against = checkpointed(_blocks(both[0], "c_"))
    # every block of queries meets every block of vectors; there is one number for BLOCK queries
    numbers = [r["q_block"] for r in asked.select("q_block").collect()]

    kind = "query_id long, vec_id long, score long"

    def meet(asked: DataFrame, against: DataFrame, score: Callable) -> DataFrame:
        """What ``score`` finds in all pairs of blocks; groups of query blocks are sent one after another."""
        found = []
        for i in range(0, max(1, len(numbers)), SENT):
            some = numbers[i : i + SENT]
            pairs = against.withColumn("q_block", F.explode(F.array(*map(F.lit, some)).cast("array<long>"))).join(F.broadcast(asked.where(F.col("q_block").isin(some))), "q_block")
            entries = pairs.mapInArrow(score, kind)
            found.append(entries if len(numbers) <= SENT else checkpointed(entries))
        return reduce(DataFrame.union, found)

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist())

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            q_ids, c_ids, q, c = _matrices(row)
            wanted, n = np.zeros((len(q), len(c)), bool), min(k + 1, len(c))  # one may be the query itself
            for d in _lists(q.shape[1]):
                np.put_along_axis(wanted, np.argpartition(-_product(q[:, d], c[:, d]), n - 1, axis=1)[:, :n], True, axis=1)
            yield _best(q_ids, c_ids, q, c, wanted, k)

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            q_ids, c_ids, q, c = _matrices(row)
            known = {c["query_id"]: c["cutoff"] for c in row["cutoffs"] or ()}
            share = np.array([-(-known.get(i, LOWEST) // LISTS) for i in q_ids.tolist()])
            yield _best(q_ids, c_ids, q, c, reaching(q, c, share)[0], k)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # of a block in its partition
    seen = meet(asked, against.withColumn("place", place).where(F.col("place") % GATHERED == 0).drop("place"), gather)
    cutoffs = seen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).groupBy("query_id").agg(F.min("score").alias("cutoff"), F.count("*").alias("n"))
    # with fewer than k known scores there is no safe cutoff, and all entries are collected
    cutoffs = cutoffs.where(F.col("n") == k).select("query_id", "cutoff")
    owners = asked.select("q_block", F.explode("q_ids").alias("query_id"))
    cutoffs = checkpointed(owners.join(cutoffs, "query_id").groupBy("q_block").agg(F.collect_list(F.struct("query_id", "cutoff")).alias("cutoffs")))
    found = meet(asked.join(cutoffs, "q_block", "left"), against, resolve)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

