"""Links between texts whose sets of three-word runs overlap by nine tenths or more.

Two sets that differ in at most ``d`` runs are cut into more than ``d`` segments by the hash of
each run; then at least one segment is the same in both.  A segment in which one run more or
less is allowed as well counts for two: it is indexed whole, and once without each of its runs.
How many segments are of which kind is chosen for each band of set sizes, so that index rows
and chance meetings cost least.  Segments of few runs meet by chance most often, so each set
is cut into some more segments than needed and indexes only the fullest.

Texts that meet in a segment are compared exactly, but not all with all: each is compared with
its segment's hub, which joins large groups of copies at a small cost.  Only where a segment
still holds texts of different classes are others compared: all pairs of a small segment, and
in a large one those that share one of the rarest runs of both, as linked texts must.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from xmlredact.llm.common import checkpointed, list_array, sized, stored, text_bytes
from xmlredact.llm.near_copies import classes
from xmlredact.sources.batches import slices

RUN, PERCENT = 3, 90
#: Chance that a run of one text is in another text with which it has nothing else to do.
CHANCE = 0.25
#: Segments with one run of tolerance that a set may have.
TOLERANT = 32
#: Texts in a segment that are compared in pairs, at most, if they are of different classes.
FEW = 8
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers from any."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def run_set(text: bytes) -> np.ndarray:
    """The distinct three-word runs of a text as sorted 64-bit numbers.

    Words are what ASCII white space separates; A-Z are lower-cased.  Fewer than three words
    are one run, none have none.
    """
    words = np.array([xxhash.xxh3_64_intdigest(w) for w in text.lower().split()], np.uint64)
    if not len(words):
        return words
    words = np.append(words, np.arange(RUN - len(words), dtype=np.uint64))  # only a short text gets numbers
    run = np.zeros(len(words) - RUN + 1, np.uint64)
    for k in range(RUN):
        run = _mix(run * GOLDEN + words[k : k + len(run)])
    return np.unique(run)


def most_different(common: int) -> int:
    """Runs in which two linked sets can differ if they have at most ``common`` runs in common."""
    return common * (100 - PERCENT) // PERCENT


@lru_cache(maxsize=None)
def band_start(band: int) -> int:
    """The least set size of a band; linked sets are in one band or in neighbouring ones."""
    return 1 if band == 0 else max(band_start(band - 1) + 1, band_start(band - 1) * 5 // 4)


def band_of(size: int) -> int:
    band = 0
    while band_start(band + 1) <= size:
        band += 1
    return band


@lru_cache(maxsize=None)
def allocation(band: int, texts: int) -> tuple[int, int]:
    """Segments for sets of a band, and how many of them tolerate one run: those of least cost.

    The cost is the index rows of a set and the texts, of ``texts``, that it should meet by chance.
    """
    size = band_start(band + 1) - 1
    needed = most_different(size) + 1

    def cost(tolerant: int) -> tuple[float, int, int]:
        exact = max(0, needed - 2 * tolerant)
        segments = exact + tolerant if tolerant else needed + needed // 4
        each = size / segments
        rows = exact + tolerant * (1 + each)
        return rows + texts * (exact * CHANCE**each + tolerant * (1 + each) * CHANCE ** (each - 1)), segments, tolerant

    return min(cost(t) for t in range(min((needed + 1) // 2, TOLERANT) + 1))[1:]


def segment_keys(runs: np.ndarray, band: int, texts: int) -> np.ndarray:
    """What a set is indexed by among the sets of a band and their partners."""
    segments, tolerant = allocation(band, texts)
    hashed = _mix(runs + np.uint64(band))
    at = (hashed >> np.uint64(33)).astype(np.int64) % segments
    sums, sizes = np.zeros(segments, np.uint64), np.bincount(at, minlength=segments)
    np.add.at(sums, at, hashed)
    names = _mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 40))
    if tolerant:
        shorter = at < tolerant
        return np.concatenate([_mix(sums ^ names), _mix((sums[at] - hashed)[shorter] ^ names[at][shorter])])
    # Equal segments are equally full, so the fullest of those that two sets share is kept by both:
    # no more segments than the sets differ in can come before it.
    kept = most_different(min(len(runs), band_start(band + 1) - 1)) + 1
    fullest = np.argsort(-sizes, kind="stable")[:kept]
    return _mix(sums[fullest] ^ names[fullest])


def set_keys(runs: np.ndarray, texts: int) -> np.ndarray:
    """All keys of a set; two linked sets have one in common."""
    if not len(runs):
        return runs
    band = band_of(len(runs))
    keys = [segment_keys(runs, band, texts)]
    if band and 100 * (band_start(band) - 1) >= PERCENT * len(runs):  # a smaller partner may be in the band below
        keys.append(segment_keys(runs, band - 1, texts))
    return np.concatenate(keys)


def _indexed(docs: DataFrame, texts: int) -> DataFrame:
    """``doc_id``, ``digest`` and ``size`` of the set, and its ``keys``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [run_set(t) for t in batch.column("text").to_pylist()]
            keys = [set_keys(s, texts) for s in sets]
            columns = [
                batch.column("doc_id"),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array(list(map(len, sets)), pa.int64()),
                list_array(np.array(list(map(len, keys)), np.int64), np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digest", "size", "keys"])

    return text_bytes(docs, "doc_id").mapInArrow(run, "doc_id long, digest binary, size long, keys array<long>")


def _runs(docs: DataFrame) -> DataFrame:
    """``node`` and ``runs``, its set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [run_set(t) for t in batch.column("text").to_pylist()]
            runs = list_array(np.array(list(map(len, sets)), np.int64), np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), runs], ["node", "runs"])

    return text_bytes(docs, "doc_id").mapInArrow(run, "node long, runs array<long>").dropDuplicates(["node"])


@F.pandas_udf(BooleanType())
def _overlap(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether two sets have nine tenths of their union in common."""

    def one(x: np.ndarray, y: np.ndarray) -> bool:
        common = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * common >= PERCENT * (len(x) + len(y) - common)

    return pd.Series([one(x, y) for x, y in zip(a, b)], dtype=bool)


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` and whether they are ``linked``."""
    a, b = (sets.select(F.col("node").alias(c), F.col("runs").alias(f"runs_{c}")) for c in "ab")
    return checkpointed(pairs.join(a, "a").join(b, "b").select("a", "b", _overlap("runs_a", "runs_b").alias("linked")))


def _pair(x: str, y: str) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _hub_pairs(members: DataFrame) -> DataFrame:
    """Each text with the hub of each of its segments: the text that meets most others anywhere."""
    met = members.groupBy("node").agg(F.sum("texts").alias("met"))
    hubs = members.join(met, "node").groupBy("key").agg(F.max_by("node", F.struct("met", "node")).alias("hub"))
    return members.join(hubs, "key").where("node != hub").select(*_pair("node", "hub")).distinct()


def _rare_pairs(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of different ``class`` that share one of the rarest runs of both.

    Put the runs of all texts in one order.  Linked texts of sizes n and m have at least
    0.9 / 1.9 (n + m) in common, so from their first common run on, that many are left in both.
    Runs that only one class has come first: no pair of two classes shares them.
    """
    items = checkpointed(nodes.join(sets, "node").select("node", "class", F.size("runs").alias("size"), F.explode("runs").alias("run")))
    common = items.groupBy("run").agg(F.count("*").alias("texts"), F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    own = Window.partitionBy("node")
    left = F.count("*").over(own) - F.row_number().over(own.orderBy("texts", "run")) + 1
    ranked = items.join(common.select("run", "texts"), "run").withColumn("left", left)
    first = checkpointed(ranked.where(F.col("left") * 100 >= F.col("size") * PERCENT).select("run", "node", "class", "size", "left"))
    # A run may be common in one large class: its texts are paired with those of others only.
    shares = first.groupBy("run", "class").count()
    largest = shares.groupBy("run").agg(F.max_by("class", F.struct("count", "class")).alias("largest"), F.count("*").alias("classes")).where("classes > 1")
    few = first.join(largest, "run").where("class != largest")
    other = first.select("run", *(F.col(c).alias(f"b_{c}") for c in ("node", "class", "size", "left")))
    enough = F.least("left", "b_left") * (100 + PERCENT) >= (F.col("size") + F.col("b_size")) * PERCENT
    return few.join(other, "run").where((F.col("class") != F.col("b_class")) & enough).select(*_pair("node", "b_node")).distinct()


def _other_pairs(members: DataFrame, found: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of texts that share a segment, but no class yet, and may be linked."""
    placed = checkpointed(members.join(found, "node", "left").withColumn("class", F.coalesce("class", "node")))
    mixed = placed.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("key")
    placed = checkpointed(placed.join(mixed, "key"))
    small = placed.where(F.col("texts") <= FEW)
    other = small.select("key", F.col("node").alias("b_node"), F.col("class").alias("b_class"))
    pairs = small.join(other, "key").where("node < b_node and class != b_class").select(*_pair("node", "b_node"))
    large = placed.where(F.col("texts") > FEW).select("node", "class").distinct()
    return pairs.union(_rare_pairs(large, sets)).distinct()


def linked_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``n_shingles`` is the size of the text's set of three-word runs.  Texts are linked if their
    sets have nine tenths of their union in common; ``component_id`` is the smallest id that
    links lead to.  Texts without words, null ones included, have an empty set and are linked
    with none.  A row with a null id has the component of an equal set, else none.
    """
    index = stored(_indexed(docs, docs.count()), "segments")
    nodes = checkpointed(index.where("size > 0").groupBy("digest").agg(F.min("doc_id").alias("node"), F.first("keys").alias("keys")).where("node is not null"))
    keys = nodes.select("node", F.explode("keys").alias("key"))
    shared = checkpointed(keys.groupBy("key").agg(F.count("*").alias("texts")).where("texts > 1"))
    members = checkpointed(keys.join(sized(shared), "key"))
    wanted = sized(members.select(F.col("node").alias("doc_id")).distinct())
    sets = stored(_runs(docs.join(wanted, "doc_id", "left_semi")), "sets")

    compared = _compared(_hub_pairs(members), sets)
    found = classes(compared.where("linked"))
    rest = _other_pairs(members, found, sets).join(compared, ["a", "b"], "left_anti")
    # a class needs no more than one link for each text
    links = found.where("node != class").select(F.col("node").alias("a"), F.col("class").alias("b"))
    links = links.union(_compared(rest, sets).where("linked").select("a", "b"))

    placed = nodes.select("digest", "node").join(classes(links), "node", "left").select("digest", F.coalesce("class", "node").alias("class"))
    component = F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("class"))
    return index.join(placed, "digest", "left").select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"))
