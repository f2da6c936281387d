"""Near copies: texts whose runs of five words overlap by four fifths or more.

A text is a bag of five-word runs.  BagMinHash draws its signature: every run has Poisson
processes over ranges of weight that double in width, each arrival has a place in that
range, and it counts if the run occurs often enough to reach the place.  The earliest
arrival in each slot is then shared by two texts with a probability equal to their weighted
Jaccard similarity.  Texts that agree in a band of slots are compared exactly.

A band's bucket of a few texts is compared in pairs.  In a larger one, all texts are compared
with one of them, the hub, so that a large group costs a few comparisons for each member.
Texts that this leaves in different classes are compared only if they share one of their
rarest runs, as two texts that are similar enough must.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from xmlredact.llm.common import checkpointed, free_name, list_array, sized, stored, texts_of
from xmlredact.sources.batches import slices

RUN, SIMILAR = 5, 0.8
#: Texts at the least similarity share one of the bands with a probability of 0.99995.
BANDS, ROWS = 25, 5
SLOTS = BANDS * ROWS
#: Texts in a bucket that are compared in pairs, at most; larger buckets have a hub.
FEW = 8
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers from any."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(texts: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """A digest of each text's words, and all distinct runs as (text, run, times).

    Words are what white space separates, in lower case.  A text of fewer than five words
    is one run; one without words has none.
    """
    split = [t.lower().split() for t in texts]
    digests = [xxhash.xxh3_128_digest(" ".join(w)) for w in split]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    words = np.fromiter((xxhash.xxh3_64_intdigest(w) for s in split for w in s), np.uint64, sizes.sum())
    words = np.concatenate([words, np.zeros(RUN, np.uint64)])
    n = np.where(sizes < RUN, np.minimum(sizes, 1), sizes - RUN + 1)
    owner = np.repeat(np.arange(len(texts)), n)
    at = np.arange(n.sum()) + np.repeat(np.cumsum(sizes) - sizes - (np.cumsum(n) - n), n)
    run = np.zeros(len(at), np.uint64)
    for k in range(RUN):
        inside = k < sizes[owner]
        run = _mix(run * GOLDEN + np.where(inside, words[at + k], np.uint64(k)))
    order = np.lexsort((run, owner))
    owner, run = owner[order], run[order]
    first = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (run[1:] != run[:-1])])[: len(run)])
    return digests, owner[first], run[first], np.diff(first, append=len(run))


def signatures(texts: int, owner: np.ndarray, run: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The earliest arrival in each slot of each text; infinite for texts without runs."""
    best = np.full(texts * SLOTS, np.inf)
    levels = np.ceil(np.log2(times)).astype(np.int64) + 1
    row = np.repeat(np.arange(len(run)), levels)
    level = np.arange(len(row)) - np.repeat(np.cumsum(levels) - levels, levels)
    width = np.where(level > 0, 2.0 ** (level - 1), 1.0)  # weights 1, 2, 3 to 4, 5 to 8, ...
    lowest = np.where(level > 0, width + 1, 1.0)
    owner, times, clock = owner[row], times[row], np.zeros(len(row))
    state = _mix(run[row] + level.astype(np.uint64) * GOLDEN)
    while len(state):
        state = _mix(state + GOLDEN)
        clock = clock - np.log(((state >> np.uint64(11)).astype(float) + 1) / 2.0**53) / width
        draw = _mix(state ^ GOLDEN)
        slot = (draw >> np.uint64(32)).astype(np.int64) * SLOTS >> 32
        place = lowest + np.floor((draw & np.uint64(2**32 - 1)).astype(float) / 2.0**32 * width)
        counts = place <= times
        np.minimum.at(best, (owner * SLOTS + slot)[counts], clock[counts])
        last = best.reshape(-1, SLOTS).max(axis=1)
        go = clock < last[owner]
        owner, times, clock, state, width, lowest = (x[go] for x in (owner, times, clock, state, width, lowest))
    return best.reshape(-1, SLOTS)


def _sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` of the words and ``bands`` of the signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = _mix(np.arange(1, BANDS + 1, dtype=np.uint64))
        for batch in slices(batches, "text", 1 << 20):
            digests, *bag = runs(texts_of(batch))
            slots = signatures(batch.num_rows, *bag).view(np.uint64).reshape(-1, BANDS, ROWS)
            bands = np.broadcast_to(salt, slots.shape[:2])
            for k in range(ROWS):
                bands = _mix(bands * GOLDEN + slots[:, :, k])
            columns = [batch.column("doc_id"), pa.array(digests, pa.binary()), list_array(np.full(len(bands), BANDS), bands.view(np.int64).ravel())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digest", "bands"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, digest binary, bands array<long>")


def _bags(docs: DataFrame) -> DataFrame:
    """``node`` and ``bag``: its runs as 32-bit numbers, repetitions told apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            _, owner, own, times = runs(texts_of(batch))
            again = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            owner, own = np.repeat(owner, times), _mix(np.repeat(own, times) + again.astype(np.uint64)) >> np.uint64(32)
            own = own.astype(np.uint32)
            sizes = np.bincount(owner, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), list_array(sizes, own.view(np.int32))], ["node", "bag"])

    return docs.mapInArrow(run, "node long, bag array<int>").dropDuplicates(["node"])


@F.pandas_udf(DoubleType())
def _similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """Overlap of two bags over their union."""

    def one(x: np.ndarray, y: np.ndarray) -> float:
        common = len(np.intersect1d(x, y, assume_unique=True))
        return common / max(1, len(x) + len(y) - common)

    return pd.Series([one(x, y) for x, y in zip(a, b)], dtype=float)


def classes(links: DataFrame) -> DataFrame:
    """``node`` and ``class``, the smallest node it is linked to over any path (columns ``a``, ``b``)."""
    both = checkpointed(links.select("a", "b").union(links.select("b", "a")).distinct())
    found = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("class")))
    while True:
        near = both.join(found, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("class").alias("near"))
        step = found.join(near, "node").select("node", F.col("class").alias("old"), F.least("class", "near").alias("class"))
        # a class's own node may already have moved on to a smaller one
        ahead = found.select(F.col("node").alias("class"), F.col("class").alias("ahead"))
        step = checkpointed(step.join(ahead, "class").select("node", "old", F.least("class", "ahead").alias("class")))
        found = step.select("node", "class")
        if step.where("class < old").isEmpty():
            return found


def _bucket_pairs(members: DataFrame) -> DataFrame:
    """Pairs to compare, ``a`` below ``b``: all of a small bucket, or each text with its bucket's hub.

    The hub is the text that meets most others over all its buckets: it lies in the middle
    of its group, so more texts are similar to it than to one chosen at random.
    """
    small, large = members.where(F.col("texts") <= FEW), members.where(F.col("texts") > FEW)
    each = small.select("bucket", F.col("node").alias("a")).join(small.select("bucket", F.col("node").alias("b")), "bucket").where("a < b")
    met = large.groupBy("node").agg(F.sum("texts").alias("met"))
    hubs = large.join(met, "node").groupBy("bucket").agg(F.max_by("node", F.struct("met", "node")).alias("hub"))
    with_hub = large.join(hubs, "bucket").where("node != hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
    return each.select("a", "b").union(with_hub).distinct()


def _compared(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """The pairs with their exact ``similarity``."""
    a, b = (bags.select(F.col("node").alias(c), F.col("bag").alias(f"bag_{c}")) for c in "ab")
    both = pairs.join(a, "a").join(b, "b")
    return checkpointed(both.select("a", "b", _similarity("bag_a", "bag_b").alias("similarity")))


def _rare_pairs(placed: DataFrame, bags: DataFrame) -> DataFrame:
    """Pairs of different classes that share one of the rarest runs of both.

    Texts with a similarity of s share the part s of either's runs.  So if the runs of all
    texts are put in one order, the first 1 - s of both, and one more, have one in common.
    From the first common run on, enough runs must be left for the whole overlap.
    """
    mixed = placed.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("bucket")
    left = placed.join(mixed, "bucket").select("node", "class").distinct()
    items = left.join(bags, "node").select("node", "class", F.size("bag").alias("size"), F.explode("bag").alias("item"))
    items = checkpointed(items)
    common = items.groupBy("item").count().where("count > 1")
    own = Window.partitionBy("node")
    ranked = items.join(common, "item").withColumn("place", F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("count", "item")))
    first = checkpointed(ranked.where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * SIMILAR) + 1).select("item", "node", "class", "size", (F.col("size") - F.col("place") + 1).alias("left")))
    other = first.select("item", *(F.col(c).alias(f"b_{c}") for c in ("node", "class", "size", "left")))
    overlap = F.floor((F.col("size") + F.col("b_size")) * (SIMILAR / (1 + SIMILAR)))
    alike = (F.col("class") != F.col("b_class")) & (F.least("left", "b_left") >= overlap)
    return first.join(other, "item").where((F.col("node") < F.col("b_node")) & alike).select(F.col("node").alias("a"), F.col("b_node").alias("b")).distinct()


def mark_near_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: its class of near copies, and whether it stays.

    Returns ``doc_id``, ``class_id`` (the smallest id of the class), ``class_size`` and
    ``kept``, true for that smallest id.  Classes are connected: each text has a similarity
    of 0.8 or more to another one of its class.  Texts with the same words are equal, and
    so are all texts without words; null counts as empty.  Ids are whole numbers and should
    be unique.  Rows with a null id belong to the class of an equal text, else to none, and stay.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(_sketches(docs), "sketches")
    nodes = checkpointed(sketches.groupBy("digest").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")).where("node is not null"))
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("texts")).where("texts > 1")
    members = checkpointed(buckets.join(shared, "bucket"))
    wanted = sized(members.select(F.col("node").alias("doc_id")).distinct())
    bags = stored(_bags(docs.join(wanted, "doc_id", "left_semi")), "bags")

    compared = _compared(_bucket_pairs(members), bags)
    found = classes(compared.where(F.col("similarity") >= SIMILAR))
    placed = members.where(F.col("texts") > FEW).join(found, "node", "left").withColumn("class", F.coalesce("class", "node"))
    rest = _rare_pairs(checkpointed(placed), bags).join(compared, ["a", "b"], "left_anti")
    # a class needs no more than one link for each text
    links = found.where("node != class").select(F.col("node").alias("a"), F.col("class").alias("b"))
    links = links.union(_compared(rest, bags).where(F.col("similarity") >= SIMILAR).select("a", "b"))

    placed = nodes.select("digest", "node").join(classes(links), "node", "left").select("digest", F.coalesce("class", "node").alias("class_id"))
    sizes = sketches.groupBy("digest").agg(F.count("*").alias("n")).join(placed, "digest").groupBy("class_id").agg(F.sum("n").alias("class_size"))
    known = placed.join(sizes, "class_id")
    marked = sketches.select("doc_id", "digest").join(known, "digest", "left")
    kept = F.coalesce(F.col("doc_id") == F.col("class_id"), F.col("class_id").isNull())
    return marked.select("doc_id", "class_id", F.coalesce("class_size", F.lit(1)).alias("class_size"), kept.alias("kept"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, one document of each class.

    Rows repeated with one id stay or go together.
    """
    copy = free_name(docs, "copy")
    dropped = checkpointed(mark_near_copies(docs).where("not kept").select(F.col("doc_id").alias(copy)).distinct())
    return docs.join(sized(dropped), F.col("doc_id") == F.col(copy), "left_anti")
