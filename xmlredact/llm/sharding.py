"""Dealing documents to shards of even row counts that keep equal texts together.

Balanced label propagation: documents with equal texts are linked, and start in shards chosen
by chance.  In every round, each linked group that is still scattered asks for the shard with
room for all of it that most of its members are in, and a shard takes the largest groups that
fit its quota.  Rounds go on until every group has its shard; only a group that fits nowhere is
cut.  A last step fills the shards up with unlinked documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from xmlredact.llm.common import checkpointed, sized

#: Rows that one task ranks.
RANKED_ROWS = 50_000


def _scattered(nodes: DataFrame) -> DataFrame:
    """``link``, ``copies`` and ``votes`` of linked groups: their members by shard."""
    each = nodes.where("linked").groupBy("link", "shard").count()
    votes = F.map_from_entries(F.collect_list(F.struct("shard", "count")))  # an entry for each shard at most
    return each.groupBy("link").agg(F.sum("count").alias("copies"), votes.alias("votes"))


def _settle(asking: DataFrame, rooms: list[int], groups: int) -> DataFrame:
    """The groups that get the shard they ask for: the largest first, as far as it has room."""
    parts = 1 + groups // len(rooms) // RANKED_ROWS
    # groups of one size class are ranked in parts
    bucket = -F.floor(F.log2("copies")) * parts + F.pmod(F.xxhash64("link"), F.lit(parts))
    asking = asking.withColumn("bucket", bucket)
    before = Window.partitionBy("target").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = asking.groupBy("target", "bucket").agg(F.sum("copies").alias("own")).select("target", "bucket", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("target", "bucket").orderBy(F.desc("copies"), "link").rowsBetween(Window.unboundedPreceding, 0)
    filled = F.col("base") + F.col("upto")
    ranked = asking.withColumn("upto", F.sum("copies").over(inside)).join(bases, ["target", "bucket"])
    return ranked.where(filled <= F.lit(rooms)[F.col("target")]).select("link", "target", "copies")


def _propagate(nodes: DataFrame, rooms: list[int]) -> DataFrame:
    """``nodes`` with every linked group in one shard, within the ``rooms`` of shards."""
    rooms, turn = list(rooms), 0
    scattered = checkpointed(_scattered(nodes))
    while groups := scattered.count():
        turn += 1
        # room for the whole group, then members that are there already, then chance
        wish = F.transform(F.lit(rooms), lambda room, s: F.when(room >= F.col("copies"), F.struct(F.coalesce(F.try_element_at("votes", s), F.lit(0)).alias("there"), F.xxhash64("link", s).alias("chance"), s.alias("shard"))))
        asking = checkpointed(scattered.withColumn("target", F.array_max(wish)["shard"]))
        settled = checkpointed(_settle(asking.where("target is not null"), rooms, groups))
        for r in settled.groupBy("target").agg(F.sum("copies").alias("n")).collect():  # a row for each shard
            rooms[r["target"]] -= r["n"]
        nodes = checkpointed(nodes.join(sized(settled.drop("copies")), "link", "left").withColumn("shard", F.coalesce("target", "shard")).drop("target"))
        scattered = checkpointed(asking.drop("target").join(settled, "link", "left_anti"))
        nowhere = asking.where("target is null").select("link", "copies")
        if nowhere.isEmpty():
            continue
        parts = F.greatest(F.lit(2), F.ceil(F.col("copies") * 1.2 / max(rooms)))
        part = F.xxhash64("link", F.pmod(F.xxhash64("row", F.lit(turn)), F.col("parts")))
        cut = nodes.join(sized(nowhere.select("link", parts.alias("parts"))), "link", "left")
        nodes = checkpointed(cut.withColumn("link", F.when(F.col("parts").isNull(), F.col("link")).otherwise(part)).withColumn("new", F.col("parts").isNotNull()).drop("parts"))
        again = _scattered(nodes.where("new"))
        scattered = checkpointed(scattered.join(nowhere, "link", "left_anti").unionByName(again))
        nodes = nodes.drop("new")
    return nodes


def assign(docs: DataFrame, shards: int = 40) -> DataFrame:
    """A shard and a slot for every row; row counts of shards differ by one at most.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``,
    ``shard`` and ``slot``, which is gapless from 0 in each shard.  A null text counts as
    empty.  Repeated rows are linked and placed each.  Equal texts are in one shard unless there
    are more of them than a shard holds, or no shard has room for all of them beside larger
    groups; then they are cut into as few parts as fit.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", "text").select(
        F.monotonically_increasing_id().alias("row"), "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text, F.sha2(text, 256)).alias("digest"),
    )
    rows = checkpointed(rows)
    total = rows.count()
    quota = max(1, total // shards)
    groups = rows.groupBy("digest").agg(F.count("*").alias("copies")).where("copies > 1")
    linked = rows.join(sized(checkpointed(groups)), "digest", "left")
    # unlinked rows link to themselves; parts of a group that no shard holds differ in size a little
    parts = F.when(F.col("copies") <= quota, 1).otherwise(F.ceil(F.col("copies") * 1.1 / quota))
    nodes = linked.select(
        "row", "doc_id", "size", "text_crc32", F.col("copies").isNotNull().alias("linked"),
        F.when(F.col("copies").isNull(), F.xxhash64("row")).otherwise(F.xxhash64("digest", F.pmod(F.xxhash64("row"), parts))).alias("link"),
        F.pmod(F.xxhash64("row", F.lit(7)), F.lit(shards)).cast("int").alias("shard"),
    )
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    return _level(_propagate(checkpointed(nodes), quotas), shards, total)


def _level(nodes: DataFrame, shards: int, total: int) -> DataFrame:
    """Exact quotas: rows beyond a shard's quota, unlinked ones first, fill free slots elsewhere."""
    buckets = 1 + total // shards // RANKED_ROWS
    bucket = F.when(F.col("linked"), 0).otherwise(buckets) + F.pmod(F.xxhash64("row", F.lit(11)), F.lit(buckets))
    nodes = nodes.withColumn("bucket", bucket)
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = nodes.groupBy("shard", "bucket").count().select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("shard", "bucket").orderBy("row")
    ranked = nodes.withColumn("place", F.row_number().over(inside) - 1).join(bases, ["shard", "bucket"])
    ranked = ranked.withColumn("place", F.col("place") + F.col("base"))

    spark = nodes.sparkSession
    loads = {r["shard"]: r["count"] for r in nodes.groupBy("shard").count().collect()}  # a row for each shard
    table, surplus, free = [], 0, 0
    for s in range(shards):
        load, quota = loads.get(s, 0), total // shards + (s < total % shards)
        table.append((s, load, quota, surplus, free))
        surplus, free = surplus + max(0, load - quota), free + max(0, quota - load)
    limits = spark.createDataFrame(table, "shard int, load long, quota long, surplus_base long, free_base long")
    own = ranked.join(F.broadcast(limits), "shard")
    columns = ["doc_id", "size", "text_crc32"]
    stay = own.where("place < quota").select(*columns, "shard", F.col("place").alias("slot"))
    targets = limits.where("load < quota").select(F.col("shard").alias("to"), F.col("load").alias("from_slot"), F.col("free_base").alias("first"), (F.col("free_base") + F.col("quota") - F.col("load")).alias("end"))
    moved = own.where("place >= quota").withColumn("turn", F.col("surplus_base") + F.col("place") - F.col("quota"))
    moved = moved.join(F.broadcast(targets), (F.col("turn") >= F.col("first")) & (F.col("turn") < F.col("end")))
    return stay.unionByName(moved.select(*columns, F.col("to").alias("shard"), (F.col("from_slot") + F.col("turn") - F.col("first")).alias("slot")))
