"""Exact copies: one row of each group of equal texts stays.

Texts that a large part of the rows share would all meet in one task of an ordinary
grouping.  A frequent-items sketch (Misra-Gries counters) therefore names the texts that
may be frequent; an exact count confirms them, and their few winners are broadcast, so
that their rows are settled where they are read.  All other digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xmlredact.llm.common import checkpointed, free_name, sized, stored

#: Digests settled by broadcast at most, and counters of the sketch that finds them.  Every
#: digest that more than about 1 in COUNTERS / 3 rows share is found.
FREQUENT, COUNTERS = 1000, 8192


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Returns ``row``, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  Texts are equal when identical; null counts as empty.  The row with
    the largest ``doc_id`` stays (a null id is smallest); of rows repeated with the same
    id and text, the last as read.  ``row`` numbers the rows of ``docs`` as
    ``monotonically_increasing_id`` does.
    """
    return _mark(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("_row")))


def _mark(numbered: DataFrame) -> DataFrame:
    """``mark_copies`` of rows that carry their number as ``_row``."""
    text = F.coalesce("text", F.lit(""))
    rows = checkpointed(numbered.select(F.col("_row").alias("row"), "doc_id", F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest")))
    found = rows.agg(F.expr(f"approx_top_k(hex(digest), {FREQUENT}, {COUNTERS})").alias("top"))
    named = found.select(F.explode("top").alias("top")).select(F.unhex("top.item").alias("digest"), F.col("top.count").alias("about")).where("about > 1")
    winner = [F.max(F.struct("doc_id", "row")).alias("winner"), F.count("*").alias("group_size")]
    frequent = checkpointed(rows.join(F.broadcast(named.select("digest")), "digest").groupBy("digest").agg(*winner))
    marked = rows.join(F.broadcast(frequent), "digest", "left")
    settled = marked.where("winner is not null")
    others = rows.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
    others = others.join(others.groupBy("digest").agg(*winner), "digest")
    columns = ["row", "doc_id", F.col("winner.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("winner.row")).alias("kept")]
    columns.append(F.lower(F.hex("digest")).alias("text_sha256"))
    return settled.select(*columns).unionByName(others.select(*columns))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, without the copies that ``mark_copies`` finds.

    The numbered rows are written once: a second scan of ``docs`` could be split otherwise
    and give the same numbers to other rows.
    """
    own, copy = free_name(docs, "row"), free_name(docs, "copy")
    numbered = stored(docs.withColumn(own, F.monotonically_increasing_id()), "numbered")
    marked = _mark(numbered.select("doc_id", "text", F.col(own).alias("_row")))
    dropped = checkpointed(marked.where("not kept").select(F.col("row").alias(copy)))
    return numbered.join(sized(dropped), F.col(own) == F.col(copy), "left_anti").drop(own)
