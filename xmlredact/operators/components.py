"""Connected components of very large graphs, by joins and minimums alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_least(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    """Add ``least``, the least ``b`` of each ``a``.  The minimum is partly taken before the shuffle."""
    keys = [*within, "a"]
    return edges.join(edges.groupBy(*keys).agg(F.min("b").alias("least")), keys)


def _edges(edges: DataFrame, within: Sequence[str], a: str, b: str) -> DataFrame:
    return edges.select(*within, F.col(a).alias("a"), F.col(b).alias("b"))


def least_members(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """The least member of each node's component.

    ``edges`` has the nodes ``a`` and ``b`` and the columns ``within``, none of them null; nodes of
    different ``within`` are different.  Returns ``within``, ``a`` and ``b``, the least node linked
    with ``a`` by any chain, for all nodes but these least ones.

    Each round links every node's greater neighbours with its least one, then its lesser ones, so
    long chains shrink fast and no node's neighbours ever meet in one row.  Rounds go on until no
    edge changes, and each is written to the checkpoint folder.
    """
    links = edges.filter("a <> b").select(*within, F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*links.columns))).first()
        if now == state:
            return links
        state = now
        both = _with_least(links.unionByName(_edges(links, within, "b", "a")), within)
        up = both.filter("b > a").withColumn("least", F.least("a", "least"))
        up = _with_least(_edges(up, within, "b", "least").distinct(), within)
        down = _edges(up, within, "a", "least").unionByName(_edges(up.filter("b > least"), within, "b", "least"))
        links = down.distinct().checkpoint()
