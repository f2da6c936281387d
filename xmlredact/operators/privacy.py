"""Keyed tokens in place of identifiers, and the risk that masked records still single people out."""

from __future__ import annotations

import hmac
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from xmlredact.functions.keys import parse_key
from xmlredact.functions.mask import mask_value

#: Counted rows that are broadcast at most; more are joined through a shuffle.
BROADCAST_ROWS = 1_000_000


def keyed_tokens(secret: str) -> Callable[[Column], Column]:
    """A function of an array of texts that gives the HMAC-SHA-256 of each, in hexadecimal.

    Equal texts have equal tokens under the same secret; nulls stay null.  The secret is part of
    the function that tasks run, never of an expression: query plans, which event logs keep, do
    not show it.
    """

    @F.pandas_udf(ArrayType(StringType()))
    def tokens(arrays: pd.Series) -> pd.Series:
        start, known = hmac.new(secret.encode("utf-8"), digestmod="sha256"), {None: None}

        def one(text: str | None) -> str | None:
            if text not in known:
                own = start.copy()
                own.update(text.encode("utf-8"))
                known[text] = own.hexdigest()
            return known[text]

        return pd.Series([list(map(one, texts)) for texts in arrays], dtype=object)

    return tokens


def pseudonymize_lookups(lookups: DataFrame, secret: str) -> DataFrame:
    """Look-up requests with the token of their booking id, null for an invalid one, as ``PNRid``."""
    token = keyed_tokens(secret)(F.array(parse_key("pnr_key").cast("string")))
    return lookups.select("lookup_id", token[0].alias("PNRid"), "asked_at", "asked_by")


def pseudonymize_records(records: DataFrame, lookups: DataFrame, secret: str) -> DataFrame:
    """Records with tokens for booking ids, locators and names, and the number of look-ups of each.

    ``lookups`` come from ``pseudonymize_lookups`` with the same secret.  File names are left out,
    as they hold locators.
    """
    first, last = (F.col(f"Travelers.Traveler.{n}") for n in ("firstName", "lastName"))
    none = F.array().cast("array<string>")
    texts = F.concat(F.array(F.col("PNRid").cast("string"), F.col("recordLocator")), F.coalesce(first, none), F.coalesce(last, none))
    size = F.coalesce(F.size(first), F.lit(0))
    own = records.select(keyed_tokens(secret)(texts).alias("tokens"), F.when(first.isNotNull(), size).alias("travelers"), "platformID")
    tokens = own.select(
        F.col("tokens")[0].alias("PNRid"),
        F.col("tokens")[1].alias("recordLocator"),
        F.slice("tokens", F.lit(3), F.col("travelers")).alias("first_names"),
        F.slice("tokens", F.lit(3) + F.col("travelers"), F.col("travelers")).alias("last_names"),
        "platformID",
    )
    counts = lookups.filter(F.col("PNRid").isNotNull()).groupBy("PNRid").agg(F.count(F.lit(1)).alias("lookups"))
    counts = F.broadcast(counts) if counts.count() <= BROADCAST_ROWS else counts
    return tokens.join(counts, "PNRid", "left").withColumn("lookups", F.coalesce("lookups", F.lit(0)))


def reidentification_risk(records: DataFrame) -> DataFrame:
    """How many travelers share what masking leaves readable, by the number of bookings that have it.

    That is a birth date and the lengths of the words of a first and last name.  Returns
    ``bookings``, ``combinations`` and ``travelers``; the row for one booking counts those who can
    be singled out.  Travelers are first counted for each combination and booking, so that a very
    common combination is spread over tasks.
    """
    people = records.select("PNRid", F.explode("Travelers.Traveler").alias("t")).filter(F.col("t").isNotNull())
    readable = [F.col("t.birthDate").alias("born"), mask_value("t.firstName").alias("first"), mask_value("t.lastName").alias("last")]
    each = people.groupBy("PNRid", *readable).count()
    combinations = each.groupBy("born", "first", "last").agg(F.count(F.lit(1)).alias("bookings"), F.sum("count").alias("travelers"))
    return combinations.groupBy("bookings").agg(F.count(F.lit(1)).alias("combinations"), F.sum("travelers").alias("travelers"))


def coarsen_birth_dates(records: DataFrame, bookings: int = 5) -> DataFrame:
    """Masked travelers with birth dates only as coarse as needed, one row each.

    A combination of birth date and masked names that fewer than ``bookings`` bookings share gives
    way to a coarser one: year and month, the year, no date, and at last no names either.  So every
    combination left, but the empty one, stands for at least ``bookings`` bookings.  Returns
    ``birth_date``, ``first_name``, ``last_name``, ``GDS`` and ``platformID``.

    Equal travelers of a booking are carried as one row with their number.  Each step joins with
    the rare combinations only and is written to the checkpoint folder.
    """
    present = ["birth_date", "first_name", "last_name"]
    people = records.select("PNRid", "GDS", "platformID", F.explode("Travelers.Traveler").alias("t")).filter("t is not null")
    named = [F.col("t.birthDate").alias("birth_date"), mask_value("t.firstName").alias("first_name"), mask_value("t.lastName").alias("last_name")]
    rows = people.groupBy(*named, "PNRid", "GDS", "platformID").count().checkpoint()
    for length in (7, 4, 0, None):
        shared = rows.select(*present, "PNRid").distinct().groupBy(*present).agg(F.count(F.lit(1)).alias("shared"))
        rare = shared.filter(F.col("shared") < bookings).select(*(F.col(c).alias(f"rare_{c}") for c in present), F.lit(True).alias("rare"))
        same = [F.col(c).eqNullSafe(F.col(f"rare_{c}")) for c in present]
        date = F.substring("birth_date", 1, length) if length else F.lit(None)
        coarser = {"birth_date": date} if length is not None else dict.fromkeys(present, F.lit(None))
        kept = {c: F.when(F.col("rare"), value.cast("string")).otherwise(F.col(c)) for c, value in coarser.items()}
        rows = rows.join(rare, same, "left").withColumns(kept).select(rows.columns).checkpoint()
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), "count"))).select(*present, "GDS", "platformID")
