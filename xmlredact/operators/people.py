"""The same traveler in many bookings, found by names and shared contacts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xmlredact.functions.mask import KEPT_WHITESPACE
from xmlredact.operators.components import least_members

_NAMES = ["first_name", "last_name"]


def _plain(text: Column) -> Column:
    return F.nullif(F.lower(F.btrim(text, F.lit(KEPT_WHITESPACE))), F.lit(""))


def known_travelers(records: DataFrame) -> DataFrame:
    """``PNRid``, ``fileName``, names, ``email`` and ``phone`` of each traveler, trimmed and in lower case.

    ``known`` is false for those without a first name, a last name or any contact.
    """
    people = records.select("PNRid", "fileName", F.explode("Travelers.Traveler").alias("t")).filter("t is not null")
    fields = {"first_name": "firstName", "last_name": "lastName", "email": "email", "phone": "Phone.value"}
    out = people.select("PNRid", "fileName", *(_plain(F.col(f"t.{path}")).alias(name) for name, path in fields.items()))
    known = F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.coalesce("email", "phone").isNotNull()
    return out.withColumn("known", known)


def person_contacts(travelers: DataFrame) -> DataFrame:
    """Every contact (``any_contact``) of each person, and ``contact``, the least one, which names the person.

    Known travelers of the same names are one person if they share an e-mail address or a phone
    number, or if a chain of such travelers links them.
    """
    known = travelers.filter("known")
    pairs = known.select(*_NAMES, F.coalesce("email", "phone").alias("a"), F.coalesce("phone", "email").alias("b")).distinct()
    least = least_members(pairs, _NAMES).select(*_NAMES, F.col("a").alias("any_contact"), F.col("b").alias("contact"))
    contacts = pairs.select(*_NAMES, F.explode(F.array("a", "b")).alias("any_contact")).distinct()
    found = contacts.join(least, [*_NAMES, "any_contact"], "left")
    return found.withColumn("contact", F.coalesce("contact", "any_contact"))


def person_bookings(travelers: DataFrame, contacts: DataFrame) -> DataFrame:
    """How many ``travelers`` elements of each person each of their bookings holds."""
    known = travelers.filter("known").withColumn("any_contact", F.coalesce("email", "phone"))
    counts = known.groupBy(*_NAMES, "any_contact", "PNRid").count()
    owned = counts.join(contacts, [*_NAMES, "any_contact"])
    return owned.groupBy(*_NAMES, "contact", "PNRid").agg(F.sum("count").alias("travelers"))
