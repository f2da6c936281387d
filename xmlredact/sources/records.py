"""Records inside XML documents, parsed by Spark's built-in ``from_xml``.

A record is an element named by the row tag: the document root itself, or a child
of a root named row tag + ``s`` (``<pnr>`` or ``<pnrs><pnr/>...</pnrs>``).  Parsing
is JVM-side; leaf text is kept exactly (no trimming), entities and CDATA are
decoded, an empty element gives ``''`` and an absent one null.  Element names match
the schema ignoring case.

``TEXT_SCHEMA`` is the booking push layout with every leaf as text, so that values
such as ``007`` keep their leading zeros and no inference pass is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xmlredact.sources.documents import check_documents

XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "validateName": "false",
}


def _s(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


_PHONE = T.StructType(_s("_VALUE", "_kind"))
_TRAVELER = T.StructType(
    _s("firstName", "middleName", "lastName", "birthDate")
    + [T.StructField("Phone", _PHONE)]
    + _s("email", "loyalty.number")
)
_FARE = T.StructType(
    _s("basis") + [T.StructField("Total", T.StructType(_s("_VALUE", "_currency")))]
)
_SEGMENT = T.StructType(
    _s(
        "_xsi:type",
        "segmentNumber",
        "TDSValidated",
        "carrier",
        "flightNumber",
        "origin",
        "destination",
        "departure",
    )
    + [T.StructField("Fare", _FARE)]
)

# Booking push record with every leaf read as text.
TEXT_SCHEMA = T.StructType(
    _s("_xmlns", "_xmlns:xsi", "PNRid", "recordLocator", "GDS", "platformID")
    + _s("BookingDateTime", "etrHits")
    + [
        T.StructField("Agency", T.StructType(_s("iataNumber", "pseudoCity", "agentEmail"))),
        T.StructField(
            "Travelers",
            T.StructType([T.StructField("Traveler", T.ArrayType(_TRAVELER))]),
        ),
        T.StructField(
            "Segments",
            T.StructType([T.StructField("Segment", T.ArrayType(_SEGMENT))]),
        ),
        T.StructField(
            "Remarks",
            T.StructType([T.StructField("Remark", T.ArrayType(T.StringType()))]),
        ),
    ]
)


def records_column(xml: Column, root: Column, row_tag: str, schema: T.StructType) -> Column:
    """``array<record>`` of one checked document (null unless its root holds records)."""
    batch = T.StructType([T.StructField(row_tag, T.ArrayType(schema))])
    return (
        F.when(root == row_tag, F.array(F.from_xml(xml, schema, XML_OPTIONS)))
        .when(root == row_tag + "s", F.from_xml(xml, batch, XML_OPTIONS).getField(row_tag))
    )


def parse_records(
    docs: DataFrame,
    row_tag: str = "pnr",
    schema: T.StructType = TEXT_SCHEMA,
    checked: bool = False,
) -> DataFrame:
    """``path, position, record`` for every record of every well-formed document.

    ``position`` is the 1-based order of the record in its file.  Documents that are
    not well-formed contribute nothing (see ``quarantine``).  Other columns of
    ``docs`` are carried along.
    """
    d = docs if checked else check_documents(docs)
    keep = [c for c in d.columns if c not in ("xml", "well_formed", "root", "tags")]
    recs = d.filter(F.col("well_formed")).select(
        *keep, records_column(F.col("xml"), F.col("root"), row_tag, schema).alias("_recs")
    )
    return recs.select(
        *keep,
        F.posexplode("_recs").alias("_pos", "record"),
    ).select(*keep, (F.col("_pos") + 1).cast("int").alias("position"), "record")


def quarantine(docs: DataFrame, checked: bool = False) -> DataFrame:
    """Paths of documents that are not well-formed XML 1.0 (empty files included)."""
    d = docs if checked else check_documents(docs)
    return d.filter(~F.col("well_formed")).select("path")


#: What may stand before a document's root: byte order mark, declaration, document type.
PROLOG = r"^\x{FEFF}?\s*(<\?xml[^>]*\?>)?\s*(<!DOCTYPE[^>\[]*(\[[^\]]*\])?[^>]*>)?"


def infer_schema(docs: DataFrame, row_tag: str = "pnr", sampling_ratio: float = 1.0, infer_types: bool = False) -> T.StructType:
    """One nested schema across the records of well-formed documents, leaves as text.

    Uses Spark's XML schema inference with ``inferSchema=false``: the structure
    (structs, repeated elements as arrays, attributes as ``_name``) is derived from
    the data while every leaf stays a string, so masking never sees a rewritten
    number.  Inference takes a document's root as the record, so documents of one
    record are wrapped in the root of many: both kinds then add to the same fields.

    With ``infer_types`` leaves get the types that Spark finds in their values, such as
    numbers and dates; their text is then not kept as written.
    """
    spark = docs.sparkSession
    many = row_tag + "s"
    body = F.regexp_replace("xml", PROLOG, "")
    wrapped = F.when(F.col("root") == row_tag, F.concat(F.lit(f"<{many}>"), body, F.lit(f"</{many}>"))).otherwise(F.col("xml"))
    good = check_documents(docs).filter(F.col("well_formed") & F.col("root").isin(row_tag, many)).select(wrapped)
    rdd = good.rdd.map(lambda r: r[0])
    found = (
        spark.read.options(
            rowTag=many,
            inferSchema=str(infer_types).lower(),
            ignoreSurroundingSpaces="false",
            mode="DROPMALFORMED",
            samplingRatio=str(sampling_ratio),
        )
        .xml(rdd)
        .schema
    )
    record = found[row_tag].dataType if row_tag in found.names else T.StructType()
    record = record.elementType if isinstance(record, T.ArrayType) else record
    return record if isinstance(record, T.StructType) else T.StructType()
