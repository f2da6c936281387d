"""Reports over booking records (one row per record read, as the XML reader yields them).

All of these are declarative DataFrame plans.  Aggregations that meet the hot
booking (one id can hold a tenth of all pushes) use aggregates with map-side
partial aggregation (``count``, ``max_by``, ``min``/``max``), so a hot key is
combined inside each task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from xmlredact.functions.keys import parse_key, parse_key_text
from xmlredact.functions.names import base_name, decode_file_uri, name_locator, record_name_time


def array_size(arr: Column) -> Column:
    """Number of elements, 0 when the array is null."""
    return F.coalesce(F.when(arr.isNotNull(), F.size(arr)), F.lit(0)).cast("int")


def with_name_time(df: DataFrame, file_col: str = "fileName") -> DataFrame:
    """Add ``name_time``: the UTC time in the decoded base name of ``file_col``."""
    return df.withColumn("name_time", record_name_time(base_name(decode_file_uri(file_col))))


def version_order(name_time: Column, file_name: Column) -> Column:
    """Ordering of pushes of one booking: name time (null lowest), then file name."""
    return F.struct(name_time.isNotNull().alias("has_time"), name_time.alias("t"), file_name.alias("f"))


def file_names(df: DataFrame, file_col: str = "fileName") -> DataFrame:
    """One row per distinct lineage URI: decoded text, base name, push time and locator."""
    d = df.select(file_col).distinct()
    dec = decode_file_uri(file_col)
    return d.select(
        F.col(file_col).alias("fileName"),
        dec.alias("decoded"),
        base_name(dec).alias("base"),
    ).select(
        "fileName",
        "decoded",
        "base",
        record_name_time("base").alias("name_time"),
        name_locator("base").alias("locator"),
    )


def latest_versions(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Keep the latest push of each ``PNRid`` (greatest name time, then file name)."""
    d = with_name_time(df)
    keep = list(columns) if columns is not None else [c for c in d.columns if c != "PNRid"]
    best = d.groupBy("PNRid").agg(
        F.max_by(F.struct(*[F.col(c) for c in keep]), version_order(F.col("name_time"), F.col("fileName"))).alias("r")
    )
    return best.select("PNRid", "r.*")


def file_index(df: DataFrame) -> DataFrame:
    """Per booking id: rows, distinct files, first and last push time."""
    d = with_name_time(df)
    return d.groupBy("PNRid").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("fileName").alias("files"),
        F.min("name_time").alias("first_push"),
        F.max("name_time").alias("last_push"),
    )


def duplicate_records(df: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in every column (nulls equal to nulls).

    Two phases keep the shuffle small when copies are rare: a 64-bit hash of every
    row is counted first (partial counts, 8-byte keys), then only rows whose hash
    occurs twice are grouped exactly on all columns, so a hash collision can add
    work but never a wrong group.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    hashed = df.withColumn("_h", F.xxhash64(*cols))
    repeated = hashed.groupBy("_h").count().filter(F.col("count") >= 2).select("_h")
    candidates = hashed.join(repeated, "_h", "left_semi").drop("_h")
    return (
        candidates.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("PNRid", "fileName", "copies")
    )


def push_counts(df: DataFrame) -> DataFrame:
    """Pushes per booking id and their share of all rows."""
    total = df.select(F.count(F.lit(1))).scalar()
    return df.groupBy("PNRid").agg(F.count(F.lit(1)).alias("pushes")).withColumn(
        "share", F.col("pushes") / total
    )


def top_pushed(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most pushed booking ids, ranked by pushes then id."""
    top = push_counts(df).orderBy(F.desc("pushes"), F.asc("PNRid")).limit(n)
    w = Window.orderBy(F.desc("pushes"), F.asc("PNRid"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "PNRid", "pushes", "share")


def heavy_hitters(df: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Booking ids holding more than ``threshold`` of all rows, with their share.

    The per-id counts are combined inside each task before the shuffle, so one pass
    ships at most one partial count per id and task; the shares are exact.
    """
    return push_counts(df).filter(F.col("share") > threshold).select("PNRid", "share")


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` rows by ``PNRid``, ``fileName``, ``recordLocator`` (nulls last)."""
    order = [F.asc("PNRid"), F.asc("fileName"), F.asc_nulls_last("recordLocator")]
    top = df.select("PNRid", "fileName", "recordLocator").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def filter_keys(df: DataFrame, values: Iterable[str], key: str = "PNRid") -> DataFrame:
    """Rows whose numeric ``key`` equals one of the key texts; invalid texts match nothing."""
    valid = sorted({v for v in (parse_key_text(t) for t in values) if v is not None})
    return df.filter(F.col(key).isin(valid)) if valid else df.limit(0)


def flatten_travelers(df: DataFrame) -> DataFrame:
    """One row per traveler of each record, with its 1-based position."""
    t = df.select("PNRid", "fileName", F.posexplode("Travelers.Traveler").alias("pos", "t"))
    return t.select(
        "PNRid",
        "fileName",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("t.firstName").alias("firstName"),
        F.col("t.middleName").alias("middleName"),
        F.col("t.lastName").alias("lastName"),
        F.col("t.email").alias("email"),
        F.col("t.Phone.value").alias("phone"),
        F.col("t.Phone.kind").alias("phone_kind"),
    )


def flatten_segments(df: DataFrame) -> DataFrame:
    """One row per itinerary segment of each record, with its 1-based position."""
    s = df.select("PNRid", "fileName", F.posexplode("Segments.Segment").alias("pos", "s"))
    return s.select(
        "PNRid",
        "fileName",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("s.xsi_type").alias("segment_type"),
        F.col("s.segmentNumber").alias("segmentNumber"),
        F.col("s.carrier").alias("carrier"),
        F.col("s.flightNumber").alias("flightNumber"),
        F.col("s.origin").alias("origin"),
        F.col("s.destination").alias("destination"),
        F.col("s.departure").alias("departure"),
        F.col("s.Fare.Total.value").alias("fare_total"),
        F.col("s.Fare.Total.currency").alias("currency"),
    )


def approx_distinct_daily(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct booking ids per UTC day of the push time in the file name.

    HyperLogLog++ sketches are merged across tasks, so one booking with many pushes
    costs no more than any other.
    """
    d = with_name_time(df).filter(F.col("name_time").isNotNull())
    return d.groupBy(F.to_date("name_time").alias("day")).agg(
        F.approx_count_distinct("PNRid", rsd).cast("double").alias("distinct_pnrs")
    )


# ------------------------------------------------------------------------ look-ups

def normalize_keys(lookups: DataFrame, key_col: str = "pnr_key") -> DataFrame:
    """``lookup_id, pnr, reason`` for each look-up request."""
    from xmlredact.functions.keys import key_reason

    return lookups.select("lookup_id", parse_key(key_col).alias("pnr"), key_reason(key_col).alias("reason"))


def lookup_counts(lookups: DataFrame, records: DataFrame, broadcast_rows: int = 1_000_000) -> DataFrame:
    """For each valid look-up: records and files of the booking, first and last file name.

    Records are first reduced to the requested ids.  The distinct requested ids are
    broadcast when their count is under ``broadcast_rows`` (checked with a count);
    otherwise the semi-join shuffles both sides.
    """
    keys = normalize_keys(lookups).filter(F.col("pnr").isNotNull())
    wanted = keys.select(F.col("pnr").alias("PNRid")).distinct()
    n = wanted.count()
    side = F.broadcast(wanted) if n <= broadcast_rows else wanted
    hits = records.select("PNRid", "fileName").join(side, "PNRid", "left_semi")
    per_id = hits.groupBy("PNRid").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("fileName").alias("files"),
        F.min("fileName").alias("first_file"),
        F.max("fileName").alias("last_file"),
    )
    out = keys.join(per_id, keys["pnr"] == per_id["PNRid"], "left")
    return out.select(
        "lookup_id",
        "pnr",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        "first_file",
        "last_file",
    )
