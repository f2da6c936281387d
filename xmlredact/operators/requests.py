"""Masking requests: validating arguments, resolving paths, running a batch.

A request carries the two arguments of a masking job: a row tag and a
comma-separated mask list.  Resolution against a record schema happens in Spark:
the schema's paths form a small table (its size is bounded by the schema, not by
the data) that is broadcast and joined with the requests' items.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xmlredact.functions.paths import item_steps, mask_list_column, mask_list_items
from xmlredact.operators.masking import leaf_counts, leaf_paths, mask_fields

log = logging.getLogger(__name__)

NODE_SCHEMA = "key array<string>, resolved string, kind string, leaves array<array<string>>"


def _blank(c) -> F.Column:
    return c.isNull() | (F.regexp_replace(c, r"\s", "") == "")


def parse_requests(requests: DataFrame) -> DataFrame:
    """``request_id, valid, reason, paths`` for every request."""
    tag, fields = F.col("row_tag"), F.col("fields_to_mask")
    reason = F.when(_blank(tag), "missing row_tag").when(_blank(fields), "missing fields_to_mask")
    return requests.select(
        "request_id",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        F.when(reason.isNull(), mask_list_column(fields)).alias("paths"),
    )


def schema_nodes(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """Every field path of ``schema`` (arrays passed through) with its kind and leaves."""
    rows = []

    def walk(dtype: T.DataType, prefix: tuple) -> None:
        while isinstance(dtype, T.ArrayType):
            dtype = dtype.elementType
        if not isinstance(dtype, T.StructType):
            return
        for f in dtype.fields:
            path = prefix + (f.name,)
            inner = f.dataType
            while isinstance(inner, T.ArrayType):
                inner = inner.elementType
            if isinstance(inner, T.StructType):
                leaves = leaf_paths(f.dataType, path, protect=True)
                rows.append(([s.lower() for s in path], ".".join(path), "struct", [[s.lower() for s in p] for p in leaves]))
                walk(f.dataType, path)
            else:
                rows.append(([s.lower() for s in path], ".".join(path), "leaf", [[s.lower() for s in path]]))

    walk(schema, ())
    nodes = spark.createDataFrame(rows, NODE_SCHEMA)
    return nodes.dropDuplicates(["key"])


def resolve_requests(requests: DataFrame, schema: T.StructType) -> DataFrame:
    """``request_id, position, item, resolved, kind`` for every non-empty item."""
    items = requests.select(
        "request_id", F.posexplode(mask_list_items("fields_to_mask", dedupe=False)).alias("pos", "item")
    )
    keyed = items.withColumn("key", F.transform(item_steps(F.col("item")), lambda s: F.lower(s)))
    nodes = F.broadcast(schema_nodes(requests.sparkSession, schema))
    out = keyed.join(nodes, "key", "left")
    return out.select(
        "request_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "item",
        "resolved",
        F.coalesce("kind", F.lit("unknown")).alias("kind"),
    )


def runnable(requests: DataFrame, row_tag: str = "pnr") -> DataFrame:
    """Requests with the exact row tag and at least one non-empty item."""
    return requests.filter((F.col("row_tag") == row_tag) & (F.size(mask_list_items("fields_to_mask")) > 0))


def leaf_value_counts(records: DataFrame) -> DataFrame:
    """``key, masked``: non-null values at every leaf path, in one aggregation pass."""
    leaves = leaf_paths(records.schema)
    sums = [F.sum(leaf_counts(records.schema, p)[0]).alias(f"c{i}") for i, p in enumerate(leaves)]
    rows = F.array(
        *[
            F.struct(F.array(*[F.lit(s.lower()) for s in p]).alias("key"), F.col(f"c{i}").cast("bigint").alias("masked"))
            for i, p in enumerate(leaves)
        ]
    )
    return records.agg(*sums).select(F.inline(rows))


def request_stats(requests: DataFrame, records: DataFrame, row_tag: str = "pnr") -> DataFrame:
    """Per runnable request: ``request_id, records, masked, unknown``."""
    spark = records.sparkSession
    run = runnable(requests, row_tag)
    items = run.select("request_id", F.posexplode(mask_list_items("fields_to_mask")).alias("pos", "item"))
    keyed = items.withColumn("key", F.transform(item_steps(F.col("item")), lambda s: F.lower(s)))
    nodes = F.broadcast(schema_nodes(spark, records.schema))
    joined = keyed.join(nodes, "key", "left")
    unknown = joined.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("kind").isNull(), F.struct("pos", "item")))).alias("u")
    ).select("request_id", F.transform("u", lambda x: x.item).alias("unknown"))
    reached = joined.filter(F.col("kind").isNotNull()).select(
        "request_id", F.explode("leaves").alias("key")
    ).distinct()
    counts = F.broadcast(leaf_value_counts(records))
    masked = reached.join(counts, "key").groupBy("request_id").agg(F.sum("masked").alias("masked"))
    total = records.select(F.count(F.lit(1))).scalar()
    return (
        run.select("request_id")
        .join(unknown, "request_id", "left")
        .join(masked, "request_id", "left")
        .select(
            "request_id",
            total.alias("records"),
            F.coalesce("masked", F.lit(0)).cast("bigint").alias("masked"),
            F.coalesce("unknown", F.array().cast("array<string>")).alias("unknown"),
        )
    )


def run_requests(
    requests: DataFrame, records: DataFrame, out_dir: str, row_tag: str = "pnr", parallel_jobs: int = 4
) -> DataFrame:
    """Write one masked table per runnable request and a list of skipped requests.

    Outputs go to ``out_dir/request_id=<id>`` (replacing earlier output there) and
    ``out_dir/skipped`` (``request_id, reason``).  The loop is over requests, a
    control table; every write is a distributed job over all records.  Returns the
    per-request statistics.
    """
    skipped = requests.join(runnable(requests, row_tag), "request_id", "left_anti").select(
        "request_id",
        F.when(_blank(F.col("row_tag")), "missing row_tag")
        .when(F.col("row_tag") != row_tag, F.concat(F.lit("row tag is not "), F.lit(row_tag)))
        .otherwise("no mask paths")
        .alias("reason"),
    )
    skipped.write.mode("overwrite").json(out_dir.rstrip("/") + "/skipped")
    todo = [(r.request_id, r.fields_to_mask) for r in runnable(requests, row_tag).select("request_id", "fields_to_mask").toLocalIterator()]

    def write(item) -> None:
        request_id, fields = item
        masked = mask_fields(records, fields, on_missing="ignore")
        # the tables of all requests take many times the room of the records
        masked.write.mode("overwrite").option("compression", "zstd").parquet(f"{out_dir.rstrip('/')}/request_id={request_id}")
        log.info("request %s written", request_id)

    # Requests are independent jobs; submitting a few at once keeps the cluster busy.
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        list(pool.map(write, todo))
    return request_stats(requests, records, row_tag)


def row_tag_counts(requests: DataFrame, checked_docs: DataFrame) -> DataFrame:
    """Per request: records its row tag finds (root or root children, exact local name)."""
    tags = (
        checked_docs.filter(F.col("well_formed"))
        .select(F.explode("tags").alias("tag", "n"))
        .groupBy("tag")
        .agg(F.sum("n").alias("records"))
    )
    out = requests.join(tags, requests["row_tag"] == tags["tag"], "left")
    records = F.when(_blank(F.col("row_tag")), F.lit(0)).otherwise(F.coalesce("records", F.lit(0))).cast("bigint")
    return out.select("request_id", "row_tag", records.alias("records"), (records > 0).alias("usable"))
