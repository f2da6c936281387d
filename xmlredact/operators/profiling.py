"""Profiles of XML documents and their leaves: schema, drift, numeric text, sizes.

Inputs are leaf rows from ``xmlredact.sources.leaves`` (``steps``, ``value``,
``attribute``, ``repeated`` plus carried columns).  Sibling names that differ only
in letter case are one path, spelled as most often written; a step containing a
dot is shown in backticks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
SHORT_INTEGER_TEXT = r"^[+-]?[0-9]{1,18}\z"


def display_path(steps: Column) -> Column:
    """Steps joined by ``.``, a step that contains a dot quoted in backticks."""
    quoted = F.transform(
        steps, lambda s: F.when(F.instr(s, ".") > 0, F.concat(F.lit("`"), s, F.lit("`"))).otherwise(s)
    )
    return F.array_join(quoted, ".")


def _key(steps: Column) -> Column:
    return F.transform(steps, lambda s: F.lower(s))


def path_spellings(leaves: DataFrame) -> DataFrame:
    """``key, path``: the most frequent spelling of each case-insensitive path."""
    counted = leaves.groupBy(_key(F.col("steps")).alias("key"), display_path(F.col("steps")).alias("path")).count()
    w = Window.partitionBy("key").orderBy(F.desc("count"), F.asc("path"))
    return counted.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select("key", "path")


def schema_paths(leaves: DataFrame) -> DataFrame:
    """One row per leaf path: ``path, repeated, type`` (``bigint``, ``double`` or ``string``)."""
    keyed = leaves.withColumn("key", _key(F.col("steps")))
    nonempty = F.col("value") != ""
    stats = keyed.groupBy("key").agg(
        F.bool_or("repeated").alias("repeated"),
        F.count(F.when(nonempty, 1)).alias("n"),
        F.count(F.when(nonempty & ~(F.col("value").rlike(INTEGER_TEXT) & F.col("value").try_cast("bigint").isNotNull()), 1)).alias("not_int"),
        F.count(F.when(nonempty & ~F.col("value").rlike(DECIMAL_TEXT), 1)).alias("not_dec"),
    )
    # A path is a leaf unless it is a proper prefix of another path.
    prefixes = (
        stats.filter(F.size("key") > 1)
        .select(
            F.explode(F.transform(F.sequence(F.lit(1), F.size("key") - 1), lambda i: F.slice("key", 1, i))).alias("key")
        )
        .distinct()
    )
    leaf = stats.join(prefixes, "key", "left_anti")
    typed = leaf.select(
        "key",
        "repeated",
        F.when((F.col("n") > 0) & (F.col("not_int") == 0), "bigint")
        .when((F.col("n") > 0) & (F.col("not_dec") == 0), "double")
        .otherwise("string")
        .alias("type"),
    )
    return typed.join(path_spellings(leaves), "key").select("path", "repeated", "type")


def leaf_paths_by_group(leaves: DataFrame, group: str) -> DataFrame:
    """Per ``group`` value and leaf path: records (file ``path`` and ``position``) with a non-empty value there."""
    hits = (
        leaves.filter(F.col("value") != "")
        .select(group, F.col("path").alias("_file"), "position", _key(F.col("steps")).alias("key"))
        .distinct()
    )
    per = hits.groupBy(group, "key").agg(F.count(F.lit(1)).alias("records"))
    leaf_names = schema_paths(leaves).select("path")
    out = per.join(path_spellings(leaves), "key").join(leaf_names, "path", "left_semi")
    return out.select(group, "path", "records")


def numeric_text_changes(leaves: DataFrame) -> DataFrame:
    """Element leaves whose integer text differs from the plain decimal form of its value.

    ``leaf`` is the element names as written, joined by dots.
    """
    el = leaves.filter(~F.col("attribute") & F.col("value").rlike(SHORT_INTEGER_TEXT))
    steps = F.when(F.element_at("steps", -1) == "_VALUE", F.slice("steps", 1, F.size("steps") - 1)).otherwise(F.col("steps"))
    val = F.col("value").try_cast("bigint")
    return el.filter(val.cast("string") != F.col("value")).select(
        "path",
        "position",
        F.array_join(steps, ".").alias("leaf"),
        F.col("value").alias("text"),
        val.alias("value"),
    )


# Patterns of personal data recognised in leaf values (Java regular expressions).
PII_PATTERNS = {
    "email": r"^[^@\s]+@[^@\s]+\.[A-Za-z]{2,}\z",
    "phone": r"^\+?[0-9][0-9 ()\-]{6,}[0-9]\z",
    "birth_date": r"^(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}\z",
    "person_name": r"^\p{Lu}[\p{Lu}'\- ]{1,40}\z",
    "contains_email": r"[^@\s]+@[^@\s]+\.[A-Za-z]{2,}",
    "contains_card": r"(?<![0-9])(?:[0-9][ -]?){13,18}[0-9](?![0-9])",
}


def sensitive_paths(leaves: DataFrame, min_share: float = 0.3) -> DataFrame:
    """Suggest leaf paths that hold personal data, from the values seen there.

    For each leaf path and pattern: ``values`` (non-empty values), ``matches`` and
    their ``share``.  A path is suggested for masking when a pattern matches at least
    ``min_share`` of its values, or when free text embeds an e-mail or card number.
    """
    el = leaves.filter(F.col("value") != "").withColumn("key", _key(F.col("steps")))
    aggs = [F.count(F.lit(1)).alias("values")] + [
        F.count(F.when(F.col("value").rlike(p), 1)).alias(k) for k, p in PII_PATTERNS.items()
    ]
    stats = el.groupBy("key").agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(k).alias("category"), F.col(k).alias("matches")) for k in PII_PATTERNS]
    )
    long = stats.select("key", "values", F.inline(rows)).filter(F.col("matches") > 0)
    named = long.join(path_spellings(leaves), "key").join(schema_paths(leaves).select("path"), "path", "left_semi")
    share = F.col("matches") / F.col("values")
    return named.select(
        "path",
        "category",
        "values",
        "matches",
        share.alias("share"),
        ((share >= min_share) | F.col("category").startswith("contains_")).alias("suggest"),
    )


def size_quantiles(docs: DataFrame, size_col: str = "size", accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 (values present in the input) and the exact max."""
    q = F.percentile_approx(size_col, [0.5, 0.9, 0.99], accuracy)
    return docs.agg(q.alias("q"), F.max(size_col).alias("max")).select(
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
        F.col("max").cast("bigint").alias("max"),
    )
