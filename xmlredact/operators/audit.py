"""Checks around masking: coverage of a mask list, residual personal data, leaks.

These reports let a data team prove what a masking run did: which paths of a list
resolved and how many values they masked, which free-text remarks still carry a
traveler's name, and whether any original value survives in a written document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xmlredact.operators.masking import leaf_counts, leaf_values, resolve_mask_list
from xmlredact.operators.text_search import values_in_text


def coverage_report(df: DataFrame, fields: str) -> DataFrame:
    """Per mask-list item: ``path, resolved, masked, nulls`` in one aggregation pass."""
    res = resolve_mask_list(df.schema, fields)
    sums, rows = [], []
    for i, (item, found) in enumerate(res.items):
        nn, nu = F.lit(0).cast("bigint"), F.lit(0).cast("bigint")
        for path, _ in found:
            for leaf in _leaves_of(path, df.schema):
                a, b = leaf_counts(df.schema, leaf)
                nn, nu = nn + a, nu + b
        sums += [F.sum(nn).alias(f"m{i}"), F.sum(nu).alias(f"n{i}")]
        rows.append(
            F.struct(
                F.lit(item.text).alias("path"),
                F.lit(bool(found)).alias("resolved"),
                F.coalesce(F.col(f"m{i}"), F.lit(0)).cast("bigint").alias("masked"),
                F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("bigint").alias("nulls"),
            )
        )
    if not rows:
        return df.sparkSession.createDataFrame([], "path string, resolved boolean, masked bigint, nulls bigint")
    return df.agg(*sums).select(F.inline(F.array(*rows)))


def _leaves_of(path, schema):
    from xmlredact.operators.masking import kind_of, leaf_paths, resolve_steps

    found = resolve_steps(schema, path)
    out = []
    for p, dtype in found:
        out.extend([p] if kind_of(dtype) == "leaf" else leaf_paths(dtype, p, protect=True))
    return out


def residual_pii(df: DataFrame, min_length: int = 3) -> DataFrame:
    """Rows whose remarks contain a traveler's first name, last name or e-mail.

    Sensitive values of a row are its travelers' non-null ``firstName``,
    ``lastName`` and ``email``, trimmed, of at least ``min_length`` characters.
    ``hits`` counts pairs (remark, distinct value) where the remark contains the
    value ignoring case.  Work is per row with higher-order functions: no shuffle.
    """
    trav = F.coalesce(F.col("Travelers.Traveler"), F.array())
    vals = F.flatten(
        F.transform(trav, lambda t: F.array(F.trim(t.firstName), F.trim(t.lastName), F.trim(t.email)))
    )
    sensitive = F.array_distinct(F.filter(vals, lambda v: v.isNotNull() & (F.length(v) >= min_length)))
    remarks = F.coalesce(F.col("Remarks.Remark"), F.array())
    hits = F.aggregate(
        remarks,
        F.lit(0).cast("bigint"),
        lambda acc, r: acc
        + F.coalesce(
            F.size(F.filter(sensitive, lambda v: F.instr(F.lower(r), F.lower(v)) > 0)), F.lit(0)
        ).cast("bigint"),
    )
    return df.select("PNRid", "fileName", hits.alias("hits")).filter(F.col("hits") > 0)


def leak_audit(originals: DataFrame, fields: dict[str, str], text: DataFrame, min_length: int = 4) -> DataFrame:
    """Original values that still occur in written text: ``value, field``.

    ``originals`` holds the unmasked records; ``fields`` maps a report name to a
    dotted path (every array element is taken).  ``text`` has one ``line`` per row of
    the written document, entities already decoded.  Values are searched for as they are,
    wherever they begin in a line (see ``text_search``).
    """
    vals = None
    for name, path in fields.items():
        v = leaf_values(originals, tuple(path.split("."))).select("value", F.lit(name).alias("field"))
        vals = v if vals is None else vals.unionByName(v)
    vals = vals.filter(F.col("value").isNotNull() & (F.length("value") >= min_length))
    fields_of = vals.groupBy("value").agg(F.collect_set("field").alias("fields"))
    return values_in_text(fields_of, text, min_length).select("value", F.explode("fields").alias("field"))


def decode_entities(col) -> F.Column:
    """Decode the five predefined XML entities (what Spark's XML writer emits)."""
    c = col
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'")):
        c = F.regexp_replace(c, ent, ch)
    c = F.regexp_replace(c, "&amp;", "&")
    return c
