"""Mask fields of nested records at any depth, in one projection.

Paths are dotted from the record.  Steps match field names ignoring case (the
schema's spelling is kept) and pass through arrays, so a path reaches every element
of every repeated level.  A path that names a struct masks every leaf below it
except namespace and type attributes.  Masked leaves become strings; every other
field keeps its type, position and nullability, and null parents stay null.
Unknown paths are skipped with a warning (or raise with ``on_missing="error"``).
"""

from __future__ import annotations

import logging
import warnings
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xmlredact.functions.mask import mask_value
from xmlredact.functions.paths import MaskPath, parse_mask_list

log = logging.getLogger(__name__)

Path = tuple[str, ...]


def is_protected(name: str) -> bool:
    """Namespace declarations and type attributes, never masked by a subtree mask."""
    n = name.lower()
    return (
        n in ("xmlns", "xmlns_xsi", "xsi_type")
        or n.startswith("_xmlns")
        or n.startswith("xmlns:")
        or n.startswith("_xsi:")
    )


def _strip_arrays(dtype: T.DataType) -> T.DataType:
    while isinstance(dtype, T.ArrayType):
        dtype = dtype.elementType
    return dtype


def resolve_steps(schema: T.StructType, steps: Iterable[str]) -> list[tuple[Path, T.DataType]]:
    """Every schema path matching ``steps`` ignoring case, with its data type."""
    found: list[tuple[Path, T.DataType]] = [((), schema)]
    for step in steps:
        nxt = []
        for path, dtype in found:
            st = _strip_arrays(dtype)
            if not isinstance(st, T.StructType):
                continue
            for f in st.fields:
                if f.name.lower() == step.lower():
                    nxt.append((path + (f.name,), f.dataType))
        found = nxt
        if not found:
            break
    return found


def kind_of(dtype: T.DataType) -> str:
    return "struct" if isinstance(_strip_arrays(dtype), T.StructType) else "leaf"


def leaf_paths(schema: T.DataType, prefix: Path = (), protect: bool = False) -> list[Path]:
    """All leaf paths below ``schema``; ``protect`` leaves out namespace/type attributes."""
    st = _strip_arrays(schema)
    if not isinstance(st, T.StructType):
        return [prefix]
    out: list[Path] = []
    for f in st.fields:
        if protect and is_protected(f.name):
            continue
        out.extend(leaf_paths(f.dataType, prefix + (f.name,), protect))
    return out


@dataclass
class Resolution:
    """How a mask list resolved against a schema."""

    items: list[tuple[MaskPath, list[tuple[Path, T.DataType]]]] = field(default_factory=list)

    @property
    def unknown(self) -> list[str]:
        return [m.text for m, found in self.items if not found]

    @property
    def matched(self) -> list[tuple[Path, T.DataType]]:
        return [pd for _, found in self.items for pd in found]

    def leaves(self) -> list[Path]:
        """Distinct leaf paths reached, subtree masks expanded."""
        out: dict[Path, None] = {}
        for path, dtype in self.matched:
            if kind_of(dtype) == "leaf":
                out[path] = None
            else:
                for leaf in leaf_paths(dtype, path, protect=True):
                    out[leaf] = None
        return list(out)


def resolve_mask_list(schema: T.StructType, fields: str | Iterable[str] | None) -> Resolution:
    return Resolution([(m, resolve_steps(schema, m.steps)) for m in parse_mask_list(fields)])


def _tree(matched: list[tuple[Path, T.DataType]]) -> dict:
    """The matched leaves as nested dicts by step; a leaf's own dict is empty."""
    root: dict = {}
    for path, dtype in matched:
        for leaf in leaf_paths(dtype, path, protect=True):
            node = root
            for step in leaf:
                node = node.setdefault(step, {})
    return root


def _rewrite(col: Column, dtype: T.DataType, node: dict) -> Column:
    if isinstance(dtype, T.ArrayType):
        return F.transform(col, lambda e: _rewrite(e, dtype.elementType, node))
    if isinstance(dtype, T.StructType):
        parts = []
        for f in dtype.fields:
            c = col.getField(f.name)
            parts.append((c if f.name not in node else _rewrite(c, f.dataType, node[f.name])).alias(f.name))
        return F.when(col.isNotNull(), F.struct(*parts))
    return mask_value(col)


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def mask_columns(schema: T.StructType, matched: list[tuple[Path, T.DataType]]) -> list[Column]:
    """The projection that masks ``matched`` paths and keeps everything else."""
    tree = _tree(matched)
    return [
        (F.col(quote(f.name)) if f.name not in tree else _rewrite(F.col(quote(f.name)), f.dataType, tree[f.name])).alias(f.name)
        for f in schema.fields
    ]


def mask_fields(
    df: DataFrame,
    fields: str | Iterable[str] | None,
    on_missing: str = "warn",
) -> DataFrame:
    """Mask the comma-separated (or listed) ``fields`` of ``df`` in one ``select``."""
    res = resolve_mask_list(df.schema, fields)
    if res.unknown:
        msg = f"mask paths not found and skipped: {res.unknown}"
        if on_missing == "error":
            raise ValueError(msg)
        if on_missing == "warn":
            warnings.warn(msg, stacklevel=2)
            log.warning(msg)
    return df.select(*mask_columns(df.schema, res.matched))


# ---------------------------------------------------------------- leaf value counts

def _counts(col: Column, dtype: T.DataType, rest: Path) -> tuple[Column, Column]:
    """Per-row ``(non-null leaves, null leaves)`` at ``rest`` below ``col``."""
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    if isinstance(dtype, T.ArrayType):
        elem = dtype.elementType
        nn = F.aggregate(col, zero, lambda acc, e: acc + _counts(e, elem, rest)[0])
        nu = F.aggregate(col, zero, lambda acc, e: acc + _counts(e, elem, rest)[1])
        return F.coalesce(nn, zero), F.when(col.isNull(), one).otherwise(nu)
    if not rest:
        return F.when(col.isNotNull(), one).otherwise(zero), F.when(col.isNull(), one).otherwise(zero)
    st = dtype
    f = next(x for x in st.fields if x.name == rest[0])
    nn, nu = _counts(col.getField(f.name), f.dataType, rest[1:])
    return F.when(col.isNull(), zero).otherwise(nn), F.when(col.isNull(), one).otherwise(nu)


def leaf_counts(schema: T.StructType, path: Path) -> tuple[Column, Column]:
    """Per-row counts of non-null and null leaf values at ``path`` (a null parent counts once)."""
    top = next(f for f in schema.fields if f.name == path[0])
    return _counts(F.col(quote(top.name)), top.dataType, path[1:])


def _values(col: Column, dtype: T.DataType, rest: Path) -> Column:
    if isinstance(dtype, T.ArrayType):
        return F.flatten(F.transform(col, lambda e: _values(e, dtype.elementType, rest)))
    if not rest:
        return F.array(col)
    f = next(x for x in dtype.fields if x.name == rest[0])
    return _values(col.getField(f.name), f.dataType, rest[1:])


def leaf_values(df: DataFrame, path: Path) -> DataFrame:
    """One ``value`` row per leaf value at ``path`` (every array element; nulls kept)."""
    top = next(f for f in df.schema.fields if f.name == path[0])
    return df.select(F.explode(_values(F.col(quote(top.name)), top.dataType, path[1:])).alias("value"))
