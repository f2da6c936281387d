"""Mask lists: comma-separated dotted paths, as people type them.

Items are trimmed and empty items dropped; a later item equal to an earlier one
(ignoring case) is dropped.  An item is split into steps at dots outside backticks,
so ``a.`b.c`.d`` has the steps ``a``, ``b.c`` and ``d``.  The same rules exist as a
Python function (for job arguments) and as a Spark column expression (for a table
of requests).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MaskPath:
    """One mask-list item: the text as typed (trimmed) and its steps."""

    text: str
    steps: tuple[str, ...]


def split_steps(item: str) -> tuple[str, ...]:
    steps, buf, quoted = [], [], False
    for ch in item:
        if ch == "`":
            quoted = not quoted
        elif ch == "." and not quoted:
            steps.append("".join(buf))
            buf = []
        else:
            buf.append(ch)
    steps.append("".join(buf))
    return tuple(steps)


def parse_mask_list(fields: str | Iterable[str] | None) -> list[MaskPath]:
    """Parse a comma-separated string, or a list of items, into mask paths."""
    if fields is None:
        return []
    items = fields.split(",") if isinstance(fields, str) else list(fields)
    seen: set[str] = set()
    out: list[MaskPath] = []
    for raw in items:
        text = raw.strip(" \t\n\x0b\x0c\r")
        if not text or text.lower() in seen:
            continue
        seen.add(text.lower())
        out.append(MaskPath(text, split_steps(text)))
    return out


# A dot is a step separator when an even number of backticks follows it.
_STEP_SPLIT = r"\.(?=(?:[^`]*`[^`]*`)*[^`]*\z)"


def mask_list_items(col: Column | str, dedupe: bool = True) -> Column:
    """``array<string>``: trimmed, non-empty items; with ``dedupe``, first occurrences
    only (ignoring case)."""
    c = F.col(col) if isinstance(col, str) else col
    items = F.filter(
        F.transform(F.split(c, ","), lambda x: F.regexp_replace(x, r"^\s+|\s+\z", "")),
        lambda x: x != "",
    )
    if not dedupe:
        return items
    return F.filter(
        items,
        lambda x, i: ~F.exists(F.slice(items, 1, i), lambda y: F.lower(y) == F.lower(x)),
    )


def item_steps(item: Column) -> Column:
    """``array<string>`` of the steps of one item, backticks removed."""
    return F.transform(F.split(item, _STEP_SPLIT), lambda s: F.regexp_replace(s, "`", ""))


def mask_list_column(col: Column | str) -> Column:
    """``array<array<string>>``: the steps of every item of a mask-list column."""
    return F.transform(mask_list_items(col), item_steps)
