"""Free text with its sensitive parts masked: names, e-mail addresses and card numbers.

A row has its own list of values to find.  They may overlap each other and differ in case, so
all occurrences are found in the original text before any character is replaced.  That is more
than regular expressions of the JVM can do; texts go through Python in Arrow batches.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from xmlredact.functions.mask import KEPT_WHITESPACE

#: Four groups of four digits.
CARD_NUMBER = re.compile(r"[0-9]{4}(?: [0-9]{4}){3}")


def _folded(text: str) -> str:
    """Every character in lower case, or as it is where that would change the length."""
    lower = text.lower()
    if lower.isascii():
        return lower
    return "".join(low if len(low := c.lower()) == 1 else c for c in text)


def _found(text: str, value: str) -> Iterator[tuple[int, int]]:
    """All places of ``value``, overlapping ones too."""
    at = text.find(value)
    while at >= 0:
        yield at, at + len(value)
        at = text.find(value, at + 1)


def _cards(text: str) -> Iterator[tuple[int, int]]:
    card = CARD_NUMBER.search(text)
    while card:
        yield card.span()
        card = CARD_NUMBER.search(text, card.start() + 1)


def _in_word(text: str, at: int) -> bool:
    """Whether the text has a letter or decimal digit at this place."""
    return 0 <= at < len(text) and (text[at].isalpha() or text[at].isdecimal())


def redact(text: str, folded_values: Iterable[str]) -> str:
    """``text`` with an ``x`` for each character of an occurrence of a value or card number.

    White space stays.  An occurrence counts if no letter or decimal digit stands next to it.
    """
    folded = _folded(text)
    out = None
    for start, stop in chain(_cards(text), *(_found(folded, value) for value in folded_values)):
        if not _in_word(text, start - 1) and not _in_word(text, stop):
            out = out or list(text)
            out[start:stop] = ["x" if c not in KEPT_WHITESPACE else c for c in text[start:stop]]
    return text if out is None else "".join(out)


@F.pandas_udf(ArrayType(StringType()))
def _redacted(remarks: pd.Series, values: pd.Series) -> pd.Series:
    def one(texts, found):
        folded = {_folded(v) for v in found}
        return [t if t is None else redact(t, folded) for t in texts]

    return pd.Series([None if texts is None else one(texts, found) for texts, found in zip(remarks, values)], dtype=object)


def redact_remarks(remarks: Column, travelers: Column) -> Column:
    """``remarks``, an array of texts, without the names and e-mail addresses of ``travelers``.

    Card numbers are masked as well.  Null texts and arrays stay null.
    """
    fields = ("firstName", "middleName", "lastName", "email")
    values = F.flatten(F.array(*(F.coalesce(travelers[f], F.array().cast("array<string>")) for f in fields)))
    trimmed = F.transform(values, lambda v: F.trim(v, F.lit(KEPT_WHITESPACE)))
    return _redacted(remarks, F.array_distinct(F.filter(trimmed, lambda v: v != "")))
