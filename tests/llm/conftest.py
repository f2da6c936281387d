"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, row long, ids string, class_id int, score double"

TEXTS = [
    "The quick brown fox jumps over the lazy dog.\nIt didn't stop, did it?",
    None,
    "",
    "  two  spaces \n\n and\ttabs \r\n",
    "Ünïcödé ΑΣ ΣΑΣ İstanbul 日本語 １２ ½ é",
    "a <|endoftext|> b<|startoftext|>c",
    "x" * 3000 + " " + "word " * 4000,
    "\x1ca \x85b\0 c",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and very long texts, equal texts and a repeated row; columns with clashing names."""
    rows = [(i, t, None, 1, "x", None, None) for i, t in enumerate(TEXTS * 2)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
