"""The character mask, checked against a plain Python statement of the rule."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from xmlredact.functions.mask import KEPT_WHITESPACE, mask_value


def python_mask(text: str | None) -> str | None:
    if text is None:
        return None
    return "".join(ch if ch in KEPT_WHITESPACE else "x" for ch in text)


def spark_mask(spark, texts: list[str | None]) -> list[str | None]:
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", mask_value("t").alias("m")).orderBy("i").collect()
    return [r.m for r in rows]


def test_examples(spark):
    # Made-up values: names, an empty value, a null, and characters outside ASCII.
    texts = [" Jo-Ann B. ", "", None, "é 😀", "a\tb\nc\x0bd\x0ce\rf", "007", "<&>"]
    assert spark_mask(spark, texts) == [
        " xxxxxx xx ",
        "",
        None,
        "xxx",
        "x\tx\nx\x0bx\x0cx\rx",
        "xxx",
        "xxx",
    ]


def test_numbers_mask_through_their_text(spark):
    df = spark.createDataFrame([(6,), (-12,), (None,)], "v bigint")
    assert [r.m for r in df.select(mask_value("v").alias("m")).collect()] == ["x", "xxx", None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=20))
def test_matches_python_and_laws(spark, texts):
    got = spark_mask(spark, texts)
    assert got == [python_mask(t) for t in texts]
    again = spark_mask(spark, got)
    assert again == got  # masking twice equals masking once
    for t, m in zip(texts, got):
        assert len(t) == len(m)
        assert [i for i, ch in enumerate(t) if ch in KEPT_WHITESPACE] == [
            i for i, ch in enumerate(m) if ch in KEPT_WHITESPACE
        ]
