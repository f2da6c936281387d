"""Search for many values in a text."""

from __future__ import annotations

from xmlredact.operators import text_search


def _found(spark, values, lines):
    texts = spark.createDataFrame([(line,) for line in lines], "line string").coalesce(1)
    return {r.value for r in text_search.values_in_text(spark.createDataFrame([(v,) for v in values], "value string"), texts, 4).collect()}


def test_values_are_found_wherever_they_begin(spark, monkeypatch):
    monkeypatch.setattr(text_search, "SLAB", 8)
    lines = ["xAnna Berg", "", "ABC", "DEFG Zoë Müller", "a😀bcd", None]
    values = ["Anna", "nna Berg", "Berg", "BergABC", "ABCD", "ABCDEFG", "Müller", "Zoë M", "muller", "Bergh", "DEFG Zoë Müller", "a😀bc", "😀bcd"]
    assert _found(spark, values, lines) == {v for v in values if any(v in (line or "") for line in lines)}


def test_text_is_not_multiplied(spark, capsys):
    text = spark.createDataFrame([("made-up remark " * 500,)], "line string")
    text_search.values_in_text(spark.createDataFrame([("mark made",)], "value string"), text, 4).explain()
    assert "Generate" not in capsys.readouterr().out


def test_no_values(spark):
    assert _found(spark, [], ["text"]) == set()
