"""Masking nested records: depth, arrays, nulls, letter case, subtrees, order."""

from __future__ import annotations

import warnings

import pytest
from pyspark.sql import Row

from xmlredact.operators.masking import mask_fields

SCHEMA = (
    "id int, name string, n bigint, "
    "a struct<b: string, c: string, k: string>, "
    "t struct<T: array<struct<first: string, ph: struct<_VALUE: string, _kind: string>, `loyalty.number`: string>>>, "
    "s struct<S: array<struct<`_xsi:type`: string, f: struct<basis: string>>>>, "
    "r struct<R: array<string>>, `_xmlns` string"
)

ROWS = [
    # Made-up records, with nulls at every level and repeated elements.
    (1, "Ann", 7, ("one", "two", "keep"), ([("Al", ("555", "home"), "L1"), None, ("Bea", None, None)],),
     ([("Air", ("Y2",)), ("Hotel", None)],), (["hi Al", None],), "urn:x"),
    (2, None, None, (None, "c-only", None), ([],), None, None, None),
    (3, "Eve", -12, None, None, ([None],), (None,), "urn:x"),
]


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def by_id(frame):
    return {r.id: r for r in frame.collect()}


def test_top_level_and_numbers(df):
    out = mask_fields(df, "name,n")
    assert dict(out.dtypes)["n"] == "string"
    rows = by_id(out)
    assert (rows[1].name, rows[1].n) == ("xxx", "x")
    assert (rows[2].name, rows[2].n) == (None, None)
    assert rows[3].n == "xxx"
    assert out.columns == df.columns


def test_depth2_keeps_siblings_and_order(df):
    out = mask_fields(df, "a.b")
    rows = by_id(out)
    assert rows[1].a == Row(b="xxx", c="two", k="keep")
    assert rows[2].a == Row(b=None, c="c-only", k=None)
    assert rows[3].a is None
    assert [f.name for f in out.schema["a"].dataType.fields] == ["b", "c", "k"]


def test_every_array_element_and_null_elements(df):
    rows = by_id(mask_fields(df, "t.T.first"))
    t1 = rows[1].t.T
    assert [x.first if x else None for x in t1] == ["xx", None, "xxx"]
    assert t1[1] is None and t1[0].ph == Row(_VALUE="555", _kind="home")
    assert rows[2].t.T == [] and rows[3].t is None


def test_deep_path_below_array(df):
    rows = by_id(mask_fields(df, "s.S.f.basis"))
    assert [x.f.basis if x.f else None for x in rows[1].s.S] == ["xx", None]
    assert rows[1].s.S[0]["_xsi:type"] == "Air"
    assert rows[3].s.S == [None]


def test_letter_case_and_spelling(df):
    out = mask_fields(df, "A.B, T.t.FIRST")
    assert [f.name for f in out.schema["a"].dataType.fields] == ["b", "c", "k"]
    rows = by_id(out)
    assert rows[1].a.b == "xxx" and rows[1].t.T[0].first == "xx"


def test_text_with_attributes(df):
    rows = by_id(mask_fields(df, "t.T.ph._VALUE"))
    assert rows[1].t.T[0].ph == Row(_VALUE="xxx", _kind="home")
    rows = by_id(mask_fields(df, "t.T.ph"))
    assert rows[1].t.T[0].ph == Row(_VALUE="xxx", _kind="xxxx")


def test_subtree_spares_namespace_and_type(df):
    rows = by_id(mask_fields(df, "s,_xmlns"))
    assert rows[1].s.S[0]["_xsi:type"] == "Air" and rows[1].s.S[0].f.basis == "xx"
    rows = by_id(mask_fields(df, "s"))
    assert rows[1]["_xmlns"] == "urn:x"


@pytest.mark.parametrize("fields", ["s.S,s.S._xsi:type", "s.S._xsi:type,s.S"])
def test_listed_type_is_masked_beside_its_parent(df, fields):
    rows = by_id(mask_fields(df, fields))
    assert rows[1].s.S[0]["_xsi:type"] == "xxx" and rows[1].s.S[0].f.basis == "xx"


def test_dotted_name_in_backticks(df):
    rows = by_id(mask_fields(df, "t.T.`loyalty.number`"))
    assert [x["loyalty.number"] if x else None for x in rows[1].t.T] == ["xx", None, None]


def test_array_of_values(df):
    rows = by_id(mask_fields(df, "r.R"))
    assert rows[1].r.R == ["xx xx", None]
    assert rows[3].r.R is None


def test_unknown_paths_warn_and_error(df):
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        mask_fields(df, " name , nope,a.zz,,")
    assert any("nope" in str(w.message) and "a.zz" in str(w.message) for w in caught)
    with pytest.raises(ValueError):
        mask_fields(df, "nope", on_missing="error")


def test_list_order_does_not_matter_and_masks_accumulate(df):
    a = mask_fields(df, "name,a.b,t.T.first,r.R").collect()
    b = mask_fields(df, "r.R,t.T.first,a.b,name").collect()
    c = mask_fields(mask_fields(mask_fields(df, "name"), "a.b"), "t.T.first,r.R").collect()
    assert a == b == c


def test_idempotent_and_row_count(df):
    once = mask_fields(df, "name,a,t,s,r")
    twice = mask_fields(once, "name,a,t,s,r")
    assert once.collect() == twice.collect()
    assert once.count() == df.count()
