"""Each report with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import os

import pytest

from tests.oracle import diff, duckdb_rows, multiset
from xmlredact.plans import reports
from xmlredact.plans.report_sql import REPORT_SQL

# Reports whose registered function differs from the report module name.
_FUNCTIONS = {"stream_latest_pnr": None}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(n for n in REPORT_SQL if n not in _FUNCTIONS))
def test_report_matches_sql(spark, data_dir, name, scale):
    tables = os.path.join(data_dir, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    expected = duckdb_rows(tables, REPORT_SQL[name])
    df = getattr(reports, name)(spark, tables)
    actual = df.collect()
    assert multiset(actual) == multiset(expected), diff(expected, actual)
