"""Every report with a reference query returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from orderlake.plans import queries
from orderlake.plans.duckdb_sql import ORACLE_SQL
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(queries, name)(spark, folder)
    cols, expected = duckdb_rows(folder, ORACLE_SQL[name])
    assert len(cols) == len(df.columns)
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected)
