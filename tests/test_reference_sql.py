"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import duckdb
import pytest

from pitwall.operators import race_sql, reference_sql
from pitwall.plans import queries
from tests.conftest import assert_same_rows, data_root

TABLES = ("session_laps", "race_calendar", "track_types")
FOLDERS = ("sf0.001", "odd")
SQL = reference_sql.QUERIES | race_sql.QUERIES


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, name, folder_name):
    folder = os.path.join(data_root(), folder_name)
    got = getattr(queries, name)(spark, folder)
    expected_rel = _duck(folder).sql(SQL[name])
    assert got.columns == list(expected_rel.columns)
    assert_same_rows([tuple(r) for r in got.collect()], expected_rel.fetchall())
