"""Every report that has a SQL statement of its result matches it, on several table sets.

``odd`` holds NULLs, repeated rows and repeated keys; the scale folders hold
the regular tables.
"""

from __future__ import annotations

import os

import pytest

from marketlens import jobs
from marketlens.plans import reference_sql, reference_sql_names
from tests.compare import assert_same_rows, duckdb_rows

TABLE_SETS = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("table_set", TABLE_SETS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_report_matches_sql(spark, data_dir, name, table_set):
    tables_dir = os.path.join(data_dir, table_set)
    df = getattr(jobs, name)(spark, tables_dir)
    duck_cols, duck_rows = duckdb_rows(tables_dir, reference_sql(name))
    assert_same_rows(df.collect(), df.columns, duck_cols, duck_rows)
