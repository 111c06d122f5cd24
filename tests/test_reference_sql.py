"""Every report with reference SQL equals that SQL run in DuckDB over the same tables.

Where the SQL ends with ORDER BY the rows must come in the same order;
otherwise they are compared as multisets. Column names must match too.
"""

from __future__ import annotations

import pytest
from compare import duckdb_rows, is_ordered, job_for, normalize, sort_key

from wardledger.operators.sql import reference_sql

SQL = reference_sql()
DATASETS = ("sf0.001", "odd")


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_reference_sql(spark, data_root, dataset, name):
    tables_dir = f"{data_root}/{dataset}"
    df = job_for(name)(spark, tables_dir)
    got = normalize([tuple(r) for r in df.collect()])
    cols, expected = duckdb_rows(tables_dir, SQL[name])
    expected = normalize(expected)
    assert df.columns == cols
    if is_ordered(SQL[name]):
        assert got == expected
    else:
        assert sorted(got, key=sort_key) == sorted(expected, key=sort_key)
