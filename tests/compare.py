"""Helpers for comparing report DataFrames with the reference SQL run in DuckDB."""

from __future__ import annotations

import re
from decimal import Decimal

import duckdb

from wardledger.plans import jobs, reports
from wardledger.sources.tables import TABLE_COLUMNS, table_path
from wardledger.streaming import jobs as stream_jobs

_JOB_MODULES = (reports, jobs, stream_jobs)


def job_for(name: str):
    """The library job that computes the report ``name``."""
    for module in _JOB_MODULES:
        fn = getattr(module, f"run_{name}", None)
        if fn is not None:
            return fn
    raise KeyError(name)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLE_COLUMNS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.01")) if v == v.to_integral_value() or v.as_tuple().exponent >= -2 else v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def is_ordered(sql: str) -> bool:
    """Whether the statement's outermost query ends with an ORDER BY (and no LIMIT feature aside)."""
    tail = sql.strip().rsplit(")", 1)[-1]
    return re.search(r"\border\s+by\b", tail, re.IGNORECASE) is not None


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)
