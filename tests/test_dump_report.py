"""The whole report from a restored dump equals the report from the tables that were dumped."""

from __future__ import annotations

from datetime import datetime

import pytest
from compare import normalize
from fixtures import golden_tables

from wardledger.plans.export import export_report
from wardledger.plans.restore import IncompleteDumpError, restore_all_tables, restored_tables
from wardledger.sources.sinks import read_lines
from wardledger.sources.tables import BILLING_TABLES, read_tables

DUMP_TYPES = {"bigint": "bigint(20)", "int": "int(11)", "string": "text", "date": "date", "timestamp_ntz": "datetime"}


def _value(value) -> str:
    if value is None:
        return "NULL"
    text = str(value)
    return text if text.replace(".", "").replace("-", "").isdigit() and not text.count("-") > 1 else f"'{text}'"


def _dump(spark, tables, names=BILLING_TABLES):
    """Statements of a made-up dump that holds ``tables``."""
    rows = []
    for name in names:
        df = tables[name]
        columns = ",\n".join(f"  `{c}` {DUMP_TYPES.get(t, t)} DEFAULT NULL" for c, t in df.dtypes)
        rows.append(f"CREATE TABLE `{name}` (\n{columns}\n);")
        tuples = ",".join("(" + ",".join(map(_value, r)) + ")" for r in df.collect())
        rows.append(f"INSERT INTO `{name}` VALUES {tuples};")
    at = datetime(2024, 3, 14, 2)
    return spark.createDataFrame(
        [(i, "Thursday.sql.gz", at, text) for i, text in enumerate(rows)],
        "statement_no long, dump_file string, dumped_at timestamp_ntz, statement string",
    )


def _rows(df):
    return sorted(normalize([tuple(r) for r in df.collect()]), key=str)


def test_report_from_a_restored_dump(spark, scratch):
    tables = golden_tables(spark)
    counts = restore_all_tables(spark, _dump(spark, tables), f"{scratch}/restored").collect()
    assert {r.table_name: r.row_count for r in counts} == {name: tables[name].count() for name in BILLING_TABLES}
    restored = read_tables(spark, restored_tables(spark, f"{scratch}/restored"))
    for name in BILLING_TABLES:
        columns = [c for c in restored[name].columns if c in tables[name].columns]
        assert _rows(restored[name].select(columns)) == _rows(tables[name].select(columns))

    export_report(spark, restored, f"{scratch}/from_dump", f"{scratch}/work1", fmt="parquet")
    export_report(spark, tables, f"{scratch}/direct", f"{scratch}/work2", fmt="parquet")
    lines = read_lines(spark, f"{scratch}/from_dump")
    assert _rows(lines) == _rows(read_lines(spark, f"{scratch}/direct"))
    frequency = [tuple(r.cells) for r in lines.where("position = 5").collect()]
    assert sorted(frequency, key=str) == sorted([("2", "5", None), ("3", "1", None), (None, None, "6")], key=str)


def test_an_incomplete_dump_leaves_the_tables_alone(spark, scratch):
    tables = golden_tables(spark)
    restore_all_tables(spark, _dump(spark, tables), scratch)
    with pytest.raises(IncompleteDumpError, match="receipts"):
        restore_all_tables(spark, _dump(spark, tables, BILLING_TABLES[:-1]), scratch)
    assert read_tables(spark, restored_tables(spark, scratch))["receipts"].count() == tables["receipts"].count()
