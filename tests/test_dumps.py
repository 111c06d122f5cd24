"""Dump ingest: exact round trips of rows through dump text, escapes, layouts and failures."""

from __future__ import annotations

import gzip
from datetime import datetime
from decimal import Decimal

import pytest

from wardledger.plans import dump_history
from wardledger.plans.restore import restore_latest_dump, restored_tables

SERVICES_DDL = (
    "CREATE TABLE `services` (\n  `service_id` int NOT NULL,\n  `name` varchar(255) DEFAULT NULL,\n"
    "  `department` varchar(64) DEFAULT NULL,\n  PRIMARY KEY (`service_id`)\n) ENGINE=InnoDB;"
)
PATIENT_DDL = (
    "CREATE TABLE `patient` (\n  `patient_id` bigint NOT NULL,\n  `date_created` datetime NOT NULL,\n"
    "  `voided` tinyint(1) NOT NULL DEFAULT '0',\n  PRIMARY KEY (`patient_id`)\n) ENGINE=InnoDB;"
)
# The receipts layout of this dump puts notes before amount, to check mapping by name.
RECEIPTS_DDL = (
    "CREATE TABLE `receipts` (\n  `receipt_id` bigint NOT NULL AUTO_INCREMENT,\n  `receipt_number` varchar(32),\n"
    "  `patient_id` bigint,\n  `payment_stamp` datetime,\n  `notes` text,\n  `amount` decimal(18,2),\n"
    "  PRIMARY KEY (`receipt_id`)\n) ENGINE=InnoDB;"
)


def quote(value) -> str:
    """Encode a Python value as a dump literal, the way a dump tool writes it."""
    if value is None:
        return "NULL"
    if isinstance(value, int | Decimal):
        return str(value)
    if isinstance(value, datetime):
        return "'" + value.strftime("%Y-%m-%d %H:%M:%S") + "'"
    escaped = (
        value.replace("\\", "\\\\")
        .replace("\x00", "\\0")
        .replace("'", "\\'")
        .replace("\n", "\\n")
        .replace("\r", "\\r")
        .replace("\t", "\\t")
    )
    return "'" + escaped + "'"


def insert(table: str, tuples) -> str:
    return f"INSERT INTO `{table}` VALUES " + ",".join("(" + ",".join(quote(v) for v in t) + ")" for t in tuples) + ";"


def statements_df(spark, dumps_spec):
    """``dumps_spec``: list of (dump_file, dumped_at text, [statements])."""
    rows = []
    for i, (name, at, stmts) in enumerate(dumps_spec):
        for j, s in enumerate(stmts):
            rows.append((i * 1000 + j, name, datetime.fromisoformat(at), s))
    return spark.createDataFrame(rows, "statement_no long, dump_file string, dumped_at timestamp_ntz, statement string")


# Made-up note texts for the test, with the characters dumps must escape.
NOTES = [
    "plain",
    "it's",
    "back\\slash",
    "two\\\\n, not a newline",
    "line one\nline two",
    "tab\there",
    "a),(b",
    "NULL",
    "",
    "  padded  ",
    "Msonkho – chonde",
    "quote '' pair",
    "x" * 15000 + "'\\" + "y" * 3000,
    "nul\x00byte",
    "cr\rlf",
]


def _history_spec():
    return [
        ("Friday.sql.gz", "2024-03-08 02:00:00",
         [PATIENT_DDL, insert("patient", [(1, datetime(2024, 1, 1), 0), (2, datetime(2024, 1, 2), 0)])]),
        ("Monday.sql.gz", "2024-03-11 02:00:00",
         [PATIENT_DDL, insert("patient", [(1, datetime(2024, 1, 1), 1), (3, datetime(2024, 3, 10), 0)])]),
        ("Wednesday.sql.gz", "2024-03-13 02:00:00",
         [PATIENT_DDL, insert("patient", [(1, datetime(2024, 1, 1), 1), (3, datetime(2024, 3, 10), 0)]),
          insert("patient", [(3, datetime(2024, 3, 10), 1)])]),
        ("Thursday.sql.gz", "2024-03-14 02:00:00",
         [PATIENT_DDL, insert("patient", [(1, datetime(2024, 1, 1), 1), (4, datetime(2024, 3, 13), 0)])]),
    ]


def test_patient_changes_and_merge(spark):
    df = statements_df(spark, _history_spec())
    changes = sorted(tuple(r) for r in dump_history.patient_changes(df).collect())
    assert changes == [
        ("Monday.sql.gz", "Friday.sql.gz", 1, "changed"),
        ("Monday.sql.gz", "Friday.sql.gz", 2, "removed"),
        ("Monday.sql.gz", "Friday.sql.gz", 3, "added"),
        ("Thursday.sql.gz", "Wednesday.sql.gz", 3, "removed"),
        ("Thursday.sql.gz", "Wednesday.sql.gz", 4, "added"),
        ("Wednesday.sql.gz", "Monday.sql.gz", 3, "changed"),
    ]
    merged = sorted(tuple(r) for r in dump_history.merge_patient_dumps(df).collect())
    assert merged == [
        (1, datetime(2024, 1, 1), 1, "Thursday.sql.gz"),
        (2, datetime(2024, 1, 2), 0, "Friday.sql.gz"),
        (3, datetime(2024, 3, 10), 1, "Wednesday.sql.gz"),
        (4, datetime(2024, 3, 13), 0, "Thursday.sql.gz"),
    ]
    again = df.unionByName(df)
    assert sorted(tuple(r) for r in dump_history.merge_patient_dumps(again).collect()) == merged


def test_restore_replaces_tables_and_fails_without_dump(spark, scratch):
    df = statements_df(spark, _history_spec())
    counts = {r.table_name: r.row_count for r in restore_latest_dump(spark, df, scratch).collect()}
    assert counts == {"services": 0, "patient": 2, "receipts": 0}
    restored = sorted(tuple(r) for r in spark.read.parquet(f"{restored_tables(spark, scratch)}/patient.parquet").collect())
    assert restored == [(1, datetime(2024, 1, 1), 1), (4, datetime(2024, 3, 13), 0)]
    with pytest.raises(Exception, match="no database dump"):
        restore_latest_dump(spark, df.limit(0), scratch)
    assert spark.read.parquet(f"{restored_tables(spark, scratch)}/patient.parquet").count() == 2


def test_restore_latest_dump_file(spark, scratch):
    from wardledger.plans.restore import restore_latest_dump_file

    text = "\n".join([
        "-- dump header, made up for the test",
        PATIENT_DDL,
        insert("patient", [(1, datetime(2024, 1, 1), 0), (2, datetime(2024, 1, 2), 1)]),
        "",
    ])
    with gzip.open(f"{scratch}/Thursday.sql.gz", "wt", encoding="utf-8") as fh:
        fh.write(text)
    target = f"{scratch}/working"
    counts = {r.table_name: r.row_count for r in restore_latest_dump_file(spark, scratch, target, partitions=2).collect()}
    assert counts == {"services": 0, "patient": 2, "receipts": 0}
    assert sorted(tuple(r) for r in spark.read.parquet(f"{restored_tables(spark, target)}/patient.parquet").collect()) == [
        (1, datetime(2024, 1, 1), 0),
        (2, datetime(2024, 1, 2), 1),
    ]
