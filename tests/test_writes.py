"""Snapshots, report export and JDBC: written data reads back equal, reruns replace."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from fixtures import golden_tables
from pyspark.sql import functions as F

from wardledger.plans.export import SECTION_HEADERS, export_report, report_sections, shared_patient_days
from wardledger.sources.jdbc import read_jdbc_table
from wardledger.sources.sinks import Section, write_sections
from wardledger.sources.snapshots import (
    NoSnapshotError,
    latest_snapshot_slot,
    read_latest_snapshot,
    write_snapshot,
)


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_slot_rotation_and_choice(spark, scratch):
    t = golden_tables(spark)
    monday, friday, next_monday = "2024-03-11 02:00:00", "2024-03-15 02:00:00", "2024-03-18 02:00:00"
    write_snapshot(spark, t, scratch, monday)
    write_snapshot(spark, t, scratch, friday)
    smaller = dict(t, receipts=t["receipts"].limit(3), services=t["services"].limit(0))
    manifest = write_snapshot(spark, smaller, scratch, next_monday)
    counts = {r.table_name: r.row_count for r in manifest.collect()}
    assert counts["receipts"] == 3 and counts["services"] == 0
    assert {r.slot for r in manifest.collect()} == {"Monday"}
    slots = {r.slot for r in spark.read.parquet(f"{scratch}/receipts").select("slot").distinct().collect()}
    assert slots == {"Monday", "Friday"}
    assert latest_snapshot_slot(spark, scratch, "time") == "Monday"
    assert latest_snapshot_slot(spark, scratch, "name") == "Monday"
    latest = read_latest_snapshot(spark, scratch, ["receipts", "services", "patient"])
    assert latest["receipts"].count() == 3
    assert latest["services"].count() == 0
    assert multiset(latest["patient"]) == multiset(t["patient"])


def test_snapshot_choice_by_name_differs_from_time(spark, scratch):
    t = {"patient": golden_tables(spark)["patient"]}
    write_snapshot(spark, t, scratch, "2024-03-13 02:00:00")
    write_snapshot(spark, t, scratch, "2024-03-15 02:00:00")
    assert latest_snapshot_slot(spark, scratch, "time") == "Friday"
    assert latest_snapshot_slot(spark, scratch, "name") == "Wednesday"


def test_no_snapshot_is_an_error(spark, scratch):
    with pytest.raises(NoSnapshotError):
        latest_snapshot_slot(spark, scratch)


def test_snapshot_rerun_replaces(spark, scratch):
    t = {"receipts": golden_tables(spark)["receipts"]}
    write_snapshot(spark, t, scratch, "2024-03-14 15:30:00")
    manifest = write_snapshot(spark, t, scratch, "2024-03-14 16:00:00").collect()
    assert manifest[0].row_count == 15
    assert manifest[0].snapshot_ts == datetime(2024, 3, 14, 16, 0)
    assert spark.read.parquet(f"{scratch}/receipts").count() == 15


def test_report_export_reads_back(spark, scratch):
    t = golden_tables(spark)
    target, work = f"{scratch}/report", f"{scratch}/work"
    out = export_report(spark, t, target, work).collect()
    assert [r.position for r in out] == list(range(1, 12))
    assert [r.section for r in out] == list(SECTION_HEADERS)
    assert out[2].headers[0] == "Service ID" and out[2].row_count == 4
    again = export_report(spark, t, target, work).collect()
    assert [r.row_count for r in again] == [r.row_count for r in out]
    sections = report_sections(t, shared_patient_days(spark, t["receipts"], work))
    frequency = [s for s in sections if s.name == "visit_frequency_with_total"][0]
    written = spark.read.option("header", True).csv(f"{target}/05_visit_frequency_with_total")
    assert written.columns == ["Number of Visits", "Number of Patients", "Patients With More Visits"]
    as_text = [tuple(None if v is None else str(v) for v in r) for r in frequency.frame.collect()]
    assert [tuple(r) for r in written.collect()] == as_text == [
        ("2", "5", None),
        ("3", "1", None),
        (None, None, "6"),
    ]
    contents = {r.position: r.title for r in spark.read.json(f"{target}/contents").collect()}
    assert list(sorted(contents)) == list(range(1, 12))
    assert contents[4] == "Returning Patients Distribution · 2024-02-13 to 2024-03-14"


def test_jdbc_partitioned_read(spark):
    url = "jdbc:derby:memory:billing_test;create=true"
    t = golden_tables(spark)
    t["receipts"].write.format("jdbc").option("url", url).option("dbtable", "receipts").mode("overwrite").save()
    df = read_jdbc_table(spark, url, "receipts", partition_column="patient_id", num_partitions=3)
    assert df.rdd.getNumPartitions() == 3
    assert multiset(df) == multiset(t["receipts"])
    assert dict(df.dtypes)["payment_stamp"] == "timestamp_ntz"


def test_nightly_report_from_snapshot(spark, data_root, scratch):
    from wardledger.plans.pipeline import nightly_report

    out = nightly_report(
        spark, f"{data_root}/sf0.001", f"{scratch}/snap", f"{scratch}/report", f"{scratch}/work"
    ).collect()
    assert len(out) == 11
    balances = spark.read.option("header", True).csv(f"{scratch}/report/03_service_balances_with_total")
    from wardledger.plans.reports import run_service_balances

    assert balances.count() == run_service_balances(spark, f"{data_root}/sf0.001").count() + 1


def test_weekday_snapshot_copies_whole_tables(spark, data_root):
    from wardledger.plans.jobs import run_weekday_snapshot
    from wardledger.plans.storage import source_folder
    from wardledger.sources.tables import BILLING_TABLES, table_path

    manifest = {r.table_name: r for r in run_weekday_snapshot(spark, f"{data_root}/odd").collect()}
    assert set(manifest) == set(BILLING_TABLES)
    folder = source_folder(spark, f"{data_root}/odd", "snapshots")
    for name in BILLING_TABLES:
        source = spark.read.parquet(table_path(f"{data_root}/odd", name))
        copy = spark.read.parquet(f"{folder}/{name}/slot=Thursday")
        assert copy.columns == source.columns
        assert multiset(copy) == multiset(source)
        assert manifest[name].row_count == source.count()
        assert manifest[name].slot == "Thursday"


def test_snapshot_files_are_ordered_by_time(spark, data_root, scratch):
    import glob

    import pyarrow.parquet as pq

    from wardledger.sources.tables import TIME_COLUMNS, table_path

    tables = {name: spark.read.parquet(table_path(f"{data_root}/odd", name)) for name in TIME_COLUMNS}
    write_snapshot(spark, tables, scratch, "2024-03-14 15:30:00")
    for name, column in TIME_COLUMNS.items():
        files = glob.glob(f"{scratch}/{name}/slot=Thursday/*.parquet")
        assert files
        for path in files:
            values = [v for v in pq.read_table(path, columns=[column]).column(column).to_pylist() if v is not None]
            assert values == sorted(values)


def test_snapshot_from_database(spark, scratch):
    from wardledger.plans.pipeline import snapshot_from_database

    url = "jdbc:derby:memory:billing_snapshot;create=true"
    t = golden_tables(spark)
    for name, df in t.items():
        df.write.format("jdbc").option("url", url).option("dbtable", name).mode("overwrite").save()
    split = {"patient": "patient_id", "order_entries": "patient_id", "receipts": "patient_id"}
    manifest = {r.table_name: r.row_count for r in
                snapshot_from_database(spark, url, scratch, partitions=3, split_keys=split).collect()}
    assert manifest == {name: df.count() for name, df in t.items()}
    copy = spark.read.parquet(f"{scratch}/order_entries/slot=Thursday")
    assert multiset(copy.select(*t["order_entries"].columns)) == multiset(t["order_entries"])


def test_a_stopped_snapshot_is_not_read(spark, scratch):
    t = {"receipts": golden_tables(spark)["receipts"]}
    write_snapshot(spark, t, scratch, "2024-03-14 15:30:00")
    broken = t["receipts"].withColumn("amount", F.raise_error(F.lit("stopped")).cast("double"))
    with pytest.raises(Exception, match="stopped"):
        write_snapshot(spark, {"receipts": broken}, scratch, "2024-03-14 16:00:00")
    with pytest.raises(NoSnapshotError):
        latest_snapshot_slot(spark, scratch)


def test_sections_keep_text_as_it_is(spark, scratch):
    names = ["ECG ", " ECG", 'the "big" one', "a,b"]
    frame = spark.createDataFrame([(n,) for n in names], "name string")
    write_sections(spark, [Section(1, "names", frame, ("Name",))], scratch)
    back = spark.read.options(header=True, escape='"').csv(f"{scratch}/01_names")
    assert sorted(r.Name for r in back.collect()) == sorted(names)
