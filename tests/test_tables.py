"""Typed table reads: declared types, extra columns ignored, missing columns named."""

from __future__ import annotations

import pytest
from fixtures import golden_tables
from pyspark.sql import functions as F

from wardledger.sources.sinks import Section, write_sections
from wardledger.sources.tables import BILLING_TABLES, MissingColumnError, required_columns, typed, typed_table_load


def test_extra_columns_are_dropped_and_types_declared(spark):
    patient = golden_tables(spark)["patient"].withColumn("ward", F.lit("A")).withColumn(
        "voided", F.col("voided").cast("bigint")
    )
    out = typed(patient, "patient")
    assert out.columns == required_columns("patient")
    assert dict(out.dtypes) == {"patient_id": "bigint", "voided": "int", "date_created": "timestamp_ntz"}
    assert out.count() == 8


def test_missing_column_names_table_and_column(spark):
    receipts = golden_tables(spark)["receipts"].drop("payment_stamp")
    with pytest.raises(MissingColumnError, match="receipts.*payment_stamp"):
        typed(receipts, "receipts")


def test_typed_table_load_keeps_every_row(spark, data_root):
    counts = {r.table_name: r.row_count for r in typed_table_load(spark, f"{data_root}/odd").collect()}
    for name, n in counts.items():
        assert n == spark.read.parquet(f"{data_root}/odd/{name}.parquet").count()


def test_a_failing_section_fails_the_export(spark, scratch):
    good = Section(1, "ok", spark.range(3).toDF("n"), ("N",))
    bad = Section(2, "bad", spark.range(3).select(F.raise_error(F.lit("section failed")).cast("string").alias("x")), ("X",))
    with pytest.raises(Exception, match="section failed"):
        write_sections(spark, [good, bad], scratch)
    mismatched = Section(3, "mismatch", spark.range(3).toDF("n"), ("A", "B"))
    with pytest.raises(ValueError):
        write_sections(spark, [mismatched], scratch)


def test_typed_table_load_fails_on_a_value_of_another_type(spark, data_root, scratch):
    for name in BILLING_TABLES:
        df = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        if name == "order_entries":
            df = df.withColumn("quantity", F.lit("two"))
        df.write.parquet(f"{scratch}/{name}.parquet")
    with pytest.raises(Exception, match="two"):
        typed_table_load(spark, scratch)
