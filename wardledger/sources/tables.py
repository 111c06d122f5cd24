"""The six billing tables, dated prices, settlements and dump statements: declared types and typed reads.

Each table has required columns, which every report may rely on, and optional
known columns (keys, amounts, notes) that some jobs read. ``read_table``
selects the requested columns and casts them to the declared types, so a
report's column list is also the Parquet scan's ``ReadSchema``. A missing
column fails at once with the table and column named; extra columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardledger.sources.parallel import counted_write, run_all

MONEY = "decimal(18,2)"
STAMP = "timestamp_ntz"

# table -> ordered (column, declared type, required) triples
TABLE_COLUMNS: dict[str, tuple[tuple[str, str, bool], ...]] = {
    "person": (
        ("person_id", "bigint", True),
        ("birthdate", "date", True),
        ("gender", "string", True),
        ("birthdate_estimated", "int", False),
        ("date_created", STAMP, False),
    ),
    "patient": (
        ("patient_id", "bigint", True),
        ("voided", "int", True),
        ("date_created", STAMP, True),
        ("void_reason", "string", False),
    ),
    "services": (
        ("service_id", "bigint", True),
        ("name", "string", True),
        ("department", "string", False),
        ("retired", "int", False),
        ("date_created", STAMP, False),
    ),
    "service_prices": (
        ("price_id", "bigint", False),
        ("service_id", "bigint", True),
        ("price", MONEY, True),
        ("price_type", "string", True),
        ("voided", "int", True),
    ),
    "order_entries": (
        ("order_entry_id", "bigint", False),
        ("patient_id", "bigint", True),
        ("service_id", "bigint", True),
        ("quantity", "int", True),
        ("full_price", MONEY, True),
        ("amount_paid", MONEY, True),
        ("voided", "int", True),
        ("cashier", "string", True),
        ("order_date", STAMP, True),
        ("created_at", STAMP, True),
    ),
    "receipts": (
        ("receipt_id", "bigint", False),
        ("receipt_number", "string", True),
        ("patient_id", "bigint", True),
        ("payment_stamp", STAMP, True),
        ("amount", MONEY, False),
        ("payment_mode", "string", False),
        ("cashier", "string", False),
        ("notes", "string", False),
    ),
    "dump_statements": (
        ("statement_no", "bigint", True),
        ("dump_file", "string", True),
        ("dumped_at", STAMP, True),
        ("statement", "string", True),
    ),
    "price_changes": (
        ("price_change_id", "bigint", True),
        ("service_id", "bigint", True),
        ("price_type", "string", True),
        ("price", MONEY, True),
        ("valid_from", STAMP, True),
    ),
    "settlements": (
        ("settlement_id", "bigint", False),
        ("visit_id", "bigint", True),
        ("receipt_id", "bigint", True),
        ("order_entry_id", "bigint", True),
        ("amount", MONEY, True),
    ),
}
# Dumps of all six billing tables have the same shape as the partial ones.
TABLE_COLUMNS["full_dump_statements"] = TABLE_COLUMNS["dump_statements"]

BILLING_TABLES = ("person", "patient", "services", "service_prices", "order_entries", "receipts")

# The time column each table's reports filter on by range: writing a table
# sorted on it within each task keeps every Parquet row group to a narrow time
# range, so range filters skip the others without any shuffle.
TIME_COLUMNS = {"patient": "date_created", "order_entries": "created_at", "receipts": "payment_stamp"}


def clustered_by_time(df: DataFrame, name: str) -> DataFrame:
    """``df`` sorted within its partitions by the table's time column, if it has one."""
    column = TIME_COLUMNS.get(name)
    if column is None or column not in df.columns:
        return df
    return df.sortWithinPartitions(column)


class MissingColumnError(ValueError):
    """A table lacks a column the job needs."""


def required_columns(name: str) -> list[str]:
    return [c for c, _, req in TABLE_COLUMNS[name] if req]


def all_columns(name: str) -> list[str]:
    return [c for c, _, _ in TABLE_COLUMNS[name]]


def declared_type(name: str, column: str) -> str:
    for c, t, _ in TABLE_COLUMNS[name]:
        if c == column:
            return t
    raise KeyError(f"{name}.{column} is not a known column")


_SPARK_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    STAMP: T.TimestampNTZType(),
    MONEY: T.DecimalType(18, 2),
}


def table_schema(name: str) -> T.StructType:
    """The declared schema of every known column of a table, in order."""
    return T.StructType([T.StructField(c, _SPARK_TYPES[t]) for c, t, _ in TABLE_COLUMNS[name]])


def table_path(root: str, name: str) -> str:
    """Where a table lives under a tables folder: one Parquet dataset per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def typed(df: DataFrame, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Select ``columns`` (default: the required ones) of table ``name`` with declared types."""
    cols = list(columns) if columns is not None else required_columns(name)
    present = set(df.columns)
    for c in cols:
        if c not in present:
            raise MissingColumnError(f"table {name} has no column {c}")
    return df.select(*[F.col(c).cast(declared_type(name, c)).alias(c) for c in cols])


def read_table(spark: SparkSession, root: str, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    return typed(spark.read.parquet(table_path(root, name)), name, columns)


def read_tables(
    spark: SparkSession, root: str, columns: dict[str, Iterable[str]] | None = None
) -> dict[str, DataFrame]:
    """Typed DataFrames for the six billing tables; ``columns`` overrides per table."""
    columns = columns or {}
    return {name: read_table(spark, root, name, columns.get(name)) for name in BILLING_TABLES}


def typed_table_load(spark: SparkSession, root: str) -> DataFrame:
    """Read the six tables with declared types and report their row counts.

    Every row is kept: voided rows, repeated rows and NULLs stay as stored. All
    columns are read and cast, so a value that doesn't fit its type fails the load.
    """

    def load(name: str, df: DataFrame) -> tuple[str, int]:
        return name, counted_write(df, lambda d: d.write.format("noop").mode("overwrite").save())

    counts = run_all([lambda n=name, d=df: load(n, d) for name, df in read_tables(spark, root).items()])
    return spark.createDataFrame(counts, "table_name string, row_count long")
