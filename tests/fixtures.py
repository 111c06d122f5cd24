"""Small billing tables built from CSV text, typed like the real tables."""

from __future__ import annotations

import csv
import io
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardledger.sources.tables import table_schema


def _convert(value: str, dtype: T.DataType):
    if value == "":
        return None
    if isinstance(dtype, T.LongType | T.IntegerType):
        return int(value)
    if isinstance(dtype, T.DecimalType):
        return Decimal(value)
    if isinstance(dtype, T.DateType):
        return date.fromisoformat(value)
    if isinstance(dtype, T.TimestampNTZType):
        return datetime.fromisoformat(value)
    return value


def table_from_csv(spark: SparkSession, name: str, text: str, complete: bool = False) -> DataFrame:
    """A DataFrame of table ``name`` from CSV with a header; an empty field is NULL.

    Only the columns named in the header are present, with their declared
    types, unless ``complete`` adds every other known column as NULL.
    """
    full = table_schema(name)
    reader = csv.reader(io.StringIO(text.strip()))
    header = next(reader)
    schema = T.StructType([full[c] for c in header])
    rows = [tuple(_convert(v, f.dataType) for v, f in zip(rec, schema.fields, strict=True)) for rec in reader]
    df = spark.createDataFrame(rows, schema)
    if complete:
        df = df.select(*[F.col(f.name) if f.name in header else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in full.fields])
    return df


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], table_schema(name))


# Golden inputs, made up for the tests: eight people and patients, four services with six prices,
# nine order lines and fifteen receipts, chosen so the year, month, week, day,
# calendar and rolling windows all give different answers at 2024-03-14 15:30.
PERSON = """
person_id,birthdate,gender
1,2019-03-15,F
2,2019-03-14,M
3,2011-03-15,F
4,2011-03-14,M
5,,
6,1970-01-01,F
7,2000-02-29,M
8,1985-06-01,F
"""

PATIENT = """
patient_id,voided,date_created
1,0,2024-03-14 09:00:00
2,0,2024-03-11 00:00:00
3,0,2024-03-01 00:00:00
4,1,2024-03-11 10:00:00
5,0,2024-02-13 15:30:00
6,0,2023-12-31 23:59:59
7,0,2024-02-13 08:00:00
8,0,2024-03-15 08:00:00
"""

SERVICES = """
service_id,name
10,Consultation
20,Lab
30,Xray
40,Lab
"""

SERVICE_PRICES = """
service_id,price,price_type,voided
10,1000.00,General,0
10,800.00,General,1
20,500.00,General,0
20,1500.00,Private,0
30,2000.00,General,1
40,500.00,General,0
"""

ORDER_ENTRIES = """
patient_id,service_id,quantity,full_price,amount_paid,voided,cashier,order_date,created_at
1,10,1,1000.00,1000.00,0,1,2024-03-14 09:10:00,2024-03-14 09:10:00
2,10,2,2000.00,500.00,0,8,2024-03-11 10:00:00,2024-03-11 10:00:00
2,20,1,0.00,0.00,0,9,2024-03-11 10:05:00,2024-03-11 10:05:00
3,20,1,0.00,0.00,0,2,2024-02-13 00:00:00,2024-02-13 00:00:00
4,40,1,500.00,600.00,0,1,2024-03-14 23:59:59,2024-03-14 23:59:59
5,30,1,2000.00,2000.00,0,1,2024-02-12 23:59:59,2024-02-13 00:00:00
6,10,1,1000.00,1000.00,1,9,2024-03-01 12:00:00,2024-03-01 12:00:00
2,20,3,1500.00,1200.00,0,1,2023-12-31 12:00:00,2023-12-31 12:00:00
7,10,1,1000.00,999.99,0,,2024-01-15 08:00:00,2024-01-15 08:00:00
"""

RECEIPTS = """
receipt_number,patient_id,payment_stamp
A1,1,2024-03-14 09:15:00
A2,1,2024-03-14 11:00:00
A3,2,2024-03-11 10:10:00
,2,2024-03-12 10:10:00
A5,3,2024-03-05 08:00:00
A6,3,2024-03-05 09:00:00
A7,3,2024-03-06 09:00:00
A8,5,2024-02-13 00:00:00
A9,5,2024-03-14 23:59:59
A10,6,2024-02-12 23:59:59
A11,6,2024-03-01 12:00:00
A12,98,2024-02-20 08:00:00
A13,98,2024-02-21 08:00:00
A14,99,2024-03-11 08:00:00
A15,99,2024-03-11 09:00:00
"""

GOLDEN = {
    "person": PERSON,
    "patient": PATIENT,
    "services": SERVICES,
    "service_prices": SERVICE_PRICES,
    "order_entries": ORDER_ENTRIES,
    "receipts": RECEIPTS,
}


def golden_tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {name: table_from_csv(spark, name, text) for name, text in GOLDEN.items()}


def empty_tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {name: empty_table(spark, name) for name in GOLDEN}
