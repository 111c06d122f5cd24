"""Sets of tables that change all at once.

A new version is written to a folder of its own. Only then one row is added to a small
log, and from that moment readers find the new folder. A writer that stops half-way
leaves a folder that nobody reads, beside the version that was there before. One writer
at a time is assumed. Folders of earlier versions stay until the storage's own rules
for old files remove them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_LOG = "number long, series string, label string, folder string"


class NoVersionError(FileNotFoundError):
    """Nothing has been published here yet."""


class Version(NamedTuple):
    number: int
    series: str
    label: str
    folder: str


def stored_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows stored at ``path``, none if nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def series_of(spark: SparkSession, root: str) -> list[Version]:
    """The newest version and those it builds on, oldest first; none if nothing is published."""
    versions = sorted(Version(*r) for r in stored_rows(spark, f"{root}/_versions", _LOG).collect())
    return [v for v in versions if v.series == versions[-1].series]


def current(spark: SparkSession, root: str) -> str:
    """The folder of the newest version."""
    versions = series_of(spark, root)
    if not versions:
        raise NoVersionError(f"no tables have been published under {root}")
    return versions[-1].folder


def publish(
    spark: SparkSession, root: str, write: Callable[[str], None], label: str = "", onto: Sequence[Version] = ()
) -> Version:
    """Let ``write`` fill a new folder under ``root``, then make it current.

    ``onto`` are the versions that the new one builds on, which stay part of its series.
    """
    name = uuid.uuid4().hex
    latest = series_of(spark, root)
    number = latest[-1].number + 1 if latest else 1
    version = Version(number, onto[-1].series if onto else name, label, f"{root}/version-{number}-{name}")
    write(version.folder)
    spark.createDataFrame([version], _LOG).coalesce(1).write.mode("append").parquet(f"{root}/_versions")
    return version


def read_all(spark: SparkSession, versions: Sequence[Version], table: str) -> DataFrame:
    """The rows that all versions of a series hold of ``table``, each written with the same columns."""
    return spark.read.parquet(*(f"{v.folder}/{table}" for v in versions))
