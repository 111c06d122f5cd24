"""DuckDB SQL stating what several reports return, over tables registered under their own names.

Each ``<report>.sql`` file here is the report written as one direct SQL
statement at the default reporting clock (2024-03-14 15:30:00): joins first,
then aggregates, with no rewriting for scale. The tests run it over the same
Parquet tables and compare its rows with the Spark report.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Report name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in sorted(resources.files(__name__).iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
