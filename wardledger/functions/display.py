"""Display-only expressions: money text, ISO dates, month names and labels.

Reports stay numeric; these are applied as a last step for people reading the
sections.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_text(c: Column | str, currency: str = "MWK") -> Column:
    """``MWK 1,234.50``: rounded half up to cents, comma-grouped; NULL stays NULL."""
    amount = _col(c)
    return F.concat(F.lit(currency + " "), F.format_number(F.round(amount, 2), 2))


def iso_date(c: Column | str) -> Column:
    return F.date_format(_col(c), "yyyy-MM-dd")


def month_name(year: Column | str, month: Column | str) -> Column:
    """Full English month name (``March``); NULL when either part is NULL."""
    return F.date_format(F.make_date(_col(year), _col(month), F.lit(1)), "MMMM")


def category_label(category: Column | str, gender: Column | str) -> Column:
    """``adult (F)``; a NULL gender is written ``None``."""
    return F.concat(_col(category), F.lit(" ("), F.coalesce(_col(gender), F.lit("None")), F.lit(")"))
