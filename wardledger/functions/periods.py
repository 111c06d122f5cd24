"""Reporting clock and the time windows the reports filter on.

The reports never read a clock. They take one ``as_of`` wall-clock time and
derive every bound from it on the Python side, so the bounds reach Spark as
``TIMESTAMP_NTZ`` literals: Catalyst folds them and pushes the ranges into the
Parquet scan.

Two notions of "the last 30 days" coexist, and both are kept:

* the *calendar window*: 00:00:00 on ``as_of``'s date minus ``days`` to
  23:59:59 on ``as_of``'s date, inclusive (31 whole dates for ``days=30``);
* the *rolling window*: ``as_of`` minus ``days`` times 24 hours to ``as_of``,
  inclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reporting time used when a caller gives none.
DEFAULT_AS_OF = "2024-03-14 15:30:00"

_STAMP = "%Y-%m-%d %H:%M:%S.%f"


def _parse(as_of: str | datetime | date) -> datetime:
    if isinstance(as_of, datetime):
        return as_of
    if isinstance(as_of, date):
        return datetime.combine(as_of, time())
    return datetime.fromisoformat(str(as_of).strip())


def ntz_literal(value: datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal; a Python datetime literal would carry a zone."""
    return F.lit(value.strftime(_STAMP)).cast("timestamp_ntz")


def date_literal(value: date) -> Column:
    return F.lit(value.isoformat()).cast("date")


@dataclass(frozen=True)
class ReportClock:
    """The reporting time and every bound derived from it."""

    as_of: datetime

    @classmethod
    def of(cls, as_of: str | datetime | date | ReportClock = DEFAULT_AS_OF) -> ReportClock:
        if isinstance(as_of, ReportClock):
            return as_of
        return cls(_parse(as_of))

    @property
    def day(self) -> date:
        return self.as_of.date()

    def calendar_window(self, days: int = 30) -> tuple[datetime, datetime]:
        start = datetime.combine(self.day - timedelta(days=days), time())
        end = datetime.combine(self.day, time(23, 59, 59))
        return start, end

    def rolling_window(self, days: int = 30) -> tuple[datetime, datetime]:
        return self.as_of - timedelta(hours=24 * days), self.as_of

    def period_start(self, unit: str) -> datetime:
        """00:00 on the first day of the year, month or (Monday-based) week."""
        d = self.day
        if unit == "year":
            start = d.replace(month=1, day=1)
        elif unit == "month":
            start = d.replace(day=1)
        elif unit == "week":
            start = d - timedelta(days=d.weekday())
        else:
            raise ValueError(f"unknown period unit {unit!r}; use year, month or week")
        return datetime.combine(start, time())

    @property
    def yyyymmdd(self) -> int:
        d = self.day
        return d.year * 10000 + d.month * 100 + d.day


def in_calendar_window(c: Column | str, as_of=DEFAULT_AS_OF, days: int = 30) -> Column:
    lo, hi = ReportClock.of(as_of).calendar_window(days)
    col = F.col(c) if isinstance(c, str) else c
    return col.between(ntz_literal(lo), ntz_literal(hi))


def in_rolling_window(c: Column | str, as_of=DEFAULT_AS_OF, days: int = 30) -> Column:
    lo, hi = ReportClock.of(as_of).rolling_window(days)
    col = F.col(c) if isinstance(c, str) else c
    return col.between(ntz_literal(lo), ntz_literal(hi))


def since_period_start(c: Column | str, as_of=DEFAULT_AS_OF, unit: str = "year") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col >= ntz_literal(ReportClock.of(as_of).period_start(unit))


def on_day(c: Column | str, as_of=DEFAULT_AS_OF) -> Column:
    """Same calendar date as ``as_of``, written as a half-open range so it pushes down."""
    clock = ReportClock.of(as_of)
    start = datetime.combine(clock.day, time())
    col = F.col(c) if isinstance(c, str) else c
    return (col >= ntz_literal(start)) & (col < ntz_literal(start + timedelta(days=1)))


def is_live(c: Column | str = "voided") -> Column:
    """``voided = 0``; a NULL flag is not live."""
    col = F.col(c) if isinstance(c, str) else c
    return col == 0
