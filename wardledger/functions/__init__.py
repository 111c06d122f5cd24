"""Column expressions shared by the reports: reporting clock, ages, display text."""

from wardledger.functions.ages import (
    REGISTRATION_BANDS,
    RETURNING_BANDS,
    REVENUE_BANDS,
    BandScheme,
    age_years,
)
from wardledger.functions.display import category_label, iso_date, money_text, month_name
from wardledger.functions.periods import (
    DEFAULT_AS_OF,
    ReportClock,
    in_calendar_window,
    in_rolling_window,
    is_live,
    on_day,
    since_period_start,
)

__all__ = [
    "DEFAULT_AS_OF",
    "REGISTRATION_BANDS",
    "RETURNING_BANDS",
    "REVENUE_BANDS",
    "BandScheme",
    "ReportClock",
    "age_years",
    "category_label",
    "in_calendar_window",
    "in_rolling_window",
    "is_live",
    "iso_date",
    "money_text",
    "month_name",
    "on_day",
    "since_period_start",
]
