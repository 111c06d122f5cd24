"""Age in completed years and the three age-band schemes the reports use."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardledger.functions.periods import DEFAULT_AS_OF, ReportClock


def age_years(birthdate: Column | str, as_of=DEFAULT_AS_OF) -> Column:
    """Completed years from ``birthdate`` to ``as_of``'s date.

    One less than the year difference when as_of's month and day come before
    the birthdate's, so someone born on 29 February turns a year older on
    1 March in common years. Future birthdates give negative ages and a NULL
    birthdate gives NULL. Computed as ``floor((yyyymmdd(as_of) -
    yyyymmdd(birthdate)) / 10000)``, which is exact for both signs.
    """
    b = F.col(birthdate) if isinstance(birthdate, str) else birthdate
    born = F.year(b) * 10000 + F.month(b) * 100 + F.dayofmonth(b)
    return F.floor((F.lit(ReportClock.of(as_of).yyyymmdd) - born) / F.lit(10000)).cast("int")


@dataclass(frozen=True)
class BandScheme:
    """Ordered, inclusive age ranges with a label for everything else (NULL included).

    ``bands`` holds ``(low, high, label)`` triples; ``None`` leaves a side open.
    """

    bands: tuple[tuple[int | None, int | None, str], ...]
    otherwise: str

    @property
    def labels(self) -> list[str]:
        return [label for _, _, label in self.bands] + [self.otherwise]

    def column(self, age: Column) -> Column:
        expr = None
        for low, high, label in self.bands:
            cond = F.lit(True)
            if low is not None:
                cond = cond & (age >= low)
            if high is not None:
                cond = cond & (age <= high)
            expr = F.when(cond, label) if expr is None else expr.when(cond, label)
        return expr.otherwise(self.otherwise)

    def rank(self, label: Column) -> Column:
        """Position of a label in the scheme's order, for sorting."""
        return F.array_position(F.array(*[F.lit(x) for x in self.labels]), label)


# Bands of the recent-registrations report: under 5, then five-year bands to 24.
REGISTRATION_BANDS = BandScheme(
    ((None, 4, "Under 5"), (5, 9, "5-9"), (10, 14, "10-14"), (15, 19, "15-19"), (20, 24, "20-24")),
    "Other",
)

# Bands of the revenue report; age 5 falls in no band and is "Unknown".
REVENUE_BANDS = BandScheme(
    ((None, 4, "Under 5"), (6, 17, "6-17"), (18, 35, "18-35"), (36, 50, "36-50"), (51, None, "Above 50")),
    "Unknown",
)

# Categories of the returning-patient report.
RETURNING_BANDS = BandScheme(((None, 4, "under_five"), (5, 12, "under_thirteen")), "adult")
