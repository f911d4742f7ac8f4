"""Study parameters: the two compared periods and the constants the analyses use."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class Period:
    """One study year: trips from ``start`` to ``end`` (both at 00:00), split at ``event``."""

    start: dt.date
    event: dt.date
    end: dt.date

    @property
    def year(self) -> int:
        return self.start.year


@dataclass(frozen=True)
class Bounds:
    """Inclusive ranges a trip must satisfy to count as valid."""

    fare: tuple[Decimal, Decimal] = (Decimal("1"), Decimal("1000"))
    trip_total: tuple[Decimal, Decimal] = (Decimal("1"), Decimal("1000"))
    trip_miles: tuple[float, float] = (0.0, 250.0)
    trip_seconds: tuple[int, int] = (30, 21600)


@dataclass(frozen=True)
class Study:
    """Parameters of a before/after comparison of two years.

    ``baseline`` is the earlier year and ``comparison`` the later one. Dates are
    compared with trip start times at midnight, so an end date admits only starts
    at exactly 00:00 on that day.
    """

    baseline: Period = Period(dt.date(2019, 1, 1), dt.date(2019, 3, 21), dt.date(2019, 12, 31))
    comparison: Period = Period(dt.date(2020, 1, 1), dt.date(2020, 3, 21), dt.date(2020, 12, 31))
    pre_label: str = "Pre-COVID"
    post_label: str = "Post-COVID"
    bounds: Bounds = field(default_factory=Bounds)
    # Airport tracts: O'Hare first, then Midway.
    airport_tracts: tuple[str, ...] = ("17031980000", "17031980100")
    # Year every date is moved into when two years are overlaid (a leap year).
    align_year: int = 2000
    # False: a period ends at 00:00 on its end date. True: the whole end date is included.
    include_end_day: bool = False

    @property
    def periods(self) -> tuple[Period, Period]:
        return (self.baseline, self.comparison)

    @property
    def years(self) -> tuple[int, int]:
        return (self.baseline.year, self.comparison.year)

    @property
    def event_month_day(self) -> tuple[int, int]:
        return (self.comparison.event.month, self.comparison.event.day)

    @property
    def aligned_event(self) -> dt.date:
        month, day = self.event_month_day
        return dt.date(self.align_year, month, day)

    @property
    def group_labels(self) -> tuple[str, str]:
        return (self.pre_label, self.post_label)

    @property
    def ohare(self) -> str:
        return self.airport_tracts[0]


DEFAULT_STUDY = Study()
