"""Date and time expressions.

Trip times are wall-clock ``TIMESTAMP_NTZ`` values, so every expression here
avoids the session time zone: truncation rebuilds the timestamp from its parts
instead of using ``date_trunc``, which returns a zoned timestamp.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A month text is four digits, a hyphen and a month number 01 to 12.
MONTH_TEXT_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"


def ts_literal(value: dt.date | dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal; a date means midnight at its start."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.expr(f"TIMESTAMP_NTZ'{value:%Y-%m-%d %H:%M:%S}'")


def is_month_text(col: Column) -> Column:
    """True when ``col`` is a ``YYYY-MM`` text with a month 01 to 12; NULL stays NULL."""
    return col.rlike(MONTH_TEXT_PATTERN)


def parse_month(col: Column) -> Column:
    """``YYYY-MM`` text to the first day of that month; NULL or malformed text gives NULL.

    Callers separate malformed rows first (see ``is_month_text``), so NULL here
    only ever comes from a NULL input.
    """
    return F.when(is_month_text(col), F.to_date(F.concat(col, F.lit("-01")), "yyyy-MM-dd"))


def align_to_year(col: Column, year: int) -> Column:
    """The same month and day in ``year`` (a leap year keeps 29 February)."""
    return F.make_date(F.lit(year), F.month(col), F.dayofmonth(col))


def hour_floor(col: Column) -> Column:
    """Wall-clock timestamp truncated to the hour, independent of the session zone."""
    return F.make_timestamp_ntz(
        F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0)
    )


def day_of_week(col: Column) -> Column:
    """Day of week with Sunday 0 through Saturday 6."""
    return F.dayofweek(col) - 1


def weekday_name(col: Column) -> Column:
    """English three-letter day name, ``Sun`` to ``Sat``."""
    return F.date_format(col, "EEE")


def month_name(col: Column) -> Column:
    """English three-letter month name, ``Jan`` to ``Dec``."""
    return F.date_format(col, "MMM")
