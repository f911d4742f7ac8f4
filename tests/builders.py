"""Small inputs built by the tests; every value is made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ridelens.sources.schemas import TRIPS

VALID_TRIP = {
    "trip_seconds": 600,
    "trip_miles": 3.0,
    "fare": Decimal("10.00"),
    "tips": Decimal("1.00"),
    "extras": Decimal("0.50"),
    "trip_total": Decimal("11.50"),
}


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def trips(spark: SparkSession, rows: list[dict], *, valid: bool = False) -> DataFrame:
    """Stored-trip rows; absent columns are NULL (or a valid trip's values with ``valid``)."""
    names = TRIPS.fieldNames()
    filled = []
    for r in rows:
        base = dict(VALID_TRIP) if valid else {}
        base.update(r)
        filled.append(tuple(base.get(n) for n in names))
    return spark.createDataFrame(filled, TRIPS)


def study_row(start: str, **kw) -> dict:
    return {"trip_start": ts(start), **kw}
