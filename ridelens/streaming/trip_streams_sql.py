"""Reference SQL (DuckDB dialect) for the final tables the streaming jobs converge to."""

from __future__ import annotations

from ridelens.plans.jobs_sql import UPSERT_TRIPS
from ridelens.plans.reports_sql import AIRPORT_DAILY, HOURLY_PICKUPS_BY_AREA, NORMALIZED, with_ctes

STREAM_DAILY_TRIPS = with_ctes(
    [NORMALIZED],
    "SELECT CAST(trip_start AS DATE) AS date, COUNT(*) AS trips FROM normalized WHERE trip_start IS NOT NULL GROUP BY 1",
)
STREAM_AIRPORT_DAILY = with_ctes([NORMALIZED, AIRPORT_DAILY], "SELECT * FROM airport_daily WHERE date IS NOT NULL")
STREAM_HOURLY_PICKUPS_BY_AREA = HOURLY_PICKUPS_BY_AREA
# With the export arriving in one file, every id arrives in one batch and the stream equals one upsert.
STREAM_TRIP_UPSERTS = UPSERT_TRIPS

