"""Reference SQL (DuckDB dialect) for what the load, refresh and rebuild jobs store and report."""

from __future__ import annotations

from ridelens.plans.reports_sql import (
    BASE,
    CITY,
    DAILY,
    DRIVERS,
    DROPOFFS,
    HIST,
    HOURLY,
    MONTHLY,
    NORMALIZED,
    OD_AREAS,
    OD_TRACTS,
    PICKUPS,
    PROFILES,
    VALID,
    VARIABLES,
    CHARS,
    with_ctes,
)

_MONTH_TEXT = "'[0-9]{4}-(0[1-9]|1[0-2])'"


def _month_ok(col: str) -> str:
    return f"({col} IS NULL OR regexp_full_match({col}, {_MONTH_TEXT}))"


def _parse(col: str) -> str:
    return f"CAST({col} || '-01' AS DATE) AS {col}"


UPDATES = NORMALIZED.replace("normalized AS", "updates AS").replace("FROM trips)", "FROM trip_updates)")
CUTOFF = "cutoff AS (SELECT CAST(MAX(trip_start) AS DATE) - 2 AS cutoff FROM normalized)"
BATCH = """batch AS (
  SELECT u.* FROM updates u, cutoff c WHERE c.cutoff IS NULL OR u.trip_start >= CAST(c.cutoff AS TIMESTAMP))"""
REFRESHED = """refreshed AS (
  SELECT * FROM normalized
  WHERE trip_id IS NULL OR trip_id NOT IN (SELECT trip_id FROM batch WHERE trip_id IS NOT NULL)
  UNION ALL SELECT * FROM batch)"""
UPSERTED = """upserted AS (
  SELECT * FROM normalized
  WHERE trip_id IS NULL OR trip_id NOT IN (SELECT trip_id FROM updates WHERE trip_id IS NOT NULL)
  UNION ALL SELECT * FROM updates)"""

GOOD_DRIVERS = f"""good_drivers AS (
  SELECT {_parse('month_reported')}, {_parse('driver_start_month')}, city, state, zip, number_of_trips, multiple_tnps
  FROM driver_reports WHERE {_month_ok('month_reported')} AND {_month_ok('driver_start_month')})"""
GOOD_VEHICLES = f"""good_vehicles AS (
  SELECT {_parse('month_reported')}, state, make, model, color, year, {_parse('last_inspection_month')},
         number_of_trips, multiple_tnps
  FROM vehicle_reports WHERE {_month_ok('month_reported')} AND {_month_ok('last_inspection_month')})"""

LOAD_TRIPS = with_ctes([NORMALIZED], "SELECT * FROM normalized")
STORE_TRIPS_BY_MONTH = with_ctes(
    [NORMALIZED], "SELECT *, CAST(date_trunc('month', trip_start) AS DATE) AS trip_month FROM normalized"
)
REFRESH_TRIPS = with_ctes([NORMALIZED, UPDATES, CUTOFF, BATCH, REFRESHED], "SELECT * FROM refreshed")
UPSERT_TRIPS = with_ctes([NORMALIZED, UPDATES, UPSERTED], "SELECT * FROM upserted")
REFRESH_AUDIT = with_ctes(
    [NORMALIZED, UPDATES, CUTOFF, BATCH, REFRESHED],
    """SELECT COALESCE(s.trip_id, e.trip_id) AS trip_id,
       CASE WHEN s.trip_id IS NULL THEN 'missing' WHEN e.trip_id IS NULL THEN 'withdrawn' ELSE 'changed' END AS status,
       COALESCE(s.n, 0) AS stored_rows, COALESCE(e.n, 0) AS export_rows
FROM (SELECT trip_id, COUNT(*) AS n, list_sort(list(DISTINCT CAST(r AS VARCHAR))) AS rows, MAX(trip_start) AS latest
      FROM refreshed r WHERE trip_id IS NOT NULL GROUP BY trip_id) s
FULL JOIN (SELECT trip_id, COUNT(*) AS n, list_sort(list(DISTINCT CAST(u AS VARCHAR))) AS rows
           FROM updates u WHERE trip_id IS NOT NULL GROUP BY trip_id) e ON s.trip_id = e.trip_id
WHERE s.trip_id IS NULL OR s.rows <> e.rows
   OR (e.trip_id IS NULL AND s.latest >= (SELECT CAST(cutoff AS TIMESTAMP) FROM cutoff))""",
)
LOAD_DRIVER_REPORTS = with_ctes([GOOD_DRIVERS], "SELECT * FROM good_drivers")
LOAD_VEHICLE_REPORTS = with_ctes([GOOD_VEHICLES], "SELECT * FROM good_vehicles")
INITIAL_LOAD = with_ctes(
    [NORMALIZED, GOOD_DRIVERS, GOOD_VEHICLES],
    """SELECT 'trips' AS table_name, (SELECT COUNT(*) FROM normalized) AS rows, CAST(0 AS BIGINT) AS quarantined
UNION ALL SELECT 'drivers', (SELECT COUNT(*) FROM good_drivers),
                 (SELECT COUNT(*) FROM driver_reports) - (SELECT COUNT(*) FROM good_drivers)
UNION ALL SELECT 'vehicles', (SELECT COUNT(*) FROM good_vehicles),
                 (SELECT COUNT(*) FROM vehicle_reports) - (SELECT COUNT(*) FROM good_vehicles)""",
)
QUARTERLY_REFRESH = with_ctes(
    [NORMALIZED, UPDATES, CUTOFF, BATCH, REFRESHED, GOOD_DRIVERS, GOOD_VEHICLES],
    """SELECT 'trips' AS table_name, (SELECT COUNT(*) FROM refreshed) AS rows, (SELECT cutoff FROM cutoff) AS cutoff
UNION ALL SELECT 'drivers', (SELECT COUNT(*) FROM good_drivers), CAST(NULL AS DATE)
UNION ALL SELECT 'vehicles', (SELECT COUNT(*) FROM good_vehicles), CAST(NULL AS DATE)""",
)
LOAD_COMMUNITY_AREAS = """SELECT CAST(area_num_1 AS VARCHAR) AS comm_area_id, CAST(trim(area_numbe) AS INTEGER) AS comm_area_n,
       community, shape_area, shape_len, geometry FROM community_areas"""
LOAD_CENSUS_TRACTS = """SELECT geoid10 AS GEOID, commarea AS comm_area_id, CAST(commarea_n AS INTEGER) AS comm_area_n,
       notes, geometry FROM census_tracts"""
LOAD_ZIP_AREAS = "SELECT CAST(zip AS VARCHAR) AS zip_code, geometry FROM zip_areas"
LOAD_ZIP_COVID = "SELECT * FROM zip_covid_weekly"
LOAD_ACS_PROFILES = with_ctes([CITY, VARIABLES, PROFILES], "SELECT * FROM profiles")
SPATIAL_IMPORT = with_ctes(
    [CITY, VARIABLES, PROFILES],
    """SELECT 'spatial_community_areas' AS table_name, (SELECT COUNT(*) FROM community_areas) AS rows
UNION ALL SELECT 'spatial_tracts', (SELECT COUNT(*) FROM census_tracts)
UNION ALL SELECT 'acs_data_profiles', (SELECT COUNT(*) FROM profiles)
UNION ALL SELECT 'spatial_zip_codes', (SELECT COUNT(*) FROM zip_areas)
UNION ALL SELECT 'zip_codes_covid', (SELECT COUNT(*) FROM zip_covid_weekly)""",
)
DRIVER_TENURE = with_ctes([DRIVERS], "SELECT * FROM tagged")

_STUDY_TABLE_COUNTS = [
    ("base_ytd", "base"),
    ("daily_trips", "daily"),
    ("monthly_trips", "monthly"),
    ("hourly_trips", "hourly"),
    ("tnp_daily_activity", "(SELECT DISTINCT CAST(trip_start AS DATE) FROM valid)"),
    ("tnp_monthly_activity", "(SELECT DISTINCT last_day(CAST(trip_start AS DATE)) FROM valid)"),
    ("tnp_trip_chars", "chars"),
    ("tnp_fares", "hist"),
    ("pickup_tracts_comp", "pickups"),
    ("dropoff_tracts_comp", "dropoffs"),
    ("trip_patterns_tracts_comp", "od_tracts"),
    (
        "hourly_trips_by_pickup_community_area",
        "(SELECT DISTINCT year, covid_group, pickup_community_area, date_trunc('hour', trip_start) FROM base)",
    ),
    (
        "hourly_trips_by_dropoff_community_area",
        "(SELECT DISTINCT year(trip_end), covid_group, dropoff_community_area, date_trunc('hour', trip_end) FROM base)",
    ),
    ("trip_patterns_cca_comp", "od_areas"),
    ("drivers", "tagged"),
]
BUILD_STUDY_TABLES = with_ctes(
    [NORMALIZED, BASE, VALID, DAILY, MONTHLY, HOURLY, CHARS, HIST, PICKUPS, DROPOFFS, OD_TRACTS, OD_AREAS, DRIVERS],
    "\nUNION ALL ".join(
        f"SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM {source}) AS rows" for name, source in _STUDY_TABLE_COUNTS
    ),
)
