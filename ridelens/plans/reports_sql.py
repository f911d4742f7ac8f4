"""Reference SQL (DuckDB dialect) for the analysis jobs, over the landed tables by name.

Each constant states, independently of the Spark code, what one job returns;
``tests/`` runs both and compares them. Common steps are shared CTE fragments.
"""

from __future__ import annotations


def with_ctes(ctes: list[str], select: str) -> str:
    """``WITH`` the given CTE fragments, then ``select``."""
    return "WITH " + ",\n".join(ctes) + "\n" + select


# Trips normalized to stored columns.
NORMALIZED = """normalized AS (
  SELECT trip_id, trip_start_timestamp AS trip_start, trip_end_timestamp AS trip_end,
         CAST(trip_seconds AS BIGINT) AS trip_seconds, CAST(trip_miles AS DOUBLE) AS trip_miles,
         pickup_census_tract, dropoff_census_tract, pickup_community_area, dropoff_community_area,
         fare, tip AS tips, additional_charges AS extras, trip_total,
         pickup_centroid_latitude, pickup_centroid_longitude, CAST(NULL AS VARCHAR) AS pickup_centroid_location,
         dropoff_centroid_latitude, dropoff_centroid_longitude, CAST(NULL AS VARCHAR) AS dropoff_centroid_location,
         shared_trip_authorized, trips_pooled
  FROM trips)"""

# Study trips: starts from 2019-01-01 00:00 to 2019-12-31 00:00 and the same in 2020.
BASE = """base AS (
  SELECT *,
         CASE WHEN trip_start BETWEEN TIMESTAMP '2019-03-21 00:00:00' AND TIMESTAMP '2019-12-31 00:00:00'
                OR trip_start BETWEEN TIMESTAMP '2020-03-21 00:00:00' AND TIMESTAMP '2020-12-31 00:00:00'
              THEN 'Post-COVID' ELSE 'Pre-COVID' END AS covid_group,
         CAST(year(trip_start) AS INTEGER) AS year
  FROM normalized
  WHERE trip_start BETWEEN TIMESTAMP '2019-01-01 00:00:00' AND TIMESTAMP '2019-12-31 00:00:00'
     OR trip_start BETWEEN TIMESTAMP '2020-01-01 00:00:00' AND TIMESTAMP '2020-12-31 00:00:00')"""

VALID = """valid AS (
  SELECT * FROM base
  WHERE fare BETWEEN 1 AND 1000 AND trip_total BETWEEN 1 AND 1000
    AND trip_miles BETWEEN 0 AND 250 AND trip_seconds BETWEEN 30 AND 21600)"""

DAILY = """daily AS (SELECT CAST(trip_start AS DATE) AS date, COUNT(*) AS trips FROM base GROUP BY 1)"""

MONTHLY = """monthly AS (
  SELECT last_day(date) AS month, CAST(SUM(trips) AS BIGINT) AS trips, COUNT(*) AS days,
         CAST(SUM(trips) AS DOUBLE) / COUNT(*) AS trips_per_day
  FROM daily GROUP BY 1)"""

ALIGNED = """aligned AS (
  SELECT date, trips, CAST(year(date) AS INTEGER) AS year, CAST(dayofyear(date) AS INTEGER) AS day,
         strftime(date, '%a') AS weekday, make_date(2000, month(date), day(date)) AS date_x
  FROM daily)"""

HOURLY = """hourly AS (
  SELECT year, covid_group, CAST(hour(trip_start) AS INTEGER) AS hour_of_day,
         CAST(dayofweek(trip_start) AS INTEGER) AS day_of_week, COUNT(*) AS trips
  FROM base GROUP BY ALL)"""

CHARS = """chars AS (
  SELECT covid_group, year, COUNT(*) AS trips,
         CASE WHEN COUNT(trip_seconds) > 0 THEN CAST(SUM(trip_seconds) AS DOUBLE) / COUNT(trip_seconds) END AS trip_seconds,
         CASE WHEN COUNT(trip_miles) > 0
              THEN CAST(SUM(CAST(trip_miles AS DECIMAL(18,6))) AS DOUBLE) / COUNT(trip_miles) END AS trip_miles,
         CASE WHEN COUNT(fare) > 0 THEN CAST(SUM(fare) AS DOUBLE) / COUNT(fare) END AS fare,
         CASE WHEN COUNT(extras) > 0 THEN CAST(SUM(extras) AS DOUBLE) / COUNT(extras) END AS extras,
         CASE WHEN COUNT(trip_total) > 0 THEN CAST(SUM(trip_total) AS DOUBLE) / COUNT(trip_total) END AS trip_total
  FROM valid GROUP BY covid_group, year)"""

HIST = """hist AS (SELECT covid_group, year, fare, COUNT(*) AS trips FROM valid GROUP BY ALL)"""

CUMULATIVE_FARES = """cum AS (
  SELECT *, SUM(trips) OVER (PARTITION BY covid_group, year ORDER BY fare
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
            SUM(trips) OVER (PARTITION BY covid_group, year) AS tot
  FROM hist)"""

PICKUPS = """pickups AS (
  SELECT covid_group, year, pickup_census_tract, COUNT(*) AS trips
  FROM base WHERE pickup_census_tract IS NOT NULL GROUP BY ALL)"""

DROPOFFS = """dropoffs AS (
  SELECT covid_group, CAST(year(trip_end) AS INTEGER) AS year, dropoff_census_tract, COUNT(*) AS trips
  FROM base WHERE dropoff_census_tract IS NOT NULL GROUP BY ALL)"""

OD_TRACTS = """od_tracts AS (
  SELECT covid_group, year, pickup_census_tract, dropoff_census_tract, COUNT(*) AS trips
  FROM base WHERE pickup_census_tract IS NOT NULL AND dropoff_census_tract IS NOT NULL GROUP BY ALL)"""

OD_AREAS = """od_areas AS (
  SELECT covid_group, year, pickup_community_area, dropoff_community_area, COUNT(*) AS trips
  FROM base
  WHERE pickup_community_area IS NOT NULL AND dropoff_community_area IS NOT NULL
    AND pickup_census_tract NOT IN ('17031980000', '17031980100')
    AND dropoff_census_tract NOT IN ('17031980000', '17031980100')
  GROUP BY ALL)"""

CITY = """city AS (SELECT DISTINCT geoid10 AS GEOID FROM census_tracts WHERE geoid10 IS NOT NULL)"""

AIRPORT_SPLIT = """airport_split AS (
  SELECT covid_group, year,
         CASE WHEN pickup_census_tract IN ('17031980000', '17031980100')
                OR dropoff_census_tract IN ('17031980000', '17031980100')
              THEN 'To or From O''Hare/Midway' ELSE 'Other Trip' END AS airports,
         CAST(SUM(trips) AS BIGINT) AS trips
  FROM od_tracts
  WHERE pickup_census_tract <> dropoff_census_tract
    AND pickup_census_tract IN (SELECT GEOID FROM city) AND dropoff_census_tract IN (SELECT GEOID FROM city)
  GROUP BY ALL)"""

AIRPORT_DAILY = """airport_daily AS (
  SELECT CAST(trip_start AS DATE) AS date,
         COUNT(*) FILTER (WHERE pickup_census_tract = '17031980000') AS pickup_trips,
         COUNT(*) FILTER (WHERE dropoff_census_tract = '17031980000') AS dropoff_trips,
         COUNT(*) AS total_trips
  FROM normalized
  WHERE pickup_census_tract = '17031980000' OR dropoff_census_tract = '17031980000'
  GROUP BY 1)"""

RANKS = """activity AS (
  SELECT COALESCE(p.pickup_census_tract, d.dropoff_census_tract) AS GEOID,
         COALESCE(p.covid_group, d.covid_group) AS covid_group,
         COALESCE(p.year, d.year) AS year,
         p.trips AS origin_trips, d.trips AS destination_trips
  FROM pickups p FULL OUTER JOIN dropoffs d
    ON p.pickup_census_tract = d.dropoff_census_tract AND p.covid_group = d.covid_group
   AND p.year IS NOT DISTINCT FROM d.year),
ranks AS (
  SELECT GEOID, covid_group, year, origin_trips, destination_trips,
         CASE WHEN origin_trips IS NOT NULL AND COUNT(origin_trips) OVER g > 1
              THEN CAST(RANK() OVER (PARTITION BY covid_group, year ORDER BY origin_trips ASC NULLS LAST) - 1 AS DOUBLE)
                   / CAST(COUNT(origin_trips) OVER g - 1 AS DOUBLE) END AS origin_rank,
         CASE WHEN destination_trips IS NOT NULL AND COUNT(destination_trips) OVER g > 1
              THEN CAST(RANK() OVER (PARTITION BY covid_group, year ORDER BY destination_trips ASC NULLS LAST) - 1 AS DOUBLE)
                   / CAST(COUNT(destination_trips) OVER g - 1 AS DOUBLE) END AS destination_rank
  FROM activity
  WINDOW g AS (PARTITION BY covid_group, year))"""

CITY_RANKS = """city_ranks AS (
  SELECT c.GEOID, r.covid_group, r.year, r.origin_trips, r.destination_trips, r.origin_rank, r.destination_rank
  FROM city c LEFT JOIN (SELECT * FROM ranks WHERE covid_group = 'Post-COVID') r ON c.GEOID = r.GEOID)"""

RANK_CHANGE = """rank_change AS (
  SELECT GEOID,
         MAX(origin_trips) FILTER (WHERE year = 2019) AS origin_trips_2019,
         MAX(origin_trips) FILTER (WHERE year = 2020) AS origin_trips_2020,
         MAX(origin_rank) FILTER (WHERE year = 2019) AS origin_rank_2019,
         MAX(origin_rank) FILTER (WHERE year = 2020) AS origin_rank_2020,
         MAX(destination_trips) FILTER (WHERE year = 2019) AS destination_trips_2019,
         MAX(destination_trips) FILTER (WHERE year = 2020) AS destination_trips_2020,
         MAX(destination_rank) FILTER (WHERE year = 2019) AS destination_rank_2019,
         MAX(destination_rank) FILTER (WHERE year = 2020) AS destination_rank_2020
  FROM city_ranks GROUP BY GEOID),
rank_change_final AS (
  SELECT *, round_even((origin_rank_2020 - origin_rank_2019) * 100, 0) AS origin_rank_change,
            round_even((destination_rank_2020 - destination_rank_2019) * 100, 0) AS destination_rank_change
  FROM rank_change)"""

AREA_ENDS = """area_ends AS (
  SELECT t.comm_area_n, a.community, r.year, r.covid_group,
         CAST(SUM(COALESCE(r.origin_trips, 0)) AS BIGINT) AS origin_trips,
         CAST(SUM(COALESCE(r.destination_trips, 0)) AS BIGINT) AS destination_trips
  FROM city_ranks r
  JOIN (SELECT geoid10 AS GEOID, CAST(commarea_n AS INTEGER) AS comm_area_n FROM census_tracts) t ON r.GEOID = t.GEOID
  LEFT JOIN (SELECT CAST(trim(area_numbe) AS INTEGER) AS comm_area_n, community FROM community_areas) a
    ON t.comm_area_n = a.comm_area_n
  WHERE r.year IS NOT NULL
  GROUP BY ALL),
area_shares AS (
  SELECT comm_area_n, community, year, covid_group, origin_trips + destination_trips AS trips,
         CAST(origin_trips + destination_trips AS DOUBLE)
           / SUM(origin_trips + destination_trips) OVER (PARTITION BY year, covid_group) AS trips_pct
  FROM area_ends)"""

LINES = """areas AS (SELECT DISTINCT CAST(trim(area_numbe) AS INTEGER) AS comm_area_n FROM community_areas),
lines AS (
  SELECT year, covid_group, pickup_community_area, dropoff_community_area, trips FROM od_areas
  WHERE covid_group = 'Post-COVID' AND pickup_community_area <> dropoff_community_area
    AND pickup_community_area IN (SELECT comm_area_n FROM areas)
    AND dropoff_community_area IN (SELECT comm_area_n FROM areas))"""

VARIABLES = """selection AS (
  SELECT split_part(name, '_', 1) AS table_name, name, replace(label, '!!', '; ') AS label, concept, catalog
  FROM acs_variables
  WHERE regexp_matches(split_part(name, '_', 1), '[0-9]$')
    AND (regexp_matches(split_part(name, '_', 1), 'DP02|DP03|DP04|DP05')
         OR regexp_matches(name, 'S2401_C01_(001|015|019|020|023|024|025)')))"""

PROFILES = """profiles AS (
  SELECT e.GEOID, e.NAME, s.table_name, e.variable, s.label, e.estimate, e.moe
  FROM acs_estimates e
  JOIN (SELECT name, MIN(table_name) AS table_name, MIN(label) AS label FROM selection GROUP BY name) s
    ON e.variable = s.name
  WHERE starts_with(e.GEOID, '17031') AND e.GEOID IN (SELECT GEOID FROM city))"""

_CODES = [
    ("total", "001"),
    ("health_pract", "015"),
    ("health_support", "019"),
    ("police_fire", "020"),
    ("food_service", "023"),
    ("custodial", "024"),
    ("personal_service", "025"),
]

_ESSENTIAL = (
    "0.0 + COALESCE(health_pract, 0.0) + COALESCE(health_support, 0.0) + COALESCE(police_fire, 0.0)"
    " + COALESCE(food_service, 0.0) + COALESCE(custodial, 0.0) + COALESCE(personal_service, 0.0)"
)
_NON_POLICE = (
    "0.0 + COALESCE(health_pract, 0.0) + COALESCE(health_support, 0.0)"
    " + COALESCE(food_service, 0.0) + COALESCE(custodial, 0.0) + COALESCE(personal_service, 0.0)"
)
_HEALTH = "0.0 + COALESCE(health_pract, 0.0) + COALESCE(health_support, 0.0)"

TRACT_CODES = (
    "tract_codes AS (SELECT GEOID, "
    + ", ".join(f"MAX(estimate) FILTER (WHERE variable = 'S2401_C01_{code}') AS {name}" for name, code in _CODES)
    + " FROM profiles WHERE table_name = 'S2401' GROUP BY GEOID)"
)

CITY_WORKERS_CTE = (
    "city_codes AS (SELECT "
    + ", ".join(f"COALESCE(SUM({name}), 0.0) AS {name}" for name, _ in _CODES)
    + " FROM tract_codes),\n"
    + f"""city_workers AS (
  SELECT total, health_pract, health_support, police_fire, food_service, custodial, personal_service,
         essential, CASE WHEN total <> 0 THEN essential / total END AS essential_pct,
         essential_non_police_fire,
         CASE WHEN total <> 0 THEN essential_non_police_fire / total END AS essential_non_police_fire_pct,
         health_all, CASE WHEN total <> 0 THEN health_all / total END AS health_all_pct
  FROM (SELECT *, {_ESSENTIAL} AS essential, {_NON_POLICE} AS essential_non_police_fire, {_HEALTH} AS health_all
        FROM city_codes))"""
)

TRACT_WORKERS_CTE = (
    f"""tract_groups AS (
  SELECT *, {_ESSENTIAL} AS essential, {_NON_POLICE} AS essential_non_police_fire, {_HEALTH} AS health_all
  FROM tract_codes),
tract_workers AS (
  SELECT GEOID, total, health_pract, health_support, police_fire, food_service, custodial, personal_service,
         essential,
         CASE WHEN SUM(essential) OVER () <> 0 THEN essential / SUM(essential) OVER () END AS essential_share_chi_pct,
         essential_non_police_fire,
         CASE WHEN SUM(essential_non_police_fire) OVER () <> 0
              THEN essential_non_police_fire / SUM(essential_non_police_fire) OVER () END AS essential_non_police_fire_pct,
         health_all,
         CASE WHEN SUM(health_all) OVER () <> 0 THEN health_all / SUM(health_all) OVER () END AS health_all_share_chi_pct
  FROM tract_groups),
on_map AS (
  SELECT t.geoid10 AS GEOID, t.geometry, w.essential, w.essential_share_chi_pct, w.essential_non_police_fire,
         w.essential_non_police_fire_pct, w.health_all, w.health_all_share_chi_pct
  FROM census_tracts t LEFT JOIN tract_workers w ON t.geoid10 = w.GEOID),
top_tracts AS (
  SELECT GEOID, essential_non_police_fire, essential_non_police_fire_pct,
         (SELECT quantile_cont(essential_non_police_fire_pct, 0.8) FROM on_map) AS threshold
  FROM on_map
  WHERE essential_non_police_fire_pct >= (SELECT quantile_cont(essential_non_police_fire_pct, 0.8) FROM on_map))"""
)

DRIVERS = """drivers AS (
  SELECT CAST(month_reported || '-01' AS DATE) AS month_reported,
         CAST(driver_start_month || '-01' AS DATE) AS driver_start_month,
         city, state, zip, number_of_trips, multiple_tnps
  FROM driver_reports
  WHERE (month_reported IS NULL OR regexp_full_match(month_reported, '[0-9]{4}-(0[1-9]|1[0-2])'))
    AND (driver_start_month IS NULL OR regexp_full_match(driver_start_month, '[0-9]{4}-(0[1-9]|1[0-2])'))),
tagged AS (
  SELECT CASE WHEN month_reported BETWEEN DATE '2019-03-21' AND DATE '2019-12-31'
                OR month_reported BETWEEN DATE '2020-03-21' AND DATE '2020-12-31'
              THEN 'Post-COVID' ELSE 'Pre-COVID' END AS covid_group,
         CAST(year(month_reported) AS INTEGER) AS year,
         CASE WHEN m <= 3 THEN '0-3 months' WHEN m < 12 THEN '3-12 months' WHEN m >= 12 THEN 'Over a Year' END
           AS driver_tenure,
         month_reported, driver_start_month, city, state, zip, number_of_trips, multiple_tnps
  FROM (SELECT *, (year(month_reported) - year(driver_start_month)) * 12
                  + (month(month_reported) - month(driver_start_month)) AS m FROM drivers)),
months AS (
  SELECT covid_group, year, driver_tenure, month_reported, city, state, number_of_trips AS trips,
         make_date(2000, month(month_reported), 1) AS date_x, strftime(month_reported, '%b') AS month_name
  FROM tagged WHERE year IN (2019, 2020))"""


def _crosstab(source: str, label_col: str, labels: tuple[str, str]) -> str:
    quoted = ", ".join("('" + label.replace("'", "''") + "')" for label in labels)
    return f"""cells AS (
  SELECT {label_col} AS label, CAST(year AS VARCHAR) || '_' || covid_group AS col, trips FROM {source}
  UNION ALL
  SELECT l.label, c.col, 0 FROM (VALUES {quoted}) l(label),
    (VALUES ('2019_Pre-COVID'), ('2019_Post-COVID'), ('2020_Pre-COVID'), ('2020_Post-COVID')) c(col)),
margins AS (
  SELECT CASE WHEN GROUPING(label) = 1 THEN 'Total' ELSE label END AS label,
         CASE WHEN GROUPING(col) = 1 THEN 'Total' ELSE col END AS col,
         CAST(SUM(trips) AS BIGINT) AS trips
  FROM cells GROUP BY CUBE (label, col))"""


_CROSSTAB_SELECT = """SELECT label, col AS "column", trips,
       CASE WHEN tot <> 0 THEN CAST(trips AS DOUBLE) / tot END AS share
FROM (SELECT *, MAX(CASE WHEN label = 'Total' THEN trips END) OVER (PARTITION BY col) AS tot FROM margins)"""

_TRIP_BASE = [NORMALIZED, BASE]

STUDY_TRIPS = with_ctes(_TRIP_BASE, "SELECT * FROM base")
DAILY_TRIPS = with_ctes(_TRIP_BASE + [DAILY], "SELECT date, trips FROM daily")
MONTHLY_TRIPS = with_ctes(_TRIP_BASE + [DAILY, MONTHLY], "SELECT * FROM monthly")
HOURLY_TRIPS = with_ctes(_TRIP_BASE + [HOURLY], "SELECT * FROM hourly")
ALIGNED_DAILY_TRIPS = with_ctes(_TRIP_BASE + [DAILY, ALIGNED], "SELECT * FROM aligned")
ALIGNED_MONTHLY_TRIPS = with_ctes(
    _TRIP_BASE + [DAILY, MONTHLY],
    """SELECT CAST(year(month) AS INTEGER) AS year, make_date(2000, month(month), 1) AS date_x,
       strftime(month, '%b') AS month_name, trips, days, trips_per_day FROM monthly""",
)
EVENT_WINDOW_TRIPS = with_ctes(_TRIP_BASE + [DAILY, ALIGNED], "SELECT * FROM aligned WHERE month(date) IN (2, 3)")
YEARLY_CHANGE = with_ctes(
    _TRIP_BASE
    + [
        DAILY,
        ALIGNED,
        """y AS (SELECT CAST(SUM(trips) FILTER (WHERE year = 2019) AS BIGINT) AS trips_2019,
                   CAST(SUM(trips) FILTER (WHERE year = 2020) AS BIGINT) AS trips_2020 FROM aligned)""",
    ],
    """SELECT trips_2019, trips_2020, trips_2020 - trips_2019 AS change,
       CASE WHEN trips_2019 <> 0 THEN CAST(trips_2020 - trips_2019 AS DOUBLE) / trips_2019 END AS change_pct FROM y""",
)
YEARLY_CHANGE_HEADLINE = (
    "SELECT *, format('{:,d}', -change) || ' (' || CAST(CAST(round_even(change_pct * 100, 0) AS BIGINT) AS VARCHAR)"
    " || '%)' AS headline FROM (" + YEARLY_CHANGE + ")"
)
PERIOD_CHANGE = with_ctes(
    _TRIP_BASE
    + [
        DAILY,
        ALIGNED,
        """p AS (SELECT CASE WHEN date_x >= DATE '2000-03-21' THEN 'Post-COVID (3/21-12/31)'
                           ELSE 'Pre-COVID (1/1-3/20)' END AS period, year, trips FROM aligned
                    UNION ALL VALUES ('Post-COVID (3/21-12/31)', NULL, NULL), ('Pre-COVID (1/1-3/20)', NULL, NULL))""",
        """g AS (
  SELECT period, CAST(SUM(trips) FILTER (WHERE year = 2019) AS BIGINT) AS trips_2019,
         CAST(SUM(trips) FILTER (WHERE year = 2020) AS BIGINT) AS trips_2020 FROM p GROUP BY period
  UNION ALL
  SELECT 'Total', CAST(SUM(trips) FILTER (WHERE year = 2019) AS BIGINT),
         CAST(SUM(trips) FILTER (WHERE year = 2020) AS BIGINT) FROM p)""",
    ],
    """SELECT period, trips_2019, trips_2020, trips_2020 - trips_2019 AS change,
       CASE WHEN trips_2019 <> 0 THEN CAST(trips_2020 - trips_2019 AS DOUBLE) / trips_2019 END AS change_pct FROM g""",
)
CUMULATIVE_TRIPS = with_ctes(
    _TRIP_BASE + [DAILY, ALIGNED],
    """SELECT year, date_x, trips,
       CAST(SUM(trips) OVER (PARTITION BY year ORDER BY date_x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS trips_agg FROM aligned""",
)
WEEKDAY_SHARE = with_ctes(
    _TRIP_BASE
    + [
        DAILY,
        ALIGNED,
        """w AS (SELECT CASE WHEN date_x >= DATE '2000-03-21' THEN 'Post-COVID' ELSE 'Pre-COVID' END AS covid_group,
                   year, weekday, CAST(SUM(trips) AS BIGINT) AS trips FROM aligned GROUP BY ALL)""",
    ],
    """SELECT covid_group, year, weekday, trips,
       CAST(trips AS DOUBLE) / SUM(trips) OVER (PARTITION BY covid_group, year) AS trips_pct FROM w""",
)
HOUR_PROFILE = with_ctes(
    _TRIP_BASE
    + [
        HOURLY,
        """h AS (SELECT year, covid_group,
                   CASE WHEN day_of_week IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
                   hour_of_day, CAST(SUM(trips) AS BIGINT) AS trips FROM hourly GROUP BY ALL)""",
    ],
    """SELECT year, covid_group, day_type, hour_of_day, trips,
       CAST(trips AS DOUBLE) / SUM(trips) OVER (PARTITION BY year, covid_group, day_type) AS trips_pct FROM h""",
)

_ACTIVITY_SUMS = """COUNT(*) AS trips, CAST(SUM(trip_seconds) AS BIGINT) AS trip_seconds,
       CAST(SUM(CAST(trip_miles AS DECIMAL(18,6))) AS DOUBLE) AS trip_miles,
       CAST(SUM(fare) AS DECIMAL(22,2)) AS fare, CAST(SUM(extras) AS DECIMAL(22,2)) AS extras,
       CAST(SUM(trip_total) AS DECIMAL(22,2)) AS trip_total"""
DAILY_ACTIVITY = with_ctes(
    _TRIP_BASE + [VALID], f"SELECT CAST(trip_start AS DATE) AS date, {_ACTIVITY_SUMS} FROM valid GROUP BY 1"
)
MONTHLY_ACTIVITY = with_ctes(
    _TRIP_BASE + [VALID],
    f"SELECT last_day(CAST(trip_start AS DATE)) AS month, {_ACTIVITY_SUMS} FROM valid GROUP BY 1",
)
TRIP_CHARACTERISTICS = with_ctes(_TRIP_BASE + [VALID, CHARS], "SELECT * FROM chars")


def _change(measure: str, prefix: str, scale: str = "") -> str:
    return with_ctes(
        _TRIP_BASE
        + [
            VALID,
            CHARS,
            f"""c AS (SELECT covid_group,
                   CAST(MAX({measure}{scale}) FILTER (WHERE year = 2019) AS DOUBLE) AS {prefix}_2019,
                   CAST(MAX({measure}{scale}) FILTER (WHERE year = 2020) AS DOUBLE) AS {prefix}_2020
            FROM chars GROUP BY covid_group)""",
        ],
        f"""SELECT covid_group, {prefix}_2019, {prefix}_2020, {prefix}_2020 - {prefix}_2019 AS change,
       CASE WHEN {prefix}_2019 <> 0 THEN ({prefix}_2020 - {prefix}_2019) / {prefix}_2019 END AS change_pct FROM c""",
    )


DISTANCE_CHANGE = _change("trip_miles", "miles")
DURATION_CHANGE = _change("trip_seconds", "minutes", " / 60.0")
FARE_CHANGE = _change("fare", "fare")


def _shown_sql(x: str) -> str:
    return (
        f"CASE WHEN style = 'dollars' AND {x} IS NOT NULL "
        f"THEN CASE WHEN {x} < 0 THEN '-' ELSE '' END || '$' || format('{{:,.2f}}', abs({x})) "
        f"WHEN {x} IS NOT NULL THEN format('{{:,.1f}}', {x}) END"
    )


TRIP_CHARACTERISTICS_TABLE = with_ctes(
    _TRIP_BASE
    + [
        VALID,
        CHARS,
        """w AS (SELECT covid_group,
              MAX(CAST(trip_miles AS DOUBLE)) FILTER (WHERE year = 2019) AS m0,
              MAX(CAST(trip_miles AS DOUBLE)) FILTER (WHERE year = 2020) AS m1,
              MAX(CAST(trip_seconds AS DOUBLE) / 60.0) FILTER (WHERE year = 2019) AS s0,
              MAX(CAST(trip_seconds AS DOUBLE) / 60.0) FILTER (WHERE year = 2020) AS s1,
              MAX(CAST(fare AS DOUBLE)) FILTER (WHERE year = 2019) AS f0,
              MAX(CAST(fare AS DOUBLE)) FILTER (WHERE year = 2020) AS f1
       FROM chars GROUP BY covid_group)""",
        """l AS (SELECT 'Average Trip Distance (Mi.)' AS "table", 'number' AS style, covid_group, m0 AS earlier,
              m1 AS later FROM w
       UNION ALL SELECT 'Average Trip Duration (Min.)', 'number', covid_group, s0, s1 FROM w
       UNION ALL SELECT 'Average Trip Fare ($)', 'dollars', covid_group, f0, f1 FROM w)""",
        """c AS (SELECT *, later - earlier AS change,
              CASE WHEN earlier <> 0 THEN (later - earlier) / earlier END AS change_pct FROM l)""",
    ],
    f"""SELECT "table", covid_group AS period, earlier AS value_2019, later AS value_2020, change, change_pct,
       {_shown_sql("earlier")} AS shown_2019, {_shown_sql("later")} AS shown_2020,
       {_shown_sql("change")} AS shown_change,
       format('{{:,.1f}}', round_even(change_pct * 100, 1)) || '%' AS shown_change_pct
FROM c""",
)
FARE_HISTOGRAM = with_ctes(_TRIP_BASE + [VALID, HIST], "SELECT * FROM hist")
FARE_CDF = with_ctes(
    _TRIP_BASE + [VALID, HIST, CUMULATIVE_FARES],
    """SELECT covid_group, year, fare, trips, CAST(trips AS DOUBLE) / tot AS trips_pct,
       CAST(c AS DOUBLE) / tot AS trips_pct_agg FROM cum""",
)
FARE_TAIL = with_ctes(
    _TRIP_BASE + [VALID, HIST, CUMULATIVE_FARES],
    """SELECT covid_group, year, fare, trips, CAST(trips AS DOUBLE) / tot AS trips_pct,
       CAST(c AS DOUBLE) / tot AS trips_pct_agg FROM cum
WHERE c < 0.95 * tot
QUALIFY row_number() OVER (PARTITION BY covid_group, year ORDER BY fare DESC) = 1""",
)

PICKUPS_BY_TRACT = with_ctes(_TRIP_BASE + [PICKUPS], "SELECT * FROM pickups")
DROPOFFS_BY_TRACT = with_ctes(_TRIP_BASE + [DROPOFFS], "SELECT * FROM dropoffs")
OD_BY_TRACT = with_ctes(_TRIP_BASE + [OD_TRACTS], "SELECT * FROM od_tracts")
OD_BY_AREA = with_ctes(_TRIP_BASE + [OD_AREAS], "SELECT * FROM od_areas")
HOURLY_PICKUPS_BY_AREA = with_ctes(
    _TRIP_BASE,
    """SELECT year, covid_group, pickup_community_area, date_trunc('hour', trip_start) AS pickup_hour,
       CAST(hour(trip_start) AS INTEGER) AS hour_of_day, CAST(dayofweek(trip_start) AS INTEGER) AS day_of_week,
       COUNT(*) AS trips FROM base GROUP BY ALL""",
)
HOURLY_DROPOFFS_BY_AREA = with_ctes(
    _TRIP_BASE,
    """SELECT CAST(year(trip_end) AS INTEGER) AS year, covid_group, dropoff_community_area,
       date_trunc('hour', trip_end) AS dropoff_hour,
       CAST(hour(trip_end) AS INTEGER) AS hour_of_day, CAST(dayofweek(trip_end) AS INTEGER) AS day_of_week,
       COUNT(*) AS trips FROM base GROUP BY ALL""",
)
_INTRA_TRACT = """intra_tract AS (
  SELECT covid_group, year,
         CASE WHEN pickup_census_tract = dropoff_census_tract THEN 'Intra (Within Same Tract)'
              ELSE 'Inter (Different Tract)' END AS intra_inter,
         CAST(SUM(trips) AS BIGINT) AS trips
  FROM od_tracts GROUP BY ALL)"""
_INTRA_AREA = """intra_area AS (
  SELECT covid_group, year,
         CASE WHEN pickup_community_area = dropoff_community_area THEN 'Intra (Within Same Community Area)'
              ELSE 'Inter (Different Community Area)' END AS intra_inter,
         CAST(SUM(trips) AS BIGINT) AS trips
  FROM od_areas GROUP BY ALL)"""
INTRA_INTER_TRACT = with_ctes(_TRIP_BASE + [OD_TRACTS, _INTRA_TRACT], "SELECT * FROM intra_tract")
INTRA_INTER_AREA = with_ctes(_TRIP_BASE + [OD_AREAS, _INTRA_AREA], "SELECT * FROM intra_area")
AIRPORT_TRIP_SPLIT = with_ctes(_TRIP_BASE + [OD_TRACTS, CITY, AIRPORT_SPLIT], "SELECT * FROM airport_split")
INTRA_INTER_TRACT_CROSSTAB = with_ctes(
    _TRIP_BASE
    + [OD_TRACTS, _INTRA_TRACT, _crosstab("intra_tract", "intra_inter", ("Intra (Within Same Tract)", "Inter (Different Tract)"))],
    _CROSSTAB_SELECT,
)
INTRA_INTER_AREA_CROSSTAB = with_ctes(
    _TRIP_BASE
    + [
        OD_AREAS,
        _INTRA_AREA,
        _crosstab(
            "intra_area", "intra_inter", ("Intra (Within Same Community Area)", "Inter (Different Community Area)")
        ),
    ],
    _CROSSTAB_SELECT,
)
AIRPORT_CROSSTAB = with_ctes(
    _TRIP_BASE
    + [OD_TRACTS, CITY, AIRPORT_SPLIT, _crosstab("airport_split", "airports", ("To or From O'Hare/Midway", "Other Trip"))],
    _CROSSTAB_SELECT,
)
AIRPORT_DAILY_TRIPS = with_ctes([NORMALIZED, AIRPORT_DAILY], "SELECT * FROM airport_daily")
AIRPORT_ROLLING_TRIPS = with_ctes(
    [NORMALIZED, AIRPORT_DAILY],
    """SELECT date, pickup_trips, dropoff_trips, total_trips, pickup_trips + dropoff_trips AS total,
       AVG(pickup_trips + dropoff_trips) OVER (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
         AS avg_last30_total_trips
FROM airport_daily WHERE date IS NOT NULL""",
)

_RANK_BASE = _TRIP_BASE + [PICKUPS, DROPOFFS, RANKS]
TRACT_ACTIVITY_RANKS = with_ctes(_RANK_BASE, "SELECT * FROM ranks")
CITY_TRACT_RANKS = with_ctes(_RANK_BASE + [CITY, CITY_RANKS], "SELECT * FROM city_ranks")
TRACT_RANK_CHANGE = with_ctes(_RANK_BASE + [CITY, CITY_RANKS, RANK_CHANGE], "SELECT * FROM rank_change_final")


def _band(col: str) -> str:
    return (
        f"CASE WHEN {col} < -25 THEN 1 WHEN {col} < -15 THEN 2 WHEN {col} < -5 THEN 3 WHEN {col} < 5 THEN 4"
        f" WHEN {col} < 15 THEN 5 WHEN {col} < 25 THEN 6 WHEN {col} >= 25 THEN 7 END"
    )


RANK_CHANGE_CLASSES = with_ctes(
    _RANK_BASE + [CITY, CITY_RANKS, RANK_CHANGE],
    f"""SELECT GEOID, origin_rank_change, destination_rank_change,
       {_band('origin_rank_change')} AS origin_class, {_band('destination_rank_change')} AS destination_class
FROM rank_change_final""",
)
PICKUP_VOLUME_CLASSES = with_ctes(
    _RANK_BASE + [CITY, CITY_RANKS],
    """SELECT GEOID, year, origin_trips, destination_trips,
       CASE WHEN origin_trips > 0 THEN CAST(floor(log10(origin_trips)) AS INTEGER) END AS origin_class,
       CASE WHEN destination_trips > 0 THEN CAST(floor(log10(destination_trips)) AS INTEGER) END AS destination_class
FROM city_ranks""",
)
AREA_TRIP_ENDS = with_ctes(
    _RANK_BASE + [CITY, CITY_RANKS, AREA_ENDS],
    """SELECT comm_area_n, community, year, covid_group, origin_trips, destination_trips,
       origin_trips + destination_trips AS trips FROM area_ends""",
)
AREA_SHARES = with_ctes(_RANK_BASE + [CITY, CITY_RANKS, AREA_ENDS], "SELECT * FROM area_shares")
TOP_AREAS = with_ctes(
    _RANK_BASE
    + [
        CITY,
        CITY_RANKS,
        AREA_ENDS,
        """top AS (SELECT *, SUM(trips) OVER (PARTITION BY year, covid_group) AS tot FROM area_shares
                QUALIFY row_number() OVER (PARTITION BY year, covid_group ORDER BY trips_pct DESC, comm_area_n) <= 3)""",
    ],
    """SELECT year, covid_group, CAST(SUM(trips) AS BIGINT) AS trips,
       CAST(SUM(trips) AS DOUBLE) / MAX(tot) AS trips_pct FROM top GROUP BY year, covid_group""",
)
FLOW_LINE_WIDTHS = with_ctes(
    _TRIP_BASE + [OD_AREAS, LINES],
    """SELECT year, covid_group, pickup_community_area, dropoff_community_area, trips,
       CASE WHEN hi = lo THEN 1.5
            ELSE 0.0 + 3.0 * CAST(trips - lo AS DOUBLE) / CAST(hi - lo AS DOUBLE) END AS lwd
FROM lines, (SELECT MIN(trips) AS lo, MAX(trips) AS hi FROM lines) s""",
)
FLOW_WEIGHTS = with_ctes(
    _TRIP_BASE + [OD_AREAS, LINES],
    """SELECT pickup_community_area, dropoff_community_area, trips,
       5.0 * trips / m AS lwd,
       CASE WHEN hi = lo THEN 0.5005
            ELSE 0.001 + 0.999 * CAST(trips - lo AS DOUBLE) / CAST(hi - lo AS DOUBLE) END AS alpha
FROM (SELECT * FROM lines WHERE year = 2020) l,
     (SELECT AVG(CAST(trips AS DOUBLE)) AS m FROM lines) a,
     (SELECT MIN(trips) AS lo, MAX(trips) AS hi FROM lines WHERE year = 2020) s""",
)

_CENSUS = [CITY, VARIABLES, PROFILES, TRACT_CODES]
ACS_VARIABLE_CATALOG = with_ctes([VARIABLES], "SELECT * FROM selection")
ACS_PROFILES = with_ctes(_CENSUS, "SELECT * FROM profiles")
CITY_WORKERS = with_ctes(_CENSUS + [CITY_WORKERS_CTE], "SELECT * FROM city_workers")
TRACT_WORKERS = with_ctes(_CENSUS + [TRACT_WORKERS_CTE], "SELECT * FROM tract_workers")
TRACT_WORKERS_ON_MAP = with_ctes(_CENSUS + [TRACT_WORKERS_CTE], "SELECT * FROM on_map")
TOP_WORKER_TRACTS = with_ctes(_CENSUS + [TRACT_WORKERS_CTE], "SELECT * FROM top_tracts")
TOP_WORKER_SUMMARY = with_ctes(
    _CENSUS + [CITY_WORKERS_CTE, TRACT_WORKERS_CTE],
    """SELECT COUNT(*) AS tracts, MAX(threshold) AS threshold, MIN(t.essential_non_police_fire) AS min_workers,
       COALESCE(SUM(t.essential_non_police_fire), 0.0) AS workers,
       CASE WHEN COUNT(*) > 0 AND MAX(c.essential_non_police_fire) <> 0
            THEN COALESCE(SUM(t.essential_non_police_fire), 0.0) / MAX(c.essential_non_police_fire) END
         AS workers_share
FROM top_tracts t, city_workers c""",
)

DRIVER_MONTHS = with_ctes([DRIVERS], "SELECT * FROM months")
ACTIVE_DRIVERS = with_ctes(
    [DRIVERS], "SELECT date_x, year, COUNT(*) AS drivers FROM months WHERE trips > 0 GROUP BY date_x, year"
)
VEHICLE_STATUS_SHARE = with_ctes(
    [
        """vehicles AS (
  SELECT CAST(month_reported || '-01' AS DATE) AS month_reported, number_of_trips
  FROM vehicle_reports
  WHERE (month_reported IS NULL OR regexp_full_match(month_reported, '[0-9]{4}-(0[1-9]|1[0-2])'))
    AND (last_inspection_month IS NULL
         OR regexp_full_match(last_inspection_month, '[0-9]{4}-(0[1-9]|1[0-2])')))""",
        """vmonths AS (
  SELECT CASE WHEN month_reported BETWEEN DATE '2019-03-21' AND DATE '2019-12-31'
                OR month_reported BETWEEN DATE '2020-03-21' AND DATE '2020-12-31'
              THEN 'Post-COVID' ELSE 'Pre-COVID' END AS covid_group,
         CAST(year(month_reported) AS INTEGER) AS year, number_of_trips AS trips
  FROM vehicles WHERE year(month_reported) IN (2019, 2020))""",
        """s AS (SELECT covid_group, year,
                   CASE WHEN trips > 0 THEN 'Active (1+ Trips)' ELSE 'Inactive (0 Trips)' END AS vehicle_status,
                   COUNT(*) AS vehicles FROM vmonths WHERE trips IS NOT NULL GROUP BY ALL)""",
    ],
    """SELECT *, CAST(vehicles AS DOUBLE) / SUM(vehicles) OVER (PARTITION BY covid_group, year) AS vehicles_pct
FROM s""",
)
ACTIVE_DRIVER_CHANGE = with_ctes(
    [
        DRIVERS,
        """a AS (SELECT covid_group, year, month_reported, COUNT(*) AS drivers FROM months WHERE trips > 0 GROUP BY ALL)""",
        """m AS (SELECT covid_group, year, AVG(drivers) AS drivers FROM a GROUP BY ALL)""",
        """c AS (SELECT covid_group,
                   CAST(MAX(drivers) FILTER (WHERE year = 2019) AS DOUBLE) AS drivers_2019,
                   CAST(MAX(drivers) FILTER (WHERE year = 2020) AS DOUBLE) AS drivers_2020
            FROM m GROUP BY covid_group)""",
    ],
    """SELECT covid_group, drivers_2019, drivers_2020, drivers_2020 - drivers_2019 AS change,
       CASE WHEN drivers_2019 <> 0 THEN (drivers_2020 - drivers_2019) / drivers_2019 END AS change_pct FROM c""",
)
DRIVER_STATUS_SHARE = with_ctes(
    [
        DRIVERS,
        """s AS (SELECT covid_group, year,
                   CASE WHEN trips > 0 THEN 'Active (1+ Trips)' ELSE 'Inactive (0 Trips)' END AS driver_status,
                   COUNT(*) AS drivers FROM months WHERE trips IS NOT NULL GROUP BY ALL)""",
    ],
    """SELECT *, CAST(drivers AS DOUBLE) / SUM(drivers) OVER (PARTITION BY covid_group, year) AS drivers_pct FROM s""",
)


def _active_share(key_expr: str, key: str) -> str:
    return with_ctes(
        [
            DRIVERS,
            f"""s AS (SELECT covid_group, year, {key_expr} AS {key}, COUNT(*) AS drivers,
                        CAST(SUM(trips) AS BIGINT) AS trips
                 FROM months WHERE trips > 0 AND {key_expr} IS NOT NULL GROUP BY ALL)""",
        ],
        """SELECT *, CAST(drivers AS DOUBLE) / SUM(drivers) OVER (PARTITION BY covid_group, year) AS drivers_pct,
       CAST(trips AS DOUBLE) / SUM(trips) OVER (PARTITION BY covid_group, year) AS trips_pct FROM s""",
    )


TENURE_SHARE = _active_share("driver_tenure", "driver_tenure")
RESIDENCE_SHARE = _active_share(
    """CASE WHEN city = 'Chicago' THEN 'Chicago' WHEN state = 'IL' THEN 'Illinois'
            WHEN state IN ('IN', 'WI') THEN 'Neighboring States (IN, WI)' ELSE 'Other' END""",
    "driver_license",
)
REFRESH_CUTOFF = "SELECT CAST(MAX(trip_start_timestamp) AS DATE) - 2 AS cutoff FROM trips"

ZIP_WEEKLY_CASES = r"""WITH parts AS (SELECT DISTINCT ON (objectid) objectid, CAST(zip AS VARCHAR) AS zip_code, geometry
               FROM zip_areas),
b AS (SELECT zip_code, CAST(COUNT(*) AS INTEGER) AS boundary_records,
             flatten(list(geometry ORDER BY objectid)) AS geometry
      FROM parts GROUP BY zip_code),
c AS (SELECT DISTINCT ON (row_id) * FROM zip_covid_weekly)
SELECT CAST(c.zip_code AS VARCHAR) AS zip_code, week_number,
       CAST(try_strptime(week_start, '%m/%d/%Y') AS DATE) AS week_start,
       CAST(try_strptime(week_end, '%m/%d/%Y') AS DATE) AS week_end,
       cases_weekly, cases_cumulative, tests_weekly, deaths_weekly, population,
       case_rate_weekly, percent_tested_positive_weekly,
       TRY_CAST(regexp_extract(zip_code_location, 'POINT \(([-0-9.eE]+) ([-0-9.eE]+)\)', 1) AS DOUBLE) AS lon,
       TRY_CAST(regexp_extract(zip_code_location, 'POINT \(([-0-9.eE]+) ([-0-9.eE]+)\)', 2) AS DOUBLE) AS lat,
       COALESCE(b.boundary_records, 0) AS boundary_records, b.geometry
FROM c LEFT JOIN b ON CAST(c.zip_code AS VARCHAR) = b.zip_code"""

# Every place against every edge of every ZIP: inside where the edges to its right are odd in number, or on an edge.
ZIP_TRIPS_AND_CASES = """WITH parts AS (
  SELECT zip_code, row_number() OVER () AS part, rings
  FROM (SELECT DISTINCT CAST(zip AS VARCHAR) AS zip_code, unnest(geometry) AS rings FROM zip_areas)),
rings AS (SELECT zip_code, part, unnest(rings) AS ring FROM parts),
vertices AS (SELECT zip_code, part, ring, unnest(range(1, len(ring) + 1)) AS i FROM rings),
edges AS (
  SELECT zip_code, part,
         CAST(ring[i][1] AS DECIMAL(15, 11)) AS x1, CAST(ring[i][2] AS DECIMAL(15, 11)) AS y1,
         CAST(ring[i % len(ring) + 1][1] AS DECIMAL(15, 11)) AS x2,
         CAST(ring[i % len(ring) + 1][2] AS DECIMAL(15, 11)) AS y2
  FROM vertices),
places AS (
  SELECT lon, lat, CAST(lon AS DECIMAL(15, 11)) AS x, CAST(lat AS DECIMAL(15, 11)) AS y
  FROM (SELECT DISTINCT pickup_centroid_longitude AS lon, pickup_centroid_latitude AS lat FROM trips)),
sides AS (SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side FROM places, edges),
inside AS (
  SELECT lon, lat, zip_code, part
  FROM sides GROUP BY ALL
  HAVING bool_or(side = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2) AND y BETWEEN least(y1, y2) AND greatest(y1, y2))
      OR COUNT(*) FILTER ((y1 > y) <> (y2 > y) AND (side > 0) = (y2 > y1) AND side <> 0) % 2 = 1),
zips AS (SELECT lon, lat, MIN(zip_code) AS zip_code FROM inside GROUP BY ALL),
pickups AS (
  SELECT zip_code, CAST(trip_start_timestamp AS DATE) AS day
  FROM trips JOIN zips ON pickup_centroid_longitude = lon AND pickup_centroid_latitude = lat),
weeks AS (
  SELECT row_id, CAST(zip_code AS VARCHAR) AS zip_code, week_number,
         CAST(try_strptime(week_start, '%m/%d/%Y') AS DATE) AS week_start,
         CAST(try_strptime(week_end, '%m/%d/%Y') AS DATE) AS week_end, cases_weekly
  FROM zip_covid_weekly),
counted AS (
  SELECT w.zip_code, w.week_start, w.week_end,
         COUNT(*) FILTER (day BETWEEN week_start AND week_end) AS pickups,
         COUNT(*) FILTER (day BETWEEN week_start - INTERVAL 1 YEAR AND week_end - INTERVAL 1 YEAR) AS pickups_year_before
  FROM (SELECT DISTINCT zip_code, week_start, week_end FROM weeks) w LEFT JOIN pickups p ON w.zip_code = p.zip_code
  WHERE w.zip_code IN (SELECT zip_code FROM parts) AND week_start IS NOT NULL AND week_end IS NOT NULL
  GROUP BY ALL)
SELECT weeks.*, pickups, pickups_year_before
FROM weeks LEFT JOIN counted USING (zip_code, week_start, week_end)"""

PROFILE_RANK_CORRELATION = with_ctes(
    _RANK_BASE + [CITY, CITY_RANKS, RANK_CHANGE, VARIABLES, PROFILES],
    """SELECT variable, MIN(table_name) AS table_name, MIN(label) AS label,
       COUNT(CASE WHEN origin_rank_change IS NOT NULL THEN x END) AS origin_tracts,
       CASE WHEN COUNT(DISTINCT CASE WHEN origin_rank_change IS NOT NULL THEN x END) > 1
             AND COUNT(DISTINCT CASE WHEN x IS NOT NULL THEN origin_rank_change END) > 1
            THEN corr(x, origin_rank_change) END AS origin_correlation,
       COUNT(CASE WHEN destination_rank_change IS NOT NULL THEN x END) AS destination_tracts,
       CASE WHEN COUNT(DISTINCT CASE WHEN destination_rank_change IS NOT NULL THEN x END) > 1
             AND COUNT(DISTINCT CASE WHEN x IS NOT NULL THEN destination_rank_change END) > 1
            THEN corr(x, destination_rank_change) END AS destination_correlation
FROM (SELECT GEOID, variable, MIN(table_name) AS table_name, MIN(label) AS label,
             MAX(estimate) FILTER (isfinite(estimate)) AS x FROM profiles GROUP BY GEOID, variable)
LEFT JOIN rank_change_final USING (GEOID) GROUP BY variable""",
)


def _reports_per_month(table: str, name: str) -> str:
    month = "CAST(month_reported || '-01' AS DATE)"
    good = "regexp_full_match({0}, '[0-9]{{4}}-(0[1-9]|1[0-2])')"
    start = "driver_start_month" if name == "driver" else "last_inspection_month"
    return f"""{name}s AS (
  SELECT {month} AS month, COUNT(*) FILTER (number_of_trips > 0) AS active_{name}s,
         CAST(COALESCE(SUM(number_of_trips), 0) AS BIGINT) AS {name}_trips
  FROM {table} WHERE {good.format('month_reported')} AND ({start} IS NULL OR {good.format(start)}) GROUP BY 1)"""


MONTHLY_SUPPLY_AND_DEMAND = with_ctes(
    [
        """demand AS (SELECT CAST(date_trunc('month', trip_start_timestamp) AS DATE) AS month, COUNT(*) AS trips
            FROM trips WHERE trip_start_timestamp IS NOT NULL GROUP BY 1)""",
        _reports_per_month("driver_reports", "driver"),
        _reports_per_month("vehicle_reports", "vehicle"),
    ],
    """SELECT month, trips, active_drivers, driver_trips,
       CASE WHEN active_drivers > 0 THEN driver_trips / active_drivers END AS trips_per_driver,
       active_vehicles, vehicle_trips,
       CASE WHEN active_vehicles > 0 THEN vehicle_trips / active_vehicles END AS trips_per_vehicle
FROM demand FULL JOIN drivers USING (month) FULL JOIN vehicles USING (month)""",
)


def _by_year(figure: str, source: str, measure: str) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{figure}' AS figure, covid_group, {year} AS year, {measure}_{year} AS value FROM ({source})"
        for year in (2019, 2020)
    )


def _part(figure: str, source: str, is_part: str, value: str, total: str = "1") -> str:
    return f"""SELECT '{figure}', covid_group, year, SUM(CASE WHEN {is_part} THEN {value} ELSE 0 END) / {total}
FROM ({source}) GROUP BY covid_group, year"""


IMPACT_REPORT = (
    "WITH figures AS ("
    + "\nUNION ALL ".join(
        [
            _by_year("miles", DISTANCE_CHANGE, "miles"),
            _by_year("minutes", DURATION_CHANGE, "minutes"),
            _by_year("fare", FARE_CHANGE, "fare"),
            f"SELECT 'trips', covid_group, year, COUNT(*) FROM ({STUDY_TRIPS}) GROUP BY covid_group, year",
            _part("airport_share", AIRPORT_TRIP_SPLIT, "airports LIKE 'To or From%'", "trips", "SUM(trips)"),
            _part("inactive_share", DRIVER_STATUS_SHARE, "driver_status LIKE 'Inactive%'", "drivers_pct"),
            _part("over_a_year_share", TENURE_SHARE, "driver_tenure = 'Over a Year'", "trips_pct"),
            f"SELECT 'top_areas_share', covid_group, year, trips_pct FROM ({TOP_AREAS})",
        ]
    )
    + """),
grid AS (
  SELECT figure, covid_group
  FROM unnest(['trips', 'miles', 'minutes', 'fare', 'airport_share', 'inactive_share', 'over_a_year_share']) f(figure),
       unnest(['Pre-COVID', 'Post-COVID']) g(covid_group)
  UNION ALL VALUES ('top_areas_share', 'Post-COVID')),
years AS (
  SELECT figure, covid_group, CAST(MAX(value) FILTER (year = 2019) AS DOUBLE) AS value_2019,
         CAST(MAX(value) FILTER (year = 2020) AS DOUBLE) AS value_2020
  FROM grid LEFT JOIN figures USING (figure, covid_group) GROUP BY figure, covid_group)
SELECT *, value_2020 - value_2019 AS change,
       CASE WHEN value_2019 <> 0 THEN (value_2020 - value_2019) / value_2019 END AS change_pct FROM years"""
)
