"""Zone dimensions: community areas, census tracts and ZIP areas, plus weekly ZIP case counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.names import clean_names, snake_case_names
from ridelens.operators.locate import zones_of_points

__all__ = [
    "clean_names",
    "normalize_community_areas",
    "normalize_tracts",
    "normalize_zip_areas",
    "snake_case_names",
    "pickups_by_zip",
    "zip_boundaries",
    "zip_trips_and_cases",
    "zip_weekly_cases",
]


def normalize_community_areas(raw: DataFrame) -> DataFrame:
    """Typed, renamed community-area attributes; names keep their case and spaces."""
    return raw.select(
        F.col("area_num_1").cast("string").alias("comm_area_id"),
        F.trim(F.col("area_numbe")).cast("int").alias("comm_area_n"),
        "community",
        "shape_area",
        "shape_len",
        "geometry",
    )


def normalize_tracts(raw: DataFrame) -> DataFrame:
    """City tracts with their community area; empty ``notes`` stays empty."""
    return raw.select(
        F.col("geoid10").alias("GEOID"),
        F.col("commarea").alias("comm_area_id"),
        F.col("commarea_n").cast("int").alias("comm_area_n"),
        "notes",
        "geometry",
    )


def normalize_zip_areas(raw: DataFrame) -> DataFrame:
    """ZIP polygons, one row per record (a ZIP stored twice gives two rows)."""
    return raw.select(F.col("zip").cast("string").alias("zip_code"), "geometry")


# Week dates in the weekly case export, and its ZIP point text ``POINT (lon lat)``.
CASE_WEEK_FORMAT = "MM/dd/yyyy"
POINT_PATTERN = r"POINT \(([-0-9.eE]+) ([-0-9.eE]+)\)"


def zip_boundaries(zip_areas_raw: DataFrame) -> DataFrame:
    """One multipolygon per ZIP: its boundary records merged in ``objectid`` order.

    Records repeated under one ``objectid`` are merged once. Only the polygons of
    one ZIP are gathered together, so a group holds a handful of records.
    """
    parts = zip_areas_raw.dropDuplicates(["objectid"])
    return (
        parts.groupBy(F.col("zip").cast("string").alias("zip_code"))
        .agg(
            F.count(F.lit(1)).cast("int").alias("boundary_records"),
            F.array_sort(F.collect_list(F.struct("objectid", "geometry"))).alias("_records"),
        )
        .select(
            "zip_code",
            "boundary_records",
            F.flatten(F.transform("_records", lambda r: r["geometry"])).alias("geometry"),
        )
    )


def zip_weekly_cases(cases: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Weekly cases, tests and deaths per ZIP with the ZIP's boundary, for weekly maps.

    Case rows repeated under one ``row_id`` count once. Week dates are parsed
    from ``MM/dd/yyyy`` text and the ZIP point into ``lon`` and ``lat``;
    malformed text gives NULL. A ZIP without a boundary (such as ``Unknown``)
    keeps its rows with a NULL geometry and ``boundary_records`` 0.
    """
    point = F.col("zip_code_location")
    weekly = cases.dropDuplicates(["row_id"]).select(
        F.col("zip_code").cast("string").alias("zip_code"),
        "week_number",
        F.try_to_date(F.col("week_start"), CASE_WEEK_FORMAT).alias("week_start"),
        F.try_to_date(F.col("week_end"), CASE_WEEK_FORMAT).alias("week_end"),
        "cases_weekly",
        "cases_cumulative",
        "tests_weekly",
        "deaths_weekly",
        "population",
        "case_rate_weekly",
        "percent_tested_positive_weekly",
        F.regexp_extract(point, POINT_PATTERN, 1).try_cast("double").alias("lon"),
        F.regexp_extract(point, POINT_PATTERN, 2).try_cast("double").alias("lat"),
    )
    return weekly.join(boundaries, "zip_code", "left").select(
        *weekly.columns,
        F.coalesce(F.col("boundary_records"), F.lit(0)).alias("boundary_records"),
        "geometry",
    )


def pickups_by_zip(trips: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """Pickups per ZIP and day; a pickup on the border of several ZIPs counts for the one with the lowest code.

    Trips are first counted per place and day, so that only distinct places meet the ZIP borders.
    """
    lon, lat = "pickup_centroid_longitude", "pickup_centroid_latitude"
    daily = (
        trips.filter(F.col("trip_start").isNotNull())
        .groupBy(lon, lat, F.to_date("trip_start").alias("day"))
        .agg(F.count(F.lit(1)).alias("pickups"))
    )
    zips = zones_of_points(trips, zip_areas, "zip_code", lon=lon, lat=lat)
    zips = zips.groupBy(lon, lat).agg(F.min("zip_code").alias("zip_code"))
    return daily.join(zips, [lon, lat]).groupBy("zip_code", "day").agg(F.sum("pickups").alias("pickups"))


def zip_trips_and_cases(cases: DataFrame, trips: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """Weekly cases per ZIP with the pickups of that week and of the same dates a year earlier.

    Every row of ``cases`` gives one row. Both pickup counts are NULL where a week date is missing or malformed, or
    where the ZIP has no boundary.
    """
    weekly = cases.select(
        "row_id",
        F.col("zip_code").cast("string").alias("zip_code"),
        "week_number",
        *[
            F.when(F.col(c).rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(F.col(c), CASE_WEEK_FORMAT)).alias(c)
            for c in ("week_start", "week_end")
        ],
        "cases_weekly",
    )
    known = zip_areas.filter(F.size("geometry") > 0).select("zip_code").distinct()
    weeks = weekly.select("zip_code", "week_start", "week_end").distinct().dropna().join(known, "zip_code", "left_semi")
    day, start, end = F.col("day"), F.col("week_start"), F.col("week_end")
    now = day.between(start, end)
    before = day.between(F.add_months(start, -12), F.add_months(end, -12))
    daily = pickups_by_zip(trips, zip_areas).withColumnRenamed("zip_code", "_zip")
    counted = (
        weeks.join(daily, (F.col("zip_code") == F.col("_zip")) & (now | before), "left")
        .groupBy(*weeks.columns)
        .agg(
            F.coalesce(F.sum(F.when(now, F.col("pickups"))), F.lit(0)).alias("pickups"),
            F.coalesce(F.sum(F.when(before, F.col("pickups"))), F.lit(0)).alias("pickups_year_before"),
        )
    )
    return weekly.join(counted, weeks.columns, "left").select(
        *weekly.columns, "pickups", "pickups_year_before"
    )
