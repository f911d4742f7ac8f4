"""The impact report: everything it needs is loaded into tables first, and it reads nothing but those tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import drivers, flows, impact, tracts
from ridelens.plans import jobs
from ridelens.study import DEFAULT_STUDY, Study


def store_report_tables(spark: SparkSession, folder: str) -> None:
    """Load trips, driver reports and zones of a landing folder, and build the study tables from what was stored."""
    jobs.load_trips(spark, folder)
    jobs.load_driver_reports(spark, folder)
    jobs.load_census_tracts(spark, folder)
    jobs.load_community_areas(spark, folder)
    jobs.build_study_tables(spark, jobs.StoredTables(spark, folder))


def report_from_tables(spark: SparkSession, study: Study = DEFAULT_STUDY) -> DataFrame:
    """The key figures from the stored tables, each read by its name in the catalog."""
    raw = lambda name: spark.table(f"{jobs.RAW_NAMESPACE}.{name}")
    built = lambda name: spark.table(f"{jobs.ANALYSIS_NAMESPACE}.{name}")
    zones = raw("spatial_tracts")
    ranks = tracts.tract_activity_ranks(built("pickup_tracts_comp"), built("dropoff_tracts_comp"))
    ends = tracts.area_trip_ends(
        tracts.city_tract_ranks(ranks, zones.select("GEOID").dropna(), study), zones, raw("spatial_community_areas")
    )
    return impact.impact_report(
        built("base_ytd"),
        built("tnp_trip_chars"),
        flows.airport_trip_split(built("trip_patterns_tracts_comp"), zones, study),
        tracts.top_areas(tracts.area_shares(ends)),
        drivers.driver_months(built("drivers"), study),
        study,
    )


def impact_report(spark: SparkSession, folder: str) -> DataFrame:
    """Store a landing folder's exports, then report the study's key figures before and after the event."""
    store_report_tables(spark, folder)
    return report_from_tables(spark)
