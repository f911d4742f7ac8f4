"""Analysis jobs over a landing folder. Each takes ``(spark, folder)`` and returns a lazy DataFrame.

In place of the folder, ``ridelens.plans.jobs.StoredTables`` lets a job read the loaded trips and reports, and of the
trips only the months of the study.

The jobs compose the operators the way the study does: trips are filtered to
the study periods once (``study_base``), aggregated, and every later step works
on aggregates (tracts, areas, days, hours), never again on raw trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import activity, airport, census, drivers, flows, geometry, ingest, tracts, volumes, zones
from ridelens.operators.periods import valid_trips
from ridelens.plans.landing import Landing, landing
from ridelens.study import DEFAULT_STUDY


def study_base(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return landing(spark, folder).study_trips(DEFAULT_STUDY)


def _valid(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return valid_trips(study_base(spark, folder), DEFAULT_STUDY)


# Study base and volumes ----------------------------------------------------

def study_trips(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return study_base(spark, folder)


def trips_preview(spark: SparkSession, folder: str | Landing, n: int = 100) -> DataFrame:
    """Up to ``n`` stored trip rows, for a quick look."""
    return landing(spark, folder).trips().limit(n)


def daily_trips(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return volumes.daily_trips(study_base(spark, folder))


def monthly_trips(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return volumes.monthly_trips(daily_trips(spark, folder))


def hourly_trips(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return volumes.hourly_trips(study_base(spark, folder))


def aligned_daily_trips(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return volumes.align_days(daily_trips(spark, folder), DEFAULT_STUDY)


def aligned_monthly_trips(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return volumes.align_months(monthly_trips(spark, folder), DEFAULT_STUDY)


def event_window_trips(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return volumes.event_window(aligned_daily_trips(spark, folder), (2, 3))


def yearly_change(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return volumes.yearly_change(aligned_daily_trips(spark, folder), DEFAULT_STUDY)


def yearly_change_headline(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return volumes.yearly_change_headline(yearly_change(spark, folder), DEFAULT_STUDY)


def period_change(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return volumes.period_change(aligned_daily_trips(spark, folder), DEFAULT_STUDY)


def cumulative_trips(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return volumes.cumulative_trips(aligned_daily_trips(spark, folder))


def weekday_share(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return volumes.weekday_share(aligned_daily_trips(spark, folder), DEFAULT_STUDY)


def hour_profile(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return volumes.hour_profile(hourly_trips(spark, folder))


# Activity and fares ----------------------------------------------------------

def daily_activity(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return activity.daily_activity(_valid(spark, folder))


def monthly_activity(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return activity.monthly_activity(_valid(spark, folder))


def trip_characteristics(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return activity.trip_characteristics(_valid(spark, folder))


def distance_change(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return activity.distance_change(trip_characteristics(spark, folder), DEFAULT_STUDY)


def duration_change(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return activity.duration_change(trip_characteristics(spark, folder), DEFAULT_STUDY)


def fare_change(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return activity.fare_change(trip_characteristics(spark, folder), DEFAULT_STUDY)


def trip_characteristics_table(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return activity.trip_characteristics_table(trip_characteristics(spark, folder), DEFAULT_STUDY)


def fare_histogram(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return activity.fare_histogram(_valid(spark, folder))


def fare_cdf(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return activity.fare_cdf(fare_histogram(spark, folder))


def fare_tail(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return activity.fare_tail(fare_histogram(spark, folder), "0.95")


def approx_fare_quantiles(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return activity.approx_fare_quantiles(_valid(spark, folder))


# Zones and flows -----------------------------------------------------------

def pickups_by_tract(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return flows.pickups_by_tract(study_base(spark, folder))


def dropoffs_by_tract(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return flows.dropoffs_by_tract(study_base(spark, folder))


def od_by_tract(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return flows.od_by_tract(study_base(spark, folder))


def od_by_area(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return flows.od_by_area(study_base(spark, folder), DEFAULT_STUDY)


def hourly_pickups_by_area(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return flows.hourly_pickups_by_area(study_base(spark, folder))


def hourly_dropoffs_by_area(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return flows.hourly_dropoffs_by_area(study_base(spark, folder))


def intra_inter_tract(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return flows.intra_inter_tract(od_by_tract(spark, folder))


def intra_inter_area(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return flows.intra_inter_area(od_by_area(spark, folder))


def airport_trip_split(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return flows.airport_trip_split(od_by_tract(spark, folder), landing(spark, folder).city_tract_ids())


def intra_inter_tract_crosstab(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return flows.intra_inter_tract_crosstab(intra_inter_tract(spark, folder))


def intra_inter_area_crosstab(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return flows.intra_inter_area_crosstab(intra_inter_area(spark, folder))


def airport_crosstab(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return flows.airport_crosstab(airport_trip_split(spark, folder))


def approx_distinct_od_pairs(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return flows.approx_distinct_od_pairs(study_base(spark, folder))


def airport_daily_trips(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return airport.airport_daily_trips(landing(spark, folder).trips(), DEFAULT_STUDY.ohare)


def airport_rolling_trips(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return airport.airport_rolling_trips(airport_daily_trips(spark, folder), 30)


# Tract ranks and areas -------------------------------------------------------

def tract_activity_ranks(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return tracts.with_tract_ranks(tracts.tract_activity_from_trips(study_base(spark, folder)))


def city_tract_ranks(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return tracts.city_tract_ranks(
        tract_activity_ranks(spark, folder), landing(spark, folder).city_tract_ids(), DEFAULT_STUDY
    )


def tract_rank_change(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return tracts.tract_rank_change(city_tract_ranks(spark, folder), DEFAULT_STUDY)


def rank_change_classes(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return tracts.rank_change_classes(tract_rank_change(spark, folder))


def pickup_volume_classes(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return tracts.pickup_volume_classes(city_tract_ranks(spark, folder))


def area_trip_ends(spark: SparkSession, folder: str | Landing) -> DataFrame:
    land = landing(spark, folder)
    return tracts.area_trip_ends(city_tract_ranks(spark, folder), land.tracts(), land.community_areas())


def area_shares(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return tracts.area_shares(area_trip_ends(spark, folder))


def top_areas(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return tracts.top_areas(area_shares(spark, folder), 3)


# Geometry and desire lines -----------------------------------------------------

def zone_centroids(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return geometry.zone_centroids(landing(spark, folder).community_areas(), "comm_area_n")


def area_desire_lines(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return geometry.desire_lines(od_by_area(spark, folder), zone_centroids(spark, folder), DEFAULT_STUDY)


def flow_line_widths(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return geometry.flow_line_widths(area_desire_lines(spark, folder), 0.0, 3.0)


def flow_weights(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return geometry.flow_weights(area_desire_lines(spark, folder), DEFAULT_STUDY)


# Census ------------------------------------------------------------------------

def acs_variable_catalog(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return census.acs_variable_catalog(landing(spark, folder).acs_variables())


def acs_profiles(spark: SparkSession, folder: str | Landing) -> DataFrame:
    land = landing(spark, folder)
    return census.acs_profiles(land.acs_estimates(), acs_variable_catalog(spark, folder), land.city_tract_ids())


def city_workers(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return census.city_workers(acs_profiles(spark, folder))


def tract_workers(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return census.tract_workers(acs_profiles(spark, folder))


def tract_workers_on_map(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return census.tract_workers_on_map(landing(spark, folder).tracts(), tract_workers(spark, folder))


def top_worker_tracts(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return census.top_worker_tracts(tract_workers_on_map(spark, folder), 0.8)


def approx_worker_threshold(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return census.approx_worker_threshold(tract_workers_on_map(spark, folder), 0.8)


def top_worker_summary(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return census.top_worker_summary(top_worker_tracts(spark, folder), city_workers(spark, folder))


def profile_rank_correlation(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return census.profile_rank_correlation(acs_profiles(spark, folder), tract_rank_change(spark, folder))


def worker_tract_rank_change(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return census.worker_tract_rank_change(tract_rank_change(spark, folder), top_worker_tracts(spark, folder))


# Weekly ZIP cases ----------------------------------------------------------------

def zip_weekly_cases(spark: SparkSession, folder: str | Landing) -> DataFrame:
    """Weekly case counts per ZIP joined to the ZIP boundaries, one row per ZIP and week."""
    land = landing(spark, folder)
    return zones.zip_weekly_cases(land.zip_covid(), zones.zip_boundaries(land.zip_areas_raw()))


def zip_trips_and_cases(spark: SparkSession, folder: str | Landing) -> DataFrame:
    """Weekly case counts per ZIP beside its pickups in that week and a year before."""
    land = landing(spark, folder)
    return zones.zip_trips_and_cases(land.zip_covid(), land.trips(), land.zip_areas())


# Drivers -------------------------------------------------------------------------

def driver_tenure_tags(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return drivers.driver_tenure(landing(spark, folder).drivers(), DEFAULT_STUDY)


def driver_months(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return drivers.driver_months(driver_tenure_tags(spark, folder), DEFAULT_STUDY)


def active_drivers(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return drivers.active_drivers(driver_months(spark, folder))


def active_driver_change(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return drivers.active_driver_change(driver_months(spark, folder), DEFAULT_STUDY)


def driver_status_share(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return drivers.driver_status_share(driver_months(spark, folder))


def vehicle_status_share(spark: SparkSession, folder: str | Landing) -> DataFrame:
    months = drivers.vehicle_months(landing(spark, folder).vehicles(), DEFAULT_STUDY)
    return drivers.vehicle_status_share(months)


def tenure_share(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return drivers.tenure_share(driver_months(spark, folder))


def residence_share(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return drivers.residence_share(driver_months(spark, folder))


def monthly_supply_and_demand(spark: SparkSession, folder: str | Landing) -> DataFrame:
    """Trips, active drivers and active vehicles of every month, not only those of the study."""
    land = landing(spark, folder)
    return volumes.monthly_supply_and_demand(land.trips(), land.drivers(), land.vehicles())


def refresh_cutoff(spark: SparkSession, folder: str | Landing) -> DataFrame:
    return ingest.refresh_cutoff(landing(spark, folder).trips(), 2)
