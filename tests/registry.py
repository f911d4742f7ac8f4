"""Pairs of (Spark job, reference SQL) compared by the tests."""

from ridelens.plans import impact, jobs, jobs_sql, reports, reports_sql
from ridelens.streaming import trip_streams_sql

REPORTS = {
    "study_trips": (reports.study_trips, reports_sql.STUDY_TRIPS),
    "daily_trips": (reports.daily_trips, reports_sql.DAILY_TRIPS),
    "monthly_trips": (reports.monthly_trips, reports_sql.MONTHLY_TRIPS),
    "hourly_trips": (reports.hourly_trips, reports_sql.HOURLY_TRIPS),
    "aligned_daily_trips": (reports.aligned_daily_trips, reports_sql.ALIGNED_DAILY_TRIPS),
    "aligned_monthly_trips": (reports.aligned_monthly_trips, reports_sql.ALIGNED_MONTHLY_TRIPS),
    "event_window_trips": (reports.event_window_trips, reports_sql.EVENT_WINDOW_TRIPS),
    "yearly_change": (reports.yearly_change, reports_sql.YEARLY_CHANGE),
    "yearly_change_headline": (reports.yearly_change_headline, reports_sql.YEARLY_CHANGE_HEADLINE),
    "period_change": (reports.period_change, reports_sql.PERIOD_CHANGE),
    "cumulative_trips": (reports.cumulative_trips, reports_sql.CUMULATIVE_TRIPS),
    "weekday_share": (reports.weekday_share, reports_sql.WEEKDAY_SHARE),
    "hour_profile": (reports.hour_profile, reports_sql.HOUR_PROFILE),
    "daily_activity": (reports.daily_activity, reports_sql.DAILY_ACTIVITY),
    "monthly_activity": (reports.monthly_activity, reports_sql.MONTHLY_ACTIVITY),
    "trip_characteristics": (reports.trip_characteristics, reports_sql.TRIP_CHARACTERISTICS),
    "distance_change": (reports.distance_change, reports_sql.DISTANCE_CHANGE),
    "duration_change": (reports.duration_change, reports_sql.DURATION_CHANGE),
    "fare_change": (reports.fare_change, reports_sql.FARE_CHANGE),
    "trip_characteristics_table": (reports.trip_characteristics_table, reports_sql.TRIP_CHARACTERISTICS_TABLE),
    "fare_histogram": (reports.fare_histogram, reports_sql.FARE_HISTOGRAM),
    "fare_cdf": (reports.fare_cdf, reports_sql.FARE_CDF),
    "fare_tail": (reports.fare_tail, reports_sql.FARE_TAIL),
    "pickups_by_tract": (reports.pickups_by_tract, reports_sql.PICKUPS_BY_TRACT),
    "dropoffs_by_tract": (reports.dropoffs_by_tract, reports_sql.DROPOFFS_BY_TRACT),
    "od_by_tract": (reports.od_by_tract, reports_sql.OD_BY_TRACT),
    "od_by_area": (reports.od_by_area, reports_sql.OD_BY_AREA),
    "hourly_pickups_by_area": (reports.hourly_pickups_by_area, reports_sql.HOURLY_PICKUPS_BY_AREA),
    "hourly_dropoffs_by_area": (reports.hourly_dropoffs_by_area, reports_sql.HOURLY_DROPOFFS_BY_AREA),
    "intra_inter_tract": (reports.intra_inter_tract, reports_sql.INTRA_INTER_TRACT),
    "intra_inter_area": (reports.intra_inter_area, reports_sql.INTRA_INTER_AREA),
    "airport_trip_split": (reports.airport_trip_split, reports_sql.AIRPORT_TRIP_SPLIT),
    "intra_inter_tract_crosstab": (reports.intra_inter_tract_crosstab, reports_sql.INTRA_INTER_TRACT_CROSSTAB),
    "intra_inter_area_crosstab": (reports.intra_inter_area_crosstab, reports_sql.INTRA_INTER_AREA_CROSSTAB),
    "airport_crosstab": (reports.airport_crosstab, reports_sql.AIRPORT_CROSSTAB),
    "airport_daily_trips": (reports.airport_daily_trips, reports_sql.AIRPORT_DAILY_TRIPS),
    "airport_rolling_trips": (reports.airport_rolling_trips, reports_sql.AIRPORT_ROLLING_TRIPS),
    "tract_activity_ranks": (reports.tract_activity_ranks, reports_sql.TRACT_ACTIVITY_RANKS),
    "city_tract_ranks": (reports.city_tract_ranks, reports_sql.CITY_TRACT_RANKS),
    "tract_rank_change": (reports.tract_rank_change, reports_sql.TRACT_RANK_CHANGE),
    "rank_change_classes": (reports.rank_change_classes, reports_sql.RANK_CHANGE_CLASSES),
    "pickup_volume_classes": (reports.pickup_volume_classes, reports_sql.PICKUP_VOLUME_CLASSES),
    "area_trip_ends": (reports.area_trip_ends, reports_sql.AREA_TRIP_ENDS),
    "area_shares": (reports.area_shares, reports_sql.AREA_SHARES),
    "top_areas": (reports.top_areas, reports_sql.TOP_AREAS),
    "flow_line_widths": (reports.flow_line_widths, reports_sql.FLOW_LINE_WIDTHS),
    "flow_weights": (reports.flow_weights, reports_sql.FLOW_WEIGHTS),
    "acs_variable_catalog": (reports.acs_variable_catalog, reports_sql.ACS_VARIABLE_CATALOG),
    "city_workers": (reports.city_workers, reports_sql.CITY_WORKERS),
    "tract_workers": (reports.tract_workers, reports_sql.TRACT_WORKERS),
    "tract_workers_on_map": (reports.tract_workers_on_map, reports_sql.TRACT_WORKERS_ON_MAP),
    "top_worker_tracts": (reports.top_worker_tracts, reports_sql.TOP_WORKER_TRACTS),
    "top_worker_summary": (reports.top_worker_summary, reports_sql.TOP_WORKER_SUMMARY),
    "zip_weekly_cases": (reports.zip_weekly_cases, reports_sql.ZIP_WEEKLY_CASES),
    "zip_trips_and_cases": (reports.zip_trips_and_cases, reports_sql.ZIP_TRIPS_AND_CASES),
    "profile_rank_correlation": (reports.profile_rank_correlation, reports_sql.PROFILE_RANK_CORRELATION),
    "monthly_supply_and_demand": (reports.monthly_supply_and_demand, reports_sql.MONTHLY_SUPPLY_AND_DEMAND),
    "driver_months": (reports.driver_months, reports_sql.DRIVER_MONTHS),
    "active_drivers": (reports.active_drivers, reports_sql.ACTIVE_DRIVERS),
    "active_driver_change": (reports.active_driver_change, reports_sql.ACTIVE_DRIVER_CHANGE),
    "driver_status_share": (reports.driver_status_share, reports_sql.DRIVER_STATUS_SHARE),
    "vehicle_status_share": (reports.vehicle_status_share, reports_sql.VEHICLE_STATUS_SHARE),
    "tenure_share": (reports.tenure_share, reports_sql.TENURE_SHARE),
    "residence_share": (reports.residence_share, reports_sql.RESIDENCE_SHARE),
    "refresh_cutoff": (reports.refresh_cutoff, reports_sql.REFRESH_CUTOFF),
}

JOBS = {
    "driver_tenure": (jobs.driver_tenure, jobs_sql.DRIVER_TENURE),
    "load_trips": (jobs.load_trips, jobs_sql.LOAD_TRIPS),
    "store_trips_by_month": (jobs.store_trips_by_month, jobs_sql.STORE_TRIPS_BY_MONTH),
    "refresh_trips": (jobs.refresh_trips, jobs_sql.REFRESH_TRIPS),
    "refresh_audit": (jobs.audit_refresh, jobs_sql.REFRESH_AUDIT),
    "upsert_trips": (jobs.upsert_trips_job, jobs_sql.UPSERT_TRIPS),
    "load_driver_reports": (jobs.load_driver_reports, jobs_sql.LOAD_DRIVER_REPORTS),
    "load_vehicle_reports": (jobs.load_vehicle_reports, jobs_sql.LOAD_VEHICLE_REPORTS),
    "initial_load": (jobs.initial_load, jobs_sql.INITIAL_LOAD),
    "quarterly_refresh": (jobs.quarterly_refresh, jobs_sql.QUARTERLY_REFRESH),
    "load_community_areas": (jobs.load_community_areas, jobs_sql.LOAD_COMMUNITY_AREAS),
    "load_census_tracts": (jobs.load_census_tracts, jobs_sql.LOAD_CENSUS_TRACTS),
    "load_zip_areas": (jobs.load_zip_areas, jobs_sql.LOAD_ZIP_AREAS),
    "load_zip_covid": (jobs.load_zip_covid, jobs_sql.LOAD_ZIP_COVID),
    "load_acs_profiles": (jobs.load_acs_profiles, jobs_sql.LOAD_ACS_PROFILES),
    "spatial_import": (jobs.spatial_import, jobs_sql.SPATIAL_IMPORT),
    "impact_report": (impact.impact_report, reports_sql.IMPACT_REPORT),
    "build_study_tables": (jobs.build_study_tables, jobs_sql.BUILD_STUDY_TABLES),
}
