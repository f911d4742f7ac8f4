"""Load, refresh and rebuild jobs that write tables to the versioned store.

Each job publishes complete new table versions (see ``ridelens.sources.tables``),
so a job stopped midway leaves every earlier table readable and unchanged, and
a rerun publishes the same tables again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.operators import activity, drivers, flows, volumes
from ridelens.operators.census import acs_profiles, acs_variable_catalog
from ridelens.operators.ingest import (
    normalize_drivers,
    normalize_vehicles,
    refresh_audit,
    refresh_batch,
    refresh_cutoff,
    upsert_trips,
    with_trip_month,
)
from ridelens.operators.periods import study_trips, valid_trips
from ridelens.operators.zones import clean_names
from ridelens.plans.landing import Landing, landing
from ridelens.sources.id_index import add_to_index, months_holding
from ridelens.sources.schemas import DRIVERS, TRIPS, TRIPS_BY_MONTH, VEHICLES
from ridelens.sources.tables import PublishedTable, TableStore, default_store
from ridelens.study import DEFAULT_STUDY, Study

RAW_NAMESPACE = "rideshare"
ANALYSIS_NAMESPACE = "analysis"
ZONE_ORDER = ("pickup_community_area", "pickup_census_tract", "trip_id")


def month_layout(trips: DataFrame) -> DataFrame:
    """Trips with ``trip_month``, dealt by month into writing tasks of even size.

    Spark splits and merges these tasks by the bytes they hold. Their number
    thus follows the data, and neither a busy month nor many copies of one trip
    make a large task.
    """
    return with_trip_month(trips).hint("rebalance", F.col("trip_month"))


def raw_store(spark: SparkSession) -> TableStore:
    return default_store(spark, RAW_NAMESPACE)


def analysis_store(spark: SparkSession) -> TableStore:
    return default_store(spark, ANALYSIS_NAMESPACE)


def _report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# Trips ---------------------------------------------------------------------------

def write_trips(
    store: TableStore, trips: DataFrame, *, note: str | None = None, version: str | None = None, index: bool = True
) -> PublishedTable:
    """Write normalized trips as a version of ``trips``, one partition per start month, not yet visible to readers.

    Without ``index``, later merges search the stored ids instead of the id index.
    """
    table = store.write_partitions(
        month_layout(trips.select(*TRIPS.fieldNames())),
        "trips",
        "trip_month",
        sort_within=ZONE_ORDER,
        note=note,
        version=version,
    )
    if index:
        add_to_index(store, store.read_version(table, TRIPS_BY_MONTH), table)
    return table


def publish_trips(
    store: TableStore, trips: DataFrame, *, note: str | None = None, version: str | None = None, index: bool = True
) -> PublishedTable:
    """Store normalized trips as the ``trips`` table, replacing any earlier load."""
    store.create_namespace()
    table = write_trips(store, trips, note=note, version=version, index=index)
    store.record(table)
    return table


def latest_start_cutoff(store: TableStore, table: PublishedTable, lookback_days: int = 2) -> dt.date | None:
    """Two days before the latest stored start, read from the newest month partition only."""
    months = [v for v in table.partition_values() if v is not None]
    if not months:
        return None
    newest = store.read_version(table, TRIPS_BY_MONTH, partitions=[max(months)])
    return refresh_cutoff(newest, lookback_days).first()["cutoff"]


def merge_by_month(
    store: TableStore,
    current: PublishedTable,
    batch: DataFrame,
    *,
    version: str | None = None,
    note: str | None = None,
) -> PublishedTable:
    """Write ``current`` with ``batch`` merged in by id, rewriting only the months it touches; not yet visible.

    The touched months are those of the batch rows plus those that hold a batch
    id now (a correction can move a trip to another month, or empty one). The id
    index tells the latter; a version without one is searched by a semi join on
    two narrow columns. Only touched months are read, merged and written; every
    other month is shared with ``current``.
    """
    batch = batch.select(*TRIPS.fieldNames())
    ids = batch.select("trip_id").filter(F.col("trip_id").isNotNull()).distinct()
    holding = months_holding(store, current, ids)
    if holding is None:
        stored = store.read_version(current, TRIPS_BY_MONTH).select("trip_id", "trip_month")
        holding = stored.join(ids, "trip_id", "left_semi").select("trip_month")
    arriving = with_trip_month(batch).select("trip_month")
    touched = [r["trip_month"] for r in holding.unionByName(arriving).distinct().collect()]
    keys = [None if m is None else m.isoformat() for m in touched]
    affected = store.read_version(current, TRIPS_BY_MONTH, partitions=keys).select(*TRIPS.fieldNames())
    merged = month_layout(upsert_trips(affected, batch))
    return store.write_partitions(
        merged,
        "trips",
        "trip_month",
        base=current,
        replaced=keys,
        sort_within=ZONE_ORDER,
        version=version,
        parent=current.version,
        note=note,
    )


def upsert_by_month(
    store: TableStore,
    current: PublishedTable,
    batch: DataFrame,
    *,
    version: str | None = None,
    note: str | None = None,
) -> PublishedTable:
    """Upsert ``batch`` into the month-partitioned trips (see ``merge_by_month``) and make the result current."""
    table = merge_by_month(store, current, batch, version=version, note=note)
    store.record(table)
    return table


def refresh_trips_table(
    store: TableStore,
    export: DataFrame,
    *,
    export_id: str,
    loaded: PublishedTable | None = None,
    lookback_days: int = 2,
    use_cutoff: bool = True,
) -> tuple[PublishedTable, dt.date | None]:
    """Replace stored trips by ``trip_id`` with the export's rows from the cutoff on.

    The cutoff (two days before the latest stored start) is one value computed
    before the export is read, so it reaches the export scan as a pushed
    filter. When the current version already records this export, the refresh
    restarts from that version's parent, so a rerun gives the same table as one
    clean run instead of appending NULL-id rows twice.

    ``loaded`` is a written but invisible version to refresh instead of the
    current one; it becomes visible together with the finished table.
    """
    current = loaded or store.current("trips")
    if current is None:
        raise LookupError("no stored trips table to refresh")
    if loaded is None and current.note == export_id and current.parent:
        current = store.version_at_most("trips", current.parent)
    cutoff = latest_start_cutoff(store, current, lookback_days) if use_cutoff else None
    batch = refresh_batch(export, cutoff) if use_cutoff else export
    table = merge_by_month(store, current, batch, note=export_id)
    add_to_index(store, with_trip_month(batch), table)
    store.record(*([loaded] if loaded else []), table)
    return table, cutoff


def load_and_refresh(
    store: TableStore, land: Landing, *, use_cutoff: bool = True
) -> tuple[PublishedTable, dt.date | None]:
    """Load the landed trips and refresh them from the quarterly export; readers only ever see the finished table."""
    store.create_namespace()
    loaded = write_trips(store, land.trips(), note="load:" + land.files_id("trips"))
    export_id = ("refresh:" if use_cutoff else "upsert:") + land.files_id("trip_updates")
    return refresh_trips_table(store, land.trip_updates(), export_id=export_id, loaded=loaded, use_cutoff=use_cutoff)


def read_trips(store: TableStore, table: PublishedTable) -> DataFrame:
    """Stored trips of one version, in stored columns (without the partition month)."""
    return store.read_version(table, TRIPS_BY_MONTH).select(*TRIPS.fieldNames())


def read_study_trips(store: TableStore, table: PublishedTable, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Study trips of one stored version; only the month folders that a study period touches are opened."""
    months = [
        m
        for m in table.partition_values()
        if m is not None and any(f"{p.start:%Y-%m-01}" <= m <= f"{p.end:%Y-%m-%d}" for p in study.periods)
    ]
    stored = store.read_version(table, TRIPS_BY_MONTH, partitions=months)
    return study_trips(stored.select(*TRIPS.fieldNames()), study)


class StoredTables(Landing):
    """The loaded trips and monthly reports, with zones and census tables from the landing folder.

    Every report accepts it in place of the folder.
    """

    def __init__(self, spark: SparkSession, folder: str, store: TableStore | None = None):
        super().__init__(spark, folder)
        self.store = store or raw_store(spark)

    def _stored_trips(self) -> PublishedTable:
        table = self.store.current("trips")
        if table is None:
            raise LookupError("no trips have been loaded")
        return table

    def trips(self) -> DataFrame:
        return read_trips(self.store, self._stored_trips())

    def study_trips(self, study: Study = DEFAULT_STUDY) -> DataFrame:
        return read_study_trips(self.store, self._stored_trips(), study)

    def drivers(self) -> DataFrame:
        return self.store.read("drivers")

    def vehicles(self) -> DataFrame:
        return self.store.read("vehicles")


def declare_tables(spark: SparkSession, store: TableStore) -> None:
    """Create the namespace and an empty typed version of each loaded table that was never published."""
    store.create_namespace()
    if store.current("trips") is None:
        publish_trips(store, spark.createDataFrame([], TRIPS))
    for name, schema in (("drivers", DRIVERS), ("vehicles", VEHICLES)):
        if store.current(name) is None:
            store.publish(spark.createDataFrame([], schema), name)


def load_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Initial load of the landed trip export, read back from the stored table."""
    store = raw_store(spark)
    table = publish_trips(store, Landing(spark, folder).trips(), note="load:" + folder)
    return read_trips(store, table)


def store_trips_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Store trips laid out by start month and read them back with ``trip_month``."""
    store = raw_store(spark)
    table = publish_trips(store, Landing(spark, folder).trips(), note="load:" + folder)
    return store.read_version(table, TRIPS_BY_MONTH)


def refresh_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Load the stored trips, then refresh them from the quarterly export from the cutoff on."""
    store = raw_store(spark)
    table, _ = load_and_refresh(store, Landing(spark, folder))
    return read_trips(store, table)


def upsert_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the stored trips, then merge the whole quarterly export into them by ``trip_id``."""
    store = raw_store(spark)
    table, _ = load_and_refresh(store, Landing(spark, folder), use_cutoff=False)
    return read_trips(store, table)


def audit_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored trips, then list those that are still out of step with the whole quarterly export."""
    store, land = raw_store(spark), Landing(spark, folder)
    table, cutoff = load_and_refresh(store, land)
    return refresh_audit(read_trips(store, table), land.trip_updates(), cutoff)


# Monthly reports ------------------------------------------------------------------

def reload_reports(
    store: TableStore,
    export: DataFrame,
    normalize: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
    name: str,
) -> tuple[PublishedTable, PublishedTable]:
    """Fully replace a monthly report table and its quarantine.

    Both are written before either becomes visible. If a write fails, the
    previously published tables stay current.
    """
    store.create_namespace()
    good, bad = normalize(export)
    table, quarantine = store.write(good, name), store.write(bad, f"{name}_quarantine")
    store.record(table, quarantine)
    return table, quarantine


def load_driver_reports(spark: SparkSession, folder: str) -> DataFrame:
    store = raw_store(spark)
    table, _ = reload_reports(store, Landing(spark, folder).driver_export(), normalize_drivers, "drivers")
    return store.read_version(table)


def load_vehicle_reports(spark: SparkSession, folder: str) -> DataFrame:
    store = raw_store(spark)
    table, _ = reload_reports(store, Landing(spark, folder).vehicle_export(), normalize_vehicles, "vehicles")
    return store.read_version(table)


def _load_all(store: TableStore, land: Landing) -> dict[str, tuple[PublishedTable, PublishedTable | None]]:
    """Load the trip, driver and vehicle exports; the last two come with their quarantine."""
    declare_tables(store.spark, store)
    return {
        "trips": (publish_trips(store, land.trips(), note="load:" + land.files_id("trips")), None),
        "drivers": reload_reports(store, land.driver_export(), normalize_drivers, "drivers"),
        "vehicles": reload_reports(store, land.vehicle_export(), normalize_vehicles, "vehicles"),
    }


def initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load trips, drivers and vehicles; report rows stored and quarantined per table."""
    loaded = _load_all(raw_store(spark), Landing(spark, folder))
    rows = [(name, table.rows, bad.rows if bad else 0) for name, (table, bad) in loaded.items()]
    return _report(spark, rows, "table_name string, rows long, quarantined long")


def load_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Load trips, drivers and vehicles into their tables and read the trips back."""
    store = raw_store(spark)
    trips, _ = _load_all(store, Landing(spark, folder))["trips"]
    return read_trips(store, trips)


def quarterly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh trips from the cutoff by ``trip_id`` and fully reload drivers and vehicles."""
    store = raw_store(spark)
    land = Landing(spark, folder)
    trips, cutoff = load_and_refresh(store, land)
    drv, _ = reload_reports(store, land.driver_export(), normalize_drivers, "drivers")
    veh, _ = reload_reports(store, land.vehicle_export(), normalize_vehicles, "vehicles")
    return _report(
        spark,
        [("trips", trips.rows, cutoff), ("drivers", drv.rows, None), ("vehicles", veh.rows, None)],
        "table_name string, rows long, cutoff date",
    )


# Zones and census ------------------------------------------------------------------

def _publish_and_read(store: TableStore, df: DataFrame, name: str) -> DataFrame:
    store.create_namespace()
    return store.read_version(store.publish(df, name))


def load_community_areas(spark: SparkSession, folder: str) -> DataFrame:
    return _publish_and_read(raw_store(spark), Landing(spark, folder).community_areas(), "spatial_community_areas")


def load_census_tracts(spark: SparkSession, folder: str) -> DataFrame:
    return _publish_and_read(raw_store(spark), Landing(spark, folder).tracts(), "spatial_tracts")


def load_zip_areas(spark: SparkSession, folder: str) -> DataFrame:
    return _publish_and_read(raw_store(spark), Landing(spark, folder).zip_areas(), "spatial_zip_codes")


def load_zip_covid(spark: SparkSession, folder: str) -> DataFrame:
    return _publish_and_read(raw_store(spark), clean_names(Landing(spark, folder).zip_covid()), "zip_codes_covid")


def _profiles(land: Landing) -> DataFrame:
    return acs_profiles(land.acs_estimates(), acs_variable_catalog(land.acs_variables()), land.city_tract_ids())


def load_acs_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return _publish_and_read(raw_store(spark), _profiles(Landing(spark, folder)), "acs_data_profiles")


def spatial_import(spark: SparkSession, folder: str) -> DataFrame:
    """Write the boundary, census and case-count tables; report rows per table."""
    store = raw_store(spark)
    store.create_namespace()
    land = Landing(spark, folder)
    tables = {
        "spatial_community_areas": land.community_areas(),
        "spatial_tracts": land.tracts(),
        "acs_data_profiles": _profiles(land),
        "spatial_zip_codes": land.zip_areas(),
        "zip_codes_covid": clean_names(land.zip_covid()),
    }
    rows = [(name, table.rows) for name, table in store.publish_many(tables).items()]
    return _report(spark, rows, "table_name string, rows long")


# Analysis tables --------------------------------------------------------------------

def driver_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Tag driver reports with event group, year and tenure, stored as the analysis drivers table."""
    tagged = drivers.driver_tenure(Landing(spark, folder).drivers(), DEFAULT_STUDY)
    return _publish_and_read(analysis_store(spark), tagged, "drivers")


def study_tables(base: DataFrame, publish: Callable[[DataFrame, str], DataFrame], study: Study) -> dict:
    """The analysis tables derived from a (stored) study base.

    ``publish`` stores those that others are summed from and reads them back.
    """
    valid = valid_trips(base, study)
    hours = publish(flows.hourly_pickups_by_area(base), "hourly_trips_by_pickup_community_area")
    daily = publish(volumes.daily_trips_from_hours(hours), "daily_trips")
    return {
        "monthly_trips": volumes.monthly_trips(daily),
        "hourly_trips": volumes.hourly_trips_from_hours(hours),
        "tnp_daily_activity": activity.daily_activity(valid),
        "tnp_monthly_activity": activity.monthly_activity(valid),
        "tnp_trip_chars": activity.trip_characteristics(valid),
        "tnp_fares": activity.fare_histogram(valid),
        "pickup_tracts_comp": flows.pickups_by_tract(base),
        "dropoff_tracts_comp": flows.dropoffs_by_tract(base),
        "trip_patterns_tracts_comp": flows.od_by_tract(base),
        "hourly_trips_by_dropoff_community_area": flows.hourly_dropoffs_by_area(base),
        "trip_patterns_cca_comp": flows.od_by_area(base, study),
    }


def build_study_tables(spark: SparkSession, folder: str | Landing, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Rebuild the 15 analysis tables; the study base is written once and every table reads it back.

    Writing the base cuts the lineage to the raw trips: each later table scans
    the (much smaller) stored base instead of re-filtering the export.
    """
    store = analysis_store(spark)
    store.create_namespace()
    land = landing(spark, folder)
    counts: list[tuple[str, int]] = []

    def publish(df: DataFrame, name: str) -> DataFrame:
        table = store.publish(df, name)
        counts.append((name, table.rows))
        return store.read_version(table)

    tables = study_tables(publish(land.study_trips(study), "base_ytd"), publish, study)
    tables["drivers"] = drivers.driver_tenure(land.drivers(), study)
    for name, table in store.publish_many(tables).items():
        counts.append((name, table.rows))
    return _report(spark, counts, "table_name string, rows long")

