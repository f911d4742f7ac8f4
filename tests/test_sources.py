"""Landed-file binding, the versioned table store and report quarantine."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ridelens.operators.drivers import driver_tenure
from ridelens.operators.ingest import normalize_drivers, normalize_trips, normalize_vehicles
from ridelens.operators.periods import study_trips
from ridelens.plans import reports
from ridelens.plans.jobs import (
    StoredTables,
    analysis_store,
    build_study_tables,
    load_and_refresh,
    month_layout,
    publish_trips,
    read_study_trips,
    read_trips,
    refresh_trips_table,
    reload_reports,
    upsert_by_month,
)
from ridelens.plans.landing import Landing
from ridelens.sources.landed import UnknownColumnError, read_export
from ridelens.sources.schemas import DRIVER_EXPORT, TRIP_EXPORT, TRIPS_BY_MONTH, VEHICLE_EXPORT
from ridelens.sources.tables import TableStore, checkpoint_root
from tests.builders import trips, ts

HEADER = ["trip_id", "trip_start_timestamp", "fare", "pickup_census_tract"]


def _write_csv(path, header, rows):
    with open(path, "w") as fh:
        fh.write(",".join(header) + "\n")
        for r in rows:
            fh.write(",".join(r) + "\n")


def test_csv_binds_by_header_name(spark, scratch_dir):
    rows = [("t1", "2020-01-01 10:00:00", "12.50", "17031010100"), ("t2", "2020-01-02 11:15:00", "", "")]
    a = os.path.join(scratch_dir, "a.csv")
    b = os.path.join(scratch_dir, "b.csv")
    _write_csv(a, HEADER, rows)
    order = [3, 0, 2, 1]
    _write_csv(b, [HEADER[i] for i in order], [tuple(r[i] for i in order) for r in rows])
    first = read_export(spark, a, TRIP_EXPORT, fmt="csv")
    second = read_export(spark, b, TRIP_EXPORT, fmt="csv")
    assert first.columns == TRIP_EXPORT.fieldNames()
    assert sorted(map(str, first.collect())) == sorted(map(str, second.collect()))
    row = normalize_trips(first).filter("trip_id = 't2'").first()
    assert row.fare is None and row.pickup_census_tract is None and row.trip_seconds is None


def test_unknown_column_fails_the_load(spark, scratch_dir):
    path = os.path.join(scratch_dir, "c.csv")
    _write_csv(path, HEADER + ["surprise"], [("t1", "2020-01-01 10:00:00", "1", "x", "y")])
    with pytest.raises(UnknownColumnError):
        read_export(spark, path, TRIP_EXPORT, fmt="csv")


def test_malformed_value_fails_the_load(spark, scratch_dir):
    path = os.path.join(scratch_dir, "d.csv")
    _write_csv(path, HEADER, [("t1", "2020-01-01 10:00:00", "not-a-number", "x")])
    with pytest.raises(PySparkException):
        read_export(spark, path, TRIP_EXPORT, fmt="csv").collect()


def test_malformed_month_goes_to_quarantine(spark):
    # Made-up driver reports; two carry malformed month texts.
    raw = spark.createDataFrame(
        [("2020-13", "2019-01", "X", "IL", "1", 1, False), ("2020/01", None, "X", "IL", "1", 1, False),
         ("2020-01", None, "X", "IL", "1", 1, False), (None, "2019-12", "X", "IL", "1", 1, False),
         ("2020-01", None, "X", "IL", "1", 1, False)],
        DRIVER_EXPORT,
    )
    good, bad = normalize_drivers(raw)
    assert good.count() == 3 and bad.count() == 2
    assert sorted(r.month_reported for r in bad.collect()) == ["2020-13", "2020/01"]


def test_store_publishes_versions_and_reads_newest(spark, scratch_dir):
    store = TableStore(spark, scratch_dir, "t", register=False)
    assert store.current("x") is None
    first = store.publish(spark.range(3), "x")
    second = store.publish(spark.range(5), "x")
    assert first.version < second.version
    assert store.read("x").count() == 5
    assert store.read_version(first).count() == 3


def test_unpublished_write_is_invisible(spark, scratch_dir):
    store = TableStore(spark, scratch_dir, "t", register=False)
    store.publish(spark.range(2), "x")
    # A write that stopped before publishing leaves data files but no log entry.
    spark.range(100).write.parquet(store.table_path("x") + "/data-99999999999999999999-partial")
    assert store.read("x").count() == 2


def test_month_layout_round_trip(spark, scratch_dir):
    store = TableStore(spark, scratch_dir, "t", register=False)
    df = trips(spark, [{"trip_id": "a", "trip_start": ts("2020-01-05 10:00:00")},
                       {"trip_id": "b", "trip_start": ts("2020-02-05 10:00:00")},
                       {"trip_id": "c", "trip_start": None}])
    table = publish_trips(store, df)
    back = store.read_version(table, TRIPS_BY_MONTH)
    assert back.count() == 3
    jan = back.filter("trip_month = DATE'2020-01-01'")
    assert [r.trip_id for r in jan.collect()] == ["a"]
    assert back.filter("trip_month IS NULL").count() == 1
    assert "trip_month" in month_layout(df).columns


def test_refresh_rerun_gives_same_table(spark, scratch_dir):
    store = TableStore(spark, scratch_dir, "t", register=False)
    stored = trips(spark, [{"trip_id": "a", "trip_start": ts("2020-03-10 18:00:00")},
                           {"trip_id": "b", "trip_start": ts("2020-03-01 08:00:00")}])
    export = trips(spark, [{"trip_id": "a", "trip_start": ts("2020-03-10 18:00:00")},
                           {"trip_id": None, "trip_start": ts("2020-03-09 08:00:00")},
                           {"trip_id": "b", "trip_start": ts("2020-03-01 08:00:00")}])
    publish_trips(store, stored)
    first, cutoff = refresh_trips_table(store, export, export_id="q1")
    second, _ = refresh_trips_table(store, export, export_id="q1")
    assert str(cutoff) == "2020-03-08"
    assert first.rows == second.rows == 3
    rows = sorted(str(r) for r in store.read_version(second).collect())
    assert rows == sorted(str(r) for r in store.read_version(first).collect())


def test_month_scoped_upsert_shares_untouched_months(spark, scratch_dir):
    store = TableStore(spark, scratch_dir, "t", register=False)
    stored = trips(spark, [{"trip_id": "a", "trip_start": ts("2020-01-05 10:00:00")},
                           {"trip_id": "b", "trip_start": ts("2020-02-05 10:00:00")},
                           {"trip_id": "c", "trip_start": ts("2020-03-05 10:00:00")},
                           {"trip_id": None, "trip_start": None}])
    base = publish_trips(store, stored)
    # "b" moves from February to April; February is left empty and dropped.
    batch = trips(spark, [{"trip_id": "b", "trip_start": ts("2020-04-01 09:00:00")}])
    new = upsert_by_month(store, base, batch)
    old_paths = {v: p for v, p, _ in base.partitions}
    new_paths = {v: p for v, p, _ in new.partitions}
    assert sorted(v for v in new_paths if v) == ["2020-01-01", "2020-03-01", "2020-04-01"]
    assert new_paths["2020-01-01"] == old_paths["2020-01-01"] and new_paths[None] == old_paths[None]
    rows = sorted((r.trip_id or "", str(r.trip_start)) for r in store.read_version(new).collect())
    assert rows == [("", "None"), ("a", "2020-01-05 10:00:00"), ("b", "2020-04-01 09:00:00"), ("c", "2020-03-05 10:00:00")]
    assert new.rows == 4


def _land(spark, folder, name, rows):
    """Lands a made-up trip export, replacing what stood at the path."""
    export = spark.createDataFrame(rows, "trip_id string, trip_start_timestamp timestamp_ntz")
    export.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def _ids(store):
    return sorted(r.trip_id for r in read_trips(store, store.current("trips")).collect())


def test_failed_refresh_leaves_stored_trips_unchanged(spark, scratch_dir):
    store = TableStore(spark, scratch_dir, "t", register=False)
    publish_trips(store, trips(spark, [{"trip_id": t, "trip_start": ts("2020-03-10 18:00:00")} for t in ("a", "q1")]))
    _land(spark, scratch_dir, "trips", [("a", ts("2020-03-10 18:00:00"))])
    broken = spark.createDataFrame([("b",)], "surprise string")
    broken.write.parquet(f"{scratch_dir}/trip_updates.parquet")
    with pytest.raises(UnknownColumnError):
        load_and_refresh(store, Landing(spark, scratch_dir))
    assert _ids(store) == ["a", "q1"]
    _land(spark, scratch_dir, "trip_updates", [("b", ts("2020-03-11 18:00:00"))])
    for _ in range(2):
        load_and_refresh(store, Landing(spark, scratch_dir))
        assert _ids(store) == ["a", "b"]


def test_two_quarters_landed_at_one_path_are_both_kept(spark, scratch_dir):
    store = TableStore(spark, scratch_dir, "t", register=False)
    land = Landing(spark, scratch_dir)
    publish_trips(store, trips(spark, [{"trip_id": "a", "trip_start": ts("2020-03-10 18:00:00")}]))
    for quarter in ("q1", "q2"):
        _land(spark, scratch_dir, "trip_updates", [(quarter, ts("2020-03-11 18:00:00")), (None, ts("2020-03-11 18:00:00"))])
        for _ in range(2):
            refresh_trips_table(store, land.trip_updates(), export_id=land.files_id("trip_updates"))
    found = [r.trip_id for r in read_trips(store, store.current("trips")).collect()]
    assert sorted(i or "" for i in found) == ["", "", "a", "q1", "q2"]


@pytest.mark.parametrize(("normalize", "schema"), [(normalize_drivers, DRIVER_EXPORT), (normalize_vehicles, VEHICLE_EXPORT)])
def test_failed_quarantine_write_leaves_reports_unchanged(spark, scratch_dir, normalize, schema):
    store = TableStore(spark, scratch_dir, "t", register=False)
    export = spark.createDataFrame([{"month_reported": "2020-01"}, {"month_reported": "2020-01\n"}], schema)
    table, quarantine = reload_reports(store, export, normalize, "reports")
    assert (table.rows, quarantine.rows) == (1, 1)

    def broken(rows):
        good, bad = normalize(rows)
        return good, bad.withColumn("stop", F.raise_error(F.lit("made-up write failure")))

    with pytest.raises(PySparkException):
        reload_reports(store, export.unionAll(export), broken, "reports")
    assert store.read("reports").count() == store.read("reports_quarantine").count() == 1


def test_study_trips_open_only_study_months(spark, scratch_dir):
    store = TableStore(spark, scratch_dir, "t", register=False)
    rows = trips(spark, [{"trip_id": d, "trip_start": ts(f"{d} 10:00:00")}
                         for d in ("2018-11-05", "2019-06-05", "2020-01-05", "2020-12-05", "2021-01-05")])
    table = publish_trips(store, rows)
    found = read_study_trips(store, table)
    assert sorted(map(str, found.collect())) == sorted(map(str, study_trips(rows).collect()))
    assert not any("2018-11" in f or "2021-01" in f for f in found.inputFiles())


def test_stored_trips_can_be_read_with_sql(spark, scratch_dir):
    store = TableStore(spark, scratch_dir, "sql_trips")
    base = publish_trips(store, trips(spark, [{"trip_id": "a", "trip_start": ts("2020-01-05 10:00:00")},
                                              {"trip_id": "b", "trip_start": ts("2020-02-05 10:00:00")},
                                              {"trip_id": "c", "trip_start": None}]))
    upsert_by_month(store, base, trips(spark, [{"trip_id": "b", "trip_start": ts("2020-04-01 09:00:00")}]))
    rows = spark.sql("SELECT trip_id, cast(trip_month AS string) m FROM sql_trips.trips ORDER BY trip_id").collect()
    assert [tuple(r) for r in rows] == [("a", "2020-01-01"), ("b", "2020-04-01"), ("c", None)]


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, folder):
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder


class _Session:
    """Just the two lookups ``checkpoint_root`` makes, without a running session."""

    def __init__(self, conf, runtime_folder):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(runtime_folder)


def test_checkpoint_root_prefers_setting_then_runtime_folder_then_warehouse():
    warehouse = {"spark.sql.warehouse.dir": "/shared/wh/"}
    configured = {**warehouse, "spark.checkpoint.dir": "/shared/ck/"}
    assert checkpoint_root(_Session(configured, "/shared/runtime")) == "/shared/ck"
    assert checkpoint_root(_Session(warehouse, "/shared/runtime/")) == "/shared/runtime"
    assert checkpoint_root(_Session(warehouse, None)) == "/shared/wh/_checkpoints"


def test_csv_files_of_one_folder_bind_each_by_its_own_header(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "trips.csv")
    os.mkdir(folder)
    _write_csv(f"{folder}/a b.csv", HEADER, [("t1", "2020-01-05T10:00:00.000", "12.50", "17031010100")])
    _write_csv(f"{folder}/b.csv", HEADER[::-1], [("17031010200", "7.25", "02/05/2020 01:15:00 PM", "t2")])
    store = TableStore(spark, scratch_dir, "t", register=False)
    land = Landing(spark, scratch_dir)
    publish_trips(store, land.trips(), note=land.files_id("trips"))
    rows = read_trips(store, store.current("trips")).orderBy("trip_id").collect()
    assert [(r.trip_id, r.trip_start, float(r.fare), r.pickup_census_tract) for r in rows] == [
        ("t1", ts("2020-01-05 10:00:00"), 12.5, "17031010100"),
        ("t2", ts("2020-02-05 13:15:00"), 7.25, "17031010200"),
    ]


@pytest.mark.parametrize("first", [True, False])
def test_unknown_column_in_any_parquet_file_fails_the_load(spark, scratch_dir, first):
    path = f"{scratch_dir}/trips.parquet"
    for known in (first, not first):
        names = "trip_id string" if known else "trip_id string, surprise string"
        row = ("t",) if known else ("t", "x")
        spark.createDataFrame([row], names).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(UnknownColumnError):
        Landing(spark, scratch_dir).trips()


def test_reports_from_stored_tables_equal_those_from_the_export(spark, scratch_dir, data_root):
    folder = f"{data_root}/sf0.001"
    store = TableStore(spark, scratch_dir, "t", register=False)
    land = Landing(spark, folder)
    publish_trips(store, land.trips())
    reload_reports(store, land.driver_export(), normalize_drivers, "drivers")
    stored = StoredTables(spark, folder, store)
    for report in (reports.study_trips, reports.period_change, reports.area_shares, reports.tenure_share):
        assert sorted(map(str, report(spark, stored).collect())) == sorted(map(str, report(spark, folder).collect()))
    months = {f.split("_part=")[1][:4] for f in reports.daily_trips(spark, stored).inputFiles()}
    assert months == {"2019", "2020"}


def test_study_tables_read_back_equal_their_reports(spark, data_root):
    folder = f"{data_root}/sf0.001"
    build_study_tables(spark, folder)
    expected = {
        "base_ytd": reports.study_trips,
        "daily_trips": reports.daily_trips,
        "monthly_trips": reports.monthly_trips,
        "hourly_trips": reports.hourly_trips,
        "tnp_daily_activity": reports.daily_activity,
        "tnp_monthly_activity": reports.monthly_activity,
        "tnp_trip_chars": reports.trip_characteristics,
        "tnp_fares": reports.fare_histogram,
        "pickup_tracts_comp": reports.pickups_by_tract,
        "dropoff_tracts_comp": reports.dropoffs_by_tract,
        "trip_patterns_tracts_comp": reports.od_by_tract,
        "hourly_trips_by_pickup_community_area": reports.hourly_pickups_by_area,
        "hourly_trips_by_dropoff_community_area": reports.hourly_dropoffs_by_area,
        "trip_patterns_cca_comp": reports.od_by_area,
    }
    store = analysis_store(spark)
    for name, report in expected.items():
        assert sorted(map(str, store.read(name).collect())) == sorted(map(str, report(spark, folder).collect())), name
    tagged = driver_tenure(Landing(spark, folder).drivers())
    assert sorted(map(str, store.read("drivers").collect())) == sorted(map(str, tagged.collect()))
