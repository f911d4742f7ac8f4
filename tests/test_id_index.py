"""The id index of stored trips; all trips are made up for the tests."""

import datetime as dt

from ridelens.plans import jobs
from ridelens.sources.id_index import months_holding
from ridelens.sources.tables import TableStore
from tests.builders import trips, ts


def _months(found) -> set:
    return {r.trip_month for r in found.collect()}


def test_refreshes_find_months_without_shuffling_stored_ids(spark, scratch_dir):
    store = TableStore(spark, scratch_dir, "indexed")
    rides = [{"trip_id": f"t{i}", "trip_start": ts(f"2020-{1 + i % 12:02}-05 10:00")} for i in range(600)]
    rides += [{"trip_id": None, "trip_start": ts("2020-01-05 10:00")}, {"trip_id": "no start", "trip_start": None}]
    loaded = jobs.publish_trips(store, trips(spark, rides))
    ids = spark.createDataFrame([("t1",), ("t14",), ("no start",), ("unknown",)], "trip_id string")
    assert _months(months_holding(store, loaded, ids)) == {dt.date(2020, 2, 1), dt.date(2020, 3, 1), None}

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = months_holding(store, loaded, ids)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") <= 1 and "SortMergeJoin" in plan  # only the batch is shuffled

    moved = [{"trip_id": "t1", "trip_start": ts("2020-12-30 10:00")}, {"trip_id": "new", "trip_start": ts("2021-01-02 10:00")}]
    first, _ = jobs.refresh_trips_table(store, trips(spark, moved), export_id="a", use_cutoff=False)
    again = [{"trip_id": "t1", "trip_start": ts("2021-02-01 10:00")}, {"trip_id": "new", "trip_start": None}]
    second, _ = jobs.refresh_trips_table(store, trips(spark, again), export_id="b", use_cutoff=False)
    assert _months(months_holding(store, second, ids)) >= {dt.date(2021, 2, 1), dt.date(2020, 3, 1), None}
    stored = {r.trip_id: r.trip_start for r in jobs.read_trips(store, second).filter("trip_id IN ('t1', 'new')").collect()}
    assert stored == {"t1": ts("2021-02-01 10:00"), "new": None}
    assert first.rows == second.rows == len(rides) + 1


def test_a_version_without_an_index_is_searched(spark, scratch_dir):
    store = TableStore(spark, scratch_dir, "searched")
    loaded = jobs.publish_trips(store, trips(spark, [{"trip_id": "a", "trip_start": ts("2020-01-05 10:00")}]))
    batch = trips(spark, [{"trip_id": "a", "trip_start": ts("2020-02-05 10:00")}])
    plain = jobs.upsert_by_month(store, loaded, batch)
    assert months_holding(store, plain, batch.select("trip_id")) is None
    table, _ = jobs.refresh_trips_table(store, batch, export_id="x", use_cutoff=False)
    assert [r.trip_start for r in jobs.read_trips(store, table).collect()] == [ts("2020-02-05 10:00")]
