"""Hand-worked cases of the impact report, the trait correlations and the monthly balance; all values are made up."""

import datetime as dt

import pytest
from ridelens.operators.impact import impact_report
from ridelens.operators.volumes import monthly_supply_and_demand, period_change
from ridelens.plans import impact, jobs, reports
from ridelens.sources.schemas import CENSUS_TRACTS, COMMUNITY_AREAS, DRIVER_EXPORT, DRIVERS, TRIP_EXPORT, VEHICLES
from tests.builders import trips, ts

INF, NAN = float("inf"), float("nan")


def test_months_of_one_source_only(spark):
    day = lambda m: dt.date(2020, m, 1)
    report = lambda schema, m, n: tuple({"month_reported": m, "number_of_trips": n}.get(f) for f in schema.fieldNames())
    rides = trips(spark, [{"trip_start": ts("2020-01-31 23:45")}, {"trip_start": ts("2020-01-01 00:00")}, {"trip_start": None}])
    drivers = [(day(1), 5), (day(1), 5), (day(1), None), (day(2), 0), (None, 3)]
    vehicles = [(day(3), 4), (day(3), None)]
    got = monthly_supply_and_demand(
        rides,
        spark.createDataFrame([report(DRIVERS, *r) for r in drivers], DRIVERS),
        spark.createDataFrame([report(VEHICLES, *r) for r in vehicles], VEHICLES),
    )
    assert sorted(map(tuple, got.collect())) == [
        (day(1), 2, 2, 10, 5.0, None, None, None),
        (day(2), None, 0, 0, None, None, None, None),
        (day(3), None, None, None, None, 1, 4, 4.0),
    ]


def test_a_period_without_trips_keeps_its_row(spark):
    schema = "date date, trips long, year int, date_x date"
    one = [(dt.date(2019, 1, 2), 7, 2019, dt.date(2000, 1, 2))]
    got = {r.period: tuple(r)[1:] for r in period_change(spark.createDataFrame(one, schema)).collect()}
    assert got == {
        "Pre-COVID (1/1-3/20)": (7, None, None, None),
        "Post-COVID (3/21-12/31)": (None, None, None, None),
        "Total": (7, None, None, None),
    }
    assert period_change(spark.createDataFrame([], schema)).count() == 3


def test_impact_report_of_an_empty_landing(spark, tmp_path):
    for name, schema in {
        "trips": TRIP_EXPORT,
        "driver_reports": DRIVER_EXPORT,
        "census_tracts": CENSUS_TRACTS,
        "community_areas": COMMUNITY_AREAS,
    }.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = impact.impact_report(spark, str(tmp_path)).collect()
    assert len(got) == len({(r.figure, r.covid_group) for r in got}) == 15
    assert all(v is None for r in got for v in tuple(r)[2:])


def test_a_share_is_0_where_only_other_labels_occur(spark):
    frame = lambda rows, schema: spark.createDataFrame(rows, f"covid_group string, year int, {schema}")
    month = "trips int, driver_tenure string, month_reported date, city string, state string"
    got = impact_report(
        frame([("Pre-COVID", 2019, 1)] * 3, "x int"),
        frame([("Pre-COVID", 2019, 2.0, 90.0, 8.0), ("Pre-COVID", 2020, 3.0, 60.0, 0.0)], "trip_miles double, trip_seconds double, fare double"),
        frame([("Pre-COVID", 2019, "other", 4)], "airports string, trips long"),
        frame([("Pre-COVID", 2019, 0.5), ("Post-COVID", 2020, 0.25)], "trips_pct double"),
        frame([("Post-COVID", 2020, 9, "0-3 months", None, None, None)], month),
    )
    got = {(r.figure, r.covid_group): tuple(r)[2:] for r in got.collect()}
    assert got["trips", "Pre-COVID"] == (3.0, None, None, None)
    assert got["miles", "Pre-COVID"] == (2.0, 3.0, 1.0, 0.5)
    assert got["minutes", "Pre-COVID"] == (1.5, 1.0, -0.5, pytest.approx(-1 / 3))
    assert got["airport_share", "Pre-COVID"] == (0.0, None, None, None)
    assert got["inactive_share", "Post-COVID"] == got["over_a_year_share", "Post-COVID"] == (None, 0.0, None, None)
    assert got["top_areas_share", "Post-COVID"] == (None, 0.25, None, None)
    assert ("top_areas_share", "Pre-COVID") not in got


def test_stored_trips_stay_readable_by_name(spark, data_root):
    jobs.load_trips(spark, f"{data_root}/sf0.001")
    before = spark.table("rideshare.trips").count()
    assert before == reports.landing(spark, f"{data_root}/sf0.001").trips().count()
    table, _ = jobs.load_and_refresh(jobs.raw_store(spark), jobs.Landing(spark, f"{data_root}/sf0.001"))
    assert spark.sql("SELECT COUNT(*) FROM rideshare.trips").first()[0] == table.rows > before
