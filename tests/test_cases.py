"""Hand-worked cases for the semantic edge cases of each operator."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from ridelens.operators import activity, airport, drivers, flows, geometry, ingest, volumes
from ridelens.operators.periods import study_trips, valid_trips
from tests.builders import trips, ts


def test_study_periods_end_at_midnight(spark):
    df = trips(
        spark,
        [
            {"trip_id": "a", "trip_start": ts("2019-03-20 23:45:00")},
            {"trip_id": "b", "trip_start": ts("2019-03-21 00:00:00")},
            {"trip_id": "c", "trip_start": ts("2019-12-31 00:00:00")},
            {"trip_id": "d", "trip_start": ts("2019-12-31 00:15:00")},
            {"trip_id": "e", "trip_start": None},
        ],
    )
    got = {r.trip_id: r.covid_group for r in study_trips(df).collect()}
    assert got == {"a": "Pre-COVID", "b": "Post-COVID", "c": "Post-COVID"}


def test_valid_bounds_are_inclusive(spark):
    rows = [{"trip_start": ts("2019-05-01 10:00:00"), "fare": Decimal(f), "trip_total": Decimal("10")} for f in
            ("0", "1", "1000", "1000.01")]
    rows += [{"trip_start": ts("2019-05-01 10:00:00"), "trip_seconds": s} for s in (29, 30, 21600, 21601)]
    df = valid_trips(study_trips(trips(spark, rows, valid=True)))
    fares = sorted(r.fare for r in df.filter(F.col("trip_seconds") == 600).collect())
    seconds = sorted(r.trip_seconds for r in df.filter(F.col("fare") == Decimal("10.00")).collect())
    assert fares == [Decimal("1.00"), Decimal("1000.00")]
    assert seconds == [30, 21600]


def test_null_bound_drops_trip(spark):
    df = trips(spark, [{"trip_start": ts("2019-05-01 10:00:00"), "trip_miles": None}], valid=True)
    assert valid_trips(study_trips(df)).count() == 0


def test_monthly_counts_days_with_trips(spark):
    starts = ["2020-02-01 08:00:00"] * 3 + ["2020-02-10 09:00:00"]
    base = study_trips(trips(spark, [{"trip_start": ts(s)} for s in starts]))
    row = volumes.monthly_trips(volumes.daily_trips(base)).collect()[0]
    assert (row.month, row.trips, row.days, row.trips_per_day) == (dt.date(2020, 2, 29), 4, 2, 2.0)


def test_hourly_trips_sunday_is_zero_and_areas_merge(spark):
    rows = [
        {"trip_start": ts("2020-03-22 10:00:00"), "pickup_community_area": 1},
        {"trip_start": ts("2020-03-22 10:00:00"), "pickup_community_area": 2},
    ]
    out = volumes.hourly_trips(study_trips(trips(spark, rows))).collect()
    assert [(r.day_of_week, r.hour_of_day, r.trips) for r in out] == [(0, 10, 2)]


def _drivers(spark, rows):
    schema = StructType(
        [
            StructField("month_reported", DateType()),
            StructField("driver_start_month", DateType()),
            StructField("city", StringType()),
            StructField("state", StringType()),
            StructField("zip", StringType()),
            StructField("number_of_trips", IntegerType()),
            StructField("multiple_tnps", StringType()),
        ]
    )
    return spark.createDataFrame([r + (None,) * (7 - len(r)) for r in rows], schema).withColumn(
        "multiple_tnps", F.lit(None).cast("boolean")
    )


def test_tenure_classes(spark):
    reported = dt.date(2020, 6, 1)
    starts = [dt.date(2020, 7, 1), dt.date(2020, 3, 1), dt.date(2020, 2, 1), dt.date(2019, 7, 1),
              dt.date(2019, 6, 1), None]
    tagged = drivers.driver_tenure(_drivers(spark, [(reported, s) for s in starts]))
    got = [r.driver_tenure for r in tagged.collect()]
    assert got == ["0-3 months", "0-3 months", "3-12 months", "3-12 months", "Over a Year", None]


def test_driver_groups_by_report_month(spark):
    tagged = drivers.driver_tenure(
        _drivers(spark, [(dt.date(2020, 3, 1),), (dt.date(2020, 4, 1),), (dt.date(2021, 6, 1),)])
    )
    assert [r.covid_group for r in tagged.collect()] == ["Pre-COVID", "Post-COVID", "Pre-COVID"]
    assert drivers.driver_months(tagged).count() == 2


def test_area_od_drops_null_tract(spark):
    rows = [
        {"trip_start": ts("2019-05-01 10:00:00"), "pickup_community_area": 1, "dropoff_community_area": 2,
         "pickup_census_tract": None, "dropoff_census_tract": "17031010100"},
        {"trip_start": ts("2019-05-01 10:00:00"), "pickup_community_area": 1, "dropoff_community_area": 2,
         "pickup_census_tract": "17031980000", "dropoff_census_tract": "17031010100"},
        {"trip_start": ts("2019-05-01 10:00:00"), "pickup_community_area": 1, "dropoff_community_area": 2,
         "pickup_census_tract": "17031010200", "dropoff_census_tract": "17031010100"},
    ]
    out = flows.od_by_area(study_trips(trips(spark, rows))).collect()
    assert [r.trips for r in out] == [1]


def test_upsert_keeps_null_ids_and_batch_repeats(spark):
    stored = trips(spark, [{"trip_id": "a", "fare": Decimal("1")}, {"trip_id": "b", "fare": Decimal("1")},
                           {"trip_id": None, "fare": Decimal("1")}])
    batch = trips(spark, [{"trip_id": "b", "fare": Decimal("2")}, {"trip_id": "b", "fare": Decimal("3")},
                          {"trip_id": "c", "fare": Decimal("2")}, {"trip_id": None, "fare": Decimal("2")}])
    out = sorted(((r.trip_id or ""), r.fare) for r in ingest.upsert_trips(stored, batch).collect())
    assert out == [("", Decimal("1.00")), ("", Decimal("2.00")), ("a", Decimal("1.00")), ("b", Decimal("2.00")),
                   ("b", Decimal("3.00")), ("c", Decimal("2.00"))]


def test_replaying_batch_without_null_ids_changes_nothing(spark):
    stored = trips(spark, [{"trip_id": "a"}, {"trip_id": "b"}, {"trip_id": None}])
    batch = trips(spark, [{"trip_id": "b", "fare": Decimal("5")}, {"trip_id": "c"}])
    once = ingest.upsert_trips(stored, batch)
    twice = ingest.upsert_trips(once, batch)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_refresh_cutoff(spark):
    df = trips(spark, [{"trip_start": ts("2020-03-10 18:00:00")}, {"trip_start": ts("2020-03-01 08:00:00")},
                       {"trip_start": None}])
    assert ingest.refresh_cutoff(df).first().cutoff == dt.date(2020, 3, 8)
    assert ingest.refresh_cutoff(trips(spark, [{"trip_start": None}])).first().cutoff is None


def test_refresh_batch_without_cutoff_is_full_load(spark):
    export = trips(spark, [{"trip_start": ts("2018-01-01 00:00:00")}, {"trip_start": None}])
    assert ingest.refresh_batch(export, None).count() == 2
    assert ingest.refresh_batch(export, dt.date(2017, 12, 31)).count() == 1


def test_dropoff_year_comes_from_trip_end(spark):
    df = trips(spark, [{"trip_start": ts("2019-12-31 00:00:00"), "trip_end": ts("2020-01-01 00:15:00"),
                        "dropoff_census_tract": "17031010100"}])
    row = flows.dropoffs_by_tract(study_trips(df)).first()
    assert (row.year, row.covid_group) == (2020, "Post-COVID")


def test_hub_to_hub_trip(spark):
    df = trips(spark, [{"trip_start": ts("2020-06-01 10:00:00"), "pickup_census_tract": "17031980000",
                        "dropoff_census_tract": "17031980000"}])
    row = airport.airport_rolling_trips(airport.airport_daily_trips(df, "17031980000")).first()
    assert (row.total_trips, row.total, row.avg_last30_total_trips) == (1, 2, 2.0)


def test_rolling_frame_counts_rows(spark):
    daily = spark.createDataFrame(
        [(dt.date(2020, 1, 1) + dt.timedelta(days=2 * i), i, 0, i) for i in range(40)],
        "date date, pickup_trips long, dropoff_trips long, total_trips long",
    )
    rows = airport.airport_rolling_trips(daily).orderBy("date").collect()
    assert rows[0].avg_last30_total_trips == 0.0
    assert rows[39].avg_last30_total_trips == pytest.approx(sum(range(10, 40)) / 30)


def test_fare_tail_compares_counts_exactly(spark):
    hist = spark.createDataFrame(
        [("Pre-COVID", 2019, Decimal(f), n) for f, n in (("5", 90), ("10", 5), ("15", 5))],
        "covid_group string, year int, fare decimal(12,2), trips long",
    )
    assert activity.fare_tail(hist).first().fare == Decimal("5.00")
    cdf = activity.fare_cdf(hist).orderBy("fare").collect()
    assert cdf[-1].trips_pct_agg == 1.0


def test_fare_tail_drops_group_reaching_share_at_first_fare(spark):
    hist = spark.createDataFrame([("Pre-COVID", 2019, Decimal("5"), 100)],
                                 "covid_group string, year int, fare decimal(12,2), trips long")
    assert activity.fare_tail(hist).count() == 0


def _lines(spark, rows):
    return spark.createDataFrame(
        rows, "year int, covid_group string, pickup_community_area int, dropoff_community_area int, trips long"
    )


def test_flow_widths_and_weights(spark):
    lines = _lines(spark, [(2020, "Post-COVID", 1, i, t) for i, t in ((2, 10), (3, 20), (4, 40))])
    lwd = {r.trips: r.lwd for r in geometry.flow_line_widths(lines).collect()}
    assert lwd == {10: 0.0, 20: 1.0, 40: 3.0}
    alpha = {r.trips: r.alpha for r in geometry.flow_weights(lines).collect()}
    assert alpha[10] == pytest.approx(0.001) and alpha[20] == pytest.approx(0.334) and alpha[40] == pytest.approx(1.0)


def test_flow_weights_constant_trips(spark):
    lines = _lines(spark, [(2020, "Post-COVID", 1, 2, 7), (2020, "Post-COVID", 2, 1, 7), (2019, "Post-COVID", 1, 2, 21)])
    rows = geometry.flow_weights(lines).collect()
    assert {r.alpha for r in rows} == {0.5005}
    assert rows[0].lwd == pytest.approx(5 * 7 / (35 / 3))
    widths = {r.lwd for r in geometry.flow_line_widths(lines.filter("year = 2020")).collect()}
    assert widths == {1.5}


def _profiles(spark, estimates):
    rows = [("g1", "tract", "S2401", f"S2401_C01_{code}", "label", est, None) for code, est in estimates]
    return spark.createDataFrame(
        rows, "GEOID string, NAME string, table_name string, variable string, label string, estimate double, moe double"
    )


def test_centroid_with_hole(spark):
    outer = [[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]]
    hole = [[1.0, 1.0], [1.0, 2.0], [2.0, 2.0], [2.0, 1.0], [1.0, 1.0]]
    zones = spark.createDataFrame([(1, [[outer, hole]])], "comm_area_n int, geometry array<array<array<array<double>>>>")
    row = geometry.zone_centroids(zones).first()
    assert row.centroid_lon == pytest.approx(61 / 30) and row.centroid_lat == pytest.approx(61 / 30)


def test_centroid_of_two_parts_with_collinear_vertices(spark):
    a = [[0.0, 0.0], [1.0, 0.0], [2.0, 0.0], [2.0, 2.0], [0.0, 2.0]]
    b = [[4.0, 0.0], [4.0, 1.0], [5.0, 1.0], [5.0, 0.0], [4.0, 0.0]]
    zones = spark.createDataFrame([(1, [[a], [b]])], "comm_area_n int, geometry array<array<array<array<double>>>>")
    row = geometry.zone_centroids(zones).first()
    assert row.centroid_lon == pytest.approx(1.7) and row.centroid_lat == pytest.approx(0.9)


def test_means_and_null_change_pct(spark):
    rows = [{"trip_start": ts("2019-05-01 10:00:00"), "trip_miles": m} for m in (0.0, 0.0)]
    rows += [{"trip_start": ts("2020-05-01 10:00:00"), "trip_miles": m} for m in (1.0, 1.0, 2.0)]
    chars = activity.trip_characteristics(valid_trips(study_trips(trips(spark, rows, valid=True))))
    row = activity.distance_change(chars).first()
    assert row.miles_2019 == 0.0 and row.miles_2020 == 4 / 3 and row.change_pct is None


def test_hour_truncation_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        df = trips(spark, [{"trip_start": ts("2020-03-08 02:15:00")}])
        row = flows.hourly_pickups_by_area(study_trips(df)).first()
        assert row.pickup_hour == dt.datetime(2020, 3, 8, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_residence_classes(spark):
    schema = "covid_group string, year int, driver_tenure string, month_reported date, city string, state string, trips int"
    rows = [("Post-COVID", 2020, None, dt.date(2020, 5, 1), c, s, 1)
            for c, s in (("Chicago", "IN"), (None, "IL"), ("Dunewood", "IN"), (None, None))]
    out = {r.driver_license: r.drivers for r in drivers.residence_share(spark.createDataFrame(rows, schema)).collect()}
    assert out == {"Chicago": 1, "Illinois": 1, "Neighboring States (IN, WI)": 1, "Other": 1}


def test_crosstab_margins(spark):
    split = spark.createDataFrame(
        [("Pre-COVID", 2019, flows.INTRA_TRACT, 1), ("Pre-COVID", 2019, flows.INTER_TRACT, 3),
         ("Post-COVID", 2020, flows.INTER_TRACT, 4)],
        "covid_group string, year int, intra_inter string, trips long",
    )
    cells = {(r.label, r.column): (r.trips, r.share) for r in flows.intra_inter_tract_crosstab(split).collect()}
    assert len(cells) == 15
    assert cells[(flows.INTRA_TRACT, "2019_Pre-COVID")] == (1, 0.25)
    assert cells[("Total", "Total")] == (8, 1.0)
    assert cells[(flows.INTRA_TRACT, "2020_Pre-COVID")] == (0, None)
    assert cells[(flows.INTER_TRACT, "Total")] == (7, 0.875)


def test_period_change_total_row(spark):
    aligned = spark.createDataFrame(
        [(dt.date(2019, 2, 1), 5, 2019, 32, "Fri", dt.date(2000, 2, 1)),
         (dt.date(2020, 2, 1), 2, 2020, 32, "Sat", dt.date(2000, 2, 1)),
         (dt.date(2020, 4, 1), 3, 2020, 92, "Wed", dt.date(2000, 4, 1))],
        "date date, trips long, year int, day int, weekday string, date_x date",
    )
    rows = {r.period: r for r in volumes.period_change(aligned).collect()}
    assert rows["Total"].trips_2019 == 5 and rows["Total"].trips_2020 == 5 and rows["Total"].change_pct == 0.0
    assert rows["Post-COVID (3/21-12/31)"].trips_2019 is None
    assert rows["Pre-COVID (1/1-3/20)"].change == -3


def test_trip_characteristics_table_text(spark):
    chars = spark.createDataFrame(
        [
            ("Pre-COVID", 2019, 3, 600.0, 1234.56, 10.5),
            ("Pre-COVID", 2020, 3, 900.0, 1000.0, 10.25),
            ("Post-COVID", 2019, 1, 60.0, 2.0, 0.0),
        ],
        "covid_group string, year int, trips long, trip_seconds double, trip_miles double, fare double",
    )
    rows = [tuple(r) for r in activity.trip_characteristics_table(chars).collect()]
    assert [r[:2] for r in rows] == [
        ("Average Trip Distance (Mi.)", "Pre-COVID"),
        ("Average Trip Distance (Mi.)", "Post-COVID"),
        ("Average Trip Duration (Min.)", "Pre-COVID"),
        ("Average Trip Duration (Min.)", "Post-COVID"),
        ("Average Trip Fare ($)", "Pre-COVID"),
        ("Average Trip Fare ($)", "Post-COVID"),
    ]
    by_key = {r[:2]: r[6:] for r in rows}
    assert by_key[("Average Trip Distance (Mi.)", "Pre-COVID")] == ("1,234.6", "1,000.0", "-234.6", "-19.0%")
    assert by_key[("Average Trip Duration (Min.)", "Pre-COVID")] == ("10.0", "15.0", "5.0", "50.0%")
    assert by_key[("Average Trip Fare ($)", "Pre-COVID")] == ("$10.50", "$10.25", "-$0.25", "-2.4%")
    # No later year: the later value, the change and its share are all missing; a zero fare has no share.
    assert by_key[("Average Trip Fare ($)", "Post-COVID")] == ("$0.00", None, None, None)


def test_zip_weekly_cases_merges_boundaries_and_counts_copies_once(spark):
    from ridelens.operators.zones import zip_boundaries, zip_weekly_cases

    square = [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]]
    island = [[[[5.0, 5.0], [6.0, 5.0], [6.0, 6.0], [5.0, 5.0]]]]
    # Made-up boundary records: ZIP 1 in two records (given out of order, one repeated), ZIP 2 in one.
    areas = spark.createDataFrame(
        [("1", 20, island), ("1", 10, square), ("1", 20, island), ("2", 30, square)],
        "zip string, objectid long, geometry array<array<array<array<double>>>>",
    )
    cols = (
        "zip_code string, week_number int, week_start string, week_end string, cases_weekly int, "
        "cases_cumulative int, case_rate_weekly double, tests_weekly int, percent_tested_positive_weekly double, "
        "deaths_weekly int, population int, row_id string, zip_code_location string"
    )
    # Made-up weekly counts: a copied row, an unknown ZIP, a malformed date and point.
    week = ("1", 10, "03/01/2020", "03/07/2020", 5, 5, 1.0, 50, 0.1, 0, 1000, "1-2020-10", "POINT (-87.5 41.75)")
    cases = spark.createDataFrame(
        [
            week,
            week,
            ("Unknown", 10, "03/01/2020", "03/07/2020", 2, 2, None, None, None, None, None, "U-2020-10", None),
            ("2", 11, "2020-03-08", "03/14/2020", None, 0, None, 3, None, None, 10, "2-2020-11", "POINT (x y)"),
        ],
        cols,
    )
    result = zip_weekly_cases(cases, zip_boundaries(areas))
    rows = {f"{r['zip_code']}-{r['week_number']}": r for r in result.collect()}
    assert len(rows) == 3
    one = rows["1-10"]
    assert (one["boundary_records"], one["geometry"]) == (2, square + island)
    assert (one["week_start"], one["week_end"]) == (dt.date(2020, 3, 1), dt.date(2020, 3, 7))
    assert (one["lon"], one["lat"], one["cases_weekly"]) == (-87.5, 41.75, 5)
    unknown = rows["Unknown-10"]
    assert (unknown["boundary_records"], unknown["geometry"], unknown["lon"]) == (0, None, None)
    two = rows["2-11"]
    assert (two["week_start"], two["week_end"], two["lon"], two["boundary_records"]) == (
        None, dt.date(2020, 3, 14), None, 1)


def test_active_driver_change_averages_active_months(spark):
    months = spark.createDataFrame(
        [
            ("Pre-COVID", 2019, dt.date(2019, 1, 1), 5),
            ("Pre-COVID", 2019, dt.date(2019, 1, 1), 1),
            ("Pre-COVID", 2019, dt.date(2019, 2, 1), 2),
            ("Pre-COVID", 2019, dt.date(2019, 3, 1), 0),
            ("Pre-COVID", 2020, dt.date(2020, 1, 1), 3),
            ("Pre-COVID", 2020, dt.date(2020, 2, 1), None),
            ("Post-COVID", 2019, dt.date(2019, 4, 1), 1),
        ],
        "covid_group string, year int, month_reported date, trips int",
    )
    rows = {r["covid_group"]: tuple(r)[1:] for r in drivers.active_driver_change(months).collect()}
    # 2019 Pre: two active reports in January, one in February (March has none) -> 1.5 per month.
    assert rows["Pre-COVID"] == (1.5, 1.0, -0.5, -0.5 / 1.5)
    assert rows["Post-COVID"] == (1.0, None, None, None)


def test_tenure_share_counts_active_reports(spark):
    schema = "covid_group string, year int, driver_tenure string, month_reported date, city string, state string, trips int"
    rows = [("Pre-COVID", 2020, tenure, dt.date(2020, 2, 1), None, None, n)
            for tenure, n in (("new", 30), ("old", 50), ("old", 10), ("old", 10), ("old", 0), ("new", None), (None, 5))]
    out = drivers.tenure_share(spark.createDataFrame(rows, schema)).collect()
    assert {r.driver_tenure: (r.drivers, r.trips, r.drivers_pct, r.trips_pct) for r in out} == {
        "new": (1, 30, 0.25, 0.3),
        "old": (3, 70, 0.75, 0.7),
    }


def test_hour_profile_separates_weekends(spark):
    rows = [(2020, "Pre-COVID", hour, day, n) for hour, day, n in ((8, 1, 2), (8, 5, 1), (17, 3, 1), (8, 0, 1), (2, 6, 3))]
    hourly = spark.createDataFrame(rows, "year int, covid_group string, hour_of_day int, day_of_week int, trips long")
    out = {(r.day_type, r.hour_of_day): (r.trips, r.trips_pct) for r in volumes.hour_profile(hourly).collect()}
    assert out == {
        ("Weekday", 8): (3, 0.75),
        ("Weekday", 17): (1, 0.25),
        ("Weekend", 8): (1, 0.25),
        ("Weekend", 2): (3, 0.75),
    }


def test_weekday_share_splits_on_the_event_day(spark):
    # 20 March 2020 was a Friday, the event day after it a Saturday
    days = [(dt.date(2020, 3, 13), 1), (dt.date(2020, 3, 20), 2), (dt.date(2020, 3, 19), 1), (dt.date(2020, 3, 21), 5)]
    aligned = volumes.align_days(spark.createDataFrame(days, "date date, trips long"))
    out = {(r.covid_group, r.weekday[:3]): (r.trips, r.trips_pct) for r in volumes.weekday_share(aligned).collect()}
    assert out == {("Pre-COVID", "Fri"): (3, 0.75), ("Pre-COVID", "Thu"): (1, 0.25), ("Post-COVID", "Sat"): (5, 1.0)}


def test_airport_split_leaves_out_trips_within_a_tract_or_beyond_the_city(spark):
    ohare, midway = "17031980000", "17031980100"
    pairs = [(ohare, "a", 4), ("a", midway, 2), (ohare, midway, 1), ("a", "b", 8), ("a", "a", 16), ("a", "outside", 32)]
    od = spark.createDataFrame(
        [("Pre-COVID", 2020, *p) for p in pairs],
        "covid_group string, year int, pickup_census_tract string, dropoff_census_tract string, trips long",
    )
    city = spark.createDataFrame([(t,) for t in (ohare, midway, "a", "b", "b")], "GEOID string")
    out = {r.airports: r.trips for r in flows.airport_trip_split(od, city).collect()}
    assert out == {flows.AIRPORT_TRIP: 7, flows.OTHER_TRIP: 8}


def test_batch_id_equal_to_the_stand_in_of_a_null_id_replaces_nothing(spark):
    stored = trips(spark, [{"trip_id": None, "fare": Decimal(1)}, {"trip_id": "a"}, {"trip_id": "b"}])
    others = [c for c in stored.columns if c != "trip_id"]
    stand_in = stored.filter("trip_id IS NULL").select(F.xxhash64(*others).cast("string")).first()[0]
    kept = ingest.drop_replaced(stored, trips(spark, [{"trip_id": stand_in}, {"trip_id": "b"}, {"trip_id": None}]))
    assert sorted(r.trip_id or "" for r in kept.collect()) == ["", "a"]
