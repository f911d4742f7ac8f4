"""GeoJSON and CSV readers, the end-day option, presentation ordering and display formats."""

import json
import os

from pyspark.sql import functions as F

from ridelens.functions import format_count, format_dollars, format_percent, label_order
from ridelens.operators.compare import ordered
from ridelens.operators.geometry import zone_centroids
from ridelens.operators.periods import study_trips
from ridelens.operators.zones import normalize_community_areas
from ridelens.sources.landed import read_boundaries, read_csv_clean_names
from ridelens.study import Study
from tests.builders import trips, ts

# Made-up boundaries for the test: a square with a hole and a two-part zone.
FEATURES = [
    {"type": "Feature", "properties": {"area_numbe": "1", "community": "A", "area_num_1": "1"},
     "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]],
                                                      [[1, 1], [1, 2], [2, 2], [2, 1], [1, 1]]]}},
    {"type": "Feature", "properties": {"area_numbe": "2", "community": "B", "area_num_1": "2"},
     "geometry": {"type": "MultiPolygon", "coordinates": [[[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]],
                                                           [[[4, 0], [4, 1], [5, 1], [5, 0], [4, 0]]]]}},
]


def _areas(spark, df):
    return normalize_community_areas(
        df.withColumn("shape_area", F.lit(None).cast("double")).withColumn("shape_len", F.lit(None).cast("double"))
    )


def test_geojson_feature_collection(spark, scratch_dir):
    path = os.path.join(scratch_dir, "areas.geojson")
    with open(path, "w") as fh:
        json.dump({"type": "FeatureCollection", "features": FEATURES}, fh)
    cents = {r.comm_area_n: (r.centroid_lon, r.centroid_lat) for r in zone_centroids(_areas(spark, read_boundaries(spark, path))).collect()}
    assert abs(cents[1][0] - 61 / 30) < 1e-12 and abs(cents[1][1] - 61 / 30) < 1e-12
    assert abs(cents[2][0] - 1.7) < 1e-12 and abs(cents[2][1] - 0.9) < 1e-12


def test_geojson_one_feature_per_line(spark, scratch_dir):
    path = os.path.join(scratch_dir, "areas.jsonl")
    with open(path, "w") as fh:
        for f in FEATURES:
            fh.write(json.dumps(f) + "\n")
    df = read_boundaries(spark, path, feature_collection=False)
    assert df.count() == 2 and len(df.filter("area_numbe = '1'").first().geometry[0]) == 2


def test_csv_clean_names(spark, scratch_dir):
    path = os.path.join(scratch_dir, "cases.csv")
    with open(path, "w") as fh:
        fh.write("ZIP Code,Week Number,Cases - Weekly,caseRate\n60601,1,5,0.5\nUnknown,2,,1.5\n")
    df = read_csv_clean_names(spark, path)
    assert df.columns == ["zip_code", "week_number", "cases_weekly", "case_rate"]
    assert df.filter("zip_code = 'Unknown'").first().cases_weekly is None


def test_include_end_day(spark):
    df = trips(spark, [{"trip_id": "a", "trip_start": ts("2019-12-31 00:15:00")},
                       {"trip_id": "b", "trip_start": ts("2020-01-01 00:00:00")}])
    assert [r.trip_id for r in study_trips(df).collect()] == ["b"]
    whole_day = Study(include_end_day=True)
    got = {r.trip_id: r.covid_group for r in study_trips(df, whole_day).collect()}
    assert got == {"a": "Post-COVID", "b": "Pre-COVID"}


def test_ordered_uses_label_levels_then_nulls_last(spark):
    df = spark.createDataFrame([("Post-COVID", 2), ("Pre-COVID", 1), (None, 3), ("Pre-COVID", None)],
                               "covid_group string, n int")
    rows = ordered(df, ["covid_group", "n"], {"covid_group": ["Pre-COVID", "Post-COVID"]}).collect()
    assert [(r.covid_group, r.n) for r in rows] == [("Pre-COVID", 1), ("Pre-COVID", None), ("Post-COVID", 2), (None, 3)]
    assert [r.p for r in df.select(label_order(F.col("covid_group"), ["Pre-COVID"]).alias("p")).collect()] == [
        None, 1, None, 1]


def test_display_formats(spark):
    row = spark.createDataFrame([(-62000000, -0.555, 12.5)], "n long, share double, fare double").select(
        format_count(F.col("n")).alias("n"), format_percent(F.col("share")).alias("p"),
        format_dollars(F.col("fare")).alias("d")).first()
    assert (row.n, row.p, row.d) == ("-62,000,000", "-56%", "$12.50")
