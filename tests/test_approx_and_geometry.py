"""Jobs without exact reference SQL, checked against brute-force computations."""

import os

import numpy as np
from pyspark.sql import functions as F

from ridelens.operators.periods import study_trips, valid_trips
from ridelens.plans import reports
from ridelens.plans.landing import Landing


def test_approx_distinct_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    approx = {(r.covid_group, r.year): r for r in reports.approx_distinct_od_pairs(spark, folder).collect()}
    base = study_trips(Landing(spark, folder).trips()).dropna(subset=["pickup_census_tract", "dropoff_census_tract"])
    exact = base.groupBy("covid_group", "year").agg(
        F.countDistinct("pickup_census_tract", "dropoff_census_tract").alias("pairs"),
        F.countDistinct("pickup_census_tract").alias("tracts"),
    )
    rows = exact.collect()
    assert len(rows) == len(approx)
    for r in rows:
        got = approx[(r.covid_group, r.year)]
        assert abs(got.od_pairs - r.pairs) <= 0.05 * r.pairs
        assert abs(got.pickup_tracts - r.tracts) <= 0.05 * r.tracts


def test_approx_fare_quantiles_rank_bound(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    valid = valid_trips(study_trips(Landing(spark, folder).trips()))
    fares = {}
    for r in valid.select("covid_group", "year", "fare").collect():
        fares.setdefault((r.covid_group, r.year), []).append(float(r.fare))
    out = reports.approx_fare_quantiles(spark, folder).collect()
    assert len(out) == len(fares)
    for r in out:
        values = np.sort(np.array(fares[(r.covid_group, r.year)]))
        n = len(values)
        for q, got in ((0.5, r.fare_p50), (0.9, r.fare_p90), (0.95, r.fare_p95)):
            got = float(got)
            assert got in values
            lo = np.searchsorted(values, got, "left")
            hi = np.searchsorted(values, got, "right")
            # Some rank of this fare's rows lies within 0.01 n of q n.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_approx_worker_threshold_is_complete(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = reports.approx_worker_threshold(spark, folder).collect()
    shares = [r.essential_non_police_fire_pct for r in reports.tract_workers_on_map(spark, folder).collect()]
    values = np.sort(np.array([s for s in shares if s is not None]))
    threshold = rows[0].threshold
    n = len(values)
    rank = np.searchsorted(values, threshold, "left")
    assert abs(rank - 0.8 * (n - 1)) <= 0.01 * n + 1
    assert {r.GEOID for r in rows} == {
        r.GEOID for r in reports.tract_workers_on_map(spark, folder).collect()
        if r.essential_non_police_fire_pct is not None and r.essential_non_police_fire_pct >= threshold
    }


def test_preview_rows_come_from_input(spark, data_root):
    folder = os.path.join(data_root, "odd")
    preview = reports.trips_preview(spark, folder).collect()
    assert len(preview) == 100
    everything = {str(r) for r in Landing(spark, folder).trips().collect()}
    assert all(str(r) in everything for r in preview)


def _centroid(geometry):
    total_w = sx = sy = 0.0
    for polygon in geometry:
        for k, ring in enumerate(polygon):
            pts = np.array(ring, dtype=float)
            ox, oy = pts[0]
            x, y = pts[:, 0] - ox, pts[:, 1] - oy
            x1, y1 = np.roll(x, -1), np.roll(y, -1)
            cross = x * y1 - x1 * y
            a = cross.sum() / 2
            if a == 0:
                continue
            cx = ((x + x1) * cross).sum() / (6 * a) + ox
            cy = ((y + y1) * cross).sum() / (6 * a) + oy
            w = abs(a) * (1 if k == 0 else -1)
            total_w += w
            sx += w * cx
            sy += w * cy
    return sx / total_w, sy / total_w


def test_zone_centroids_match_direct_shoelace(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    areas = {r.comm_area_n: r.geometry for r in Landing(spark, folder).community_areas().collect()}
    got = reports.zone_centroids(spark, folder).collect()
    assert len(got) == len(areas)
    for r in got:
        lon, lat = _centroid(areas[r.comm_area_n])
        assert abs(r.centroid_lon - lon) < 1e-10 and abs(r.centroid_lat - lat) < 1e-10


def test_desire_lines_join_both_centroids(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lines = reports.area_desire_lines(spark, folder)
    cents = {r.comm_area_n: (r.centroid_lon, r.centroid_lat) for r in reports.zone_centroids(spark, folder).collect()}
    rows = lines.collect()
    assert rows and all(r.covid_group == "Post-COVID" for r in rows)
    for r in rows[:200]:
        assert r.pickup_community_area != r.dropoff_community_area
        assert (r.origin_lon, r.origin_lat) == cents[r.pickup_community_area]
        assert (r.dest_lon, r.dest_lat) == cents[r.dropoff_community_area]
        assert r.wkt.startswith("LINESTRING (")
    widths = reports.flow_line_widths(spark, folder)
    assert widths.count() == len(rows)
