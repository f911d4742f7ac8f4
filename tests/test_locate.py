"""Points in zones and pickups per ZIP and week; all zones, points and counts are made up for the tests."""

import datetime as dt
import random
from fractions import Fraction

from ridelens.operators.locate import zones_of_points
from ridelens.operators.zones import zip_trips_and_cases
from tests.builders import trips, ts

GEOMETRY = "array<array<array<array<double>>>>"


def _square(x: float, y: float, size: float) -> list:
    return [[x, y], [x + size, y], [x + size, y + size], [x, y + size]]


ZONES = [
    ("outer", [[_square(0, 0, 4), _square(1, 1, 2)]]),  # with a hole
    ("island", [[_square(1.5, 1.5, 1)]]),  # inside that hole
    ("right", [[[*_square(4, 0, 4), [4, 0]]]]),  # shares a border; its ring is closed
    ("slanted", [[[[0, 4], [4, 4], [1, 7.3]]], [[[5, 5], [9, 5], [9, 9], [7, 6]]]]),  # two parts, one not convex
    ("slanted", [[[[0, 4], [4, 4], [1, 7.3]]], [[[1, 5], [3, 5], [2, -0.5]]]]),  # more of it, with a copy and an overlap
]


def _floats(shape):
    return [_floats(s) for s in shape] if isinstance(shape, list) else float(shape)


ZONES = [(name, _floats(parts)) for name, parts in ZONES]


def _inside(x: float, y: float, part: list) -> bool:
    """Whether a point lies in a part or on its border, by exact fractions."""
    px, py, crossed = Fraction(str(x)), Fraction(str(y)), 0
    for ring in part:
        ring = [(Fraction(str(a)), Fraction(str(b))) for a, b in ring]
        for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1], strict=True):
            cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
            if cross == 0 and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by):
                return True
            if (ay > py) != (by > py) and px < ax + (py - ay) * (bx - ax) / (by - ay):
                crossed += 1
    return crossed % 2 == 1


def test_points_equal_brute_force(spark):
    random.seed(4)
    points = [(x / 4, y / 4) for x in range(-2, 38) for y in range(-4, 38)]
    points += [(round(random.uniform(-1, 10), 9), round(random.uniform(-1, 10), 9)) for _ in range(500)]
    points += [(2.5, 5.65), (1.0, 7.3), (2.5, 5.650000001), (-87.6, 41.9), (1e300, 1.0)]
    zones = spark.createDataFrame(ZONES, f"zone string, geometry {GEOMETRY}")
    odd = [(None, 1.0), (1.0, None), (float("nan"), 1.0), (float("inf"), 1.0), points[0]]
    got = zones_of_points(spark.createDataFrame(points + odd, "lon double, lat double"), zones, "zone").collect()
    expected = {(x, y, z) for z, parts in ZONES for part in parts for x, y in points if _inside(x, y, part)}
    assert sorted(map(tuple, got)) == sorted(expected)


def test_zip_trips_and_cases(spark):
    place = lambda day, lon, lat: {"trip_start": ts(day), "pickup_centroid_longitude": lon, "pickup_centroid_latitude": lat}
    rides = trips(
        spark,
        [
            place("2020-03-01 00:00", 0.5, 0.5),
            place("2020-03-07 23:45", 0.5, 0.5),
            place("2020-03-08 00:00", 0.5, 0.5),  # the day after
            place("2020-03-02 10:00", 4.0, 1.0),  # on the border of outer and right: outer
            place("2020-03-02 10:00", 1.2, 2.0),  # in the hole
            place("2020-03-02 10:00", 1.0, 2.0),  # on the border of the hole
            place("2019-02-28 12:00", 0.5, 0.5),
            {"trip_start": None, "pickup_centroid_longitude": 0.5, "pickup_centroid_latitude": 0.5},
            place("2020-03-02 10:00", None, 0.5),
        ],
    )
    weeks = [
        ("a", "outer", 10, "03/01/2020", "03/07/2020", 5),
        ("b", "outer", 9, "02/29/2020", "02/29/2020", None),
        ("c", "right", 10, "03/01/2020", "03/07/2020", 1),
        ("d", "Unknown", 10, "03/01/2020", "03/07/2020", 1),
        ("e", "outer", 10, "3/1/2020", "03/07/2020", 1),
        ("f", "outer", 10, "03/01/2020", "02/30/2020", 1),
        ("a", "outer", 10, "03/01/2020", "03/07/2020", 5),
    ]
    cases = spark.createDataFrame(
        weeks, "row_id string, zip_code string, week_number int, week_start string, week_end string, cases_weekly int"
    )
    areas = spark.createDataFrame(ZONES, f"zip_code string, geometry {GEOMETRY}")
    got = {tuple(r[i] for i in (0, 3, 4, 6, 7)) for r in zip_trips_and_cases(cases, rides, areas).collect()}
    first, last = dt.date(2020, 3, 1), dt.date(2020, 3, 7)
    leap = dt.date(2020, 2, 29)
    assert got == {
        ("a", first, last, 4, 0),
        ("b", leap, leap, 0, 1),
        ("c", first, last, 0, 0),
        ("d", first, last, None, None),
        ("e", None, last, None, None),
        ("f", first, None, None, None),
    }
    assert zip_trips_and_cases(cases, rides, areas).count() == len(weeks)
