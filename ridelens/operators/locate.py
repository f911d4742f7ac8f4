"""Finds the zones that points lie in, by a spatial index join.

Zone borders are cut into edges, and each edge is filed under the strips of latitude that it passes. A point meets only
the edges of its own strip and counts those to its right: an odd number means that it lies inside. Coordinates are
compared as decimals, so a point on a border is recognised exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRIPS_PER_DEGREE = 200
# 14 decimals are all that a double near 100 degrees holds; products of two differences still fit 38 digits.
_DEGREES = "decimal(17,14)"


def _strip(lat: str | Column) -> Column:
    return F.floor(F.col(lat) * STRIPS_PER_DEGREE if isinstance(lat, str) else lat * STRIPS_PER_DEGREE).cast("int")


def zone_edges(zones: DataFrame, key: str) -> DataFrame:
    """The edges of all rings of ``zones``, once per strip of latitude, each with its lower end first.

    Parts that are stored more than once are taken once. A ring may repeat its first vertex at its end or not.
    """
    parts = zones.select(key, F.explode("geometry").alias("_rings"))
    parts = parts.withColumn("_part", F.xxhash64("_rings")).dropDuplicates([key, "_part"])
    rings = parts.select(key, "_part", F.explode("_rings").alias("_ring")).filter(F.size("_ring") > 0)
    ends = rings.select(
        key,
        "_part",
        F.explode(
            F.arrays_zip(
                F.col("_ring").alias("a"),
                F.concat(F.slice("_ring", 2, F.size("_ring")), F.slice("_ring", 1, 1)).alias("b"),
            )
        ).alias("_edge"),
    )
    point = lambda end: F.struct(*[F.col(f"_edge.{end}")[i].cast(_DEGREES).alias(n) for i, n in ((1, "lat"), (0, "lon"))])
    edges = ends.select(key, "_part", point("a").alias("_a"), point("b").alias("_b"))
    edges = edges.select(key, "_part", F.least("_a", "_b").alias("low"), F.greatest("_a", "_b").alias("high"))
    return edges.withColumn("_strip", F.explode(F.sequence(_strip("low.lat"), _strip("high.lat"))))


def zones_of_points(points: DataFrame, zones: DataFrame, key: str, *, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Every pair of a distinct point and a zone that it lies in, as (``lon``, ``lat``, ``key``).

    ``zones`` holds polygon parts, each an outer ring and its holes, in planar longitude and latitude. A zone may have
    several rows; it is all of them together. Borders, also those around holes, belong to the zone, so a point on a
    shared border lies in several. Points with a coordinate that is NULL or no number lie in none.
    """
    places = points.select(lon, lat).distinct()
    places = places.select(
        lon, lat, F.col(lon).try_cast(_DEGREES).alias("_x"), F.col(lat).try_cast(_DEGREES).alias("_y")
    ).filter("_x IS NOT NULL AND _y IS NOT NULL")
    met = places.withColumn("_strip", _strip("_y")).join(zone_edges(zones, key), "_strip")
    x, y, low, high = F.col("_x"), F.col("_y"), F.col("low"), F.col("high")
    # above 0: the point lies to the left of the edge, seen from its lower end; 0: in line with it
    side = (high["lon"] - low["lon"]) * (y - low["lat"]) - (high["lat"] - low["lat"]) * (x - low["lon"])
    within = x.between(F.least(low["lon"], high["lon"]), F.greatest(low["lon"], high["lon"]))
    met = met.select(
        lon,
        lat,
        key,
        "_part",
        ((side == 0) & within & y.between(low["lat"], high["lat"])).alias("_on"),
        ((side > 0) & (y >= low["lat"]) & (y < high["lat"])).cast("int").alias("_crossed"),
    )
    inside = met.groupBy(lon, lat, key, "_part").agg((F.max("_on") | (F.sum("_crossed") % 2 == 1)).alias("_inside"))
    return inside.filter("_inside").select(lon, lat, key).distinct()
