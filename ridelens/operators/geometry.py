"""Zone centroids and desire lines between them.

Geometry is an ``array<array<array<array<double>>>>``: polygon part, ring
(outer first, then holes), vertex, ``[lon, lat]``. The centroid is computed
with Spark's higher-order array functions, one row per ring, so no vertex is
exploded into rows and no Python runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridelens.functions.numbers import safe_div
from ridelens.study import DEFAULT_STUDY, Study

# Shoelace sums of one ring, relative to its first vertex to keep precision.
# The next vertex wraps around, so open and closed rings give the same sums and
# collinear vertices add nothing.
_RING_SUMS = """
aggregate(
  sequence(0, size(ring) - 1),
  named_struct('a', CAST(0 AS DOUBLE), 'mx', CAST(0 AS DOUBLE), 'my', CAST(0 AS DOUBLE)),
  (acc, i) -> named_struct(
    'a',  acc.a  + ((ring[i][0] - ring[0][0]) * (ring[(i + 1) % size(ring)][1] - ring[0][1])
                  - (ring[(i + 1) % size(ring)][0] - ring[0][0]) * (ring[i][1] - ring[0][1])) / 2,
    'mx', acc.mx + ((ring[i][0] - ring[0][0]) + (ring[(i + 1) % size(ring)][0] - ring[0][0]))
                  * ((ring[i][0] - ring[0][0]) * (ring[(i + 1) % size(ring)][1] - ring[0][1])
                  - (ring[(i + 1) % size(ring)][0] - ring[0][0]) * (ring[i][1] - ring[0][1])) / 6,
    'my', acc.my + ((ring[i][1] - ring[0][1]) + (ring[(i + 1) % size(ring)][1] - ring[0][1]))
                  * ((ring[i][0] - ring[0][0]) * (ring[(i + 1) % size(ring)][1] - ring[0][1])
                  - (ring[(i + 1) % size(ring)][0] - ring[0][0]) * (ring[i][1] - ring[0][1])) / 6
  )
)
"""


def zone_centroids(zones: DataFrame, key: str = "comm_area_n") -> DataFrame:
    """Planar area-weighted centroid of each zone's multipolygon, in degrees.

    Outer rings add their area and moment, holes remove theirs, whatever the
    vertex direction of the ring.
    """
    parts = zones.select(key, F.posexplode("geometry").alias("_part", "polygon"))
    rings = parts.select(key, F.posexplode("polygon").alias("_ring", "ring")).filter(F.size("ring") >= 3)
    sums = rings.select(
        key,
        F.when(F.col("_ring") == 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("_sign"),
        F.col("ring")[0][0].alias("_ox"),
        F.col("ring")[0][1].alias("_oy"),
        F.expr(_RING_SUMS).alias("_s"),
    ).filter(F.col("_s.a") != 0)
    weighted = sums.select(
        key,
        (F.col("_sign") * F.abs("_s.a")).alias("_w"),
        (F.col("_s.mx") / F.col("_s.a") + F.col("_ox")).alias("_cx"),
        (F.col("_s.my") / F.col("_s.a") + F.col("_oy")).alias("_cy"),
    )
    return weighted.groupBy(key).agg(
        safe_div(F.sum(F.col("_w") * F.col("_cx")), F.sum("_w")).alias("centroid_lon"),
        safe_div(F.sum(F.col("_w") * F.col("_cy")), F.sum("_w")).alias("centroid_lat"),
    )


def desire_lines(od_areas: DataFrame, centroids: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Post-event inter-area flows as straight lines between area centroids, one per direction."""
    origin = centroids.select(
        F.col("comm_area_n").alias("pickup_community_area"),
        F.col("centroid_lon").alias("origin_lon"),
        F.col("centroid_lat").alias("origin_lat"),
    )
    dest = centroids.select(
        F.col("comm_area_n").alias("dropoff_community_area"),
        F.col("centroid_lon").alias("dest_lon"),
        F.col("centroid_lat").alias("dest_lat"),
    )
    flows = od_areas.filter(
        (F.col("covid_group") == study.post_label)
        & (F.col("pickup_community_area") != F.col("dropoff_community_area"))
    )
    lines = flows.join(origin, "pickup_community_area", "inner").join(
        dest, "dropoff_community_area", "inner"
    )
    wkt = F.format_string("LINESTRING (%s %s, %s %s)", "origin_lon", "origin_lat", "dest_lon", "dest_lat")
    return lines.select(
        "year",
        "covid_group",
        "pickup_community_area",
        "dropoff_community_area",
        "trips",
        "origin_lon",
        "origin_lat",
        "dest_lon",
        "dest_lat",
        wkt.alias("wkt"),
    )


def rescale(value, lo, hi, to_lo: float, to_hi: float):
    """Linear map of ``[lo, hi]`` onto ``[to_lo, to_hi]``; the midpoint when ``hi == lo``."""
    mid = F.lit((to_lo + to_hi) / 2)
    scaled = F.lit(to_lo) + F.lit(to_hi - to_lo) * (value - lo).cast("double") / (hi - lo).cast("double")
    return F.when(hi == lo, mid).otherwise(scaled)


# Desire lines are bounded by the number of area pairs (77 x 77 per year and
# group), whatever the trip volume, so their global minimum, maximum and mean
# are taken with a window over all rows: one pass, no second scan of the trips.
def _all_lines() -> Window:
    return Window.partitionBy()


def flow_line_widths(lines: DataFrame, lo_width: float = 0.0, hi_width: float = 3.0) -> DataFrame:
    """``lwd``: trips rescaled to ``[lo_width, hi_width]`` over all rows of both years."""
    lo = F.min("trips").over(_all_lines())
    hi = F.max("trips").over(_all_lines())
    return lines.select(
        "year",
        "covid_group",
        "pickup_community_area",
        "dropoff_community_area",
        "trips",
        rescale(F.col("trips"), lo, hi, lo_width, hi_width).alias("lwd"),
    )


def flow_weights(lines: DataFrame, study: Study = DEFAULT_STUDY, width: float = 5.0) -> DataFrame:
    """Later-year lines: ``lwd`` relative to the mean flow of both years, ``alpha`` from 0.001 to 1."""
    later_year = F.col("year") == study.comparison.year
    with_mean = lines.withColumn("_mean", F.avg(F.col("trips").cast("double")).over(_all_lines()))
    later = with_mean.filter(later_year)
    lo = F.min("trips").over(_all_lines())
    hi = F.max("trips").over(_all_lines())
    return later.select(
        "pickup_community_area",
        "dropoff_community_area",
        "trips",
        (F.lit(width) * F.col("trips") / F.col("_mean")).alias("lwd"),
        rescale(F.col("trips"), lo, hi, 0.001, 1.0).alias("alpha"),
    )
