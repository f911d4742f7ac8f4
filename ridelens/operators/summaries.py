"""Monthly summaries of trips that add up, so that figures for any run of months need no trips.

Fares are whole cents within the study's bounds, so counting each fare gives a small table and exact quantiles. The pairs
of tracts in use are kept as one HyperLogLog sketch per month; sketches of several months merge without counting twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridelens.operators.periods import known_zones, valid_trips
from ridelens.study import DEFAULT_STUDY, Study

TRACT_PAIR = ("pickup_census_tract", "dropoff_census_tract")
SKETCH_BITS = 14  # a standard error below 1 %
QUANTILES = {"fare_p50": 0.5, "fare_p90": 0.9, "fare_p95": 0.95}


def _month() -> Column:
    return F.trunc(F.to_date("trip_start"), "month").alias("month")


def monthly_fares(trips: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Valid trips per start month and fare; a month without any keeps one row with a NULL fare and no trips."""
    started = trips.filter(F.col("trip_start").isNotNull())
    fares = valid_trips(started, study).groupBy(_month(), "fare").agg(F.count(F.lit(1)).alias("trips"))
    months = started.select(_month()).distinct().select("month", F.lit(None).alias("fare"), F.lit(0).alias("trips"))
    return fares.unionByName(months)


def monthly_routes(trips: DataFrame) -> DataFrame:
    """A sketch of the ordered pairs of known pickup and dropoff tracts per start month."""
    known = known_zones(trips.filter(F.col("trip_start").isNotNull()), list(TRACT_PAIR))
    pair = F.concat_ws("|", *TRACT_PAIR)
    return known.groupBy(_month()).agg(F.hll_sketch_agg(pair, SKETCH_BITS).alias("routes"))


def _windows(summaries: DataFrame, months: int) -> DataFrame:
    """Each summary once for every window it belongs to, under the window's last month."""
    ends = F.sequence("month", F.add_months("month", months - 1), F.expr("INTERVAL 1 MONTH"))
    return summaries.withColumn("month", F.explode(ends))


def rolling_estimates(fares: DataFrame, routes: DataFrame, months: int = 12) -> DataFrame:
    """Valid trips, fare quantiles and the number of different routes in the ``months`` up to each calendar month.

    Takes the outputs of ``monthly_fares`` and ``monthly_routes``. A quantile is the lowest fare that at least that share
    of the trips does not exceed.
    """
    span = fares.agg(F.min("month").alias("first"), F.max("month").alias("last")).filter("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    counted = _windows(fares.filter("trips > 0"), months).groupBy("month", "fare").agg(F.sum("trips").alias("n"))
    up_to = Window.partitionBy("month").orderBy("fare")
    ranked = counted.withColumns({"up_to": F.sum("n").over(up_to), "all": F.sum("n").over(Window.partitionBy("month"))})
    quantiles = [
        F.min(F.when(F.col("up_to") >= F.col("all") * q, F.col("fare"))).alias(name) for name, q in QUANTILES.items()
    ]
    found = ranked.groupBy("month").agg(F.sum("n").alias("trips"), *quantiles)
    pairs = _windows(routes, months).groupBy("month")
    pairs = pairs.agg(F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("od_pairs"))
    return (
        calendar.join(found, "month", "left")
        .join(pairs, "month", "left")
        .select("month", F.coalesce("trips", F.lit(0)).alias("trips"), *QUANTILES, F.coalesce("od_pairs", F.lit(0)).alias("od_pairs"))
    )
