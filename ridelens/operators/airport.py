"""Daily trips at one airport tract and their trailing mean."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def airport_daily_trips(trips: DataFrame, hub: str) -> DataFrame:
    """Per start date, over all trips touching ``hub``: pickups, dropoffs and trips at either end.

    A hub-to-hub trip counts once in each of the three.
    """
    at_pickup = F.col("pickup_census_tract") == hub
    at_dropoff = F.col("dropoff_census_tract") == hub
    return (
        trips.filter(at_pickup | at_dropoff)
        .groupBy(F.to_date("trip_start").alias("date"))
        .agg(
            F.count_if(at_pickup).alias("pickup_trips"),
            F.count_if(at_dropoff).alias("dropoff_trips"),
            F.count(F.lit(1)).alias("total_trips"),
        )
    )


def airport_rolling_trips(daily: DataFrame, rows: int = 30) -> DataFrame:
    """``total`` trip ends per day and their trailing mean over this row and the ``rows - 1`` before.

    The frame counts rows, not days. The window has no partition key, but its
    input is one row per calendar day, so its single task holds a few thousand
    rows at any data volume.
    """
    w = Window.orderBy("date").rowsBetween(-(rows - 1), Window.currentRow)
    return (
        daily.filter(F.col("date").isNotNull())
        .withColumn("total", F.col("pickup_trips") + F.col("dropoff_trips"))
        .withColumn("avg_last30_total_trips", F.avg("total").over(w))
    )
