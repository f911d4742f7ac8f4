"""The key figures of the study side by side: one row per figure and event period, with both years."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.numbers import safe_div
from ridelens.operators import activity, drivers, flows
from ridelens.operators.compare import with_change, year_value
from ridelens.study import DEFAULT_STUDY, Study

FIGURES = ("trips", "miles", "minutes", "fare", "airport_share", "inactive_share", "over_a_year_share")
# Trip ends per area are only compared after the event.
POST_FIGURES = ("top_areas_share",)


def _figure(df: DataFrame, name: str, value: Column) -> DataFrame:
    """One value per event period and year; ``value`` is an aggregate."""
    return df.groupBy("covid_group", "year").agg(value.cast("double").alias("value")).withColumn("figure", F.lit(name))


def _share_of(label: str, is_label: str, share: str) -> Column:
    """The share of one label; 0 where only others occur."""
    return F.sum(F.when(F.col(label) == is_label, F.col(share)).otherwise(0.0))


def impact_report(
    base: DataFrame,
    characteristics: DataFrame,
    airport_split: DataFrame,
    top_areas: DataFrame,
    driver_months: DataFrame,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Each key figure before and after the event in both years, with its change.

    Takes the study trips, their characteristics, the airport split, the busiest areas and the driver months. All rows
    appear whatever the inputs hold; a value without data is NULL.
    """
    airport = F.when(F.col("airports") == flows.AIRPORT_TRIP, F.col("trips")).otherwise(0)
    found = [
        _figure(base, "trips", F.count(F.lit(1))),
        _figure(characteristics, "miles", F.max("trip_miles")),
        _figure(characteristics, "minutes", F.max(F.col("trip_seconds") / F.lit(60.0))),
        _figure(characteristics, "fare", F.max("fare")),
        _figure(airport_split, "airport_share", safe_div(F.sum(airport), F.sum("trips"))),
        _figure(
            drivers.driver_status_share(driver_months),
            "inactive_share",
            _share_of("driver_status", drivers.INACTIVE, "drivers_pct"),
        ),
        _figure(
            drivers.tenure_share(driver_months),
            "over_a_year_share",
            _share_of("driver_tenure", drivers.TENURE_LONG, "trips_pct"),
        ),
        _figure(top_areas.filter(F.col("covid_group") == study.post_label), "top_areas_share", F.max("trips_pct")),
    ]
    rows = [(figure, group) for figure in FIGURES for group in study.group_labels]
    rows += [(figure, study.post_label) for figure in POST_FIGURES]
    scaffold = base.sparkSession.createDataFrame(rows, "figure string, covid_group string")
    y0, y1 = study.years
    figures = reduce(DataFrame.unionByName, found).unionByName(scaffold, allowMissingColumns=True)
    out = figures.groupBy("figure", "covid_group").agg(
        year_value(F.col("value"), y0).alias(f"value_{y0}"), year_value(F.col("value"), y1).alias(f"value_{y1}")
    )
    return with_change(out, f"value_{y0}", f"value_{y1}")
