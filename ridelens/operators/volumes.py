"""Trip volumes by day, month and hour, aligned for overlaying the two years."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridelens.functions.dates import align_to_year, day_of_week, month_name, weekday_name
from ridelens.functions.numbers import format_count, format_percent, safe_div
from ridelens.operators.compare import share_within, with_change, year_value
from ridelens.study import DEFAULT_STUDY, Study


def daily_trips(base: DataFrame) -> DataFrame:
    """``(date, trips)``: study trips per calendar date of start; days without trips are absent."""
    return base.groupBy(F.to_date("trip_start").alias("date")).agg(F.count(F.lit(1)).alias("trips"))


def daily_trips_from_hours(by_area_and_hour: DataFrame) -> DataFrame:
    """``daily_trips``, summed from the hourly pickups by area instead of the trips."""
    day = F.to_date("pickup_hour").alias("date")
    return by_area_and_hour.groupBy(day).agg(F.sum("trips").cast("long").alias("trips"))


def hourly_trips_from_hours(by_area_and_hour: DataFrame) -> DataFrame:
    """``hourly_trips``, summed from the hourly pickups by area instead of the trips."""
    keys = ("year", "covid_group", "hour_of_day", "day_of_week")
    return by_area_and_hour.groupBy(*keys).agg(F.sum("trips").cast("long").alias("trips"))


def monthly_trips(daily: DataFrame) -> DataFrame:
    """``(month, trips, days, trips_per_day)`` with ``month`` the month's last day.

    ``days`` counts only the days that had trips.
    """
    return (
        daily.groupBy(F.last_day("date").alias("month"))
        .agg(F.sum("trips").cast("long").alias("trips"), F.count(F.lit(1)).alias("days"))
        .withColumn("trips_per_day", safe_div(F.col("trips"), F.col("days")))
    )


def hourly_trips(base: DataFrame) -> DataFrame:
    """Study trips by year, event group, hour of day and day of week (Sunday 0) of the start."""
    start = F.col("trip_start")
    return base.groupBy(
        "year",
        "covid_group",
        F.hour(start).alias("hour_of_day"),
        day_of_week(start).alias("day_of_week"),
    ).agg(F.count(F.lit(1)).alias("trips"))


def align_days(daily: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Add ``year``, ``day`` of year, ``weekday`` name and ``date_x``, the same day in the alignment year."""
    d = F.col("date")
    return daily.select(
        "date",
        "trips",
        F.year(d).cast("int").alias("year"),
        F.dayofyear(d).cast("int").alias("day"),
        weekday_name(d).alias("weekday"),
        align_to_year(d, study.align_year).alias("date_x"),
    )


def align_months(monthly: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Add ``year``, ``date_x`` (first of the month in the alignment year) and ``month_name``."""
    m = F.col("month")
    return monthly.select(
        F.year(m).cast("int").alias("year"),
        F.make_date(F.lit(study.align_year), F.month(m), F.lit(1)).alias("date_x"),
        month_name(m).alias("month_name"),
        "trips",
        "days",
        "trips_per_day",
    )


def event_window(aligned: DataFrame, months: Sequence[int] = (2, 3)) -> DataFrame:
    """Aligned daily rows whose date falls in ``months``."""
    return aligned.filter(F.month("date").isin(list(months)))


def yearly_change(aligned: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """One row: trips in each study year and the change from the earlier to the later year."""
    y0, y1 = study.years
    out = aligned.agg(
        year_value(F.col("trips"), y0).cast("long").alias(f"trips_{y0}"),
        year_value(F.col("trips"), y1).cast("long").alias(f"trips_{y1}"),
    )
    return with_change(out, f"trips_{y0}", f"trips_{y1}", integral=True)


def yearly_change_headline(change: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """The yearly change with a display headline: the fall in trips with thousands separators and the
    signed whole-percent change, e.g. ``62,000,000 (-55%)``. Percent halves round to even."""
    y0, y1 = study.years
    headline = F.concat(
        format_count(-F.col("change")), F.lit(" ("), format_percent(F.col("change_pct")), F.lit(")")
    )
    return change.select(f"trips_{y0}", f"trips_{y1}", "change", "change_pct", headline.alias("headline"))


def period_labels(study: Study = DEFAULT_STUDY) -> tuple[str, str]:
    """Display labels of the two periods, e.g. ``Pre-COVID (1/1-3/20)``."""
    ev = study.comparison.event
    end = study.comparison.end
    start = study.comparison.start
    last_pre = dt.date.fromordinal(ev.toordinal() - 1)
    return (
        f"{study.pre_label} ({start.month}/{start.day}-{last_pre.month}/{last_pre.day})",
        f"{study.post_label} ({ev.month}/{ev.day}-{end.month}/{end.day})",
    )


def period_change(aligned: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Trips per period and year, a ``Total`` row summed from the two periods, and the change per row.

    A period without trips keeps its row.
    """
    y0, y1 = study.years
    pre, post = period_labels(study)
    period = F.when(F.col("date_x") >= F.lit(study.aligned_event), F.lit(post)).otherwise(F.lit(pre))
    periods = aligned.sparkSession.createDataFrame([(pre,), (post,)], "period string")
    out = (
        aligned.select(period.alias("period"), "year", "trips")
        .unionByName(periods, allowMissingColumns=True)
        .rollup("period")
        .agg(
            year_value(F.col("trips"), y0).cast("long").alias(f"trips_{y0}"),
            year_value(F.col("trips"), y1).cast("long").alias(f"trips_{y1}"),
            F.grouping("period").alias("_total"),
        )
        .withColumn("period", F.when(F.col("_total") == 1, F.lit("Total")).otherwise(F.col("period")))
        .drop("_total")
    )
    return with_change(out, f"trips_{y0}", f"trips_{y1}", integral=True)


def cumulative_trips(aligned: DataFrame) -> DataFrame:
    """``trips_agg``: running total of trips within each year by aligned day."""
    w = Window.partitionBy("year").orderBy("date_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return aligned.select("year", "date_x", "trips", F.sum("trips").over(w).cast("long").alias("trips_agg"))


def weekday_share(aligned: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Trips per weekday and their share within each (event group by aligned date, year)."""
    group = F.when(F.col("date_x") >= F.lit(study.aligned_event), F.lit(study.post_label)).otherwise(
        F.lit(study.pre_label)
    )
    agg = (
        aligned.withColumn("covid_group", group)
        .groupBy("covid_group", "year", "weekday")
        .agg(F.sum("trips").cast("long").alias("trips"))
    )
    return agg.withColumn("trips_pct", share_within("trips", ["covid_group", "year"]))


def hour_profile(hourly: DataFrame) -> DataFrame:
    """Each hour's share of trips within (year, event group, weekday or weekend)."""
    day_type = F.when(F.col("day_of_week").isin(0, 6), F.lit("Weekend")).otherwise(F.lit("Weekday"))
    agg = (
        hourly.withColumn("day_type", day_type)
        .groupBy("year", "covid_group", "day_type", "hour_of_day")
        .agg(F.sum("trips").cast("long").alias("trips"))
    )
    return agg.withColumn("trips_pct", share_within("trips", ["year", "covid_group", "day_type"]))


def monthly_supply_and_demand(trips: DataFrame, drivers: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Trips, active drivers and active vehicles per calendar month, with the reported trips for each of them.

    A month appears if any source has it; the columns of a source without it are NULL, not 0.
    """

    def reported(reports: DataFrame, name: str) -> DataFrame:
        monthly = reports.groupBy(F.trunc("month_reported", "month").alias("month")).agg(
            F.count(F.when(F.col("number_of_trips") > 0, 1)).alias(f"active_{name}s"),
            F.coalesce(F.sum("number_of_trips"), F.lit(0)).cast("long").alias(f"{name}_trips"),
        )
        per_one = safe_div(F.col(f"{name}_trips"), F.col(f"active_{name}s"))
        return monthly.filter(F.col("month").isNotNull()).withColumn(f"trips_per_{name}", per_one)

    demand = trips.groupBy(F.trunc(F.to_date("trip_start"), "month").alias("month")).agg(F.count(F.lit(1)).alias("trips"))
    demand = demand.filter(F.col("month").isNotNull())
    return demand.join(reported(drivers, "driver"), "month", "full").join(reported(vehicles, "vehicle"), "month", "full")
