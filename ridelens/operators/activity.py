"""Activity sums, trip characteristics and fare distributions of valid study trips."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridelens.functions.numbers import format_percent, safe_div
from ridelens.operators.compare import compare_years, ordered
from ridelens.study import DEFAULT_STUDY, Study

# Miles are doubles in the export; summing them as decimals makes every sum
# exact and independent of how rows are split across tasks.
_MILES_EXACT = "decimal(18,6)"


def _exact_miles() -> Column:
    return F.col("trip_miles").cast(_MILES_EXACT)


def _activity_sums() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_seconds").cast("long").alias("trip_seconds"),
        F.sum(_exact_miles()).cast("double").alias("trip_miles"),
        F.sum("fare").cast("decimal(22,2)").alias("fare"),
        F.sum("extras").cast("decimal(22,2)").alias("extras"),
        F.sum("trip_total").cast("decimal(22,2)").alias("trip_total"),
    ]


def daily_activity(valid: DataFrame) -> DataFrame:
    """Per start date: trip count and sums of seconds, miles, fare, extras and total."""
    return valid.groupBy(F.to_date("trip_start").alias("date")).agg(*_activity_sums())


def monthly_activity(valid: DataFrame) -> DataFrame:
    """The sums of ``daily_activity`` per month, keyed by the month's last day."""
    return valid.groupBy(F.last_day(F.to_date("trip_start")).alias("month")).agg(*_activity_sums())


def _exact_mean(value: Column) -> Column:
    return safe_div(F.sum(value).cast("double"), F.count(value))


def trip_characteristics(valid: DataFrame) -> DataFrame:
    """Per (event group, year): trips and the means of seconds, miles, fare, extras and total.

    Each mean is the exact sum of the non-NULL values over their count, as a
    double; NULL when there are none.
    """
    return valid.groupBy("covid_group", "year").agg(
        F.count(F.lit(1)).alias("trips"),
        _exact_mean(F.col("trip_seconds")).alias("trip_seconds"),
        _exact_mean(_exact_miles()).alias("trip_miles"),
        _exact_mean(F.col("fare")).alias("fare"),
        _exact_mean(F.col("extras")).alias("extras"),
        _exact_mean(F.col("trip_total")).alias("trip_total"),
    )


def distance_change(chars: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Mean miles per event group in each year and the change between years."""
    return compare_years(chars, ["covid_group"], "trip_miles", "miles", study)


def duration_change(chars: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Mean minutes per event group in each year and the change between years."""
    minutes = chars.withColumn("minutes", F.col("trip_seconds") / F.lit(60.0))
    return compare_years(minutes, ["covid_group"], "minutes", "minutes", study)


def fare_change(chars: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Mean fare per event group in each year and the change between years."""
    return compare_years(chars, ["covid_group"], "fare", "fare", study)


# The three printed tables of trip characteristics, in report order: caption,
# measure column, divisor to its display unit and display style.
CHARACTERISTIC_TABLES = (
    ("Average Trip Distance (Mi.)", "trip_miles", 1.0, "number"),
    ("Average Trip Duration (Min.)", "trip_seconds", 60.0, "number"),
    ("Average Trip Fare ($)", "fare", 1.0, "dollars"),
)


def _shown(value: Column, style: Column) -> Column:
    """Display text: one decimal with separators, or signed dollars and cents (``-$0.25``)."""
    dollars = F.concat(
        F.when(value < 0, F.lit("-")).otherwise(F.lit("")), F.lit("$"), F.format_number(F.abs(value), 2)
    )
    return F.when(style == "dollars", dollars).otherwise(F.format_number(value, 1))


def trip_characteristics_table(chars: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Distance, duration and fare per event period side by side, as printed in the report.

    One row per table and period: the mean in each study year, the change and
    the relative change, as numbers and as display text (percent to one
    decimal, halves to even). All three tables come from one pass over the
    per-period aggregate, spread by year and unstacked by measure.
    """
    y0, y1 = study.years
    spread = []
    for _, measure, divisor, _ in CHARACTERISTIC_TABLES:
        value = F.col(measure).cast("double") / F.lit(divisor)
        for y in (y0, y1):
            spread.append(F.max(F.when(F.col("year") == y, value)).alias(f"{measure}_{y}"))
    wide = chars.groupBy("covid_group").agg(*spread)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(caption).alias("table"),
                    F.lit(style).alias("style"),
                    F.col(f"{measure}_{y0}").alias("earlier"),
                    F.col(f"{measure}_{y1}").alias("later"),
                )
                for caption, measure, _, style in CHARACTERISTIC_TABLES
            ]
        )
    )
    long = wide.select(F.col("covid_group").alias("period"), rows.alias("r")).select("period", "r.*")
    change = F.col("later") - F.col("earlier")
    table = long.select(
        "table",
        "period",
        F.col("earlier").alias(f"value_{y0}"),
        F.col("later").alias(f"value_{y1}"),
        change.alias("change"),
        safe_div(change, F.col("earlier")).alias("change_pct"),
        _shown(F.col("earlier"), F.col("style")).alias(f"shown_{y0}"),
        _shown(F.col("later"), F.col("style")).alias(f"shown_{y1}"),
        _shown(change, F.col("style")).alias("shown_change"),
        format_percent(safe_div(change, F.col("earlier")), 1).alias("shown_change_pct"),
    )
    return ordered(
        table, ["table", "period"], {"table": [c[0] for c in CHARACTERISTIC_TABLES], "period": study.group_labels}
    )


def fare_histogram(valid: DataFrame) -> DataFrame:
    """Valid trips per (event group, year, exact fare)."""
    return valid.groupBy("covid_group", "year", "fare").agg(F.count(F.lit(1)).alias("trips"))


def _with_cumulative(hist: DataFrame) -> DataFrame:
    group = ["covid_group", "year"]
    running = Window.partitionBy(*group).orderBy("fare").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hist.withColumns(
        {
            "_cum": F.sum("trips").over(running),
            "_total": F.sum("trips").over(Window.partitionBy(*group)),
        }
    )


def fare_cdf(hist: DataFrame) -> DataFrame:
    """Each fare's share of its group's trips and the cumulative share up to it.

    Counts are accumulated as integers and divided once, so a group's last fare
    has a cumulative share of exactly 1.
    """
    return (
        _with_cumulative(hist)
        .withColumns(
            {
                "trips_pct": safe_div(F.col("trips"), F.col("_total")),
                "trips_pct_agg": safe_div(F.col("_cum"), F.col("_total")),
            }
        )
        .select("covid_group", "year", "fare", "trips", "trips_pct", "trips_pct_agg")
    )


def fare_tail(hist: DataFrame, p: float | str = "0.95") -> DataFrame:
    """Per group, the highest fare whose cumulative count is still below ``p`` of the group total.

    The comparison is exact on counts (``p`` as a decimal). A group whose lowest
    fare already reaches ``p`` has no row.
    """
    share = F.lit(Decimal(str(p)))
    below = _with_cumulative(hist).filter(F.col("_cum") < share * F.col("_total"))
    top = Window.partitionBy("covid_group", "year").orderBy(F.col("fare").desc())
    return (
        below.withColumn("_rn", F.row_number().over(top))
        .filter(F.col("_rn") == 1)
        .withColumns(
            {
                "trips_pct": safe_div(F.col("trips"), F.col("_total")),
                "trips_pct_agg": safe_div(F.col("_cum"), F.col("_total")),
            }
        )
        .select("covid_group", "year", "fare", "trips", "trips_pct", "trips_pct_agg")
    )


def approx_fare_quantiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 95th percentile fare per group (rank error about 1/accuracy).

    ``percentile_approx`` keeps a fixed-size sketch per group, merged map-side,
    so it scales with groups, not rows. Every value returned is an actual fare.
    """
    q = F.percentile_approx("fare", [0.5, 0.9, 0.95], accuracy)
    return (
        valid.groupBy("covid_group", "year")
        .agg(q.alias("_q"))
        .select(
            "covid_group",
            "year",
            F.col("_q")[0].cast("decimal(12,2)").alias("fare_p50"),
            F.col("_q")[1].cast("decimal(12,2)").alias("fare_p90"),
            F.col("_q")[2].cast("decimal(12,2)").alias("fare_p95"),
        )
    )
