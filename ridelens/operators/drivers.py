"""Monthly driver and vehicle reports: event groups, tenure classes and activity shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.dates import month_name
from ridelens.operators.compare import compare_years, share_within
from ridelens.study import DEFAULT_STUDY, Study

TENURE_SHORT = "0-3 months"
TENURE_MID = "3-12 months"
TENURE_LONG = "Over a Year"
ACTIVE = "Active (1+ Trips)"
INACTIVE = "Inactive (0 Trips)"
RESIDENCE_CITY = "Chicago"
RESIDENCE_STATE = "Illinois"
RESIDENCE_NEIGHBORS = "Neighboring States (IN, WI)"
RESIDENCE_OTHER = "Other"
HOME_CITY = "Chicago"
HOME_STATE = "IL"
NEIGHBOR_STATES = ("IN", "WI")


def tenure_months(reported, start):
    """Whole months from the start month to the report month (both first-of-month dates)."""
    return (F.year(reported) - F.year(start)) * 12 + (F.month(reported) - F.month(start))


def _post_event(reported, study: Study):
    """True for a report month from an event date through the same year's end date."""
    post = F.lit(False)
    for p in study.periods:
        post = post | reported.between(F.lit(p.event), F.lit(p.end))
    return post


def driver_tenure(drivers: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Add ``covid_group``, ``year`` and ``driver_tenure`` to each monthly report.

    Reports are dated the first of the month, so the event month is Pre; years
    outside the study are also Pre. Tenure up to 3 months (negatives included)
    is the first class, 4 to 11 the second, 12 or more the third, NULL when a
    month is unknown.
    """
    reported = F.col("month_reported")
    post = _post_event(reported, study)
    months = tenure_months(reported, F.col("driver_start_month"))
    tenure = (
        F.when(months <= 3, F.lit(TENURE_SHORT))
        .when(months < 12, F.lit(TENURE_MID))
        .when(months >= 12, F.lit(TENURE_LONG))
    )
    return drivers.select(
        F.when(post, F.lit(study.post_label)).otherwise(F.lit(study.pre_label)).alias("covid_group"),
        F.year(reported).cast("int").alias("year"),
        tenure.alias("driver_tenure"),
        "month_reported",
        "driver_start_month",
        "city",
        "state",
        "zip",
        "number_of_trips",
        "multiple_tnps",
    )


def driver_months(tagged: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Reports of the study years with ``trips`` and the month aligned to the alignment year."""
    reported = F.col("month_reported")
    return tagged.filter(F.col("year").isin(list(study.years))).select(
        "covid_group",
        "year",
        "driver_tenure",
        "month_reported",
        "city",
        "state",
        F.col("number_of_trips").alias("trips"),
        F.make_date(F.lit(study.align_year), F.month(reported), F.lit(1)).alias("date_x"),
        month_name(reported).alias("month_name"),
    )


def active_drivers(months: DataFrame) -> DataFrame:
    """Active reports (trips above 0) per aligned month and year."""
    return (
        months.filter(F.col("trips") > 0)
        .groupBy("date_x", "year")
        .agg(F.count(F.lit(1)).alias("drivers"))
    )


def active_driver_change(months: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Mean monthly active reports per event group in each year, and the change between years.

    Active reports (trips above 0) are counted per report month, then averaged
    over the months of each event group; a month without any active report does
    not enter the mean.
    """
    monthly = (
        months.filter(F.col("trips") > 0)
        .groupBy("covid_group", "year", "month_reported")
        .agg(F.count(F.lit(1)).alias("drivers"))
    )
    means = monthly.groupBy("covid_group", "year").agg(F.avg("drivers").alias("drivers"))
    return compare_years(means, ["covid_group"], "drivers", "drivers", study)


def _status_share(months: DataFrame, status_col: str, count_col: str) -> DataFrame:
    status = F.when(F.col("trips") > 0, F.lit(ACTIVE)).otherwise(F.lit(INACTIVE))
    agg = (
        months.filter(F.col("trips").isNotNull())
        .groupBy("covid_group", "year", status.alias(status_col))
        .agg(F.count(F.lit(1)).alias(count_col))
    )
    return agg.withColumn(f"{count_col}_pct", share_within(count_col, ["covid_group", "year"]))


def driver_status_share(months: DataFrame) -> DataFrame:
    """Active and inactive reports and their shares per (event group, year); NULL trips dropped."""
    return _status_share(months, "driver_status", "drivers")


def vehicle_months(vehicles: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Vehicle reports of the study years with event group, report year, ``trips`` and ``model_year``.

    Event groups follow the driver reports: a report dated the first of the
    event month is Pre.
    """
    reported = F.col("month_reported")
    tagged = vehicles.select(
        F.when(_post_event(reported, study), F.lit(study.post_label)).otherwise(F.lit(study.pre_label)).alias(
            "covid_group"
        ),
        F.year(reported).cast("int").alias("year"),
        "month_reported",
        F.col("year").alias("model_year"),
        "make",
        F.col("number_of_trips").alias("trips"),
    )
    return tagged.filter(F.col("year").isin(list(study.years)))


def vehicle_status_share(months: DataFrame) -> DataFrame:
    """Active and inactive vehicle reports and their shares per (event group, year); NULL trips dropped."""
    return _status_share(months, "vehicle_status", "vehicles")


def _active_shares(months: DataFrame, key: str, key_col) -> DataFrame:
    agg = (
        months.filter(F.col("trips") > 0)
        .withColumn(key, key_col)
        .filter(F.col(key).isNotNull())
        .groupBy("covid_group", "year", key)
        .agg(F.count(F.lit(1)).alias("drivers"), F.sum("trips").cast("long").alias("trips"))
    )
    group = ["covid_group", "year"]
    return agg.withColumns(
        {"drivers_pct": share_within("drivers", group), "trips_pct": share_within("trips", group)}
    )


def tenure_share(months: DataFrame) -> DataFrame:
    """Active reports and their trips by tenure class, with shares per (event group, year)."""
    return _active_shares(months, "driver_tenure", F.col("driver_tenure"))


def residence_share(months: DataFrame) -> DataFrame:
    """Active reports and trips by residence class, first match wins; NULLs fall through to Other."""
    residence = (
        F.when(F.col("city") == HOME_CITY, F.lit(RESIDENCE_CITY))
        .when(F.col("state") == HOME_STATE, F.lit(RESIDENCE_STATE))
        .when(F.col("state").isin(list(NEIGHBOR_STATES)), F.lit(RESIDENCE_NEIGHBORS))
        .otherwise(F.lit(RESIDENCE_OTHER))
    )
    return _active_shares(months, "driver_license", residence)
