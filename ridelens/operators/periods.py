"""Study periods, validity bounds and zone predicates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.dates import ts_literal
from ridelens.study import DEFAULT_STUDY, Study


def _within(ts: Column, start, end, study: Study) -> Column:
    if study.include_end_day:
        return (ts >= ts_literal(start)) & (ts < ts_literal(end + dt.timedelta(days=1)))
    return ts.between(ts_literal(start), ts_literal(end))


def in_study(ts: Column, study: Study = DEFAULT_STUDY) -> Column:
    """True when ``ts`` lies from a period's start date 00:00 through its end date 00:00
    (through the end of that day with ``study.include_end_day``)."""
    cond = F.lit(False)
    for p in study.periods:
        cond = cond | _within(ts, p.start, p.end, study)
    return cond


def is_post_event(ts: Column, study: Study = DEFAULT_STUDY) -> Column:
    """True when ``ts`` lies from an event date 00:00 through the same year's end date."""
    cond = F.lit(False)
    for p in study.periods:
        cond = cond | _within(ts, p.event, p.end, study)
    return cond


def covid_group(ts: Column, study: Study = DEFAULT_STUDY) -> Column:
    return F.when(is_post_event(ts, study), F.lit(study.post_label)).otherwise(F.lit(study.pre_label))


def study_trips(trips: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Trips starting in either study period, with ``covid_group`` and ``year``.

    Parquet keeps no usable bounds for timestamps without a zone, so every row
    group of the input is read. ``ridelens.plans.jobs.read_study_trips`` opens
    only the study's months of the stored trips.
    """
    start = F.col("trip_start")
    return trips.filter(in_study(start, study)).withColumns(
        {"covid_group": covid_group(start, study), "year": F.year(start).cast("int")}
    )


def valid_trips(base: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Trips whose fare, total, miles and seconds all lie in the inclusive bounds; NULL drops the row."""
    b = study.bounds
    return base.filter(
        F.col("fare").between(F.lit(b.fare[0]), F.lit(b.fare[1]))
        & F.col("trip_total").between(F.lit(b.trip_total[0]), F.lit(b.trip_total[1]))
        & F.col("trip_miles").between(F.lit(b.trip_miles[0]), F.lit(b.trip_miles[1]))
        & F.col("trip_seconds").between(F.lit(b.trip_seconds[0]), F.lit(b.trip_seconds[1]))
    )


def known_zones(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``."""
    return df.dropna(subset=list(cols))


def exclude_hubs(df: DataFrame, tract_cols: Sequence[str], hubs: Sequence[str]) -> DataFrame:
    """Keep rows where no tract column is a hub; a NULL tract also drops the row (``NOT IN`` semantics)."""
    cond = F.lit(True)
    for c in tract_cols:
        cond = cond & ~F.col(c).isin(list(hubs))
    return df.filter(cond)
