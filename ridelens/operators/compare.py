"""Helpers for shares within groups, year-over-year comparison and margin tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridelens.functions.numbers import label_order, safe_div
from ridelens.study import DEFAULT_STUDY, Study


def share_within(value: str, partition_cols: Sequence[str]) -> Column:
    """``value`` divided by its sum over rows with the same ``partition_cols``.

    Used on aggregated rows only, so each window partition holds one group's
    handful of rows, never raw trips.
    """
    w = Window.partitionBy(*partition_cols)
    return safe_div(F.col(value), F.sum(value).over(w))


def year_value(value: Column, year: int) -> Column:
    """Aggregate of ``value`` over the rows of ``year``; NULL when the year has none."""
    return F.sum(F.when(F.col("year") == year, value))


def with_change(df: DataFrame, earlier: str, later: str, *, integral: bool = False) -> DataFrame:
    """Add ``change = later - earlier`` and ``change_pct = change / earlier`` (NULL when earlier is 0 or NULL)."""
    change = F.col(later) - F.col(earlier)
    if not integral:
        change = change.cast("double")
    return df.withColumn("change", change).withColumn("change_pct", safe_div(F.col("change"), F.col(earlier)))


def compare_years(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    prefix: str,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Spread ``measure`` by study year into ``{prefix}_{year}`` columns and add the change."""
    y0, y1 = study.years
    out = df.groupBy(*keys).agg(
        F.max(F.when(F.col("year") == y0, F.col(measure))).cast("double").alias(f"{prefix}_{y0}"),
        F.max(F.when(F.col("year") == y1, F.col(measure))).cast("double").alias(f"{prefix}_{y1}"),
    )
    return with_change(out, f"{prefix}_{y0}", f"{prefix}_{y1}")


def share_crosstab(
    df: DataFrame,
    label_col: str,
    labels: Sequence[str],
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """A label-by-column table with margins, as one row per cell.

    Columns are ``YEAR_covid_group`` for every study year and group, plus
    ``Total``; rows are ``labels`` plus ``Total``. Missing cells count 0, and each
    cell's share is its trips over the ``Total`` row of its column. The input is
    already aggregated (a few rows per group), and the zero scaffold is built
    from the study parameters, so the grid never depends on data volume.
    """
    spark = SparkSession.getActiveSession() or df.sparkSession
    cells = df.select(
        F.col(label_col).alias("label"),
        F.concat_ws("_", F.col("year").cast("string"), F.col("covid_group")).alias("column"),
        F.col("trips").cast("long").alias("trips"),
    )
    columns = [f"{y}_{g}" for y in study.years for g in study.group_labels]
    scaffold = spark.createDataFrame(
        [(label, column, 0) for label in labels for column in columns], "label string, column string, trips long"
    )
    grid = (
        cells.unionByName(scaffold)
        .cube("label", "column")
        .agg(
            F.sum("trips").alias("trips"),
            F.grouping("label").alias("_gl"),
            F.grouping("column").alias("_gc"),
        )
        .select(
            F.when(F.col("_gl") == 1, F.lit("Total")).otherwise(F.col("label")).alias("label"),
            F.when(F.col("_gc") == 1, F.lit("Total")).otherwise(F.col("column")).alias("column"),
            F.col("trips").cast("long").alias("trips"),
        )
    )
    column_total = F.max(F.when(F.col("label") == "Total", F.col("trips"))).over(Window.partitionBy("column"))
    return grid.withColumn("share", safe_div(F.col("trips"), column_total))


def ordered(df: DataFrame, keys: Sequence[str], label_levels: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Sort for presentation: ascending, NULLs last; labels in ``label_levels`` follow their listed order.

    A global sort is a range shuffle, so use it on final, aggregated results only.
    """
    levels = label_levels or {}
    cols = []
    for key in keys:
        if key in levels:
            cols.append(label_order(F.col(key), levels[key]).asc_nulls_last())
        cols.append(F.col(key).asc_nulls_last())
    return df.orderBy(*cols)
