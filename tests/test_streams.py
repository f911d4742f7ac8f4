"""Streaming jobs converge to the batch results and survive a restart from their checkpoint."""

import os
import shutil

from ridelens.operators.airport import airport_daily_trips
from ridelens.operators.flows import hourly_pickups_by_area
from ridelens.operators.ingest import upsert_trips
from ridelens.operators.periods import study_trips
from ridelens.plans.landing import Landing
from pyspark.sql import functions as F


def _split_export(spark, source, target, parts):
    """Write the export as ``parts`` files, landed one after another."""
    df = spark.read.parquet(source).withColumn("_part", F.abs(F.hash("trip_id", "trip_start_timestamp")) % parts)
    for i in range(parts):
        df.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{target}/part{i}")


def _rows(df):
    return sorted(str(tuple(r)) for r in df.collect())


def test_month_text_with_a_trailing_newline_is_malformed(spark):
    from ridelens.functions.dates import is_month_text

    months = spark.createDataFrame([("2020-01",), ("2020-01\n",)], "month string")
    assert [r[0] for r in months.select(is_month_text(months.month)).collect()] == [True, False]
