"""Normalizing landed exports and merging trip batches by ``trip_id``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.dates import is_month_text, parse_month, ts_literal
from ridelens.sources.schemas import (
    DRIVER_EXPORT,
    DRIVER_MONTH_COLUMNS,
    TRIP_RENAMES,
    TRIP_UNFILLED,
    TRIPS,
    VEHICLE_EXPORT,
    VEHICLE_MONTH_COLUMNS,
)


def normalize_trips(export: DataFrame) -> DataFrame:
    """Stored trip columns from an export bound by name.

    Renames the two timestamps, ``tip`` and ``additional_charges``; the two
    centroid location texts are declared but always NULL once stored. No row is
    deduplicated: repeats and NULL ids stay.
    """
    cols = []
    for field in TRIPS.fields:
        if field.name in TRIP_UNFILLED:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            source = TRIP_RENAMES.get(field.name, field.name)
            cols.append(F.col(source).cast(field.dataType).alias(field.name))
    return export.select(*cols)


def with_trip_month(trips: DataFrame) -> DataFrame:
    """Add ``trip_month``, the first day of the start's month (NULL for a NULL start)."""
    return trips.withColumn("trip_month", F.trunc(F.to_date("trip_start"), "MM"))


def _split_by_month_text(export: DataFrame, month_cols: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    ok = F.lit(True)
    for name in month_cols:
        c = F.col(name)
        ok = ok & (c.isNull() | F.coalesce(is_month_text(c), F.lit(False)))
    good = export.filter(ok)
    bad = export.filter(~ok)
    return good, bad


def normalize_drivers(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split driver reports into parsed rows and quarantined rows.

    A month text is valid when it is ``YYYY-MM`` with a month 01 to 12; NULL
    stays NULL. Rows with an invalid month text go, unchanged, to the
    quarantine and nowhere else. Identical rows are all kept.
    """
    good, bad = _split_by_month_text(export, DRIVER_MONTH_COLUMNS)
    parsed = good.select(
        *[
            parse_month(F.col(f.name)).alias(f.name) if f.name in DRIVER_MONTH_COLUMNS else F.col(f.name)
            for f in DRIVER_EXPORT.fields
        ]
    )
    return parsed, bad


def normalize_vehicles(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split vehicle reports into parsed rows and quarantined rows (as ``normalize_drivers``)."""
    good, bad = _split_by_month_text(export, VEHICLE_MONTH_COLUMNS)
    parsed = good.select(
        *[
            parse_month(F.col(f.name)).alias(f.name) if f.name in VEHICLE_MONTH_COLUMNS else F.col(f.name)
            for f in VEHICLE_EXPORT.fields
        ]
    )
    return parsed, bad


def drop_replaced(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows whose ``trip_id`` matches no batch id. NULL ids never match, so they stay.

    In the join, a hash of its other columns stands in for a NULL id, marked as
    such. That spreads these rows over all reducers, and the stored rows are
    read only once. Batch ids are made distinct before they are shuffled.
    """
    others = [F.col(c) for c in existing.columns if c != "trip_id"]
    stand_in = F.xxhash64(*others).cast("string")
    keyed = existing.withColumns({"_has_id": F.col("trip_id").isNotNull(), "_key": F.coalesce("trip_id", stand_in)})
    ids = batch.filter(F.col("trip_id").isNotNull()).select(F.lit(True).alias("_has_id"), F.col("trip_id").alias("_key"))
    return keyed.join(ids.distinct(), ["_has_id", "_key"], "left_anti").select(*existing.columns)


def upsert_trips(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Delete stored rows with a batch id, then insert the whole batch (repeats and NULL ids included)."""
    return drop_replaced(existing, batch).unionByName(batch.select(*existing.columns))


def refresh_cutoff(trips: DataFrame, lookback_days: int = 2) -> DataFrame:
    """One row: ``cutoff``, the date of the latest non-NULL start minus ``lookback_days``."""
    return trips.agg(F.date_sub(F.to_date(F.max("trip_start")), lookback_days).alias("cutoff"))


def refresh_batch(export: DataFrame, cutoff: dt.date | None) -> DataFrame:
    """Export rows starting on or after ``cutoff`` at 00:00; every row when there is no cutoff."""
    if cutoff is None:
        return export
    return export.filter(F.col("trip_start") >= ts_literal(cutoff))


def incremental_refresh(existing: DataFrame, export: DataFrame, cutoff: dt.date | None) -> DataFrame:
    """Replace stored trips by ``trip_id`` with the export's rows from ``cutoff`` on."""
    return upsert_trips(existing, refresh_batch(export, cutoff))


def refresh_audit(stored: DataFrame, export: DataFrame, cutoff: dt.date | None) -> DataFrame:
    """Trips that a refresh up to ``cutoff`` left out of step with the source's whole ``export``, one row per ``trip_id``.

    ``missing``: only the export has the id. ``changed``: both have it, with different sets of rows. ``withdrawn``: only
    ``stored`` has it, with a start from the cutoff on, where the export should have sent it again. Both row counts
    include repeats, which otherwise mean nothing; neither does row order. NULL ids are left out.

    Of the stored trips before the cutoff only those with an id that is exported or recent are compared, so Spark can
    drop the others before any shuffle. Equal rows are counted together before the rows of an id meet.
    """
    recent = F.lit(False) if cutoff is None else F.coalesce(F.col("trip_start") >= ts_literal(cutoff), F.lit(False))
    columns = stored.columns
    export = export.select(*columns).filter(F.col("trip_id").isNotNull())
    stored = stored.filter(F.col("trip_id").isNotNull())
    ids = export.select("trip_id").union(stored.filter(recent).select("trip_id")).distinct()
    sides = (
        stored.filter(recent)
        .unionByName(stored.filter(~recent).join(ids, "trip_id", "left_semi"))
        .withColumn("_side", F.lit("stored"))
        .unionByName(export.withColumn("_side", F.lit("export")))
    )
    on = lambda side: F.sum((F.col("_side") == side).cast("long"))
    rows = sides.groupBy(*columns).agg(on("stored").alias("_stored"), on("export").alias("_export"))
    ids = rows.groupBy("trip_id").agg(
        F.sum("_stored").alias("stored_rows"),
        F.sum("_export").alias("export_rows"),
        F.min((F.col("_stored") > 0) & (F.col("_export") > 0)).alias("_same"),
    )
    status = (
        F.when(F.col("stored_rows") == 0, "missing").when(F.col("export_rows") == 0, "withdrawn").otherwise("changed")
    )
    return ids.filter(~F.col("_same")).select("trip_id", status.alias("status"), "stored_rows", "export_rows")
