"""Declared schemas of the landed exports and of the stored tables.

Landed exports keep the portal's column names; stored trips rename the two
timestamps, ``tip`` and ``additional_charges``. Every column is nullable and no
key is enforced.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)
GEOMETRY = ArrayType(ArrayType(ArrayType(ArrayType(DoubleType()))))


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The trip export as landed.
TRIP_EXPORT = _schema(
    ("trip_id", StringType()),
    ("trip_start_timestamp", TimestampNTZType()),
    ("trip_end_timestamp", TimestampNTZType()),
    ("trip_seconds", LongType()),
    ("trip_miles", DoubleType()),
    ("pickup_census_tract", StringType()),
    ("dropoff_census_tract", StringType()),
    ("pickup_community_area", IntegerType()),
    ("dropoff_community_area", IntegerType()),
    ("fare", MONEY),
    ("tip", MONEY),
    ("additional_charges", MONEY),
    ("trip_total", MONEY),
    ("shared_trip_authorized", BooleanType()),
    ("trips_pooled", IntegerType()),
    ("pickup_centroid_latitude", DoubleType()),
    ("pickup_centroid_longitude", DoubleType()),
    ("pickup_centroid_location", StringType()),
    ("dropoff_centroid_latitude", DoubleType()),
    ("dropoff_centroid_longitude", DoubleType()),
    ("dropoff_centroid_location", StringType()),
)

# Stored trips, in stored column order.
TRIPS = _schema(
    ("trip_id", StringType()),
    ("trip_start", TimestampNTZType()),
    ("trip_end", TimestampNTZType()),
    ("trip_seconds", LongType()),
    ("trip_miles", DoubleType()),
    ("pickup_census_tract", StringType()),
    ("dropoff_census_tract", StringType()),
    ("pickup_community_area", IntegerType()),
    ("dropoff_community_area", IntegerType()),
    ("fare", MONEY),
    ("tips", MONEY),
    ("extras", MONEY),
    ("trip_total", MONEY),
    ("pickup_centroid_latitude", DoubleType()),
    ("pickup_centroid_longitude", DoubleType()),
    ("pickup_centroid_location", StringType()),
    ("dropoff_centroid_latitude", DoubleType()),
    ("dropoff_centroid_longitude", DoubleType()),
    ("dropoff_centroid_location", StringType()),
    ("shared_trip_authorized", BooleanType()),
    ("trips_pooled", IntegerType()),
)

# Stored-name -> export-name for the renamed trip columns.
TRIP_RENAMES = {
    "trip_start": "trip_start_timestamp",
    "trip_end": "trip_end_timestamp",
    "tips": "tip",
    "extras": "additional_charges",
}
# Declared but never filled once stored.
TRIP_UNFILLED = ("pickup_centroid_location", "dropoff_centroid_location")

TRIPS_BY_MONTH = StructType(TRIPS.fields + [StructField("trip_month", DateType(), True)])

DRIVER_EXPORT = _schema(
    ("month_reported", StringType()),
    ("driver_start_month", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("zip", StringType()),
    ("number_of_trips", IntegerType()),
    ("multiple_tnps", BooleanType()),
)
DRIVER_MONTH_COLUMNS = ("month_reported", "driver_start_month")
DRIVERS = StructType(
    [StructField(f.name, DateType() if f.name in DRIVER_MONTH_COLUMNS else f.dataType, True) for f in DRIVER_EXPORT.fields]
)

VEHICLE_EXPORT = _schema(
    ("month_reported", StringType()),
    ("state", StringType()),
    ("make", StringType()),
    ("model", StringType()),
    ("color", StringType()),
    ("year", IntegerType()),
    ("last_inspection_month", StringType()),
    ("number_of_trips", IntegerType()),
    ("multiple_tnps", BooleanType()),
)
VEHICLE_MONTH_COLUMNS = ("month_reported", "last_inspection_month")
VEHICLES = StructType(
    [StructField(f.name, DateType() if f.name in VEHICLE_MONTH_COLUMNS else f.dataType, True) for f in VEHICLE_EXPORT.fields]
)

COMMUNITY_AREAS = _schema(
    ("area_numbe", StringType()),
    ("community", StringType()),
    ("area_num_1", StringType()),
    ("shape_area", DoubleType()),
    ("shape_len", DoubleType()),
    ("geometry", GEOMETRY),
)

CENSUS_TRACTS = _schema(
    ("geoid10", StringType()),
    ("commarea", StringType()),
    ("commarea_n", DoubleType()),
    ("notes", StringType()),
    ("name10", StringType()),
    ("geometry", GEOMETRY),
)

ZIP_AREAS = _schema(
    ("zip", StringType()),
    ("objectid", LongType()),
    ("shape_area", DoubleType()),
    ("shape_len", DoubleType()),
    ("geometry", GEOMETRY),
)

ACS_VARIABLES = _schema(
    ("name", StringType()),
    ("label", StringType()),
    ("concept", StringType()),
    ("catalog", StringType()),
)

ACS_ESTIMATES = _schema(
    ("GEOID", StringType()),
    ("NAME", StringType()),
    ("variable", StringType()),
    ("estimate", DoubleType()),
    ("moe", DoubleType()),
)
