"""Readers for landed exports.

Exports are bound to their declared schema **by column name**, never by
position: a reordered header loads the same rows, an absent expected column
loads as NULL, and a column the schema does not know fails the load. That holds
for each file of a folder, also where their columns differ. CSV files are read
as text first and cast afterwards, so under ANSI mode a malformed value fails
the load instead of silently turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, TimestampNTZType

from ridelens.functions.names import clean_names
from ridelens.sources.quoted_csv import read_quoted_csv

# How the open-data portal writes times in its CSV downloads.
PORTAL_TIME = "MM/dd/yyyy hh:mm:ss a"


class UnknownColumnError(ValueError):
    """A landed file carries a column its declared schema does not list."""


def bind_by_name(df: DataFrame, schema: StructType, *, timestamp_format: str | None = None) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, casting each to its declared type.

    Times given as text are read with ``timestamp_format`` if there is one, else
    as ISO times or, where they contain slashes, as ``PORTAL_TIME``.
    """
    declared = {f.name for f in schema.fields}
    unknown = [c for c in df.columns if c not in declared]
    if unknown:
        raise UnknownColumnError(f"unknown column(s) in landed file: {', '.join(unknown)}")
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        col = F.col(field.name)
        source_type = df.schema[field.name].dataType
        if isinstance(field.dataType, TimestampNTZType) and source_type.typeName() == "string":
            if timestamp_format:
                col = F.to_timestamp_ntz(col, F.lit(timestamp_format))
            else:
                portal = F.to_timestamp_ntz(col, F.lit(PORTAL_TIME))
                col = F.when(col.contains("/"), portal).otherwise(col.cast(field.dataType))
        cols.append(col.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    fmt: str = "parquet",
    timestamp_format: str | None = None,
) -> DataFrame:
    """Read a landed export (Parquet or CSV with a header) and bind every file of it to ``schema`` by name.

    CSV fields may be quoted and then hold commas, quotes and line breaks (see ``read_quoted_csv``).
    """
    if fmt == "csv":
        df = read_quoted_csv(spark, path)
    else:
        df = spark.read.option("mergeSchema", True).format(fmt).load(path)
    return bind_by_name(df, schema, timestamp_format=timestamp_format)


def files_id(spark: SparkSession, path: str) -> str:
    """Identifies the files at ``path`` by name, size and change time, so that a replaced file gives another id.

    Only the file listing is read, never the contents.
    """
    files = spark.read.format("binaryFile").load(path)
    seen = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{path}#{seen[0]}-{seen[1]}"


def read_landed_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a landed Parquet table; with ``schema``, bind its columns by name."""
    df = spark.read.parquet(path)
    return bind_by_name(df, schema) if schema is not None else df


def read_trip_stream(
    spark: SparkSession,
    directory: str,
    schema: StructType,
    *,
    file_glob: str | None = None,
    files_per_trigger: int = 1000,
) -> DataFrame:
    """Read landed trip files as a stream, oldest file first, at most ``files_per_trigger`` files per batch.

    ``directory`` may be a glob that matches a single file or a folder of part files. All files in it are read,
    whatever their names, unless ``file_glob`` names some.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(directory)


def read_csv_clean_names(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with a header and inferred types, renaming columns to unique snake case."""
    reader = spark.read.option("header", True).option("inferSchema", True).option("mode", "FAILFAST")
    df = reader.option("multiLine", True).option("escape", '"').csv(path)
    return clean_names(df)


_RING = "array<array<double>>"
_POLYGON_COORDS = f"array<{_RING}>"
_MULTI_COORDS = f"array<array<{_RING}>>"


def read_boundaries(spark: SparkSession, path: str, *, feature_collection: bool = True) -> DataFrame:
    """Zone boundaries from GeoJSON in longitude/latitude, one row per feature.

    Returns the feature properties as columns plus ``geometry`` as part, ring,
    vertex, ``[lon, lat]``; a Polygon becomes a one-part multipolygon. The
    coordinates are first read as raw JSON text, since their nesting depth
    depends on the geometry type. With ``feature_collection`` the file is one
    FeatureCollection document (small, fixed boundary files); otherwise each
    line holds one Feature, which lets large files split.
    """
    reader = spark.read.option("multiLine", feature_collection)
    inferred = reader.json(path)
    feature_type = inferred.schema["features"].dataType.elementType if feature_collection else inferred.schema
    props_type = feature_type["properties"].dataType
    feature = StructType(
        [
            StructField("properties", props_type),
            StructField(
                "geometry",
                StructType([StructField("type", StringType()), StructField("coordinates", StringType())]),
            ),
        ]
    )
    if feature_collection:
        features = (
            reader.schema(StructType([StructField("features", ArrayType(feature))]))
            .json(path)
            .select(F.explode("features").alias("f"))
            .select("f.*")
        )
    else:
        features = reader.schema(feature).json(path)
    props = [f.name for f in props_type.fields]
    coords = F.col("geometry.coordinates")
    geometry = F.when(
        F.col("geometry.type") == "Polygon", F.array(F.from_json(coords, _POLYGON_COORDS))
    ).when(F.col("geometry.type") == "MultiPolygon", F.from_json(coords, _MULTI_COORDS))
    return features.select(*[F.col(f"properties.{p}").alias(p) for p in props], geometry.alias("geometry"))
