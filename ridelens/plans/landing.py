"""Access to one landing folder of exports and reference tables, each stored as ``<name>.parquet``.

Trip, driver and vehicle exports may also be landed as ``<name>.csv``, a file or a folder of files.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelens.operators.ingest import normalize_drivers, normalize_trips, normalize_vehicles
from ridelens.operators.periods import study_trips
from ridelens.operators.zones import normalize_community_areas, normalize_tracts, normalize_zip_areas
from ridelens.sources.landed import files_id, read_export, read_landed_table
from ridelens.sources.schemas import (
    ACS_ESTIMATES,
    ACS_VARIABLES,
    CENSUS_TRACTS,
    COMMUNITY_AREAS,
    DRIVER_EXPORT,
    TRIP_EXPORT,
    VEHICLE_EXPORT,
    ZIP_AREAS,
)
from ridelens.study import DEFAULT_STUDY, Study

T = TypeVar("T")


class Landing:
    """The landed tables of ``folder``, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _landed(self, name: str, use: Callable[[str, str], T]) -> T:
        """``use(path, format)`` of an export: its Parquet files or, where there are none, its CSV files."""
        try:
            return use(self.path(name), "parquet")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return use(f"{self.folder}/{name}.csv", "csv")

    def files_id(self, name: str) -> str:
        """Identifies the landed files of an export; landing other files at the same path gives another id."""
        return self._landed(name, lambda path, _: files_id(self.spark, path))

    def export(self, name: str, schema: StructType) -> DataFrame:
        return self._landed(name, lambda path, fmt: read_export(self.spark, path, schema, fmt=fmt))

    # Trip exports -------------------------------------------------------
    def trip_export(self, name: str = "trips") -> DataFrame:
        return self.export(name, TRIP_EXPORT)

    def trips(self) -> DataFrame:
        """The trip export normalized to stored columns."""
        return normalize_trips(self.trip_export("trips"))

    def study_trips(self, study: Study = DEFAULT_STUDY) -> DataFrame:
        """The trips of the study periods, tagged with event group and year."""
        return study_trips(self.trips(), study)

    def trip_updates(self) -> DataFrame:
        """The next quarterly export, normalized the same way."""
        return normalize_trips(self.trip_export("trip_updates"))

    # Monthly reports ----------------------------------------------------
    def driver_export(self) -> DataFrame:
        return self.export("driver_reports", DRIVER_EXPORT)

    def drivers(self) -> DataFrame:
        """Driver reports with parsed months; malformed rows are left out (see ``normalize_drivers``)."""
        return normalize_drivers(self.driver_export())[0]

    def vehicle_export(self) -> DataFrame:
        return self.export("vehicle_reports", VEHICLE_EXPORT)

    def vehicles(self) -> DataFrame:
        return normalize_vehicles(self.vehicle_export())[0]

    # Zones and census ---------------------------------------------------
    def community_areas_raw(self) -> DataFrame:
        return read_landed_table(self.spark, self.path("community_areas"), COMMUNITY_AREAS)

    def community_areas(self) -> DataFrame:
        return normalize_community_areas(self.community_areas_raw())

    def tracts_raw(self) -> DataFrame:
        return read_landed_table(self.spark, self.path("census_tracts"), CENSUS_TRACTS)

    def tracts(self) -> DataFrame:
        return normalize_tracts(self.tracts_raw())

    def zip_areas_raw(self) -> DataFrame:
        return read_landed_table(self.spark, self.path("zip_areas"), ZIP_AREAS)

    def zip_areas(self) -> DataFrame:
        return normalize_zip_areas(self.zip_areas_raw())

    def acs_variables(self) -> DataFrame:
        return read_landed_table(self.spark, self.path("acs_variables"), ACS_VARIABLES)

    def acs_estimates(self) -> DataFrame:
        return read_landed_table(self.spark, self.path("acs_estimates"), ACS_ESTIMATES)

    def zip_covid(self) -> DataFrame:
        return read_landed_table(self.spark, self.path("zip_covid_weekly"))

    def city_tract_ids(self) -> DataFrame:
        return self.tracts().select("GEOID").filter(F.col("GEOID").isNotNull())


def landing(spark: SparkSession, source: str | Landing) -> Landing:
    """The tables that a report reads: those of a folder, or ``source`` itself if it already gives access to tables."""
    return source if isinstance(source, Landing) else Landing(spark, source)
