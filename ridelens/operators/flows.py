"""Zone counts, origin-destination matrices and flow splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.dates import day_of_week, hour_floor
from ridelens.operators.compare import share_crosstab
from ridelens.operators.periods import exclude_hubs, known_zones
from ridelens.study import DEFAULT_STUDY, Study

INTRA_TRACT = "Intra (Within Same Tract)"
INTER_TRACT = "Inter (Different Tract)"
INTRA_AREA = "Intra (Within Same Community Area)"
INTER_AREA = "Inter (Different Community Area)"
AIRPORT_TRIP = "To or From O'Hare/Midway"
OTHER_TRIP = "Other Trip"


def pickups_by_tract(base: DataFrame) -> DataFrame:
    """Trips per (event group, year, pickup tract), NULL tracts dropped.

    The downtown tract holds a large share of pickups; partial aggregation
    collapses it map-side before the shuffle, so no task sees its raw rows.
    """
    return (
        known_zones(base, ["pickup_census_tract"])
        .groupBy("covid_group", "year", "pickup_census_tract")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def dropoffs_by_tract(base: DataFrame) -> DataFrame:
    """Trips per (event group, year of trip end, dropoff tract); a NULL end year is its own group."""
    return (
        known_zones(base, ["dropoff_census_tract"])
        .groupBy("covid_group", F.year("trip_end").cast("int").alias("year"), "dropoff_census_tract")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def od_by_tract(base: DataFrame) -> DataFrame:
    """Ordered tract-to-tract trip counts per (event group, year); same-tract pairs kept."""
    return (
        known_zones(base, ["pickup_census_tract", "dropoff_census_tract"])
        .groupBy("covid_group", "year", "pickup_census_tract", "dropoff_census_tract")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def od_by_area(base: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Ordered area-to-area trip counts per (event group, year), airport trips excluded.

    A trip with a NULL tract is dropped even when both areas are known.
    """
    zoned = known_zones(base, ["pickup_community_area", "dropoff_community_area"])
    return (
        exclude_hubs(zoned, ["pickup_census_tract", "dropoff_census_tract"], study.airport_tracts)
        .groupBy("covid_group", "year", "pickup_community_area", "dropoff_community_area")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def hourly_pickups_by_area(base: DataFrame) -> DataFrame:
    """Trips per (year, event group, pickup area, clock hour of the start); a NULL area is a group."""
    t = F.col("trip_start")
    return base.groupBy(
        "year",
        "covid_group",
        "pickup_community_area",
        hour_floor(t).alias("pickup_hour"),
        F.hour(t).alias("hour_of_day"),
        day_of_week(t).alias("day_of_week"),
    ).agg(F.count(F.lit(1)).alias("trips"))


def hourly_dropoffs_by_area(base: DataFrame) -> DataFrame:
    """As ``hourly_pickups_by_area`` for dropoffs; year, hour and weekday come from the trip end."""
    t = F.col("trip_end")
    return base.groupBy(
        F.year(t).cast("int").alias("year"),
        "covid_group",
        "dropoff_community_area",
        hour_floor(t).alias("dropoff_hour"),
        F.hour(t).alias("hour_of_day"),
        day_of_week(t).alias("day_of_week"),
    ).agg(F.count(F.lit(1)).alias("trips"))


def intra_inter(od: DataFrame, origin: str, destination: str, same: str, different: str) -> DataFrame:
    """Trips per (event group, year) within one zone versus across zones."""
    label = F.when(F.col(origin) == F.col(destination), F.lit(same)).otherwise(F.lit(different))
    return od.groupBy("covid_group", "year", label.alias("intra_inter")).agg(
        F.sum("trips").cast("long").alias("trips")
    )


def intra_inter_tract(od_tracts: DataFrame) -> DataFrame:
    return intra_inter(od_tracts, "pickup_census_tract", "dropoff_census_tract", INTRA_TRACT, INTER_TRACT)


def intra_inter_area(od_areas: DataFrame) -> DataFrame:
    return intra_inter(od_areas, "pickup_community_area", "dropoff_community_area", INTRA_AREA, INTER_AREA)


def inter_zone_flows(od: DataFrame, origin: str, destination: str, zones: DataFrame, zone_key: str) -> DataFrame:
    """Pairs whose two ends differ and are both known zones."""
    keys = zones.select(F.col(zone_key).alias("_zone")).distinct()
    kept = od.filter(F.col(origin) != F.col(destination))
    kept = kept.join(keys, kept[origin] == keys["_zone"], "left_semi")
    return kept.join(keys, kept[destination] == keys["_zone"], "left_semi")


def airport_trip_split(od_tracts: DataFrame, city_tracts: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Inter-tract city trips touching an airport versus all other inter-tract city trips."""
    flows = inter_zone_flows(od_tracts, "pickup_census_tract", "dropoff_census_tract", city_tracts, "GEOID")
    hubs = list(study.airport_tracts)
    label = F.when(
        F.col("pickup_census_tract").isin(hubs) | F.col("dropoff_census_tract").isin(hubs), F.lit(AIRPORT_TRIP)
    ).otherwise(F.lit(OTHER_TRIP))
    return flows.groupBy("covid_group", "year", label.alias("airports")).agg(
        F.sum("trips").cast("long").alias("trips")
    )


def intra_inter_tract_crosstab(split: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    return share_crosstab(split, "intra_inter", [INTRA_TRACT, INTER_TRACT], study)


def intra_inter_area_crosstab(split: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    return share_crosstab(split, "intra_inter", [INTRA_AREA, INTER_AREA], study)


def airport_crosstab(split: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    return share_crosstab(split, "airports", [AIRPORT_TRIP, OTHER_TRIP], study)


def approx_distinct_od_pairs(base: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ordered tract pairs and pickup tracts per (event group, year).

    HyperLogLog++ sketches (``approx_count_distinct``) merge map-side, so the
    shuffle carries one small sketch per group and task, whatever the volume.
    """
    zoned = known_zones(base, ["pickup_census_tract", "dropoff_census_tract"])
    pair = F.concat_ws("|", "pickup_census_tract", "dropoff_census_tract")
    return zoned.groupBy("covid_group", "year").agg(
        F.approx_count_distinct(pair, rsd).alias("od_pairs"),
        F.approx_count_distinct("pickup_census_tract", rsd).alias("pickup_tracts"),
    )
