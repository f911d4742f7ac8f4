"""Stored monthly summaries of the loaded trips, and the reports answered from them alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators.summaries import monthly_fares, monthly_routes, rolling_estimates
from ridelens.plans import jobs
from ridelens.sources.schemas import TRIPS_BY_MONTH
from ridelens.sources.tables import PublishedTable, TableStore

FARES, ROUTES = "monthly_fares", "monthly_routes"


def update_summaries(trips: TableStore, table: PublishedTable, summaries: TableStore) -> list[str]:
    """Bring the summaries up to date with a version of the stored trips, and return the months that were summarised.

    Each version notes which folder of trips every month was summarised from. Only months with another folder since then
    are read and written; those that are gone are dropped.
    """
    now = {month: path for month, path, _ in table.partitions if month is not None}
    current = summaries.current(ROUTES)
    before = dict(line.split("=", 1) for line in (current.note or "").splitlines()) if current else {}
    changed = sorted(month for month in now if before.get(month) != now[month])
    gone = [month for month in before if month not in now]
    if current and not changed and not gone:
        return []
    rows = trips.read_version(table, TRIPS_BY_MONTH, partitions=changed)
    note = "\n".join(f"{month}={path}" for month, path in now.items())
    written = [
        summaries.write_partitions(
            summary, name, "month", base=summaries.current(name), replaced=changed + gone, note=note
        )
        for name, summary in ((FARES, monthly_fares(rows)), (ROUTES, monthly_routes(rows)))
    ]
    summaries.create_namespace()
    summaries.record(*written)
    return changed


def rolling_year_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Load the trips, summarise their months, and estimate fares and routes of every twelve months from the summaries."""
    store, summaries = jobs.raw_store(spark), jobs.analysis_store(spark)
    jobs.load_trips(spark, folder)
    update_summaries(store, store.current("trips"), summaries)
    return rolling_estimates(summaries.read(FARES), summaries.read(ROUTES))
