"""Rolling estimates from monthly summaries against exact figures from the trips."""

from decimal import Decimal

import duckdb
import pytest

from ridelens.plans import jobs
from ridelens.plans.summaries import ROUTES, rolling_year_estimates, update_summaries
from ridelens.operators.summaries import monthly_fares, monthly_routes, rolling_estimates
from ridelens.sources.tables import TableStore
from tests.builders import trips, ts

EXACT = """WITH t AS (
  SELECT *, CAST(date_trunc('month', trip_start_timestamp) AS DATE) AS m,
         fare BETWEEN 1 AND 1000 AND trip_total BETWEEN 1 AND 1000 AND trip_miles BETWEEN 0 AND 250
         AND trip_seconds BETWEEN 30 AND 21600 AS valid
  FROM read_parquet('{}') WHERE trip_start_timestamp IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series(MIN(m), MAX(m), INTERVAL 1 MONTH)) AS DATE) AS month FROM t)
SELECT month, list(fare ORDER BY fare) FILTER (valid),
       COUNT(DISTINCT pickup_census_tract || '|' || dropoff_census_tract)
FROM months JOIN t ON m BETWEEN month - INTERVAL 11 MONTH AND month GROUP BY month"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_figures_from_trips(spark, data_root, folder):
    exact = {m: (fares or [], pairs) for m, fares, pairs in duckdb.sql(EXACT.format(f"{data_root}/{folder}/trips.parquet")).fetchall()}
    got = rolling_year_estimates(spark, f"{data_root}/{folder}").collect()
    assert {r.month for r in got} == exact.keys()
    for r in got:
        fares, pairs = exact[r.month]
        assert r.trips == len(fares) and abs(r.od_pairs - pairs) <= 0.05 * pairs
        for q, fare in ((0.5, r.fare_p50), (0.9, r.fare_p90), (0.95, r.fare_p95)):
            ranks = [i for i, f in enumerate(fares, 1) if f == fare]
            assert min(abs(i - q * len(fares)) for i in ranks) <= 0.01 * len(fares) + 1


def test_only_changed_months_are_summarised_again(spark, scratch_dir):
    raw, built = (TableStore(spark, scratch_dir, name) for name in ("raw_trips", "built_summaries"))
    ride = lambda i, day, fare: {"trip_id": i, "trip_start": ts(day), "fare": Decimal(fare), "pickup_census_tract": i, "dropoff_census_tract": "x"}
    table = jobs.publish_trips(raw, trips(spark, [ride("a", "2020-01-05", 5), ride("b", "2020-02-05", 7), ride("c", "2020-04-01", 9)], valid=True))
    assert update_summaries(raw, table, built) == ["2020-01-01", "2020-02-01", "2020-04-01"]
    assert update_summaries(raw, table, built) == []
    table = jobs.upsert_by_month(raw, table, trips(spark, [ride("b", "2020-04-02", 8), ride("d", "2020-04-03", 2000)], valid=True))
    assert update_summaries(raw, table, built) == ["2020-04-01"]
    stored = jobs.read_trips(raw, table)
    fares, routes = built.read("monthly_fares"), built.read(ROUTES)
    got = rolling_estimates(fares, routes, 2).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, rolling_estimates(monthly_fares(stored), monthly_routes(stored), 2).collect()))
    figures = {r.month.month: (r.trips, r.fare_p50, r.od_pairs) for r in got}
    assert figures == {1: (1, 5, 1), 2: (1, 5, 1), 3: (0, None, 0), 4: (2, 8, 3)}


def test_no_trips(spark):
    none = trips(spark, [])
    assert rolling_estimates(monthly_fares(none), monthly_routes(none)).count() == 0
