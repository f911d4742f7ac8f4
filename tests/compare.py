"""Row-set comparison of a Spark result with a DuckDB result, with a tolerance for doubles."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

TABLES = (
    "trips",
    "trip_updates",
    "driver_reports",
    "vehicle_reports",
    "community_areas",
    "census_tracts",
    "zip_areas",
    "acs_variables",
    "acs_estimates",
    "zip_covid_weekly",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def same_rows(spark_rows: list[tuple], duck_rows: list[tuple]) -> tuple[bool, str]:
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            for i, (u, w) in enumerate(zip(x, y)):
                if u != w and not (isinstance(u, float) and isinstance(w, float) and math.isclose(u, w, rel_tol=1e-9)):
                    return False, f"first difference: spark {x} duckdb {y}"
    return True, ""
