"""What a refresh leaves out of step with the source; all trips are made up for the tests."""

import datetime as dt
from decimal import Decimal

from ridelens.operators.ingest import refresh_audit
from tests.builders import trips, ts

CUTOFF = dt.date(2021, 3, 29)
OLD, AT_CUTOFF, NEW = ts("2021-03-28 23:45"), ts("2021-03-29 00:00"), ts("2021-04-02 10:00")


def _row(trip_id, start, fare="5.00"):
    return {"trip_id": trip_id, "trip_start": start, "fare": None if fare is None else Decimal(fare)}


def test_each_status(spark):
    stored = [
        _row("same", OLD),
        _row("same", OLD),
        _row("no fare", OLD, None),
        _row("corrected", OLD),
        _row("two fares", OLD, "5.00"),
        _row("two fares", OLD, "6.00"),
        _row("gone", AT_CUTOFF),
        _row("gone in part", OLD),
        _row("gone in part", NEW),
        _row("not sent again", OLD),
        _row("no start", None),
        _row(None, NEW),
        _row("case", NEW),
    ]
    export = [
        _row("same", OLD),
        _row("no fare", OLD, None),
        _row("corrected", OLD, "7.00"),
        _row("two fares", OLD, "6.00"),
        _row("new", None),
        _row("new", None),
        _row(None, NEW, "1.00"),
        _row("CASE", NEW),
    ]
    got = {tuple(r) for r in refresh_audit(trips(spark, stored), trips(spark, export), CUTOFF).collect()}
    assert got == {
        ("corrected", "changed", 1, 1),
        ("two fares", "changed", 2, 1),
        ("gone", "withdrawn", 1, 0),
        ("gone in part", "withdrawn", 2, 0),
        ("new", "missing", 0, 2),
        ("case", "withdrawn", 1, 0),
        ("CASE", "missing", 0, 1),
    }


def test_nothing_is_withdrawn_without_a_cutoff(spark):
    stored, export = trips(spark, [_row("a", None)]), trips(spark, [_row("b", NEW)])
    assert [tuple(r) for r in refresh_audit(stored, export, None).collect()] == [("b", "missing", 0, 1)]
