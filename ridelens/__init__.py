"""ridelens: ride-hailing trip analytics as Spark DataFrame jobs.

The package loads and refreshes trip, driver and vehicle exports, joins them to
zone and census tables, and compares two study years before and after an event
date: volumes, time-of-day profiles, fares, zone ranks, origin-destination flows,
airport traffic and driver activity.

Layout:

* ``ridelens.study``      -- the study parameters (periods, bounds, labels).
* ``ridelens.functions``  -- column expressions shared by the operators.
* ``ridelens.sources``    -- landed-file readers, schemas and the versioned table store.
* ``ridelens.operators``  -- ``DataFrame -> DataFrame`` analysis operators.
* ``ridelens.plans``      -- end-to-end jobs that read a landing folder and run operators.
* ``ridelens.streaming``  -- Structured Streaming versions of the incremental jobs.
"""

from ridelens.study import Study, DEFAULT_STUDY

__all__ = ["Study", "DEFAULT_STUDY"]
