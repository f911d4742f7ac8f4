"""An index from trip ids to the start months that hold them, bucketed by id.

A refresh asks which months hold the ids of its batch. The index keeps only hashes of ids and their months, dealt to
buckets by hash on disk, so Spark joins it with a batch bucket by bucket and shuffles nothing but the batch. Every refresh
adds a part with its own ids. Entries are never removed: a month that no longer holds an id, or holds another one with the
same hash, is merely looked at once more.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.sources.tables import PublishedTable, TableStore

NAME = "trip_id_hashes"
ROWS_PER_BUCKET = 5_000_000


def _part_name(store: TableStore, path: str) -> str:
    return f"`{store.namespace}`.`{NAME}_{hashlib.sha1(path.encode()).hexdigest()}`"


def _declare(store: TableStore, path: str, buckets: int) -> DataFrame:
    """One part of the index, by its name in the catalog, which is what tells Spark about the buckets.

    The name follows from the folder, so any session finds or declares the same table, and no two stores share one.
    """
    name = _part_name(store, path)
    store.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{store.namespace}`")
    store.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (id_hash BIGINT, trip_month DATE) USING parquet "
        f"CLUSTERED BY (id_hash) SORTED BY (id_hash) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return store.spark.table(name)


def add_to_index(store: TableStore, trips: DataFrame, table: PublishedTable) -> None:
    """Index the ids of ``trips`` (trip_id, trip_month), which are all that ``table`` has and its parent version lacks.

    If the parent was never indexed, neither is ``table``.
    """
    parts = []
    if table.parent:
        parent = store.version_at_most(NAME, table.parent)
        if parent is None or parent.version != table.parent:
            return
        parts = json.loads(parent.note)
    buckets = table.rows // ROWS_PER_BUCKET + 1
    part = {"path": f"{store.table_path(NAME)}/data-{table.version}-{uuid.uuid4().hex[:12]}", "buckets": buckets}
    _declare(store, **part)
    ids = trips.filter(F.col("trip_id").isNotNull()).select(F.xxhash64("trip_id").alias("id_hash"), "trip_month").distinct()
    ids.repartition(buckets, "id_hash").write.insertInto(_part_name(store, part["path"]))
    log = PublishedTable(NAME, table.version, part["path"], table.rows, note=json.dumps([*parts, part]))
    TableStore(store.spark, store.root, store.namespace, register=False).record(log)


def months_holding(store: TableStore, table: PublishedTable, ids: DataFrame) -> DataFrame | None:
    """The start months (``trip_month``) that may hold one of ``ids`` in a version, or None if it has no index."""
    index = store.version_at_most(NAME, table.version)
    if index is None or index.version != table.version:
        return None
    ids = ids.select(F.xxhash64("trip_id").alias("id_hash"))
    found = [_declare(store, **part).join(ids, "id_hash", "left_semi").select("trip_month") for part in json.loads(index.note)]
    return reduce(DataFrame.union, found)
