"""Landed-file readers, declared schemas and the versioned table store."""

from ridelens.sources.landed import (
    read_export,
    read_landed_table,
    read_trip_stream,
)
from ridelens.sources.tables import PublishedTable, TableStore, checkpoint_root, default_store

__all__ = [
    "read_export",
    "read_landed_table",
    "read_trip_stream",
    "PublishedTable",
    "TableStore",
    "checkpoint_root",
    "default_store",
]
