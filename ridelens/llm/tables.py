"""Reading corpus tables and keeping intermediate ones in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ridelens.sources.tables import checkpoint_root

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes `df` to the shared folder and reads it back.

    That cuts the lineage, so a lost executor costs no recomputation of what came before, and tells Spark the true
    size, from which it chooses between broadcast and shuffled joins. Texts take much less room with zstd than with
    Spark's default.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables of one computation, which leave the shared folder as soon as they are dropped.

    Shuffle files of a table go once it is written, so that the room on disk is that of one step, not of all of them.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """Like the function `stored`, for a table that `drop` may remove."""
        path = new_folder(self._spark, name)
        with _shuffles_removed(self._spark):
            df.write.option("compression", "zstd").parquet(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._paths[id(table)] = table, path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Removes tables that this object stored; nothing may read them later."""
        for table in tables:
            _, path = self._paths.pop(id(table))
            folder = self._spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self._spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)

    def drop_all(self) -> None:
        """Removes every table that is left."""
        self.drop(*[table for table, _ in self._paths.values()])


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Lets Spark remove the shuffle files of each query when it ends."""
    before = spark.conf.get(_REMOVE_SHUFFLES, None)
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_REMOVE_SHUFFLES)
        else:
            spark.conf.set(_REMOVE_SHUFFLES, before)
