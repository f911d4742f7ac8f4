"""A versioned Parquet table store.

Every publish writes a complete new version of a table into its own folder and
then records it in the table's ``_published`` log. Readers resolve the newest
recorded version, so a write that stops midway is never seen, and a rerun
simply publishes another version. Nothing is overwritten or deleted in place.

The store root is a shared folder (HDFS, object store or a network mount). By
default it is the session's ``spark.sql.warehouse.dir``; streaming checkpoints
go under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

_LOG = "_published"
_LOG_SCHEMA = StructType(
    [
        StructField("version", StringType()),
        StructField("path", StringType()),
        StructField("rows", LongType()),
        StructField("partition_by", StringType()),
        StructField("parent", StringType()),
        StructField("note", StringType()),
        StructField("partitions", StringType()),
        StructField("schema", StringType()),
    ]
)
_PART = "_part"
_NULL_PART = "__HIVE_DEFAULT_PARTITION__"


def new_version() -> str:
    """A version id that sorts by creation time."""
    return f"{time.time_ns():020d}"


@dataclass(frozen=True)
class PublishedTable:
    name: str
    version: str
    path: str
    rows: int
    partition_by: tuple[str, ...] = ()
    parent: str | None = None
    note: str | None = None
    # For month-style partitioned versions: (partition value, folder, rows) per partition.
    partitions: tuple[tuple[str | None, str, int], ...] | None = None
    schema: str | None = None

    def partition_values(self) -> list[str | None]:
        return [value for value, _, _ in self.partitions or ()]

class TableStore:
    """Tables under ``root/namespace/name``, each a sequence of immutable versions."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "analysis", *, register: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self.register = register

    def table_path(self, name: str) -> str:
        return f"{self.root}/{self.namespace}/{name}"

    def create_namespace(self) -> None:
        """Create the catalog namespace the tables are registered in, if absent."""
        if self.register:
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace}`")

    def publish(self, df: DataFrame, name: str, **options) -> PublishedTable:
        """Write ``df`` as a new version of ``name`` (see ``write``) and make it current once complete."""
        table = self.write(df, name, **options)
        self.record(table)
        return table

    def record(self, *tables: PublishedTable) -> None:
        """Make written versions visible. Versions of one table share one log file, so readers see all or none.

        The last version given of each table is the one registered in the catalog.
        """
        for name in dict.fromkeys(t.name for t in tables):
            versions = [t for t in tables if t.name == name]
            rows = [
                (
                    t.version,
                    t.path,
                    t.rows,
                    ",".join(t.partition_by),
                    t.parent,
                    t.note,
                    None if t.partitions is None else json.dumps(t.partitions),
                    t.schema,
                )
                for t in versions
            ]
            self.spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.mode("errorifexists").json(
                f"{self.table_path(name)}/{_LOG}/{versions[-1].version}-{uuid.uuid4().hex[:12]}"
            )
            self._register(versions[-1])

    def write(
        self,
        df: DataFrame,
        name: str,
        *,
        partition_by: tuple[str, ...] | list[str] = (),
        version: str | None = None,
        max_records_per_file: int | None = None,
        parent: str | None = None,
        note: str | None = None,
    ) -> PublishedTable:
        """Write the data of a new version of ``name``, which stays invisible until ``record`` is called.

        ``parent`` names the version the new one was derived from and ``note``
        what was applied to it, so a rerun can find the state it started from.
        """
        version = version or new_version()
        data_path = f"{self.table_path(name)}/data-{version}-{uuid.uuid4().hex[:12]}"
        # The row count is observed while writing, so publishing needs no second pass.
        observation = Observation()
        observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        writer = observed.write.format("parquet").mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        writer.save(data_path)
        rows = int(observation.get["rows"])
        return PublishedTable(name, version, data_path, rows, tuple(partition_by), parent, note)

    def publish_many(
        self, tables: dict[str, DataFrame], *, max_parallel: int = 4
    ) -> dict[str, PublishedTable]:
        """Publish independent tables concurrently, as parallel Spark jobs, then register them in order.

        Small aggregate tables each need only a few tasks; running their jobs
        side by side keeps the cluster busy instead of queueing them one by one.
        """
        from concurrent.futures import ThreadPoolExecutor

        writer = TableStore(self.spark, self.root, self.namespace, register=False)
        with ThreadPoolExecutor(max_workers=max_parallel) as pool:
            futures = {name: pool.submit(writer.publish, df, name) for name, df in tables.items()}
            published = {name: f.result() for name, f in futures.items()}
        for table in published.values():
            self._register(table)
        return published

    def _register(self, table: PublishedTable) -> None:
        """Point the table's name in the catalog to this version.

        The name is a view over the version's files, replaced in one statement, so SQL readers always find a whole table.
        """
        if not self.register:
            return
        self.create_namespace()
        folders = [table.path] if table.partitions is None else [path for _, path, _ in table.partitions]
        if folders:
            root = self.table_path(table.name) + "/"
            source = folders[0] if len(folders) == 1 else root + "{" + ",".join(f.removeprefix(root) for f in folders) + "}"
            query = f"SELECT * FROM parquet.`{source}`"
        else:
            columns = StructType.fromJson(json.loads(table.schema)).fields
            nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in columns)
            query = f"SELECT {nulls} WHERE false"
        self.spark.sql(f"CREATE OR REPLACE VIEW `{self.namespace}`.`{table.name}` AS {query}")

    def current(self, name: str) -> PublishedTable | None:
        """The newest complete version of ``name``, or None if it was never published."""
        return self.version_at_most(name, None)

    def version_at_most(self, name: str, version: str | None) -> PublishedTable | None:
        """The newest complete version of ``name`` not later than ``version`` (None: any)."""
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).json(f"{self.table_path(name)}/{_LOG}/*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        if version is not None:
            log = log.filter(F.col("version") <= version)
        rows = log.orderBy(F.col("version").desc(), F.col("path").desc()).limit(1).collect()
        if not rows:
            return None
        row = rows[0]
        parts = tuple(p for p in (row["partition_by"] or "").split(",") if p)
        partitions = None
        if row["partitions"] is not None:
            partitions = tuple((v, path, n) for v, path, n in json.loads(row["partitions"]))
        return PublishedTable(
            name, row["version"], row["path"], row["rows"], parts, row["parent"], row["note"], partitions, row["schema"]
        )

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the current version of ``name``."""
        table = self.current(name)
        if table is None:
            raise LookupError(f"table {self.namespace}.{name} has never been published")
        return self.read_version(table, schema)

    def read_version(
        self,
        table: PublishedTable,
        schema: StructType | None = None,
        *,
        partitions: list[str | None] | None = None,
    ) -> DataFrame:
        """Read one version; for a partitioned version, optionally only some partition values."""
        if table.partitions is None:
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            return reader.parquet(table.path)
        schema = schema or StructType.fromJson(json.loads(table.schema))
        wanted = None if partitions is None else set(partitions)
        paths = [path for value, path, _ in table.partitions if wanted is None or value in wanted]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def publish_partitions(self, df: DataFrame, name: str, partition_col: str, **options) -> PublishedTable:
        """Write a version partition by partition (see ``write_partitions``) and make it current once complete."""
        table = self.write_partitions(df, name, partition_col, **options)
        self.record(table)
        return table

    def write_partitions(
        self,
        df: DataFrame,
        name: str,
        partition_col: str,
        *,
        base: PublishedTable | None = None,
        replaced: list[str | None] = (),
        sort_within: tuple[str, ...] = (),
        version: str | None = None,
        parent: str | None = None,
        note: str | None = None,
    ) -> PublishedTable:
        """Write, without making it visible, a version made of ``df``'s partitions plus ``base``'s other partitions, unchanged.

        ``df`` holds complete new contents for every partition value it has and
        for every value in ``replaced`` (a replaced value ``df`` lacks is dropped).
        Only those partitions are written; the others are shared with ``base``.
        Files keep ``partition_col`` as a data column, so each partition folder
        reads on its own.
        """
        version = version or new_version()
        data_path = f"{self.table_path(name)}/data-{version}-{uuid.uuid4().hex[:12]}"
        out = df.withColumn(_PART, F.col(partition_col).cast("string"))
        (
            out.sortWithinPartitions(_PART, *sort_within)
            .write.format("parquet")
            .mode("errorifexists")
            .partitionBy(_PART)
            .save(data_path)
        )
        try:
            counts = (
                self.spark.read.parquet(data_path)
                .groupBy(F.col(_PART).cast("string").alias("v"))
                .count()
                .collect()
            )
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            counts = []  # nothing was written: every replaced partition is now empty
        written = {r["v"]: (f"{data_path}/{_PART}={r['v'] if r['v'] is not None else _NULL_PART}", r["count"])
                   for r in counts}
        dropped = set(replaced) | set(written)
        kept = [(v, path, n) for v, path, n in (base.partitions or ()) if v not in dropped] if base else []
        partitions = kept + [(v, path, n) for v, (path, n) in written.items()]
        partitions.sort(key=lambda p: (p[0] is None, p[0] or ""))
        rows = sum(n for _, _, n in partitions)
        schema = df.schema.json()
        return PublishedTable(
            name, version, data_path, rows, (partition_col,), parent, note, tuple(partitions), schema
        )


def default_store(spark: SparkSession, namespace: str = "analysis") -> TableStore:
    """The store under the session's warehouse folder."""
    return TableStore(spark, spark.conf.get("spark.sql.warehouse.dir"), namespace)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A folder set at runtime with ``SparkContext.setCheckpointDir`` counts too;
    without either, a folder inside the warehouse is used.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
