"""Cuts a corpus into shards of nearly equal bytes without ever separating equal texts.

Documents are ordered by a hash of their text, so copies stand together and form one atomic group. Among all ways to
cut that order into contiguous shards, the one whose largest shard is smallest is found by binary search: a capacity is
feasible if filling one shard after the other, up to the capacity, needs no more than the given number of shards.
The search runs on group ends, of which only the first and the last in each of at most BLOCKS spans are known at a time.
Taking any place inside a span for an end gives a capacity that is never too large. If all its cuts are real ends, it is
the exact optimum; otherwise the spans that hold the other cuts are divided further, and the search goes on from there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.tables import read, stored

SHARDS = 8
BLOCKS = 1 << 16


def greedy_cuts(ends: np.ndarray, capacity: int, shards: int, firsts: np.ndarray | None = None) -> list[int] | None:
    """Ends of contiguous shards of at most `capacity` bytes, or None if more than `shards` were needed.

    `ends` holds the running size after each group, ascending. With `firsts`, groups are known by spans: from the end of
    a span's first group to that of its last, every place counts as an end.
    """
    firsts, cuts, before = ends if firsts is None else firsts, [], 0
    for _ in range(shards):
        if before + capacity >= ends[-1]:
            return [*cuts, int(ends[-1])]
        at = int(np.searchsorted(firsts, before + capacity, "right")) - 1
        if at < 0 or ends[at] <= before:
            return None
        before = min(int(ends[at]), before + capacity)
        cuts.append(before)
    return None


def smallest_capacity(
    ends: np.ndarray, shards: int, low: int = 1, firsts: np.ndarray | None = None
) -> tuple[int, list[int]]:
    """The smallest feasible capacity of at least `low`, and its cuts."""
    high = int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(ends, middle, shards, firsts):
            high = middle
        else:
            low = middle + 1
    return high, greedy_cuts(ends, high, shards, firsts)


def best_cuts(ends: DataFrame, size: int, shards: int, blocks: int = BLOCKS) -> list[int]:
    """The cuts with the smallest largest shard, from `ends` (end), the running size after each group up to `size`.

    No more than about `blocks` spans are read at a time.
    """
    firsts, lasts = _spans(ends, [(1, size)], blocks)
    capacity = 1
    while True:
        capacity, cuts = smallest_capacity(lasts, shards, capacity, firsts)
        unsure = np.setdiff1d(cuts, np.append(firsts, lasts))
        if not len(unsure):
            return cuts
        at = np.unique(np.searchsorted(lasts, unsure))
        finer = _spans(ends, list(zip(firsts[at].tolist(), lasts[at].tolist(), strict=True)), blocks)
        firsts, lasts = (np.sort(np.append(np.delete(x, at), y)) for x, y in zip((firsts, lasts), finer, strict=True))


def _spans(ends: DataFrame, within: list[tuple[int, int]], blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last end in each of about `blocks` equal parts of the given stretches, where there is any."""
    parts, end, part = max(2, blocks // len(within)), F.col("end"), []
    for i, (first, last) in enumerate(within):
        width = -(-(last - first + 1) // parts)
        part.append(F.when(end.between(first, last), F.floor((end - first) / width) + i * parts))
    found = ends.select("end", F.coalesce(*part).alias("part")).where("part is not null").groupBy("part")
    rows = found.agg(F.min("end").alias("first"), F.max("end").alias("last")).collect()  # bounded by `blocks`
    return np.sort(np.array([r["first"] for r in rows], np.int64)), np.sort(np.array([r["last"] for r in rows], np.int64))


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the task's number and the rows and bytes before each row in it."""
    part, rows, size = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        after = size + np.cumsum(sizes)
        yield pa.RecordBatch.from_arrays(
            [
                *batch.columns,
                pa.array(np.full(len(batch), part, np.int32)),
                pa.array(rows + np.arange(len(batch))),
                pa.array(after - sizes),
            ],
            [*batch.schema.names, "part", "row", "start"],
        )
        rows += len(batch)
        size = int(after[-1]) if len(batch) else size


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Puts every row of `docs` (doc_id, text) into one of `shards` shards.

    Returns doc_id; size, the text's UTF-8 bytes plus one; text_crc32; shard; and slot, the row's place in its shard.
    Equal texts share a shard. A null text counts as an empty one, except that its crc32 is that of no bytes as well.
    Repeated and null ids keep a row each; other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("text_key"),
    )
    rows = rows.repartitionByRange("text_key", "doc_id").sortWithinPartitions("text_key", "doc_id")
    schema = f"{_ddl(rows)}, part int, row long, start long"
    rows = stored(rows.mapInArrow(_running, schema), "sharding")

    # one row per task that wrote, not per document
    parts = rows.groupBy("part").agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).orderBy("part").collect()
    if not parts:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    n, size, offsets = 0, 0, []
    for p in parts:
        offsets.append((p.part, n, size))
        n, size = n + p.n, size + p.bytes
    offsets = spark.createDataFrame(offsets, "part int, rows_before long, bytes_before long")
    rows = rows.join(F.broadcast(offsets), "part")
    rows = rows.withColumns(
        {"row": F.col("row") + F.col("rows_before"), "start": F.col("start") + F.col("bytes_before")}
    )

    ends = rows.groupBy("text_key").agg(F.max(F.col("start") + F.col("size")).alias("end")).select("end")
    cuts = best_cuts(stored(ends, "group-ends"), size, shards)

    shard = sum(((F.col("start") >= cut).cast("int") for cut in cuts[:-1]), F.lit(0))
    rows = rows.withColumn("shard", shard)
    first = rows.groupBy("shard").agg(F.min("row").alias("first"))
    return rows.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")
    )


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a corpus folder in eight shards of nearly equal bytes."""
    return shard_documents(read(spark, folder, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
