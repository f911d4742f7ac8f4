"""Exact near-duplicate vectors: a metric range join between blocks of vectors.

On unit vectors a cosine bound is a bound on the distance. Every vector belongs to the cell of its nearest pivot, and the
vectors of a cell are packed into blocks, each with a centre and a radius. By the triangle inequality only blocks whose
balls come within that distance can hold linked vectors, and within two blocks only vectors that come as near to the
other ball. These are compared, each pair of blocks once, so link counts are exact.

Vectors are shuffled once, to their blocks. Pairs of blocks are formed by reading the stored blocks again, never by copying
vectors into further cells, so that the room needed on disk follows the table however many cells a vector is close to.

Equal vectors are compared as one that counts for all of them. Near copies fill as many blocks as they need, and no task
holds more of them than two blocks at a time.

Vectors without structure in many dimensions lie about equally far from all pivots, so that no block can be left out. The
result stays exact, and the work then grows with the square of their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.components import connected_components, local_roots
from ridelens.llm.tables import read, stored

SIMILARITY = 0.95
CELL_VECTORS = 4096
BLOCK_VECTORS = 4096
BLOCK_BYTES = 1 << 21
_PRODUCTS = 1 << 21  # cosines held at a time
_SLACK = 1e-9


def _units(values: np.ndarray) -> np.ndarray:
    values = values.astype(np.float64)
    values /= np.abs(values).max(axis=1)[:, None]
    return values / np.linalg.norm(values, axis=1)[:, None]


def usable_vectors(column: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors that have a direction, in single precision if they came so, else in double, and which rows these are.

    Null vectors, zero vectors, those of another length and those with a null or non-finite component have none.
    """
    kind = column.type.value_type if pa.types.is_float32(column.type.value_type) else pa.float64()
    column = column.cast(pa.list_(kind))
    lengths = np.diff(column.offsets.to_numpy())
    right = column.is_valid().to_numpy(zero_copy_only=False) & (lengths == dimensions)
    values = column.filter(pa.array(right)).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    largest = np.abs(values).max(axis=1, initial=0)
    good = np.isfinite(largest) & (largest > 0)
    right[np.flatnonzero(right)[~good]] = False
    return np.ascontiguousarray(values[good]), right


class _Block(NamedTuple):
    """Vectors with ids from `first` on, how many rows each stands for, the hashes of its values, and a ball around all."""

    first: int
    copies: np.ndarray
    keys: np.ndarray
    x: np.ndarray
    centre: np.ndarray
    radius: float


def _block(row: dict, side: str, kind: str, dimensions: int) -> _Block:
    of = lambda name: row[f"{side}_{name}"]
    return _Block(
        of("first"),
        np.frombuffer(of("copies"), np.int64),
        np.frombuffer(of("keys"), np.int64).reshape(-1, 2),
        _units(np.frombuffer(of("vectors"), kind).reshape(-1, dimensions)),
        np.array(of("centre")),
        of("radius"),
    )


def _linked(x: np.ndarray, y: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of rows of `x` and `y` with a cosine of at least `similarity`, some rows of `x` at a time.

    Single precision tells which rows may have a partner, and double precision decides.
    """
    least = similarity - (x.shape[1] + 8) * 2.0**-23
    rough, others = x.astype(np.float32), np.ascontiguousarray(y.astype(np.float32).T)
    step = max(1, _PRODUCTS // max(1, len(y)))
    for start in range(0, len(x), step):
        near = rough[start : start + step] @ others >= least
        rows = np.flatnonzero(near.any(axis=1))
        if len(rows):
            columns = np.flatnonzero(near[rows].any(axis=0))
            i, j = np.nonzero(x[start + rows] @ y[columns].T >= similarity)
            yield start + rows[i], columns[j]


def _links_of_length(
    vectors: DataFrame, dimensions: int, count: int, first_id: int, similarity: float, block: int
) -> DataFrame:
    """The links of `count` vectors of one length, as (row_id, h, g, n, other): parts of link counts, and a linked row."""
    reach = math.sqrt(2 - 2 * similarity)
    single = vectors.schema["embedding"].dataType.elementType.typeName() == "float"
    kind = "float32" if single else "float64"
    block = max(1, min(block, BLOCK_BYTES // (np.dtype(kind).itemsize * dimensions)))

    # the rows with the lowest hashes of their values are the pivots
    wanted = min(-(-count // CELL_VECTORS), math.isqrt(count) + 1)
    lowest = vectors.select("h").distinct().orderBy("h").limit(wanted)
    chosen = vectors.join(F.broadcast(lowest), "h").groupBy("h").agg(F.first("embedding").alias("embedding")).orderBy("h")
    chosen = pa.Table.from_batches(chosen.toArrow().to_batches()).column("embedding").combine_chunks()
    pivots = _units(usable_vectors(chosen, dimensions)[0])
    if not len(pivots):
        pivots = np.eye(1, dimensions)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finds the cell of each vector; equal vectors of a batch become one row."""
        step = max(1, _PRODUCTS // len(pivots))
        for batch in batches:
            values, right = usable_vectors(batch.column("embedding"), dimensions)
            if not len(values):
                continue
            h, g = (batch.column(c).to_numpy()[right] for c in ("h", "g"))
            order = np.lexsort((g, h))
            h, g = h[order], g[order]
            first = np.flatnonzero(np.append(True, (h[1:] != h[:-1]) | (g[1:] != g[:-1])))
            copies, values = np.diff(np.append(first, len(h))), values[order[first]]
            for i in range(0, len(first), step):
                part, at = values[i : i + step], first[i : i + step]
                cell = (_units(part) @ pivots.T).argmax(axis=1)
                vector = pa.array([v.tobytes() for v in part], pa.binary())
                columns = [pa.array(c) for c in (cell, h[at], g[at], copies[i : i + step])]
                yield pa.RecordBatch.from_arrays([*columns, vector], ["cell", "h", "g", "copies", "vector"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Packs sorted vectors into blocks that stay inside a cell; equal vectors follow each other and become one."""
        next_id = first_id + (TaskContext.get().partitionId() << 28)
        held = None

        def packed(rows: tuple[np.ndarray, ...]) -> pa.RecordBatch:
            nonlocal next_id
            _, keys, copies, values = rows
            x = _units(values)
            centre = x.mean(axis=0)
            radius = float(np.linalg.norm(x - centre, axis=1).max())
            row = {"first": next_id, "copies": copies.tobytes(), "keys": keys.tobytes(), "vectors": values.tobytes()}
            next_id += len(x)
            return pa.RecordBatch.from_pylist([row | {"centre": centre.tolist(), "radius": radius}])

        for batch in batches:
            if not len(batch):
                continue
            keys = np.stack([batch.column(c).to_numpy() for c in ("h", "g")], axis=1)
            values = np.frombuffer(b"".join(batch.column("vector").to_pylist()), kind).reshape(-1, dimensions)
            rows = (batch.column("cell").to_numpy(), keys, batch.column("copies").to_numpy(), values)
            if held:
                rows = tuple(np.concatenate(x) for x in zip(held, rows, strict=True))
            cells, keys, copies, values = rows
            changed = cells[1:] != cells[:-1]
            first = np.flatnonzero(np.append(True, changed | (keys[1:] != keys[:-1]).any(axis=1)))
            cells, keys, copies, values = cells[first], keys[first], np.add.reduceat(copies, first), values[first]
            edges = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist(), len(cells)]
            starts = [i for a, b in zip(edges[:-1], edges[1:], strict=True) for i in range(a, b, block)]
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                yield packed((cells[a:b], keys[a:b], copies[a:b], values[a:b]))
            a = starts[-1]
            held = cells[a:], keys[a:], copies[a:], values[a:]
        if held:
            yield packed(held)

    def links_between(a: _Block, b: _Block) -> pa.RecordBatch:
        """The linked vectors of two blocks, or of one with itself: parts of their link counts, and one they are linked to."""
        alone = a.first == b.first
        ids, copies, keys = a.first + np.arange(len(a.x)), a.copies, a.keys
        mine = np.flatnonzero(np.linalg.norm(a.x - b.centre, axis=1) <= b.radius + reach + _SLACK)
        theirs, offset = mine, 0
        if not alone:
            theirs, offset = np.flatnonzero(np.linalg.norm(b.x - a.centre, axis=1) <= a.radius + reach + _SLACK), len(ids)
            ids = np.append(ids, b.first + np.arange(len(b.x)))
            copies, keys = np.append(copies, b.copies), np.concatenate([keys, b.keys])
        counts, roots = copies - 1 if alone else np.zeros(len(ids), np.int64), np.arange(len(ids))
        for i, j in _linked(a.x[mine], b.x[theirs], similarity):
            i, j = mine[i], theirs[j] + offset
            other = i != j
            i, j = i[other], j[other]
            counts += np.bincount(i, copies[j], len(ids)).astype(np.int64)
            if not alone:
                counts += np.bincount(j, copies[i], len(ids)).astype(np.int64)
            roots = local_roots(len(ids), i, j, roots)
        linked = np.flatnonzero(counts)
        h, g = np.ascontiguousarray(keys[linked].T)
        return pa.record_batch({"row_id": ids[linked], "h": h, "g": g, "n": counts[linked], "other": ids[roots[linked]]})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = None
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                if a is None or a.first != row["a_first"]:
                    a = _block(row, "a", kind, dimensions)
                b = a if a.first == row["b_first"] else _block(row, "b", kind, dimensions)
                yield links_between(a, b)

    dealt = vectors.select("h", "g", "embedding").mapInArrow(deal, "cell long, h long, g long, copies long, vector binary")
    dealt = dealt.repartitionByRange(count // (2 * BLOCK_VECTORS) + 1, "cell", "h").sortWithinPartitions("cell", "h", "g")
    columns = "first long, copies binary, keys binary, vectors binary, centre array<double>, radius double"
    blocks = stored(dealt.mapInArrow(pack, columns), "vector-blocks")

    a, b = (blocks.select(*[F.col(c).alias(f"{side}_{c}") for c in blocks.columns]) for side in "ab")
    # of the two orders of a pair one is taken, by a rule that spreads the pairs evenly over the tasks
    even = F.xxhash64("a_first").bitwiseXOR(F.xxhash64("b_first")).bitwiseAND(F.lit(1)) == 0
    once = F.when(F.col("a_first") == F.col("b_first"), True).otherwise((F.col("a_first") < F.col("b_first")) == even)
    squares = F.zip_with("a_centre", "b_centre", lambda x, y: (x - y) * (x - y))
    gap = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda x, y: x + y))
    within = gap <= F.col("a_radius") + F.col("b_radius") + F.lit(reach + _SLACK)
    pairs = a.hint("shuffle_replicate_nl").join(b, once & within)
    return stored(pairs.mapInArrow(compare, "row_id long, h long, g long, n long, other long"), "vector-links")


def link_vectors(vectors: DataFrame, similarity: float = SIMILARITY, block: int = BLOCK_VECTORS) -> DataFrame:
    """Links the rows of `vectors` (h, g, embedding) whose cosine is at least `similarity`.

    `h` and `g` are hashes of the values, and rows that agree in both are equal. Returns (h, g, n_links, component) for the
    vectors that have a link, also one to an equal row: the number of rows linked to each, and the group they form.
    At most `block` vectors are compared with as many others at a time. Vectors are compared with all of their length.
    """
    found = vectors.sparkSession.createDataFrame([], "row_id long, h long, g long, n long, other long")
    size = F.size("embedding")
    lengths = vectors.where(size > 0).groupBy(size.alias("length")).count().orderBy("length").collect()
    for k, row in enumerate(lengths):
        alike = vectors.where(size == row.length)
        found = found.union(_links_of_length(alike, row.length, row["count"], k << 48, similarity, block))
    groups = connected_components(found.select(F.col("row_id").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("row_id", "h", "g").agg(F.sum("n").alias("n_links"))
    linked = counts.join(groups, F.col("row_id") == F.col("id"), "left")
    # equal vectors halfway between two pivots may have come to both cells; they are linked, so either row tells all
    return linked.groupBy("h", "g").agg(
        F.max("n_links").alias("n_links"), F.min(F.coalesce("component", "row_id")).alias("component")
    )


def near_duplicate_vectors(
    vectors: DataFrame, similarity: float = SIMILARITY, block: int = BLOCK_VECTORS
) -> DataFrame:
    """One row for each row of `vectors` (vec_id, embedding) with its links and its group.

    Returns vec_id; n_links, the other rows with a cosine of at least `similarity`; component_id, the smallest vec_id
    reachable by links; and kept, true for that smallest one. Null, zero and non-finite vectors link with nothing,
    and vectors of different lengths not with each other.
    Rows that repeat a vec_id are vectors of their own. Null ids form no name for a group of others.
    """
    same = {"h": F.xxhash64("embedding"), "g": F.xxhash64(F.lit(1), "embedding")}  # 128 bits for equal vectors
    vectors = vectors.select("vec_id", "embedding").withColumns(same)
    linked = link_vectors(vectors.where("embedding is not null").drop("vec_id"), similarity, block)
    ids = vectors.drop("embedding").join(linked, ["h", "g"], "left").select("vec_id", "n_links", "component")
    ids = stored(ids, "vector-groups")
    smallest = ids.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    grouped = ids.where("component is not null").join(smallest, "component").select("vec_id", "n_links", "component_id")
    alone = ids.where("component is null").select("vec_id", F.lit(0).cast("long"), "vec_id")
    kept = F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
    return grouped.union(alone).withColumn("kept", kept)


def corpus_vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings of a corpus folder."""
    return near_duplicate_vectors(read(spark, folder, "embeddings"))
