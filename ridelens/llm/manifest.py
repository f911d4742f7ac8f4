"""A Merkle manifest of a dataset: one digest for all rows, and short proofs that a row belongs to it.

Each row's digest is a leaf. Every FANOUT consecutive nodes of a level form one node of the next, up to one root for
each group of rows; the roots of the groups, in order, form a tree of the same kind.

A tree is stored as aligned blocks of BLOCK_LEVELS levels. The roots of its blocks are the leaves of the next blocks,
until one block is left, so no task ever holds more than a block. Inside a block, nodes lie in van Emde Boas order: the
lower half of the levels is cut into subtrees, each stored in one piece and split again in the same way, after the upper
half. A path from leaf to root thus stays within few memory pages, whatever their size. Addresses are computed, never
stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.buffers import text_bytes
from ridelens.llm.tables import stored

FANOUT = 16
BLOCK_LEVELS = 3
WIDTH = FANOUT**BLOCK_LEVELS  # leaves of a full block
DIGEST_BYTES = 64  # lowercase hexadecimal text
_PROOF = "proof array<struct<left: string, right: string>>"


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of the given columns: `-` for a null, else the number of UTF-8 bytes, a colon and the value as text."""
    texts = [F.col(v).cast("string") if isinstance(v, str) else v.cast("string") for v in values]
    return F.sha2(
        F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]),
        256,
    )


# One block -----------------------------------------------------------------------


def levels_above(leaves: int) -> int:
    """Levels between the leaves of a whole tree and its root."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


def node_count(leaves, levels: int):
    """Nodes of a tree with `levels` levels above its leaves."""
    return sum(-(-leaves // FANOUT**level) for level in range(levels + 1))


def address(leaves, levels: int, level: int, node):
    """Where the `node`-th node of a level lies in van Emde Boas order. Level 0 holds the leaves; arrays are allowed."""
    if not levels:
        return node * 0
    lower = (levels + 1) // 2  # levels of each lower subtree, with its root
    above = -(-leaves // FANOUT**lower)
    if level >= lower:
        return address(above, levels - lower, level - lower, node)
    width = FANOUT ** (lower - 1)
    subtree = node * FANOUT**level // width
    start = node_count(above, levels - lower) + subtree * node_count(width, lower - 1)
    here = np.minimum(width, leaves - subtree * width)
    return start + address(here, lower - 1, level, node - subtree * (width // FANOUT**level))


def build_block(leaves: bytes, levels: int) -> bytes:
    """The nodes above and including the given leaves, all digests end to end, in van Emde Boas order."""
    n, run = len(leaves) // DIGEST_BYTES, FANOUT * DIGEST_BYTES
    out = np.zeros(node_count(n, levels), f"S{DIGEST_BYTES}")
    for level in range(levels + 1):
        if level:
            leaves = "".join(sha256(leaves[i : i + run]).hexdigest() for i in range(0, len(leaves), run)).encode()
        nodes = np.frombuffer(leaves, out.dtype)
        out[address(n, levels, level, np.arange(len(nodes)))] = nodes
    return out.tobytes()


def block_proofs(nodes: bytes, leaves: int, levels: int) -> list[list[tuple[bytes, bytes]]]:
    """For each leaf of a block and each level from it up, the siblings to the left and to the right, end to end."""
    stored_nodes, rows = np.frombuffer(nodes, f"S{DIGEST_BYTES}"), []
    for level in range(levels):
        rows.append(stored_nodes[address(leaves, levels, level, np.arange(-(-leaves // FANOUT**level)))].tobytes())
    proofs = []
    for leaf in range(leaves):
        proof = []
        for level, row in enumerate(rows):
            node = leaf // FANOUT**level
            first = node - node % FANOUT
            proof.append(
                (
                    row[first * DIGEST_BYTES : node * DIGEST_BYTES],
                    row[(node + 1) * DIGEST_BYTES : (first + FANOUT) * DIGEST_BYTES],
                )
            )
        proofs.append(proof)
    return proofs


def fold(leaf: bytes, proof: list[tuple[bytes, bytes]]) -> bytes:
    """The root that follows from a leaf and its siblings."""
    for left, right in proof:
        leaf = sha256(left + leaf + right).hexdigest().encode()
    return leaf


# Trees of any size ----------------------------------------------------------------


def _count_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the task's number and each row's place among the task's rows of its tree."""
    part, tree, seen = TaskContext.get().partitionId(), None, 0
    for batch in batches:
        if not len(batch):
            continue
        trees = batch["tree"]
        new = np.append(trees[0].as_py() != tree, pc.not_equal(trees[1:], trees[:-1]).to_numpy(zero_copy_only=False))
        at = np.arange(len(batch))
        start = np.maximum.accumulate(np.where(new, at, -seen))
        place = at - start
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(batch), part, np.int32)), pa.array(place)],
            [*batch.schema.names, "part", "place"],
        )
        tree, seen = trees[-1].as_py(), int(place[-1]) + 1


def _numbered(rows: DataFrame, *order: str | Column) -> DataFrame:
    """Adds `place`, each row's place in its `tree` by the given order; a tree may span any number of tasks."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(ordered.mapInArrow(_count_up, f"{schema}, part int, place long"), "leaves")
    borders = rows.groupBy("part").agg(F.min("tree").alias("first"), F.max(F.struct("tree", "place")).alias("last"))
    offsets, tree, seen = [], None, 0
    for border in borders.orderBy("part").collect():  # one row per task
        before = seen if border.first == tree else 0
        offsets.append((border.part, border.first, before))
        tree, seen = border.last.tree, border.last.place + 1 + (before if border.last.tree == border.first else 0)
    offsets = rows.sparkSession.createDataFrame(offsets, "part int, tree string, before long")
    rows = rows.join(F.broadcast(offsets), ["part", "tree"], "left")
    return rows.withColumn("place", F.col("place") + F.coalesce("before", F.lit(0))).drop("part", "before")


def _levels(block: int, leaves: int) -> int:
    """Levels of a block: all of them, unless it is a whole tree."""
    return BLOCK_LEVELS if block else levels_above(leaves)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = batch["leaves"].flatten().field("digest")
        data, _ = text_bytes(digests)
        ends = np.cumsum(pc.list_value_length(batch["leaves"]).to_numpy()) * DIGEST_BYTES
        nodes, roots, start = [], [], 0
        for block, end in zip(batch["block"].to_pylist(), ends.tolist(), strict=True):
            nodes.append(build_block(data[start:end].tobytes(), _levels(block, (end - start) // DIGEST_BYTES)))
            roots.append(nodes[-1][:DIGEST_BYTES].decode())  # the root comes first
            start = end
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(nodes, pa.binary()), pa.array(roots, pa.string())],
            [*batch.schema.names, "nodes", "root"],
        )


def _build_trees(leaves: DataFrame) -> list[DataFrame]:
    """Blocks of the trees over `leaves` (tree, place, digest, ...), from the leaves up, in rounds."""
    rounds = []
    while True:
        row = F.struct("place", "digest", *[c for c in leaves.columns if c not in ("tree", "place", "digest")])
        blocks = leaves.groupBy("tree", F.expr(f"place div {WIDTH}").alias("block"))
        blocks = blocks.agg(F.sort_array(F.collect_list(row)).alias("leaves"))
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in blocks.schema)
        blocks = stored(blocks.mapInArrow(_build, f"{schema}, nodes binary, root string"), "blocks")
        rounds.append(blocks)
        unfinished = blocks.where("block = 1").select("tree")
        if unfinished.isEmpty():
            return rounds
        leaves = blocks.select("tree", F.col("block").alias("place"), F.col("root").alias("digest"))
        leaves = leaves.join(unfinished, "tree", "left_semi")


def _roots(rounds: list[DataFrame]) -> DataFrame:
    """The root of each tree, as (tree, digest)."""
    roots = None
    for blocks, above in zip(rounds, [*rounds[1:], None], strict=True):
        done = blocks.where("block = 0").select("tree", F.col("root").alias("digest"))
        if above is not None:
            done = done.join(above.where("block = 0").select("tree"), "tree", "left_anti")
        roots = done if roots is None else roots.union(done)
    return roots


def _proofs(proofs: list[list[tuple[bytes, bytes]]]) -> pa.Array:
    sides = [list(side) for side in zip(*(p for proof in proofs for p in proof), strict=True)] or [[], []]
    flat = pa.StructArray.from_arrays([pa.array(s, pa.binary()).cast(pa.string()) for s in sides], ["left", "right"])
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, proofs)]).astype(np.int32), flat)


def _with_proofs(batches: Iterator[pa.RecordBatch], received: str | None) -> Iterator[pa.RecordBatch]:
    """One row for each leaf of each block: its proof up to the root of all, and the root that `received` leads to."""
    for batch in batches:
        for i in range(len(batch)):
            rows = batch["leaves"][i].values
            n, block = len(rows), batch["block"][i].as_py()
            above = [(p["left"].encode(), p["right"].encode()) for p in batch["proof"][i].as_py()]
            proofs = [p + above for p in block_proofs(batch["nodes"][i].as_py(), n, _levels(block, n))]
            columns = {
                "tree": pa.repeat(batch["tree"][i], n),
                "leaf": rows,
                "proof": _proofs(proofs),
                "group_root": pa.repeat(batch["group_root"][i], n),
            }
            if received:
                digests = rows.field("row").field(received).to_pylist()
                columns["folded_root"] = pa.array([fold(d.encode(), p).decode() for d, p in zip(digests, proofs, strict=True)])
            yield pa.record_batch(columns)


def _prove(rounds: list[DataFrame], tops: DataFrame, received: str | None = None) -> DataFrame:
    """Proofs of the lowest leaves, as (tree, leaf, proof, group_root).

    `tops` (tree, proof, group_root) holds the proof of each tree's root, which continues those of its leaves.
    """
    above = None
    for i in reversed(range(len(rounds))):
        given = tops.select("tree", F.lit(0).cast("long").alias("block"), "proof", "group_root")
        if above is not None:
            given = given.join(rounds[i + 1].where("block = 0").select("tree"), "tree", "left_anti").union(above)
        asked = None if i else received
        leaf = rounds[i].schema["leaves"].dataType.elementType.simpleString()
        schema = f"tree string, leaf {leaf}, {_PROOF}, group_root string" + (", folded_root string" if asked else "")
        found = rounds[i].join(given, ["tree", "block"]).mapInArrow(partial(_with_proofs, received=asked), schema)
        above = found.select("tree", F.col("leaf.place").alias("block"), "proof", "group_root") if i else found
    return above


# The manifest -----------------------------------------------------------------------


@dataclass(frozen=True)
class Manifest:
    """The stored blocks of a dataset: those over its rows and those over the roots of its groups, in rounds."""

    blocks: list[DataFrame]
    group_blocks: list[DataFrame]

    def group_roots(self) -> DataFrame:
        return _roots(self.blocks)

    def root(self) -> DataFrame:
        """The digest of the whole dataset; no row if it is empty."""
        return _roots(self.group_blocks).select(F.col("digest").alias("root"))


def build_manifest(rows: DataFrame, group: str, order: str, digest: str) -> Manifest:
    """Builds the manifest of `rows`, whose column `digest` holds each row's leaf.

    The rows of a `group` form a tree in ascending `order`, null first; the groups follow each other bytewise, with the
    null group first. Rows equal in group and order are placed by digest, so the result never depends on how rows are
    stored. All other columns stay with their leaf. Groups may be of any size; an empty table has no root.
    """
    tree = F.when(F.isnull(group), "").otherwise(F.concat(F.lit("="), group))
    taken = (group, digest)
    row = F.struct(*[c for c in rows.columns if c not in taken]).alias("row")
    leaves = rows.select(tree.alias("tree"), F.col(digest).alias("digest"), row)
    leaves = stored(leaves, "digests")
    blocks = _build_trees(_numbered(leaves, F.col(f"row.`{order}`").asc_nulls_first(), "digest"))
    groups = _roots(blocks).select(F.lit("").alias("tree"), "digest", F.col("tree").alias("group"))
    return Manifest(blocks, _build_trees(_numbered(groups, "group")))


def verify_rows(manifest: Manifest, received: str) -> DataFrame:
    """Checks each row's digest as `received`, a column that was kept with the leaves, against the manifest.

    Returns `row`, a struct of the columns kept; leaf; group_root; root; proof, for each level from the leaf up the
    siblings to the left and to the right; folded_root, which follows from the received digest and the proof; and
    verified, whether that is the root.
    """
    spark = manifest.blocks[0].sparkSession
    root = manifest.root().first()
    start = spark.createDataFrame([("", [], None)], f"tree string, {_PROOF}, group_root string")
    tops = _prove(manifest.group_blocks, start)
    tops = tops.select(F.col("leaf.group").alias("tree"), "proof", F.col("leaf.digest").alias("group_root"))
    return _prove(manifest.blocks, tops, received).select(
        "leaf.row",
        F.col("leaf.digest").alias("leaf"),
        "group_root",
        F.lit(root and root.root).alias("root"),
        "proof",
        "folded_root",
        F.col("folded_root").eqNullSafe(F.lit(root and root.root)).alias("verified"),
    )
