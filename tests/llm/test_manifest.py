"""The Merkle manifest against a plain recursive one; all rows are made up for the tests."""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelens.llm.manifest import address, build_manifest, levels_above, node_count, row_digest, verify_rows

SCHEMA = "doc_id long, source string, text string, place string, tree string, row string, digest string"


def _h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _digest(values: list) -> str:
    return _h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over the leaves and each leaf's siblings, by the definition."""
    proofs, nodes, size = [[] for _ in leaves], leaves, 1
    while len(nodes) > 1:
        for i, proof in enumerate(proofs):
            node = i // size
            first = node - node % 16
            proof.append(("".join(nodes[first:node]), "".join(nodes[node + 1 : first + 16])))
        nodes, size = [_h("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)], size * 16
    return nodes[0], proofs


def _rows() -> list[tuple]:
    random.seed(5)
    sources = ["hot"] * 9000 + ["b"] * 4096 + ["c"] * 17 + ["ä"] * 16 + [None] * 5 + ["", "one"] + [f"s{i}" for i in range(20)]
    rows = [(i, s, random.choice(["Amber", "über", "", None, "x y"]), "p", "t", None, "d") for i, s in enumerate(sources)]
    rows += [(None, "hot", "a", "p", "t", None, "d"), (None, None, None, None, None, None, None), rows[0], rows[0]]
    random.shuffle(rows)
    return rows


def test_equals_recursive_definition(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    changed = F.when(F.col("doc_id") % 5 == 0, F.translate("text", "A", "a")).otherwise(F.col("text"))
    docs = docs.withColumns(
        {"leaf": row_digest("doc_id", "source", "text"), "received": row_digest("doc_id", "source", changed)}
    )
    got = verify_rows(build_manifest(docs, "source", "doc_id", "leaf"), "received").collect()

    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append((r[0] is not None, r[0] or 0, _digest(r[:3]), r))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    roots, proofs = zip(*(_tree([m[2] for m in sorted(groups[s], key=lambda m: m[:3])]) for s in order), strict=True)
    root, tops = _tree(list(roots))
    expected = []
    for source, group_root, inner, top in zip(order, roots, proofs, tops, strict=True):
        for (_, _, leaf, r), proof in zip(sorted(groups[source], key=lambda m: m[:3]), inner, strict=True):
            same = r[0] is None or r[0] % 5 or "A" not in (r[2] or "")
            expected.append((r[0], leaf, group_root, root, proof + top, bool(same)))
    assert all((r.folded_root == r.root) == r.verified for r in got)
    got = [(r.row.doc_id, r.leaf, r.group_root, r.root, [tuple(p) for p in r.proof], r.verified) for r in got]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 256, 257, 4095, 4096, 4097])
def test_every_node_has_its_own_address(leaves):
    for levels in range(levels_above(leaves), 5):
        at = [address(leaves, levels, k, np.arange(-(-leaves // 16**k))) for k in range(levels + 1)]
        assert sorted(np.concatenate(at).tolist()) == list(range(node_count(leaves, levels)))
        assert at[-1].tolist() == [0]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA).withColumn("leaf", row_digest("text")).withColumn("received", F.col("leaf"))
    assert verify_rows(build_manifest(docs, "source", "doc_id", "leaf"), "received").count() == 0
