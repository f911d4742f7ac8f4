"""Grouping of equal texts against a dictionary of them; all texts are made up for the tests."""

import hashlib
import random

import pytest

from ridelens.llm import exact_duplicates
from ridelens.llm.exact_duplicates import group_equal_texts

SCHEMA = "doc_id long, text string, run string, size string, border string"


def _rows() -> list[tuple]:
    random.seed(3)
    words = "amber cloud lantern über   copper".split(" ")
    texts = [" ".join(random.choices(words, k=random.randint(1, 4))) for _ in range(200)]
    texts += ["amber cloud"] * 300 + [t.replace(" ", random.choice(["\n", "\t ", "\v\f\r", ""])) for t in texts[:100]]
    texts += [None, "", " ", "\n\t", "x" * 3_000_000, "x" * 2_999_999 + "y", "x " * 3_000_000]
    rows = [(i, t, None, "s", "b") for i, t in enumerate(texts)]
    random.shuffle(rows)
    return [*rows, (5, "copper copper copper copper copper", "r", "s", "b"), (None, "amber cloud", "r", "s", "b"), rows[0], rows[0]]


def _expected(rows: list[tuple]) -> list[tuple]:
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault("".join((text or "").translate(dict.fromkeys(range(9, 14))).split(" ")), []).append((doc_id, len(text or "")))
    out = []
    for text, members in groups.items():
        members.sort(key=lambda m: (-m[1], m[0] is None, m[0] or 0))
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(m[0], members[0][0], len(members), i == 0, digest) for i, m in enumerate(members)]
    return out


@pytest.mark.parametrize("range_bytes", [64 << 20, 700_000])
def test_equals_dictionary_of_texts(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(exact_duplicates, "RANGE_BYTES", range_bytes)
    rows = _rows()
    got = group_equal_texts(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(_expected(rows), key=repr)


def test_empty_table(spark):
    assert group_equal_texts(spark.createDataFrame([], SCHEMA)).count() == 0
