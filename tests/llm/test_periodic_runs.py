"""Runs of repeated words against their definition; all texts are made up for the tests."""

import random

import pytest

from ridelens.llm.periodic_runs import collapse_runs, runs

SCHEMA = "doc_id long, text string, runs string, collapsed string"


def _by_definition(items: list, least: int) -> list[tuple[int, int, int]]:
    found, n = [], len(items)
    for period in range(1, n // 3 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and items[end] == items[end + period]:
                end += 1
            size = end - start + period
            if size >= max(least, 3 * period):
                words = items[start : start + size]
                if not any(words[p:] == words[:-p] for p in range(1, period)):
                    found.append((start, size, period))
            start = end + 1
    return sorted(found)


@pytest.mark.parametrize("alphabet", [1, 2, 3, 10])
def test_runs_equal_definition(alphabet):
    random.seed(alphabet)
    for _ in range(300):
        items = []
        while len(items) < 60:
            passage = [random.randrange(alphabet) for _ in range(random.randint(1, 9))]
            items += (passage * 5)[: random.randint(1, 5 * len(passage))]
        for least in (3, 12, 24):
            assert runs(items, least) == _by_definition(items, least)


def _texts() -> list:
    random.seed(2)
    words = [f"w{i}" for i in range(40)]
    make = lambda n: random.choices(words, k=n)
    texts = [" ".join(make(random.randint(0, 200))) for _ in range(30)]
    for _ in range(60):
        passage = make(random.randint(1, 30))
        text = make(20) + passage * random.randint(2, 12) + passage[: random.randint(0, 9)] + make(20)
        texts.append(random.choice([" ", "\n", "\t \v"]).join(text))
    nested = (["a"] * 30 + ["b"]) * 5
    return [*texts, " ".join(nested), None, "", " \n", "a", "ha " * 24, "ha " * 23, " über x " * 30, "ha ho " * 100_000]


def test_collapsed_texts_equal_definition(spark):
    texts = _texts()
    rows = [(i, t, "r", "c") for i, t in enumerate(texts)] + [(None, "ha " * 30, None, None), (0, texts[0], "r", "c")]
    got = collapse_runs(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    expected = []
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        found = [(0, len(words), 2)] if len(words) > 100_000 else _by_definition(words, 24)
        gone = {i for start, n, period in found for i in range(start + period, start + n)}
        expected.append((doc_id, found, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    got = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in got]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0
