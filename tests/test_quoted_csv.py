"""Quoted CSV against Python's own parser; all records are made up for the tests."""

import csv
import io
import random

import pytest

from ridelens.sources.quoted_csv import read_quoted_csv

FIELDS = ["", None, "plain", 'say "x", y', "a,b", "two\nlines", "\n", 'end"', '"', "back\\slash", '\\"', " outer ", "007", "über", "a\r\nb", "\t", "🚕", ",", "#no comment"]


def _write(path, names: list, rows: list, end: str = "\n") -> None:
    """NULL as an unquoted empty field, all text quoted or not at random where both mean the same."""
    quoted = lambda v: '"' + v.replace('"', '""') + '"'
    plain = lambda v: v != "" and not set(v) & set('",\r\n') and random.random() < 0.5
    lines = [",".join("" if v is None else v if plain(v) else quoted(v) for v in row) for row in [names, *rows]]
    path.write_bytes((end.join(lines) + random.choice(["", end])).encode())


@pytest.fixture()
def small_blocks(spark):
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(k) for k in keys]
    for k in keys:
        spark.conf.set(k, "300")
    yield
    for k, v in zip(keys, before, strict=True):
        spark.conf.set(k, v)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_fields_come_back_unchanged(spark, tmp_path, small_blocks, end):
    random.seed(end)
    long = "line\n" * 300  # spans several blocks
    expected = []
    for i, names in enumerate([["a", "b", "c"], ["c", "a", "b"], ["b", "a"]]):
        rows = [[random.choice(FIELDS) for _ in names] for _ in range(200)]
        rows = [r for r in rows if any(v is not None for v in r)] + [["x", long][: len(names)] + ["z"] * (len(names) - 2), ["1"] * len(names)]
        _write(tmp_path / f"part-{i}.csv", names, rows, end)
        expected += [tuple(dict(zip(names, r, strict=True)).get(n) for n in "abc") for r in rows]
    df = read_quoted_csv(spark, str(tmp_path))
    assert df.columns == ["a", "b", "c"]
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(expected, key=repr)
    assert df.rdd.getNumPartitions() > 3


def test_agrees_with_the_standard_parser(spark, tmp_path):
    random.seed(1)
    text = io.StringIO()
    rows = [["a", "b"], *([random.choice(FIELDS[2:]) for _ in "ab"] for _ in range(300))]
    csv.writer(text, lineterminator="\n").writerows(rows)
    (tmp_path / "x.csv").write_bytes(text.getvalue().encode())
    got = read_quoted_csv(spark, str(tmp_path / "x.csv")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, rows[1:]))


def test_wrong_number_of_fields_fails(spark, tmp_path):
    (tmp_path / "x.csv").write_text("a,b\n1,2\n1,2,3\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_quoted_csv(spark, str(tmp_path)).collect()


def test_header_without_records_and_columns_named_twice(spark, tmp_path):
    (tmp_path / "x.csv").write_text("a,b\n")
    assert read_quoted_csv(spark, str(tmp_path)).collect() == []
    (tmp_path / "y.csv").write_text("a,a\n1,2\n")
    with pytest.raises(ValueError, match="named twice"):
        read_quoted_csv(spark, str(tmp_path))


def test_files_with_one_record_a_line_are_read_by_spark_alone(spark, tmp_path):
    (tmp_path / "x.csv").write_text('a,b\n1,"x, ""y"""\n,""\n\n a ,\\\n')
    (tmp_path / "y.csv").write_text("b,c\n2,3\n")
    plain = read_quoted_csv(spark, str(tmp_path))
    expected = [("1", 'x, "y"', None), (None, "", None), (" a ", "\\", None), (None, "2", "3")]
    assert sorted(map(tuple, plain.select("a", "b", "c").collect()), key=repr) == sorted(expected, key=repr)
    assert "MapInArrow" not in plain._jdf.queryExecution().toString()
    (tmp_path / "z.csv").write_text("b\n  \n")
    assert [r.b for r in read_quoted_csv(spark, str(tmp_path)).where("b = '  '").collect()] == ["  "]


def test_wrong_number_of_fields_fails_whatever_is_selected(spark, tmp_path):
    (tmp_path / "x.csv").write_text("a,b\n1,2\n1\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_quoted_csv(spark, str(tmp_path)).select("a").collect()
