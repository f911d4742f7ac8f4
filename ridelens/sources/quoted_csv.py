"""Reads CSV exports whose quoted fields may hold commas, quotes and line breaks, in parallel.

A line break ends a record only outside quotes, so a task that starts in the middle of a file must know whether it starts
inside quotes. A first pass counts the quotes of every block of every file, which tells where each block starts; the
second then splits all blocks at once. Only a record that crosses a block border is put together afterwards.

The first pass also tells which files hold no line break inside quotes. Each of their lines is a record, so Spark's own CSV
reader takes them as they are.
"""

from __future__ import annotations

import csv
import re
import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST", "lineSep": "\n"}


def _joined(lines: pa.Array, starts: np.ndarray) -> pa.Array:
    """Lines put together to records, each from one start up to the next."""
    if len(starts) == len(lines):
        return lines
    offsets = pa.array(np.append(starts, len(lines)).astype(np.int32))
    return pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts the lines of each block together to records. `piece` is set on the parts of those that cross its borders."""
    block, held, inside, is_rest = None, [], False, False

    def rows(of: tuple, records: pa.Array, piece: int | None) -> pa.RecordBatch:
        n = len(records)
        columns = [pa.array([v] * n, t) for v, t in zip((*of, piece), (pa.string(), pa.int64(), pa.int32(), pa.int32()), strict=True)]
        return pa.record_batch([records, *columns], ["record", "file", "block", "header", "piece"])

    def rest_of_block() -> Iterator[pa.RecordBatch]:
        if held:  # up to the end of the file or block, still inside quotes or in one piece with the block before
            yield rows(block, pa.array(["\n".join(held)]), 0 if is_rest else 1 if inside else None)

    for batch in batches:
        changes = pc.or_(*(pc.not_equal(batch[c][1:], batch[c][:-1]) for c in ("file", "block")))
        edges = [0, *(np.flatnonzero(changes.to_numpy(zero_copy_only=False)) + 1).tolist(), len(batch)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if a == b:
                continue
            now = tuple(batch[c][a].as_py() for c in ("file", "block", "header"))
            if now != block:
                yield from rest_of_block()
                block, held, inside = now, [], batch["open"][a].as_py()
                is_rest = inside
                if not block[1]:
                    a += 1  # the header
                if a == b:
                    continue
            lines = batch["value"].slice(a, b - a)
            quotes = pc.count_substring(lines, '"').to_numpy().astype(np.int64)
            after = (inside + np.cumsum(quotes)) % 2 == 1
            starts = np.flatnonzero(~np.append(inside, after[:-1]))
            inside = bool(after[-1])
            if not len(starts):
                held += lines.to_pylist()
                continue
            if held or is_rest:
                held += lines[: starts[0]].to_pylist()
                yield rows(block, pa.array(["\n".join(held)]), 0 if is_rest else None)
            held, is_rest = [], False
            last = int(starts[-1]) if inside else len(lines)
            whole = starts[:-1] if inside else starts
            if len(whole):
                yield rows(block, _joined(lines[int(whole[0]) : last], whole - whole[0]), None)
            if inside:
                held = lines[last:].to_pylist()
    yield from rest_of_block()


def _names(header: str) -> list[str]:
    names = next(csv.reader([header.removeprefix("﻿").removesuffix("\r")]))
    repeated = {n for n in names if names.count(n) > 1}
    if repeated:
        raise ValueError(f"column(s) named twice in a CSV header: {', '.join(sorted(repeated))}")
    return names


def read_quoted_csv(spark: SparkSession, path: str) -> DataFrame:
    """All records of the CSV file or folder at ``path`` as text columns, each file bound by its own header line.

    Fields come back unchanged. An unquoted empty field is NULL and a quoted one is empty text. A column that a file
    lacks is NULL in its records; a record with more or fewer fields than its header fails the read. Blank lines count
    for nothing. Files may end their lines with LF or CRLF.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    lines = lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    quotes = F.when(F.contains("value", F.lit('"')), quotes).otherwise(0)
    # lines of white space are records here, which Spark's reader skips, and it may take a carriage return for a line break
    blank = (F.col("value") < "!") & F.col("value").rlike(r"\A[\x00-\x20]+\z")
    odd_line = (quotes % 2 == 1) | blank | F.contains("value", F.lit("\r"))
    blocks = lines.groupBy("file", "block").agg(
        (F.sum(quotes) % 2).alias("odd"),
        F.first(F.when(F.col("block") == 0, F.col("value"))).alias("header"),
        F.max(odd_line).alias("split"),
    )
    # one row per block of a file, which is what Spark plans its tasks from as well
    blocks = blocks.orderBy("file", "block").collect()
    if not blocks:
        raise ValueError(f"no CSV header in {path}")
    to_split = {b.file for b in blocks if b.split or not re.fullmatch(r"[\w./:=@+,-]+", b.file) or b.block == 0 and not b.header}
    whole: dict[str, list[str]] = {}
    for b in blocks:
        if b.block == 0 and b.file not in to_split:
            whole.setdefault(b.header, []).append(b.file)
    found = [_read_lines(spark, header, files) for header, files in whole.items()]
    if to_split:
        found.append(_read_split(lines, [b for b in blocks if b.file in to_split]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)


def _read_lines(spark: SparkSession, header: str, files: list[str]) -> DataFrame:
    """The records of files with one header, of which each line is a record."""
    names = _names(header)
    options = {**_OPTIONS, "multiLine": "false", "nullValue": uuid.uuid4().hex, "header": "true", "columnPruning": "false"}
    rows = spark.read.options(**options).schema(", ".join(f"c{n} string" for n in range(len(names)))).csv(files)
    return rows.toDF(*names)


def _read_split(lines: DataFrame, blocks: list[Row]) -> DataFrame:
    """The records of the files that `blocks` names in order, some of which go over several lines."""
    headers: dict[str, int] = {}
    starts, file, header, inside, crossed = [], None, 0, 0, False
    for b in blocks:
        if b.file != file:
            file, header, inside = b.file, headers.setdefault(b.header, len(headers)), 0
        starts.append((b.file, b.block, header, bool(inside)))
        crossed |= bool(inside)
        inside = (inside + b.odd) % 2
    starts = lines.sparkSession.createDataFrame(starts, "file string, block long, header int, open boolean")
    records = lines.join(F.broadcast(starts), ["file", "block"]).mapInArrow(
        _split, "record string, file string, block long, header int, piece int"
    )
    if crossed:
        pieces = records.filter("piece IS NOT NULL")
        order = Window.partitionBy("file").orderBy("block", "piece")
        pieces = pieces.withColumn("_of", F.sum("piece").over(order))
        parts = F.sort_array(F.collect_list(F.struct("block", "piece", "record")))
        whole = pieces.groupBy("file", "header", "_of").agg(F.array_join(F.transform(parts, lambda p: p["record"]), "\n").alias("record"))
        records = records.filter("piece IS NULL").select("record", "header").union(whole.select("record", "header"))
    return _columns(records, {i: h for h, i in headers.items()})


def _columns(records: DataFrame, headers: dict[int, str]) -> DataFrame:
    """Parses each record by its file's header."""
    # Spark would take quoted empty text for NULL as well, unless NULL has a mark of its own that no field can hold
    options = {**_OPTIONS, "nullValue": uuid.uuid4().hex}
    fields: dict[str, list[Column]] = {}
    parsed = {}
    for i, header in headers.items():
        names = _names(header)
        schema = ", ".join(f"c{n} string" for n in range(len(names)))
        record = F.col("record")
        if header.endswith("\r"):
            record = F.regexp_replace(record, r"\r\z", "")
        parsed[f"_{i}"] = F.when(F.col("header") == i, F.from_csv(record, schema, options))
        for n, name in enumerate(names):
            fields.setdefault(name, []).append(F.col(f"_{i}.c{n}"))
    rows = records.filter(~F.col("record").isin("", "\r")).withColumns(parsed)
    return rows.select(*[F.coalesce(*columns).alias(name) for name, columns in fields.items()])
