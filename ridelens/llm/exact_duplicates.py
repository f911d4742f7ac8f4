"""Finds texts that are equal apart from white space, by sorting the whole corpus by content.

Sampled splitters deal the texts, without their white space, to ranges of content. Each range is sorted, on disk where
memory does not hold it, so that equal texts stand next to each other and comparing whole neighbours finds them. Rows of
one text are dealt by merit, so a text that fills a third of the corpus spans many ranges. Only the texts at the borders
of ranges can do so; what they have in each range is added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.tables import read, stored

SPLITTER_BYTES = 32
RANGE_BYTES = 64 << 20
WHITE_SPACE = " \t\n\v\f\r"


def without_white_space(text: str | Column) -> Column:
    """The text without ASCII white space; a null text is an empty one."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _runs(rows: pa.Table, starts: np.ndarray, number: int, border: str | None = None) -> pa.RecordBatch:
    """Rows of whole runs of equal texts, best row first, with what each run has in common."""
    sizes = np.diff(np.append(starts, len(rows)))
    of = np.repeat(np.arange(len(starts)), sizes)
    leads = np.zeros(len(rows), bool)
    leads[starts] = True
    best = rows.take(pa.array(starts[of]))
    columns = {
        "doc_id": rows["doc_id"],
        "text_sha256": rows["text_sha256"],
        "run": pa.array(number + of),
        "run_size": pa.array(sizes[of]),
        "run_best": best["doc_id"],
        "run_chars": best["chars"],
        "leads": pa.array(leads),
        "border": pa.array([border] + [None] * (len(rows) - 1), pa.string()),
    }
    return pa.table(columns).combine_chunks().to_batches()[0]


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Splits a sorted range into runs of equal texts. The first and last run keep their text as `border`."""
    first = number = TaskContext.get().partitionId() << 40
    text, open_run = None, []  # of the open run: the text once, and the other columns
    for batch in batches:
        if not len(batch):
            continue
        texts, rows = batch["content"], pa.Table.from_batches([batch.drop_columns(["content"])])
        text = texts[0].as_py() if text is None else text
        new = np.append(texts[0].as_py() != text, pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False))
        starts = np.flatnonzero(new)
        if not len(starts):
            open_run.append(rows)
            continue
        open_run.append(rows.slice(0, starts[0]))
        yield _runs(pa.concat_tables(open_run), np.zeros(1, np.int64), number, text if number == first else None)
        number += 1
        if len(starts) > 1:
            yield _runs(rows.slice(starts[0], starts[-1] - starts[0]), starts[:-1] - starts[0], number)
            number += len(starts) - 1
        text, open_run = texts[int(starts[-1])].as_py(), [rows.slice(starts[-1])]
    if open_run:
        yield _runs(pa.concat_tables(open_run), np.zeros(1, np.int64), number, text)


def group_equal_texts(docs: DataFrame) -> DataFrame:
    """Groups the rows of `docs` (doc_id, text) whose texts are equal without ASCII white space.

    Returns, for each row: doc_id; keep_id, the doc_id of the group's best row; group_size; kept, whether this is that
    row; and text_sha256 of the text without white space. The best row has the longest original text, then the smallest
    doc_id.

    Null, empty and blank texts are all equal. A null doc_id comes after all others; of rows alike in id and length one
    stays. Texts of any length are compared whole. Other columns are ignored, and an empty table gives no rows.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    content = docs.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).alias("chars"), without_white_space("text").alias("content"))
    content = content.withColumn("text_sha256", F.sha2("content", 256))
    place = [F.substring("content", 1, SPLITTER_BYTES), "text_sha256"]
    merit = [F.desc("chars"), F.asc_nulls_last("doc_id")]
    ranges = content.repartitionByRange(size // RANGE_BYTES + 1, *place, *merit)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = ranges.sortWithinPartitions(*place, "content", *merit).mapInArrow(
        _compare_neighbours,
        f"doc_id {id_type}, text_sha256 string, run long, run_size long, run_best {id_type}, run_chars int, "
        "leads boolean, border string",
    )
    rows = stored(rows, "equal-texts")

    merit = F.struct(-F.col("run_chars"), F.isnull("run_best"), F.col("run_best").alias("id"), F.col("run").alias("run"))
    across = rows.where("border is not null").groupBy("border")
    across = across.agg(F.sum("run_size").alias("size"), F.min(merit).alias("best"), F.collect_list("run").alias("runs"))
    across = across.select("size", "best.id", F.col("best.run").alias("best_run"), F.explode("runs").alias("run"))
    # two runs per range at most, whatever the size of the groups
    rows = rows.join(F.broadcast(across), "run", "left")
    shared = F.col("size").isNotNull()
    return rows.select(
        "doc_id",
        F.when(shared, F.col("id")).otherwise(F.col("run_best")).alias("keep_id"),
        F.coalesce("size", "run_size").alias("group_size"),
        (F.col("leads") & F.coalesce(F.col("run") == F.col("best_run"), F.lit(True))).alias("kept"),
        "text_sha256",
    )


def corpus_equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """For each document of a corpus folder, the document that stands for all with the same text."""
    return group_equal_texts(read(spark, folder, "documents"))
