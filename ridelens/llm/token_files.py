"""Token files: a tokenized corpus as Arrow files of equal-length sequences that training reads without copying.

A corpus is one stream of ids in ascending doc_id order, each document followed by an end id. The stream is cut into
parts, and each part into sequences of SEQUENCE ids; the last one of a part is filled up with zeros, which the mask
marks. A part is an Arrow file whose record batches hold fixed-size lists, so sequence i lies at a known place and a
memory-mapped reader sees it as an array over the file itself. Ids take 16 bits where the vocabulary allows it. Beside
each part, an index file says where its documents start.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.buffers import slices
from ridelens.llm.encoding import encoder
from ridelens.llm.packing import ENCODED_BYTES, default_tokenizer
from ridelens.llm.tables import new_folder, read

SEQUENCE = 2048
BATCH_SEQUENCES = 256
END_OF_TEXT = 0

PARTS = "part int, path string, n_tokens long"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


class TokenFile:
    """Random access to the sequences of one part."""

    def __init__(self, path: str):
        system, name = _open(path)
        self._file = pa.memory_map(name) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(name)
        self._reader = pa.ipc.open_file(self._file)
        self.length = self._reader.schema.field("tokens").type.list_size
        self.batches = self._reader.num_record_batches
        self._per_batch = int(self._reader.schema.metadata[b"batch_sequences"])

    def batch(self, i: int) -> np.ndarray:
        """All ids of batch i as a (sequences, length) array over the file's own bytes."""
        values = self._reader.get_batch(i).column("tokens").values
        return values.to_numpy(zero_copy_only=True).reshape(-1, self.length)

    def sequence(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """Ids and mask (True for real tokens) of sequence i, both without copying."""
        of, row = divmod(i, self._per_batch)
        batch = self._reader.get_batch(of)
        values = batch.column("tokens").values.slice(row * self.length, self.length)
        return values.to_numpy(zero_copy_only=True), batch.column("mask").values.slice(row * self.length, self.length)

    def close(self) -> None:
        self._file.close()


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_OF_TEXT, length: int = SEQUENCE
) -> DataFrame:
    """Writes `docs` (doc_id, text) below the shared `folder` and returns its parts in order (part, path, n_tokens).

    A null or empty text is just its end id. A null doc_id comes first; rows with equal ids stay together in any
    order. Each attempt of a task writes files of its own, and only those of the attempt that succeeded are listed, so
    lost executors and repeated tasks leave no trace in the result.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        kind = pa.uint16() if len(encode._starts_word) <= 1 << 16 else pa.uint32()
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.arrow"
        system, name = _open(path)
        system.create_dir(os.path.dirname(name), recursive=True)
        schema = pa.schema(
            [("tokens", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))],
            metadata={"batch_sequences": str(BATCH_SEQUENCES)},
        )
        index_schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
        total, rest, size = 0, np.zeros(0, kind.to_pandas_dtype()), BATCH_SEQUENCES * length
        with (
            system.open_output_stream(name) as out,
            pa.ipc.new_file(out, schema) as sequences,
            system.open_output_stream(f"{name}.index") as out_index,
            pa.ipc.new_file(out_index, index_schema) as index,
        ):

            def put(ids: np.ndarray) -> None:
                padded = -(-len(ids) // length) * length
                mask = np.arange(padded) < len(ids)
                ids = np.concatenate([ids, np.zeros(padded - len(ids), ids.dtype)]) if padded > len(ids) else ids
                lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (ids, mask)]
                sequences.write_batch(pa.record_batch(lists, schema=schema))

            for batch in batches:
                for rows in slices(batch, size=ENCODED_BYTES):
                    ids, at = encode.encode(rows.column("text"))
                    ids = np.insert(ids, at[1:], end_id).astype(rest.dtype)
                    at = at + np.arange(len(at))
                    columns = [rows.column("doc_id").cast(pa.int64()), pa.array(total + at[:-1]), pa.array(np.diff(at))]
                    index.write_batch(pa.record_batch(columns, schema=index_schema))
                    total += len(ids)
                    rest = np.concatenate([rest, ids])
                    full = len(rest) // size * size
                    for a in range(0, full, size):
                        put(rest[a : a + size])
                    rest = rest[full:].copy()
            if len(rest):
                put(rest)
        yield pa.record_batch({"part": pa.array([part], pa.int32()), "path": [path], "n_tokens": [total]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    parts = ordered.mapInArrow(write, PARTS).collect()  # one row per part, not per document
    spark = docs.sparkSession
    parts = sorted((p for p in parts if p.n_tokens), key=lambda p: p.part)
    return spark.createDataFrame(spark.sparkContext.parallelize(parts, max(1, len(parts))), PARTS)


def read_token_files(parts: DataFrame) -> DataFrame:
    """The documents in token files: doc_id, start (ids of all documents before it) and tokens.

    `parts` is what `write_token_files` returned; tokens are little-endian 32-bit ids with the end id.
    """
    before, starts = 0, {}
    for row in sorted(parts.collect(), key=lambda p: p.part):
        starts[row.path] = before
        before += row.n_tokens

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            tokens = TokenFile(path)
            system, name = _open(f"{path}.index")
            held, first, unread = np.zeros(0, np.uint32), 0, iter(range(tokens.batches))
            with system.open_input_file(name) as file:
                index = pa.ipc.open_file(file)
                for i in range(index.num_record_batches):
                    rows = index.get_batch(i)
                    at, n = rows.column("start").to_numpy(), rows.column("n_tokens").to_numpy()
                    held, first, chunks = held[at[0] - first :], int(at[0]), []
                    have = len(held)
                    while have < at[-1] + n[-1] - first:
                        chunks.append(tokens.batch(next(unread)).ravel().astype(np.uint32))
                        have += len(chunks[-1])
                    held = np.concatenate([held, *chunks])
                    data = [held[a : a + k].tobytes() for a, k in zip((at - first).tolist(), n.tolist(), strict=True)]
                    yield pa.record_batch(
                        {
                            "doc_id": rows.column("doc_id"),
                            "start": pa.array(at + starts[path]),
                            "tokens": pa.array(data, pa.binary()),
                        }
                    )
            tokens.close()

    return parts.mapInArrow(load, "doc_id long, start long, tokens binary")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents of a corpus folder as token files and gives what the files hold for each of them."""
    docs = read(spark, folder, "documents")
    parts = write_token_files(docs, new_folder(spark, "token-files"), default_tokenizer())
    return read_token_files(parts).select(
        "doc_id",
        "start",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )
