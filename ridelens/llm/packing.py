"""Packs tokenized documents into training sequences of equal cost and almost no padding.

Attention within a document costs the square of its length and the other layers cost a constant per token, so two full
sequences can differ several times in compute. Documents are taken longest first; each goes to the sequence that is
cheapest so far among those with room for it. Where no sequence has room for all of it, the document is cut.

Packing is local to a task: whole sequences cut from long documents go out at once, and what is left over is packed in
pools of POOL_TOKENS. Nothing is shuffled, memory is bounded, and each pool pads one sequence at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.buffers import slices
from ridelens.llm.encoding import encoder
from ridelens.llm.tables import read

CAPACITY = 2048
END_OF_DOCUMENT = 1
MODEL_WIDTH = 2048
POOL_TOKENS = 2_000_000
ENCODED_BYTES = 2 << 20


def sequence_cost(tokens, width: int = MODEL_WIDTH):
    """Relative compute of a document's piece: linear layers per token plus attention over its square."""
    return tokens + np.square(tokens, dtype=np.float64) / (6 * width)


def assign(lengths: np.ndarray, capacity: int, width: int = MODEL_WIDTH) -> Iterator[tuple[int, int, int, int, int]]:
    """Places of documents of the given lengths, none over `capacity`, in as few sequences as can hold them.

    Yields (document, start in it, tokens, sequence, offset in it). Equal lengths are taken in input order.
    """
    n = -(-int(lengths.sum()) // capacity)
    cost, room = np.zeros(n), np.full(n, capacity)
    for doc in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[doc])
        while left:
            fits = room >= left
            at = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            size = min(left, int(room[at]))
            yield doc, start, size, at, capacity - int(room[at])
            cost[at] += sequence_cost(size, width)
            room[at] -= size
            start, left = start + size, left - size


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT, width: int = MODEL_WIDTH
) -> DataFrame:
    """One row per piece of a document of `docs` (doc_id, text) and its place in a sequence of up to `capacity` tokens.

    Columns: doc_id; start, the document's tokens before the piece; tokens, its ids as little-endian 32-bit integers;
    doc_tokens, the document's length with its end id; sequence_id; offset, the tokens before it in the sequence.
    A null or empty text is just its end id. Repeated rows and null ids are packed like any others; other columns are
    ignored; an empty table gives no rows.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, tokens binary, doc_tokens long, sequence_id long, offset long"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence = TaskContext.get().partitionId() << 40
        encode = encoder(tokenizer).encode
        end = np.uint32(end_id).tobytes()
        pool: list[tuple] = []
        pooled = 0

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            columns = zip(*pieces, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                ["doc_id", "start", "tokens", "doc_tokens", "sequence_id", "offset"],
            )

        def place() -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence, pool, pooled
            if pool:
                lengths = np.array([len(p[2]) // 4 for p in pool])
                yield rows(
                    [
                        (pool[i][0], pool[i][1] + a, pool[i][2][4 * a : 4 * (a + n)], pool[i][3], next_sequence + s, at)
                        for i, a, n, s, at in assign(lengths, capacity, width)
                    ]
                )
                next_sequence += -(-int(lengths.sum()) // capacity)
            pool, pooled = [], 0

        for batch in batches:
            types = [batch.column(0).type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for part in slices(batch, size=ENCODED_BYTES):
                ids, at = encode(part.column("text"))
                whole = []
                for doc, a, b in zip(part.column("doc_id").to_pylist(), at[:-1].tolist(), at[1:].tolist(), strict=True):
                    data, n = ids[a:b].tobytes() + end, b - a + 1
                    full = n - n % capacity
                    for start in range(0, full, capacity):
                        whole.append((doc, start, data[4 * start : 4 * (start + capacity)], n, next_sequence, 0))
                        next_sequence += 1
                    if full < n:
                        pool.append((doc, full, data[4 * full :], n))
                        pooled += n - full
                    if pooled >= POOL_TOKENS:
                        yield from place()
                if whole:
                    yield rows(whole)
        yield from place()

    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def packed_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The packing of `docs` with each piece's ids given as length and CRC-32."""
    pieces = pack_documents(docs, tokenizer)
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("tokens") / 4).cast("long").alias("length"),
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a corpus folder packed into sequences of 2048 tokens."""
    return packed_pieces(read(spark, folder, "documents"), default_tokenizer())


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
