"""Removes passages that stand earlier in the corpus, by prefix-free parsing.

The lowest rolling hash in each stretch of text is a trigger. Every possible start of a repeated passage belongs to the
trigger that is lowest in the passage, which depends on the passage alone; the starts of one trigger, with all bytes
their passages cover, form a phrase. Equal passages therefore always lie in phrases of equal triggers.

The dictionary holds each distinct phrase once, at its first place in corpus order. Any other occurrence of a phrase in
the parse repeats it in full and goes. Only dictionary phrases that share a trigger with a different phrase can still
repeat a part of one another. Their suffixes, cut to the length of a passage, are sorted by content and place, and all
but the first of equal ones go as well. For highly repetitive text the dictionary is much smaller than the corpus.

Texts and records are dealt to buckets of bounded size. Records travel as packed arrays, and what a bucket repeats
within itself is settled before anything is sent, so that a passage found everywhere sends one record per bucket. Most
triggers stand in one place only: buckets first ask, with half a hash for each, which of theirs others have too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.buffers import mix, rolling_hashes, slices, text_bytes
from ridelens.llm.tables import read

PASSAGE = 100
TRIGGER = 40
BUCKET_BYTES = 8 << 20

#: `starts` passage starts from `start` on, in the text at `place` of a bucket. `repeats`: they stand earlier for sure.
RECORD = np.dtype(
    [
        ("trigger", "u8"),
        ("phrase", "u8"),
        ("doc", "i8"),
        ("bucket", "u4"),
        ("place", "u4"),
        ("start", "u4"),
        ("starts", "u4"),
        ("repeats", "u1"),
    ]
)
CONTENT = ("trigger", "phrase", "doc")  # needed only where records are compared
_OTHER_BYTES = mix(np.arange(1, 257, dtype=np.uint64))  # stand for the bytes in a second hash


def _records(n: int, **columns: object) -> np.ndarray:
    out = np.zeros(n, RECORD)
    for name, values in columns.items():
        out[name] = values
    return out


def _deal(records: np.ndarray, to: np.ndarray) -> pa.RecordBatch:
    """One row per receiving bucket; bytes of equal weight stand together, which compresses well."""
    order = np.argsort(to, kind="stable")
    to, records = to[order], records[order]
    at = np.append(np.flatnonzero(np.append(True, to[1:] != to[:-1])[: len(to)]), len(to))
    data = [records[a:b].view("u1").reshape(b - a, -1).T.tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
    return pa.record_batch({"bucket": pa.array(to[at[:-1]].astype(np.int64)), "data": pa.array(data, pa.binary())})


def _gather(table: pa.Table) -> np.ndarray:
    parts = [np.frombuffer(x, "u1").reshape(RECORD.itemsize, -1).T for x in table.column("data").to_pylist()]
    return np.concatenate([np.zeros(0, RECORD), *(np.ascontiguousarray(x).view(RECORD).ravel() for x in parts)])


def _changes(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _sorted(records: np.ndarray, *by: str) -> np.ndarray:
    return records[np.lexsort([np.ascontiguousarray(records[x]) for x in reversed(by)])]


def _settle(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks all but the first occurrence of each phrase, and tells which triggers have several phrases."""
    records = _sorted(records, "trigger")
    new = _changes(records["trigger"])
    alone = new & np.append(new[1:], True)[: len(new)]
    records, lone = _sorted(records[~alone], "trigger", "phrase", "doc", "bucket", "place", "start"), records[alone]
    new = _changes(records["trigger"])
    first = new | _changes(records["phrase"])
    records["repeats"] = ~first
    group = np.cumsum(new) - 1
    shared = np.bincount(group, first)[group] > 1 if len(records) else first
    return np.concatenate([records, lone]), np.concatenate([shared, np.zeros(len(lone), bool)])


def _open_triggers(records: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct triggers that are not settled, by receiving bucket, the receivers, and each one's offset."""
    triggers = np.unique(records["trigger"][records["repeats"] == 0])
    to = (triggers % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(to, kind="stable")
    receivers, at = np.unique(to[order], return_index=True)
    return triggers[order], receivers, np.append(at, len(order))


def _answer(table: pa.Table) -> pa.Table:
    """Tells each sender which of its triggers others sent as well: a bit for each, in the order they came."""
    sent = [np.frombuffer(x, np.uint32) for x in table.column("data").to_pylist()]
    _, which, counts = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
    ends = np.cumsum([len(x) for x in sent])
    answers = [np.packbits(x).tobytes() for x in np.split(counts[which] > 1, ends[:-1])]
    return pa.table(
        {"bucket": table.column("sender"), "sender": table.column("bucket"), "data": pa.array(answers, pa.binary())}
    )


def _joined(records: np.ndarray) -> np.ndarray:
    """Settled records whose starts follow each other as one; the others as they are."""
    settled = records["repeats"] > 0
    runs = _sorted(records[settled], "bucket", "place", "start")
    if not len(runs):
        return records
    new = _changes(runs["bucket"]) | _changes(runs["place"])
    new[1:] |= runs["start"][1:] != runs["start"][:-1] + runs["starts"][:-1]
    first = np.flatnonzero(new)
    starts = np.add.reduceat(runs["starts"], first)
    runs = runs[first]
    runs["starts"] = starts
    return np.concatenate([runs, records[~settled]])


def _lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` consecutive keys."""
    span = 1
    while 2 * span <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    rest = width - span
    return np.minimum(keys[:-rest], keys[rest:]) if rest else keys


def phrases(data: np.ndarray, at: np.ndarray, passage: int, trigger: int) -> tuple[np.ndarray, ...]:
    """Trigger hash, phrase hash, first and last start of each phrase of the texts data[at[i]:at[i+1]]."""
    if len(data) < passage:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    hashes, hash_of = rolling_hashes(data, trigger)
    bits = np.uint64(len(data).bit_length())
    lowest = _lowest(hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64), passage - trigger + 1)
    new = np.append(True, lowest[1:] != lowest[:-1])
    new[at[:-1][at[:-1] < len(new)]] = True
    first = np.flatnonzero(new)
    last = np.minimum(np.append(first[1:], len(new)) - 1, at[np.searchsorted(at, first, "right")] - passage)
    first, last = first[first <= last], last[first <= last]
    of = (lowest[first] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return hashes[of], hash_of(first, last + passage), first, last


def _in_order(table: pa.Table) -> pa.RecordBatch:
    """The texts of a bucket in corpus order; equal rows are alike, so their order does not matter."""
    order = pc.sort_indices(table.select(["id", "text"]), [("id", "ascending"), ("text", "ascending")])
    batches = table.take(order).combine_chunks().to_batches()
    return batches[0] if batches else pa.RecordBatch.from_pylist([], table.schema)


def _cut(text: bytes, first: np.ndarray, end: np.ndarray) -> tuple[int, int, bytes]:
    """Bytes removed, maximal removed spans, and what is left of a text without the spans first:end."""
    order = np.argsort(first, kind="stable")
    first, end = first[order], np.maximum.accumulate(end[order])
    new = np.append(True, first[1:] > end[:-1])
    first, end = first[new], end[np.append(np.flatnonzero(new)[1:], len(end)) - 1]
    kept = b"".join(text[a:b] for a, b in zip([0, *end.tolist()], [*first.tolist(), len(text)], strict=True))
    return len(text) - len(kept), len(first), kept


def remove_repeats(docs: DataFrame, passage: int = PASSAGE, trigger: int = TRIGGER) -> DataFrame:
    """Removes from each text of `docs` (doc_id, text, ...) every byte inside a passage that also starts earlier.

    A passage is any string of `passage` bytes within one text. Earlier means a smaller doc_id or an earlier start in
    the same text; among rows of one doc_id the order is fixed but arbitrary, and a null doc_id comes first. What
    repeats is judged on the given texts, and passages may overlap.

    Returns `doc`, a struct of all columns but the text; n_bytes; n_removed; n_spans, the maximal removed runs; and
    `kept`, the remaining UTF-8 bytes. A null text is an empty one. Each row, repeated or not, gives one row.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = -(-size // BUCKET_BYTES) or 1
    others = [c for c in docs.columns if c != "text"]
    texts = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(buckets)).alias("bucket"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.struct(*others).alias("doc"),
    )

    def send(records: np.ndarray) -> pa.RecordBatch:
        """Settled records go back to their text's bucket by way of any, the others to that of their trigger."""
        records = _joined(records)
        settled = records["repeats"] > 0
        to = np.where(settled, records["place"], records["trigger"] % np.uint64(buckets))
        for name in CONTENT:
            records[name][settled] = 0
        return _deal(records, to.astype(np.int64) % buckets)

    def settled_phrases(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        bucket, found, place = table.column("bucket")[0].as_py(), [], 0
        for part in slices(_in_order(table)):
            data, at = text_bytes(part.column("text"))
            hashes, contents, first, last = phrases(data, at, passage, trigger)
            of = np.searchsorted(at, first, "right") - 1
            found.append(
                _records(
                    len(first),
                    trigger=hashes,
                    phrase=contents,
                    doc=part.column("id").to_numpy()[of],
                    bucket=bucket,
                    place=place + of,
                    start=first - at[of],
                    starts=last - first + 1,
                )
            )
            place += len(part)
        return _settle(np.concatenate(found))

    def ask(table: pa.Table) -> pa.Table:
        triggers, receivers, at = _open_triggers(settled_phrases(table)[0], buckets)
        short = (triggers >> np.uint64(32)).astype(np.uint32)
        data = [short[a:b].tobytes() for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
        sender = np.full(len(receivers), table.column("bucket")[0].as_py(), np.int64)
        return pa.table({"bucket": receivers, "sender": sender, "data": pa.array(data, pa.binary())})

    def parse(table: pa.Table, answers: pa.Table) -> pa.Table:
        """Sends the records of all phrases but those whose trigger stands nowhere else."""
        records, shared = settled_phrases(table)
        triggers, _, at = _open_triggers(records, buckets)
        bits = [np.frombuffer(x, np.uint8) for x in answers.sort_by("sender").column("data").to_pylist()]
        known = [np.unpackbits(x, count=n) for x, n in zip(bits, np.diff(at).tolist(), strict=True)]
        elsewhere = triggers[np.concatenate([np.zeros(0, np.uint8), *known]) > 0]
        wanted = (records["repeats"] > 0) | shared | np.isin(records["trigger"], elsewhere)
        return pa.Table.from_batches([send(records[wanted])])

    def look_up(table: pa.Table) -> pa.Table:
        records = _gather(table)
        known = records["repeats"] > 0
        open_, shared = _settle(records[~known])
        records = np.concatenate([records[known], open_[shared | (open_["repeats"] > 0)]])
        for name in CONTENT:
            records[name] = 0
        records = _joined(records)
        return pa.Table.from_batches([_deal(records, records["bucket"].astype(np.int64))])

    def suffixes(table: pa.Table, found: pa.Table) -> pa.Table:
        records = _gather(found)
        known = records["repeats"] > 0
        out, records, place = [records[known]], _sorted(records[~known], "place", "start"), 0
        for part in slices(_in_order(table)) if len(table) else ():
            mine = records[slice(*np.searchsorted(records["place"], [place, place + len(part)]))]
            if len(mine):
                data, at = text_bytes(part.column("text"))
                hashes, _ = rolling_hashes(data, passage)
                second, _ = rolling_hashes(_OTHER_BYTES[data], passage)
                n = mine["starts"].astype(np.int64)
                mine = np.repeat(mine, n)
                mine["start"] += (np.arange(len(mine)) - np.repeat(np.cumsum(n) - n, n)).astype(np.uint32)
                of = mine["place"] - place
                where = at[of] + mine["start"]
                mine["doc"], mine["trigger"], mine["phrase"] = part.column("id").to_numpy()[of], hashes[where], second[where]
                mine["starts"] = 1
                out.append(_settle(mine)[0])
            place += len(part)
        return pa.Table.from_batches([send(np.concatenate(out))])

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        records = _gather(found)
        records = _sorted(records[records["repeats"] > 0], "place")
        first, end = records["start"].astype(np.int64), records["start"].astype(np.int64) + records["starts"] + passage - 1
        table = _in_order(table)
        at = np.searchsorted(records["place"], np.arange(len(table) + 1)).tolist()
        rows = []
        for i, text in enumerate(table.column("text").cast(pa.binary()).to_pylist()):
            a, b = at[i], at[i + 1]
            rows.append((len(text), *(_cut(text, first[a:b], end[a:b]) if b > a else (0, 0, text))))
        columns = list(zip(*rows, strict=True)) or [()] * 4
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.table(
            [table.column("doc"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
            ["doc", "n_bytes", "n_removed", "n_spans", "kept"],
        )

    packed = "bucket long, data binary"
    by_bucket = texts.groupBy("bucket")
    asked = by_bucket.applyInArrow(ask, "bucket long, sender long, data binary")
    answered = asked.groupBy("bucket").applyInArrow(_answer, "bucket long, sender long, data binary")
    found = by_bucket.cogroup(answered.groupBy("bucket")).applyInArrow(parse, packed)
    found = found.groupBy("bucket").applyInArrow(look_up, packed)
    found = by_bucket.cogroup(found.groupBy("bucket")).applyInArrow(suffixes, packed)
    found = found.groupBy("bucket").applyInArrow(look_up, packed)
    doc = texts.schema["doc"].dataType.simpleString()
    schema = f"doc {doc}, n_bytes long, n_removed long, n_spans long, kept binary"
    return by_bucket.cogroup(found.groupBy("bucket")).applyInArrow(cut, schema)


def corpus_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document of a corpus folder once passages of 100 bytes that stand earlier are gone."""
    left = remove_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    return left.select(
        "doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
