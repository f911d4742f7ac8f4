"""Exact Jaccard self-join of texts by their word shingles, with token-combination prefixes.

Two sets that are similar enough share a token within their prefixes, if both are ordered the same way. With the rarest
tokens first, a text with enough shingles of its own needs no index entry at all. Tokens found in few texts are indexed
alone. Tokens of frequent classes would bring together texts that share a common passage, so prefixes are extended by
one token and frequent ones are indexed as pairs. Index entries connect sets into clusters of candidates; within a
cluster, overlaps are counted exactly.

Equal sets are one node all the way. Texts and tokens are dealt to buckets of bounded size and travel as packed arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.buffers import mix, slices, span_hashes, text_bytes, word_spans
from ridelens.llm.components import connected_components, local_roots
from ridelens.llm.tables import read, stored

WORDS = 5
PERCENT = 80
BUCKET_BYTES = 8 << 20
RARE_CLASS = 6  # tokens of up to 2**6 texts
MOST_COMBINED = 32
BLOCK_SETS = 1000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = ~np.isin(np.arange(256), [32, *range(9, 14)])
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, i, 1 << 64) for i in range(1, 64)], np.uint64)

ENTRY = np.dtype([("token", "u8"), ("set", "u8"), ("kind", "u1")])
ALONE, SOME_FREQUENT, MANY_FREQUENT = range(3)


def shingle_sets(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, ascending, and each text's offset in them.

    Words are runs of other characters than ASCII white space, with A-Z in lower case. A text with fewer words than a
    shingle has all of them as its only one; a text without words has none.
    """
    data, at = text_bytes(texts)
    data = _LOWER[data]
    starts, ends, first = word_spans(_IS_WORD[data], at)
    hashes = span_hashes(data, starts, ends)
    n = np.diff(first)
    full = max(0, len(hashes) - words + 1)
    grams = mix(sum((hashes[i : i + full] * _FACTORS[i] for i in range(words)), np.zeros(full, np.uint64)))
    of = np.repeat(np.arange(len(n)), n)
    inside = np.flatnonzero(of[:full] == of[words - 1 :])
    grams, of = grams[inside], of[inside]
    short = np.flatnonzero((n > 0) & (n < words))
    if len(short):
        whole = [
            mix(np.array([(hashes[first[i] : first[i + 1]] * _FACTORS[: n[i]]).sum() + np.uint64(n[i])], np.uint64))[0]
            for i in short.tolist()
        ]
        grams, of = np.append(grams, np.array(whole, np.uint64)), np.append(of, short)
    order = np.lexsort((grams, of))
    grams, of = grams[order], of[order]
    new = np.append(True, (grams[1:] != grams[:-1]) | (of[1:] != of[:-1]))[: len(of)]
    return grams[new], np.searchsorted(of[new], np.arange(len(n) + 1))


def _set_keys(tokens: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set."""
    sums = np.append(np.uint64(0), np.cumsum(mix(tokens)))
    return mix(sums[at[1:]] - sums[at[:-1]] + np.diff(at).astype(np.uint64))


def _bucket_sets(table: pa.Table, words: int) -> tuple[np.ndarray, np.ndarray]:
    tokens, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for batch in table.select(["text"]).combine_chunks().to_batches():
        for part in slices(batch):
            part_tokens, at = shingle_sets(part.column("text"), words)
            tokens.append(part_tokens)
            sizes.append(np.diff(at))
    return np.concatenate(tokens), np.append(0, np.cumsum(np.concatenate(sizes)))


def _by_receiver(tokens: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct tokens by receiving bucket, how often each occurs, the receivers, and each one's offset."""
    distinct, counts = np.unique(tokens, return_counts=True)
    to = (distinct % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(to, kind="stable")
    receivers, at = np.unique(to[order], return_index=True)
    return distinct[order], counts[order], receivers, np.append(at, len(order))


def index_entries(tokens: np.ndarray, frequency: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index tokens of one set and their kinds, given the class of frequency (a power of two) of each of its tokens."""
    n = len(tokens)
    prefix = np.lexsort((tokens, frequency))[: n + (n * percent // -100) + 2]
    prefix = prefix[frequency[prefix] > 0]
    frequent = np.sort(tokens[prefix[frequency[prefix] > RARE_CLASS]])
    alone = tokens[prefix[frequency[prefix] <= RARE_CLASS]]
    kinds = np.zeros(len(alone), np.uint8)
    if len(frequent):
        many = len(frequent) > MOST_COMBINED
        a, b = np.triu_indices(0 if many else len(frequent), 1)
        pairs = mix(frequent[a] * _FACTORS[0] + frequent[b] * _FACTORS[1])
        kinds = np.concatenate(
            [kinds, np.zeros(len(pairs), np.uint8), np.full(len(frequent), MANY_FREQUENT if many else SOME_FREQUENT)]
        )
        alone = np.concatenate([alone, pairs, frequent])
    return alone, kinds


def candidate_links(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that connect all sets with a common index token."""
    entries = entries[np.argsort(entries["token"], kind="stable")]
    first = np.flatnonzero(np.append(True, entries["token"][1:] != entries["token"][:-1])[: len(entries)])
    if not len(first):
        return (np.zeros(0, np.uint64),) * 2
    sizes = np.diff(np.append(first, len(entries)))
    # frequent tokens alone matter only to sets that have too many of them to combine
    used = np.maximum.reduceat(entries["kind"], first) != SOME_FREQUENT
    sets, at = np.unique(entries["set"], return_inverse=True)
    a, b, used = np.repeat(at[first], sizes), at, np.repeat(used, sizes)
    roots = local_roots(len(sets), a[used], b[used])
    apart = roots != np.arange(len(sets))
    return sets[apart], sets[roots[apart]]


def similar_links(names: np.ndarray, tokens: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that connect what pairs of sets with a Jaccard similarity of at least `percent` connect."""
    _, once = np.unique(names, return_index=True)
    names, tokens = names[once], [tokens[i] for i in once.tolist()]
    sizes = np.array([len(t) for t in tokens])
    of, flat = np.repeat(np.arange(len(names)), sizes), np.concatenate(tokens)
    order = np.argsort(flat, kind="stable")
    flat, holders = flat[order], of[order]
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i, mine in enumerate(tokens):
        low, high = np.searchsorted(flat, mine), np.searchsorted(flat, mine, "right")
        n = high - low
        at = np.arange(n.sum()) + np.repeat(low - (np.cumsum(n) - n), n)
        common = np.bincount(holders[at], minlength=len(names))[:i]
        linked = np.flatnonzero(100 * common >= percent * (sizes[i] + sizes[:i] - common))
        a.append(np.full(len(linked), i))
        b.append(linked)
    roots = local_roots(len(names), np.concatenate(a), np.concatenate(b))
    apart = roots != np.arange(len(names))
    return names[apart], names[roots[apart]]


def _links(a: np.ndarray, b: np.ndarray) -> pa.Table:
    return pa.table({"a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))})


def group_near_duplicates(
    docs: DataFrame, percent: int = PERCENT, words: int = WORDS, carry: list[str] | None = None
) -> DataFrame:
    """Groups the rows of `docs` (doc_id, text, ...) that links connect: Jaccard similarity of at least `percent`.

    Returns `doc`, a struct of the columns in `carry` (doc_id among them; all by default); n_shingles; component_id, the
    smallest doc_id of the row's group; and first, true for one row of each group, which has that id. Texts without words, null ones included, link with nothing and
    are groups of their own. Rows that repeat an id are documents of their own. An empty table gives no rows.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = -(-size // BUCKET_BYTES) or 1
    carry = carry or docs.columns
    texts = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(buckets)).alias("bucket"),
        "text",
        F.struct(*[c for c in carry if c != "text"]).alias("doc"),  # the text travels once
    )

    def ask(table: pa.Table) -> pa.Table:
        """Sends the distinct tokens of a bucket of texts, cut to 32 bits, to where they are counted."""
        tokens, counts, receivers, at = _by_receiver(_bucket_sets(table, words)[0], buckets)
        short, counts = (tokens >> np.uint64(32)).astype(np.uint32), np.minimum(counts, 65535).astype(np.uint16)
        spans = list(zip(at[:-1].tolist(), at[1:].tolist(), strict=True))
        return pa.table(
            {
                "bucket": pa.array(receivers, pa.int64()),
                "sender": pa.array([table.column("bucket")[0].as_py()] * len(spans), pa.int64()),
                "data": pa.array([short[a:b].tobytes() for a, b in spans], pa.binary()),
                "counts": pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary()),
            }
        )

    def count(table: pa.Table) -> pa.Table:
        """Answers with the class of frequency of each token, in the order they were sent."""
        sent = [np.frombuffer(x, np.uint32) for x in table.column("data").to_pylist()]
        counts = np.concatenate([np.frombuffer(x, np.uint16) for x in table.column("counts").to_pylist()])
        _, at = np.unique(np.concatenate(sent), return_inverse=True)
        classes = np.ceil(np.log2(np.bincount(at, counts)))[at].astype(np.uint8)
        ends = np.cumsum([len(x) for x in sent]).tolist()
        answers = [classes[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        return pa.table(
            {
                "bucket": table.column("sender"),
                "sender": table.column("bucket"),
                "data": pa.array(answers, pa.binary()),
            }
        )

    def index(table: pa.Table, answers: pa.Table) -> pa.Table:
        """A row for each text, with its set if it has index entries, and one for each bucket of the index."""
        tokens, at = _bucket_sets(table, words)
        names = _set_keys(tokens, at)
        distinct, _, _, _ = _by_receiver(tokens, buckets)
        parts = answers.sort_by("sender").column("data").to_pylist()
        classes = np.frombuffer(b"".join(parts), np.uint8)
        order = np.argsort(distinct)
        frequency = classes[order[np.searchsorted(distinct, tokens, sorter=order)]] if len(tokens) else classes
        n, entries, kept, seen = np.diff(at), [np.zeros(0, ENTRY)], [None] * len(names), set()
        unique = np.append(0, np.cumsum(frequency == 0))
        lone = unique[at[1:]] - unique[at[:-1]]
        for i in np.flatnonzero(lone < n + (n * percent // -100) + 2).tolist():
            if n[i] and names[i] not in seen:
                seen.add(names[i])
                found, kinds = index_entries(tokens[at[i] : at[i + 1]], frequency[at[i] : at[i + 1]], percent)
                if len(found):
                    mine = np.zeros(len(found), ENTRY)
                    mine["token"], mine["set"], mine["kind"] = found, names[i], kinds
                    entries.append(mine)
                    kept[i] = tokens[at[i] : at[i + 1]].tobytes()
        entries = np.concatenate(entries)
        to = (entries["token"] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(to, kind="stable")
        receivers, ends = np.unique(to[order], return_index=True)
        spans = zip(ends.tolist(), [*ends[1:].tolist(), len(to)][: len(ends)], strict=True)
        data = [entries[order[a:b]].tobytes() for a, b in spans]
        nothing = len(data)
        text = table.column("text") if "text" in carry else pa.chunked_array([pa.nulls(len(table), pa.string())])
        return pa.table(
            {
                "doc": pa.concat_arrays(
                    [*table.column("doc").chunks, pa.nulls(nothing, table.schema.field("doc").type)]
                ),
                "text": pa.concat_arrays([*text.chunks, pa.nulls(nothing, text.type)]),
                "n_shingles": pa.array([*n.tolist(), *[None] * nothing], pa.int64()),
                "set_key": pa.array([*names.view(np.int64).tolist(), *[None] * nothing], pa.int64()),
                "tokens": pa.array([*kept, *[None] * nothing], pa.binary()),
                "bucket": pa.array([*[None] * len(n), *receivers.tolist()], pa.int64()),
                "data": pa.array([*[None] * len(n), *data], pa.binary()),
            }
        )

    def connect(table: pa.Table) -> pa.Table:
        return _links(*candidate_links(np.frombuffer(b"".join(table.column("data").to_pylist()), ENTRY)))

    def verify(table: pa.Table) -> pa.Table:
        tokens = [np.frombuffer(x, np.uint64) for x in table.column("tokens").to_pylist()]
        return _links(*similar_links(table.column("set_key").to_numpy().view(np.uint64), tokens, percent))

    by_bucket = texts.groupBy("bucket")
    asked = by_bucket.applyInArrow(ask, "bucket long, sender long, data binary, counts binary")
    answered = asked.groupBy("bucket").applyInArrow(count, "bucket long, sender long, data binary")
    doc = texts.schema["doc"].dataType.simpleString()
    schema = f"doc {doc}, text string, n_shingles long, set_key long, tokens binary, bucket long, data binary"
    indexed = stored(by_bucket.cogroup(answered.groupBy("bucket")).applyInArrow(index, schema), "shingle-sets")

    entries = indexed.where("bucket is not null").select("bucket", "data")
    clusters = stored(connected_components(entries.groupBy("bucket").applyInArrow(connect, "a long, b long")), "clusters")
    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("long").alias("blocks"))
    sets = indexed.where("tokens is not null").select("set_key", "tokens")
    sets = sets.join(clusters, F.col("set_key") == F.col("id")).join(blocks, "component")
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks"))
    others = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    sets = sets.select("component", "set_key", "tokens", own.alias("own"), F.explode(others).alias("other"))
    sets = sets.groupBy("component", F.least("own", "other"), F.greatest("own", "other"))
    groups = stored(connected_components(sets.applyInArrow(verify, "a long, b long")), "groups")

    rows = indexed.select("doc", "text", "n_shingles", "set_key", F.monotonically_increasing_id().alias("row"))
    rows = rows.where("doc is not null").join(groups, F.col("set_key") == F.col("id"), "left")
    rows = rows.withColumn("group", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_key")))
    order = F.struct(F.col("doc.doc_id").isNull(), F.col("doc.doc_id").alias("doc_id"), "row")
    # stored, so that Spark knows its size and can split the rows of a large group among tasks
    smallest = stored(rows.where("group is not null").groupBy("group").agg(F.min(order).alias("smallest")), "smallest")
    return rows.join(smallest, "group", "left").select(
        F.struct(*[F.col("text" if c == "text" else f"doc.`{c}`") for c in carry]).alias("doc"),
        "n_shingles",
        F.when(F.col("group").isNull(), F.col("doc.doc_id")).otherwise(F.col("smallest.doc_id")).alias("component_id"),
        F.coalesce(F.col("row") == F.col("smallest.row"), F.lit(True)).alias("first"),
    )


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents of a corpus folder."""
    groups = group_near_duplicates(read(spark, folder, "documents").select("doc_id", "text"), carry=["doc_id"])
    return groups.select("doc.doc_id", "n_shingles", "component_id")
