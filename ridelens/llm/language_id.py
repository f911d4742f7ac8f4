"""Identifies the languages of texts word by word with a linear-chain conditional random field.

Each word has features: its beginnings and ends, the letter sequences inside it, and the word itself as an entry of the
lexicon. Together with learned transitions between neighbouring words, they give every word a chance for each language
by the forward-backward algorithm. Words that several languages share are so decided by what stands around them, also
in texts that switch between languages. A text is in the language that most of its words are in.

Labels name one language for a whole text. Training chains are therefore spliced from runs of words of two texts each,
which shows the model both how languages go on and how they change.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.buffers import mix, slices, span_hashes, text_bytes
from ridelens.llm.tables import read
from ridelens.llm.words import distinct_words, total

UNKNOWN = "und"
FEATURES = 1 << 18
LONGEST_GRAM = 4
CHAIN = 128
TRAINING_RUNS = 1500
RUN = 32
STEPS = 40


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words end to end, and the offset of each word in them.

    Words are framed by spaces, so letter sequences at their beginnings and ends are features of their own.
    """
    framed = pc.binary_join_element_wise("", pc.utf8_lower(words).cast(pa.string()), "", " ")
    data, at = text_bytes(framed)
    of = np.repeat(np.arange(len(words)), np.diff(at))
    codes, owners = [span_hashes(data, at[:-1], at[1:])], [np.arange(len(words))]
    code = np.zeros(len(data), np.uint64)
    for n in range(1, LONGEST_GRAM + 1):
        full = max(0, len(data) - n + 1)
        code = code[:full] * np.uint64(257) + data[n - 1 :].astype(np.uint64) + np.uint64(1)
        inside = np.flatnonzero(of[:full] == of[n - 1 :])
        codes.append(mix(code[inside] + np.uint64(n << 60)))
        owners.append(of[inside])
    owners, codes = np.concatenate(owners), np.concatenate(codes)
    order = np.argsort(owners, kind="stable")
    return (codes[order] % np.uint64(FEATURES)).astype(np.int64), np.searchsorted(owners[order], np.arange(len(words) + 1))


def forward_backward(scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chances of each label at each place of many chains, and the two factors whose product they are.

    `scores` is (place, chain, label); `transitions` holds the chance of each next label. Places after the end of a
    chain score 0 and leave the others unchanged.
    """
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    before, after = np.empty_like(local), np.empty_like(local)
    state = np.full(local.shape[1:], 1 / local.shape[2], local.dtype)
    for t in range(len(local)):
        before[t] = state
        state = state * local[t]
        state = (state / state.sum(axis=1, keepdims=True)) @ transitions
    state = np.ones(local.shape[1:], local.dtype)
    for t in range(len(local) - 1, -1, -1):
        after[t] = state * local[t]
        state = after[t] @ transitions.T
        state /= state.sum(axis=1, keepdims=True)
    chances = before * after
    return chances / chances.sum(axis=2, keepdims=True), before, after


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def fit(runs: list[str], labels: np.ndarray, languages: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights (feature, language) and transition chances, from runs of RUN words in one language each."""
    words, codes, _ = distinct_words(pa.array(runs))
    features, at = word_features(words)
    of = np.repeat(np.arange(len(words)), np.diff(at))
    random = np.random.default_rng(0)
    codes = codes.reshape(len(runs), RUN)
    other = random.permutation(len(runs))
    codes = np.concatenate([codes, codes[other]], axis=1).T
    truth = np.repeat(np.stack([labels, labels[other]]), RUN, axis=0)
    right = np.eye(languages, dtype=np.float32)[truth]
    changes = np.zeros((languages, languages))
    np.add.at(changes, (truth[:-1], truth[1:]), 1)

    weights = np.zeros((FEATURES, languages), np.float32)
    links = np.eye(languages) * 2.0
    moments = [np.zeros_like(weights), np.zeros_like(links)]
    for step in range(STEPS):
        scores = total(weights[features], at).astype(np.float32)[codes]
        transitions = _softmax(links).astype(np.float32)
        chances, before, after = forward_backward(scores, transitions)
        miss = (chances - right).reshape(-1, languages)
        by_word = np.stack([np.bincount(codes.ravel(), miss[:, k], len(words)) for k in range(languages)], axis=1)
        slope = np.stack([np.bincount(features, by_word[of, k], FEATURES) for k in range(languages)], axis=1)

        local = np.exp(scores[:-1] - scores[:-1].max(axis=2, keepdims=True))
        left = (before[:-1] * local).reshape(-1, languages)
        following = after[1:].reshape(-1, languages)
        scale = np.einsum("ni,ij,nj->n", left, transitions, following)
        expected = transitions * ((left / scale[:, None]).T @ following)
        gap = expected - changes
        gap -= transitions * gap.sum(axis=1, keepdims=True)
        for x, g, m in ((weights, slope + 1e-3 * weights, moments[0]), (links, gap, moments[1])):
            m += g * g
            x -= (0.5 / (1 + step / 20)) * g / np.sqrt(m + 1e-8)
    return weights, _softmax(links).astype(np.float32)


def languages_of(texts: pa.Array, weights: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The expected number of words of each text in each language. Words without letters do not count."""
    words, codes, at = distinct_words(texts)
    features, feature_at = word_features(words)
    scores = np.append(total(weights[features], feature_at), np.zeros((1, weights.shape[1])), axis=0).astype(np.float32)
    letters = np.append(pc.match_substring_regex(words, r"\p{L}").to_numpy(zero_copy_only=False), False)
    n = np.diff(at)
    chains = -(-n // CHAIN)
    of = np.repeat(np.arange(len(n)), chains)
    starts = at[of] + CHAIN * (np.arange(len(of)) - np.repeat(np.cumsum(chains) - chains, chains))
    places = np.arange(CHAIN)[:, None] + starts
    codes = np.where(places < at[of + 1], np.append(codes, np.zeros(CHAIN, np.int64))[places], len(words))
    chances, _, _ = forward_backward(scores[codes], transitions)
    chances *= letters[codes][:, :, None]
    return total(chances.sum(axis=0, dtype=np.float64), np.append(0, np.cumsum(chains)))


def _training_runs(examples: DataFrame, most: int) -> tuple[list[str], np.ndarray, list[str]]:
    """At most about `most` runs of words for each language, the language of each, and all languages."""
    examples = examples.where("lang is not null and trim(text) <> ''").select("text", "lang")
    counts = {r.lang: r["count"] for r in examples.groupBy("lang").count().collect()}
    if not counts:
        return [], np.zeros(0, int), []
    languages = sorted(counts)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, most / counts[lang])])
    chance = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 20)) / (1 << 20)
    words = F.filter(F.split("text", r"[ \t\n\x0B\f\r]+"), lambda w: w != "").alias("w")
    start = (F.pmod(F.xxhash64("w"), F.greatest(F.size("w") - RUN + 1, F.lit(1))) + 1).cast("int")
    run = F.slice(F.flatten(F.array_repeat(F.slice("w", start, F.lit(RUN)), RUN)), 1, RUN)
    chosen = examples.where(chance < share[F.col("lang")]).select("lang", words).where(F.size("w") > 0)
    rows = chosen.select("lang", F.array_join(run, " ").alias("run")).orderBy("lang", "run").collect()
    return [r.run for r in rows], np.array([languages.index(r.lang) for r in rows], int), languages


def identify_languages(docs: DataFrame, examples: DataFrame, most: int = TRAINING_RUNS) -> DataFrame:
    """Finds the language of each row of `docs` (text, ...), learnt from `examples` (text, lang).

    The model is fitted on about `most` runs of RUN words for each language, chosen by hash from all examples; shorter
    texts are repeated to fill a run. Returns `doc`, a struct of all columns; lang_pred, a language of the examples;
    and score, the share of the text's words in it. Null texts, texts without letters, and all texts if there are no
    examples are `und`, with a score of 0.
    """
    runs, labels, languages = _training_runs(examples, most)
    model = fit(runs, labels, len(languages)) if runs else None
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = pa.array([*languages, UNKNOWN])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column("doc")
            for part in slices(pa.RecordBatch.from_arrays([doc.field("text"), doc], ["text", "doc"])):
                words = np.zeros((len(part), 1))
                if shared.value is not None:
                    words = languages_of(part.column("text"), *shared.value)
                sums = words.sum(axis=1)
                best = np.where(sums > 0, words.argmax(axis=1), len(languages))
                score = np.minimum(words.max(axis=1) / np.maximum(sums, 1e-9), 1.0) * (sums > 0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), names.take(pa.array(best)), pa.array(score)], ["doc", "lang_pred", "score"]
                )

    rows = docs.select(F.struct("*").alias("doc"))
    doc = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc {doc}, lang_pred string, score double")


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents of a corpus folder; a fifth of the labels is held out to measure the model."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    found = identify_languages(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc.doc_id", "lang_pred", "score").withColumn("held_out", held_out)
