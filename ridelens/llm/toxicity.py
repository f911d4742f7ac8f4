"""Scores texts for insults with a support vector machine on a gapped subsequence kernel.

Two words are alike if they share many subsequences of LENGTH letters, each weighted down by the stretch of the word that
it spans. Insults spelled with extra letters, marks or spaces between their letters thus stay close to the insult. The
edges of a word count as letters, so that words of two or three letters have subsequences as well.
Nyström landmarks turn the kernel into a linear model, and since each landmark is a fixed sum over subsequences, so is
the whole model: it folds into one table with a weight for every subsequence, and scoring needs no landmark any more.

Labels say only that a document is toxic, not which word is. Words are therefore labelled first: those that stand in
toxic documents far more often than in others are insults. A document is as toxic as its worst word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.buffers import slices, text_bytes
from ridelens.llm.tables import read, stored
from ridelens.llm.words import distinct_words, largest, total

LENGTH = 4
SPAN = 7
DECAY = 0.6
LETTERS = 64
SHORTEST = 2
TRAINING_DOCUMENTS = 20_000
TRAINING_WORDS = 3_000
LANDMARKS = 400
SURPRISE = 7.0
SLICE = 2 << 20

_EDGE = 27
_ASCII = np.zeros(128, np.int32)
_ASCII[97:123] = _ASCII[65:91] = np.arange(1, 27)
_PATTERNS = [c for c in combinations(range(SPAN), LENGTH) if c[0] == 0]


def _letter(point: int) -> int:
    """The number of a letter beyond ASCII in either case, 0 for other characters; neighbours in an alphabet differ."""
    letter = chr(min(point, 0x10FFFF)).lower()[0]
    return _EDGE + 1 + ord(letter) % (LETTERS - _EDGE - 1) if letter.isalpha() else 0


def word_letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the letters of all words, each word between two edges, and the word that each is from."""
    data, at = text_bytes(words)
    starts = np.flatnonzero(data & 0xC0 != 0x80)
    size = np.minimum(np.diff(np.append(starts, len(data))), 4)
    points = data[starts].astype(np.int64) & np.array([0, 0x7F, 0x1F, 0x0F, 0x07])[size]
    for k in range(1, 4):
        more = np.flatnonzero(size > k)
        points[more] = points[more] << 6 | data[starts[more] + k] & 0x3F
    letters = _ASCII[np.minimum(points, 127)]
    beyond = np.flatnonzero(points > 127)
    if len(beyond):
        distinct, which = np.unique(points[beyond], return_inverse=True)
        letters[beyond] = np.array([_letter(p) for p in distinct.tolist()], np.int32)[which]
    of = (np.searchsorted(at, starts, "right") - 1)[letters > 0]
    framed = np.full(len(of) + 2 * len(words), _EDGE, np.int32)
    framed[np.arange(len(of)) + 2 * of + 1] = letters[letters > 0]
    return framed, np.repeat(np.arange(len(words), dtype=np.int32), np.bincount(of, minlength=len(words)) + 2)


def subsequences(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The gapped subsequences of all words: the word each is from, its number, and its weight, by pattern of gaps.

    Characters that are no letters are skipped, as if they did not stand in the word. Weights are scaled so that long
    words do not outweigh short ones.
    """
    letters, of = word_letters(words)
    letters = np.append(letters, np.zeros(SPAN, np.int32))
    padded_of = np.append(of, np.full(SPAN, -1, np.int32))
    word, code, weight = [], [], []
    for pattern in _PATTERNS:
        inside = np.flatnonzero(padded_of[pattern[-1] : pattern[-1] + len(of)] == of)
        number = np.zeros(len(inside), np.int32)
        for k in pattern:
            number = number * LETTERS + letters[inside + k]
        word.append(of[inside])
        code.append(number)
        weight.append(np.full(len(inside), DECAY ** (pattern[-1] + 1 - LENGTH), np.float32))
    word, code, weight = (np.concatenate(x) for x in (word, code, weight))
    norm = np.sqrt(1e-9 + np.bincount(word, weight**2, len(words)))
    return word, code, weight / norm[word].astype(np.float32)


def fit_words(insults: list[str], others: list[str], landmarks: int = LANDMARKS) -> np.ndarray:
    """A weight for every subsequence, so that the margin is over 0 for `insults` and under 0 for `others`."""
    words, label = pa.array([*insults, *others]), np.append(np.ones(len(insults)), -np.ones(len(others)))
    chosen = np.unique(np.linspace(0, len(words) - 1, landmarks).astype(int))
    chosen = np.union1d(np.arange(min(len(insults), landmarks)), chosen)
    word, code, weight = subsequences(words)
    codes, code_at = np.unique(code, return_inverse=True)
    at_landmark = np.full(len(words), -1)
    at_landmark[chosen] = np.arange(len(chosen))
    of = at_landmark[word]
    maps = np.zeros((len(codes), len(chosen)), np.float32)
    np.add.at(maps, (code_at[of >= 0], of[of >= 0]), weight[of >= 0])

    order = np.argsort(word, kind="stable")
    ends = np.searchsorted(word[order], np.arange(len(words) + 1))
    kernel = np.zeros((len(words), len(chosen)))
    for a in range(0, len(words), 200):
        part = order[ends[a] : ends[min(a + 200, len(words))]]
        kernel[a : a + 200] = total(maps[code_at[part]] * weight[part, None], ends[a : a + 201] - ends[a])

    values, vectors = np.linalg.eigh(kernel[chosen])
    good = values > 1e-6 * max(values.max(), 1e-6)
    to_features = vectors[:, good] / np.sqrt(values[good])
    x = kernel @ to_features
    cost = np.where(label > 0, len(words) / 2 / len(insults), len(words) / 2 / len(others))
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps for the squared hinge loss
        active = label * (x @ w - 1) < 1
        a, c = x[active], cost[active, None]
        new = np.linalg.solve(a.T @ (a * c) + 0.1 * np.eye(len(w)), a.T @ ((label[active] + 1) * cost[active]))
        if np.allclose(new, w):
            break
        w = new
    table = np.zeros(LETTERS**LENGTH, np.float16)
    table[codes] = maps @ (to_features @ w)
    return table


def word_margins(words: pa.Array, model: np.ndarray) -> np.ndarray:
    """How far each word is on the side of the insults; -1 for a word of less than two letters."""
    word, code, weight = subsequences(words)
    return np.bincount(word, model[code] * weight, len(words)) - 1


def worst_words(texts: pa.Array, model: np.ndarray) -> np.ndarray:
    """The largest word margin of each text, -1 for a text without words.

    Words of one character in a row are also read as one word.
    """
    words, codes, at = distinct_words(texts)
    worst = largest(word_margins(words, model)[codes], at, -1)
    single = np.append(pc.equal(pc.utf8_length(words), 1).to_numpy(zero_copy_only=False)[codes], False)
    turns = np.flatnonzero(np.diff(np.append(False, single)))
    starts, ends = turns[::2], turns[1::2]
    long = ends - starts >= SHORTEST
    if long.any():
        starts, ends = starts[long], ends[long]
        n = ends - starts
        inside = np.arange(n.sum()) + np.repeat(starts - (np.cumsum(n) - n), n)
        letters = words.take(pa.array(codes[inside])).cast(pa.string())
        spelled = pc.binary_join(pa.ListArray.from_arrays(np.append(0, np.cumsum(n)).astype(np.int32), letters), "")
        np.maximum.at(worst, np.searchsorted(at, starts, "right") - 1, word_margins(spelled, model))
    return worst


def _training_words(sample: DataFrame) -> tuple[list[str], list[str]]:
    """Words typical of toxic texts, and common and rare words of the others, from `sample` (text, toxic).

    A word counts once for each word that follows it, so copies of a text add nothing.
    """
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    pairs = F.arrays_zip(words.alias("word"), F.slice(words, 2, F.size(words)).alias("next"))
    seen = sample.select("toxic", F.explode(pairs).alias("pair")).select("toxic", "pair.word", "pair.next").distinct()
    counts = seen.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    counts = stored(counts.where(F.length("word") >= SHORTEST), "toxic-words")
    share = counts.agg(F.sum("bad") / F.sum("n")).first()[0] or 0.0
    if not 0 < share < 1:
        return [], []
    surprise = (F.col("bad") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    counts = counts.withColumn("surprise", surprise)
    insults = counts.where((F.col("surprise") >= SURPRISE) & (F.col("bad") > F.col("n") / 2))
    insults = insults.orderBy(F.desc("surprise"), "word").limit(TRAINING_WORDS)
    others = counts.where((F.col("surprise") < SURPRISE / 2) | (F.col("bad") < F.col("n") / 4))
    common = others.orderBy(F.desc("n"), "word").limit(TRAINING_WORDS)
    rare = others.orderBy(F.xxhash64("word"), "word").limit(TRAINING_WORDS)
    others = sorted({r.word for r in common.union(rare).select("word").collect()})
    return [r.word for r in insults.select("word").collect()], others


def _calibrate(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to the chance of label 1."""
    x, w = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)

    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, np.where(toxic > 0, -1, 1) * (x @ w)).sum() + 0.05 * w @ w

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(2), x.T @ (p - toxic) + 0.1 * w)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-6:
            step = step / 2
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def score_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Scores each row of `docs` (doc_id, text) from 0 to 1 for toxicity, learnt from `labels` (doc_id, toxic).

    The model is fitted on at most `most` labelled documents, those with the lowest hashes of their ids. Returns doc_id
    and score. Null and empty texts score as texts without any insult. If the labels name no toxic or no other
    document, or no word is typical of toxic ones, every score is the share of toxic labels.
    """
    spark = docs.sparkSession
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(known), "doc_id").persist()
    insults, others = _training_words(sample)
    model, slope, offset = np.zeros(LETTERS**LENGTH, np.float16), 0.0, 0.0
    if insults and others:
        model = fit_words(insults, others)
    shared = spark.sparkContext.broadcast(model)

    def margins(column: str, kept: str) -> object:
        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, size=SLICE):
                    margin = worst_words(part.column("text"), shared.value)
                    value = margin if column == "margin" else 1 / (1 + np.exp(-np.clip(slope * margin + offset, -30, 30)))
                    yield pa.RecordBatch.from_arrays([part.column(kept), pa.array(value)], [kept, column])

        return score

    if insults and others:
        rows = sample.select("toxic", "text").mapInArrow(margins("margin", "toxic"), "toxic int, margin double").collect()
        slope, offset = _calibrate(np.array([r.margin for r in rows]), np.array([r.toxic for r in rows], float))
    else:
        share = min(max(known.agg(F.avg("toxic")).first()[0] or 0.0, 1e-9), 1 - 1e-9)
        offset = float(np.log(share / (1 - share)))
    sample.unpersist()
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(margins("score", "doc_id"), f"doc_id {kind}, score double")


def corpus_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents of a corpus folder; a fifth of the labels is held out to measure the model."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    labels = read(spark, folder, "labels").where(~held_out)
    scores = score_toxicity(read(spark, folder, "documents"), labels)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
