"""Corpus operators against brute-force versions on small texts, which are all made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelens.llm import near_duplicates, repeated_text, vector_links
from ridelens.llm.buffers import span_hashes
from ridelens.llm.components import connected_components, local_roots
from ridelens.llm.decontamination import contamination
from ridelens.llm.language_id import identify_languages
from ridelens.llm.near_duplicates import group_near_duplicates
from ridelens.llm.packing import default_tokenizer, pack_documents
from ridelens.llm.repeated_text import remove_repeats
from ridelens.llm.sharding import best_cuts, greedy_cuts, shard_documents, smallest_capacity
from ridelens.llm.tables import stored
from ridelens.llm.token_files import read_token_files, write_token_files
from ridelens.llm.toxicity import score_toxicity
from ridelens.llm.vector_links import near_duplicate_vectors

WORDS = "river stone amber cloud violet orchard kettle lantern meadow copper Ärger über 12 x, y. harbour".split()
SCHEMA = "doc_id long, text string, lang string, row string, bucket string, doc string"


def _texts() -> list[tuple]:
    """Documents with copies, near copies, a common passage, odd texts, a null id and repeated ids."""
    random.seed(7)
    make = lambda n: " ".join(random.choice(WORDS) + random.choice("abcdefgh") for _ in range(n))
    common, base, long = make(30), make(60), make(4000)
    texts = [make(random.randint(1, 80)) for _ in range(40)]
    texts += [f"{make(20)} {common} {make(10)}" for _ in range(12)]
    texts += [base, base, base.upper(), base.replace(" ", "\n"), f"{base} end", long, f"{long} more", f"{long[:9000]}"]
    texts += ["x <|endoftext|> y", "<|endoftext|><|endoftext|>  z\n <|endoftext|>", f"{long[:3000]}  {long}"]
    texts += [None, "", " ", "a", "A", "a b c", "A  b c", "é" * 150, "é" * 150, "ab" * 200, "1 2 3", "..."]
    rows = [(i, t, "en", "r", "b", "d") for i, t in enumerate(texts)]
    return [*rows, (None, base, None, None, None, None), (3, texts[3], "en", "r", "b", "d"), (3, "other text", None, "", "", "")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _sorted(rows: list) -> list:
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("bucket", [8 << 20, 5000])
def test_repeats_equal_brute_force(docs, empty, monkeypatch, bucket):
    monkeypatch.setattr(repeated_text, "BUCKET_BYTES", bucket)
    seen, expected = set(), []
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    for doc_id, text in rows:
        data = text.encode()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = [True] * 100
            seen.add(data[i : i + 100])
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        expected.append((doc_id, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    got = remove_repeats(docs).select("doc.doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert _sorted((*r[:4], bytes(r[4])) for r in got) == _sorted(expected)
    assert remove_repeats(empty).count() == 0


def test_near_duplicates_equal_brute_force(docs, empty):
    rows, sets = docs.select("doc_id", "text").collect(), []
    for r in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = lambda g: [r.doc_id for r, x in zip(rows, group, strict=True) if x == g and r.doc_id is not None]
    expected = [(r.doc_id, len(s), min(ids(g), default=None)) for r, s, g in zip(rows, sets, group, strict=True)]
    got = group_near_duplicates(docs)
    assert _sorted(got.select("doc.doc_id", "n_shingles", "component_id").collect()) == _sorted(expected)
    assert got.where("first").count() == len(set(group))
    assert group_near_duplicates(empty).count() == 0


def test_near_duplicates_carry_each_text_once(docs, monkeypatch):
    tables = {}
    monkeypatch.setattr(near_duplicates, "stored", lambda df, name: tables.setdefault(name, stored(df, name)))
    got = group_near_duplicates(docs)
    assert got.schema["doc"].dataType.names == docs.columns
    assert "text" not in tables["shingle-sets"].schema["doc"].dataType.names


def test_contamination_equals_brute_force(spark, docs, empty):
    texts = {r.doc_id: r.text for r in docs.collect() if r.text}
    passage = " ".join(texts[45].split()[22:48])
    items = [(1, passage), (2, passage.upper()), (2, "a b"), (3, "never seen words at all"), (4, None), (5, "...")]
    items = [*items, (6, texts[0]), (None, texts[1])]
    find = lambda t: re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    )
    expected = []
    for r in docs.collect():
        words, hit, found = find(r.text), set(), set()
        for item, text in items:
            w = find(text)
            for i in range(max(1, len(w) - 12) if w else 0):
                window = w[i : i + 13]
                for j in range(len(words) - len(window) + 1):
                    if words[j : j + len(window)] == window:
                        hit.update(range(j, j + len(window)))
                        found.add(item)
        names = sorted(str(x) for x in found if x is not None)
        expected.append((r.doc_id, len(words), len(hit), len(names), names, bool(hit) and 20 * len(hit) >= len(words)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert _sorted(contamination(docs, benchmark).collect()) == _sorted(expected)
    assert contamination(empty, benchmark).count() == 0
    assert contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


@pytest.mark.parametrize("cell", [4096, 5])
def test_vector_links_equal_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(vector_links, "CELL_VECTORS", cell)
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 8))
    vectors = [(c + 0.1 * random.normal(size=8)).tolist() for c in centres for _ in range(15)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None, *[1.0] * 7], [1.0] * 3, [1e300] * 8, [2e300] * 8]
    rows = [*enumerate([*vectors, *odd]), (0, vectors[20]), (None, vectors[0])]
    good = [v if v and len(v) == 8 and None not in v and np.isfinite(v).all() and any(v) else None for _, v in rows]
    unit = [None if v is None else np.array(v) / max(v, key=abs) for v in good]
    unit = [None if v is None else v / np.linalg.norm(v) for v in unit]
    near = lambda a, b: a is not None and b is not None and a @ b >= 0.95
    links = [[j for j, b in enumerate(unit) if i != j and near(a, b)] for i, a in enumerate(unit)]
    group = list(range(len(rows)))
    for i, others in enumerate(links):
        for j in others:
            old, new = group[i], group[j]
            group = [new if g == old else g for g in group]
    lowest = lambda g: min((r[0] for r, x in zip(rows, group, strict=True) if x == g and r[0] is not None), default=None)
    expected = [(r[0], len(x), lowest(g)) for r, x, g in zip(rows, links, group, strict=True)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert _sorted(got.select("vec_id", "n_links", "component_id").collect()) == _sorted(expected)
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_large_cells_are_compared_in_blocks(spark, monkeypatch):
    """Many copies and near copies of one vector, of which no task may get more than a few blocks at once."""
    small, large = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0)
    random = np.random.default_rng(4)
    near = [(np.ones(8) + 0.01 * random.normal(size=8)).tolist() for _ in range(300)]
    far = [[float(i == k) for i in range(8)] for k in range(8)]
    rows = [*enumerate([*near, *[near[0]] * 200, *far, None, None, [0.0] * 8, [0.0] * 8])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")

    def counted(n, a, b, roots=None):
        (large if n > 150 else small).add(1)
        return local_roots(n, a, b, roots)

    monkeypatch.setattr(vector_links, "local_roots", counted)
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table, block=50).collect()}
    assert got == {i: (499, 0) if i < 500 else (0, i) for i, _ in rows}
    assert small.value > 1 and large.value == 0


def test_vectors_of_every_length_are_linked(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.1]), (2, [0.0, 1.0]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.0, 0.0]), (5, [2.0, 0.1, 0.0])]
    rows += [(6, [1.0, 0.0]), (7, [3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()}
    assert got == {0: (2, 0), 1: (2, 0), 2: (0, 2), 3: (2, 3), 4: (2, 3), 5: (2, 3), 6: (2, 0), 7: (0, 7)}


def test_components_of_a_long_path(spark):
    path = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 90: 90, 95: 90, 100: 90}


def test_smallest_capacity_is_optimal():
    random = np.random.default_rng(1)
    for _ in range(30):
        ends = np.cumsum(random.integers(1, 50, size=12))
        capacity, cuts = smallest_capacity(ends, 4)
        assert max(np.diff([0, *cuts])) == capacity and cuts[-1] == ends[-1]
        assert greedy_cuts(ends, capacity - 1, 4) is None


def test_cuts_from_few_known_ends_are_optimal(spark):
    """Against every way to cut, with groups larger than a shard and far more groups than are read at a time."""
    random = np.random.default_rng(2)
    for largest in (3, 1000):
        sizes = random.integers(1, 30, size=60)
        sizes[[10, 40]] *= largest
        ends = np.cumsum(sizes).tolist()
        best = {(0, 0): 0}  # the smallest largest shard by number of shards and end
        for n in range(1, 5):
            for end in ends:
                before = [(max(size, end - at), at) for (k, at), size in best.items() if k == n - 1 and at < end]
                if before:
                    best[n, end] = min(before)[0]
        table = spark.createDataFrame([(e,) for e in ends], "end long")
        cuts = best_cuts(table, ends[-1], 4, blocks=6)
        assert set(cuts) <= set(ends) and cuts[-1] == ends[-1] and len(cuts) <= 4
        assert max(np.diff([0, *cuts])) == min(best[n, ends[-1]] for n in range(1, 5))


def test_shards_keep_copies_together(docs, empty):
    rows = shard_documents(docs, 4).join(docs.select("doc_id", "text").distinct(), "doc_id", "left").collect()
    by_text = {}
    for r in shard_documents(docs, 4).collect():
        by_text.setdefault(r.text_crc32, set()).add(r.shard)
    assert all(len(s) == 1 for s in by_text.values()) and rows
    slots = {}
    for r in shard_documents(docs, 4).collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_documents(empty, 4).count() == 0


def _encoded(docs, end: int) -> list[tuple]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [(r.doc_id, [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, end]) for r in docs.collect()]


def test_packing_places_every_token_once(docs, empty):
    pieces = pack_documents(docs, default_tokenizer(), capacity=256).collect()
    sequences, by_doc = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.tokens, np.uint32).tolist()
        sequences.setdefault(p.sequence_id, []).append((p.offset, len(ids)))
        by_doc.setdefault((p.doc_id, p.doc_tokens), []).extend((p.start, i) for i in [ids])
    for spans in sequences.values():
        end = 0
        for offset, n in sorted(spans):
            assert offset == end
            end += n
        assert end <= 256
    wanted = sum(len(ids) for _, ids in _encoded(docs, 1))
    assert sum(n for spans in sequences.values() for _, n in spans) == wanted
    assert len(sequences) <= wanted / 256 + 3
    for doc_id, ids in _encoded(docs.where("doc_id >= 4"), 1):
        assert [i for _, part in sorted(by_doc[doc_id, len(ids)]) for i in part] == ids
    assert pack_documents(empty, default_tokenizer()).count() == 0


def test_token_files_round_trip(docs, empty, scratch_dir):
    parts = write_token_files(docs, f"file://{scratch_dir}/tokens", default_tokenizer(), length=64)
    got = read_token_files(parts).collect()
    assert _sorted((r.doc_id, np.frombuffer(r.tokens, np.uint32).tolist()) for r in got) == _sorted(_encoded(docs, 0))
    ordered = sorted(got, key=lambda r: r.start)
    assert [r.start for r in ordered] == np.cumsum([0, *[len(r.tokens) // 4 for r in ordered[:-1]]]).tolist()
    ids = [r.doc_id for r in ordered if r.doc_id is not None]
    assert ids == sorted(ids) and ordered[0].doc_id is None
    assert read_token_files(write_token_files(empty, f"file://{scratch_dir}/none", default_tokenizer())).count() == 0


def _prose(seed: int, n: int) -> list[tuple[str, str]]:
    """Texts of invented words in two languages that share no syllables."""
    draw = random.Random(seed)
    syllables = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["schu", "pre", "grö", "wint"]}
    word = lambda lang: "".join(draw.choice(syllables[lang]) for _ in range(draw.randint(1, 4)))
    return [(" ".join(word(lang) for _ in range(40)), lang) for _ in range(n) for lang in syllables]


def test_languages_of_unseen_texts(spark, docs, empty):
    examples = spark.createDataFrame(_prose(1, 40), "text string, lang string")
    rows = spark.createDataFrame(_prose(2, 20), "text string, lang string")
    found = identify_languages(rows, examples)
    assert found.where("doc.lang <> lang_pred").count() == 0
    assert found.where("score not between 0.9 and 1").count() == 0
    switched = spark.createDataFrame([(" ".join([_prose(3, 1)[0][0]] * 2 + [_prose(3, 1)[1][0]]),)], "text string")
    row = identify_languages(switched, examples).first()
    assert row.lang_pred == "aa" and 0.55 < row.score < 0.8
    unknown = identify_languages(docs, examples).where("lang_pred = 'und'")
    assert {r.text for r in unknown.select("doc.text").collect()} == {None, "", " ", "1 2 3", "..."}
    assert identify_languages(docs, empty).where("lang_pred <> 'und'").count() == 0
    assert identify_languages(empty, examples).count() == 0


def test_texts_with_letters_stay_without_known_languages(spark, docs):
    from corpus_pipeline import keep_known_languages

    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    expected = [r.text for r in docs.collect() if r.text and any(c.isalpha() for c in r.text)]
    for given in (unlabelled, docs):
        assert sorted(r.text for r in keep_known_languages(spark, given, "").collect()) == sorted(expected)


def test_toxicity_of_unseen_texts(spark, docs, empty):
    draw = random.Random(5)
    insults = ["blorgface", "snivelwit"]  # made up
    spelled = lambda w: draw.choice([w, w, f"{w}s", w.upper()])
    rows = []
    for i, (text, _) in enumerate(_prose(4, 200)):
        words = text.split()
        if i % 8 == 0:
            words.insert(draw.randrange(40), spelled(draw.choice(insults)))
        rows.append((i, " ".join(words), int(i % 8 == 0)))
    rows += [(1000, "ka lo b l o r g f a c e mi", 1), (1001, "ka lo b-l.o-r.g-f-a-c-e mi", 1), (1002, None, 0), (1003, "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = score_toxicity(table, table.where("doc_id % 3 > 0 and doc_id < 1000").select("doc_id", "toxic"))
    wrong = scores.join(table, "doc_id").where("(score >= 0.5) <> (toxic = 1)")
    assert wrong.collect() == []
    assert score_toxicity(empty, table).count() == 0
    assert score_toxicity(docs, table.limit(0)).where("score >= 0.5").count() == 0


def test_toxicity_of_short_words_and_other_scripts(spark):
    """Insults of three letters and in Cyrillic, made up for the test, among clean texts in both scripts."""
    draw = random.Random(12)
    syllables = {"aa": ["ka", "lo", "mi", "ta", "nu"], "ru": ["ба", "ве", "ги", "до", "жу", "за", "ки", "ля", "мы", "ню"]}
    insults = {"aa": ["zub", "Zub!"], "ru": ["хрящун", "ХРЯЩУН", "хр-я-щун"]}
    rows = []
    for i in range(600):
        lang = "aa" if i % 2 else "ru"
        words = ["".join(draw.choice(syllables[lang]) for _ in range(draw.randint(1, 4))) for _ in range(40)]
        toxic = i % 12 < 2
        if toxic:
            words.insert(draw.randrange(40), draw.choice(insults[lang]))
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = score_toxicity(table, table.where("doc_id % 5 > 0").select("doc_id", "toxic"))
    assert scores.join(table, "doc_id").where("(score >= 0.5) <> (toxic = 1)").collect() == []


def _word_chances(texts: list[list[str]]) -> tuple[set, object]:
    """The words of a Kneser-Ney model of `texts`, and a function for the chance of a word after three others."""
    counts = [Counter() for _ in range(5)]
    for words in texts:
        framed = ["<", "<", "<", *words, ">"]
        counts[4].update(tuple(framed[i : i + 4]) for i in range(len(words) + 1))
    for n in (3, 2, 1):
        counts[n].update(gram[1:] for gram in counts[n + 1])
    less = {}
    for n in range(1, 5):
        few = [sum(c == i for c in counts[n].values()) for i in range(1, 5)]
        y = few[0] / (few[0] + 2 * few[1]) if few[0] else 0.5
        for i in (1, 2, 3):
            exact = i - (i + 1) * y * few[i] / few[i - 1] if few[i - 1] else 0.5 * i
            less[n, i] = min(max(exact, 0.1 * i), 0.95 * i)

    def chance(gram: tuple) -> float:
        n = len(gram)
        if not n:
            return 1 / (len(counts[1]) + 1)
        after = [(c, less[n, min(c, 3)]) for g, c in counts[n].items() if g[:-1] == gram[:-1]]
        if not after:
            return chance(gram[1:])
        own, all_ = counts[n][gram], sum(c for c, _ in after)
        return (own - less[n, min(own, 3)] if own else 0) / all_ + sum(x for _, x in after) / all_ * chance(gram[1:])

    return {g[0] for g in counts[1]}, chance


def test_span_hashes_depend_on_content_alone():
    data = np.frombuffer(b"abcabcxabc", np.uint8)
    a, b, c = span_hashes(data, np.array([0, 3, 7]), np.array([3, 6, 10]))
    assert a == b == c


def test_near_matches_equal_brute_force(spark):
    from ridelens.llm.decontamination import near_matches

    random = np.random.default_rng(5)
    texts = [" ".join(random.choice(list("abcdefgh"), n, p=[0.4, 0.2, 0.1, 0.1, 0.05, 0.05, 0.05, 0.05])) for n in range(0, 60, 3)]
    docs = [*enumerate(texts), (100, None), (101, "A, b! a"), (101, "A, b! a")]
    phrases = [("x", "a e f"), ("y", "H g"), ("z", "a a"), ("none", ""), ("null", None), ("far", "a zz"), ("y", "H g")]
    expected = []
    for doc_id, text in docs:
        words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        for item_id, phrase in sorted(set(phrases), key=str):
            wanted = set((phrase or "").lower().split())
            for at, word in enumerate(words):
                if word in wanted and wanted <= set(words[at : at + 6]):
                    expected.append((doc_id, item_id, at))
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item", F.lit(1))
    phrases = spark.createDataFrame(phrases, "item_id string, text string")
    assert len(expected) > 20
    assert sorted(tuple(r) for r in near_matches(docs, phrases, within=6).collect()) == sorted(expected)
    assert near_matches(docs.limit(0), phrases).count() == near_matches(docs, phrases.limit(0)).count() == 0


def test_unlike_vectors_are_not_copied_to_cells(spark, monkeypatch):
    """Vectors without structure are close to every cell; still each is stored once."""
    monkeypatch.setattr(vector_links, "CELL_VECTORS", 20)
    written = []

    def noted(df, name):
        written.append((name, stored(df, name)))
        return written[-1][1]

    monkeypatch.setattr(vector_links, "stored", noted)
    random = np.random.default_rng(5).normal(size=(400, 16)).astype(np.float32)
    table = spark.createDataFrame([*enumerate(random.tolist())], "vec_id long, embedding array<float>")
    assert near_duplicate_vectors(table).where("n_links = 0 and kept").count() == 400
    vectors = [df for name, df in written if name == "vector-blocks"]
    assert sum(len(r.vectors) for df in vectors for r in df.collect()) == random.nbytes
