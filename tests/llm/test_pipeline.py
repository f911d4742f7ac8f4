"""Every stage of the corpus pipeline on documents that are made up for the test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ka", "lo", "mi", "ta", "nu"]) for _ in range(draw.randint(2, 4))) for _ in range(n))


PASSAGE, QUESTION = _prose(1, 60), _prose(2, 40)
ACCENTS = "".join(random.Random(9).choices("üöäèàçñ", k=70))
TEXTS = {
    **{i: _prose(100 + i, 80) for i in range(10)},
    20: None,
    21: "1 2 3",
    30: _prose(30, 100),
    31: _prose(30, 100) + " x",  # a near copy
    40: f"{_prose(40, 200)} {PASSAGE}",
    41: f"� {_prose(41, 200)} {PASSAGE} �﷐ 1",
    42: f"{_prose(42, 30)} ĩ{ACCENTS}",
    43: f"{_prose(43, 30)} é{ACCENTS}",  # its "é" ends in the same byte, which goes with what repeats
    50: f"{_prose(50, 60)} {QUESTION}",
}


def test_stages(spark, tmp_path):
    rows = [(i, t, None if i == 3 else "aa", "s", t and len(t)) for i, t in TEXTS.items()]
    folder = str(tmp_path)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q", QUESTION)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in pipeline.STAGES[:-1]:
        docs = pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.schema.simpleString() == f"struct<{SCHEMA.replace('long', 'bigint').replace(' ', ':').replace(',:', ',')}>"
        kept.append({r.doc_id: r for r in docs.collect()})
    known, single, cut, clean = kept
    assert known.keys() == TEXTS.keys() - {20, 21} and known[3].lang == "aa"
    assert single.keys() == known.keys() - {31}
    assert cut.keys() == single.keys()
    assert all(cut[i].text == TEXTS[i] for i in cut.keys() - {41, 43})
    text = cut[41].text
    assert text.startswith("� ") and text.endswith("�﷐ 1") and PASSAGE not in text
    assert cut[41].n_chars == len(text) < len(TEXTS[41]) - len(PASSAGE) + 5
    assert cut[43].text == TEXTS[43].removesuffix(f"é{ACCENTS}")
    assert clean.keys() == cut.keys() - {50}

    pieces = pipeline.run(spark, folder)
    assert pieces.agg(F.sum("length")).first()[0] == pieces.select("doc_id", "doc_tokens").distinct().agg(F.sum("doc_tokens")).first()[0]
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == clean.keys()
