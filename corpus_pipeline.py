"""Prepares a corpus for training: from raw documents to packed sequences, one stage after the other.

Each stage takes the documents that the one before it kept and returns those it keeps, with the columns of `documents`;
the last one returns packed pieces. Stages are functions of (spark, docs, folder), where the folder holds the corpus
tables. `run` writes each result to the shared folder and reads it again, so a lost executor never repeats a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.decontamination import contamination
from ridelens.llm.language_id import UNKNOWN, identify_languages
from ridelens.llm.near_duplicates import group_near_duplicates
from ridelens.llm.packing import default_tokenizer, packed_pieces
from ridelens.llm.repeated_text import remove_repeats
from ridelens.llm.tables import read, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents in no language (null texts and texts without letters) and names the language of the others.

    `lang` keeps what it says and is filled in where it is null. Where no document has a language to learn from, none is
    identified, and texts with letters stay all the same.
    """
    found = identify_languages(docs, docs)
    found = found.where((F.col("lang_pred") != UNKNOWN) | F.col("doc.text").rlike(r"\p{L}"))
    lang = F.coalesce("doc.lang", F.nullif(F.col("lang_pred"), F.lit(UNKNOWN))).alias("lang")
    return found.select(*[lang if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    return group_near_duplicates(docs).where("first").select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of 100 bytes and more that stand earlier in the corpus.

    A character of which only some bytes go is dropped. A document that consists of repeats stays with an empty text.
    """
    left = remove_repeats(docs).where("doc is not null")
    # a replacement character that a text already holds is spelled with a noncharacter while parts of others are dropped
    text = F.col("kept").cast("string")
    for old, new in (("\uFDD0", "\uFDD00"), ("�", "\uFDD01")):
        text = F.replace(text, F.lit(old), F.lit(new))
    text = F.replace(F.make_valid_utf8(text), F.lit("�"), F.lit(""))
    for old, new in (("\uFDD01", "�"), ("\uFDD00", "\uFDD0")):
        text = F.replace(text, F.lit(old), F.lit(new))
    new = {"text": F.when(F.col("n_removed") > 0, text).otherwise(F.col("kept").cast("string"))}
    new["n_chars"] = F.char_length(new["text"]).cast("long")
    return left.select(*[new[c].alias(c) if c in new else F.col(f"doc.`{c}`") for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which a twentieth or more of the words stands in benchmark passages."""
    key = F.xxhash64("doc_id", "text")
    found = contamination(docs.select(key.alias("doc_id"), "text"), read(spark, folder, "benchmark"))
    found = stored(found.where("contaminated").select(F.col("doc_id").alias("contaminated_key")), "contaminated")
    return docs.join(found, key == F.col("contaminated_key"), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into training sequences of 2048 tokens."""
    return packed_pieces(docs, default_tokenizer())


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a corpus folder."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
