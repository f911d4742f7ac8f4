"""Finds benchmark passages in training text with a distributed positional inverted index.

The index holds, for every word that some benchmark item uses, the documents and positions where it stands. A window
of 13 words is looked up from its rarest words: their posting lists, each shifted back by the word's place in the
window, are intersected, and only the places that survive are checked against the lists of the other words. Words that
stand in every document are thus never the start of a search. All of it is plain DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridelens.llm.tables import read, stored

WINDOW = 13
NEAR = 20
CONTAMINATED_SHARE = 0.05
FIRST_LISTS = 2
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Words of a text in its own case: runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return F.filter(F.split(text, SEPARATORS), lambda w: w != "")


def lower_ascii(word: Column) -> Column:
    """A-Z in lower case, all else unchanged."""
    plain = F.octet_length(word) == F.char_length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, _UPPER, _LOWER))


def item_words(items: DataFrame) -> DataFrame:
    """The words of `items` (item_id, text) as (item, item_id, n, at, term); `item` tells rows with equal ids apart."""
    listed = items.select("item_id", F.transform(words("text"), lower_ascii).alias("terms")).distinct()
    listed = listed.select("item_id", F.xxhash64("item_id", "terms").alias("item"), F.size("terms").alias("n"), "terms")
    return listed.select("item", "item_id", "n", F.posexplode("terms").alias("at", "term"))


def index_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (row, doc_id, term_id, pos) of `terms` (term_id, term) in `docs` (doc_id, text).

    Every row of `docs` also has one posting of term 0, whose position is its number of words.
    """
    listed = F.concat(F.coalesce(words("text"), F.array().cast("array<string>")), F.array(F.lit("")))
    placed = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), listed.alias("words"))
    placed = placed.select("row", "doc_id", F.posexplode("words").alias("pos", "word"))
    placed = placed.select("row", "doc_id", "pos", lower_ascii(F.col("word")).alias("term"))
    return placed.join(terms, "term").select("row", "doc_id", "term_id", "pos")


def rarest_terms(in_items: DataFrame, postings: DataFrame, size: int = WINDOW, lists: int = FIRST_LISTS) -> DataFrame:
    """The places (item, at, term_id) of the `lists` rarest words of every window that can occur at all."""
    frequency = postings.groupBy("term_id").agg(F.count("*").alias("frequency"))
    ranked = in_items.join(frequency, "term_id", "left").fillna(0, "frequency")
    window = Window.partitionBy("item").orderBy("at").rowsBetween(0, size - 1)
    ranked = ranked.select("item", "n", "at", F.sort_array(F.collect_list(F.struct("frequency", "at", "term_id")).over(window)).alias("w"))
    ranked = ranked.where((F.col("at") <= F.greatest(F.col("n") - size, F.lit(0))) & (F.col("w")[0]["frequency"] > 0))
    chosen = ranked.select("item", "n", F.explode(F.slice("w", 1, lists)).alias("w"))
    return chosen.select("item", "n", F.col("w.at").alias("at"), F.col("w.term_id").alias("term_id")).distinct()


def find_passages(postings: DataFrame, in_items: DataFrame, size: int = WINDOW, lists: int = FIRST_LISTS) -> DataFrame:
    """Longest exact matches (row, item, first, last) of at least `size` words, or of a whole shorter item.

    A match of an item in a document keeps one distance between the positions in both. Distances on which the rarest
    words of some window all stand are looked up in the lists of all words of the item.
    """
    rarest = stored(rarest_terms(in_items, postings, size, lists), "rarest-terms")
    shift = (F.col("pos") - F.col("at")).alias("shift")
    places = postings.select("row", "term_id", "pos").join(rarest, "term_id").select("row", "item", "n", shift)
    places = places.groupBy("row", "item", "shift").agg(F.count("*").alias("found"), F.first("n").alias("n"))
    places = stored(places.where(F.col("found") >= F.least(F.lit(lists), "n")).select("row", "item", "shift"), "places")

    near = postings.join(stored(places.select("row").distinct(), "rows"), "row", "left_semi")
    # each word of the item is wanted at one position of the document only
    wanted = places.join(in_items.select("item", "n", "at", "term_id"), "item")
    wanted = wanted.withColumn("pos", F.col("shift") + F.col("at")).drop("at")
    near = near.select("row", "term_id", "pos").join(wanted, ["row", "pos", "term_id"])
    run = F.col("pos") - F.row_number().over(Window.partitionBy("row", "item", "shift").orderBy("pos"))
    runs = near.withColumn("run", run).groupBy("row", "item", "shift", "run")
    runs = runs.agg(F.min("pos").alias("first"), F.max("pos").alias("last"), F.first("n").alias("n"))
    return runs.where(F.col("last") - F.col("first") + 1 >= F.least(F.lit(size), "n")).select("row", "item", "first", "last")


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW, share: float = CONTAMINATED_SHARE) -> DataFrame:
    """How much of each row of `docs` (doc_id, text) stands in the benchmark `items` (item_id, text).

    Returns doc_id; n_words; n_hit, the words inside an occurrence of a window of `size` item words (or of a whole
    shorter item); n_items and items, the benchmark items found; and contaminated, true where hits reach `share` of
    the words. Texts without words, null ones included, have no hits. Rows that repeat an id are documents of their
    own. An item without an id marks words but is not listed. Other columns are ignored.
    """
    in_items = item_words(items)
    ids = in_items.select("term").distinct().withColumn("term_id", F.xxhash64("term"))
    none = docs.sparkSession.range(1).select(F.lit("").alias("term"), F.lit(0).cast("long").alias("term_id"))
    postings = stored(index_terms(docs, stored(ids.union(none), "terms")), "postings")
    in_items = stored(in_items.withColumn("term_id", F.xxhash64("term")).drop("term"), "item-words")
    counted = postings.where("term_id = 0").select("row", "doc_id", F.col("pos").cast("long").alias("n_words"))

    found = stored(find_passages(postings.where("term_id <> 0"), in_items, size), "passages")
    hit = found.select("row", F.explode(F.sequence("first", "last")).alias("pos")).distinct()
    hit = hit.groupBy("row").agg(F.count("*").alias("n_hit"))
    names = found.select("row", "item").distinct().join(in_items.select("item", "item_id").distinct(), "item")
    names = names.groupBy("row").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    joined = counted.join(hit.join(names, "row", "left"), "row", "left")
    n_hit, listed = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))
    return joined.select(
        "doc_id",
        "n_words",
        n_hit.cast("long").alias("n_hit"),
        F.size(listed).cast("long").alias("n_items"),
        listed.alias("items"),
        ((n_hit > 0) & (n_hit / F.col("n_words") >= share)).alias("contaminated"),
    )


def near_matches(docs: DataFrame, phrases: DataFrame, within: int = NEAR) -> DataFrame:
    """Places in `docs` (doc_id, text) where all words of one of `phrases` (item_id, text) stand close together.

    The words may come in any order and with others between them; a word that a phrase repeats is needed once. Returns
    doc_id, item_id and first, the position of a word of the phrase from which the next `within` words, itself included,
    hold them all. Phrases of more different words than that match nothing, nor do those without words. Only documents
    with the rarest word of a phrase are searched for the others.
    """
    in_items = item_words(phrases).select("item", "item_id", "term").distinct()
    in_items = in_items.withColumn("n", F.count("*").over(Window.partitionBy("item")))
    in_items = stored(in_items.withColumn("term_id", F.xxhash64("term")), "phrase-words")
    postings = stored(index_terms(docs, in_items.select("term_id", "term").distinct()), "postings")

    frequency = postings.groupBy("term_id").agg(F.count("*").alias("frequency"))
    rarest = in_items.join(frequency, "term_id").groupBy("item", "n")
    rarest = rarest.agg(F.count("*").alias("known"), F.min_by("term_id", "frequency").alias("term_id")).where("known = n")
    rows = stored(postings.join(rarest, "term_id").select("row", "item").distinct(), "near-rows")
    near = postings.join(rows, "row").join(in_items.select("item", "item_id", "n", "term_id"), ["item", "term_id"])
    ahead = Window.partitionBy("row", "item").orderBy("pos").rangeBetween(0, within - 1)
    near = near.withColumn("found", F.size(F.collect_set("term_id").over(ahead)))
    return near.where("found = n").select("doc_id", "item_id", F.col("pos").alias("first"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of all documents of a corpus folder by its benchmark, with a digest of the items found."""
    found = contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
