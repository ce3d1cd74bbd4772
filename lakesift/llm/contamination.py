"""Benchmark decontamination with a positional inverted index.

The index stores one posting (term, document, position) for each occurrence
in the corpus of a term that the benchmark uses; no other posting can ever
be asked for. A phrase is looked up from its rarest terms: the postings of
its two rarest are shifted back by the terms' offsets in the phrase and
intersected, which leaves little more than the real occurrences. These are
then compared word for word with the documents. ``proximity_matches``
answers the looser question which documents hold all terms of a phrase
close to their places.

Everything is a DataFrame expression. Term counts cover the whole corpus.
Postings of a frequent term are joined with the phrases that need them,
never with each other, and the joins are left to adaptive execution, which
broadcasts the benchmark's side when its measured size allows and splits
hot terms otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesift.llm.tables import read_table, stored

WINDOW_WORDS = 10
#: Everything between words: ASCII other than digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Stands behind a text's last word in the index, so that its posting gives the number of words.
END = ""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; a null text has none."""
    # lower() does the same as translate() on ASCII, and is much faster there.
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), "")


def phrases_of(items: DataFrame, id_col: str, text_col: str, length: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """(phrases, phrase_items): the distinct word windows of the items, and which items hold them.

    An item with fewer words than a window is one window; one without words
    has none. ``phrases`` has phrase_id and its words; ``phrase_items`` has
    phrase_id and item_id. Items without an id take no part.
    """
    own = items.select(F.col(id_col).alias("item_id"), words(F.col(text_col)).alias("w")).where("item_id IS NOT NULL AND size(w) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (length - 1), F.lit(1)))
    windows = own.select("item_id", "w", F.explode(starts).alias("i")).select(
        "item_id", F.slice("w", F.col("i"), F.lit(length)).alias("phrase")
    )
    windows = stored(windows.distinct(), "windows")
    phrases = windows.select("phrase").distinct().select(F.monotonically_increasing_id().alias("phrase_id"), "phrase")
    phrases = stored(phrases, "phrases")
    return phrases, windows.join(phrases, "phrase").select("phrase_id", "item_id")


def build_index(docs: DataFrame, id_col: str, text_col: str, phrases: DataFrame) -> DataFrame:
    """Postings (term_id, doc, position) of the phrases' terms, and (null, doc, number of words)."""
    used = phrases.select(F.explode("phrase").alias("term")).distinct().select("term", F.xxhash64("term").alias("term_id"))
    end = docs.sparkSession.range(1).select(F.lit(END).alias("term"), F.lit(None).cast("bigint").alias("term_id"))
    terms = stored(used.unionByName(end), "terms")  # so that Spark knows how small it is
    tokens = docs.select(
        F.col(id_col).alias("doc"), F.posexplode(F.array_append(words(F.col(text_col)), END)).alias("position", "term")
    )
    return stored(tokens.join(terms, "term").select("term_id", "doc", "position"), "postings")


def _terms_by_rarity(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """(phrase_id, length, term_id, offset, rank), rarest first, of phrases whose terms all occur."""
    counts = index.where("term_id IS NOT NULL").groupBy("term_id").agg(F.count(F.lit(1)).alias("n"))
    places = phrases.select("phrase_id", F.size("phrase").alias("length"), F.posexplode("phrase").alias("offset", "term"))
    places = places.withColumn("term_id", F.xxhash64("term")).join(counts, "term_id")
    own = Window.partitionBy("phrase_id")
    return (
        places.withColumn("present", F.count(F.lit(1)).over(own))
        .withColumn("rank", F.row_number().over(own.orderBy("n", "offset")))
        .where("present = length")
        .select("phrase_id", "length", "term_id", "offset", "rank")
    )


def phrase_candidates(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """(doc, phrase_id, start) where the two rarest terms of a phrase stand at their places."""
    rarest = stored(_terms_by_rarity(index, phrases).where("rank <= 2"), "rarest-terms")
    shifted = index.join(rarest, "term_id").select(
        "doc", "phrase_id", (F.col("position") - F.col("offset")).alias("start"), "rank", F.least("length", F.lit(2)).alias("needed")
    )
    # Ranks are 1 and 2. Repeated rows repeat postings, so it counts which terms met, not how many postings.
    met = shifted.groupBy("doc", "phrase_id", "start").agg(F.max("rank").alias("last"), F.min("rank").alias("first"), F.first("needed").alias("needed"))
    return met.where("first = 1 AND last = needed AND start >= 0").select("doc", "phrase_id", "start")


def exact_matches(docs: DataFrame, id_col: str, text_col: str, index: DataFrame, phrases: DataFrame) -> DataFrame:
    """(doc, matches): for each document that holds a phrase, its (start, length, phrase_id) in order."""
    found = phrase_candidates(index, phrases).join(phrases, "phrase_id")
    by_doc = found.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "phrase_id", "phrase"))).alias("found"))
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    own = texts.join(stored(by_doc, "phrase-candidates"), "doc").select("doc", "found", words(F.col("text")).alias("w"))
    right = F.filter("found", lambda m: F.slice("w", m["start"] + 1, F.size(m["phrase"])) == m["phrase"])
    kept = F.transform(right, lambda m: F.struct(m["start"].alias("start"), F.size(m["phrase"]).alias("length"), m["phrase_id"].alias("phrase_id")))
    return own.select("doc", kept.alias("matches")).where(F.size("matches") > 0)


def proximity_matches(index: DataFrame, phrases: DataFrame, slop: int) -> DataFrame:
    """(doc, phrase_id, start) where every term of a phrase stands within ``slop`` words of its place.

    Places are counted from the phrase's rarest term, whose shifted
    position is ``start``.
    """
    terms = stored(_terms_by_rarity(index, phrases), "phrase-terms")
    anchor = index.join(terms.where("rank = 1"), "term_id").select(
        "doc", "phrase_id", "length", (F.col("position") - F.col("offset")).alias("start")
    )
    wanted = anchor.join(terms.select("phrase_id", "term_id", "offset"), "phrase_id")
    near = wanted.join(index, ["doc", "term_id"]).where(F.abs(F.col("position") - F.col("offset") - F.col("start")) <= slop)
    met = near.groupBy("doc", "phrase_id", "start", "length").agg(F.count_distinct("offset").alias("n"))
    return met.where("n = length").select("doc", "phrase_id", "start")


def contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    length: int = WINDOW_WORDS,
) -> DataFrame:
    """One row per document: how much of it repeats benchmark items, and which.

    A document word is hit if it lies inside an occurrence of a window of
    ``length`` words of an item. Returns id_col, n_words, n_hit, n_items,
    items_sha256 (of the items' ids, sorted as strings and joined with
    commas) and contaminated. Rows that repeat a document id count as one
    document, whose text is expected to be the same.
    """
    phrases, phrase_items = phrases_of(items, item_id_col, item_text_col, length)
    index = build_index(docs, id_col, text_col, phrases)
    matches = stored(exact_matches(docs, id_col, text_col, index, phrases), "matches")
    places = F.flatten(F.transform("matches", lambda m: F.sequence(m["start"], m["start"] + m["length"] - 1)))
    hits = matches.select("doc", F.size(F.array_distinct(places)).cast("bigint").alias("n_hit")).dropDuplicates(["doc"])
    named = matches.select("doc", F.explode(F.array_distinct("matches.phrase_id")).alias("phrase_id")).distinct()
    named = named.join(phrase_items, "phrase_id").select("doc", F.col("item_id").cast("string").alias("item_id")).distinct()
    by_item = named.groupBy("doc").agg(F.sort_array(F.collect_list("item_id")).alias("items"))
    lengths = index.where("term_id IS NULL").groupBy("doc").agg(F.max("position").cast("bigint").alias("n_words"))
    ids = F.coalesce("items", F.array().cast("array<string>"))
    return lengths.join(hits, "doc", "left").join(by_item, "doc", "left").select(
        F.col("doc").alias(id_col),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.size(ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark contamination of every document."""
    return contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no passage of a benchmark item; those without an id are told apart by their text."""
    key = F.coalesce("doc_id", F.xxhash64("text").try_cast(docs.schema["doc_id"].dataType))
    bad = contamination(docs.select(key.alias("doc_id"), "text"), items).where("contaminated").select(F.col("doc_id").alias("_bad"))
    return docs.join(stored(bad, "contaminated"), key == F.col("_bad"), "left_anti")
