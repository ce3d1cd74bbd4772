"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority of that bit over the XXH64
hashes of the text's word shingles, so similar texts get fingerprints that
differ in few bits.

Fingerprints within ``max_distance`` bits are found by meeting in the
middle: every distinct fingerprint emits all variants of itself with up to
half that many bits flipped. Two fingerprints within the distance share at
least one variant, so the variants are shuffled and each is a small meeting
point: it holds at most as many fingerprints as a ball of half the radius,
whatever the number of documents. Exact copies share one fingerprint and
take part once. At a meeting point, every fingerprint is linked to the one
that needed the fewest flips; each link is checked by its bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from lakesift.llm.tables import read_table, stored
from lakesift.operators.graph import linked_components

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
#: Shingles hashed at a time, which bounds the memory a very long text takes.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as a signed 64-bit integer; 0 for a text without words.

    A-Z are lower-cased and words are what stands between ASCII white space.
    A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, BLOCK):
        part = words[start : min(start + BLOCK, total) + size - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(size)), strict=False))
        hashes = np.array([xxhash.xxh64_intdigest(g, HASH_SEED) for g in grams], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, print): one row per row of ``docs``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())], ["id", "print"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, StructType().add("id", rows.schema["id"].dataType).add("print", LongType()))


def _flips(most: int) -> list[tuple[int, int]]:
    """(number of bits, mask) of every choice of up to ``most`` bits, as signed integers."""
    masks = [(n, sum(1 << b for b in bits)) for n in range(most + 1) for bits in combinations(range(BITS), n)]
    return [(n, m - (1 << BITS) if m >> (BITS - 1) else m) for n, m in masks]


def links_within(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(left, right): links that join exactly the fingerprints within reach of each other.

    ``prints`` holds distinct values in column ``print``. Not every close
    pair gets a link of its own, but each is connected through links, and
    no link spans more than ``max_distance`` bits. With an odd distance one
    side of a pair has flipped one bit more than the other.
    """
    flips = F.array(*[F.struct(F.lit(n).alias("flipped"), F.lit(m).alias("mask")) for n, m in _flips(-(-max_distance // 2))])
    variants = prints.select("print", F.inline(flips)).select(
        "print", F.col("print").bitwiseXOR(F.col("mask")).alias("variant"), "flipped"
    )
    nearest = F.min(F.struct("flipped", "print")).over(Window.partitionBy("variant"))
    met = variants.withColumn("nearest", nearest).select(F.col("print").alias("left"), F.col("nearest.print").alias("right"))
    distance = F.bit_count(F.col("left").bitwiseXOR(F.col("right")))
    return met.where((F.col("left") != F.col("right")) & (distance <= max_distance)).distinct()


def _classes(own: DataFrame, max_distance: int) -> DataFrame:
    """(print, group, component_id) for every distinct fingerprint; a group without any id has a null component_id."""
    first = stored(own.groupBy("print").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    groups = linked_components(links_within(first.select("print"), max_distance)).select(
        F.col("node").alias("print"), F.col("component").alias("group")
    )
    # A fingerprint without close ones is a group of its own.
    grouped = first.join(groups, "print", "left").withColumn("group", F.coalesce("group", "print"))
    grouped = stored(grouped, "fingerprint-groups")
    smallest = stored(grouped.groupBy("group").agg(F.min("first_id").alias("component_id")), "group-ids")
    return stored(grouped.join(smallest, "group").select("print", "group", "component_id"), "fingerprint-classes")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """(id_col, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links between
    fingerprints at most ``max_distance`` bits apart. Texts without words,
    null ones included, have fingerprint zero and are linked like any
    other. Repeated rows give repeated results; an empty table gives none.
    Where no row of a group has an id, ``component_id`` is null.
    """
    own = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    return own.join(_classes(own, max_distance), "print").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near copies.

    Of each group, the document with the smallest id stays; of a group in
    which no document has an id, one of them does.
    """
    classes = _classes(stored(fingerprints(docs, id_col, text_col), "fingerprints"), MAX_DISTANCE)
    kept = stored(classes.select(F.col("component_id").alias("_kept")).where("_kept IS NOT NULL").distinct(), "kept-documents")
    named = docs.join(kept, F.col(id_col) == F.col("_kept"), "left_semi").dropDuplicates([id_col])
    rows = docs.where(F.col(id_col).isNull()).select(F.struct(*docs.columns).alias("row"), text_col)
    nameless = fingerprints(rows, "row", text_col).join(classes.where("component_id IS NULL"), "print")
    return named.unionByName(nameless.dropDuplicates(["group"]).select("id.*"))
