"""Near-duplicate texts: MinHash signatures, banding, verification, and clusters.

Texts that consist of the same words are handled as one. Each becomes a set
of word shingles; ``num_hashes`` MinHash values are taken with seeded
``xxhash64`` in generated code (no Python). The signature is cut into bands;
two texts whose band hashes agree in any band are candidates (for Jaccard
similarity s, the chance is ``1 - (1 - s**rows)**bands``).

Candidates are verified without pairing all texts of a band bucket. Each
bucket's smallest text leads it, and the others are compared with that
leader first. Those similar enough are connected through it and need no
comparison with each other. The rest are compared with all texts of the
bucket, also with those that match the leader, except where the distances to
the leader already tell that two texts are too far apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesift.operators.graph import connected_components, written

#: Least Jaccard similarity of two texts' shingle sets.
SIMILARITY = 0.8


def plain_words(text: Column) -> Column:
    """A text's lower-cased words, separated by single spaces; null if there are none."""
    words = F.trim(F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")))
    return F.when(words != "", words)


def word_shingles(text: Column, size: int = 3) -> Column:
    """Lower-cased word n-grams of a text; short texts give one shingle of all their words."""
    words = F.split(plain_words(text), " ")
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1))),
        lambda i: F.array_join(F.slice(words, i, size), " "),
    )


def band_edges(
    shingled: DataFrame, id_col: str, shingles_col: str, num_hashes: int = 32, rows_per_band: int = 4
) -> DataFrame:
    """(node, hub) pairs: each text id linked to the keys of its signature's bands.

    ``shingles_col`` holds hashed shingles. The signature is a grouped
    minimum per id of ``num_hashes`` seeded re-hashes, which Spark combines
    map-side, since a text's shingles sit in one partition.
    """
    hashed = shingled.select(F.col(id_col).alias("node"), F.explode(shingles_col).alias("_h"))
    sig = hashed.groupBy("node").agg(
        *[F.min(F.xxhash64("_h", F.lit(i))).alias(f"_m{i}") for i in range(num_hashes)]
    )
    bands = [
        F.concat_ws(
            ":",
            F.lit(str(b)),
            F.xxhash64(*[F.col(f"_m{i}") for i in range(b * rows_per_band, (b + 1) * rows_per_band)]).cast("string"),
        )
        for b in range(num_hashes // rows_per_band)
    ]
    return sig.select("node", F.explode(F.array(*bands)).alias("hub"))


def _judged(pairs: DataFrame, shingled: DataFrame) -> DataFrame:
    """``pairs`` of (node, leader) with the Jaccard similarity ``alike`` of their shingles."""
    leading = shingled.select(F.col("node").alias("leader"), F.col("shingles").alias("_theirs"))
    both = F.size(F.array_intersect("shingles", "_theirs"))
    alike = both / (F.size("shingles") + F.size("_theirs") - both)
    return written(pairs.join(shingled, "node").join(leading, "leader").select("node", "leader", alike.alias("alike")))


def verified_links(bands: DataFrame, shingled: DataFrame, similarity: float) -> DataFrame:
    """(node, leader) links that connect all texts which share a band and are at least ``similarity`` alike.

    ``shingled`` has ``node`` and its distinct ``shingles``.
    """
    leaders = written(bands.groupBy("hub").agg(F.min("node").alias("leader")))
    met = bands.join(leaders, "hub").where("node <> leader")
    first = _judged(met.select("node", "leader").distinct(), shingled)
    placed = written(met.join(first, ["node", "leader"]).select("hub", "node", "alike"))
    refused = placed.where(F.col("alike") < similarity)
    others = placed.select("hub", F.col("node").alias("leader"), F.col("alike").alias("_alike"))
    # Jaccard distances obey the triangle inequality. Of two refused texts one comparison is enough.
    near = F.abs(F.col("alike") - F.col("_alike")) <= 1 - similarity + 1e-9
    once = (F.col("_alike") >= similarity) | (F.col("leader") < F.col("node"))
    rest = _judged(refused.join(others, "hub").where(near & once).select("node", "leader").distinct(), shingled)
    return first.unionByName(rest).where(F.col("alike") >= similarity).select("node", "leader")


def near_duplicate_clusters(
    rows: DataFrame,
    id_col: str,
    text_col: str,
    similarity: float = SIMILARITY,
    shingle_words: int = 3,
    **minhash,
) -> DataFrame:
    """(id, cluster, cluster_size) for texts linked to at least one other id.

    Texts without words, and rows without an id, are in no cluster.
    """
    text = F.col(text_col)
    own = rows.select(F.col(id_col).alias("id"), F.sha2(plain_words(text), 256).alias("key"), text.alias("text"))
    own = own.where("id IS NOT NULL AND key IS NOT NULL")
    texts = own.groupBy("key").agg(F.min("id").alias("id"), F.first("text").alias("text"))
    hashed = F.transform(word_shingles(F.col("text"), shingle_words), lambda s: F.xxhash64(s))
    texts = written(texts.select(F.col("key").alias("node"), "id", F.array_distinct(hashed).alias("shingles")))
    shingled = texts.select("node", "shingles")
    links = verified_links(written(band_edges(shingled, "node", "shingles", **minhash)), shingled, similarity)
    # Every id hangs on its own text; one id of each text also hangs on the texts it is linked to.
    edges = own.select("id", "key").union(texts.join(links, "node").select("id", "leader")).toDF("node", "hub")
    return connected_components(edges).where(F.col("component_size") > 1).select(
        F.col("node").alias(id_col), F.col("component").alias("cluster"), F.col("component_size").alias("cluster_size")
    )
