"""Document quality by co-training a text view and a metadata view.

Two classifiers see different sides of a document: its words, and what is
known about it (language, source, length). Both start from the labelled
rows. In every round both score all unlabelled documents; each one labels
those it is most sure of, and the other one learns from these as well. In the end both views
are calibrated together: a logistic regression on the two log-odds, fitted
on labelled rows that neither view has trained on, weighs them by how far
they can be trusted.

Training uses bounded samples, of the labelled documents and of all that a
view is sure of. Words become features anew in every round, from the
documents then trained on. Each scoring is one pass over all documents
without a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import CountVectorizerModel, FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesift.llm.linear import fit_logistic, fit_words, sample_ids, tokenized, with_probability
from lakesift.llm.tables import read_table, stored

#: Most labelled documents used in training, and most unlabelled ones that one view teaches the other.
LABELLED_ROWS = 4_000
TAUGHT_ROWS = 4_000
ROUNDS = 2
#: How sure a view must be to teach the other one.
SURE = 0.97
#: One labelled row in so many is kept for the calibration.
HELD_OUT = 4
PARTS = 4
METADATA = ("lang", "source", "_size")
VIEWS = {"_words": "p_text", "_meta": "p_meta"}


def _log_odds(p: str) -> Column:
    inside = F.greatest(F.least(F.col(p), F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(inside / (1 - inside))


def _metadata(rows: DataFrame) -> DataFrame:
    """``rows`` with their metadata features; missing values have none."""
    size = F.floor(F.log2(F.coalesce("n_chars", F.lit(0)) + 1)).cast("string")
    hasher = FeatureHasher(inputCols=list(METADATA), outputCol="_meta", numFeatures=1024)
    return hasher.transform(rows.withColumn("_size", size)).drop("_size")


def _combined(rows: DataFrame) -> DataFrame:
    odds = rows.withColumns({f"{p}_odds": _log_odds(p) for p in VIEWS.values()})
    names = [f"{p}_odds" for p in VIEWS.values()]
    return VectorAssembler(inputCols=names, outputCol="_views").transform(odds).drop(*names)


def _scored(rows: DataFrame, words: CountVectorizerModel, models: dict) -> DataFrame:
    """``rows`` with the probability each view gives them."""
    return reduce(lambda df, v: with_probability(df, models[v], v, VIEWS[v]), VIEWS, words.transform(rows))


def _lessons(scored: DataFrame, every: DataFrame, known: DataFrame) -> DataFrame:
    """Training rows drawn from all unlabelled documents that a view is sure of, labelled for the other view."""
    taught = {"taught__words": "p_meta", "taught__meta": "p_text"}
    sure = {name: F.when(F.col(p) >= SURE, 1).when(F.col(p) <= 1 - SURE, 0) for name, p in taught.items()}
    labels = stored(scored.select("doc_id", *[label.alias(name) for name, label in sure.items()]), "sure-labels")
    labels = labels.join(known.select("doc_id"), "doc_id", "left_anti")
    drawn = [sample_ids(labels.where(F.col(name).isNotNull()), "doc_id", TAUGHT_ROWS) for name in taught]
    ids = stored(drawn[0].unionByName(drawn[1]).dropDuplicates(["doc_id"]), "taught-ids")
    return every.join(F.broadcast(ids), "doc_id").select("_tokens", "_meta", F.lit(False).alias("held"), *taught)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, p_text, p_meta, quality_score, keep) for every document.

    ``labels`` has doc_id and quality (0 or 1). Documents with a score of at
    least one half are worth keeping. Null texts have no words. Without
    labels every score is 0.
    """
    known = labels.where("quality IS NOT NULL").select("doc_id", "quality")
    chosen = sample_ids(known, "doc_id", LABELLED_ROWS).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    every = tokenized(_metadata(docs.select("doc_id", "text", "lang", "source", "n_chars")), "text")
    every = every.select("doc_id", "_tokens", "_meta")
    held = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(HELD_OUT)) == 0
    labelled = every.join(F.broadcast(stored(chosen, "labelled-ids")), "doc_id").select(
        "_tokens", "_meta", held.alias("held"), *[F.col("quality").alias(f"taught_{v}") for v in VIEWS]
    )
    rows = labelled = stored(labelled.repartition(PARTS), "labelled-tokens")
    for step in range(ROUNDS + 1):
        words = fit_words(rows)
        free = stored(words.transform(rows.where("NOT held")), "training-rows")
        models = {view: fit_logistic(free, view, f"taught_{view}") for view in VIEWS}
        if step < ROUNDS:
            rows = labelled.unionByName(_lessons(_scored(every, words, models), every, known))
            rows = stored(rows.repartition(PARTS), "co-training")
    tested = _combined(_scored(labelled.where("held"), words, models))
    final = fit_logistic(tested, "_views", "taught__words")
    out = with_probability(_combined(_scored(every, words, models)), final, "_views", "quality_score")
    return out.select("doc_id", "p_text", "p_meta", "quality_score", (F.col("quality_score") >= 0.5).alias("keep"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
