"""Toxicity categories of documents by a classifier chain.

The categories are predicted one after the other by linear models. Each
model sees the words of the text and the probabilities of the categories
before it, so that related categories help each other. In training, those
probabilities are out-of-fold: a row's come from a model that was fitted
without the row, so later models learn from inputs as uncertain as the ones
they will meet. A document is rejected when the last category is more likely than
not.

Models are fitted on a bounded sample of the labelled rows, of which only
ids and labels are broadcast. Scoring is one pass over all documents
without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesift.llm.linear import fit_logistic, fit_words, sample_ids, tokenized, with_probability
from lakesift.llm.tables import read_table, stored

#: Most labelled rows a chain is fitted on.
TRAINING_ROWS = 6_000
FOLDS = 2
#: Tasks that share the training rows; up to four, Spark sums their gradients in a single stage.
PARTS = 4
THRESHOLD = 0.5
#: The chain over the label table: unreadable text is told first, since abuse is rare in it.
DOCUMENT_CATEGORIES = ("low_quality", "toxic")


@dataclass
class Chain:
    """A fitted chain: categories in order, with their models."""

    words: CountVectorizerModel
    models: list[tuple[str, LogisticRegressionModel | float]]

    def score(self, rows: DataFrame, text_col: str) -> DataFrame:
        """``rows`` with a column ``p_<category>`` for each category and the boolean ``rejected``."""
        out = self.words.transform(tokenized(rows, text_col)).drop("_tokens")
        for i, (name, model) in enumerate(self.models):
            out = with_probability(_features(out, [n for n, _ in self.models[:i]]), model, "_features", f"p_{name}")
            out = out.drop("_features")
        return out.drop("_words").withColumn("rejected", F.col(f"p_{self.models[-1][0]}") >= THRESHOLD)


def _features(rows: DataFrame, earlier: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=["_words", *(f"p_{n}" for n in earlier)], outputCol="_features").transform(rows)


def fit_chain(labelled: DataFrame, id_col: str, text_col: str, categories: tuple[str, ...], folds: int = FOLDS) -> Chain:
    """Fit the categories in order on ``labelled``, which has a 0/1 column for each.

    Rows with a null label are left out for that category. Without labelled
    rows, or with labels all alike, a category has a constant probability.
    """
    tokens = tokenized(labelled, text_col).select(id_col, "_tokens", *categories)
    tokens = stored(tokens.repartition(PARTS, id_col), "training-tokens")
    words = fit_words(tokens)
    fold = F.pmod(F.xxhash64(id_col), F.lit(folds)).alias("_fold")
    rows = stored(words.transform(tokens).select("_words", fold, *categories), "training-rows")
    models = []
    for i, name in enumerate(categories):
        ready = _features(rows, list(categories[:i]))
        models.append((name, fit_logistic(ready, "_features", name)))
        if name == categories[-1]:
            break
        parts = []
        for k in range(folds):
            others = fit_logistic(ready.where(F.col("_fold") != k), "_features", name)
            parts.append(with_probability(ready.where(F.col("_fold") == k), others, "_features", f"p_{name}"))
        rows = stored(reduce(DataFrame.unionByName, parts).drop("_features"), "out-of-fold")
    return Chain(words, models)


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """Documents with their labels: doc_id, text, low_quality and toxic, at most ``most`` rows."""
    chosen = sample_ids(labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic"), "doc_id", most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with p_low_quality, p_toxic and rejected, by a chain fitted on the labelled ones."""
    return fit_chain(labelled_sample(docs, labels), "doc_id", "text", DOCUMENT_CATEGORIES).score(docs, "text")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, p_low_quality, p_toxic, toxic) for every document."""
    scored = score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return scored.select("doc_id", "p_low_quality", "p_toxic", F.col("rejected").alias("toxic"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the chain doesn't reject, with their own columns."""
    names = {c: f"_own_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    scored = score_documents(docs.withColumnsRenamed(names), labels).where("NOT rejected")
    return scored.select([F.col(names.get(c, c)).alias(c) for c in docs.columns])
