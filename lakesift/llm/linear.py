"""Linear text classifiers: samples, word features and logistic regressions."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesift.sources.lake import work_folder

#: Runs of letters and digits, and runs of marks.
TOKENS = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"
#: Steps of a fit, and its penalty on weights; the sparser part of it drops words that only seem to matter.
MAX_STEPS = 30
PENALTY = 0.005
SPARSITY = 0.5
#: Sampled texts a token must occur in to become a feature.
MIN_TEXTS = 15


def sample_ids(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """At most ``most`` rows, always the same ones: those whose ids have the smallest hashes."""
    return rows.orderBy(F.xxhash64(id_col), id_col).limit(most)


def tokenized(rows: DataFrame, text_col: str) -> DataFrame:
    """``rows`` with their lower-case tokens in ``_tokens``; null texts have none."""
    text = rows.withColumn("_text", F.coalesce(F.col(text_col), F.lit("")))
    split = RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=TOKENS, gaps=False)
    return split.transform(text).drop("_text")


def fit_words(tokens: DataFrame) -> CountVectorizerModel:
    """Features that say which of the sample's recurring tokens a text holds.

    A sample without recurring tokens gives one feature that no text has.
    """
    counted = tokens.select(F.explode(F.array_distinct("_tokens")).alias("t")).groupBy("t").count()
    if counted.where(F.col("count") >= MIN_TEXTS).isEmpty():
        return CountVectorizerModel.from_vocabulary([""], inputCol="_tokens", outputCol="_words").setBinary(True)
    return CountVectorizer(inputCol="_tokens", outputCol="_words", binary=True, minDF=MIN_TEXTS).fit(tokens)


def fit_logistic(rows: DataFrame, features: str, label: str) -> LogisticRegressionModel | float:
    """A logistic regression, or the constant probability when the labels are all alike.

    Without any labelled row the probability is 0.
    """
    known = rows.where(F.col(label).isNotNull())
    low, high = known.agg(F.min(label), F.max(label)).first()
    if low == high:
        return float(high or 0)
    fitted = LogisticRegression(
        featuresCol=features, labelCol=label, family="binomial", maxIter=MAX_STEPS, regParam=PENALTY, elasticNetParam=SPARSITY
    ).fit(known)
    # A model read back has no training summary, whose reference to the session can't be sent to
    # executors once the session has observed a write.
    path = work_folder(rows.sparkSession, "model")
    fitted.save(path)
    return LogisticRegressionModel.load(path)


def with_probability(rows: DataFrame, model: LogisticRegressionModel | float, features: str, name: str) -> DataFrame:
    """``rows`` with the probability of label 1 in column ``name``."""
    if isinstance(model, float):
        return rows.withColumn(name, F.lit(model))
    model.setFeaturesCol(features).setPredictionCol("").setRawPredictionCol("").setProbabilityCol("_probability")
    return model.transform(rows).withColumn(name, vector_to_array("_probability")[1]).drop("_probability")
