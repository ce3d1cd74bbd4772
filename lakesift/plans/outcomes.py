"""How recalls end, and what else they touch: closure over time, ranked reason search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesift.functions.cleaning import date_literal, trim_spaces
from lakesift.sources.lake import stored
from lakesift.sources.tables import curated_recalls
from lakesift.spec import RECALL_FEED

CLOSED_BY = "2025-06-30"

SEARCHES = ("sterility failure vial", "foreign particles in tablet", "wrong strength consumer complaint")
BEST = 20
#: How fast repeats of a term stop counting, and how much long texts are marked down.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def closure_curve(curated: DataFrame, as_of=CLOSED_BY) -> DataFrame:
    """Per class, the share of recalls still open after each number of days on which some closed.

    The Kaplan-Meier estimate: a recall still open on ``as_of`` counts as at
    risk for as long as it has been open, so that recent ones don't make
    recalls look shorter. Rows are first counted per class and number of
    days, so what the windows see is bounded by the calendar.
    """
    day, start, end = date_literal(as_of), F.col("recall_initiation_date"), F.col("termination_date")
    known = curated.where((start <= day) & (F.col("report_date") <= day) & (end.isNull() | (end >= start)))
    closed = F.coalesce(end <= day, F.lit(False))
    per_day = known.groupBy(
        F.upper(trim_spaces("classification")).alias("class_label"),
        F.datediff(F.when(closed, end).otherwise(day), start).alias("days_open"),
    ).agg(F.count(F.lit(1)).alias("_rows"), F.count_if(closed).alias("closed_count"))
    by_days = Window.partitionBy("class_label").orderBy("days_open")
    at_risk = F.sum("_rows").over(by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    counted = per_day.withColumn("at_risk", at_risk).where("closed_count > 0")
    stay_open = F.product(1 - F.col("closed_count") / F.col("at_risk"))
    share = stay_open.over(by_days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counted.select("class_label", "days_open", "at_risk", "closed_count", share.alias("open_share"))


def recall_closure_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long recalls stay open, per classification."""
    return closure_curve(curated_recalls(spark, tables_dir))


def reason_postings(reasons: DataFrame, terms: list[str], text_col: str = "reason_for_recall") -> DataFrame:
    """The inverted index of the given terms: (term, text, times it holds the term, its number of terms).

    Terms are runs of ASCII letters and digits, their case ignored. Only
    wanted terms leave a text's row, so nothing is shuffled.
    """
    found = F.transform(F.regexp_extract_all(text_col, F.lit("[A-Za-z0-9]+"), F.lit(0)), F.lower)
    split = reasons.select(text_col, found.alias("_terms"), F.size(found).alias("length"))
    times = {t: F.size("_terms") - F.size(F.array_remove("_terms", t)) for t in terms}
    counts = [F.struct(F.lit(t).alias("term"), n.alias("times")) for t, n in times.items()]
    return split.select(text_col, "length", F.inline(F.array(*counts))).where("times > 0")


def search_reasons(curated: DataFrame, searches: tuple[str, ...] = SEARCHES, best: int = BEST) -> DataFrame:
    """The ``best`` most relevant distinct reasons for each search, with the recalls behind them.

    Relevance is BM25: rare terms weigh more, repeats less and less, and
    long texts are marked down.
    """
    text = "reason_for_recall"
    spark = curated.sparkSession
    per_recall = curated.where(F.col(text).isNotNull()).select(text, *RECALL_FEED.key).distinct()
    reasons = stored(per_recall.groupBy(text).agg(F.count(F.lit(1)).alias("recall_count")), "reasons")
    wanted = [(search, term) for search in searches for term in sorted({t.lower() for t in search.split()})]
    postings = reason_postings(reasons, sorted({term for _, term in wanted}))
    length = F.size(F.regexp_extract_all(text, F.lit("[A-Za-z0-9]+"), F.lit(0)))
    totals = reasons.agg(F.count(F.lit(1)).alias("texts"), F.avg(length).alias("mean_length"))
    holding = postings.groupBy("term").agg(F.count(F.lit(1)).alias("holding"))
    rarity = F.log(1 + (F.col("texts") - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    marked_down = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.col("mean_length"))
    weight = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + marked_down)
    # One row per searched term and one row of totals, whatever the size of the table.
    terms = F.broadcast(spark.createDataFrame(wanted, "query string, term string"))
    scored = postings.join(F.broadcast(holding), "term").crossJoin(F.broadcast(totals)).withColumn("_weight", weight)
    scores = scored.join(terms, "term").groupBy("query", text).agg(F.round(F.sum("_weight"), 6).alias("score"))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), text))
    top = scores.withColumn("position", place).where(F.col("position") <= best)
    return reasons.join(F.broadcast(top), text).select("query", "position", text, "score", "recall_count")


def reason_ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most relevant recall reasons for several searches."""
    return search_reasons(curated_recalls(spark, tables_dir))
