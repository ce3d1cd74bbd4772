"""Analytics over the curated table: firms, latencies, product codes, time series.

Patterns used throughout, for scale:

* Firm-level results first aggregate per exact firm spelling; the firm key
  (Unicode composition, case, spacing) is then computed once per distinct
  spelling and joined back to the (much smaller) aggregates.
* Order statistics (medians, windows of days) work on histograms of
  (group, value) counts, whose size is bounded by the calendar, so a group
  holding a large share of rows never has to sit in one task.
* Monthly series are bounded by the calendar span; the few window functions
  without a partition key run over those series only, never over records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesift.functions.cleaning import firm_key, is_class_i, split_list, trim_spaces
from lakesift.sources.tables import curated_recalls

# Date at which open recalls are counted by default.
DEFAULT_AS_OF = dt.date(2025, 6, 30)
DEFAULT_KEYWORD = "sterility"


def with_firm_key(aggregated: DataFrame, name_col: str = "recalling_firm") -> DataFrame:
    """Join the firm key onto rows already reduced to distinct-ish firm names."""
    names = aggregated.select(name_col).distinct().withColumn("firm_key", firm_key(name_col))
    return aggregated.join(names, name_col)


def days_between(later: str, earlier: str) -> Column:
    return F.datediff(F.col(later), F.col(earlier))


# -- firms ---------------------------------------------------------------------


def firm_recall_profile_of(curated: DataFrame) -> DataFrame:
    per_event = (
        curated.where(F.col("recalling_firm").isNotNull())
        .groupBy("recalling_firm", "event_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(is_class_i("classification")).alias("_class_i"),
            F.count_if(F.col("termination_date").isNull()).alias("_open"),
            F.min("report_date").alias("_first"),
            F.max("report_date").alias("_last"),
        )
    )
    keyed = with_firm_key(per_event).groupBy("firm_key", "event_id").agg(
        F.sum("_rows").alias("_rows"),
        F.sum("_class_i").alias("_class_i"),
        F.sum("_open").alias("_open"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    )
    return keyed.groupBy("firm_key").agg(
        F.sum("_rows").cast("bigint").alias("recall_count"),
        F.count("event_id").cast("bigint").alias("event_count"),
        F.sum("_class_i").cast("bigint").alias("class_i_count"),
        F.sum("_open").cast("bigint").alias("open_count"),
        F.min("_first").alias("first_report_date"),
        F.max("_last").alias("last_report_date"),
    )


def firm_recall_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per firm, across spelling variants: recalls, events, Class I, open recalls, date span."""
    return firm_recall_profile_of(curated_recalls(spark, tables_dir))


def repeat_class_i_firms_of(curated: DataFrame, days: int = 365, at_least: int = 3) -> DataFrame:
    per_day = (
        curated.where(is_class_i("classification") & F.col("recalling_firm").isNotNull())
        .groupBy("recalling_firm", "report_date")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    daily = with_firm_key(per_day).groupBy("firm_key", "report_date").agg(F.sum("_n").alias("_n"))
    day_no = F.unix_date("report_date")
    w = Window.partitionBy("firm_key").orderBy(day_no).rangeBetween(-(days - 1), 0)
    windows = daily.select("firm_key", "report_date", F.sum("_n").over(w).alias("_in_window"))
    best = windows.groupBy("firm_key").agg(
        F.max("_in_window").cast("bigint").alias("max_in_365_days"),
        F.min_by("report_date", F.struct(-F.col("_in_window"), F.col("report_date"))).alias("window_end"),
    )
    return best.where(F.col("max_in_365_days") >= at_least)


def repeat_class_i_firms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firms with at least three Class I recalls within some 365-day span."""
    return repeat_class_i_firms_of(curated_recalls(spark, tables_dir))


# -- latency -------------------------------------------------------------------


def _latency_histogram(curated: DataFrame) -> DataFrame:
    return (
        curated.where(F.col("report_date").isNotNull() & F.col("recall_initiation_date").isNotNull())
        .select("classification", days_between("report_date", "recall_initiation_date").alias("days"))
        .groupBy("classification", "days")
        .agg(F.count(F.lit(1)).alias("_n"))
    )


def recall_latency_stats_of(curated: DataFrame) -> DataFrame:
    hist = _latency_histogram(curated)
    w = Window.partitionBy("classification").orderBy("days").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = hist.select(
        "*",
        F.sum("_n").over(w).alias("_cum"),
        F.sum("_n").over(Window.partitionBy("classification")).alias("_total"),
    )
    median_pos = F.ceil(F.col("_total") / 2)
    return cum.groupBy("classification").agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        (F.sum(F.col("days") * F.col("_n")) / F.sum("_n")).cast("double").alias("mean_days"),
        F.min(F.when(F.col("_cum") >= median_pos, F.col("days"))).cast("int").alias("median_days"),
        F.min("days").cast("int").alias("min_days"),
        F.max("days").cast("int").alias("max_days"),
    )


def recall_latency_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from initiation to report per classification: count, mean, lower median, min, max."""
    return recall_latency_stats_of(curated_recalls(spark, tables_dir))


def approx_latency_percentiles_of(curated: DataFrame, accuracy: int = 10000) -> DataFrame:
    days = days_between("report_date", "recall_initiation_date")
    q = F.percentile_approx(days, [0.5, 0.9, 0.99], accuracy)
    return (
        curated.where(F.col("report_date").isNotNull() & F.col("recall_initiation_date").isNotNull())
        .groupBy("classification")
        .agg(q.alias("_q"))
        .select(
            "classification",
            F.col("_q")[0].cast("int").alias("p50_days"),
            F.col("_q")[1].cast("int").alias("p90_days"),
            F.col("_q")[2].cast("int").alias("p99_days"),
        )
    )


def approx_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile latency days per classification."""
    return approx_latency_percentiles_of(curated_recalls(spark, tables_dir))


def approx_distinct_firms_by_month_of(curated: DataFrame, rsd: float = 0.01) -> DataFrame:
    return curated.groupBy("report_year", "report_month").agg(
        F.approx_count_distinct("recalling_firm", rsd).cast("double").alias("approx_firm_count")
    )


def approx_distinct_firms_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct recalling firms per report month (HyperLogLog++)."""
    return approx_distinct_firms_by_month_of(curated_recalls(spark, tables_dir))


def open_recalls_as_of_of(curated: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    d = F.lit(as_of)
    is_open = (
        F.col("recall_initiation_date").isNotNull()
        & (F.col("recall_initiation_date") <= d)
        & (F.col("report_date") <= d)
        & (F.col("termination_date").isNull() | (F.col("termination_date") > d))
    )
    return (
        curated.where(is_open)
        .groupBy("classification")
        .agg(
            F.count(F.lit(1)).alias("open_count"),
            F.min("recall_initiation_date").alias("oldest_initiation"),
        )
    )


def open_recalls_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recalls open on 2025-06-30 per classification, with the oldest initiation date."""
    return open_recalls_as_of_of(curated_recalls(spark, tables_dir))


# -- product codes and brands ----------------------------------------------------


def ndc_recall_index_of(curated: DataFrame) -> DataFrame:
    codes = F.array_distinct(F.filter(split_list("product_ndc"), lambda x: x != ""))
    exploded = curated.where(F.col("product_ndc").isNotNull()).select(
        F.explode(codes).alias("product_ndc"), "event_id", "recall_number", "recalling_firm", "report_date"
    )
    return exploded.groupBy("product_ndc").agg(
        F.count_distinct("event_id", "recall_number").alias("recall_count"),
        F.count_distinct("recalling_firm").alias("firm_count"),
        F.min("report_date").alias("first_report_date"),
        F.max("report_date").alias("last_report_date"),
    )


def ndc_recall_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product code: recalls, firms and the report date span that mention it."""
    return ndc_recall_index_of(curated_recalls(spark, tables_dir))


def brand_recall_counts_of(curated: DataFrame) -> DataFrame:
    brands = F.array_distinct(
        F.filter(F.transform(split_list("brand_name"), lambda b: F.upper(trim_spaces(b))), lambda b: b != "")
    )
    return (
        curated.where(F.col("brand_name").isNotNull())
        .select(F.explode(brands).alias("brand"), "report_date")
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias("recall_count"), F.max("report_date").alias("last_report_date"))
    )


def brand_recall_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated recalls per brand name from the product identifier lists."""
    return brand_recall_counts_of(curated_recalls(spark, tables_dir))


# -- monthly series --------------------------------------------------------------


def monthly_series(curated: DataFrame) -> DataFrame:
    """Every month from the first to the last present, with its count (0 when empty)."""
    counts = (
        curated.where(F.col("report_year").isNotNull() & F.col("report_month").isNotNull())
        .groupBy("report_year", "report_month")
        .agg(F.count(F.lit(1)).alias("recall_count"))
        .withColumn("_month", F.make_date("report_year", "report_month", F.lit(1)))
    )
    span = counts.agg(F.min("_month").alias("lo"), F.max("_month").alias("hi"))
    months = span.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("_month")
    )
    return months.join(counts.select("_month", "recall_count"), "_month", "left").select(
        F.year("_month").alias("report_year"),
        F.month("_month").alias("report_month"),
        F.coalesce("recall_count", F.lit(0)).cast("bigint").alias("recall_count"),
        "_month",
    )


def rolling_monthly_volume_of(curated: DataFrame) -> DataFrame:
    series = monthly_series(curated)
    w = Window.orderBy("_month")
    return series.select(
        "report_year",
        "report_month",
        "recall_count",
        F.sum("recall_count").over(w.rowsBetween(-2, 0)).cast("bigint").alias("trailing_3_month_count"),
        (F.col("recall_count") - F.lag("recall_count").over(w)).cast("bigint").alias("change_from_prior"),
    )


def rolling_monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts, zero-filled, with a trailing three-month total and monthly change."""
    return rolling_monthly_volume_of(curated_recalls(spark, tables_dir))


def volume_anomaly_months_of(curated: DataFrame, months: int = 12, sigmas: float = 3.0) -> DataFrame:
    series = monthly_series(curated)
    prior = Window.orderBy("_month").rowsBetween(-months, -1)
    stats = series.select(
        "report_year",
        "report_month",
        "recall_count",
        F.count(F.lit(1)).over(prior).alias("_n"),
        F.avg("recall_count").over(prior).alias("baseline_mean"),
        F.stddev_pop("recall_count").over(prior).alias("baseline_sd"),
    )
    return stats.where(
        (F.col("_n") == months)
        & (F.col("recall_count") > F.col("baseline_mean") + sigmas * F.col("baseline_sd"))
    ).select(
        "report_year",
        "report_month",
        "recall_count",
        F.col("baseline_mean").cast("double"),
        F.col("baseline_sd").cast("double"),
    )


def volume_anomaly_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months whose count exceeds the prior twelve months' mean by over three deviations."""
    return volume_anomaly_months_of(curated_recalls(spark, tables_dir))


def yoy_class_growth_of(curated: DataFrame) -> DataFrame:
    label = F.upper(trim_spaces("classification"))
    counts = curated.groupBy("report_year", label.alias("class_label")).agg(
        F.count(F.lit(1)).alias("recall_count")
    )
    prior = counts.select(
        (F.col("report_year") + 1).alias("_year"),
        F.col("class_label").alias("_label"),
        F.col("recall_count").alias("_prior"),
    )
    joined = counts.join(
        prior,
        (counts["report_year"] == prior["_year"]) & counts["class_label"].eqNullSafe(prior["_label"]),
        "left",
    )
    p = F.coalesce(F.col("_prior"), F.lit(0)).cast("bigint")
    return joined.select(
        "report_year",
        "class_label",
        "recall_count",
        p.alias("prior_year_count"),
        F.when(p != 0, (F.col("recall_count") - p) / p).cast("double").alias("growth"),
    )


def yoy_class_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year change in curated recalls per normalized classification."""
    return yoy_class_growth_of(curated_recalls(spark, tables_dir))


# -- reasons and distribution ------------------------------------------------------


def reason_keyword_search_of(curated: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    return curated.where(F.lower("reason_for_recall").contains(F.lower(F.lit(keyword)))).select(
        "event_id", "recall_number", "report_date", "classification"
    )


def reason_keyword_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated recalls whose reason mentions 'sterility', ignoring case."""
    return reason_keyword_search_of(curated_recalls(spark, tables_dir))


def reason_category_counts_of(curated: DataFrame) -> DataFrame:
    category = trim_spaces(F.substring_index("reason_for_recall", ":", 1))
    return (
        curated.where(F.col("reason_for_recall").isNotNull())
        .groupBy(category.alias("category"))
        .agg(
            F.count(F.lit(1)).alias("recall_count"),
            F.avg(is_class_i("classification").cast("double")).alias("class_i_share"),
        )
    )


def reason_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated recalls per reason category (text before the first colon) with the Class I share."""
    return reason_category_counts_of(curated_recalls(spark, tables_dir))


def distribution_state_mentions_of(curated: DataFrame) -> DataFrame:
    rows = curated.where(F.col("distribution_pattern").isNotNull())
    tokens = F.regexp_extract_all("distribution_pattern", F.lit("[A-Za-z]+"), 0)
    states = F.array_distinct(F.filter(tokens, lambda t: t.rlike(r"^[A-Z]{2}\z")))
    mentions = (
        rows.select(F.explode(states).alias("state_token"))
        .groupBy("state_token")
        .agg(F.count(F.lit(1)).alias("recall_count"))
    )
    nationwide = rows.agg(
        F.count_if(F.lower("distribution_pattern").contains("nationwide")).alias("recall_count")
    ).select(F.lit("NATIONWIDE").alias("state_token"), "recall_count")
    return mentions.unionByName(nationwide)


def distribution_state_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recalls per two-letter state code mentioned in the distribution text, plus nationwide."""
    return distribution_state_mentions_of(curated_recalls(spark, tables_dir))


def curated_cross_month_duplicates_of(curated: DataFrame) -> DataFrame:
    per_part = curated.groupBy("event_id", "recall_number", "report_year", "report_month").agg(
        F.min("report_date").alias("_first"), F.max("report_date").alias("_last")
    )
    return (
        per_part.groupBy("event_id", "recall_number")
        .agg(
            F.count(F.lit(1)).alias("partition_count"),
            F.min("_first").alias("first_report_date"),
            F.max("_last").alias("last_report_date"),
        )
        .where(F.col("partition_count") > 1)
    )


def curated_cross_month_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys the curated table holds in more than one year-month partition."""
    return curated_cross_month_duplicates_of(curated_recalls(spark, tables_dir))


# -- entity resolution ---------------------------------------------------------


def firm_entity_resolution_of(curated: DataFrame) -> DataFrame:
    from lakesift.operators.graph import connected_components

    codes = F.transform(split_list("product_ndc"), lambda c: F.substring_index(c, "-", 1))
    pairs = (
        curated.where(F.col("recalling_firm").isNotNull() & F.col("product_ndc").isNotNull())
        .select("recalling_firm", F.explode(F.array_distinct(codes)).alias("labeler"))
        .where(F.col("labeler") != "")
        .distinct()
    )
    edges = with_firm_key(pairs).select("firm_key", "labeler")
    comps = connected_components(edges, "firm_key", "labeler")
    return comps.select(
        F.col("node").alias("firm_key"),
        F.col("component").alias("entity"),
        F.col("component_size").alias("entity_size"),
    )


def firm_entity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firm keys grouped into entities linked by shared product labeler codes."""
    return firm_entity_resolution_of(curated_recalls(spark, tables_dir))


def linked_recall_events_of(curated: DataFrame) -> DataFrame:
    from lakesift.operators.graph import connected_components

    edges = (
        curated.where(F.col("product_ndc").isNotNull())
        .select("event_id", F.explode(F.array_distinct(split_list("product_ndc"))).alias("code"))
        .where(F.col("code") != "")
    )
    comps = connected_components(edges, "event_id", "code")
    return comps.select(F.col("node").alias("event_id"), "component", "component_size")


def linked_recall_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall events grouped into components linked by shared product codes."""
    return linked_recall_events_of(curated_recalls(spark, tables_dir))


# -- near-duplicate reasons ----------------------------------------------------------


def near_duplicate_reason_clusters_of(curated: DataFrame) -> DataFrame:
    """Curated rows whose reasons are near copies of reasons under other keys.

    One row per curated identity (key, year, month) in a cluster spanning
    at least two keys: the cluster id (its smallest row id) and the number
    of distinct keys it holds.
    """
    from lakesift.operators.similarity import near_duplicate_clusters

    ident = ["event_id", "recall_number", "report_year", "report_month"]
    rows = (
        curated.where(F.col("reason_for_recall").isNotNull())
        .select(*ident, "reason_for_recall")
        .dropDuplicates(ident)
        .withColumn("row_id", F.to_json(F.struct(*ident)))
    )
    clusters = near_duplicate_clusters(rows, "row_id", "reason_for_recall")
    members = rows.join(clusters, "row_id")
    keys = members.groupBy("cluster").agg(F.count_distinct("event_id", "recall_number").alias("key_count"))
    return (
        members.join(keys, "cluster")
        .where(F.col("key_count") > 1)
        .select(*ident, F.col("cluster").alias("cluster_id"), F.col("key_count").alias("cluster_keys"))
    )


def near_duplicate_reason_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated recalls whose reason texts are near copies across different keys."""
    return near_duplicate_reason_clusters_of(curated_recalls(spark, tables_dir))
