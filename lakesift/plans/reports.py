"""Reports over the curated table.

Each report has a DataFrame form (``*_of``) that takes the curated rows,
and a job form that reads them from the tables folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesift.functions.cleaning import class_label, trim_spaces, truncate_text
from lakesift.operators.aggregates import count_by_key, filter_not_null, top_k_groups
from lakesift.sources.tables import curated_recalls

# Number of rows the top-k reports return.
TOP_FIRMS = 10
TOP_STATES = 15
MOST_RECENT = 20
# Characters of the reason kept by the most-recent report.
SHORT_REASON_CHARS = 200


def recalls_by_classification_of(curated: DataFrame) -> DataFrame:
    return count_by_key(curated, "classification").orderBy(
        F.col("recall_count").desc(), F.col("classification").asc_nulls_last()
    )


def top_recalling_firms_of(curated: DataFrame, k: int = TOP_FIRMS) -> DataFrame:
    firms = count_by_key(filter_not_null(curated, "recalling_firm"), "recalling_firm")
    return top_k_groups(firms, "recalling_firm", k)


def monthly_recall_volume_of(curated: DataFrame) -> DataFrame:
    return count_by_key(curated, ["report_year", "report_month"]).orderBy(
        F.col("report_year").desc_nulls_last(), F.col("report_month").desc_nulls_last()
    )


def top_states_of(curated: DataFrame, k: int = TOP_STATES) -> DataFrame:
    states = count_by_key(filter_not_null(curated, "state"), "state")
    return top_k_groups(states, "state", k)


def most_recent_recalls_of(curated: DataFrame, k: int = MOST_RECENT) -> DataFrame:
    return (
        curated.orderBy(
            F.col("report_date").desc_nulls_last(),
            F.col("recall_number").desc_nulls_last(),
            F.col("event_id").desc_nulls_last(),
        )
        .limit(k)
        .select(
            "report_date",
            "classification",
            "recalling_firm",
            "state",
            "recall_number",
            truncate_text("reason_for_recall", SHORT_REASON_CHARS).alias("reason_for_recall_short"),
        )
    )


def classification_by_year_of(curated: DataFrame) -> DataFrame:
    label = class_label("classification")
    counts = curated.groupBy("report_year").agg(
        F.count_if(label == "class i").alias("class_i"),
        F.count_if(label == "class ii").alias("class_ii"),
        F.count_if(label == "class iii").alias("class_iii"),
        F.count(F.lit(1)).alias("total_count"),
    )
    return counts.select(
        "report_year",
        "class_i",
        "class_ii",
        "class_iii",
        (F.col("total_count") - F.col("class_i") - F.col("class_ii") - F.col("class_iii")).alias(
            "other_class"
        ),
        "total_count",
    ).orderBy("report_year")


def state_month_counts_of(curated: DataFrame) -> DataFrame:
    state = F.upper(trim_spaces("state"))
    return (
        curated.select(state.alias("state"), "report_year", "report_month")
        .where(F.col("state").isNotNull() & (F.col("state") != ""))
        .groupBy("state", "report_year", "report_month")
        .agg(F.count(F.lit(1)).alias("recall_count"))
    )


def recalls_by_country_of(curated: DataFrame) -> DataFrame:
    return curated.groupBy("country").agg(
        F.count(F.lit(1)).alias("recall_count"),
        F.count_distinct("recalling_firm").alias("firm_count"),
        F.count_distinct("event_id").alias("event_count"),
    )


def recalls_by_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated recalls per classification, largest first, keeping the null class."""
    return recalls_by_classification_of(curated_recalls(spark, tables_dir))


def top_recalling_firms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten firms with the most curated recalls, ties by name."""
    return top_recalling_firms_of(curated_recalls(spark, tables_dir))


def monthly_recall_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated recalls per report year and month, newest first."""
    return monthly_recall_volume_of(curated_recalls(spark, tables_dir))


def top_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen states with the most curated recalls, ties by code."""
    return top_states_of(curated_recalls(spark, tables_dir))


def most_recent_recalls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most recently reported curated recalls with a short reason."""
    return most_recent_recalls_of(curated_recalls(spark, tables_dir))


def classification_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated recalls per report year split into Class I, II, III and other."""
    return classification_by_year_of(curated_recalls(spark, tables_dir))


def state_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated recalls per normalized state code and report month."""
    return state_month_counts_of(curated_recalls(spark, tables_dir))


def recalls_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated recalls, distinct firms and distinct events per country."""
    return recalls_by_country_of(curated_recalls(spark, tables_dir))
