"""Record-level jobs over the raw feed table: curate, classify and count.

Each job takes a ``SparkSession`` and the folder holding the feed's tables,
and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakesift.operators.curate import curate_records as _curate
from lakesift.operators.quality import (
    ROW_ID,
    classify_labelled,
    reason_counts_cleaned,
    summarize_cleaned,
    with_file_places,
)
from lakesift.sources.tables import recall_records
from lakesift.spec import RECALL_FEED

# Ingest date stamped on every row of a batch built from the record table.
DEFAULT_INGEST_DATE = "2024-01-01"


def cleaned_records(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    return _curate(recall_records(spark, tables_dir), DEFAULT_INGEST_DATE, RECALL_FEED, keep=keep)


def identified_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned records with row ids, ready to be classified in one go."""
    return _curate(with_file_places(recall_records(spark, tables_dir)), DEFAULT_INGEST_DATE, RECALL_FEED, keep=(ROW_ID,))


def curate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record flattened and cleaned into the 25 curated columns."""
    return cleaned_records(spark, tables_dir)


def classify_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned record with its validation outcome (null when valid)."""
    return classify_labelled(identified_records(spark, tables_dir), RECALL_FEED)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, valid and invalid counts of the whole record table as one batch."""
    return summarize_cleaned(cleaned_records(spark, tables_dir), RECALL_FEED)


def invalid_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined records per rejection reason, largest first."""
    return reason_counts_cleaned(cleaned_records(spark, tables_dir), RECALL_FEED)
