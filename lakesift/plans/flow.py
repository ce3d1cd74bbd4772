"""The whole flow in one job: landed files in, both tables written, reports answered from their views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesift.operators.quality import ERROR, count_by_reason
from lakesift.plans.batch import NoRecordsError, write_batch
from lakesift.plans.landing import flatten_payloads
from lakesift.plans.reports import (
    MOST_RECENT,
    monthly_recall_volume_of,
    recalls_by_classification_of,
    top_recalling_firms_of,
    top_states_of,
)
from lakesift.sources.lake import publish_views, stored, work_folder
from lakesift.sources.tables import raw_payloads


def _placed(rows: DataFrame, report: str, label: Column, count: str | None, *order: Column) -> DataFrame:
    """A report's rows with their places in it; a report has few rows, whatever the size of the table."""
    place = F.row_number().over(Window.orderBy(*order))
    counted = F.col(count) if count else F.lit(None).cast("bigint")
    return rows.select(F.lit(report).alias("report"), place.alias("position"), label.alias("label"), counted.alias("record_count"))


def report_lines(curated: DataFrame, quarantine: DataFrame) -> DataFrame:
    """The six reports in one table: (report, position, label, record_count)."""
    most = F.col("recall_count").desc()
    latest = [F.col(c).desc_nulls_last() for c in ("report_date", "recall_number", "event_id")]
    month = F.format_string("%04d-%02d", "report_year", "report_month")
    newest = [F.col(c).desc_nulls_last() for c in ("report_year", "report_month")]
    groups = [
        ("recalls_by_classification", recalls_by_classification_of(curated), "classification"),
        ("top_recalling_firms", top_recalling_firms_of(curated), "recalling_firm"),
        ("top_states", top_states_of(curated), "state"),
    ]
    lines = [_placed(rows, name, F.col(c), "recall_count", most, F.col(c).asc_nulls_last()) for name, rows, c in groups]
    lines.append(_placed(monthly_recall_volume_of(curated), "monthly_recall_volume", month, "recall_count", *newest))
    recent = curated.orderBy(*latest).limit(MOST_RECENT)
    lines.append(_placed(recent, "most_recent_recalls", F.col("recall_number"), None, *latest))
    invalid = "invalid_record_count"
    reasons = count_by_reason(quarantine)
    lines.append(_placed(reasons, "invalid_by_reason", F.col(ERROR), invalid, F.col(invalid).desc(), F.col(ERROR).asc()))
    out = lines[0]
    for more in lines[1:]:
        out = out.unionByName(more)
    return out


def reports_of_payloads(spark: SparkSession, payloads: DataFrame, folder: str) -> DataFrame:
    """Transform landed files into ``folder``'s two tables, publish their views, and answer the reports from these.

    Nothing is written to the tables if no file holds a record. The result
    stays on this run's tables when a later run publishes its own.
    """
    batch = stored(flatten_payloads(payloads), "flattened")
    if batch.isEmpty():
        raise NoRecordsError("the landed files hold no record; nothing was written")
    write_batch(batch, f"{folder}/curated", f"{folder}/quarantine")
    curated, quarantine = publish_views(spark, f"{folder}/curated", f"{folder}/quarantine")
    return report_lines(spark.table(curated), spark.table(quarantine))


def payloads_to_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed files turned into tables, views and the six reports."""
    return reports_of_payloads(spark, raw_payloads(spark, tables_dir), work_folder(spark, "flow"))
