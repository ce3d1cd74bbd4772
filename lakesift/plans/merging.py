"""Merge jobs: upsert a classified batch into the curated table, its change log and partition report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesift.operators.merge import change_log, touched_versions
from lakesift.operators.quality import valid_rows
from lakesift.plans.records import cleaned_records
from lakesift.sources.tables import curated_recalls
from lakesift.spec import RECALL_FEED, FeedSpec


def batch_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid rows of the whole record table classified as one batch."""
    return valid_rows(cleaned_records(spark, tables_dir))


def curated_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated rows that merging the record batch would insert, delete or update.

    Only rows of keys the batch touches are compared: every other row is the
    same before and after the merge, so it can log no change.
    """
    before, after = touched_versions(curated_recalls(spark, tables_dir), batch_winners(spark, tables_dir))
    return change_log(before, after)


def partition_changes(target: DataFrame, batch: DataFrame, spec: FeedSpec = RECALL_FEED) -> DataFrame:
    """Per year-month partition a merge of ``batch`` into ``target`` changes: row counts and action.

    Rows added and removed come from the touched keys' change set (multiset
    differences, so exact copies count once each); rows before come from one
    map-side-combined count of the whole target per partition. ``action`` is
    'created' for a partition that did not exist, 'cleared' for one left
    without rows, otherwise 'rewritten'. Untouched partitions are absent.
    """
    parts = list(spec.partition_columns)
    before, after = touched_versions(target, batch, spec)
    count = F.count(F.lit(1))
    removed = before.exceptAll(after).groupBy(*parts).agg(count.alias("rows_removed"))
    added = after.exceptAll(before).groupBy(*parts).agg(count.alias("rows_added"))
    sizes = target.groupBy(*parts).agg(count.alias("rows_before"))
    zero = F.lit(0).cast("bigint")
    changed = removed.join(added, parts, "full_outer").join(sizes, parts, "left")
    rows_before = F.coalesce(F.col("rows_before"), zero)
    rows_added = F.coalesce(F.col("rows_added"), zero)
    rows_removed = F.coalesce(F.col("rows_removed"), zero)
    rows_after = rows_before + rows_added - rows_removed
    return changed.select(
        *parts,
        F.when(rows_before == 0, F.lit("created"))
        .when(rows_after == 0, F.lit("cleared"))
        .otherwise(F.lit("rewritten"))
        .alias("action"),
        rows_before.alias("rows_before"),
        rows_added.alias("rows_added"),
        rows_removed.alias("rows_removed"),
        rows_after.alias("rows_after"),
    )


def merge_partition_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-month partitions that merging the record batch would create, rewrite or clear."""
    return partition_changes(curated_recalls(spark, tables_dir), batch_winners(spark, tables_dir))
