"""Keeping the stored curated table in order, and totals that follow its changes.

Both jobs replace whole partitions through a :class:`Journal`, so a run that
stops at any point is completed by the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesift.operators.journal import Journal, stored_partitions
from lakesift.operators.merge import changed_partitions, touched_versions
from lakesift.operators.quality import ERROR, ROW_ID, latest_versions, with_file_places, without_rows
from lakesift.sources.lake import partition_files, read_curated, read_quarantine, stored
from lakesift.spec import RECALL_FEED, FeedSpec

#: Several files that are smaller than this on average are merged.
SMALL_FILE_BYTES = 16 << 20


def _without_keys(table: DataFrame, keys: DataFrame, partitions: list[tuple[int, int]], spec: FeedSpec) -> DataFrame:
    return stored_partitions(table, partitions, spec).join(keys, list(spec.key), "left_anti").select(*spec.curated_columns)


def maintain_curated(
    spark: SparkSession, journal: Journal, small_file_bytes: int = SMALL_FILE_BYTES, spec: FeedSpec = RECALL_FEED
) -> list[tuple[int, int]]:
    """Keep only the best version of every key, merge small files, and return the partitions changed.

    Keys held once are only counted; full rows are compared for the others
    alone. Partitions that lose no row and have no small files stay as they
    are, and a second run changes nothing.
    """
    journal.finish()
    key = list(spec.key)
    table = read_curated(spark, journal.table_path, spec)
    repeated = stored(table.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*key), "repeated-keys")
    rivals = stored(table.join(repeated, key, "left_semi").select(*spec.curated_columns), "rivals")
    kept = stored(latest_versions(rivals, spec), "kept-versions")
    files = partition_files(spark, journal.table_path, spec)
    small = files.where((F.col("file_count") > 1) & (F.col("total_bytes") < F.col("file_count") * small_file_bytes))
    small = {tuple(r) for r in small.select(*spec.partition_columns).collect()}
    partitions = sorted(small.union(changed_partitions(rivals, kept, spec)))
    if partitions:
        rows = _without_keys(table, repeated, partitions, spec).unionByName(stored_partitions(kept, partitions, spec))
        journal.replace(rows, partitions)
    return partitions


def withdraw_files(
    spark: SparkSession, journal: Journal, quarantine_path: str, faulty: Column, spec: FeedSpec = RECALL_FEED
) -> list[tuple[int, int]]:
    """Take the rows of faulty files out of both tables, and return the curated partitions changed.

    ``faulty`` says of a row, mostly by its ``source_file``, whether it goes.
    A recall whose current version goes falls back to the best of its
    superseded versions, which leaves the quarantine; one without any
    disappears. Both tables change together, and a second run changes nothing.
    """
    journal.finish()
    key, cols = list(spec.key), spec.curated_columns
    goes = F.coalesce(faulty, F.lit(False))
    table = read_curated(spark, journal.table_path, spec)
    # Row ids tell the copy that becomes current from equal ones that stay.
    rejects = with_file_places(read_quarantine(spark, quarantine_path, spec))
    gone = stored(table.where(goes).select(*key, *spec.partition_columns), "withdrawn-rows")
    if gone.isEmpty() and rejects.where(goes).isEmpty():
        return []
    superseded = rejects.where(~goes & (F.col(ERROR) == spec.duplicate_label))
    heirs = superseded.join(gone.select(*key).distinct(), key, "left_semi").select(*cols, ROW_ID)
    current = stored(latest_versions(heirs, spec), "current-again")
    changed = gone.select(*spec.partition_columns).unionByName(current.select(*spec.partition_columns)).distinct()
    partitions = sorted(tuple(r) for r in changed.collect())
    rows = stored_partitions(table, partitions, spec).where(~goes).select(*cols).unionByName(current.drop(ROW_ID))
    left = without_rows(rejects.where(~goes), current).select(*spec.quarantine_columns)
    journal.replace(rows, partitions, quarantine=(quarantine_path, left))
    return partitions


def report_totals(curated: DataFrame) -> DataFrame:
    """(report, label, recall_count) for every group of the four counting reports."""
    month = F.format_string("%04d-%02d", "report_year", "report_month")
    entries = [
        F.struct(F.lit(report).alias("report"), label.alias("label"), counted.alias("counted"))
        for report, label, counted in (
            ("recalls_by_classification", F.col("classification"), F.lit(True)),
            ("top_recalling_firms", F.col("recalling_firm"), F.col("recalling_firm").isNotNull()),
            ("monthly_recall_volume", month, F.lit(True)),
            ("top_states", F.col("state"), F.col("state").isNotNull()),
        )
    ]
    groups = curated.select(F.inline(F.array(*entries))).where("counted").groupBy("report", "label")
    return groups.agg(F.count(F.lit(1)).alias("recall_count"))


def merge_with_totals(spark: SparkSession, journal: Journal, batch: DataFrame, spec: FeedSpec = RECALL_FEED) -> DataFrame:
    """Merge a batch's winners into the table and return the reports' totals afterwards.

    The totals are stored with each change and corrected by the rows of the
    keys that the batch touches; the whole table is counted only when there
    are none yet. Table and totals change together: after a stop, the next
    call first completes both. Merging a batch again changes neither.
    """
    journal.finish()
    table = read_curated(spark, journal.table_path, spec)
    if journal.latest() is None:
        journal.replace(table.limit(0), [], {"totals": report_totals(table)})
    totals = spark.read.parquet(journal.folder(journal.latest(), "totals"))
    before = stored(touched_versions(table, batch, spec)[0], "touched-rows")
    after = stored(latest_versions(before.unionByName(batch.select(*spec.curated_columns)), spec), "touched-winners")
    lost = report_totals(before).withColumn("recall_count", -F.col("recall_count"))
    summed = totals.unionByName(lost).unionByName(report_totals(after)).groupBy("report", "label")
    corrected = summed.agg(F.sum("recall_count").alias("recall_count")).where("recall_count <> 0")
    partitions = changed_partitions(before, after, spec)
    keys = batch.select(*spec.key).distinct()
    rows = _without_keys(table, keys, partitions, spec).unionByName(stored_partitions(after, partitions, spec))
    change = journal.replace(rows, partitions, {"totals": corrected})
    return spark.read.parquet(journal.folder(change, "totals"))
