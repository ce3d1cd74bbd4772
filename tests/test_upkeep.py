"""Upkeep of the stored table and report totals, with runs stopped between their steps. All rows are made up or from the odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakesift.operators.curate import curate_records
from lakesift.operators.journal import Journal
from lakesift.operators.quality import classify, latest_versions
from lakesift.operators.upkeep import maintain_curated, merge_with_totals, report_totals, withdraw_files
from lakesift.sources import lake
from lakesift.sources.landing import date_folder
from lakesift.sources.tables import curated_recalls, recall_records
from tests.compare import assert_same_rows, spark_rows


class Stopped(RuntimeError):
    pass


def stop_at(wanted: str):
    def after_step(step: str) -> None:
        if step == wanted:
            raise Stopped(step)

    return after_step


@pytest.fixture
def table(spark, odd_dir):
    """A few months of curated rows, some keys of which are in two months, in several small files."""
    rows = curated_recalls(spark, odd_dir).where("report_year >= 2024")
    moved = rows.where("report_month = 3").withColumns({"report_month": F.lit(1), "report_year": F.lit(1999), "source_file": F.lit("old")})
    moved = moved.withColumn("report_date", F.lit("1999-01-05").cast("date"))
    folder = lake.work_folder(spark, "test-upkeep")
    rows.unionByName(moved).repartition(2).write.partitionBy("report_year", "report_month").parquet(f"{folder}/curated")
    return folder


@pytest.mark.parametrize("step", ["planned", "replaced", None])
def test_maintenance_loses_no_row_when_stopped(spark, table, step):
    path, log = f"{table}/curated", f"{table}/journal"
    before = lake.stored(lake.read_curated(spark, path), "before")
    expected = spark_rows(latest_versions(before))
    assert len(expected) < before.count()
    if step:
        with pytest.raises(Stopped):
            maintain_curated(spark, Journal(spark, path, log, after_step=stop_at(step)))
        if step == "planned":  # as if the stop came after a month's old files were deleted
            month = next(f.path for y in os.scandir(path) if y.is_dir() for f in os.scandir(y.path) if "2025" in f.path)
            for file in os.scandir(month):
                os.remove(file.path)
    changed = maintain_curated(spark, Journal(spark, path, log))
    assert bool(changed) == (step is None)
    assert_same_rows(spark_rows(lake.read_curated(spark, path)), expected)
    files = lake.partition_files(spark, path)
    assert files.where("file_count > 1 OR report_year = 1999").count() == 0
    assert maintain_curated(spark, Journal(spark, path, log)) == []


@pytest.mark.parametrize("step", ["planned", "replaced", None])
def test_withdrawn_files_leave_both_tables(spark, odd_dir, step):
    """The tables are as if the withdrawn files had never landed, also when the first run stops midway."""
    folder = lake.work_folder(spark, "test-withdrawal")
    path, rejected, log = f"{folder}/curated", f"{folder}/quarantine", f"{folder}/journal"
    rows = curate_records(recall_records(spark, odd_dir), "2024-01-01").where("report_date IS NULL OR report_year IN (2022, 2023)")
    rows = lake.stored(rows, "rows")
    valid, rejects = classify(rows)
    lake.write_curated(valid, path)
    lake.write_quarantine(rejects, rejected)
    faulty = F.year(date_folder(F.col("source_file"))) == 2023
    if step:
        with pytest.raises(Stopped):
            withdraw_files(spark, Journal(spark, path, log, after_step=stop_at(step)), rejected, faulty)
    changed = withdraw_files(spark, Journal(spark, path, log), rejected, faulty)
    assert bool(changed) == (step is None)
    kept, left = classify(rows.where(~F.coalesce(faulty, F.lit(False))))
    assert kept.join(valid, ["event_id", "recall_number", "source_file"], "left_anti").count() > 0
    assert_same_rows(spark_rows(lake.read_curated(spark, path)), spark_rows(kept))
    found = lake.read_quarantine(spark, rejected)
    assert_same_rows(spark_rows(found), spark_rows(left.select(*found.columns)))
    assert withdraw_files(spark, Journal(spark, path, log), rejected, faulty) == []


def test_totals_equal_a_recount_after_every_merge(spark, table):
    path, log = f"{table}/curated", f"{table}/journal"
    rows = lake.stored(latest_versions(lake.read_curated(spark, path)), "rows")
    newer = rows.where("pmod(hash(recall_number), 3) = 0").withColumns(
        {"report_date": F.lit("2026-12-24").cast("date"), "report_year": F.lit(2026), "report_month": F.lit(12), "state": F.lit("ZZ")}
    )
    added = rows.limit(5).withColumn("event_id", F.concat(F.lit("new"), "event_id"))
    for batch, step in ((newer, "planned"), (added, "replaced"), (added.limit(0), None), (newer, None)):
        if step:
            with pytest.raises(Stopped):
                merge_with_totals(spark, Journal(spark, path, log, after_step=lambda s: None), rows.limit(0))
                merge_with_totals(spark, Journal(spark, path, log, after_step=stop_at(step)), batch)
        totals = spark_rows(merge_with_totals(spark, Journal(spark, path, log), batch))
        assert_same_rows(totals, spark_rows(report_totals(lake.read_curated(spark, path))))
    assert lake.read_curated(spark, path).where("state = 'ZZ'").count() == newer.count()
