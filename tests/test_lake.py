"""Reading written folders back: folder names, views, and files per partition."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from lakesift.plans import runs
from lakesift.sources import lake
from lakesift.sources.landing import qualified
from lakesift.spec import RECALL_FEED


def _rows(spark, schema, **values):
    return spark.range(1).select(*[F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])


def test_year_and_month_come_from_folder_names(spark):
    folder = lake.work_folder(spark, "folders")
    for event, names in {"padded": ("2024", "03"), "junk": ("soon", "x")}.items():
        row = _rows(spark, RECALL_FEED.curated_schema(), event_id=event).drop(*RECALL_FEED.partition_columns)
        row.write.parquet(f"{folder}/curated/report_year={names[0]}/report_month={names[1]}")
    rejected = _rows(spark, RECALL_FEED.quarantine_schema(), event_id="rejected", validation_error="made up")
    lake.write_quarantine(rejected, f"{folder}/quarantine")
    views = lake.publish_views(spark, f"{folder}/curated", f"{folder}/quarantine")
    for table in (lake.read_curated(spark, f"{folder}/curated"), spark.table(views[0])):
        found = {r.event_id: (r.report_year, r.report_month) for r in table.collect()}
        assert found == {"padded": (2024, 3), "junk": (None, None)}
    for table in (lake.read_quarantine(spark, f"{folder}/quarantine"), spark.table(views[1])):
        assert [(r.event_id, r.validation_error) for r in table.collect()] == [("rejected", "made up")]


def test_partition_files_equal_a_listing(spark, sf0001, monkeypatch):
    folder = lake.work_folder(spark, "listing")
    monkeypatch.setattr(runs, "work_folder", lambda *_: folder)
    found = {(r.report_year, r.report_month): r for r in runs.curated_partition_files(spark, sf0001).collect()}
    listed = {}
    for file in Path(folder.removeprefix("file:"), "curated").glob("report_year=*/report_month=*/[!._]*"):
        year, month = (int(p.split("=")[1]) for p in file.parts[-3:-1])
        listed.setdefault((year, month), []).append(file.stat().st_size)
    assert {k: (r.file_count, r.total_bytes) for k, r in found.items()} == {k: (len(v), sum(v)) for k, v in listed.items()}
    assert sum(r.row_count for r in found.values()) == lake.read_curated(spark, f"{folder}/curated").count()


def test_landing_uses_sparks_file_system(spark):
    assert qualified(spark, "/data/raw").startswith("file:/")
    assert qualified(spark, "file:///data/raw").startswith("file:/")
