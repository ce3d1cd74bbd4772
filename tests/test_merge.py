"""Merging batches into a curated folder: winners, emptied partitions, idempotence."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from lakesift.operators.merge import change_log, merge_into_curated, merged_table
from lakesift.sources import lake
from lakesift.spec import RECALL_FEED


def _row(eid, rn, day, src="f1", status="Ongoing"):
    d = dt.date.fromisoformat(day)
    values = {c: None for c in RECALL_FEED.curated_columns}
    values.update(event_id=eid, recall_number=rn, report_date=d, source_file=src, status=status,
                  ingest_date=dt.date(2024, 1, 1), report_year=d.year, report_month=d.month)
    return tuple(values[c] for c in RECALL_FEED.curated_columns)


def test_merge_moves_key_and_clears_emptied_partition(spark, tmp_path):
    schema = RECALL_FEED.curated_schema()
    target = spark.createDataFrame(
        [_row("1", "D-1", "2024-01-05"), _row("2", "D-2", "2024-02-05"), _row("3", "D-3", "2024-02-07")], schema
    )
    path = str(tmp_path / "cur")
    lake.write_curated(target, path)
    # Key 1 gets a newer version in March; its January partition empties.
    batch = spark.createDataFrame([_row("1", "D-1", "2024-03-01", src="f2"), _row("3", "D-3", "2024-01-01")], schema)
    changed = merge_into_curated(spark, batch, path)
    assert sorted(changed) == [(2024, 1), (2024, 3)]
    rows = sorted((r.event_id, r.report_month) for r in lake.read_curated(spark, path).collect())
    assert rows == [("1", 3), ("2", 2), ("3", 2)]
    emptied = os.path.join(path, "report_year=2024", "report_month=1")
    assert not os.path.exists(emptied) or not any(f.endswith(".parquet") for f in os.listdir(emptied))
    expected = sorted(merged_table(target, batch).collect())
    assert sorted(lake.read_curated(spark, path).collect()) == expected
    # A repeated merge changes nothing.
    assert merge_into_curated(spark, batch, path) == []
    log = sorted(tuple(r) for r in change_log(target, lake.read_curated(spark, path)).collect())
    assert log == [("1", "D-1", 2024, 1, "deleted"), ("1", "D-1", 2024, 3, "inserted")]


def test_change_log_of_touched_keys_equals_whole_table_comparison(spark, odd_dir):
    from lakesift.plans.merging import batch_winners, curated_change_log
    from lakesift.sources.tables import curated_recalls

    before = curated_recalls(spark, odd_dir)
    whole = change_log(before, merged_table(before, batch_winners(spark, odd_dir)))
    touched = curated_change_log(spark, odd_dir)
    assert sorted(touched.collect()) == sorted(whole.collect())
    assert touched.count() > 0


def test_partition_changes_names_created_rewritten_and_cleared(spark):
    from lakesift.plans.merging import partition_changes

    schema = RECALL_FEED.curated_schema()
    target = spark.createDataFrame(
        [
            _row("1", "D-1", "2024-01-05"),
            _row("2", "D-2", "2024-02-05"),
            _row("4", "D-4", "2024-02-06"),
            _row("5", "D-5", "2024-04-01"),
        ],
        schema,
    )
    batch = spark.createDataFrame(
        [
            # Key 1 moves from January (left empty) to a new March partition.
            _row("1", "D-1", "2024-03-01", src="f2"),
            # Key 2 gets a newer version within February.
            _row("2", "D-2", "2024-02-20", src="f2"),
            # Key 5's batch row is older, so April keeps its row unchanged.
            _row("5", "D-5", "2024-03-30", src="f0"),
        ],
        schema,
    )
    got = sorted(tuple(r) for r in partition_changes(target, batch).collect())
    assert got == [
        (2024, 1, "cleared", 1, 0, 1, 0),
        (2024, 2, "rewritten", 2, 1, 1, 2),
        (2024, 3, "created", 0, 1, 0, 1),
    ]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_partition_report_equals_whole_table_differences(spark, data_root, folder):
    from pyspark.sql import functions as F

    from lakesift.plans.merging import batch_winners, merge_partition_report
    from lakesift.sources.tables import curated_recalls

    tables_dir = str(data_root / folder)
    parts = list(RECALL_FEED.partition_columns)
    before = curated_recalls(spark, tables_dir)
    after = merged_table(before, batch_winners(spark, tables_dir))

    def sizes(df, name):
        return {tuple(r[:2]): r[2] for r in df.groupBy(*parts).agg(F.count(F.lit(1)).alias(name)).collect()}

    removed = sizes(before.exceptAll(after), "n")
    added = sizes(after.exceptAll(before), "n")
    rows_before, rows_after = sizes(before, "n"), sizes(after, "n")
    expected = []
    for p in sorted(set(removed) | set(added)):
        b, a = rows_before.get(p, 0), rows_after.get(p, 0)
        action = "created" if b == 0 else "cleared" if a == 0 else "rewritten"
        expected.append((*p, action, b, added.get(p, 0), removed.get(p, 0), a))
    got = sorted(tuple(r) for r in merge_partition_report(spark, tables_dir).collect())
    assert got == expected
    assert got


def test_change_log_treats_nulls_as_equal(spark):
    schema = RECALL_FEED.curated_schema()
    before = spark.createDataFrame(
        [_row("1", "D-1", "2024-01-05", status=None), _row("2", "D-2", "2024-02-05"), _row("3", "D-3", "2024-03-05")],
        schema,
    )
    after = spark.createDataFrame(
        [
            _row("1", "D-1", "2024-01-05", status=None),
            _row("2", "D-2", "2024-02-05", status=None),
            _row("4", "D-4", "2024-04-05"),
        ],
        schema,
    )
    got = sorted(tuple(r) for r in change_log(before, after).collect())
    assert got == [
        ("2", "D-2", 2024, 2, "updated"),
        ("3", "D-3", 2024, 3, "deleted"),
        ("4", "D-4", 2024, 4, "inserted"),
    ]
