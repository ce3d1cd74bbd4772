"""From landed files to reports, and what the requests left behind. Bodies written here are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakesift.operators.quality import classify
from lakesift.plans import reports
from lakesift.plans.batch import NoRecordsError
from lakesift.plans.flow import payloads_to_reports, reports_of_payloads
from lakesift.plans.landing import fetch_coverage, flatten_payloads
from lakesift.sources import lake
from lakesift.sources.tables import raw_payloads


def test_reports_equal_those_of_the_rows(spark, odd_dir):
    lines = payloads_to_reports(spark, odd_dir)
    # Another run publishes its own views before the first result is read.
    payloads_to_reports(spark, odd_dir.replace("odd", "sf0.001"))
    rows: dict = {}
    for r in sorted(lines.collect(), key=lambda r: (r.report, r.position)):
        assert r.position == len(rows.setdefault(r.report, [])) + 1
        rows[r.report].append((r.label, r.record_count))
    valid, rejected = (lake.stored(part, "test-flow") for part in classify(flatten_payloads(raw_payloads(spark, odd_dir))))
    assert rows["recalls_by_classification"] == [tuple(r) for r in reports.recalls_by_classification_of(valid).collect()]
    assert rows["top_recalling_firms"] == [tuple(r) for r in reports.top_recalling_firms_of(valid).collect()]
    assert rows["top_states"] == [tuple(r) for r in reports.top_states_of(valid).collect()]
    assert [n for _, n in rows["most_recent_recalls"]] == [None] * 20
    assert [n for n, _ in rows["most_recent_recalls"]] == [r.recall_number for r in reports.most_recent_recalls_of(valid).collect()]
    assert sum(n for _, n in rows["monthly_recall_volume"]) == valid.count()
    assert rows["monthly_recall_volume"] == sorted(rows["monthly_recall_volume"], reverse=True)
    assert sum(n for _, n in rows["invalid_by_reason"]) == rejected.count()


def test_no_records_write_nothing(spark, tmp_path):
    files = spark.createDataFrame([("f", bytearray(b'{"results":[null]}'))], "file_path string, body binary")
    with pytest.raises(NoRecordsError):
        reports_of_payloads(spark, files, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_coverage_lists_every_readable_file(spark, odd_dir):
    from lakesift.plans.landing import scan_json_envelopes

    parsed = scan_json_envelopes(spark, odd_dir).where(F.col("parse_status").isin("ok", "no_results"))
    counts = sorted((r.file_path, r.record_count) for r in parsed.collect())
    assert sorted((r.file_path, r.record_count) for r in fetch_coverage(spark, odd_dir).collect()) == counts
