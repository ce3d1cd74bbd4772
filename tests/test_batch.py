"""The transform run over hand-built envelope files: rules, versions, guards, reruns."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from lakesift.plans.batch import NoRecordsError, run_batch
from lakesift.sources import lake


def _record(event_id, recall_number, report_date, ccd, **extra):
    rec = {
        "event_id": event_id,
        "recall_number": recall_number,
        "report_date": report_date,
        "center_classification_date": ccd,
        "classification": "Class II",
    }
    rec.update(extra)
    return rec


# Two made-up envelope files covering every rule and sort key.
FILE_A = [
    _record("100", "D-1", "20240115", "20240110"),
    _record(" 100 ", "D-1", "20240220", "20240101"),
    _record("100", "D-2", "20240115", "20240112"),
    _record("101", "D-3", "20231231", "20231201"),
    _record("N/A", "", "bad", None),
    _record("102", "NULL", "bad", None),
    _record("103", "D-4", "20230229", None),
    _record("103", "D-4", "20240229", "bad"),
    _record("104", "D-5", "2024-01-05", None),
    _record("104", "D-5", None, None),
    _record("n/a", "Null", "20240301", None),
    {},
    None,
]
FILE_B = [
    _record("100", "D-2", "20240115", "20240111"),
    _record("100", "D-2", "20240115", None),
    _record("101", "D-3", "20231231", "20231201"),
    _record("100", "d-1", "20240115", None),
]


def _write(folder, name, results, prefix=b""):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(prefix + json.dumps({"meta": {}, "results": results}, indent=1).encode())


@pytest.fixture()
def golden(tmp_path):
    src = tmp_path / "in"
    _write(str(src), "a.json", FILE_A, prefix=b"\xef\xbb\xbf")
    _write(str(src), "b.json", FILE_B)
    return tmp_path


def test_golden_batch_counts_and_outcomes(spark, golden):
    out, bad = str(golden / "cur"), str(golden / "bad")
    s = run_batch(spark, str(golden / "in"), out, bad, "2024-01-01")
    assert s.as_row() == (16, 6, 10)
    valid = lake.read_curated(spark, out)
    parts = {(r[0], r[1]): r[2] for r in valid.groupBy("report_year", "report_month").count().collect()}
    assert parts == {(2023, 12): 1, (2024, 1): 2, (2024, 2): 2, (2024, 3): 1}
    reasons = {r[0]: r[1] for r in lake.read_quarantine(spark, bad).groupBy("validation_error").count().collect()}
    assert reasons == {
        "duplicate_event_recall": 4,
        "missing_event_id": 2,
        "missing_recall_number": 1,
        "invalid_report_date": 3,
    }
    winners = {
        (r.event_id, r.recall_number): (r.report_date.isoformat(), r.source_file.rsplit("/", 1)[-1])
        for r in valid.collect()
    }
    assert winners[("100", "D-1")] == ("2024-02-20", "a.json")
    assert winners[("100", "D-2")][1] == "a.json"
    assert winners[("101", "D-3")][1] == "b.json"
    assert ("n/a", "Null") in winners and ("100", "d-1") in winners


def test_rerun_is_identical_and_quarantine_replaced(spark, golden):
    out, bad = str(golden / "cur"), str(golden / "bad")
    run_batch(spark, str(golden / "in"), out, bad, "2024-01-01")
    first = sorted(lake.read_curated(spark, out).collect())
    run_batch(spark, str(golden / "in"), out, bad, "2024-01-01")
    assert sorted(lake.read_curated(spark, out).collect()) == first
    assert lake.read_quarantine(spark, bad).count() == 10


def test_partition_replacement_keeps_other_months(spark, tmp_path):
    out, bad = str(tmp_path / "cur"), str(tmp_path / "bad")
    _write(str(tmp_path / "r1"), "x.json", [_record("1", "D-1", "20240110", None), _record("2", "D-2", "20240210", None)])
    run_batch(spark, str(tmp_path / "r1"), out, bad, "2024-01-01")
    _write(str(tmp_path / "r2"), "y.json", [_record("3", "D-3", "20240211", None)])
    s = run_batch(spark, str(tmp_path / "r2"), out, bad, "2024-01-02")
    assert s.as_row() == (1, 1, 0)
    rows = sorted((r.event_id, r.report_month) for r in lake.read_curated(spark, out).collect())
    assert rows == [("1", 1), ("3", 2)]
    # No rejects in the second run: the quarantine is replaced by an empty table.
    q = lake.read_quarantine(spark, bad)
    assert q.count() == 0 and len(q.columns) == 26


def test_empty_batch_fails_before_writing(spark, tmp_path):
    src = tmp_path / "in"
    _write(str(src), "e.json", [])
    with open(src / "z.json", "wb") as fh:
        fh.write(b'{"error": {"code": "NOT_FOUND"}}')
    with pytest.raises(NoRecordsError):
        run_batch(spark, str(src), str(tmp_path / "cur"), str(tmp_path / "bad"), "2024-01-01")
    assert not (tmp_path / "cur").exists() and not (tmp_path / "bad").exists()


def test_missing_arguments_are_all_named(spark):
    with pytest.raises(ValueError, match="input_path, invalid_path, ingest_date"):
        run_batch(spark, "", "/x", " ", None)


def test_wrong_shapes_and_numbers(spark, tmp_path):
    src = tmp_path / "in"
    recs = [
        {"event_id": 7, "recall_number": "D-9", "report_date": "20240105",
         "status": ["x"], "product_ids": {"brand_name": "UNLISTED", "route": ["ORAL", None]}},
        {"event_id": "8", "recall_number": "D-8", "report_date": "20240105", "product_ids": {}},
    ]
    _write(str(src), "s.json", recs)
    with open(src / "t.json", "wb") as fh:
        fh.write(b'{"results": [{"event_id": "9"')
    out = str(tmp_path / "cur")
    s = run_batch(spark, str(src), out, str(tmp_path / "bad"), "2024-01-01")
    assert s.as_row() == (2, 2, 0)
    rows = {r.event_id: r for r in lake.read_curated(spark, out).collect()}
    assert rows["7"].status is None and rows["7"].brand_name is None and rows["7"].route == "ORAL"
    assert rows["8"].brand_name is None
    bad_files = [r.file_path.rsplit("/", 1)[-1] for r in s.unparsed_files.collect()]
    assert bad_files == ["t.json"] and s.unparsed_file_count == 1


def test_cheap_counts_equal_full_classification(spark, odd_dir):
    from lakesift.operators.quality import classify_labelled, count_by_reason, summarize
    from lakesift.plans.records import cleaned_records, invalid_by_reason, run_summary

    full = classify_labelled(cleaned_records(spark, odd_dir))
    assert run_summary(spark, odd_dir).collect() == summarize(full).collect()
    assert invalid_by_reason(spark, odd_dir).collect() == count_by_reason(full).collect()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_file_and_day_quality_equal_counts_of_full_classification(spark, data_root, folder):
    from lakesift.operators.quality import ERROR, classify_labelled
    from lakesift.plans.profiles import file_quality_report
    from lakesift.spec import RECALL_FEED
    from lakesift.plans.records import cleaned_records

    tables_dir = str(data_root / folder)
    e = F.col(ERROR)
    full = classify_labelled(cleaned_records(spark, tables_dir, keep=("file_modified_at",)))
    expected = full.groupBy("source_file").agg(
        F.min("file_modified_at"),
        F.count(F.lit(1)),
        F.count_if(e.isNull()),
        F.count_if(e == "missing_event_id"),
        F.count_if(e == "missing_recall_number"),
        F.count_if(e == "invalid_report_date"),
        F.count_if(e == RECALL_FEED.duplicate_label),
    )
    got = file_quality_report(spark, tables_dir)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert got.where(F.col("duplicate_count") > 0).count() > 0

    from lakesift.functions.cleaning import utc_date
    from lakesift.plans.profiles import RULE_LABELS, daily_ingest_quality

    rejected = F.count_if(e.isin(*RULE_LABELS))
    daily = full.groupBy(utc_date("file_modified_at")).agg(
        F.count_distinct("source_file"),
        F.count(F.lit(1)),
        rejected,
        F.count_if(e == RECALL_FEED.duplicate_label),
        (rejected / F.count(F.lit(1))).cast("double"),
    )
    got = daily_ingest_quality(spark, tables_dir)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, daily.collect()))


def test_batch_counts_match_classification_of_flattened_files(spark, odd_dir):
    from lakesift.operators.quality import classify_labelled, summarize
    from lakesift.plans.batch import run_recall_batch
    from lakesift.plans.landing import flatten_payloads

    counts = run_recall_batch(spark, odd_dir).collect()
    payloads = spark.read.parquet(f"{odd_dir}/raw_payloads.parquet")
    assert counts == summarize(classify_labelled(flatten_payloads(payloads))).collect()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_reason_trend_equals_counts_of_full_classification(spark, data_root, folder):
    from lakesift.functions.cleaning import utc_date
    from lakesift.operators.quality import classify_labelled
    from lakesift.plans.profiles import quarantine_reason_trend
    from lakesift.plans.records import cleaned_records
    from lakesift.spec import RECALL_FEED

    tables_dir = str(data_root / folder)
    full = classify_labelled(cleaned_records(spark, tables_dir, keep=("file_modified_at",)))
    labelled = full.select(F.trunc(utc_date("file_modified_at"), "month").alias("m"), "validation_error")
    months = {r.m: r.n for r in labelled.groupBy("m").agg(F.count(F.lit(1)).alias("n")).collect()}
    rejected = {(r.m, r.validation_error): r.n for r in labelled.where(F.col("validation_error").isNotNull())
                .groupBy("m", "validation_error").agg(F.count(F.lit(1)).alias("n")).collect()}
    reasons = [label for _, label in RECALL_FEED.rules] + [RECALL_FEED.duplicate_label]
    expected = []
    for m, n in months.items():
        prior = (m.replace(year=m.year - 1, month=12) if m.month == 1 else m.replace(month=m.month - 1))
        for reason in reasons:
            q = rejected.get((m, reason), 0)
            change = q - rejected.get((prior, reason), 0) if prior in months else None
            expected.append((m, reason, q, n, q / n, change))
    got = [tuple(r) for r in quarantine_reason_trend(spark, tables_dir).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert sum(r[2] for r in got) == full.where(F.col("validation_error").isNotNull()).count()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_firm_reject_rates_equal_counts_of_full_classification(spark, data_root, folder):
    from lakesift.operators.quality import ERROR, classify_labelled
    from lakesift.plans.profiles import RULE_LABELS, firm_reject_rates
    from lakesift.plans.records import cleaned_records
    from lakesift.spec import RECALL_FEED

    tables_dir = str(data_root / folder)
    full = classify_labelled(cleaned_records(spark, tables_dir))
    e = F.col(ERROR)
    rejected = F.count_if(e.isin(*RULE_LABELS))
    expected = full.groupBy("recalling_firm").agg(
        F.count(F.lit(1)),
        *[F.count_if(e == r) for r in RULE_LABELS],
        rejected,
        F.count_if(e == RECALL_FEED.duplicate_label),
        (rejected / F.count(F.lit(1))).cast("double"),
    )
    got = firm_reject_rates(spark, tables_dir)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert got.where(F.col("recalling_firm").isNull()).count() == 1
