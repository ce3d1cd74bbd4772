"""Physical plans: no Python on records, partial top-1 before the shuffle,
top-k kept next to the sort, filters pushed into the scan, partitions pruned."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakesift.plans import records, reports
from lakesift.sources import lake


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_curate_and_classify_stay_in_the_jvm(spark, sf0001):
    for df in (records.curate_records(spark, sf0001), records.classify_records(spark, sf0001)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_firm_analytics_stay_in_the_jvm(spark, sf0001):
    from lakesift.plans import analytics, profiles

    for df in (analytics.firm_recall_profile(spark, sf0001), profiles.firm_name_variants(spark, sf0001)):
        assert "Python" not in _plan(df)


def test_winner_is_limited_before_the_shuffle(spark, sf0001):
    plan = _plan(records.classify_records(spark, sf0001))
    assert "WindowGroupLimit" in plan
    # The partial limit sits below an exchange: it appears at least twice.
    assert plan.count("WindowGroupLimit") >= 2


def test_classification_reads_the_records_twice_at_most(spark, sf0001):
    plan = _plan(records.classify_records(spark, sf0001)).split("== Initial Plan ==")[0]
    assert 1 <= plan.count("FileScan") <= 2


def test_top_k_reports_use_take_ordered(spark, sf0001):
    for df in (
        reports.top_recalling_firms(spark, sf0001),
        reports.top_states(spark, sf0001),
        reports.most_recent_recalls(spark, sf0001),
    ):
        assert "TakeOrderedAndProject" in _plan(df)


def test_null_filter_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(reports.top_recalling_firms(spark, sf0001))
    assert "PushedFilters: [IsNotNull(recalling_firm)]" in plan
    assert "ReadSchema: struct<recalling_firm:string>" in plan


def test_partition_pruning_on_the_curated_folder(spark, sf0001, tmp_path):
    path = str(tmp_path / "cur")
    lake.write_curated(spark.read.parquet(f"{sf0001}/curated_recalls.parquet"), path)
    df = lake.read_curated(spark, path).where(F.col("report_year") == 2024)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(report_year" in plan
    expected = spark.read.parquet(f"{sf0001}/curated_recalls.parquet").where("report_year = 2024").count()
    assert df.count() == expected
