"""Approximate queries checked against exact answers within their stated bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import duckdb
import pytest

from lakesift.plans import analytics, profiles, records


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approx_distinct_firms_within_five_percent(spark, data_root, folder):
    tables_dir = str(data_root / folder)
    exact = dict(
        ((y, m), n)
        for y, m, n in duckdb.sql(
            f"SELECT report_year, report_month, count(DISTINCT recalling_firm) "
            f"FROM '{tables_dir}/curated_recalls.parquet' GROUP BY 1, 2"
        ).fetchall()
    )
    got = {(r[0], r[1]): r[2] for r in analytics.approx_distinct_firms_by_month(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_approx_latency_percentiles_positions(spark, data_root):
    tables_dir = str(data_root / "sf0.1")
    days = defaultdict(list)
    for cls, d in duckdb.sql(
        f"SELECT classification, date_diff('day', recall_initiation_date, report_date) "
        f"FROM '{tables_dir}/curated_recalls.parquet' "
        f"WHERE report_date IS NOT NULL AND recall_initiation_date IS NOT NULL"
    ).fetchall():
        days[cls].append(d)
    rows = analytics.approx_latency_percentiles(spark, tables_dir).collect()
    assert {r[0] for r in rows} == set(days)
    for r in rows:
        values = sorted(days[r[0]])
        n = len(values)
        tol = math.ceil(0.01 * n)
        for q, v in zip((0.5, 0.9, 0.99), r[1:]):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, f"{v} not a value of the group"
            assert min(abs(p - target) for p in positions) <= tol


def test_heavy_hitter_firm_bounds(spark, data_root):
    tables_dir = str(data_root / "sf0.01")
    labelled = records.classify_records(spark, tables_dir)
    valid = [r[0] for r in labelled.where("validation_error IS NULL AND recalling_firm IS NOT NULL")
             .select("recalling_firm").collect()]
    n = len(valid)
    exact = Counter(valid)
    got = {r[0]: (r[1], r[2]) for r in profiles.heavy_hitter_firms(spark, tables_dir).collect()}
    for firm, c in exact.items():
        if c >= 0.01 * n:
            assert firm in got
    for firm, (est, share) in got.items():
        assert exact[firm] >= 0.009 * n
        assert exact[firm] <= est <= exact[firm] + 0.001 * n
        assert abs(share - est / n) < 1e-12
