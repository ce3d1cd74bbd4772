"""Results do not depend on ANSI mode being on or off."""

from __future__ import annotations

from lakesift.plans import landing, profiles, records
from tests.compare import assert_same_rows, spark_rows

JOBS = (
    landing.scan_json_envelopes,
    landing.flatten_payload_records,
    records.classify_records,
    profiles.unparseable_date_values,
    landing.requested_limit_check,
)


def test_same_results_with_ansi_off(spark, odd_dir):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        on = [spark_rows(job(spark, odd_dir)) for job in JOBS]
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = [spark_rows(job(spark, odd_dir)) for job in JOBS]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    for a, b in zip(on, off):
        assert_same_rows(a, b)
