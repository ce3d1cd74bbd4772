"""Unnested records against the parsed files, and the checks after a run against the tables' rows."""

from __future__ import annotations

import json

from lakesift.operators.quality import classify
from lakesift.plans.landing import flatten_payloads
from lakesift.plans.runs import post_run_checks
from lakesift.plans.steps import unnest_records
from lakesift.sources.tables import raw_payloads
from tests.payload_model import TEXT_FIELDS, parse_file


def test_unnested_records_are_those_of_the_files(spark, sf0001):
    expected = []
    for file in raw_payloads(spark, sf0001).collect():
        body = bytes(file.body)
        if parse_file(body)["parse_status"] != "ok":
            continue
        for record in json.loads(body.removeprefix(b"\xef\xbb\xbf"))["results"]:
            if record is not None:
                found = [record.get(f) if isinstance(record, dict) else None for f in TEXT_FIELDS]
                expected.append((file.file_path, *[None if isinstance(v, (list, dict, bool)) or v is None else str(v) for v in found]))
    rows = unnest_records(spark, sf0001).select("source_file", *TEXT_FIELDS).collect()
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, expected))


def test_checks_report_what_the_run_left(spark, sf0001):
    payloads = raw_payloads(spark, sf0001)
    valid, rejected = (part.select("report_year", "report_month").collect() for part in classify(flatten_payloads(payloads)))
    checks = {r.check: (r.observed, r.passed) for r in post_run_checks(spark, sf0001).collect()}
    assert checks == {
        "usable_raw_files": (sum(len(r.body) > 0 for r in payloads.select("body").collect()), True),
        "raw_record_count": (len(valid) + len(rejected), True),
        "counts_reconcile": (0, True),
        "curated_partitions": (len(set(valid)), True),
        "curated_view_rows": (len(valid), True),
        "quarantine_view_rows": (len(rejected), True),
    }
