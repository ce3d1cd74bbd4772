"""Loaded records against landed files, and the inventory of the files' fields, both against plain Python."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from lakesift.plans.landing import feed_schema_inventory
from lakesift.plans.reconcile import COMPARED, compare_loads, missing_records, reconcile_into, reconcile_loaded_records
from lakesift.sources.tables import loaded_records, raw_payloads
from tests.compare import assert_same_rows, spark_rows
from tests.payload_model import _date, _text, flatten_file, parse_file


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconciliation_equals_multiset_differences(spark, data_root, folder):
    tables = str(data_root / folder)
    landed, loaded = defaultdict(Counter), defaultdict(Counter)
    for r in raw_payloads(spark, tables).collect():
        landed[r.file_path].update(row[:16] for row in flatten_file(r.file_path, r.body, None))
    for r in loaded_records(spark, tables).collect():
        loaded[r.source_file][(*(_text(r[f]) for f in COMPARED[:12]), *(_date(r[f]) for f in COMPARED[12:]))] += 1
    expected = [
        (path, a.total(), b.total(), (a & b).total(), (a - b).total(), (b - a).total())
        for path in {*landed, *loaded}
        for a, b in [(landed[path], loaded[path])]
    ]
    assert_same_rows(spark_rows(reconcile_loaded_records(spark, tables)), expected)


def test_missing_copies_are_written_to_load_again(spark, tmp_path):
    """All records are made up for the test."""
    records = [{"event_id": "1"}, {"event_id": "1"}, {"event_id": " 1 "}, {"event_id": "2", "status": "Ongoing"}, {}]
    bodies = [("a", json.dumps({"results": records}).encode()), ("b", b"")]
    payloads = spark.createDataFrame(bodies, "file_path string, body binary")
    rows = [(path, key, *[None] * 15) for path, key in [("a", "1 "), ("a", None), ("a", None), ("c", "1")]]
    loaded = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ("source_file", *COMPARED)))
    folder = str(tmp_path / "again")
    report = reconcile_into(payloads, loaded, folder)
    assert_same_rows(spark_rows(report), [("a", 5, 3, 2, 3, 1), ("b", 0, 0, 0, 0, 0), ("c", 0, 1, 0, 0, 1)])
    again = spark.read.parquet(folder)
    assert sorted((r.file_path, r.event_id, r.status) for r in again.collect()) == [("a", "1", None), ("a", "1", None), ("a", "2", "Ongoing")]
    assert missing_records(compare_loads(loaded, loaded)).isEmpty()


def kinds(value, path=""):
    """(path, kind) of a value and of all inside it."""
    names = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}
    yield path, names[type(value)]
    inner = value.items() if isinstance(value, dict) else ((None, v) for v in value) if isinstance(value, list) else ()
    for name, v in inner:
        yield from kinds(v, f"{path}[]" if name is None else f"{path}.{name}" if path else name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_field_inventory(spark, data_root, folder):
    tables = str(data_root / folder)
    found = defaultdict(list)
    for r in raw_payloads(spark, tables).collect():
        if parse_file(r.body or b"")["parse_status"] in ("ok", "no_results"):
            for key, n in Counter(kinds(json.loads(r.body.decode("utf-8-sig")))).items():
                found[key].append((n, r.landed_at))
    expected = []
    for key, own in found.items():
        landed = [t for _, t in own if t]
        expected.append((*key, sum(n for n, _ in own), len(own), min(landed, default=None), max(landed, default=None)))
    assert_same_rows(spark_rows(feed_schema_inventory(spark, tables)), expected)
