"""Landing jobs checked against plain-Python models and exact round trips."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import duckdb
import pytest

from lakesift.plans import landing
from tests.compare import assert_same_rows, norm, spark_rows
from tests.payload_model import parse_file


def _payloads(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(
        f"SELECT file_path, run_id, ingest_date, landed_at, body "
        f"FROM read_parquet('{tables_dir}/raw_payloads.parquet')"
    ).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_scan_json_envelopes_matches_python_parser(spark, data_root, folder):
    tables_dir = str(data_root / folder)
    expected = []
    for path, _run, _day, _at, body in _payloads(tables_dir):
        o = parse_file(bytes(body))
        expected.append((path, o["parse_status"], o["record_count"], o["null_element_count"],
                         o["shape_error_count"]))
    actual = spark_rows(landing.scan_json_envelopes(spark, tables_dir))
    assert_same_rows(actual, expected)


def test_payload_volume_by_month_matches_python(spark, data_root):
    tables_dir = str(data_root / "sf0.1")
    acc = defaultdict(lambda: [0, 0, 0, 0])
    for _path, _run, _day, landed_at, body in _payloads(tables_dir):
        ts = norm(landed_at)
        a = acc[(ts.year, ts.month)]
        a[0] += 1
        a[1] += len(body)
        a[2] += len(body) == 0
        a[3] += parse_file(bytes(body))["record_count"]
    expected = [(y, m, *v) for (y, m), v in acc.items()]
    assert_same_rows(spark_rows(landing.payload_volume_by_month(spark, tables_dir)), expected)


def test_run_history_matches_python(spark, data_root):
    tables_dir = str(data_root / "sf0.1")
    files = {p: bytes(b) for p, _r, _d, _a, b in _payloads(tables_dir)}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    runs = con.execute(
        f"SELECT run_id, triggered_at, ingest_date, expected_path "
        f"FROM read_parquet('{tables_dir}/landing_manifest.parquet')"
    ).fetchall()
    expected = []
    for run_id, at, day, path in runs:
        body = files.get(path)
        if body is None:
            expected.append((run_id, norm(at), day, False, None, None, None))
        else:
            o = parse_file(body)
            expected.append((run_id, norm(at), day, True, len(body), o["parse_status"], o["record_count"]))
    assert_same_rows(spark_rows(landing.run_history(spark, tables_dir)), expected)


def test_land_raw_payloads_round_trip(spark, data_root, tmp_path):
    tables_dir = str(data_root / "odd")
    root = str(tmp_path / "landing")
    manifest = landing.land_raw_payloads_to(spark.read.parquet(f"{tables_dir}/raw_payloads.parquet"), root)
    rows = spark_rows(manifest)
    payloads = {p.removeprefix("lake://landing/"): bytes(b) for p, _r, _d, _a, b in _payloads(tables_dir)}
    assert sorted(r[0] for r in rows) == sorted(payloads)
    for rel, size in rows:
        with open(os.path.join(root, rel), "rb") as fh:
            data = fh.read()
        assert data == payloads[rel]
        assert size == len(data)
    # Landing the same rows again leaves identical files.
    landing.land_raw_payloads_to(spark.read.parquet(f"{tables_dir}/raw_payloads.parquet"), root).count()
    for rel in payloads:
        with open(os.path.join(root, rel), "rb") as fh:
            assert fh.read() == payloads[rel]
    leftovers = [f for _d, _s, fs in os.walk(root) for f in fs if f.endswith(".landing")]
    assert leftovers == []


def test_land_raw_payloads_writes_zero_byte_files(spark, tmp_path):
    df = spark.createDataFrame(
        [("lake://landing/raw/x/ingest_date=2024-01-02/e_1.json", bytearray(b"")),
         ("lake://landing/raw/x/ingest_date=2024-01-02/e_2.json", bytearray(b"\xef\xbb\xbf{}"))],
        "file_path string, body binary",
    )
    root = str(tmp_path / "z")
    rows = sorted(spark_rows(landing.land_raw_payloads_to(df, root)))
    assert rows == [("raw/x/ingest_date=2024-01-02/e_1.json", 0), ("raw/x/ingest_date=2024-01-02/e_2.json", 5)]
    assert os.path.getsize(os.path.join(root, rows[0][0])) == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_flatten_payload_records_matches_python(spark, data_root, folder):
    from tests.payload_model import flatten_file

    tables_dir = str(data_root / folder)
    day = dt.date(2024, 1, 1)
    expected = [r for p, _r, _d, _a, b in _payloads(tables_dir) for r in flatten_file(p, bytes(b), day)]
    actual = spark_rows(landing.flatten_payload_records(spark, tables_dir))
    assert_same_rows(actual, expected)


def _kind_class(v) -> str:
    if isinstance(v, bool):
        return "BOOLEAN"
    if isinstance(v, dict):
        return "OBJECT"
    if isinstance(v, list):
        return "ARRAY"
    if isinstance(v, str):
        return "STRING"
    return "NUMBER"


def _model_field_errors(payloads) -> list[tuple]:
    """Brute force: walk every parseable file's records in Python."""
    from tests.payload_model import LIST_FIELDS, TEXT_FIELDS, parse_file

    counts, files = defaultdict(int), defaultdict(set)

    def add(field, value, path):
        counts[(field, _kind_class(value))] += 1
        files[(field, _kind_class(value))].add(path)

    for path, body in payloads:
        if parse_file(body)["parse_status"] != "ok":
            continue
        text = body[3:] if body.startswith(b"\xef\xbb\xbf") else body
        for rec in json.loads(text.decode("utf-8"))["results"]:
            if not isinstance(rec, dict):
                continue
            for f in TEXT_FIELDS:
                v = rec.get(f)
                if isinstance(v, (bool, dict, list)):
                    add(f, v, path)
            ids = rec.get("product_ids")
            if ids is not None and not isinstance(ids, dict):
                add("product_ids", ids, path)
            elif isinstance(ids, dict):
                for f in LIST_FIELDS:
                    v = ids.get(f)
                    if v is not None and not isinstance(v, list):
                        add(f"product_ids.{f}", v, path)
    return sorted((k[0], k[1], n, len(files[k])) for k, n in counts.items())


def _spark_field_errors(df) -> list[tuple]:
    numeric = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")
    merged = defaultdict(lambda: [0, 0])
    for r in df.collect():
        kind = "NUMBER" if r.found_kind in numeric else r.found_kind
        merged[(r.field, kind)][0] += r.dropped_count
        merged[(r.field, kind)][1] += r.file_count
    return sorted((k[0], k[1], v[0], v[1]) for k, v in merged.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_field_shape_errors_match_python_walk(spark, data_root, folder):
    tables_dir = str(data_root / folder)
    payloads = [(path, bytes(body)) for path, _run, _day, _at, body in _payloads(tables_dir)]
    expected = _model_field_errors(payloads)
    assert _spark_field_errors(landing.flatten_field_shape_errors(spark, tables_dir)) == expected
