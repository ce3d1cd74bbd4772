"""Scalar cleaning functions on edge cases."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from lakesift.functions.cleaning import (
    clean_compact_date,
    firm_key,
    join_list,
    null_if_blank,
    truncate_text,
    utc_date,
)
from lakesift.operators.curate import curate_records
from lakesift.sources.tables import recall_records


def _one(spark, values, ddl, fn):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_null_if_blank_turns_sentinels_into_null(spark):
    got = _one(spark, ["", "  ", " N/A ", "null", "NULL", None], "string", null_if_blank)
    assert got == [None] * 6


def test_null_if_blank_keeps_other_values(spark):
    values = [" x ", "n/a", "Null", "None", "\ta", " a"]
    got = _one(spark, values, "string", null_if_blank)
    assert got == ["x", "n/a", "Null", "None", "\ta", " a"]


def test_join_list(spark):
    values = [None, [], ["a", None, "b"], [None], ["", "N/A", " x "]]
    got = _one(spark, values, "array<string>", join_list)
    assert got == [None, None, "a|b", "", "|N/A| x "]


def test_clean_compact_date(spark):
    good = _one(spark, ["20240229", " 20240229 "], "string", clean_compact_date)
    assert good == [dt.date(2024, 2, 29)] * 2
    bad = ["20230229", "2024011", "202401051", "2024-01-05", "20240105x", "N/A", "20240230", "２0240101"]
    assert _one(spark, bad, "string", clean_compact_date) == [None] * len(bad)


def test_truncate_text_counts_code_points(spark):
    values = ["a" * 199, "b" * 200, "c" * 201, None, "\U0001f600" * 201]
    got = _one(spark, values, "string", lambda c: F.char_length(truncate_text(c, 200)))
    assert got == [199, 200, 200, None, 200]


def test_firm_key_merges_case_spacing_and_composition(spark):
    # Made-up firm names: composed and decomposed accents, tabs, no-break spaces.
    values = ["Café Labs Inc", "CAFÉ  labs\tinc", " café Labs Inc "]
    got = _one(spark, values, "string", firm_key)
    assert got == ["café labs inc"] * 3


def test_utc_date_ignores_session_time_zone(spark):
    ts = dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    assert df.select(utc_date("t")).first()[0] == dt.date(2024, 1, 1)


def test_cleaning_is_small_enough_for_the_jvm_to_compile(spark, sf0001, capsys):
    curate_records(recall_records(spark, sf0001), "2024-01-01").explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM only interprets methods of more bytes


def test_eight_digit_sentinels_are_no_dates(spark):
    got = _one(spark, ["19000101", " 20200102 "], "string", lambda c: clean_compact_date(c, ("", "19000101")))
    assert got == [None, dt.date(2020, 1, 2)]
