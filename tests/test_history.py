"""Version history against a replay landing by landing, record repair, and lot lookups. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from lakesift.plans.history import lot_index, rebuild_repaired, version_periods
from lakesift.sources import lake
from lakesift.spec import RECALL_FEED
from tests.compare import assert_same_rows, spark_rows

START = dt.datetime(2024, 1, 1)


def curated(rows: list[dict], spark, *more: str):
    names = [*RECALL_FEED.curated_columns, *(m.split()[0] for m in more)]
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in RECALL_FEED.curated_schema()), *more])
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def replayed(rows: list[dict]) -> list[tuple]:
    """(event, report date, file, from, to) of each current version, found by going through all landings in order."""
    periods: list[list] = []
    for event in {r["event_id"] for r in rows}:
        own = [r for r in rows if r["event_id"] == event]
        last = None
        for moment in sorted({r["file_modified_at"] for r in own}):
            known = [r for r in own if r["file_modified_at"] <= moment]
            best = max(known, key=lambda r: (r["report_date"], r["source_file"]))
            version = (event, best["report_date"], best["source_file"])
            if version != last:
                if last:
                    periods[-1][-1] = moment
                periods.append([*version, moment, None])
                last = version
    return [tuple(p) for p in periods]


def test_history_equals_a_replay_with_a_hot_key(spark):
    rng = random.Random(4)
    rows = [
        {
            "event_id": rng.choice(["hot"] * 8 + ["a", "b"]),
            "recall_number": "D-1",
            "report_date": START.date() + dt.timedelta(rng.randrange(60) + i // 3),
            "source_file": rng.choice("xyz"),
            "file_modified_at": START + dt.timedelta(hours=i // 2),
        }
        for i in range(1200)
    ]
    rows += rows[::7]
    cleaned = curated(rows, spark, "file_modified_at timestamp").repartition(5)
    found = version_periods(cleaned, segments=6).select("event_id", "report_date", "source_file", "valid_from", "valid_to")
    expected = replayed(rows)
    assert len(expected) > 100
    assert_same_rows(spark_rows(found), expected)


def raw(spark, rows: list[tuple]):
    """Raw records with (event id, recall number, report date, status)."""
    given = spark.createDataFrame(rows, "event_id string, recall_number string, report_date string, status string")
    schema = RECALL_FEED.raw_record_schema()
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema if f.name not in given.columns]
    return given.select("*", *missing, F.lit("file").alias("source_file"))


def test_repair_needs_a_single_donor_and_a_real_date(spark):
    records = raw(
        spark,
        [
            ("1", "one donor", "20240101", "old"),
            (None, "one donor", " 2024-02-03 ", "needs both"),
            ("2", "two donors", "20240101", "first"),
            ("3", "two donors", "20240101", "second"),
            (" ", "two donors", "20240105", "unclear"),
            (None, "no donor", "20240101", "alone"),
            ("4", None, "20240101", "no number"),
            ("5", "bad date", "2023-02-30", "bad"),
            ("6", "iso", "2023-02-28", "iso"),
        ],
    )
    folder = lake.work_folder(spark, "test-repair")
    valid = {r.recall_number + r.event_id: r for r in rebuild_repaired(spark, records, folder).collect()}
    assert {k: r.status for k, r in valid.items()} == {
        "one donor1": "needs both", "two donors2": "first", "two donors3": "second", "iso6": "iso"
    }
    assert (valid["one donor1"].report_year, valid["one donor1"].report_month) == (2024, 2)
    left = {r.status: r.validation_error for r in lake.read_quarantine(spark, f"{folder}/quarantine").collect()}
    assert left == {
        "old": "duplicate_event_recall",
        "unclear": "missing_event_id",
        "alone": "missing_event_id",
        "no number": "missing_recall_number",
        "bad": "invalid_report_date",
    }


def test_lots_of_all_versions_lead_to_the_current_recall(spark):
    def row(event, day, firm, lots):
        return {"event_id": event, "recall_number": "D", "report_date": START.date() + dt.timedelta(day), "recalling_firm": firm, "code_info": lots}

    rows = [row("1", 0, "old", "Lot #A1, Lot #A1; lot #no; Lot #"), row("1", 1, "new", "Lot #b-2."), row("2", 0, "other", "Lot #A1")]
    found = lot_index(curated([*rows, row("3", 0, "none", None)], spark, "code_info string"))
    assert sorted((r.lot_number, r.event_id, r.recalling_firm) for r in found.collect()) == [
        ("A1", "1", "new"), ("A1", "2", "other"), ("b-2", "1", "new")
    ]
