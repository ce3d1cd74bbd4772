"""Late records on the stream. All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import time

from lakesift.sources import lake
from lakesift.spec import RECALL_FEED
from lakesift.streaming.records import cleaned_stream, late_report_windows, record_stream, run_to_table
from tests.test_history import raw

WEEK = dt.timedelta(7)


def week_of(day: dt.date) -> dt.date:
    """Weeks start on Thursdays, as the first day of the Unix calendar did."""
    return dt.date(1970, 1, 1) + ((day - dt.date(1970, 1, 1)) // WEEK) * WEEK


def test_weeks_count_until_the_watermark_passes_them(spark):
    check_weeks(spark, stops=False)


def test_late_records_are_the_same_if_the_stream_stops_after_each_file(spark):
    check_weeks(spark, stops=True)


def check_weeks(spark, stops):
    start = dt.date(2024, 1, 4)
    # Files land one after the other; each holds reports of its own month and some late ones.
    late = [0, 0, 20, 45, 10, 90, 0, 130]
    files = [[start + dt.timedelta(30 * i + k) for k in range(0, 28, 3)] + [start + dt.timedelta(late[i])] * 2 for i in range(8)]
    folder = lake.work_folder(spark, "test-late")

    def run():
        stream = late_report_windows(cleaned_stream(record_stream(spark, f"{folder}/landed", max_files_per_trigger=1)))
        return run_to_table(spark, stream, f"{folder}/out", f"{folder}/checkpoint", ["window_start"])

    for days in files:
        records = raw(spark, [("1", "D", f"{d:%Y%m%d}", None) for d in days])
        landed = records.selectExpr("source_file", "timestamp'2025-01-01 00:00:00' AS file_modified_at", *RECALL_FEED.raw_record_schema().names)
        landed.coalesce(1).write.mode("append").parquet(f"{folder}/landed")
        time.sleep(0.05)
        if stops:
            run()
    found = run()

    counts: dict = {}
    # The watermark takes effect one micro-batch after it was reached.
    dropped, newest, watermark, reached = 0, dt.date.min, dt.date.min, dt.date.min
    for days in files:
        for day in days:
            if week_of(day) + WEEK <= watermark:
                dropped += 1
            else:
                counts[week_of(day)] = counts.get(week_of(day), 0) + 1
        newest = max(newest, *days)
        watermark, reached = reached, newest - dt.timedelta(30)
    assert dropped >= 6
    assert {r.window_start.date(): r.record_count for r in found.collect()} == counts
