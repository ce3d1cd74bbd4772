"""A key holding most rows, with many versions and a large group of exact copies."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from lakesift.operators.quality import classify, classify_labelled
from lakesift.spec import RECALL_FEED

COLS = RECALL_FEED.curated_columns


def _row(eid, rn, day, ccd, src, status):
    d = dt.date(2020, 1, 1) + dt.timedelta(days=day)
    values = {c: None for c in COLS}
    values.update(event_id=eid, recall_number=rn, report_date=d, source_file=src, status=status,
                  center_classification_date=None if ccd is None else dt.date(2019, 1, 1) + dt.timedelta(days=ccd),
                  ingest_date=dt.date(2024, 1, 1), report_year=d.year, report_month=d.month)
    return tuple(values[c] for c in COLS)


def _expected_winner(rows):
    # Version order: report date, then classification date (nulls last), then file, all newest
    # first; the remaining columns break ties but these rows differ in the first three.
    def key(r):
        v = dict(zip(COLS, r))
        ccd = v["center_classification_date"]
        return (v["report_date"], ccd is not None, ccd or dt.date.min, v["source_file"])

    return max(rows, key=key)


def test_hot_key_classification(spark):
    hot = [_row("75301", "D-1", i % 200, i % 7 if i % 5 else None, f"f{i % 13}", "Ongoing") for i in range(2500)]
    copies = [_row("75301", "D-1", 199, 6, "f12", "Ongoing")] * 1500
    cold = [_row(str(k), "D-9", k % 30, k % 3, "g", "Completed") for k in range(300)]
    rows = hot + copies + cold
    df = spark.createDataFrame(rows, RECALL_FEED.curated_schema()).repartition(16)
    out = classify_labelled(df)
    labelled = Counter((r.event_id, r.validation_error) for r in out.select("event_id", "validation_error").collect())
    assert labelled[("75301", None)] == 1
    assert labelled[("75301", "duplicate_event_recall")] == len(hot) + len(copies) - 1
    assert sum(n for (e, err), n in labelled.items() if e != "75301" and err is None) == 300
    winner = out.where("event_id = '75301' AND validation_error IS NULL").select(*COLS).first()
    assert tuple(winner) == _expected_winner(hot + copies)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2


def test_large_copy_groups_keep_every_row(spark):
    from lakesift.operators.quality import classify

    many = 4099

    winner = _row("E1", "R1", 30, 5, "f2", "Ongoing")
    older = _row("E1", "R1", 10, None, "f1", "Ongoing")
    no_key = _row(None, "R2", 3, None, "f1", "Ongoing")
    other = _row("E2", "R3", 4, None, "f3", None)
    # Thousands of exact copies of the winner and of an older version, plus a failure.
    rows = [winner] * (2 * many + 3) + [older] * (many + 1) + [no_key] * 5 + [other]
    df = spark.createDataFrame(rows, RECALL_FEED.curated_schema())
    got = Counter(tuple(r) for r in classify_labelled(df).collect())
    valid, quarantine = classify(df)
    expected = Counter(tuple(r) + (None,) for r in valid.collect())
    expected.update(tuple(r) for r in quarantine.collect())
    assert got == expected
    assert sum(got.values()) == len(rows)
    assert got[winner + (None,)] == 1
    assert got[winner + (RECALL_FEED.duplicate_label,)] == 2 * many + 2
    assert got[older + (RECALL_FEED.duplicate_label,)] == many + 1
    assert got[other + (None,)] == 1


def test_both_tables_rank_the_versions_once(spark):
    """The quarantine is told from the stored winners, so versions aren't ranked and shuffled again for it."""
    rows = [_row("E1", "D-1", day, None, f"f{day}.json", "Ongoing") for day in (1, 2, 3)]
    valid, quarantine = classify(spark.createDataFrame(rows, RECALL_FEED.curated_schema()))
    for table in (valid, quarantine):
        assert "Window" not in table._jdf.queryExecution().executedPlan().toString()
    assert [r.source_file for r in valid.collect()] == ["f3.json"]
    assert sorted(r.source_file for r in quarantine.collect()) == ["f1.json", "f2.json"]


def test_many_winners_do_not_make_the_rejects_shuffle(spark):
    schema = RECALL_FEED.curated_schema()
    values = {"event_id": "CAST(id DIV 2 AS STRING)", "recall_number": "'D-1'", "source_file": "CAST(id % 2 AS STRING)",
              "report_date": "DATE'2020-01-01'", "ingest_date": "DATE'2024-01-01'", "report_year": "2020", "report_month": "1"}
    n = 80_000  # more than two bitmaps hold
    rows = spark.range(0, n, 1, 1).selectExpr(*[f"CAST({values.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # less than the winners' ids take
    try:
        _, rejects = classify(rows)
        plan = rejects._jdf.queryExecution().executedPlan().toString()
        found = rejects.agg({"*": "count", "source_file": "max", "validation_error": "min"}).first()
        keys = rejects.select("event_id").distinct().count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning" not in plan
    assert sorted(map(str, found)) == sorted([str(n // 2), "0", "duplicate_event_recall"])
    assert keys == n // 2
