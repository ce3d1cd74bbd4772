"""The one-pass schedule leaves the same tables as running each landing run in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesift.plans import runs
from lakesift.plans.batch import NoRecordsError, land_batch_folder, run_batch
from lakesift.sources import lake, tables
from lakesift.spec import RECALL_FEED, FeedSpec
from tests.compare import assert_same_rows, spark_rows


def run_schedule_in_order(
    spark: SparkSession,
    manifest: DataFrame,
    payloads: DataFrame,
    folder: str,
    spec: FeedSpec = RECALL_FEED,
) -> DataFrame:
    """The same schedule run literally: one transform job per usable run, in order."""
    landed = (
        runs._run_files(manifest, payloads)
        .select("run_id", "triggered_at", "ingest_date", "expected_path", "is_usable",
                runs.run_date(manifest).alias("_run_date"))
        .orderBy("triggered_at", "run_id")
        .collect()
    )
    rows = []
    for r in landed:
        if not r["is_usable"]:
            rows.append((r["run_id"], False, None, None, None))
            continue
        one = payloads.where(F.col("file_path") == F.lit(r["expected_path"]))
        run_folder = f"{folder}/runs/{r['run_id']}"
        land_batch_folder(one, f"{run_folder}/input")
        try:
            s = run_batch(
                spark, f"{run_folder}/input", f"{folder}/curated", f"{folder}/quarantine",
                r["_run_date"].isoformat(), spec,
            )
            rows.append((r["run_id"], True, *s.as_row()))
        except NoRecordsError:
            rows.append((r["run_id"], True, 0, 0, 0))
    return spark.createDataFrame(rows, runs.SCHEDULE_SCHEMA)


def test_one_pass_schedule_equals_runs_in_order(spark, odd_dir):
    manifest = tables.landing_manifest(spark, odd_dir)
    payloads = tables.raw_payloads(spark, odd_dir)
    a = lake.work_folder(spark, "schedule-a")
    b = lake.work_folder(spark, "schedule-b")
    one_pass = runs.run_schedule(spark, manifest, payloads, f"{a}/curated", f"{a}/quarantine")
    in_order = run_schedule_in_order(spark, manifest, payloads, b)
    assert_same_rows(spark_rows(one_pass), spark_rows(in_order))
    # The literal run reads landed copies, so compare files by name.
    name = F.element_at(F.split("source_file", "/"), -1)
    for read in (lake.read_curated, lake.read_quarantine):
        x = read(spark, f"{a}/{'curated' if read is lake.read_curated else 'quarantine'}")
        y = read(spark, f"{b}/{'curated' if read is lake.read_curated else 'quarantine'}")
        assert_same_rows(
            spark_rows(x.withColumn("source_file", name)), spark_rows(y.withColumn("source_file", name))
        )
    usable = {r.run_id: r.is_usable for r in one_pass.collect()}
    assert False in usable.values() and True in usable.values()
