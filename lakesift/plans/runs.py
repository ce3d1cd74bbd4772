"""Jobs built on the transform run: checks after a run, replays and the run schedule."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesift.functions.cleaning import parse_iso_date, trim_spaces
from lakesift.operators.curate import curate_records
from lakesift.operators.quality import ERROR, classify_labelled
from lakesift.plans.batch import NoRecordsError, run_batch, run_landed_batch, write_batch
from lakesift.sources.envelopes import envelope_records, parse_envelopes
from lakesift.sources.lake import (
    ensure_checkpoint_dir,
    partition_files,
    publish_views,
    read_curated,
    work_folder,
    write_curated,
    write_quarantine,
)
from lakesift.sources.landing import date_folder
from lakesift.sources.tables import landing_manifest, raw_payloads, recall_records
from lakesift.spec import RECALL_FEED, FeedSpec

DEFAULT_INGEST_DATE = "2024-01-01"

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType()),
        T.StructField("observed", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def run_checks(
    spark: SparkSession,
    payloads: DataFrame,
    summary_row: tuple[int, int, int],
    curated_view: str,
    quarantine_view: str,
) -> DataFrame:
    """One pass/fail row per post-run check; each observation is one aggregate."""
    raw, valid, invalid = summary_row
    counts = spark.createDataFrame(
        [
            ("raw_record_count", raw, raw > 0),
            ("counts_reconcile", raw - valid - invalid, raw - valid - invalid == 0),
        ],
        CHECK_SCHEMA,
    )
    usable = payloads.agg(F.count_if(F.octet_length("body") > 0).alias("observed")).select(
        F.lit("usable_raw_files").alias("check"), "observed", (F.col("observed") > 0).alias("passed")
    )
    curated = spark.table(curated_view)
    partitions = (
        curated.select("report_year", "report_month")
        .distinct()
        .agg(F.count(F.lit(1)).alias("observed"))
        .select(
            F.lit("curated_partitions").alias("check"),
            "observed",
            (F.col("observed") > 0).alias("passed"),
        )
    )
    curated_rows = curated.agg(F.count(F.lit(1)).alias("observed")).select(
        F.lit("curated_view_rows").alias("check"),
        "observed",
        (F.col("observed") == F.lit(valid)).alias("passed"),
    )
    quarantine_rows = spark.table(quarantine_view).agg(F.count(F.lit(1)).alias("observed")).select(
        F.lit("quarantine_view_rows").alias("check"),
        "observed",
        (F.col("observed") == F.lit(invalid)).alias("passed"),
    )
    return (
        usable.unionByName(counts)
        .unionByName(partitions)
        .unionByName(curated_rows)
        .unionByName(quarantine_rows)
    )


def post_run_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the transform over every raw payload, publish the views, then check the outcome."""
    payloads = raw_payloads(spark, tables_dir)
    folder = work_folder(spark, "checked-run")
    summary = run_landed_batch(spark, payloads, folder, DEFAULT_INGEST_DATE)
    curated_view, quarantine_view = publish_views(
        spark, f"{folder}/curated", f"{folder}/quarantine"
    )
    return run_checks(spark, payloads, summary.as_row(), curated_view, quarantine_view)


def rebuild_curated(
    spark: SparkSession, records: DataFrame, folder: str, ingest_date=DEFAULT_INGEST_DATE
) -> DataFrame:
    """Rebuild the curated table from a whole raw record history as one batch.

    Writes ``folder/curated`` (partitioned) and ``folder/quarantine`` beside
    it, and returns the curated table read back from its folders.
    """
    batch = curate_records(records, ingest_date, RECALL_FEED)
    write_batch(batch, f"{folder}/curated", f"{folder}/quarantine")
    return read_curated(spark, f"{folder}/curated")


def replay_raw_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the curated table from all raw records into a new location."""
    return rebuild_curated(spark, recall_records(spark, tables_dir), work_folder(spark, "replay"))


def curated_partition_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, files and bytes per year-month folder once all raw records are in the curated table."""
    folder = work_folder(spark, "replay")
    rebuild_curated(spark, recall_records(spark, tables_dir), folder)
    return partition_files(spark, f"{folder}/curated")


# -- the run schedule --------------------------------------------------------

SCHEDULE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("is_usable", T.BooleanType()),
        T.StructField("raw_record_count", T.LongType()),
        T.StructField("valid_record_count", T.LongType()),
        T.StructField("invalid_record_count", T.LongType()),
    ]
)


def run_date(manifest: DataFrame) -> F.Column:
    """A run's ingest date: its parameter when valid, else its path's date folder."""
    return F.coalesce(parse_iso_date(trim_spaces("ingest_date")), date_folder(F.col("expected_path")))


def _run_files(manifest: DataFrame, payloads: DataFrame) -> DataFrame:
    """Each manifest run with its file's body when the file exists and is non-empty."""
    files = payloads.select(F.col("file_path"), F.col("body"))
    joined = manifest.join(files, manifest["expected_path"] == files["file_path"], "left")
    usable = F.coalesce(F.octet_length(files["body"]) > 0, F.lit(False))
    return joined.select(
        manifest["run_id"],
        manifest["triggered_at"],
        manifest["ingest_date"],
        manifest["expected_path"],
        F.when(usable, files["body"]).alias("body"),
        usable.alias("is_usable"),
    )


def schedule_outcomes(
    manifest: DataFrame, payloads: DataFrame, spec: FeedSpec = RECALL_FEED
) -> tuple[DataFrame, DataFrame]:
    """Classify every usable run's file on its own, in one distributed pass.

    Returns (runs, labelled records). Records carry ``_run_id``
    and ``_run_order`` (triggered_at, run_id); deduplication spans only the
    run's own file because the run id is part of the key.
    """
    runs = _run_files(manifest, payloads).withColumn(
        "_run_order", F.struct("triggered_at", "run_id")
    ).withColumn("_run_date", run_date(manifest))
    usable = runs.where("is_usable")
    parsed = parse_envelopes(
        usable.select(
            F.col("expected_path").alias("file_path"),
            "body",
            F.col("run_id").alias("_run_id"),
            "_run_order",
            "_run_date",
        ),
        spec=spec,
        keep=("_run_id", "_run_order", "_run_date"),
    )
    raw = envelope_records(parsed, spec, keep=("_run_id", "_run_order", "_run_date"))
    # The ingest date differs per run, so it is stamped after curating.
    curated = curate_records(raw, DEFAULT_INGEST_DATE, spec, keep=("_run_id", "_run_order", "_run_date"))
    curated = curated.withColumn("ingest_date", F.col("_run_date")).drop("_run_date")
    per_run_spec = dataclasses.replace(spec, key=("_run_id", *spec.key))
    return runs, classify_labelled(curated, per_run_spec)


def run_counts(runs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per run: usable flag and raw, valid and invalid counts (null when not usable)."""
    counts = labelled.groupBy("_run_id").agg(
        F.count(F.lit(1)).alias("raw_record_count"),
        F.count_if(F.col(ERROR).isNull()).alias("valid_record_count"),
        F.count_if(F.col(ERROR).isNotNull()).alias("invalid_record_count"),
    )
    return runs.join(counts, runs["run_id"] == counts["_run_id"], "left").select(
        "run_id",
        "is_usable",
        *[
            F.when(F.col("is_usable"), F.coalesce(F.col(c), F.lit(0)).cast("bigint")).alias(c)
            for c in ("raw_record_count", "valid_record_count", "invalid_record_count")
        ],
    )


def final_tables(labelled: DataFrame, spec: FeedSpec = RECALL_FEED) -> tuple[DataFrame, DataFrame]:
    """The curated and quarantine rows left after writing every run in order.

    Writing runs in order with partition overwrite leaves, in each year-month
    partition, the valid rows of the last run that wrote to it; the
    quarantine holds the rejects of the last run that had records. The
    per-partition winners form a table bounded by the calendar (one row per
    year-month), not by the data, so it is safe to broadcast.
    """
    parts = list(spec.partition_columns)
    valid = labelled.where(F.col(ERROR).isNull())
    last_writer = valid.groupBy(*parts).agg(F.max("_run_order").alias("_last_run"))
    curated = valid.join(F.broadcast(last_writer), parts).where(
        F.col("_run_order") == F.col("_last_run")
    )
    last_run = labelled.agg(F.max("_run_order").alias("_last_run"))
    quarantine = (
        labelled.where(F.col(ERROR).isNotNull())
        .join(F.broadcast(last_run), F.col("_run_order") == F.col("_last_run"))
    )
    return curated.select(*spec.curated_columns), quarantine.select(*spec.quarantine_columns)


def run_schedule(
    spark: SparkSession,
    manifest: DataFrame,
    payloads: DataFrame,
    curated_path: str,
    quarantine_path: str,
    spec: FeedSpec = RECALL_FEED,
) -> DataFrame:
    """Run the landing check and transform for every landing run, in run order.

    Only runs whose file exists and is non-empty are transformed; a usable
    file without records makes its run fail without writing. The tables end
    exactly as if each run had been written in order (see
    :func:`final_tables`); they are computed and written in one pass rather
    than one job per run. Returns one row per run, checkpointed.
    """
    ensure_checkpoint_dir(spark)
    runs, labelled = schedule_outcomes(manifest, payloads, spec)
    labelled = labelled.checkpoint(eager=True)
    curated, quarantine = final_tables(labelled, spec)
    if not labelled.isEmpty():
        write_curated(curated, curated_path, spec)
        write_quarantine(quarantine, quarantine_path, spec)
    return run_counts(runs, labelled)


def scheduled_ingest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing run in order: landing check, then the transform of usable runs."""
    folder = work_folder(spark, "schedule")
    return run_schedule(
        spark,
        landing_manifest(spark, tables_dir),
        raw_payloads(spark, tables_dir),
        f"{folder}/curated",
        f"{folder}/quarantine",
    )
