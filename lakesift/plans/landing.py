"""Jobs over the landing step: raw files, the run log, and what they hold.

The run log (``landing_manifest``) says where each landing run meant to
write; ``raw_payloads`` holds the files that actually landed. These jobs
land the bytes, audit them against the log, and profile what the files
carry. Joins between the two are equi-joins on the file path and are left
to Spark's adaptive planner: both sides grow with the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesift.functions.cleaning import parse_iso_date, trim_spaces, utc_date
from lakesift.operators.curate import curate_records
from lakesift.sources.envelopes import (
    envelope_records,
    fetch_totals,
    field_inventory,
    field_shape_errors,
    file_outcomes,
    parse_envelopes,
)
from lakesift.sources.lake import work_folder
from lakesift.sources.landing import audit_files, date_folder, land_payloads, relative_to
from lakesift.sources.tables import landing_manifest, raw_payloads

# Prefix of raw file paths; what follows it is the path under the landing root.
LANDING_PREFIX = "lake://landing/"
DEFAULT_INGEST_DATE = "2024-01-01"


def land_raw_payloads_to(payloads: DataFrame, root: str) -> DataFrame:
    """Write every payload under ``root`` at its dated raw path; return the manifest."""
    files = payloads.select(
        relative_to(F.col("file_path"), LANDING_PREFIX).alias("relative_path"), "body"
    )
    return land_payloads(files, root)


def land_raw_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each payload byte for byte under a fresh landing root; list what was written."""
    root = work_folder(spark, "landing")
    return land_raw_payloads_to(raw_payloads(spark, tables_dir), root)


def audit_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing run: whether its expected file exists, its size, and whether it is usable."""
    return audit_files(landing_manifest(spark, tables_dir), raw_payloads(spark, tables_dir))


def parsed_payloads(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    return parse_envelopes(raw_payloads(spark, tables_dir), keep=keep)


def scan_json_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: parse outcome, records, null elements and shape errors."""
    return file_outcomes(parsed_payloads(spark, tables_dir)).select(
        "file_path", "parse_status", "record_count", "null_element_count", "shape_error_count"
    )


def flatten_field_shape_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record field and JSON kind: values dropped for the wrong kind, so feed owners see what breaks."""
    return field_shape_errors(parsed_payloads(spark, tables_dir))


def flatten_payloads(payloads: DataFrame, ingest_date=DEFAULT_INGEST_DATE) -> DataFrame:
    """Cleaned, typed record rows of every parseable payload, with file lineage."""
    return curate_records(envelope_records(parse_envelopes(payloads)), ingest_date)


def flatten_payload_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every parseable landed file, cleaned into the 25 curated columns."""
    return flatten_payloads(raw_payloads(spark, tables_dir))


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per landing run: its file's existence, size, parse outcome and record count."""
    manifest = landing_manifest(spark, tables_dir)
    outcomes = parsed_payloads(spark, tables_dir).select(
        F.col("file_path").alias("_path"), "size_bytes", "parse_status", "record_count"
    )
    joined = manifest.join(outcomes, manifest["expected_path"] == outcomes["_path"], "left")
    exists = F.col("_path").isNotNull()
    return joined.select(
        "run_id",
        "triggered_at",
        "ingest_date",
        exists.alias("exists"),
        "size_bytes",
        "parse_status",
        "record_count",
    )


def orphan_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed raw files that no landing run expected."""
    payloads = raw_payloads(spark, tables_dir)
    expected = landing_manifest(spark, tables_dir).select(F.col("expected_path"))
    orphans = payloads.join(expected, payloads["file_path"] == expected["expected_path"], "left_anti")
    return orphans.select(
        "file_path",
        "run_id",
        "landed_at",
        F.octet_length("body").cast("bigint").alias("size_bytes"),
    )


def ingest_date_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing runs whose date parameter is invalid or disagrees with their path's date folder."""
    manifest = landing_manifest(spark, tables_dir)
    param = parse_iso_date(trim_spaces("ingest_date"))
    path_date = date_folder(F.col("expected_path"))
    reason = F.when(param.isNull(), F.lit("invalid_parameter")).when(
        ~param.eqNullSafe(path_date), F.lit("date_mismatch")
    )
    return (
        manifest.select(
            "run_id",
            "ingest_date",
            path_date.alias("path_date"),
            "triggered_at",
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def requested_limit_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's requested record limit, parsed as a 32-bit integer, and whether it is usable."""
    manifest = landing_manifest(spark, tables_dir)
    text = trim_spaces("requested_limit")
    value = F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int"))
    return manifest.select(
        "run_id",
        "requested_limit",
        value.alias("limit_value"),
        F.coalesce(value >= 1, F.lit(False)).alias("is_valid"),
    )


def landing_gap_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days between the first and last landing day on which no usable file landed.

    The day range is bounded by the calendar span, not by the data volume,
    so it is generated from one aggregate row.
    """
    manifest = landing_manifest(spark, tables_dir)
    payloads = raw_payloads(spark, tables_dir)
    folder_days = manifest.select(date_folder(F.col("expected_path")).alias("d")).unionByName(
        payloads.select(date_folder(F.col("file_path")).alias("d"))
    )
    days = folder_days.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    covered = (
        payloads.where(F.octet_length("body") > 0)
        .select(parse_iso_date(F.col("ingest_date")).alias("day"))
        .where(F.col("day").isNotNull())
        .distinct()
    )
    expected = (
        manifest.select(date_folder(F.col("expected_path")).alias("day"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("runs_expected"))
    )
    gaps = days.join(covered, "day", "left_anti")
    return gaps.join(expected, "day", "left").select(
        "day", F.coalesce("runs_expected", F.lit(0)).cast("bigint").alias("runs_expected")
    )


def payload_volume_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC landing month: files, bytes, empty files and records carried."""
    outcomes = parsed_payloads(spark, tables_dir, keep=("landed_at",)).drop("records")
    day = utc_date(F.col("landed_at"))
    return (
        outcomes.groupBy(F.year(day).alias("landing_year"), F.month(day).alias("landing_month"))
        .agg(
            F.count(F.lit(1)).alias("file_count"),
            F.sum("size_bytes").cast("bigint").alias("total_bytes"),
            F.count_if(F.col("size_bytes") == 0).alias("empty_file_count"),
            F.sum("record_count").cast("bigint").alias("record_count"),
        )
    )


def feed_schema_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field the landed files carry, its kinds and since when, to notice what the transform would drop."""
    return field_inventory(raw_payloads(spark, tables_dir))


def fetch_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file, how many records the source had for its request and how many were left behind."""
    return fetch_totals(raw_payloads(spark, tables_dir))
