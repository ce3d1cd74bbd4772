"""The transform's individual steps exposed as jobs, for inspection and testing.

Each job runs one step over the whole record or landing tables, so a data
team can look at what that step alone produces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesift.functions.cleaning import parse_iso_date, trim_spaces
from lakesift.operators.quality import ERROR, classify, valid_rows, validate, version_order
from lakesift.plans.records import cleaned_records, identified_records
from lakesift.sources.envelopes import envelope_records, parse_envelopes
from lakesift.sources.landing import audit_files
from lakesift.sources.tables import landing_manifest, raw_payloads
from lakesift.spec import RECALL_FEED

# Raw zone layout: feed folder, then one dated folder per day, then
# '<file prefix>_<run id>.json'.
RAW_FEED_FOLDER = "lake://landing/raw/drug_enforcement"
RAW_FILE_PREFIX = "enforcement"


def unnest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw record row per non-null element of every landed file's results."""
    return envelope_records(parse_envelopes(raw_payloads(spark, tables_dir)))


def validate_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned records labelled with their first failing rule (null when all pass)."""
    return validate(cleaned_records(spark, tables_dir))


def rank_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-passing records numbered per key in version order (1 is the newest).

    A key with many versions is split into range segments and ranked piece
    by piece (see :func:`rank_within_key`); the classification itself never
    needs the full ranking (see ``keep_latest``).
    """
    from lakesift.operators.ordering import rank_within_key

    passing = validate(cleaned_records(spark, tables_dir)).where(F.col(ERROR).isNull()).drop(ERROR)
    return rank_within_key(
        passing, list(RECALL_FEED.key), version_order(passing.columns), rank_col="record_rank"
    )


def keep_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid rows: the newest version of every key among rule-passing records."""
    return valid_rows(cleaned_records(spark, tables_dir))


def tag_superseded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every superseded version, exact repeats included, labelled as a duplicate."""
    _, quarantine = classify(identified_records(spark, tables_dir))
    return quarantine.where(F.col(ERROR) == RECALL_FEED.duplicate_label)


def union_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule failures and superseded versions together: the quarantine of a batch."""
    _, quarantine = classify(identified_records(spark, tables_dir))
    return quarantine


def gate_usable_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing runs whose expected file exists and is not empty."""
    audit = audit_files(landing_manifest(spark, tables_dir), raw_payloads(spark, tables_dir))
    return audit.where(F.col("is_usable"))


def raw_path(day, run_id, feed_folder: str = RAW_FEED_FOLDER, prefix: str = RAW_FILE_PREFIX):
    """``<feed folder>/ingest_date=<yyyy-MM-dd>/<prefix>_<run id>.json``; null without a date."""
    return F.concat(
        F.lit(f"{feed_folder}/ingest_date="),
        F.date_format(day, "yyyy-MM-dd"),
        F.lit(f"/{prefix}_"),
        run_id,
        F.lit(".json"),
    )


def build_raw_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing run: the raw path built from its date parameter and run id, and
    whether it equals the path the run actually expected."""
    manifest = landing_manifest(spark, tables_dir)
    built = raw_path(parse_iso_date(trim_spaces("ingest_date")), F.col("run_id"))
    return manifest.select(
        "run_id",
        "ingest_date",
        built.alias("built_path"),
        "expected_path",
        F.coalesce(built == F.col("expected_path"), F.lit(False)).alias("matches_expected"),
    )
