"""Jobs over every version of a recall: its past, its repair, and the lots it names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesift.functions.cleaning import parse_iso_date, trim_spaces
from lakesift.operators.curate import curate_records
from lakesift.operators.ordering import least_before
from lakesift.operators.quality import latest_versions, rule_label, version_order
from lakesift.plans.batch import write_batch
from lakesift.plans.records import DEFAULT_INGEST_DATE, cleaned_records
from lakesift.sources.lake import read_curated, stored, work_folder
from lakesift.sources.tables import recall_records
from lakesift.spec import RECALL_FEED, FeedSpec

LANDED = "file_modified_at"


def version_periods(
    cleaned: DataFrame, landed_col: str = LANDED, spec: FeedSpec = RECALL_FEED, segments: int | None = None
) -> DataFrame:
    """Each version that was once its key's current one, with the period ``valid_from`` to ``valid_to``.

    A version is known from the landing of its file on. It stays current
    until the first better one lands, which is the earliest landing among all better
    versions; if that was no later than its own, it never was current. So one running
    minimum in version order answers the whole question. Exact copies rank
    by landing, so that only the first one counts.
    """
    passing = cleaned.where(rule_label(spec).isNull())
    order = [*version_order(spec.curated_columns, spec), F.col(landed_col)]
    followed = least_before(passing, list(spec.key), order, landed_col, "valid_to", segments)
    current = F.col("valid_to").isNull() | (F.col(landed_col) < F.col("valid_to"))
    return followed.where(current).select(*spec.curated_columns, F.col(landed_col).alias("valid_from"), "valid_to")


def recall_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every recall that was current, and from when to when."""
    return version_periods(cleaned_records(spark, tables_dir, keep=(LANDED,)))


def repaired_records(raw: DataFrame, ingest_date=DEFAULT_INGEST_DATE, spec: FeedSpec = RECALL_FEED) -> DataFrame:
    """Cleaned records with report dates and event ids repaired where that is certain.

    A report date written ``yyyy-MM-dd`` is read as such. A missing event id
    is taken from the records with the same recall number, if all that have
    one agree. Nothing else changes.
    """
    event, number = spec.key
    date = spec.partition_date
    kept = raw.withColumn("_written_date", F.col(date))
    cleaned = curate_records(kept, ingest_date, spec, keep=("_written_date",))
    cleaned = cleaned.withColumn(date, F.coalesce(date, parse_iso_date(trim_spaces("_written_date"))))
    year, month = spec.partition_columns
    cleaned = cleaned.withColumns({year: F.year(date), month: F.month(date)}).select(*spec.curated_columns)

    lacking = F.col(event).isNull() & F.col(number).isNotNull()
    donors = cleaned.where(F.col(event).isNotNull() & F.col(number).isNotNull()).groupBy(number)
    donors = donors.agg(F.min(event).alias("_donor"), F.max(event).alias("_other")).where("_donor = _other")
    # Stored first, so that a recall number that many records lack an event for can be split in the join.
    donors = stored(donors.select(number, "_donor"), "event-donors")
    repaired = cleaned.where(lacking).join(donors, number, "left").withColumn(event, F.col("_donor"))
    return cleaned.where(~lacking).unionByName(repaired.select(*spec.curated_columns))


def rebuild_repaired(spark: SparkSession, raw: DataFrame, folder: str) -> DataFrame:
    """Repair the records, write ``folder/curated`` and ``folder/quarantine`` anew, and read the curated table back.

    Repaired records compete with all others, so one can supersede a row
    that was valid before. The quarantine keeps what is still rejected or
    superseded, with the reasons.
    """
    write_batch(repaired_records(raw), f"{folder}/curated", f"{folder}/quarantine")
    return read_curated(spark, f"{folder}/curated")


def recover_quarantined_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated table once all rejected records that can be repaired are back in it."""
    return rebuild_repaired(spark, recall_records(spark, tables_dir), work_folder(spark, "repaired"))


def lot_index(cleaned: DataFrame, lots_col: str = "code_info", spec: FeedSpec = RECALL_FEED) -> DataFrame:
    """One row per lot number and recall naming it in any version, with the recall's current state.

    Lot numbers are the letters, digits and hyphens right after ``Lot #``.
    """
    key = list(spec.key)
    passing = cleaned.where(rule_label(spec).isNull())
    lots = F.explode(F.regexp_extract_all(lots_col, F.lit("Lot #([A-Za-z0-9-]+)"), F.lit(1)))
    named = passing.select(*key, lots.alias("lot_number")).distinct()
    details = ["classification", "recalling_firm", "report_date", "termination_date"]
    current = stored(latest_versions(passing.select(*spec.curated_columns), spec).select(*key, *details), "current-recalls")
    return named.join(current, key).select("lot_number", *key, *details)


def recalled_lot_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which recalls name a lot number, how severe they are and who recalls it."""
    return lot_index(cleaned_records(spark, tables_dir, keep=("code_info",)))
