"""The transform run: JSON envelope files in, curated and quarantine Parquet out.

``run_batch`` reads a folder of envelope files, curates and classifies the
records over the whole batch, replaces the curated partitions the batch
occupies and the whole quarantine table, and returns the counts.

Scale notes:

* The folder is read with the ``binaryFile`` source and parsed on the
  executors; a file is one task-sized row, the folder any number of files.
* The cleaned batch is written once with row ids, so the files are parsed
  once for the empty-batch guard and both writes, also when an executor is lost.
* The counts come from ``Observation`` metrics gathered while the two
  writes run, so counting costs no extra pass over the data.
* The version order is total, so a rerun with the same arguments writes the
  same rows: restarting a run that stopped between its two writes repairs
  both tables.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesift.functions.cleaning import date_literal
from lakesift.operators.curate import curate_records
from lakesift.operators.quality import classify, with_row_ids
from lakesift.sources.envelopes import (
    PARSE_OK,
    envelope_records,
    parse_envelopes,
    read_envelope_folder,
)
from lakesift.sources.lake import write_curated, write_quarantine
from lakesift.spec import RECALL_FEED, FeedSpec

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("raw_record_count", T.LongType()),
        T.StructField("valid_record_count", T.LongType()),
        T.StructField("invalid_record_count", T.LongType()),
    ]
)


class NoRecordsError(ValueError):
    """The batch holds no record; nothing was written."""


@dataclass
class BatchSummary:
    raw_record_count: int
    valid_record_count: int
    invalid_record_count: int
    # Number of files that were empty, corrupt or carried no record.
    unparsed_file_count: int = 0
    # Those files with their parse outcome (lazy).
    unparsed_files: DataFrame | None = None

    def as_row(self) -> tuple[int, int, int]:
        return (self.raw_record_count, self.valid_record_count, self.invalid_record_count)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([self.as_row()], SUMMARY_SCHEMA)


def check_arguments(**arguments) -> None:
    """Refuse to start without a value for each argument, listing all that lack one."""
    blank = ", ".join(name for name, value in arguments.items() if not str(value or "").strip())
    if blank:
        raise ValueError(f"a batch run needs values for {blank}")


def write_batch(
    batch: DataFrame,
    output_path: str,
    invalid_path: str,
    spec: FeedSpec = RECALL_FEED,
    after_write: Callable[[str], None] | None = None,
) -> tuple[int, int]:
    """Classify a cleaned batch and write both tables; return (valid, invalid) counts.

    Curated rows are written first, then the quarantine. ``after_write`` is
    called with 'curated' and then 'quarantine' once each write commits.
    """
    valid, quarantine = classify(batch, spec)
    valid_obs, invalid_obs = Observation("valid_rows"), Observation("invalid_rows")
    write_curated(valid.observe(valid_obs, F.count(F.lit(1)).alias("n")), output_path, spec)
    if after_write:
        after_write("curated")
    write_quarantine(quarantine.observe(invalid_obs, F.count(F.lit(1)).alias("n")), invalid_path, spec)
    if after_write:
        after_write("quarantine")
    return int(valid_obs.get["n"]), int(invalid_obs.get["n"])


def run_batch(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    invalid_path: str,
    ingest_date: str,
    spec: FeedSpec = RECALL_FEED,
    after_write: Callable[[str], None] | None = None,
) -> BatchSummary:
    """Run the whole transform over one folder of envelope files.

    Fails naming every missing argument; fails before any write when the
    batch has no record; writes valid rows into the year-month partitions
    they occupy and replaces the quarantine with this batch's rejects and
    superseded versions; reports the files that could not be parsed.
    """
    check_arguments(
        input_path=input_path,
        output_path=output_path,
        invalid_path=invalid_path,
        ingest_date=ingest_date,
    )
    date_literal(ingest_date)
    files = read_envelope_folder(spark, input_path)
    # Each file is parsed once: the parsed files feed the batch and the report of unparseable files.
    parsed = parse_envelopes(files, spec=spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        batch = with_row_ids(curate_records(envelope_records(parsed, spec), ingest_date, spec))
        if batch.isEmpty():
            raise NoRecordsError(f"{input_path} holds no record; both tables stay as they are")
        valid_n, invalid_n = write_batch(batch, output_path, invalid_path, spec, after_write)
        unparsed_n = parsed.where(F.col("parse_status") != PARSE_OK).count()
    finally:
        parsed.unpersist()
    unparsed = (
        parse_envelopes(files, spec=spec).drop("records").where(F.col("parse_status") != PARSE_OK)
    )
    summary = BatchSummary(valid_n + invalid_n, valid_n, invalid_n, unparsed_n, unparsed)
    if unparsed_n:
        log.warning("batch %s: %d file(s) could not be parsed", input_path, unparsed_n)
    log.info("batch %s: %s", input_path, summary.as_row())
    return summary


def land_batch_folder(payloads: DataFrame, folder: str) -> DataFrame:
    """Land payload rows as files named by the last segment of their path, in one folder."""
    from lakesift.sources.landing import land_payloads

    files = payloads.select(
        F.element_at(F.split(F.col("file_path"), "/"), -1).alias("relative_path"), "body"
    )
    return land_payloads(files, folder)


def run_landed_batch(
    spark: SparkSession, payloads: DataFrame, folder: str, ingest_date: str, **kwargs
) -> BatchSummary:
    """Land payloads into ``folder/input`` and run the transform into ``folder``'s tables."""
    land_batch_folder(payloads, f"{folder}/input")
    return run_batch(
        spark,
        f"{folder}/input",
        f"{folder}/curated",
        f"{folder}/quarantine",
        ingest_date,
        **kwargs,
    )


def run_recall_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every raw payload into one batch folder, run the transform, return the counts."""
    from lakesift.sources.lake import work_folder
    from lakesift.sources.tables import raw_payloads

    folder = work_folder(spark, "batch")
    summary = run_landed_batch(spark, raw_payloads(spark, tables_dir), folder, "2024-01-01")
    return summary.to_frame(spark)
