"""Structured Streaming over landed record files.

The stream source is a folder of Parquet files holding raw feed records
(one landed file's rows never span two stream files). Every job keeps its
progress in a checkpoint folder, so a restart neither repeats nor skips a
file.

* ``incremental_ingest`` validates each micro-batch on its own and merges
  its winners into the curated table from ``foreachBatch``. The version
  order is total and the merge idempotent, so the final table does not
  depend on micro-batch sizes, and replaying a micro-batch after a failure
  changes nothing.
* ``reject_monitor`` keeps running daily counts of rule failures keyed by
  landing day; late files still count in their own day.
* ``class_i_alerts`` keeps, per key, the first Class I sighting.
* ``late_report_windows`` counts records per week of report date with a
  watermark, dropping records that arrive too late for their week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesift.functions.cleaning import is_class_i
from lakesift.operators.curate import curate_records
from lakesift.operators.quality import ERROR, rule_label, valid_rows
from lakesift.spec import RECALL_FEED, FeedSpec

DEFAULT_INGEST_DATE = "2024-01-01"
#: A micro-batch merges all its files at once, so many files cost little more than one.
FILES_PER_TRIGGER = 1000
EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def raw_record_schema(spec: FeedSpec = RECALL_FEED) -> T.StructType:
    """Stream file schema: lineage columns and the raw record fields."""
    return T.StructType(
        [
            T.StructField("source_file", T.StringType()),
            T.StructField("file_modified_at", T.TimestampType()),
            *spec.raw_record_schema().fields,
        ]
    )


def record_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int = FILES_PER_TRIGGER, spec: FeedSpec = RECALL_FEED
) -> DataFrame:
    """Raw records as a stream of Parquet files, oldest files first."""
    return (
        spark.readStream.schema(raw_record_schema(spec))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


def cleaned_stream(stream: DataFrame, ingest_date=DEFAULT_INGEST_DATE) -> DataFrame:
    return curate_records(stream, ingest_date, keep=("file_modified_at",))


# -- incremental ingest ----------------------------------------------------------


def incremental_ingest(
    spark: SparkSession,
    source_folder: str,
    table_path: str,
    checkpoint_path: str,
    ingest_date: str = DEFAULT_INGEST_DATE,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
    spec: FeedSpec = RECALL_FEED,
):
    """Consume every file now in ``source_folder`` and merge it into the curated table.

    Runs with an available-now trigger: it processes what has landed, then
    stops; calling it again later resumes from the checkpoint. Each
    micro-batch's merge finishes before the next micro-batch starts.
    """
    from lakesift.operators.merge import merge_into_curated

    def merge_micro_batch(batch: DataFrame, batch_id: int) -> None:
        cleaned = curate_records(batch, ingest_date, spec)
        merge_into_curated(batch.sparkSession, valid_rows(cleaned, spec), table_path, spec)

    query = (
        record_stream(spark, source_folder, max_files_per_trigger, spec)
        .writeStream.foreachBatch(merge_micro_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


# -- monitors ----------------------------------------------------------------------


def reject_monitor(cleaned: DataFrame) -> DataFrame:
    """Running counts of rule failures per UTC landing day and reason."""
    failures = cleaned.select("file_modified_at", rule_label().alias(ERROR)).where(
        F.col(ERROR).isNotNull()
    )
    return failures.groupBy(F.window("file_modified_at", "1 day"), ERROR).agg(
        F.count(F.lit(1)).alias("record_count")
    ).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        ERROR,
        "record_count",
    )


def class_i_alerts(cleaned: DataFrame) -> DataFrame:
    """Per key, the first Class I sighting: earliest landing, then smallest file."""
    qualifying = cleaned.where(
        F.col("event_id").isNotNull()
        & F.col("recall_number").isNotNull()
        & is_class_i("classification")
    )
    first = qualifying.groupBy("event_id", "recall_number").agg(
        F.min(F.struct("file_modified_at", "source_file")).alias("_first")
    )
    return first.select(
        "event_id",
        "recall_number",
        F.col("_first.file_modified_at").alias("first_seen_at"),
        F.col("_first.source_file").alias("first_source_file"),
    )


def late_report_windows(cleaned: DataFrame, lateness: str = "30 days") -> DataFrame:
    """Weekly counts by report date; records later than ``lateness`` behind the watermark drop.

    A report dated after its file landed is a typing error. It isn't counted,
    since it would push the watermark past weeks that are still open.
    """
    events = cleaned.where(F.col("report_date") <= F.to_date("file_modified_at")).select(
        F.col("report_date").cast("timestamp").alias("report_ts")
    )
    return (
        events.withWatermark("report_ts", lateness)
        .groupBy(F.window("report_ts", "7 days"))
        .agg(F.count(F.lit(1)).alias("record_count"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "record_count",
        )
    )


def run_to_table(
    spark: SparkSession,
    streaming: DataFrame,
    output_path: str,
    checkpoint_path: str,
    key: list[str],
    output_mode: str = "update",
) -> DataFrame:
    """Run a streaming aggregate to completion and return its final result.

    Each micro-batch's updated rows are appended to a Parquet log under
    ``output_path``; the final result keeps, per key, the row of the latest
    micro-batch. The log and the checkpoint make the run restartable: calling
    it again goes on with the files that landed since.
    """

    empty = spark.createDataFrame([], streaming.schema).withColumn("_batch_id", F.lit(0).cast("long"))
    empty.write.mode("append").parquet(output_path)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(
            output_path
        )

    # A last batch without data would move the watermark on, so what counts as late would depend on
    # where the job stopped. Only the append mode needs it, to put out the windows that it closes.
    before = spark.conf.get(EMPTY_BATCHES)
    spark.conf.set(EMPTY_BATCHES, str(output_mode == "append").lower())
    try:
        query = (
            streaming.writeStream.outputMode(output_mode)
            .foreachBatch(append)
            .option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        spark.conf.set(EMPTY_BATCHES, before)
    log = spark.read.parquet(output_path)
    cols = [c for c in log.columns if c != "_batch_id"]
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col("_batch_id")).alias("_row"))
    return latest.select(*[F.col(f"_row.{c}").alias(c) for c in cols])
