"""The curated and quarantine Parquet tables: writing, reading and SQL views.

* Curated rows are written partitioned by report year and month, replacing
  only the partitions present in the batch (dynamic partition overwrite,
  set per write rather than for the whole session). Rows are rebalanced on
  the partition columns first, so each partition gets few files while a
  month holding a large share of rows is still split over several tasks.
* The quarantine table is replaced whole on every run, even by an empty
  batch, which still leaves a readable table with its columns.
* Readers declare the schema, so an empty table still loads, and read year
  and month from the folder names as text before casting, so a stray
  folder gives null rather than an error.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesift.spec import RECALL_FEED, FeedSpec

DEFAULT_NAMESPACE = "recall_lake"
CURATED_VIEW = "curated_recalls_view"
QUARANTINE_VIEW = "quarantined_recalls_view"


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs stage tables under that shared folder"
        )
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the session's ``spark.checkpoint.dir`` if not yet set."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_root(spark))


def work_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work root for one job's tables."""
    return f"{work_root(spark)}/lakesift/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new work folder and read back: computed once, and of known size to joins."""
    path = work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_curated(valid: DataFrame, path: str, spec: FeedSpec = RECALL_FEED) -> None:
    """Write valid rows, replacing only the year-month partitions they occupy."""
    parts = list(spec.partition_columns)
    (
        valid.select(*spec.curated_columns)
        .hint("rebalance", *parts)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def write_quarantine(quarantine: DataFrame, path: str, spec: FeedSpec = RECALL_FEED) -> None:
    """Replace the whole quarantine table, unpartitioned; empty batches write an empty table."""
    quarantine.select(*spec.quarantine_columns).write.mode("overwrite").parquet(path)


def _curated_file_schema(spec: FeedSpec) -> T.StructType:
    """Curated schema with the partition columns declared as folder text."""
    fields = [
        T.StructField(f.name, T.StringType()) if f.name in spec.partition_columns else f
        for f in spec.curated_schema().fields
    ]
    return T.StructType(fields)


def read_curated(spark: SparkSession, path: str, spec: FeedSpec = RECALL_FEED) -> DataFrame:
    """Read a curated folder; year and month come from folder names ('03' is 3, junk is null)."""
    df = spark.read.schema(_curated_file_schema(spec)).parquet(path)
    return df.select(
        *[
            F.col(c).try_cast("int").alias(c) if c in spec.partition_columns else F.col(c)
            for c in spec.curated_columns
        ]
    )


def partition_files(spark: SparkSession, path: str, spec: FeedSpec = RECALL_FEED) -> DataFrame:
    """Rows, data files and stored bytes of each year-month folder, to decide which need compaction.

    Spark reads only the files' footers for this, and skips marker files.
    """
    parts = list(spec.partition_columns)
    rows = spark.read.schema(_curated_file_schema(spec)).parquet(path)
    files = rows.groupBy(*parts, "_metadata.file_path", "_metadata.file_size").agg(F.count(F.lit(1)).alias("n"))
    return files.groupBy(*[F.col(c).try_cast("int").alias(c) for c in parts]).agg(
        F.sum("n").alias("row_count"),
        F.count(F.lit(1)).alias("file_count"),
        F.sum("file_size").alias("total_bytes"),
    )


def read_quarantine(spark: SparkSession, path: str, spec: FeedSpec = RECALL_FEED) -> DataFrame:
    return spark.read.schema(spec.quarantine_schema()).parquet(path)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def _table_name(kind: str, path: str) -> str:
    return f"{kind}_files_{hashlib.sha256(path.encode()).hexdigest()[:16]}"


def publish_views(
    spark: SparkSession,
    curated_path: str,
    quarantine_path: str,
    namespace: str = DEFAULT_NAMESPACE,
    spec: FeedSpec = RECALL_FEED,
) -> tuple[str, str]:
    """Register the two tables and their typed views in ``namespace``.

    The folders become external tables (dropping them never touches the
    files); partitions are discovered from the folder names. The curated view
    lists the record columns, ingest_date, source_file, then year and month
    cast from folder text; the quarantine view has validation_error instead.
    Calling it again replaces everything without error. Returns the two view
    names.
    """
    ns = f"`{namespace}`"
    # Tables are named for their folders: a frame looks its table up again when it
    # is read, and must not find the folder of a view published since.
    curated_table = f"{ns}.`{_table_name('curated', curated_path)}`"
    quarantine_table = f"{ns}.`{_table_name('quarantine', quarantine_path)}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns}")
    for table in (curated_table, quarantine_table):
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    parts = ", ".join(f"`{c}`" for c in spec.partition_columns)
    spark.sql(
        f"CREATE TABLE {curated_table} ({_ddl(_curated_file_schema(spec))}) "
        f"USING parquet PARTITIONED BY ({parts}) LOCATION '{curated_path}'"
    )
    spark.sql(f"ALTER TABLE {curated_table} RECOVER PARTITIONS")
    spark.sql(
        f"CREATE TABLE {quarantine_table} ({_ddl(spec.quarantine_schema())}) "
        f"USING parquet LOCATION '{quarantine_path}'"
    )
    curated_cols = ", ".join(
        f"try_cast(`{c}` AS INT) AS `{c}`" if c in spec.partition_columns else f"`{c}`"
        for c in spec.curated_view_columns
    )
    quarantine_cols = ", ".join(f"`{c}`" for c in spec.quarantine_view_columns)
    curated_view = f"{namespace}.{CURATED_VIEW}"
    quarantine_view = f"{namespace}.{QUARANTINE_VIEW}"
    spark.sql(f"CREATE OR REPLACE VIEW {ns}.`{CURATED_VIEW}` AS SELECT {curated_cols} FROM {curated_table}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {ns}.`{QUARANTINE_VIEW}` AS SELECT {quarantine_cols} FROM {quarantine_table}"
    )
    return curated_view, quarantine_view
