"""Reading the feed's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def recall_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed records, one row per element of a payload's record array."""
    return read_table(spark, tables_dir, "recall_records")


def curated_recalls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated table as earlier runs left it."""
    return read_table(spark, tables_dir, "curated_recalls")


def raw_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed raw files: path, run id, date folder, landing time and bytes."""
    return read_table(spark, tables_dir, "raw_payloads")


def loaded_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the landed files as a separate loader stored them."""
    return read_table(spark, tables_dir, "loaded_records")


def landing_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing step's run log: one row per run and the path it meant to write."""
    return read_table(spark, tables_dir, "landing_manifest")
