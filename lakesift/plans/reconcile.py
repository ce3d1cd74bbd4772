"""Does a separately loaded record table hold what the landed files hold, and what has to be loaded again?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesift.operators.curate import curated_projection
from lakesift.plans.landing import DEFAULT_INGEST_DATE
from lakesift.sources.envelopes import envelope_records, parse_envelopes
from lakesift.sources.lake import stored, work_folder
from lakesift.sources.tables import loaded_records, raw_payloads
from lakesift.spec import RECALL_FEED

#: What two records must have in common to agree.
COMPARED = (*RECALL_FEED.text_fields, *RECALL_FEED.date_fields)


def _cleaned(raw: DataFrame) -> DataFrame:
    """The compared columns as curation cleans them, under the exact path of their file."""
    columns = curated_projection(RECALL_FEED, DEFAULT_INGEST_DATE)[: len(COMPARED)]
    return raw.select(F.col("source_file").alias("file_path"), *columns)


def compare_loads(landed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Each distinct record of each file, with how often the file and the loaded table hold it.

    Both sides are raw records with ``source_file``. They are counted in one
    grouping instead of joined, so nulls agree with nulls, and copies of a
    record add up before they are shuffled.
    """
    in_file, in_table = (F.lit(n).cast("bigint") for n in (1, 0))
    sides = _cleaned(landed).select("*", in_file.alias("_landed"), in_table.alias("_loaded")).unionByName(
        _cleaned(loaded).select("*", in_table.alias("_landed"), in_file.alias("_loaded"))
    )
    return sides.groupBy("file_path", *COMPARED).agg(F.sum("_landed").alias("record_count"), F.sum("_loaded").alias("loaded_count"))


def missing_records(compared: DataFrame) -> DataFrame:
    """The records that the loaded table lacks, one row per missing copy."""
    lacking = compared.where("record_count > loaded_count")
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), F.expr("record_count - loaded_count")))
    return lacking.select("file_path", *COMPARED, copies.alias("_copy")).drop("_copy")


def reconcile_files(compared: DataFrame, files: DataFrame) -> DataFrame:
    """Per path: records of the file, of the table, pairs that agree, and what either side has beyond these.

    ``files`` lists the landed paths, so that files without records are reported too.
    """
    none = F.lit(0).cast("bigint")
    counts = compared.select("file_path", "record_count", "loaded_count").unionByName(
        files.select("file_path", none.alias("record_count"), none.alias("loaded_count"))
    )
    total = {
        "record_count": F.sum("record_count"),
        "loaded_count": F.sum("loaded_count"),
        "matched_count": F.sum(F.least("record_count", "loaded_count")),
        "missing_count": F.sum(F.greatest(F.expr("record_count - loaded_count"), none)),
        "surplus_count": F.sum(F.greatest(F.expr("loaded_count - record_count"), none)),
    }
    return counts.groupBy("file_path").agg(*(c.alias(name) for name, c in total.items()))


def reconcile_into(payloads: DataFrame, loaded: DataFrame, folder: str) -> DataFrame:
    """Write the records to load again to ``folder`` and report on every path."""
    compared = stored(compare_loads(envelope_records(parse_envelopes(payloads)), loaded), "compared-loads")
    missing_records(compared).write.mode("overwrite").parquet(folder)
    return reconcile_files(compared, payloads)


def reconcile_loaded_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded records against all landed files, with the missing ones written out."""
    return reconcile_into(raw_payloads(spark, tables_dir), loaded_records(spark, tables_dir), work_folder(spark, "to-load-again"))
