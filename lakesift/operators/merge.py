"""Upsert a batch's winning versions into the curated table, and log the changes.

For each key in the batch, the batch row and every existing row of that key
(in any month) compete in the feed's version order; only the winner stays,
in the partition of its own date. Keys the batch does not touch keep all
their rows.

Only partitions whose rows change are rewritten (dynamic partition
overwrite); a partition left without rows is cleared by a static-partition
overwrite with no rows, so Spark itself removes its files. The set of
changed partitions is bounded by the calendar (one entry per year-month),
so it is safe to bring to the driver. New partition contents are
stored before the write, because a job may not read and overwrite the
same files at once. The batch and its keys' rows are stored once, so that no
step computes them again. Merging the same batch again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesift.operators.quality import latest_versions
from lakesift.spec import RECALL_FEED, FeedSpec


def merged_table(target: DataFrame, batch: DataFrame, spec: FeedSpec = RECALL_FEED) -> DataFrame:
    """The whole table after merging ``batch`` (one row per key) into ``target``."""
    cols = spec.curated_columns
    keys = batch.select(*spec.key).distinct()
    untouched = target.join(keys, list(spec.key), "left_anti").select(*cols)
    contenders = target.join(keys, list(spec.key), "left_semi").select(*cols).unionByName(
        batch.select(*cols)
    )
    return untouched.unionByName(latest_versions(contenders, spec))


def touched_versions(
    target: DataFrame, batch: DataFrame, spec: FeedSpec = RECALL_FEED
) -> tuple[DataFrame, DataFrame]:
    """(before, after) rows of the keys ``batch`` touches; no other key can change.

    ``before`` is every target row of a batch key, in any month; ``after`` is
    the winner of each such key among those rows and the batch row. Both are
    as large as the batch's keys, not the table, so the change set of a
    merge costs a semi join on key rather than a comparison of whole tables.
    """
    cols = spec.curated_columns
    keys = batch.select(*spec.key).distinct()
    before = target.join(keys, list(spec.key), "left_semi").select(*cols)
    after = latest_versions(before.unionByName(batch.select(*cols)), spec)
    return before, after


def changed_rows(target: DataFrame, batch: DataFrame, spec: FeedSpec = RECALL_FEED):
    """(removed, added) rows of a merge, as multisets; untouched keys never appear."""
    before, after = touched_versions(target, batch, spec)
    return before.exceptAll(after), after.exceptAll(before)


def changed_partitions(before: DataFrame, after: DataFrame, spec: FeedSpec = RECALL_FEED) -> list[tuple[int, int]]:
    """Partitions in which the two tables differ, copies counted; bounded by the calendar.

    The rows of a key are compared by a hash of all their values, so whole rows aren't shuffled.
    """
    cols, parts = spec.curated_columns, spec.partition_columns
    # The hash leaves nulls out, so it has to be told where they are.
    content = F.xxhash64(*cols, *[F.col(c).isNull() for c in cols]).alias("_content")
    tagged = before.select(*spec.key, *parts, content, F.lit(-1).alias("_n")).unionByName(
        after.select(*spec.key, *parts, content, F.lit(1).alias("_n"))
    )
    changed = tagged.groupBy(*spec.key, *parts, "_content").agg(F.sum("_n").alias("_n")).where("_n <> 0")
    return [tuple(r) for r in changed.select(*parts).distinct().collect()]


def merge_into_curated(
    spark: SparkSession, batch: DataFrame, table_path: str, spec: FeedSpec = RECALL_FEED
) -> list[tuple[int, int]]:
    """Merge ``batch`` into the curated table stored at ``table_path``.

    Returns the year-month partitions that were rewritten or cleared.
    """
    from lakesift.sources.lake import read_curated, stored, write_curated

    parts = list(spec.partition_columns)
    cols = spec.curated_columns
    target = read_curated(spark, table_path, spec)
    batch = stored(batch.select(*cols), "batch-winners")
    before = stored(touched_versions(target, batch, spec)[0], "touched-rows")
    after = stored(latest_versions(before.unionByName(batch), spec), "touched-winners")
    changed = changed_partitions(before, after, spec)
    if not changed:
        return []
    # A filter on folder columns alone, so other months' files are not read.
    in_changed = F.struct(*parts).isin([F.struct(*[F.lit(v).alias(c) for c, v in zip(parts, month)]) for month in changed])
    keys = batch.select(*spec.key).distinct()
    untouched = target.where(in_changed).join(keys, list(spec.key), "left_anti").select(*cols)
    new_content = stored(untouched.unionByName(after.where(in_changed)), "merged-partitions")
    filled = {tuple(r) for r in new_content.select(*parts).distinct().collect()}
    write_curated(new_content, table_path, spec)
    emptied = [p for p in changed if p not in filled]
    if emptied:
        clear_partitions(spark, table_path, emptied, spec)
    return changed


def clear_partitions(
    spark: SparkSession, table_path: str, partitions: list[tuple[int, int]], spec: FeedSpec
) -> None:
    """Overwrite each listed partition with no rows, through a session-local table."""
    from lakesift.sources.lake import _curated_file_schema, _ddl

    name = f"merge_target_{uuid.uuid4().hex}"
    part_cols = list(spec.partition_columns)
    data_cols = [c for c in spec.curated_columns if c not in part_cols]
    spark.sql(
        f"CREATE TABLE `{name}` ({_ddl(_curated_file_schema(spec))}) USING parquet "
        f"PARTITIONED BY ({', '.join(part_cols)}) LOCATION '{table_path}'"
    )
    empty = f"{name}_empty"
    data_schema = T.StructType([f for f in spec.curated_schema().fields if f.name in data_cols])
    spark.createDataFrame([], data_schema).createOrReplaceTempView(empty)
    try:
        spark.sql(f"ALTER TABLE `{name}` RECOVER PARTITIONS")
        select = ", ".join(f"`{c}`" for c in data_cols)
        for values in partitions:
            spec_sql = ", ".join(f"{c} = '{v}'" for c, v in zip(part_cols, values))
            spark.sql(
                f"INSERT OVERWRITE TABLE `{name}` PARTITION ({spec_sql}) SELECT {select} FROM `{empty}`"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
        spark.catalog.dropTempView(empty)


def change_log(before: DataFrame, after: DataFrame, spec: FeedSpec = RECALL_FEED) -> DataFrame:
    """Rows a merge inserted, deleted or updated, by (key, year, month) identity.

    Two nulls count as equal when comparing rows; unchanged rows are absent.
    Both sides are tagged and grouped on the whole row (grouping treats
    nulls as equal), then on the identity: an identity is updated when it
    has rows on both sides but no row common to both. Two aggregations,
    each combined map-side, instead of distincts and a full outer join.
    """
    ident = [*spec.key, *spec.partition_columns]
    cols = spec.curated_columns
    tagged = before.select(*cols, F.lit(True).alias("_b"), F.lit(False).alias("_a")).unionByName(
        after.select(*cols, F.lit(False).alias("_b"), F.lit(True).alias("_a"))
    )
    rows = tagged.groupBy(*cols).agg(F.bool_or("_b").alias("_in_b"), F.bool_or("_a").alias("_in_a"))
    per_ident = rows.groupBy(*ident).agg(
        F.bool_or("_in_b").alias("_any_b"),
        F.bool_or("_in_a").alias("_any_a"),
        F.bool_or(F.col("_in_b") & F.col("_in_a")).alias("_kept"),
    )
    change = (
        F.when(~F.col("_any_b"), F.lit("inserted"))
        .when(~F.col("_any_a"), F.lit("deleted"))
        .when(~F.col("_kept"), F.lit("updated"))
    )
    return per_ident.select(*ident, change.alias("change")).where(F.col("change").isNotNull())
