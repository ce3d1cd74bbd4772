"""Ranking rows within a key, and looking at the rows before each one, for any key size.

A plain ``row_number() OVER (PARTITION BY key ORDER BY ...)`` sends every
row of a key to one task. Here rows are first range-partitioned on
(key, order, row number), which splits a key holding many rows into several
contiguous segments, exact copies of one row included. Ranks, predecessors
and running minima are computed within each (key, segment); a small
per-(key, segment) summary, at most one row per segment a key spans, then
supplies what each segment inherits from those before it. The segment
assignment comes from sampling, so it is checkpointed before use: a
recomputed task after a lost executor sees the same segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesift.sources.lake import ensure_checkpoint_dir


ROW, SEGMENT = "_row", "_segment"


def _in_segments(df: DataFrame, key: list[str], order: list[Column], segments: int | None) -> DataFrame:
    """``df`` with its rows numbered in ``_row``, and range-partitioned into ``_segment``."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = segments or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = df.withColumn(ROW, F.monotonically_increasing_id())
    ranged = numbered.repartitionByRange(n, *[F.col(k) for k in key], *order, F.col(ROW))
    return ranged.withColumn(SEGMENT, F.spark_partition_id()).checkpoint()


def least_before(
    df: DataFrame, key: list[str], order: list[Column], column: str, name: str, segments: int | None = None
) -> DataFrame:
    """Add ``name``: the least non-null ``column`` among the rows before, in the same key; null if there is none."""
    earlier = (Window.unboundedPreceding, -1)
    own = Window.partitionBy(*key, SEGMENT).orderBy(*order, ROW).rowsBetween(*earlier)
    ranged = _in_segments(df, key, order, segments)
    whole = ranged.groupBy(*key, SEGMENT).agg(F.min(column).alias("_least"))
    inherited = F.min("_least").over(Window.partitionBy(*key).orderBy(SEGMENT).rowsBetween(*earlier))
    summary = whole.select(*key, SEGMENT, inherited.alias("_inherited"))
    joined = ranged.withColumn("_own", F.min(column).over(own)).join(summary, [*key, SEGMENT])
    return joined.select(*df.columns, F.least("_own", "_inherited").alias(name))


def rank_within_key(
    df: DataFrame,
    key: list[str],
    order: list[Column],
    previous: list[str] = (),
    segments: int | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """Add ``rank_col`` (1-based position within the key) and ``previous_<c>`` for each ``c``.

    ``previous_<c>`` is the value of ``c`` on the row before in the same key,
    null on the key's first row. Ties in ``order`` are broken arbitrarily,
    so give a total order when the result must be deterministic.
    """
    ranged = _in_segments(df, key, order, segments)
    local_w = Window.partitionBy(*key, SEGMENT).orderBy(*order, ROW)
    local = ranged.select(
        "*",
        F.row_number().over(local_w).alias("_local"),
        *[F.lag(c).over(local_w).alias(f"_lag_{c}") for c in previous],
    )
    summary = local.groupBy(*key, "_segment").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.max_by(c, "_local").alias(f"_last_{c}") for c in previous],
    )
    seg_w = Window.partitionBy(*key).orderBy("_segment")
    summary = summary.select(
        *key,
        "_segment",
        F.coalesce(
            F.sum("_n").over(seg_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        *[F.lag(f"_last_{c}").over(seg_w).alias(f"_carry_{c}") for c in previous],
    )
    joined = local.join(summary, [*key, "_segment"])
    out = joined.withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("int"))
    for c in previous:
        out = out.withColumn(
            f"previous_{c}",
            F.when(F.col("_local") == 1, F.col(f"_carry_{c}")).otherwise(F.col(f"_lag_{c}")),
        )
    return out.select(*df.columns, rank_col, *[f"previous_{c}" for c in previous])
