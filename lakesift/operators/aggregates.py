"""Generic grouped counts, ordering and top-k over any DataFrame.

Counts use Spark's hash aggregation with a partial (map-side) step, so a
hot group costs one row per map task in the shuffle. Top-k keeps the limit
next to the sort, which Spark plans as ``TakeOrderedAndProject``: each task
keeps only its k best rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_by_key(df: DataFrame, keys, name: str = "recall_count") -> DataFrame:
    """``COUNT(*)`` per value of the key columns; null forms its own group."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull())


def top_k_groups(counts: DataFrame, key: str, k: int, count_col: str = "recall_count") -> DataFrame:
    """The k largest groups, ties broken by key ascending."""
    return counts.orderBy(F.col(count_col).desc(), F.col(key).asc_nulls_last()).limit(k)
