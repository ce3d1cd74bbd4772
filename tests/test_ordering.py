"""Segmented ranking equals a plain window, also when one key spans many segments."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakesift.operators.ordering import rank_within_key
from tests.compare import assert_same_rows, spark_rows


def test_hot_key_split_over_segments(spark):
    # One key holds most rows; statuses cycle so predecessors matter.
    rows = [("hot", i, ["a", "b", "b", None][i % 4]) for i in range(3000)]
    rows += [(f"k{j}", i, "a" if i % 2 else "b") for j in range(40) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, v int, s string")
    order = [F.col("v").desc()]
    got = rank_within_key(df, ["k"], order, previous=["s"], segments=8)
    w = Window.partitionBy("k").orderBy(*order)
    want = df.select("*", F.row_number().over(w).alias("rank"), F.lag("s").over(w).alias("previous_s"))
    assert_same_rows(spark_rows(got.select("k", "v", "s", "rank", "previous_s")), spark_rows(want))
    hot_segments = (
        df.repartitionByRange(8, "k", *order).where("k = 'hot'").select(F.spark_partition_id()).distinct().count()
    )
    assert hot_segments > 1
