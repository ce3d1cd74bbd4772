"""Reading input tables and writing intermediate ones to the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakesift.sources.lake import work_folder
from lakesift.sources.tables import read_table

__all__ = ["Workspace", "read_table", "shuffles_deleted", "stored"]

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Every write inside deletes its shuffle files once it is done, not when the driver next collects garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared folder and read it back.

    Cuts the lineage: what follows reads the files, so a lost executor does
    not cause the steps before to run again, and the size is known.
    """
    spark: SparkSession = df.sparkSession
    path = work_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Workspace:
    """Intermediate tables of one job: deleted once no later step reads them, at the latest when the job is done."""

    def __init__(self) -> None:
        self._folders: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *error: object) -> None:
        self.drop(*(table for table, _ in self._folders))

    def stored(self, df: DataFrame, label: str) -> DataFrame:
        """As :func:`stored`, for a table that ``drop`` can delete."""
        path = work_folder(df.sparkSession, label)
        df.write.parquet(path)
        table = df.sparkSession.read.schema(df.schema).parquet(path)
        self._folders.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete the files of ``tables``; those that this workspace did not write stay."""
        for table, path in [x for x in self._folders if any(x[0] is t for t in tables)]:
            spark = table.sparkSession
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        self._folders = [x for x in self._folders if not any(x[0] is t for t in tables)]
