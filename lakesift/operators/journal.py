"""Replacing partitions of the curated table so that a stopped run can be finished.

Replacing a partition deletes its old files before the new ones are in
place, and several partitions change one after the other. A run that stops
in between would leave rows lost or doubled. So every change is written
down first: its new rows in a folder of their own, then one entry in the
journal's ``plans`` table. Only then are the partitions replaced, and at last an
entry in ``applied`` closes the change. A change with a plan but no such entry
is simply applied again, which gives the same partitions whatever had been
replaced before; one without a plan has touched nothing.

The journal's single-file tables appear whole or not at all. The table must
not be written by others between a stopped run and ``finish``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesift.operators.merge import clear_partitions
from lakesift.sources.lake import write_curated, write_quarantine
from lakesift.spec import RECALL_FEED, FeedSpec


class Journal:
    """The changes of the curated table at ``table_path``, kept in ``journal_path``.

    ``after_step`` is called with 'planned', 'replaced' and 'applied' once each step is done.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_path: str,
        journal_path: str,
        spec: FeedSpec = RECALL_FEED,
        after_step: Callable[[str], None] = lambda step: None,
    ) -> None:
        self.spark, self.table_path, self.spec, self.after_step = spark, table_path, spec, after_step
        self.root = journal_path.rstrip("/")
        parts = [f"{c} int" for c in spec.partition_columns]
        self.plan_schema = ", ".join(["change string", "number long", *parts])
        self._append("plans", [], self.plan_schema)
        self._append("applied", [], "change string")
        self._append("quarantines", [], "change string, path string")

    def _append(self, name: str, rows: list[tuple], schema: str) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{self.root}/{name}")

    def _plans(self) -> DataFrame:
        return self.spark.read.schema(self.plan_schema).parquet(f"{self.root}/plans")

    def _applied(self) -> DataFrame:
        return self.spark.read.schema("change string").parquet(f"{self.root}/applied")

    def folder(self, change: str, kind: str) -> str:
        """Where a change keeps its new rows, or what else belongs to it."""
        return f"{self.root}/{kind}/{change}"

    def latest(self) -> str | None:
        """The last change that was applied."""
        last = self._plans().join(self._applied(), "change", "left_semi").agg(F.max_by("change", "number")).first()
        return last[0]

    def finish(self) -> None:
        """Apply the change that an earlier run planned but did not complete."""
        pending = self._plans().join(self._applied(), "change", "left_anti").orderBy("number").collect()
        for change in dict.fromkeys(r.change for r in pending):
            self._apply(change, [tuple(r)[2:] for r in pending if r.change == change])

    def replace(
        self,
        rows: DataFrame,
        partitions: list[tuple[int, int]],
        extras: dict[str, DataFrame] | None = None,
        quarantine: tuple[str, DataFrame] | None = None,
    ) -> str:
        """Make ``rows`` all that the listed year-month partitions hold, and return the change's name.

        ``extras`` are tables stored with the change, which count once it is applied.
        ``quarantine`` is the path of the quarantine table and all it holds from now on.
        A partition without rows is removed. An empty list changes no partition.
        """
        change = uuid.uuid4().hex
        rows.write.parquet(self.folder(change, "rows"))
        for kind, table in (extras or {}).items():
            table.write.parquet(self.folder(change, kind))
        if quarantine:
            path, rejects = quarantine
            rejects.write.parquet(self.folder(change, "quarantine"))
            self._append("quarantines", [(change, path)], "change string, path string")
        number = self._plans().agg(F.coalesce(F.max("number"), F.lit(0))).first()[0] + 1
        planned = partitions or [(None,) * len(self.spec.partition_columns)]
        self._append("plans", [(change, number, *p) for p in planned], self.plan_schema)
        self.after_step("planned")
        self._apply(change, partitions)
        # The rows are in the table now.
        self.spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(self.folder(change, "rows"))
        return change

    def _apply(self, change: str, partitions: list[tuple]) -> None:
        parts = list(self.spec.partition_columns)
        rows = self.spark.read.schema(self.spec.curated_schema()).parquet(self.folder(change, "rows"))
        filled = {tuple(r) for r in rows.select(*parts).distinct().collect()}
        if filled:
            write_curated(rows, self.table_path, self.spec)
        emptied = [p for p in partitions if p not in filled and None not in p]
        if emptied:
            clear_partitions(self.spark, self.table_path, emptied, self.spec)
        self.after_step("replaced")
        quarantines = self.spark.read.schema("change string, path string").parquet(f"{self.root}/quarantines")
        for _, path in quarantines.where(F.col("change") == change).collect():
            rejects = self.spark.read.schema(self.spec.quarantine_schema()).parquet(self.folder(change, "quarantine"))
            write_quarantine(rejects, path, self.spec)
        self._append("applied", [(change,)], "change string")
        self.after_step("applied")


def stored_partitions(df: DataFrame, partitions: list[tuple[int, int]], spec: FeedSpec = RECALL_FEED) -> DataFrame:
    """The rows of the listed partitions; the filter is on folder columns alone, so other months' files aren't read."""
    parts = spec.partition_columns
    wanted = [F.struct(*[F.lit(v).cast("int").alias(c) for c, v in zip(parts, p, strict=True)]) for p in partitions]
    return df.where(F.struct(*parts).isin(wanted)) if wanted else df.limit(0)
