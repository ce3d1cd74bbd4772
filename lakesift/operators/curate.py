"""Flatten and clean raw feed records into the typed curated layout.

The whole step is one projection: no shuffle, no Python, and Catalyst
prunes every raw field the curated table does not keep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesift.functions.cleaning import (
    clean_compact_date,
    date_literal,
    join_list,
    null_if_blank,
)
from lakesift.spec import RECALL_FEED, FeedSpec


def curated_projection(spec: FeedSpec, ingest_date, source_col="source_file") -> list[Column]:
    """The column expressions that turn a raw record row into a curated row."""
    s = spec.null_sentinels
    cols: list[Column] = [null_if_blank(F.col(f), s).alias(f) for f in spec.text_fields]
    cols += [clean_compact_date(F.col(f), s).alias(f) for f in spec.date_fields]
    cols += [
        join_list(F.col(f"{spec.list_struct}.{f}"), spec.list_separator).alias(f)
        for f in spec.list_fields
    ]
    cols.append(null_if_blank(F.col(source_col), s).alias("source_file"))
    cols.append(date_literal(ingest_date).alias("ingest_date"))
    return cols


def curate_records(
    raw: DataFrame,
    ingest_date,
    spec: FeedSpec = RECALL_FEED,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Flatten and clean raw records into the curated columns, one row per record.

    ``raw`` has the record's text and date fields, its struct of lists and a
    ``source_file`` column. ``keep`` names extra raw columns (such as a file's
    landing time) carried through unchanged after the curated ones.
    """
    year_col, month_col = spec.partition_columns
    projected = raw.select(*curated_projection(spec, ingest_date), *[F.col(k) for k in keep])
    d = F.col(spec.partition_date)
    return projected.select(
        *[F.col(c) for c in [*spec.record_columns, "source_file", "ingest_date"]],
        F.year(d).alias(year_col),
        F.month(d).alias(month_col),
        *[F.col(k) for k in keep],
    )
