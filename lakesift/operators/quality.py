"""Validation and version deduplication of curated records.

Every input row ends in exactly one place: valid (the newest version of
its key), rejected by the first rule it fails, or superseded by a newer
version of its key.

Scale notes. A single key may carry a large share of all rows (one recall
event covers a tenth of the feed). The winner per key is therefore taken
with a ``row_number() = 1`` filter, which Spark plans as a partial
``WindowGroupLimit`` before the shuffle: each map task keeps only its best
row per key, so a hot key reaches the reducer as one row per map task.
The other rows are those whose row id is no winner's. The winners' ids are
kept as bitmaps, one bit a row, which are small enough to be sent to all tasks
up to some eighty million rows, so that the other rows aren't shuffled at all. Beyond
that, rows and bitmaps meet by id, which spreads the rows of any key, exact
copies included, evenly over all tasks. Ids must be the same whenever the rows
are read. Rows straight from Parquet files have their file and place; others are
numbered and written once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesift.sources.lake import stored
from lakesift.spec import RECALL_FEED, FeedSpec

ERROR = "validation_error"
#: Tells exact copies of a row apart; never part of a result.
ROW_ID = "_row_id"


def rule_label(spec: FeedSpec = RECALL_FEED) -> Column:
    """The label of the first failing rule, or null when every rule passes."""
    expr = None
    for column, label in spec.rules:
        cond = F.col(column).isNull()
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def validate(df: DataFrame, spec: FeedSpec = RECALL_FEED) -> DataFrame:
    """Add ``validation_error``: the first failing rule's label, else null."""
    return df.withColumn(ERROR, rule_label(spec))


def version_order(df_columns: list[str], spec: FeedSpec = RECALL_FEED) -> list[Column]:
    """Total version order, best first.

    The feed's own order (newest report, then classification date, then
    source file) comes first; every remaining column follows ascending with
    nulls last, so ties are broken the same way on every run.
    """
    order = [
        F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last()
        for c, desc in spec.version_order
    ]
    used = {*spec.key, *(c for c, _ in spec.version_order), ERROR}
    order += [F.col(c).asc_nulls_last() for c in df_columns if c not in used]
    return order


def oldest_first_order(df_columns: list[str], spec: FeedSpec = RECALL_FEED) -> list[Column]:
    """The exact reverse of :func:`version_order`."""
    order = [
        F.col(c).asc_nulls_first() if desc else F.col(c).desc_nulls_first()
        for c, desc in spec.version_order
    ]
    used = {*spec.key, *(c for c, _ in spec.version_order), ERROR}
    order += [F.col(c).desc_nulls_first() for c in df_columns if c not in used]
    return order


def latest_versions(passing: DataFrame, spec: FeedSpec = RECALL_FEED) -> DataFrame:
    """One row per key: its best version. Rows must have non-null keys."""
    cols = passing.columns
    w = Window.partitionBy(*spec.key).orderBy(*version_order(cols, spec))
    return (
        passing.withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def with_file_places(scanned: DataFrame) -> DataFrame:
    """``scanned``, read straight from Parquet files, with the file and place of each row as its id."""
    return scanned.withColumn(ROW_ID, F.struct("_metadata.file_path", "_metadata.row_index"))


def with_row_ids(df: DataFrame) -> DataFrame:
    """``df`` with row ids: as it is if it has some, else numbered and written once."""
    return df if ROW_ID in df.columns else stored(df.withColumn(ROW_ID, F.monotonically_increasing_id()), "numbered-rows")


def without_rows(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The ``rows`` whose row ids are not among those of ``chosen``."""
    in_files = isinstance(rows.schema[ROW_ID].dataType, T.StructType)
    number = F.col(f"{ROW_ID}.row_index") if in_files else F.col(ROW_ID)
    where = {"_file": F.col(f"{ROW_ID}.file_path") if in_files else F.lit(""), "_bucket": F.bitmap_bucket_number(number)}
    place = F.bitmap_bit_position(number)
    bitmaps = chosen.select(ROW_ID).withColumns(where).groupBy(*where).agg(F.bitmap_construct_agg(place).alias("_bits"))
    # Stored first: the join then knows how small they are before it would shuffle the rows.
    met = rows.withColumns(where).join(stored(bitmaps, "row-bitmaps"), list(where), "left")
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    taken = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return met.where(~taken).drop(*where, "_bits")


def valid_rows(df: DataFrame, spec: FeedSpec = RECALL_FEED) -> DataFrame:
    """The newest version of every key among the rows that pass all rules."""
    return latest_versions(df.where(rule_label(spec).isNull()), spec)


def classify(df: DataFrame, spec: FeedSpec = RECALL_FEED) -> tuple[DataFrame, DataFrame]:
    """Split cleaned rows into (valid, quarantine).

    ``valid`` has the input columns; ``quarantine`` adds ``validation_error``
    and holds rule failures plus every superseded version, exact repeats
    included. The winners are stored, since both tables need them.
    """
    rows = with_row_ids(df)
    valid = stored(valid_rows(rows, spec), "valid-rows")
    others = validate(without_rows(rows, valid), spec)
    reason = F.coalesce(ERROR, F.lit(spec.duplicate_label))
    return valid.drop(ROW_ID), others.withColumn(ERROR, reason).drop(ROW_ID)


def classify_labelled(df: DataFrame, spec: FeedSpec = RECALL_FEED) -> DataFrame:
    """Every input row once, with ``validation_error`` null for the valid ones."""
    rows = with_row_ids(df)
    winners = valid_rows(rows, spec).select(ROW_ID, F.lit(True).alias("_valid"))
    flagged = validate(rows, spec).join(winners, ROW_ID, "left")
    superseded = F.when(F.col("_valid").isNull(), F.lit(spec.duplicate_label))
    return flagged.withColumn(ERROR, F.coalesce(ERROR, superseded)).drop(ROW_ID, "_valid")


def summarize(labelled: DataFrame) -> DataFrame:
    """Raw, valid and invalid counts of a labelled batch, in one pass."""
    return labelled.agg(
        F.count(F.lit(1)).alias("raw_record_count"),
        F.count_if(F.col(ERROR).isNull()).alias("valid_record_count"),
        F.count_if(F.col(ERROR).isNotNull()).alias("invalid_record_count"),
    )


def count_by_reason(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per reason, largest first, then by reason."""
    return (
        quarantine.where(F.col(ERROR).isNotNull())
        .groupBy(ERROR)
        .agg(F.count(F.lit(1)).alias("invalid_record_count"))
        .orderBy(F.col("invalid_record_count").desc(), F.col(ERROR).asc())
    )


def summarize_cleaned(cleaned: DataFrame, spec: FeedSpec = RECALL_FEED) -> DataFrame:
    """Raw, valid and invalid counts straight from cleaned rows.

    Exactly one row per distinct key among rule-passing rows is valid, so the
    valid count is that distinct count; everything else is invalid. This
    needs one aggregation (distinct keys combined map-side), not the full
    classification.
    """
    label = rule_label(spec)
    key = F.when(label.isNull(), F.struct(*[F.col(k) for k in spec.key]))
    counts = cleaned.agg(
        F.count(F.lit(1)).alias("raw_record_count"),
        F.count_distinct(key).alias("valid_record_count"),
    )
    return counts.select(
        "raw_record_count",
        "valid_record_count",
        (F.col("raw_record_count") - F.col("valid_record_count")).alias("invalid_record_count"),
    )


def reason_counts_cleaned(cleaned: DataFrame, spec: FeedSpec = RECALL_FEED) -> DataFrame:
    """Rejected rows per reason from cleaned rows, without ranking versions.

    Rule failures are counted directly; superseded versions are the
    rule-passing rows minus one per distinct key.
    """
    label = rule_label(spec)
    key = F.when(label.isNull(), F.struct(*[F.col(k) for k in spec.key]))
    row = cleaned.agg(
        *[F.count_if(label == F.lit(name)).alias(f"_r{i}") for i, (_, name) in enumerate(spec.rules)],
        F.count_if(label.isNull()).alias("_passing"),
        F.count_distinct(key).alias("_keys"),
    )
    pairs = [F.struct(F.lit(name).alias(ERROR), F.col(f"_r{i}").alias("invalid_record_count"))
             for i, (_, name) in enumerate(spec.rules)]
    pairs.append(
        F.struct(
            F.lit(spec.duplicate_label).alias(ERROR),
            (F.col("_passing") - F.col("_keys")).alias("invalid_record_count"),
        )
    )
    return (
        row.select(F.inline(F.array(*pairs)))
        .where(F.col("invalid_record_count") > 0)
        .orderBy(F.col("invalid_record_count").desc(), F.col(ERROR).asc())
    )
