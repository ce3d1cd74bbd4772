"""Data-quality profiles of the raw feed and of its classification.

Column profiles compute every column's measure in one aggregate pass and
unpivot the single result row afterwards, so the data is never multiplied
by the number of columns. Grouped profiles pre-aggregate on the exact value
before any coarser grouping, so a hot value costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesift.functions.cleaning import (
    DEFAULT_SENTINELS,
    firm_key,
    is_compact_date_text,
    parse_compact_date,
    trim_spaces,
    utc_date,
)
from lakesift.operators.quality import ERROR, oldest_first_order
from lakesift.plans.records import cleaned_records
from lakesift.sources.tables import recall_records
from lakesift.spec import RECALL_FEED

RULE_LABELS = tuple(label for _, label in RECALL_FEED.rules)


def _unpivot(row: DataFrame, names: list[str], measures: dict[str, list[Column]], name_col: str):
    """Turn one aggregate row into one row per name: (name, measure...)."""
    structs = [
        F.struct(F.lit(n).alias(name_col), *[m[i].alias(k) for k, m in measures.items()])
        for i, n in enumerate(names)
    ]
    return row.select(F.inline(F.array(*structs)))


def column_completeness_of(cleaned: DataFrame) -> DataFrame:
    cols = RECALL_FEED.record_columns
    row = cleaned.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count(F.col(c)).alias(f"_nn_{c}") for c in cols]
    )
    out = _unpivot(
        row,
        cols,
        {
            "non_null_count": [F.col(f"_nn_{c}") for c in cols],
            "null_count": [F.col("_n") - F.col(f"_nn_{c}") for c in cols],
            "null_share": [F.try_divide(F.col("_n") - F.col(f"_nn_{c}"), F.col("_n")) for c in cols],
        },
        "column_name",
    )
    return out.select(
        "column_name",
        F.col("non_null_count").cast("bigint"),
        F.col("null_count").cast("bigint"),
        F.col("null_share").cast("double"),
    )


def column_completeness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts and shares of each cleaned record column, every row counted."""
    return column_completeness_of(cleaned_records(spark, tables_dir))


def sentinel_profile_of(raw: DataFrame) -> DataFrame:
    fields = [*RECALL_FEED.text_fields, *RECALL_FEED.date_fields]
    # A raw null and the sentinel text 'null' share the kind 'null'.
    kinds = ["null", "blank", *[s for s in DEFAULT_SENTINELS if s and s != "null"]]

    def kind_cond(field: str, kind: str) -> Column:
        if kind == "null":
            return F.col(field).isNull() | (trim_spaces(field) == "null")
        if kind == "blank":
            return trim_spaces(field) == ""
        return trim_spaces(field) == kind

    row = raw.agg(
        *[F.count_if(kind_cond(f, k)).alias(f"_{i}_{j}") for i, f in enumerate(fields) for j, k in enumerate(kinds)]
    )
    structs = [
        F.struct(
            F.lit(f).alias("column_name"), F.lit(k).alias("kind"), F.col(f"_{i}_{j}").alias("value_count")
        )
        for i, f in enumerate(fields)
        for j, k in enumerate(kinds)
    ]
    return row.select(F.inline(F.array(*structs))).where(F.col("value_count") > 0)


def sentinel_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each raw text and date field arrives null, blank or as a null sentinel."""
    return sentinel_profile_of(recall_records(spark, tables_dir))


def unparseable_dates_of(raw: DataFrame) -> DataFrame:
    fields = list(RECALL_FEED.date_fields)
    pairs = F.array(
        *[F.struct(F.lit(f).alias("column_name"), trim_spaces(f).alias("raw_value")) for f in fields]
    )
    values = raw.select(F.inline(pairs))
    v = F.col("raw_value")
    bad = (
        v.isNotNull()
        & ~v.isin(*DEFAULT_SENTINELS)
        & F.coalesce(~is_compact_date_text(v) | parse_compact_date(v).isNull(), F.lit(True))
    )
    return values.where(bad).groupBy("column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("value_count")
    )


def unparseable_date_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw date texts that are present but not valid compact dates, with counts."""
    return unparseable_dates_of(recall_records(spark, tables_dir))


def width_overflow_of(cleaned: DataFrame) -> DataFrame:
    widths = {c: w for c, w in RECALL_FEED.view_widths.items() if c in cleaned.columns}
    names = list(widths)
    row = cleaned.agg(
        *[F.count_if(F.char_length(c) > w).alias(f"_o_{c}") for c, w in widths.items()],
        *[F.max(F.char_length(c)).alias(f"_m_{c}") for c in names],
    )
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(widths[c]).cast("int").alias("width"),
            F.col(f"_o_{c}").alias("overflow_count"),
            F.col(f"_m_{c}").cast("int").alias("max_length"),
        )
        for c in names
    ]
    return row.select(F.inline(F.array(*structs))).where(F.col("overflow_count") > 0)


def width_overflow_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned columns holding values longer than the published views declare."""
    return width_overflow_of(cleaned_records(spark, tables_dir))


# One upper-case letter, '-', four or more digits, '-', a four-digit year.
RECALL_NUMBER_PATTERN = r"^[A-Z]-[0-9]{4,}-[0-9]{4}\z"


def recall_number_format_of(raw: DataFrame) -> DataFrame:
    rn = trim_spaces("recall_number")
    return (
        raw.select(rn.alias("recall_number"))
        .where((F.col("recall_number") != "") & ~F.col("recall_number").rlike(RECALL_NUMBER_PATTERN))
        .groupBy("recall_number")
        .agg(F.count(F.lit(1)).alias("record_count"))
    )


def recall_number_format_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall numbers that do not follow the letter-digits-year pattern."""
    return recall_number_format_of(recall_records(spark, tables_dir))


def key_case_collisions_of(cleaned: DataFrame) -> DataFrame:
    exact = (
        cleaned.where(F.col("event_id").isNotNull() & F.col("recall_number").isNotNull())
        .groupBy("event_id", "recall_number")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    folded = exact.groupBy(
        F.upper("event_id").alias("folded_event_id"), F.upper("recall_number").alias("folded_recall_number")
    ).agg(F.count(F.lit(1)).alias("variant_count"), F.sum("_rows").cast("bigint").alias("record_count"))
    return folded.where(F.col("variant_count") > 1)


def key_case_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall keys that differ only by letter case."""
    return key_case_collisions_of(cleaned_records(spark, tables_dir))


def firm_name_variants_of(cleaned: DataFrame) -> DataFrame:
    # Count rows per exact spelling first; the firm key is then computed
    # once per distinct spelling.
    names = (
        cleaned.where(F.col("recalling_firm").isNotNull())
        .groupBy("recalling_firm")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    keyed = names.withColumn("firm_key", firm_key("recalling_firm"))
    grouped = keyed.groupBy("firm_key").agg(
        F.count(F.lit(1)).alias("variant_count"),
        F.sort_array(F.collect_list("recalling_firm")).alias("variants"),
        F.sum("_rows").cast("bigint").alias("record_count"),
    )
    return grouped.where(F.col("variant_count") > 1)


def firm_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firm spellings that differ only in case, spacing or Unicode composition."""
    return firm_name_variants_of(cleaned_records(spark, tables_dir))


LAG_BUCKETS = (("negative", None, -1), ("0-30", 0, 30), ("31-180", 31, 180), ("181-365", 181, 365), ("366+", 366, None))


def late_arrival_lag_of(cleaned: DataFrame) -> DataFrame:
    lag = F.datediff(utc_date("file_modified_at"), F.col("report_date"))
    bucket = None
    for name, lo, hi in LAG_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (lag >= lo)
        if hi is not None:
            cond = cond & (lag <= hi)
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    return (
        cleaned.where(F.col("report_date").isNotNull())
        .select(bucket.alias("lag_bucket"), lag.alias("_lag"))
        .groupBy("lag_bucket")
        .agg(F.count(F.lit(1)).alias("record_count"), F.max("_lag").cast("int").alias("max_lag_days"))
    )


def late_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of days between a record's report date and its file's landing."""
    return late_arrival_lag_of(cleaned_records(spark, tables_dir, keep=("file_modified_at",)))


def counts_with_winners(cleaned: DataFrame, group: Column, aggs: list[Column], spec=RECALL_FEED) -> DataFrame:
    """Per group of validated rows: ``aggs``, rule-passing rows and key winners.

    A group's superseded rows are its rule-passing rows (``passing_count``)
    minus the key winners it holds (``valid_count``), so no superseded row
    is materialised: one aggregation over the labelled rows (combined
    map-side) and one over the winners (a partial per-key limit before its
    shuffle), joined on the group. Both sides hold one row per group. The
    group column is named ``group``.
    """
    from lakesift.operators.quality import latest_versions, validate

    labelled = validate(cleaned, spec).withColumn("group", group)
    e = F.col(ERROR)
    per_group = labelled.groupBy("group").agg(*aggs, F.count_if(e.isNull()).alias("passing_count"))
    winners = (
        latest_versions(labelled.where(e.isNull()).drop(ERROR), spec)
        .groupBy(F.col("group").alias("winner_group"))
        .agg(F.count(F.lit(1)).alias("winner_count"))
    )
    return per_group.join(winners, F.col("group").eqNullSafe(F.col("winner_group")), "left").select(
        *per_group.columns,
        F.coalesce(F.col("winner_count"), F.lit(0).cast("bigint")).alias("valid_count"),
    )


def file_quality_of(cleaned: DataFrame, spec=RECALL_FEED) -> DataFrame:
    """Per file: records, winners, each rule failure and superseded versions."""
    e = F.col(ERROR)
    counts = counts_with_winners(
        cleaned,
        F.col("source_file"),
        [
            F.min("file_modified_at").alias("landed_at"),
            F.count(F.lit(1)).alias("record_count"),
            F.count_if(e == "missing_event_id").alias("missing_event_id_count"),
            F.count_if(e == "missing_recall_number").alias("missing_recall_number_count"),
            F.count_if(e == "invalid_report_date").alias("invalid_report_date_count"),
        ],
        spec,
    )
    return counts.select(
        F.col("group").alias("source_file"),
        "landed_at",
        "record_count",
        "valid_count",
        "missing_event_id_count",
        "missing_recall_number_count",
        "invalid_report_date_count",
        (F.col("passing_count") - F.col("valid_count")).alias("duplicate_count"),
    )


def file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw file: records, valid rows and each rejection reason."""
    return file_quality_of(cleaned_records(spark, tables_dir, keep=("file_modified_at",)))


def daily_ingest_quality_of(cleaned: DataFrame, spec=RECALL_FEED) -> DataFrame:
    """Per UTC landing day: files, records, rule failures, superseded versions, reject share."""
    e = F.col(ERROR)
    counts = counts_with_winners(
        cleaned,
        utc_date("file_modified_at"),
        [
            F.count_distinct("source_file").alias("file_count"),
            F.count(F.lit(1)).alias("record_count"),
            F.count_if(e.isin(*RULE_LABELS)).alias("rejected_count"),
        ],
        spec,
    )
    return counts.select(
        F.col("group").alias("landing_date"),
        "file_count",
        "record_count",
        "rejected_count",
        (F.col("passing_count") - F.col("valid_count")).alias("duplicate_count"),
        F.try_divide(F.col("rejected_count"), F.col("record_count")).cast("double").alias("reject_share"),
    )


def daily_ingest_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC landing day: files, records, rule failures, duplicates and reject share."""
    return daily_ingest_quality_of(cleaned_records(spark, tables_dir, keep=("file_modified_at",)))


def firm_reject_rates_of(cleaned: DataFrame, spec=RECALL_FEED) -> DataFrame:
    """Per recalling firm (as cleaned; null is its own group): rejections by rule and share.

    Superseded versions are counted apart from rule failures: they are not
    feed errors. A firm holding a third of all rows is one row per map task
    before each shuffle (map-side combine and the partial per-key limit).
    """
    e = F.col(ERROR)
    counts = counts_with_winners(
        cleaned,
        F.col("recalling_firm"),
        [F.count(F.lit(1)).alias("record_count"), *[F.count_if(e == r).alias(f"{r}_count") for r in RULE_LABELS]],
        spec,
    )
    rejected = sum((F.col(f"{r}_count") for r in RULE_LABELS[1:]), F.col(f"{RULE_LABELS[0]}_count"))
    return counts.select(
        F.col("group").alias("recalling_firm"),
        "record_count",
        *[f"{r}_count" for r in RULE_LABELS],
        rejected.alias("rejected_count"),
        (F.col("passing_count") - F.col("valid_count")).alias("superseded_count"),
        F.try_divide(rejected, F.col("record_count")).cast("double").alias("reject_share"),
    )


def firm_reject_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recalling firm: records each rule rejected and the reject share, to route feed fixes."""
    return firm_reject_rates_of(cleaned_records(spark, tables_dir))


def quarantine_reason_trend_of(cleaned: DataFrame, spec=RECALL_FEED) -> DataFrame:
    """Per UTC landing month and rejection reason: rows quarantined, share and monthly change.

    Every reason appears for every month in which records landed, with zero
    when none were rejected for it, so a reason that starts failing shows up
    as a rise from zero. ``change_from_prior_month`` compares with the
    calendar month before and is null when no records landed in it. The
    window runs over the monthly aggregate, one row per month and reason.
    """
    from pyspark.sql import Window

    e = F.col(ERROR)
    month = F.trunc(utc_date("file_modified_at"), "month")
    counts = counts_with_winners(
        cleaned,
        month,
        [F.count(F.lit(1)).alias("record_count"), *[F.count_if(e == r).alias(r) for r in RULE_LABELS]],
        spec,
    ).withColumn(spec.duplicate_label, F.col("passing_count") - F.col("valid_count"))
    reasons = [*RULE_LABELS, spec.duplicate_label]
    per_reason = counts.select(
        F.col("group").alias("landing_month"),
        "record_count",
        F.inline(
            F.array(*[F.struct(F.lit(r).alias(ERROR), F.col(r).alias("quarantined_count")) for r in reasons])
        ),
    )
    w = Window.partitionBy(ERROR).orderBy("landing_month")
    prior_month = F.lag("landing_month").over(w)
    prior_count = F.when(
        F.add_months(prior_month, 1) == F.col("landing_month"), F.lag("quarantined_count").over(w)
    )
    return per_reason.select(
        "landing_month",
        ERROR,
        "quarantined_count",
        "record_count",
        F.try_divide(F.col("quarantined_count"), F.col("record_count")).cast("double").alias("share"),
        (F.col("quarantined_count") - prior_count).alias("change_from_prior_month"),
    )


def quarantine_reason_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly quarantine counts per reason by landing month, to spot feed regressions."""
    return quarantine_reason_trend_of(cleaned_records(spark, tables_dir, keep=("file_modified_at",)))


def passing_records(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    """Rule-passing cleaned rows: every version of every key, winners and superseded alike."""
    from lakesift.operators.quality import validate

    labelled = validate(cleaned_records(spark, tables_dir, keep=keep))
    return labelled.where(F.col(ERROR).isNull()).drop(ERROR)


def valid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid rows: the winning version of each key, without building the quarantine."""
    from lakesift.operators.quality import latest_versions

    return latest_versions(passing_records(spark, tables_dir))


def out_of_order_of(passing: DataFrame, spec=RECALL_FEED) -> DataFrame:
    """Keys of two or more versions whose winner landed before the last-landed version.

    Per key, the last landing time and version count combine map-side; the
    winner's landing time comes from the partial per-key limit. Both sides
    hold one row per key when they are joined.
    """
    from lakesift.operators.quality import latest_versions

    key = list(spec.key)
    per_key = passing.groupBy(*key).agg(
        F.max("file_modified_at").alias("last_landed_at"),
        F.count(F.lit(1)).alias("version_count"),
    )
    winners = latest_versions(passing, spec).select(*key, F.col("file_modified_at").alias("winner_landed_at"))
    return (
        per_key.join(winners, key)
        .where((F.col("version_count") >= 2) & (F.col("winner_landed_at") < F.col("last_landed_at")))
        .select(*key, "winner_landed_at", "last_landed_at", "version_count")
    )


def out_of_order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose winning version landed before some superseded version."""
    return out_of_order_of(passing_records(spark, tables_dir, keep=("file_modified_at",)))


def status_transitions_of(passing: DataFrame) -> DataFrame:
    """Status changes between consecutive versions of each key, oldest first.

    Exact copies sit next to each other in the total version order and never
    change status, so they are collapsed first (a distinct with map-side
    combine); a large group of copies then costs one row. Each distinct
    version is then paired with the previous one, with keys of many
    versions split into range segments (see :func:`rank_within_key`).
    """
    from lakesift.operators.ordering import rank_within_key

    cols = list(RECALL_FEED.curated_columns)
    versions = passing.select(*cols).distinct()
    ranked = rank_within_key(
        versions, list(RECALL_FEED.key), oldest_first_order(cols), previous=["status"], rank_col="_pos"
    )
    return (
        ranked.where((F.col("_pos") > 1) & ~F.col("previous_status").eqNullSafe(F.col("status")))
        .groupBy(F.col("previous_status").alias("from_status"), F.col("status").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("transition_count"))
    )


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of status changes between consecutive versions of the same key."""
    return status_transitions_of(passing_records(spark, tables_dir))


def event_rollup_of(valid: DataFrame) -> DataFrame:
    return valid.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("recall_count"),
        F.count_distinct("recalling_firm").alias("firm_count"),
        F.min("report_date").alias("first_report_date"),
        F.max("report_date").alias("last_report_date"),
        F.sort_array(F.collect_set("classification")).alias("classes"),
    )


def event_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recall event: valid recalls, firms, report date span and classes."""
    return event_rollup_of(valid_records(spark, tables_dir))


def heavy_hitters_of(valid: DataFrame, share: float = 0.01) -> DataFrame:
    """Firms holding at least ``share`` of valid records.

    Counts are exact (a grouped count with map-side combine), which meets
    any estimate's bounds; the total is a scalar subquery, not a join.
    """
    valid = valid.where(F.col("recalling_firm").isNotNull())
    total = valid.agg(F.count(F.lit(1))).scalar()
    counts = valid.groupBy("recalling_firm").agg(F.count(F.lit(1)).cast("double").alias("est_count"))
    return counts.where(F.col("est_count") >= total * F.lit(share)).select(
        "recalling_firm", "est_count", (F.col("est_count") / total).alias("est_share")
    )


def heavy_hitter_firms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firms holding at least one percent of valid recall records."""
    return heavy_hitters_of(valid_records(spark, tables_dir))
