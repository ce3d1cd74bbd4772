"""Feed specification: the fields, sentinels, rules and layout of a record feed.

Every operator in the package is driven by a :class:`FeedSpec`, so a new
JSON feed only needs a new instance. ``RECALL_FEED`` describes the
drug-recall enforcement feed this package was built for.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class FeedSpec:
    """Declarative description of one nested JSON record feed."""

    # Free-text record fields, in output order.
    text_fields: tuple[str, ...]
    # Compact-date record fields (``yyyyMMdd`` text), in output order.
    date_fields: tuple[str, ...]
    # Name of the record's struct of string lists.
    list_struct: str
    # Fields of that struct; each is pipe-joined into one output column.
    list_fields: tuple[str, ...]
    # Record fields carried by the feed but not kept in the curated table.
    dropped_fields: tuple[str, ...]
    # Composite business key.
    key: tuple[str, ...]
    # Ordered validation rules: (column that must be non-null, error label).
    rules: tuple[tuple[str, str], ...]
    # Label given to superseded versions of a key.
    duplicate_label: str
    # Version order: (column, descending?) pairs, best version first.
    version_order: tuple[tuple[str, bool], ...]
    # Date column the partition columns derive from.
    partition_date: str
    partition_columns: tuple[str, ...] = ("report_year", "report_month")
    # Values that mean "no value" after trimming; compared case-sensitively.
    null_sentinels: tuple[str, ...] = ("", "N/A", "null", "NULL")
    list_separator: str = "|"
    # Text fields of the feed that the curated output leaves out.
    unused_text_fields: tuple[str, ...] = ()
    compact_date_format: str = "yyyyMMdd"
    # Widths the published SQL views declare, in characters.
    view_widths: dict = field(default_factory=dict)

    @property
    def record_columns(self) -> list[str]:
        """The cleaned record columns: text, dates, then joined lists."""
        return [*self.text_fields, *self.date_fields, *self.list_fields]

    @property
    def curated_columns(self) -> list[str]:
        """Columns of the curated table, in storage order."""
        return [*self.record_columns, "source_file", "ingest_date", *self.partition_columns]

    @property
    def quarantine_columns(self) -> list[str]:
        return [*self.curated_columns, "validation_error"]

    @property
    def curated_view_columns(self) -> list[str]:
        """Curated view order: ingest_date comes before source_file."""
        return [*self.record_columns, "ingest_date", "source_file", *self.partition_columns]

    @property
    def quarantine_view_columns(self) -> list[str]:
        return [*self.record_columns, "ingest_date", "source_file", "validation_error"]

    def raw_record_schema(self) -> T.StructType:
        """Schema of one raw record as the feed sends it (all text)."""
        lists = T.StructType(
            [T.StructField(f, T.ArrayType(T.StringType())) for f in self.list_fields]
        )
        return T.StructType(
            [T.StructField(f, T.StringType()) for f in (*self.text_fields, *self.date_fields)]
            + [T.StructField(f, T.StringType()) for f in self.dropped_fields]
            + [T.StructField(self.list_struct, lists)]
        )

    def curated_schema(self) -> T.StructType:
        fields = (
            [T.StructField(f, T.StringType()) for f in self.text_fields]
            + [T.StructField(f, T.DateType()) for f in self.date_fields]
            + [T.StructField(f, T.StringType()) for f in self.list_fields]
            + [
                T.StructField("source_file", T.StringType()),
                T.StructField("ingest_date", T.DateType()),
            ]
            + [T.StructField(c, T.IntegerType()) for c in self.partition_columns]
        )
        return T.StructType(fields)

    def quarantine_schema(self) -> T.StructType:
        return T.StructType(
            self.curated_schema().fields + [T.StructField("validation_error", T.StringType())]
        )


RECALL_FEED = FeedSpec(
    text_fields=(
        "event_id",
        "recall_number",
        "status",
        "classification",
        "product_type",
        "recalling_firm",
        "city",
        "state",
        "country",
        "distribution_pattern",
        "reason_for_recall",
        "product_description",
    ),
    date_fields=(
        "report_date",
        "recall_initiation_date",
        "center_classification_date",
        "termination_date",
    ),
    unused_text_fields=("voluntary_mandated", "product_quantity", "code_info"),
    list_struct="product_ids",
    list_fields=("brand_name", "generic_name", "manufacturer_name", "product_ndc", "route"),
    dropped_fields=("voluntary_mandated", "product_quantity", "code_info"),
    key=("event_id", "recall_number"),
    rules=(
        ("event_id", "missing_event_id"),
        ("recall_number", "missing_recall_number"),
        ("report_date", "invalid_report_date"),
    ),
    duplicate_label="duplicate_event_recall",
    version_order=(
        ("report_date", True),
        ("center_classification_date", True),
        ("source_file", True),
    ),
    partition_date="report_date",
    # Character widths declared by the published SQL views.
    view_widths={
        "event_id": 50,
        "recall_number": 50,
        "status": 50,
        "classification": 50,
        "product_type": 100,
        "recalling_firm": 300,
        "city": 100,
        "state": 50,
        "country": 100,
        "distribution_pattern": 500,
        "reason_for_recall": 2000,
        "product_description": 2000,
        "brand_name": 1000,
        "generic_name": 1000,
        "manufacturer_name": 1000,
        "product_ndc": 1000,
        "route": 500,
        "source_file": 1000,
        "validation_error": 100,
    },
)
