"""Scalar column functions used to clean and normalise feed values.

All of them are built from Spark's native expressions, so they run inside
whole-stage code generation and never leave the JVM. None of them depends
on ANSI mode being on or off.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trimmed values that mean "no value"; matching is case-sensitive.
DEFAULT_SENTINELS = ("", "N/A", "null", "NULL")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs and no-break spaces stay)."""
    return F.trim(_col(c))


def null_if_blank(c, sentinels=DEFAULT_SENTINELS) -> Column:
    """Trim spaces, then turn the empty string and the null sentinels into null."""
    trimmed = trim_spaces(c)
    return F.when(~trimmed.isin(*sentinels), trimmed)


def join_list(c, sep: str = "|") -> Column:
    """Join a string list in order, skipping null elements.

    A null or empty list gives null; ``[null]`` gives the empty string.
    Elements are not cleaned.
    """
    arr = _col(c)
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))


def is_compact_date_text(c) -> Column:
    """True when the text is exactly eight ASCII digits."""
    return _col(c).rlike(r"^[0-9]{8}\z")


def parse_compact_date(c, fmt: str = "yyyyMMdd") -> Column:
    """Parse eight-digit ``yyyyMMdd`` text into a date; anything else is null."""
    text = _col(c)
    return F.when(is_compact_date_text(text), F.try_to_date(text, fmt))


def clean_compact_date(c, sentinels=DEFAULT_SENTINELS) -> Column:
    """Clean as text, then parse as a compact date.

    Only sentinels of eight digits are looked for, since no other could be read as a date.
    Less generated code lets the JVM compile the whole projection.
    """
    return parse_compact_date(null_if_blank(c, [s for s in sentinels if re.fullmatch("[0-9]{8}", s)]))


def parse_iso_date(c) -> Column:
    """Parse ``yyyy-MM-dd`` text (exactly that shape) into a date, else null."""
    text = _col(c)
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd")
    )


def date_literal(value) -> Column:
    """A validated date constant from ``yyyy-MM-dd`` text or a ``date``."""
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value.strip())
    if not isinstance(value, _dt.date):
        raise ValueError(f"not a date: {value!r}")
    return F.lit(value)


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def truncate_text(c, n: int) -> Column:
    """The first ``n`` characters (code points) of a string; null stays null."""
    return F.substring(_col(c), 1, n)


def class_label(c) -> Column:
    """Classification trimmed of spaces and lower-cased, for case-free matching."""
    return F.lower(trim_spaces(c))


def is_class_i(c) -> Column:
    """True when the classification reads 'class i', ignoring case and outer spaces."""
    return F.coalesce(class_label(c) == F.lit("class i"), F.lit(False))


def nfc(c) -> Column:
    """Unicode NFC composition in the JVM, through the ICU library that Spark ships with.

    Null stays null (the normalizer is never called on it).
    """
    text = _col(c)
    return F.when(
        text.isNotNull(),
        F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)),
    )


def firm_key(c) -> Column:
    """Canonical firm key: NFC, lower-cased, white space runs collapsed, trimmed.

    White space is Unicode white space (tabs and no-break spaces included),
    so spellings that differ only in case, spacing or composition share one
    key.
    """
    collapsed = F.regexp_replace(F.lower(nfc(c)), r"(?U)\s+", " ")
    return trim_spaces(collapsed)


def split_list(c, sep: str = "|") -> Column:
    """Split a joined list back into its elements (null stays null)."""
    return F.split(_col(c), re.escape(sep), -1)
