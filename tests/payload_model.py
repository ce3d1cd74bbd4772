"""A plain-Python model of envelope parsing, used as the brute-force check."""

from __future__ import annotations

import json

TEXT_FIELDS = (
    "event_id", "recall_number", "status", "classification", "product_type", "recalling_firm",
    "city", "state", "country", "distribution_pattern", "reason_for_recall", "product_description",
    "report_date", "recall_initiation_date", "center_classification_date", "termination_date",
)
UNUSED_FIELDS = ("voluntary_mandated", "product_quantity", "code_info")
LIST_FIELDS = ("brand_name", "generic_name", "manufacturer_name", "product_ndc", "route")


def _text_ok(v) -> bool:
    return v is None or (isinstance(v, (str, int, float)) and not isinstance(v, bool))


def _shape_error(rec) -> bool:
    if not isinstance(rec, dict):
        return False
    if any(not _text_ok(rec.get(f)) for f in (*TEXT_FIELDS, *UNUSED_FIELDS)):
        return True
    ids = rec.get("product_ids")
    if ids is None:
        return False
    if not isinstance(ids, dict):
        return True
    return any(not (ids.get(f) is None or isinstance(ids.get(f), list)) for f in LIST_FIELDS)


def parse_file(body: bytes) -> dict:
    """Parse outcome of one file: status and counts."""
    out = {"parse_status": "ok", "record_count": 0, "null_element_count": 0, "shape_error_count": 0}
    if len(body) == 0:
        out["parse_status"] = "empty"
        return out
    if body.startswith(b"\xef\xbb\xbf"):
        body = body[3:]
    try:
        doc = json.loads(body.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        doc = None
    if not isinstance(doc, dict):
        out["parse_status"] = "corrupt"
        return out
    results = doc.get("results")
    if isinstance(results, list):
        out["null_element_count"] = sum(1 for r in results if r is None)
        records = [r for r in results if r is not None]
    else:
        records = []
    if not records:
        out["parse_status"] = "no_results"
        return out
    out["record_count"] = len(records)
    out["shape_error_count"] = sum(1 for r in records if _shape_error(r))
    return out


SENTINELS = ("", "N/A", "null", "NULL")


def _text(v):
    if v is None or isinstance(v, (bool, list, dict)):
        return None
    s = str(v).strip(" ")
    return None if s in SENTINELS else s


def _date(v):
    import datetime as dt

    s = _text(v)
    if s is None or len(s) != 8 or not s.isascii() or not s.isdigit():
        return None
    try:
        return dt.date(int(s[:4]), int(s[4:6]), int(s[6:]))
    except ValueError:
        return None


def _joined(v):
    if not isinstance(v, list) or not v:
        return None
    if any(not (x is None or isinstance(x, str)) for x in v):
        return None
    return "|".join(x for x in v if x is not None)


def flatten_file(path: str, body: bytes, ingest_date):
    """Cleaned 25-column rows of one file, as the transform should produce them."""
    if not body or parse_file(body)["parse_status"] != "ok":
        return []
    if body.startswith(b"\xef\xbb\xbf"):
        body = body[3:]
    rows = []
    for rec in json.loads(body.decode("utf-8"))["results"]:
        if rec is None:
            continue
        rec = rec if isinstance(rec, dict) else {}
        ids = rec.get("product_ids")
        ids = ids if isinstance(ids, dict) else {}
        text = [_text(rec.get(f)) for f in TEXT_FIELDS[:12]]
        dates = [_date(rec.get(f)) for f in TEXT_FIELDS[12:]]
        lists = [_joined(ids.get(f)) for f in LIST_FIELDS]
        report = dates[0]
        rows.append((*text, *dates, *lists, _text(path), ingest_date,
                     report.year if report else None, report.month if report else None))
    return rows
