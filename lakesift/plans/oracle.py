"""DuckDB SQL that states what each query returns, for tests.

Each ``<query>.sql`` file beside this module is plain DuckDB SQL over the
feed's tables registered as views under their names. The shared steps are
kept once, in ``cleaned_records.sql``, ``classified_records.sql`` and
``merged_curated.sql``; a query file names one as ``{{name}}``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_FRAGMENTS = ("merged_curated", "classified_records", "cleaned_records")


def _expand(sql: str) -> str:
    for name in _FRAGMENTS:
        token = "{{" + name + "}}"
        if token in sql:
            body = _expand((_HERE / f"{name}.sql").read_text())
            sql = sql.replace(token, f"(\n{body}\n) AS {name}")
    return sql


def oracle_for(name: str) -> str:
    """The complete DuckDB SQL of one query."""
    return _expand((_HERE / f"{name}.sql").read_text())


def expand(sql: str) -> str:
    """Replace the shared-step names in any SQL text with their subqueries."""
    return _expand(sql)


def oracle_queries() -> dict[str, str]:
    """Every query that has oracle SQL, by name."""
    return {
        p.stem: oracle_for(p.stem)
        for p in sorted(_HERE.glob("*.sql"))
        if p.stem not in _FRAGMENTS
    }
