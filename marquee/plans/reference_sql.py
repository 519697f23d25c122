"""Reference SQL (DuckDB dialect) stating what each job returns, for differential tests.

Each file ``sql/<job>.sql`` is one SELECT over the raw tables registered as
views under their table names.  Shared steps (the title catalog, the merged
movie tables, ...) live in their own files and are prepended as common table
expressions when a query names them.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Shared steps, each may use the ones listed before it.
BLOCKS = (
    "title_catalog",
    "imputed_catalog",
    "box_office_fields",
    "box_office_clean",
    "chart_records",
    "site_ingest",
    "site_catalog",
    "movies_wide",
    "movies_final",
    "analysis_table",
    "feature_source",
    "feature_codes",
    "feature_table",
    "weather_readings",
    "listing_fields",
)


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _uses(sql: str, block: str) -> bool:
    code = "\n".join(line.split("--", 1)[0] for line in sql.splitlines())
    return re.search(rf"\b{block}\b", code) is not None


def reference_sql(name: str) -> str:
    """The complete SQL of job ``name``, with the shared steps it needs as a WITH clause."""
    body = _text(name)
    needed: set[str] = set()
    pending = [body]
    while pending:
        sql = pending.pop()
        for block in BLOCKS:
            if block not in needed and _uses(sql, block):
                needed.add(block)
                pending.append(_text(block))
    ctes = [f"{b} AS (\n{_text(b).strip()}\n)" for b in BLOCKS if b in needed]
    # In parentheses, as a job's own SQL may have a WITH clause too.
    return f"WITH {',\n'.join(ctes)}\nSELECT * FROM (\n{body}\n)" if ctes else body


def reference_queries() -> dict[str, str]:
    """Every job with reference SQL, by job name."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in BLOCKS)
    return {n: reference_sql(n) for n in names}
