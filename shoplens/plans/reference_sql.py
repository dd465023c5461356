"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file beside the plan modules computes the same result as the Spark
job of that name, from the raw tables registered as views under their own names.  The
tests run both and compare; the SQL is a statement of the result, not a second engine.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
