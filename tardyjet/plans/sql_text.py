"""Plain SQL statements of what some queries compute, for cross-checking.

Each ``sql/<query>.sql`` file states one query's result as a single SELECT over the
tables ``flight_records``, ``carrier_lookup``, ``airport_lookup`` and
``landing_lines`` in the DuckDB dialect, so an independent engine can compute it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def query_sql(name: str) -> str:
    """The SQL text stating query ``name``'s result."""
    return (SQL_DIR / f"{name}.sql").read_text()


def queries_with_sql() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
