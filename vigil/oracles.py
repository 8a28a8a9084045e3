"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``vigil/plans/sql/<job>.sql`` file is written in the shape of the
rules themselves (correlated ``EXISTS``, per-hour joins, ``arg_min``),
independent of the Spark plans, and runs over views named as the tables.
Tests compare the jobs with them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def load() -> dict[str, str]:
    """Reference SQL by job name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = load()
