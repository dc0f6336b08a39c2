"""Jobs and reports over a data folder, plus their reference SQL.

Reference SQL states what a query returns in plain SQL over the same tables
(registered under their names). The tests compare each Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The reference SQL of a query, by query name."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
