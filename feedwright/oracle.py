"""Reference SQL for jobs whose result plain SQL can state.

Each ``.sql`` file beside the job code is DuckDB SQL over the feed tables
registered as views under their table names; tests compare the Spark jobs
with it on small inputs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def sql(name: str) -> str:
    """The reference SQL of one job."""
    return (SQL_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    """Reference SQL of every job that has one, by job name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
