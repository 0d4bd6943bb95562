"""Reference SQL of the jobs whose result plain SQL can state.

Each ``<job>.sql`` file beside the plans states, in DuckDB's dialect over
views named like the tables, what the job returns.  The tests run both and
compare; the SQL is a specification, never an execution path.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name to reference SQL text, for every ``.sql`` file in this package."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
