"""Expected results of the named jobs, stated as SQL, one ``.sql`` file per job in ``sql/``.

Each file states, in DuckDB SQL over the tables registered as views under
their own names, what the job of the same name returns.  The test suite runs
both and compares them.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def expected_sql() -> dict[str, str]:
    """``{job name: SQL text}`` for every job that has an SQL statement of its result."""
    return {p.stem: p.read_text() for p in sorted(SQL_FOLDER.glob("*.sql"))}
