"""Reference SQL for the queries, one ``<query>.sql`` file each in ``sql/``.

Each file states what its query returns as plain SQL over the raw tables
(``app_users``, ``event_log``, ``payments``, ``experiment_assignments``),
written for DuckDB. The tests run both and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
