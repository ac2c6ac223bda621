"""Reference SQL for the reports, one ``.sql`` file per report in ``sql/``.

Each file states, in DuckDB SQL over the raw line tables (registered as views
under their table names), what its report returns. Tests run both and
compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """``{report name: SQL text}`` for every report with reference SQL."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
