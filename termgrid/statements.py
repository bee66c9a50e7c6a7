"""Reference implementations of the jobs in DuckDB SQL.

Each statement is named after its job and stored in the adjacent ``sql`` folder. They are written
for clarity rather than scale, and may reference tables by name and the views in
``shared_views.sql``. The tests compare job output against them.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent


def sql_statements(without_ids: bool = False) -> dict[str, str]:
    """Return the complete SQL statement for each job that has one, keyed by job name.

    SQL cannot predict the IDs that a job assigns to new rows. ``without_ids`` also includes the
    statements for those jobs, which omit the ID column.
    """
    return {
        path.name.partition(".")[0]: with_shared_views(path.read_text(encoding="utf-8"))
        for path in sorted(_PACKAGE.glob("*/sql/*.sql"))
        if without_ids or not path.name.endswith(".without_ids.sql")
    }


def with_shared_views(query: str) -> str:
    """Combine the shared view definitions and a query into one self-contained statement."""
    views_sql = (_PACKAGE / "shared_views.sql").read_text(encoding="utf-8")
    return f"{views_sql}SELECT * FROM (\n{query}\n)"
