"""Plain-SQL statements of what the panel queries return, for checking the Spark plans.

Each ``<name>.sql`` file beside this module is one query's result written as a
single SELECT over the export tables (DuckDB dialect), on top of the shared
stages in ``panel_stages.sql``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def stages_sql() -> str:
    return (_HERE / "panel_stages.sql").read_text()


def query_sql(name: str) -> str:
    """The full statement for ``name``: shared stages, then the query's own SELECT."""
    body = (_HERE / f"{name}.sql").read_text()
    stages = "\n".join(line for line in stages_sql().splitlines() if not line.startswith("--"))
    return f"WITH {stages}\nSELECT * FROM (\n{body}\n) AS q"
