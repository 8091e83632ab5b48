"""Runnable jobs and reports: functions of (session, table folder).

Reports with an exactly stated result also ship a DuckDB query computing the
same rows from the same tables (``sql/<name>.sql``), used as an independent
check of the Spark plan.
"""

from __future__ import annotations

from importlib import resources


def check_sql(name: str) -> str | None:
    """The DuckDB query for report ``name``, or None when it has none."""
    path = resources.files(__name__).joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def check_sql_names() -> list[str]:
    """Names of all reports that have a DuckDB query."""
    folder = resources.files(__name__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
