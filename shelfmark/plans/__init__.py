"""Jobs over the stored tables, one per named query, plus reference SQL.

``reference_sql(name)`` returns the SQL (DuckDB dialect, with the tables
registered as views under their own names) that states what a query returns
with its default parameters. It is used to check the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
