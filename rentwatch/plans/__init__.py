"""Job entry points: each reads tables from a folder, composes operators and returns a DataFrame.

Beside some jobs lies a ``<job>.sql`` file: the same result written as plain SQL over the stored
tables (registered as views under their table names), used by the test-suite as an independent
statement of what the job returns.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The SQL statement stored beside job ``name``, or None when the job has none."""
    path = resources.files(__package__).joinpath(f"{name}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None


def reference_sql_names() -> list[str]:
    """Names of all jobs that have a SQL statement beside them."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
