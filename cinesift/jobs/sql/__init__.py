"""Reference SQL for queries whose result plain SQL can state.

Each ``<query>.sql`` file holds DuckDB SQL over views named after the input
tables; tests compare the Spark job with it on small inputs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The SQL text for a query, or None when there is none."""
    path = resources.files(__package__).joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
