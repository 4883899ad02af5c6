"""Reference SQL queries for the jobs, written for clarity rather than scale.

The queries use the DuckDB dialect and read each table through a view of the same name. The tests
compare each job's output with the result of the query named after it.
"""

from __future__ import annotations

from importlib.resources import files

_SHARED_CTES_NAME = "shared_terms"


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    sql_files = [
        file.name for file in files(__package__).iterdir() if file.name.endswith(".sql")
    ]
    return sorted(
        {name.removesuffix(".sql") for name in sql_files} - {_SHARED_CTES_NAME}
    )


def load_statement(name: str) -> str:
    """Load a job's reference query, including the shared CTEs it needs to run."""
    return with_shared_ctes(_read(name))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as `entries` and `fixes`, to a query."""
    return f"{_read(_SHARED_CTES_NAME)}SELECT * FROM (\n{query})"


def _read(name: str) -> str:
    return files(__package__).joinpath(f"{name}.sql").read_text()
