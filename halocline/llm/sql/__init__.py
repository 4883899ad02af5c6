"""Reference SQL implementations of some corpus jobs, written for clarity rather than for scale.

The queries use the DuckDB dialect, read each table from a view of the same name, and assume that
`doc_id` is non-null and unique. Tests compare each job's output with the query of the same name.
"""

from __future__ import annotations

from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    filenames = [file.name for file in files(__package__).iterdir()]
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Return a job's reference query as executable SQL."""
    return files(__package__).joinpath(f"{name}.sql").read_text()
