"""Reference SQL queries for job results, in the DuckDB dialect.

The queries are written for clarity rather than scale, and the tests compare job output against
them. Each input table must be registered as a view with the same name.
"""

from __future__ import annotations

from importlib import resources

_SHARED_CTES_NAME = "shared_terms"


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    files = (entry.name for entry in resources.files(__name__).iterdir())
    names = {file.removesuffix(".sql") for file in files if file.endswith(".sql")}
    return sorted(names - {_SHARED_CTES_NAME})


def load_job_sql(job_name: str) -> str:
    """Load a job's reference query, including the shared CTEs."""
    return with_shared_ctes(_read(job_name))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as ``outcomes``, to ``query``."""
    return f"{_read(_SHARED_CTES_NAME)}SELECT * FROM (\n{query})"


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
