"""Reference implementations of corpus jobs in DuckDB SQL, used by the tests to verify the jobs."""

from __future__ import annotations

from importlib import resources


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference SQL query."""
    files = (entry.name for entry in resources.files(__name__).iterdir())
    return sorted(file.removesuffix(".sql") for file in files if file.endswith(".sql"))


def load_job_sql(job: str) -> str:
    """Load a job's reference SQL query, which reads from views named after the tables."""
    return resources.files(__name__).joinpath(f"{job}.sql").read_text(encoding="utf-8")
