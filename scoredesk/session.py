"""SparkSession factory for the jobs. Callers can pass an existing session instead."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession


def build_session(
    name: str = "scoredesk",
    master: str | None = None,
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the ``spark-submit`` setting."""
    builder = SparkSession.builder.appName(name).config(
        "spark.sql.session.timeZone", "UTC"
    )
    if master is not None:
        builder = builder.master(master)
    return builder.config(map=dict(options or {})).getOrCreate()
