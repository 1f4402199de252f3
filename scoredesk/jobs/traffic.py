"""Jobs that profile request traffic and validate log integrity."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scoredesk.functions.clock import is_on_days
from scoredesk.plans.workspace import new_folder_path, write_and_read
from scoredesk.reports import integrity, sketches, traffic
from scoredesk.sources.outputs import DailyTable
from scoredesk.sources.tables import read_logs, read_table, read_tables, stream_table
from scoredesk.streaming.monitors import BurstStream


def repeated_feature_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate that a ten-minute cache keyed on request text would have achieved.

    The cache is per model and shared by all processes. A hit requires an exact text match.
    """
    return traffic.repeated_feature_savings(read_table(spark, data_dir, "requests"))


def frequent_feature_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find texts that appear in at least 0.5% of requests, as candidates for reply caching.

    ``estimate`` is the exact request count for the text.
    """
    return traffic.frequent_feature_values(read_table(spark, data_dir, "requests"))


def approx_distinct_traffic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[date | str] | None = None,
) -> DataFrame:
    """Write distinct-count sketches of callers and texts per model and day, and roll them up.

    Reads only ``days`` from the log, or all days if it is None. Earlier sketches are preserved.
    """
    path = f"{output_dir or new_folder_path(spark, 'sketches')}/traffic_sketches"
    requests = read_table(spark, data_dir, "requests").filter(
        is_on_days("submitted_at", days)
    )
    daily_sketches = sketches.traffic_sketches(requests)
    table = DailyTable(spark, path, daily_sketches.schema)
    table.write(daily_sketches, days or ())
    return sketches.estimate_traffic(table.read())


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and types in request payloads with their declared schemas.

    Run this before a schema change: it reports undeclared fields and unexpected types with their
    frequency and first-seen time. Payloads that are not JSON objects are excluded.
    """
    calls, schemas = read_tables(spark, data_dir, "raw_calls", "feature_schemas")
    return traffic.payload_field_profile(calls, schemas)


def stream_caller_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention: str | None = None,
) -> DataFrame:
    """Sessionize each caller's request stream into bursts, split on gaps of five seconds or more.

    A late-arriving request can merge two bursts. Anonymous callers are excluded.
    """
    job_dir = output_dir or new_folder_path(spark, "bursts")
    job = BurstStream(spark, job_dir, retention=retention)
    return job.run(stream_table(spark, data_dir, "requests", job.COLUMNS)).bursts()


def log_integrity_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the logs against nine serving invariants and write the ids that violate them.

    Checks for duplicate requests, invalid timestamps, requests outside their run, unknown retry
    parents, replies without an admitted request, echo mismatches and conflicting results.
    Returns the checked and failed counts for each check.
    """
    requests, replies, runs = read_tables(
        spark, data_dir, "requests", "replies", "runs"
    )
    violations = integrity.find_violations(requests, replies, runs)
    stored_violations = write_and_read(
        violations, f"{output_dir or new_folder_path(spark, 'audit')}/breaches"
    )
    return integrity.summarize_audit(requests, replies, stored_violations)


def log_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late rows that each candidate lateness threshold would miss, to tune retention.

    Lag is measured from submission to logging for requests, and from delivery for replies.
    """
    return integrity.log_arrival_lag(*read_logs(spark, data_dir))
