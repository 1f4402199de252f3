"""Jobs that report request latency and service levels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from scoredesk.functions.clock import is_on_days
from scoredesk.plans.workspace import new_folder_path
from scoredesk.reports import latency, service, sketches
from scoredesk.sources.outputs import DailyTable
from scoredesk.sources.tables import read_logs, read_table


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily latency percentiles per model, for comparison with the latency SLO.

    Only answered requests are included. Percentiles are observed values, without interpolation.
    """
    return latency.latency_percentiles(*read_logs(spark, data_dir))


def approx_latency_percentiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[date | str] | None = None,
) -> DataFrame:
    """Write one latency sketch per day and use them to estimate daily and overall percentiles.

    Reads only ``days`` from the log, or all days if None. Sketches for other days are preserved.
    """
    path = f"{output_dir or new_folder_path(spark, 'sketches')}/latency_sketches"
    replies = read_table(spark, data_dir, "replies").filter(
        is_on_days("replied_at", days)
    )
    daily_sketches = sketches.latency_sketches(replies)
    table = DailyTable(spark, path, daily_sketches.schema)
    table.write(daily_sketches, days or ())
    return sketches.estimate_percentiles(table.read())


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly latency histogram with base-2 exponential buckets, suitable for a heatmap.

    Only answered requests are included. ``cumulative_share`` is the fraction of those in the hour
    with a latency of at most ``upper_ms``.
    """
    return latency.latency_histogram(*read_logs(spark, data_dir))


def latency_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down latency into queue wait and scoring time, by model and text size.

    ``size_class`` is the number of digits in the text's length. Late replies are included so that
    timeouts don't hide slow requests.
    """
    return latency.latency_breakdown(*read_logs(spark, data_dir))


def slowest_requests(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the slowest requests per model and day, with their process and wait time.

    Requests with late replies are included and flagged as ``timed_out``.
    """
    return latency.slowest_requests(*read_logs(spark, data_dir), limit)


def timeout_tradeoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the answer rate for each candidate timeout and pick the shortest that reaches 95%.

    The callers' actual timeouts are ignored: each admitted request is evaluated on the latency of
    its first reply.
    """
    return latency.timeout_tradeoff_curve(*read_logs(spark, data_dir))


def request_status_as_of(
    spark: SparkSession, data_dir: str, cut: datetime | str = "2025-03-09"
) -> DataFrame:
    """Return each request's status as of ``cut`` (UTC), including those queued or being scored.

    Useful as a point-in-time snapshot of an incident. ``age_us`` is how long an unresolved request
    had been waiting.
    """
    return service.request_status_as_of(*read_logs(spark, data_dir), cut)


def caller_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each caller's daily outcomes, answer rate and tail latency.

    Anonymous callers are grouped together. Each retry counts as a separate request.
    """
    return service.caller_service_levels(*read_logs(spark, data_dir))


def error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's hourly burn rate against a 1% error budget for unanswered requests.

    A burn rate of 1 consumes the budget exactly on schedule. Rates cover trailing 1, 6 and 24 hour
    windows to distinguish spikes from slow burns. Rejected requests count as unanswered.
    """
    return service.error_budget_burn(*read_logs(spark, data_dir))


def outcome_trace_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample requests, stratified by model and outcome so that rare failures get reviewed.

    ``weight`` is the number of requests that each sampled row represents. The sample is
    deterministic for the same logs and ``seed``.
    """
    return service.outcome_trace_sample(*read_logs(spark, data_dir), size, seed)
