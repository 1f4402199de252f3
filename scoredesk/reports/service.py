"""Service-level reports: request status, success rates and error budgets."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoredesk.functions import lifecycle
from scoredesk.functions.clock import (
    HOUR,
    elapsed_us,
    timestamp_literal,
    time_bucket_index,
    utc_day,
)
from scoredesk.functions.lifecycle import OK, PENDING, REJECTED, TIMEOUT
from scoredesk.operators.matching import request_outcomes, with_first_reply
from scoredesk.plans.percentiles import exact_percentiles
from scoredesk.plans.ranking import top_n_per_group


def request_status_as_of(
    requests: DataFrame, replies: DataFrame, cutoff: datetime | str
) -> DataFrame:
    """Return each request's status as of ``cutoff``.

    Pending requests are reported as ``queued`` or ``scoring``, along with their age.
    """
    cutoff_ts = timestamp_literal(cutoff)
    is_pending = F.col("status") == PENDING
    stage = F.when(F.col("dequeued_at") <= cutoff_ts, "scoring").otherwise("queued")
    return request_outcomes(requests, replies, cutoff).select(
        "request_id",
        F.when(is_pending, stage).otherwise(F.col("status")).alias("status"),
        F.when(is_pending, elapsed_us("submitted_at", cutoff_ts)).alias("age_us"),
    )


def caller_service_levels(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Compute outcome counts, success rate and p95 latency per caller and day."""
    outcomes = request_outcomes(requests, replies).withColumn(
        "day", utc_day("submitted_at")
    )

    def count_status(status: str) -> Column:
        return F.sum(F.when(F.col("status") == status, F.col("n")).otherwise(0))

    return (
        exact_percentiles(
            outcomes, ["caller_id", "day", "status"], "latency_us", {"p95": 95}
        )
        .groupBy("caller_id", "day")
        .agg(
            F.sum("n").alias("requests"),
            count_status(OK).alias("ok"),
            count_status(TIMEOUT).alias("timeouts"),
            count_status(REJECTED).alias("rejected"),
            count_status(PENDING).alias("pending"),
            (count_status(OK) / F.sum("n")).alias("ok_share"),
            F.max("p95").alias("p95_us"),
        )
    )


def error_budget_burn(
    requests: DataFrame,
    replies: DataFrame,
    budget_percent: float = 1.0,
    window_hours: Sequence[int] = (1, 6, 24),
) -> DataFrame:
    """Compute rolling error budget burn rates per model and hour.

    The burn rate is the share of unanswered requests divided by the share the budget allows.
    Hours with no traffic between a model's first and last request are filled with zero counts.
    """
    hourly = (
        with_first_reply(requests, replies)
        .groupBy(
            "model_name", time_bucket_index("submitted_at", HOUR).alias("busy_hour")
        )
        .agg(
            F.count("*").alias("requests"),
            F.count_if(~lifecycle.is_answered()).alias("bad"),
        )
    )
    next_active_hour = F.lead("busy_hour").over(
        Window.partitionBy("model_name").orderBy("busy_hour")
    )
    has_traffic = F.col("hour") == F.col("busy_hour")
    gap_filled = (
        hourly.withColumn("until", F.coalesce(next_active_hour - 1, "busy_hour"))
        .withColumn("hour", F.explode(F.sequence("busy_hour", "until")))
        .withColumns(
            {c: F.when(has_traffic, F.col(c)).otherwise(0) for c in ("requests", "bad")}
        )
    )

    def compute_burn_rate(hours: int) -> Column:
        window = (
            Window.partitionBy("model_name").orderBy("hour").rowsBetween(1 - hours, 0)
        )
        scaled_errors = F.sum("bad").over(window) * (100 / budget_percent)
        return F.try_divide(scaled_errors, F.sum("requests").over(window))

    return gap_filled.select(
        "model_name",
        F.timestamp_micros(F.col("hour") * HOUR).alias("hour_start"),
        "requests",
        "bad",
        *[compute_burn_rate(hours).alias(f"burn_{hours}h") for hours in window_hours],
    )


def outcome_trace_sample(
    requests: DataFrame, replies: DataFrame, size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of up to ``size`` requests per model and status.

    Each row's weight is the number of requests it represents. Rows are selected by a hash of
    the request id, so the sample is independent of input order.
    """
    strata_cols = ["model_name", "status"]
    outcomes = request_outcomes(requests, replies).select("request_id", *strata_cols)
    id_hash = F.xxhash64("request_id", F.lit(seed))
    sample = top_n_per_group(
        outcomes.withColumn("draw", id_hash), strata_cols, ["draw", "request_id"], size
    )
    weights = outcomes.groupBy(*strata_cols).agg(
        (F.count("*") / F.least(F.count("*"), F.lit(size))).alias("weight")
    )
    return sample.join(weights, strata_cols).select(
        "request_id", *strata_cols, "weight"
    )
