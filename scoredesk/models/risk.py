"""Prediction of a request's timeout risk at submission time."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoredesk.functions import lifecycle
from scoredesk.functions.clock import SECOND, time_bucket_index
from scoredesk.models.training import bin_token, category_token, fit_classifier
from scoredesk.operators.matching import deduplicate_requests, with_first_reply
from scoredesk.plans.joins import lookup_join, skew_join
from scoredesk.plans.workspace import materialize
from scoredesk.reports.runs import commit_schedules, is_near_commit

# Run-level settings are excluded to avoid overfitting to the few runs that had an incident.
_TOKENS = (
    bin_token("timeout_ms"),
    bin_token("foo_length"),
    bin_token("recent_calls"),
    category_token("model_name"),
    category_token("near_commit"),
)


def build_submission_features(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Build the features known at submission time for each admitted request row with a deadline."""
    with_deadline = requests.filter(
        F.col("admitted") & (F.col("timeout_ms") != 0)
    ).select(
        "request_id",
        "run_id",
        "model_name",
        "submitted_at",
        "timeout_ms",
        "admitted",
        F.length("foo").alias("foo_length"),
        time_bucket_index("submitted_at", SECOND).alias("second"),
    )
    with_schedule = lookup_join(
        with_deadline, commit_schedules(runs), ["run_id"], "left"
    )
    flagged = with_schedule.withColumn(
        "near_commit", F.coalesce(is_near_commit(), F.lit(False))
    )
    recent_calls = materialize(_count_recent_calls(requests), "recent-calls")
    return skew_join(flagged, recent_calls, ["run_id", "second"], source=with_deadline)


def fit_timeout_risk(submissions: DataFrame, replies: DataFrame) -> PipelineModel:
    """Fit a timeout classifier on :func:`build_submission_features` rows with known outcomes."""
    timed_out = (~lifecycle.is_answered()).cast("int")
    examples = with_first_reply(submissions, replies).withColumn("label", timed_out)
    return fit_classifier(examples, _TOKENS)


def _count_recent_calls(requests: DataFrame) -> DataFrame:
    """Count each run's calls in the preceding minute, for every second in which it had a call."""
    trailing_window = (
        Window.partitionBy("run_id").orderBy("second").rangeBetween(-60, -1)
    )
    return (
        deduplicate_requests(requests)
        .groupBy("run_id", time_bucket_index("submitted_at", SECOND).alias("second"))
        .count()
        .select(
            "run_id",
            "second",
            F.coalesce(F.sum("count").over(trailing_window), F.lit(0)).alias(
                "recent_calls"
            ),
        )
    )
