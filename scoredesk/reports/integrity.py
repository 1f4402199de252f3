"""Data quality reports for the logs: integrity violations and late-arriving rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoredesk.functions.clock import SECOND, elapsed_us
from scoredesk.operators.matching import deduplicate_requests, has_conflicting_results
from scoredesk.plans.joins import lookup_join, skew_join

ALLOWANCES_S = (10, 60, 600, 3600, 86400)

# The granularity at which each check is evaluated.
CHECK_UNITS = {
    "repeated_request": "request_rows",
    "dequeued_before_submit": "request_ids",
    "outside_run": "request_ids",
    "unknown_retry_parent": "request_ids",
    "reply_without_request": "reply_rows",
    "reply_to_rejected": "reply_rows",
    "reply_before_dequeue": "reply_rows",
    "echo_mismatch": "reply_rows",
    "conflicting_results": "reply_ids",
}


def find_violations(
    requests: DataFrame, replies: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the ``violations`` count for each failing ``request_id`` and ``check_name``."""
    return _union_by_name(
        [
            _find_request_violations(requests, runs),
            _find_retry_violations(requests),
            _find_reply_violations(requests, replies),
        ]
    )


def summarize_audit(
    requests: DataFrame, replies: DataFrame, violations: DataFrame
) -> DataFrame:
    """Return ``checked`` and ``violations`` counts for every check, including those that passed."""

    def sum_or_zero(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).alias(name)

    # Count distinct requests as total rows minus duplicates to avoid shuffling the ids again.
    duplicates = violations.filter(F.col("check_name") == "repeated_request")
    counts = [
        requests.agg(
            F.count("*").alias("request_rows"), F.count("*").alias("request_ids")
        ),
        duplicates.select((-F.col("violations")).alias("request_ids")),
        replies.agg(
            F.count("*").alias("reply_rows"),
            F.count_distinct("request_id").alias("reply_ids"),
        ),
    ]
    unit_counts = _union_by_name(counts).agg(
        *map(sum_or_zero, dict.fromkeys(CHECK_UNITS.values()))
    )
    checks = [
        F.struct(F.lit(check).alias("check_name"), F.col(unit).alias("checked"))
        for check, unit in CHECK_UNITS.items()
    ]
    return (
        _union_by_name([unit_counts.select(F.inline(F.array(*checks))), violations])
        .groupBy("check_name")
        .agg(sum_or_zero("checked"), sum_or_zero("violations"))
    )


def log_arrival_lag(
    requests: DataFrame, replies: DataFrame, thresholds_s: Sequence[int] = ALLOWANCES_S
) -> DataFrame:
    """Count the rows in each log whose lag from event time to arrival exceeds each threshold."""

    def count_late_rows(lags: DataFrame, log_name: str) -> DataFrame:
        counts = [
            F.struct(
                F.lit(threshold_s).alias("allowance_s"),
                F.count("*").alias("total"),
                F.count_if(F.col("lag_us") > threshold_s * SECOND).alias("beyond"),
            )
            for threshold_s in thresholds_s
        ]
        return lags.agg(F.array(*counts).alias("counts")).select(
            F.lit(log_name).alias("log_name"), F.inline("counts")
        )

    request_lags = requests.withColumn(
        "lag_us", elapsed_us("submitted_at", "logged_at")
    )
    reply_lags = replies.withColumn("lag_us", elapsed_us("replied_at", "logged_at"))
    return (
        count_late_rows(deduplicate_requests(request_lags), "requests")
        .unionByName(count_late_rows(reply_lags, "replies"))
        .withColumn("beyond_share", F.try_divide("beyond", "total"))
    )


def _find_request_violations(requests: DataFrame, runs: DataFrame) -> DataFrame:
    submitted_at = F.col("submitted_at")
    joined = lookup_join(
        requests.select("request_id", "run_id", "submitted_at", "dequeued_at"),
        runs.select("run_id", "started_at", "stopped_at"),
        ["run_id"],
        "left",
    )
    is_outside_run = (
        F.col("started_at").isNull()
        | (submitted_at < F.col("started_at"))
        | (submitted_at > F.col("stopped_at"))
    )
    checks = {
        "repeated_request": F.count("*") - 1,
        "dequeued_before_submit": F.bool_or(F.col("dequeued_at") < submitted_at),
        "outside_run": F.bool_or(is_outside_run),
    }
    return _aggregate_violations_by_id(joined, checks)


def _find_retry_violations(requests: DataFrame) -> DataFrame:
    retries = requests.select("request_id", "retry_of").filter(
        F.col("retry_of").isNotNull()
    )
    known_ids = requests.select(F.col("request_id").alias("retry_of")).distinct()
    orphans = skew_join(retries, known_ids, ["retry_of"], "left_anti")
    return _unpivot_violations(
        deduplicate_requests(orphans), {"unknown_retry_parent": F.lit(1)}
    )


def _find_reply_violations(requests: DataFrame, replies: DataFrame) -> DataFrame:
    unique_requests = deduplicate_requests(requests).select(
        "request_id",
        F.struct("admitted", "dequeued_at", "submitted_at", "run_id").alias("request"),
    )
    reply_rows = replies.select(
        "request_id", "replied_at", "submitted_at", "run_id", "result"
    )
    request = F.col("request")
    checks = {
        "reply_without_request": request.isNull(),
        "reply_to_rejected": ~request["admitted"],
        "reply_before_dequeue": F.col("replied_at") < request["dequeued_at"],
        "echo_mismatch": (F.col("submitted_at") != request["submitted_at"])
        | (F.col("run_id") != request["run_id"]),
    }
    counts = {name: F.count_if(is_violation) for name, is_violation in checks.items()}
    joined = skew_join(reply_rows, unique_requests, ["request_id"], "left")
    return _aggregate_violations_by_id(
        joined, counts | {"conflicting_results": has_conflicting_results()}
    )


def _aggregate_violations_by_id(
    df: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    per_id = df.groupBy("request_id").agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return _unpivot_violations(per_id, {name: F.col(name) for name in aggregates})


def _unpivot_violations(
    per_id: DataFrame, violations: Mapping[str, Column]
) -> DataFrame:
    counts = [count.cast("bigint").alias(name) for name, count in violations.items()]
    return (
        per_id.select("request_id", *counts)
        .unpivot("request_id", list(violations), "check_name", "violations")
        .filter(F.col("violations") > 0)
    )


def _union_by_name(tables: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
