"""Scoring process metrics reconstructed from logs: counters, timers and gauges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoredesk.functions import lifecycle
from scoredesk.functions.clock import (
    HOUR,
    SECOND,
    elapsed_us,
    time_bucket_index,
    time_bucket_start,
)
from scoredesk.functions.lifecycle import OK, PENDING, REJECTED, TIMEOUT
from scoredesk.operators.matching import (
    deduplicate_requests,
    classify_replies,
    with_first_reply,
)
from scoredesk.plans.running import running_totals


def request_counters(
    requests: DataFrame, replies: DataFrame, window_us: int = HOUR
) -> DataFrame:
    """Count requests, rejections, timeouts and unmatched replies per submission window."""
    metrics = _meters(
        requests, replies, lambda row: time_bucket_start(row["submitted_at"], window_us)
    )
    return metrics.filter((F.col("requests") > 0) | (F.col("unmatched") > 0)).select(
        F.col("key").alias("window_start"),
        "requests",
        "rejected",
        "timeouts",
        "unmatched",
    )


def run_metrics(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Compute all counters, timers and final gauge values for each run."""
    return _meters(requests, replies, lambda row: row["run_id"]).withColumnRenamed(
        "key", "run_id"
    )


def latency_timers(
    requests: DataFrame, replies: DataFrame, window_us: int = HOUR
) -> DataFrame:
    """Aggregate latency per delivery window, split by whether the reply completed a request."""
    latency = elapsed_us("submitted_at", "replied_at")
    return (
        classify_replies(
            requests, replies.select("request_id", "submitted_at", "replied_at")
        )
        .groupBy(
            time_bucket_start("replied_at", window_us).alias("window_start"),
            F.col("reason").isNull().alias("matched"),
        )
        .agg(*timer_aggregates(latency))
    )


def timer_aggregates(latency_us: Column) -> list[Column]:
    """Build the ``n``, ``total_us``, ``mean_us`` and ``max_us`` aggregates for a latency column."""
    return [
        F.count("*").alias("n"),
        F.sum(latency_us).alias("total_us"),
        (F.sum(latency_us) / F.count("*")).alias("mean_us"),
        F.max(latency_us).alias("max_us"),
    ]


def gauge_deltas(admitted: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each request into ``queued`` and ``in_flight`` gauge deltas with timestamp ``at``."""

    def build_delta(at: Column, queued: int, in_flight: int) -> Column:
        return F.struct(
            at.alias("at"),
            F.lit(queued).alias("queued"),
            F.lit(in_flight).alias("in_flight"),
        )

    deltas = F.array(
        build_delta(F.col("submitted_at"), 1, 1),
        build_delta(lifecycle.queue_exit_time(), -1, 0),
        build_delta(lifecycle.resolution_time(), 0, -1),
    )
    return admitted.select(*passthrough_cols, F.inline(deltas)).filter(
        F.col("at").isNotNull()
    )


def backlog_gauges(
    requests: DataFrame, replies: DataFrame, window_us: int = SECOND
) -> DataFrame:
    """Compute fleet-wide ``queue`` and ``in_flight`` levels after each window that updates them."""
    deltas = (
        gauge_deltas(with_first_reply(requests.filter("admitted"), replies))
        .withColumnRenamed("queued", "queue")
        .unpivot("at", ["queue", "in_flight"], "gauge", "change")
        .filter(F.col("change") != 0)
        .withColumn("window_start", time_bucket_start("at", window_us))
    )
    bucket = time_bucket_index("window_start", 3600 * window_us)
    return running_totals(deltas, ["gauge"], "window_start", bucket, ["change"]).select(
        "gauge", "window_start", F.col("running_change").alias("level")
    )


def _meters(
    requests: DataFrame, replies: DataFrame, key: Callable[[Column], Column]
) -> DataFrame:
    """Aggregate metrics by ``key``, derived from a request's or reply's ``submitted_at`` or ``run_id``.

    The unmatched count is total replies minus answered requests. This avoids joining individual
    reply rows and lets redeliveries of the same id be aggregated map-side.
    """
    key_fields = F.struct("submitted_at", "run_id")
    first_replies = replies.groupBy("request_id").agg(
        F.min(F.struct("replied_at", "submitted_at", "run_id")).alias("reply")
    )
    status, reply = F.col("status"), F.col("reply")
    request_counts = (
        deduplicate_requests(requests)
        .join(first_replies, "request_id", "left")
        .withColumn("replied_at", reply["replied_at"])
        .withColumn("status", lifecycle.status())
        .groupBy(
            key(key_fields).alias("key"),
            F.when(status == OK, key(reply)).alias("reply_key"),
        )
        .agg(
            F.count("*").alias("requests"),
            F.count_if(status == REJECTED).alias("rejected"),
            F.count_if(status == TIMEOUT).alias("timeouts"),
            F.count_if(status == PENDING).alias("in_flight"),
            F.count_if(F.col("admitted") & F.col("dequeued_at").isNull()).alias(
                "queued"
            ),
            F.count_if(status == OK).alias("matched"),
            F.sum(
                F.when(status == OK, elapsed_us(reply["submitted_at"], "replied_at"))
            ).alias("matched_us"),
        )
    )
    request_cols = ["requests", "rejected", "timeouts", "in_flight", "queued"]
    match_cols = ["matched", "matched_us"]
    is_request = F.col("side") == "request"
    keyed_metrics = (
        request_counts.withColumn(
            "side", F.explode(F.array(F.lit("request"), F.lit("reply")))
        )
        .filter(is_request | (F.col("matched") > 0))
        .select(
            F.when(is_request, F.col("key")).otherwise(F.col("reply_key")).alias("key"),
            *[F.when(is_request, F.col(name)).alias(name) for name in request_cols],
            *[F.when(~is_request, F.col(name)).alias(name) for name in match_cols],
        )
    )
    deliveries = replies.select(
        key(key_fields).alias("key"),
        F.lit(1).alias("delivered"),
        elapsed_us("submitted_at", "replied_at").alias("delivered_us"),
    )

    def sum_or_zero(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    return (
        keyed_metrics.unionByName(deliveries, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            *[sum_or_zero(name).alias(name) for name in request_cols + match_cols],
            (sum_or_zero("delivered") - sum_or_zero("matched")).alias("unmatched"),
            (sum_or_zero("delivered_us") - sum_or_zero("matched_us")).alias(
                "unmatched_us"
            ),
        )
    )
