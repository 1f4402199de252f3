"""Request latency reports: percentiles, histograms, outliers and timeout tuning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoredesk.functions.clock import (
    HOUR,
    MILLISECOND,
    elapsed_us,
    time_bucket_start,
    utc_day,
    truncating_divide,
)
from scoredesk.operators.matching import get_answered_requests, with_first_reply
from scoredesk.plans.percentiles import exact_percentiles
from scoredesk.plans.ranking import top_n_per_group

CANDIDATE_TIMEOUTS_MS = (5, 10, 20, 40, 100, 250, 1000, 5000, 30000)


def latency_percentiles(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Compute exact latency percentiles of answered requests per model and day."""
    answered = get_answered_requests(requests, replies).withColumn(
        "day", utc_day("submitted_at")
    )
    percentiles = {"p50_us": 50, "p95_us": 95, "p99_us": 99, "p999_us": 99.9}
    return exact_percentiles(
        answered, ["model_name", "day"], "latency_us", percentiles
    ).select("model_name", "day", "n", *percentiles, F.col("max").alias("max_us"))


def latency_histogram(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Count answered requests per hour in latency buckets with upper bounds of 1, 2, 4 ... ms."""
    # The bit length of (latency - 1 us) in whole milliseconds is the bucket's exponent.
    truncated_ms = truncating_divide(F.col("latency_us") - 1, MILLISECOND)
    exponent = F.when(truncated_ms > 0, F.length(F.bin(truncated_ms))).otherwise(0)
    upper_ms = F.call_function("shiftleft", F.lit(1).cast("bigint"), exponent)
    hour_window = Window.partitionBy("hour_start")
    return (
        get_answered_requests(requests, replies)
        .groupBy(
            time_bucket_start("submitted_at", HOUR).alias("hour_start"),
            upper_ms.alias("upper_ms"),
        )
        .agg(F.count("*").alias("n"))
        .withColumn("cumulative_n", F.sum("n").over(hour_window.orderBy("upper_ms")))
        .withColumn(
            "cumulative_share", F.col("cumulative_n") / F.sum("n").over(hour_window)
        )
    )


def latency_breakdown(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Summarize queue wait and scoring time per model and size class (digits in text length)."""
    text_length = F.length("foo")
    size_class = F.when(
        text_length > 0, F.length(text_length.cast("string"))
    ).otherwise(0)
    dequeued = requests.filter(
        F.col("admitted") & (F.col("dequeued_at") >= F.col("submitted_at"))
    )
    group_cols = ["model_name", "size_class"]
    phase_durations = (
        with_first_reply(
            dequeued.withColumn("size_class", size_class), replies, "inner"
        )
        .filter(F.col("replied_at") >= F.col("dequeued_at"))
        .select(
            *group_cols,
            elapsed_us("submitted_at", "dequeued_at").alias("wait"),
            elapsed_us("dequeued_at", "replied_at").alias("scoring"),
        )
        .unpivot(group_cols, ["wait", "scoring"], "phase", "time_us")
    )
    return (
        exact_percentiles(
            phase_durations, [*group_cols, "phase"], "time_us", {"p95": 95}
        )
        .groupBy(*group_cols)
        .agg(
            F.max("n").alias("n"),
            *[
                F.max(F.when(F.col("phase") == phase, F.col(stat))).alias(
                    f"{stat}_{phase}_us"
                )
                for stat in ("mean", "p95")
                for phase in ("wait", "scoring")
            ],
        )
    )


def slowest_requests(
    requests: DataFrame, replies: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the top ``limit`` admitted requests by first-reply latency per model and day."""
    latency = F.col("latency_us")
    timeout_ms = F.col("timeout_ms").cast("bigint")
    replied = (
        with_first_reply(requests.filter("admitted"), replies, "inner")
        .withColumn("latency_us", elapsed_us("submitted_at", "replied_at"))
        .withColumn("day", utc_day("submitted_at"))
        .filter(latency >= 0)
    )
    return top_n_per_group(
        replied, ["model_name", "day"], [latency.desc(), "request_id"], limit
    ).select(
        "model_name",
        "day",
        "place",
        "request_id",
        "run_id",
        "latency_us",
        elapsed_us("submitted_at", "dequeued_at").alias("wait_us"),
        ((timeout_ms != 0) & (latency >= timeout_ms * MILLISECOND)).alias("timed_out"),
    )


def timeout_tradeoff_curve(
    requests: DataFrame,
    replies: DataFrame,
    candidates_ms: Sequence[int] = CANDIDATE_TIMEOUTS_MS,
    target_percent: int = 95,
) -> DataFrame:
    """Compute the share of each model's admitted requests served within each candidate timeout.

    The shortest candidate that reaches ``target_percent`` is marked ``recommended``.
    """
    latency = elapsed_us("submitted_at", "replied_at")
    points = [
        F.struct(
            F.lit(candidate).alias("candidate_ms"),
            F.count_if((latency >= 0) & (latency < candidate * MILLISECOND)).alias(
                "served"
            ),
        )
        for candidate in sorted(candidates_ms)
    ]
    threshold = F.col("admitted") * target_percent
    qualifying_points = F.filter(
        "curve", lambda point: point["served"] * 100 >= threshold
    )
    return (
        with_first_reply(requests.filter("admitted"), replies)
        .groupBy("model_name")
        .agg(F.count("*").alias("admitted"), F.array(*points).alias("curve"))
        .withColumn("shortest_ms", F.get(qualifying_points, 0)["candidate_ms"])
        .select("*", F.inline("curve"))
        .select(
            "model_name",
            "candidate_ms",
            "admitted",
            "served",
            (F.col("served") / F.col("admitted")).alias("served_share"),
            F.col("candidate_ms").eqNullSafe(F.col("shortest_ms")).alias("recommended"),
        )
    )
