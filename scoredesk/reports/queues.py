"""Queue reports: depth, peaks, stalls, overloads and wasted work.

These reports process each run in time order, and one overloaded run can heavily skew the log.
They therefore aggregate events per timestamp, then within short time buckets, and only then
apply a window over one row per bucket. Task size is bounded by time range, not traffic volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoredesk.functions import lifecycle
from scoredesk.functions.clock import (
    HOUR,
    MILLISECOND,
    SECOND,
    elapsed_us,
    time_bucket_index,
    utc_day,
)
from scoredesk.operators.matching import deduplicate_requests, with_first_reply
from scoredesk.plans.joins import lookup_join, skew_join
from scoredesk.plans.running import running_totals
from scoredesk.plans.sessions import with_session_start
from scoredesk.plans.workspace import materialize


def queue_depth_at_arrival(requests: DataFrame) -> DataFrame:
    """Count the earlier requests still queued in the same run when each request arrived."""
    arrivals = requests.select("request_id", "run_id", "submitted_at")
    with_depth = skew_join(
        arrivals, _compute_queue_depths(requests), ["run_id", "submitted_at"]
    )
    return deduplicate_requests(with_depth).select("request_id", "run_id", "depth")


def queue_capacity_curve(
    requests: DataFrame,
    capacities: Sequence[int] = (1, 3, 10, 30, 100, 300, 1000, 3000),
) -> DataFrame:
    """Count arrivals at or above each queue capacity, per run and overall (null ``run_id``)."""
    depth, arrived = F.col("depth"), F.col("arrived")
    counts = [
        F.sum(F.when(depth >= capacity, arrived).otherwise(0))
        for capacity in capacities
    ]
    # Ensure the overall rows are emitted even when there are no requests.
    placeholder = requests.sparkSession.range(1).select(F.lit(0).alias("arrived"))
    curves = (
        _compute_queue_depths(requests)
        .withColumn("run_id", F.explode(F.array("run_id", F.lit(None))))
        .unionByName(placeholder, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(F.sum(arrived).alias("arrivals"), F.array(*counts).alias("found_full"))
    )
    points = F.arrays_zip(F.lit(list(capacities)).alias("capacity"), "found_full")
    return curves.select("run_id", "arrivals", F.inline(points)).select(
        *("run_id", "capacity", "arrivals", "found_full"),
        F.try_divide("found_full", "arrivals").alias("full_share"),
    )


def _compute_queue_depths(requests: DataFrame) -> DataFrame:
    """Compute the ``arrived`` count and prior queue ``depth`` per run and arrival timestamp."""
    submitted_at = F.col("submitted_at")
    dequeued_at = F.col("dequeued_at")
    is_queued = F.col("admitted") & (
        dequeued_at.isNull() | (dequeued_at > submitted_at)
    )
    events = _events(
        deduplicate_requests(requests),
        {"at": submitted_at, "arrived": 1, "joined": is_queued.cast("int"), "left": 0},
        {"at": F.when(is_queued, dequeued_at), "arrived": 0, "joined": 0, "left": 1},
    )
    cumulative_counts = running_totals(
        events,
        ["run_id"],
        "at",
        time_bucket_index("at", SECOND),
        ["arrived", "joined", "left"],
    )
    return cumulative_counts.filter(F.col("arrived") > 0).select(
        "run_id",
        F.col("at").alias("submitted_at"),
        "arrived",
        (F.col("running_joined") - F.col("joined") - F.col("running_left")).alias(
            "depth"
        ),
    )


def peak_in_flight(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Compute the peak number of in-flight requests, per run and overall (null ``run_id``)."""
    events = _events(
        with_first_reply(requests.filter("admitted"), replies),
        {"at": F.col("submitted_at"), "step": 1},
        {"at": lifecycle.resolution_time(), "step": -1},
    )
    intervals = (
        events.withColumn("run_id", F.explode(F.array("run_id", F.lit(None))))
        .groupBy("run_id", "at")
        .agg(F.sum("step").alias("step"), F.sum("step").alias("peak"))
    )
    for width_us in (SECOND, HOUR):
        bucketed = intervals.withColumn("slot", time_bucket_index("at", width_us))
        intervals = _merge_intervals(bucketed, "run_id", "slot")
    # Ensure the overall row is emitted even when there are no requests.
    placeholder = requests.sparkSession.range(1).select(
        F.lit(0).alias("step"), F.lit(0).alias("peak")
    )
    return _merge_intervals(
        intervals.unionByName(placeholder, allowMissingColumns=True), "run_id"
    ).select("run_id", "peak", F.when(F.col("peak") > 0, F.col("at")).alias("peak_at"))


def _merge_intervals(intervals: DataFrame, *group_cols: str) -> DataFrame:
    """Merge consecutive time intervals into one per group.

    Each interval has a net change ``step`` and a ``peak`` relative to its starting level,
    reached at timestamp ``at``.
    """
    start_level = F.sum("step").over(
        Window.partitionBy(*group_cols).orderBy("at")
    ) - F.col("step")
    return (
        intervals.withColumn("peak", start_level + F.col("peak"))
        .groupBy(*group_cols)
        .agg(
            F.sum("step").alias("step"),
            F.max("peak").alias("peak"),
            F.min_by("at", F.struct(-F.col("peak"), "at")).alias("at"),
        )
    )


def queue_stalls(requests: DataFrame, min_stall_ms: int = 500) -> DataFrame:
    """Find periods of at least ``min_stall_ms`` with requests waiting and none dequeued.

    The bucket width equals the minimum stall, so only a bucket's first dequeue can end a stall.
    """
    min_stall_us = min_stall_ms * MILLISECOND
    submitted_at = F.col("submitted_at")
    dequeued_at = F.col("dequeued_at")
    dequeued = deduplicate_requests(
        requests.filter(F.col("admitted") & (dequeued_at >= submitted_at))
    )
    events = _events(
        dequeued,
        {"at": submitted_at, "joined": 1, "taken": 0, "oldest": None},
        {"at": dequeued_at, "joined": 0, "taken": 1, "oldest": submitted_at},
    )
    event_counts = events.groupBy("run_id", "at").agg(
        F.sum("joined").alias("joined"),
        F.sum("taken").alias("taken"),
        F.min("oldest").alias("oldest"),
    )
    dequeue_event_at = F.when(F.col("taken") > 0, F.col("at"))
    enqueued_before_resume = F.when(
        F.col("at") < F.col("resumed_at"), F.col("joined")
    ).otherwise(0)
    bucket_stats = (
        event_counts.withColumn("slot", time_bucket_index("at", min_stall_us))
        .withColumn(
            "resumed_at",
            F.min(dequeue_event_at).over(Window.partitionBy("run_id", "slot")),
        )
        .groupBy("run_id", "slot", "resumed_at")
        .agg(
            F.sum(F.col("joined") - F.col("taken")).alias("change"),
            F.sum(enqueued_before_resume).alias("joined_in_time"),
            F.max(dequeue_event_at).alias("last_taken_at"),
            F.min("oldest").alias("oldest"),
        )
    )
    run_window = Window.partitionBy("run_id")
    prior_buckets = run_window.orderBy("slot").rowsBetween(
        Window.unboundedPreceding, -1
    )
    oldest_waiting = F.min("oldest").over(run_window.orderBy(F.desc("slot")))
    started_at = F.greatest(F.max("last_taken_at").over(prior_buckets), oldest_waiting)
    waiting = F.coalesce(F.sum("change").over(prior_buckets), F.lit(0)) + F.col(
        "joined_in_time"
    )
    return (
        bucket_stats.withColumns({"started_at": started_at, "waiting": waiting})
        .withColumn("stall_us", elapsed_us("started_at", "resumed_at"))
        .filter(F.col("stall_us") >= min_stall_us)
        .select("run_id", "resumed_at", "started_at", "stall_us", "waiting")
    )


def overload_episodes(requests: DataFrame, max_gap_s: int = 10) -> DataFrame:
    """Sessionize rejections at most ``max_gap_s`` apart and summarize each episode's traffic.

    The bucket width equals the maximum gap, so each bucket belongs to at most one episode and an
    episode's buckets are contiguous. Traffic can then be matched with an equi-join on the bucket.
    """
    gap_us = max_gap_s * SECOND
    traffic = requests.select(
        "request_id",
        "run_id",
        "caller_id",
        "submitted_at",
        "admitted",
        time_bucket_index("submitted_at", gap_us).alias("slot"),
    )
    rejections = (
        traffic.filter(~F.col("admitted"))
        .groupBy("run_id", "slot")
        .agg(
            F.min("submitted_at").alias("first_at"),
            F.max("submitted_at").alias("last_at"),
        )
    )
    buckets = with_session_start(rejections, ["run_id"], gap_us).select(
        "run_id",
        "slot",
        "started_at",
        F.max("last_at")
        .over(Window.partitionBy("run_id", "started_at"))
        .alias("ended_at"),
    )
    episode_traffic = lookup_join(
        traffic, materialize(buckets, "episode-slots"), ["run_id", "slot"]
    ).filter(F.col("submitted_at").between(F.col("started_at"), F.col("ended_at")))
    episode_keys = ["run_id", "started_at", "ended_at"]
    caller_rank = F.when(
        F.col("caller_id").isNotNull(), F.struct(-F.col("requests"), "caller_id")
    )
    return (
        deduplicate_requests(episode_traffic)
        .groupBy(*episode_keys, "caller_id")
        .agg(
            F.count_if(~F.col("admitted")).alias("rejected"),
            F.count("*").alias("requests"),
        )
        .groupBy(*episode_keys)
        .agg(
            F.sum("rejected").alias("rejected"),
            F.sum("requests").alias("requests"),
            F.count("caller_id").alias("callers"),
            F.min(caller_rank)["caller_id"].alias("top_caller_id"),
        )
    )


def expired_work_waste(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Compute total scoring time and time spent on already expired requests, per model and day."""
    deadline = lifecycle.deadline()
    dequeued_at = F.col("dequeued_at")
    scoring_us = elapsed_us("dequeued_at", "replied_at")
    expired_queued = deadline <= dequeued_at
    expired_scoring = (deadline > dequeued_at) & (deadline <= F.col("replied_at"))
    dequeued = requests.filter(F.col("admitted") & dequeued_at.isNotNull())
    return (
        with_first_reply(dequeued, replies, "inner")
        .filter(scoring_us >= 0)
        .groupBy("model_name", utc_day("submitted_at").alias("day"))
        .agg(
            F.count("*").alias("scored"),
            F.sum(scoring_us).alias("busy_us"),
            F.count_if(expired_queued).alias("expired_queued"),
            F.sum(F.when(expired_queued, scoring_us).otherwise(0)).alias(
                "avoidable_us"
            ),
            F.count_if(expired_scoring).alias("expired_scoring"),
        )
    )


def _events(requests: DataFrame, *events: dict[str, Column | int | None]) -> DataFrame:
    """Explode each request into one row per event with its ``run_id``, dropping null ``at`` rows."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in e.items()])
        for e in events
    ]
    return requests.select("run_id", F.inline(F.array(*structs))).filter(
        F.col("at").isNotNull()
    )
