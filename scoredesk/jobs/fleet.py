"""Jobs for sizing and tuning the scoring processes and their queues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoredesk.reports import queues, runs
from scoredesk.sources.tables import read_logs, read_table, read_tables


def warmup_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the scoring slowdown over a process's first 50 requests, to evaluate warm-up.

    ``serve_no`` is the request's sequence number within its process; all requests after the 50th
    are bucketed as 51. ``slowdown`` is the median scoring time relative to that bucket's median.
    """
    return runs.warmup_effect(*read_logs(spark, data_dir))


def commit_pause_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure request wait times immediately after a progress commit, per trigger interval.

    Scorers pause while committing, so this compares requests within 100 ms after a commit with all
    other requests. Runs with an unparseable interval are excluded.
    """
    return runs.commit_pause_effect(*read_tables(spark, data_dir, "requests", "runs"))


def run_setting_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare answer rate and latency across parallelism, trigger intervals and session options.

    Each request is counted under every setting of its run. The comparison is observational: runs
    also differ in their traffic.
    """
    return runs.run_setting_comparison(
        *read_tables(spark, data_dir, "requests", "replies", "runs")
    )


def reader_load_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure load skew across each process's readers, including idle readers.

    ``imbalance`` is the ratio of the maximum reader load to the mean. It ranges from 1 (perfectly
    balanced) to the number of readers (one reader handled everything).
    """
    return runs.reader_load_balance(*read_tables(spark, data_dir, "replies", "runs"))


def restart_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests lost at each process shutdown and measure the downtime until the next start.

    ``without_deadline`` counts the worst cases: requests with no timeout, whose callers were left
    waiting indefinitely.
    """
    return runs.restart_losses(
        *read_tables(spark, data_dir, "requests", "replies", "runs")
    )


def queue_depth_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the queue depth at the time each request arrived.

    Shows how close each process came to its capacity. Expired requests count toward the depth until
    a reader dequeues them.
    """
    return queues.queue_depth_at_arrival(read_table(spark, data_dir, "requests"))


def queue_capacity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rejection rate for each candidate queue capacity.

    Uses the recorded queue depths, so requests that would have been rejected still count toward
    the depth. Rows with a null ``run_id`` are fleet-wide totals.
    """
    return queues.queue_capacity_curve(read_table(spark, data_dir, "requests"))


def peak_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of in-flight requests, per process and overall, to size reply state.

    The row with a null ``run_id`` is the fleet-wide peak. ``peak_at`` is when the peak was first
    reached.
    """
    return queues.peak_in_flight(*read_logs(spark, data_dir))


def queue_stalls(
    spark: SparkSession, data_dir: str, min_stall_ms: int = 500
) -> DataFrame:
    """Find periods in which a process had queued requests but dequeued none.

    Idle time with an empty queue is not a stall. ``waiting`` is the queue depth when processing
    resumed.
    """
    return queues.queue_stalls(read_table(spark, data_dir, "requests"), min_stall_ms)


def overload_episodes(
    spark: SparkSession, data_dir: str, max_gap_s: int = 10
) -> DataFrame:
    """Sessionize each process's rejections into overload episodes and find the top caller in each.

    An episode ends after ``max_gap_s`` seconds without a rejection. Its traffic includes every
    request sent to the process during the episode, whether admitted or rejected.
    """
    return queues.overload_episodes(read_table(spark, data_dir, "requests"), max_gap_s)


def expired_work_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the scoring time that dropping expired requests from the queue would save.

    ``avoidable_us`` is the time spent on requests that had already expired when dequeued. Requests
    that expired during scoring are counted separately.
    """
    return queues.expired_work_waste(*read_logs(spark, data_dir))
