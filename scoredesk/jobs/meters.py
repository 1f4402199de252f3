"""Batch and streaming jobs for traffic metrics: counters, timers and gauges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoredesk.functions.clock import seconds_to_us
from scoredesk.plans.workspace import new_folder_path, write_and_read
from scoredesk.reports import meters
from scoredesk.sources.tables import read_logs, stream_logs, stream_table
from scoredesk.streaming.meters import MetricsStream
from scoredesk.streaming.monitors import CounterStream, LatencyStream
from scoredesk.streaming.notices import NoticeStream
from scoredesk.streaming.runner import StreamConfig
from scoredesk.streaming.state import REPLY_COLUMNS
from scoredesk.streaming.totals import AlertStream, BacklogStream


def request_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fleet's requests, rejections, timeouts and unmatched replies per hour.

    All counts are attributed to the submission hour. A request with a late reply is counted twice:
    as a timeout and as an unmatched reply.
    """
    counters = meters.request_counters(*read_logs(spark, data_dir))
    return counters.withColumnRenamed("window_start", "hour_start")


def latency_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reply latency per hour, separately for matched and unmatched replies.

    A reply is matched if it completed a request. Replies are attributed to their delivery hour.
    Slow unmatched replies show how long the scorers kept working past the deadline.
    """
    timers = meters.latency_timers(*read_logs(spark, data_dir))
    return timers.withColumnRenamed("window_start", "hour_start")


def backlog_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide gauges of queued and in-flight requests, per second.

    A gauge has a row for each second in which it changes, with its value at the end of that second.
    Requests that are never dequeued or never resolved remain in the corresponding gauge.
    """
    gauges = meters.backlog_gauges(*read_logs(spark, data_dir))
    return gauges.withColumnRenamed("window_start", "second_start")


def run_meter_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute each process's four counters, two timers and two gauges, and write the report.

    The counters are ``requests``, ``rejected``, ``timeouts`` and ``unmatched``. The timers are
    ``matched_us`` and ``unmatched_us``, with their counts. The ``queued`` and ``in_flight`` gauges
    are taken at the end of the logs. Replies are attributed to the process that delivered them.
    """
    report = meters.run_metrics(*read_logs(spark, data_dir))
    return write_and_read(
        report, f"{output_dir or new_folder_path(spark, 'meters')}/run_meters"
    )


def live_meter_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Write all eight metrics for each micro-batch of the logs and return per-minute snapshots.

    Each snapshot covers all rows logged before ``read_at``. With a ``trigger_interval``, the job
    runs until stopped. Use ``MetricsStream.start`` to start the same query and get its handle.
    """
    job = MetricsStream(
        spark, output_dir or new_folder_path(spark, "live-meters"), retention
    )
    logs = stream_logs(spark, data_dir, job.REQUEST_COLUMNS, job.REPLY_COLUMNS)
    config = StreamConfig(f"meters {job.folder}", trigger_interval=trigger_interval)
    return job.run(*logs, config=config).readings()


def stream_request_counters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention: str | None = None,
) -> DataFrame:
    """Count streaming requests and rejections per model and minute, tracking late data separately.

    A request logged more than ten minutes after submission is counted only under ``late`` and is
    written to the ``late`` side table.
    """
    output_path = output_dir or new_folder_path(spark, "counters")
    job = CounterStream(spark, output_path, retention=retention)
    return job.run(stream_table(spark, data_dir, "requests", job.COLUMNS)).counts()


def stream_latency_timers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention: str | None = None,
) -> DataFrame:
    """Aggregate streaming reply latency over five-minute windows that slide every minute.

    Each reply falls in five overlapping windows. The job reads only the reply log, so it is
    unaffected by lag in the request log.
    """
    output_path = output_dir or new_folder_path(spark, "timers")
    job = LatencyStream(spark, output_path, retention=retention)
    return job.run(stream_table(spark, data_dir, "replies", job.COLUMNS)).timers()


def stream_backlog_gauges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention: str | None = None,
) -> DataFrame:
    """Incrementally update each process's per-minute queue and in-flight gauges.

    A process has a row for each minute in which a gauge changes, with the end-of-minute values.
    Late-arriving rows update earlier minutes.
    """
    output_path = output_dir or new_folder_path(spark, "gauges")
    job = BacklogStream(spark, output_path, retention=retention)
    requests = stream_table(spark, data_dir, "requests", job.REQUEST_COLUMNS)
    return job.run(
        requests, stream_table(spark, data_dir, "replies", REPLY_COLUMNS)
    ).gauges()


def stream_timeout_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention: str | None = None,
) -> DataFrame:
    """Alert when 25% of a model's requests in a five-minute window time out or are rejected.

    A window needs at least ten requests to raise an alert. Returns the alerts still active at the
    end of the input. The ``notices`` table records alerts raised and retracted as deadlines pass.
    """
    output_path = output_dir or new_folder_path(spark, "alerts")
    job = AlertStream(spark, output_path, retention=retention)
    requests = stream_table(spark, data_dir, "requests", job.REQUEST_COLUMNS)
    job.run(requests, stream_table(spark, data_dir, "replies", REPLY_COLUMNS))
    return job.final_alerts()


def alert_notices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention: str | None = None,
    hold_seconds: float | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Evaluate the alert rule at each minute boundary and list the alerts raised and retracted.

    Applies the ``stream_timeout_alerts`` rule to the rows logged before each evaluation. Without
    ``hold_seconds``, evaluation continues past the last deadline and later rows are rejected.
    Use ``NoticeStream.start`` to start the same query and get its handle.
    """
    output_path = output_dir or new_folder_path(spark, "notices")
    hold_us = seconds_to_us(hold_seconds)
    job = NoticeStream(spark, output_path, hold_us=hold_us, retention=retention)
    logs = stream_logs(spark, data_dir, job.REQUEST_COLUMNS, job.REPLY_COLUMNS)
    config = StreamConfig(f"notices {output_path}", trigger_interval=trigger_interval)
    return job.run(*logs, config=config).notices()
