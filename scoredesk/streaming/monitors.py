"""Streaming metrics computed from a single log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoredesk.functions.clock import (
    MINUTE,
    SECOND,
    elapsed_us,
    time_bucket_index,
    time_bucket_start,
)
from scoredesk.plans.sessions import with_session_start
from scoredesk.plans.workspace import cached
from scoredesk.reports.meters import timer_aggregates
from scoredesk.streaming.runner import StreamJob
from scoredesk.streaming.state import deduplicate_request_stream


class CounterStream(StreamJob):
    """Counts requests and rejections per model and minute, routing late requests to a side table.

    A request is late if it was logged more than ``allowance_us`` after its submission. This depends
    only on the row itself, so unlike a watermark it is unaffected by batch boundaries.
    """

    COLUMNS = ("request_id", "model_name", "submitted_at", "admitted", "logged_at")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowance_us: int = 10 * MINUTE,
        retention: str | None = None,
    ):
        super().__init__(spark, folder, retention)
        self._is_late = elapsed_us("submitted_at", "logged_at") > allowance_us
        self._counts = self._table(
            "counts",
            """model_name string, minute_start timestamp, requests bigint, rejected bigint,
            late bigint""",
        )
        self._late = self._table(
            "late",
            """request_id string, model_name string, submitted_at timestamp, admitted boolean,
            logged_at timestamp""",
        )

    def counts(self) -> DataFrame:
        """Return the current counts per model and minute."""
        totals = [F.sum(name).alias(name) for name in ("requests", "rejected", "late")]
        return self._counts.read().groupBy("model_name", "minute_start").agg(*totals)

    def late_requests(self) -> DataFrame:
        """Return the requests that exceeded the allowed lateness."""
        return self._late.rows()

    def _changes(self, requests: DataFrame) -> DataFrame:
        return deduplicate_request_stream(
            requests.select(*self.COLUMNS), self.retention
        )

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        counts = changes.groupBy(
            "model_name",
            time_bucket_start("submitted_at", MINUTE).alias("minute_start"),
        ).agg(
            F.count_if(~self._is_late).alias("requests"),
            F.count_if(~self._is_late & ~F.col("admitted")).alias("rejected"),
            F.count_if(self._is_late).alias("late"),
        )
        with cached(changes):
            self._counts.write(counts, batch_id)
            self._late.write(changes.filter(self._is_late), batch_id)


class LatencyStream(StreamJob):
    """Aggregates reply latency over sliding windows of reply time, with one state row per window."""

    COLUMNS = ("submitted_at", "replied_at")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "5 minutes",
        slide: str = "1 minute",
        retention: str | None = None,
    ):
        super().__init__(spark, folder, retention)
        self._window = F.window("replied_at", length, slide)
        self._timers = self._table(
            "timers",
            "window_start timestamp, n bigint, total_us bigint, mean_us double, max_us bigint",
            key=["window_start"],
        )

    def timers(self) -> DataFrame:
        """Return the latest latency statistics for each window."""
        return self._timers.latest(["window_start"])

    def _changes(self, replies: DataFrame) -> DataFrame:
        if self.retention is not None:
            replies = replies.withWatermark("replied_at", self.retention)
        timers = replies.groupBy(self._window).agg(
            *timer_aggregates(elapsed_us("submitted_at", "replied_at"))
        )
        return timers.withColumn("window_start", F.col("window.start"))

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        self._timers.write(changes, batch_id)


class BurstStream(StreamJob):
    """Sessionizes each caller's requests into bursts separated by gaps of at least ``gap_us``.

    Each batch appends partial aggregates for time buckets of length ``gap_us``, which are merged
    into bursts on read. A late request can therefore merge two bursts without any retractions, and
    a high-volume caller is spread over as many tasks as it has time buckets, avoiding skew.
    """

    COLUMNS = ("request_id", "caller_id", "submitted_at", "admitted")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_us: int = 5 * SECOND,
        retention: str | None = None,
    ):
        super().__init__(spark, folder, retention)
        self._gap_us = gap_us
        self._slots = self._table(
            "slots",
            """caller_id bigint, slot bigint, first_at timestamp, last_at timestamp,
            requests bigint, rejected bigint""",
        )

    def bursts(self) -> DataFrame:
        """Return all bursts so far, including those still open."""
        bucket_summaries = _merge_summaries(self._slots.read(), "slot")
        sessionized = with_session_start(
            bucket_summaries, ["caller_id"], self._gap_us - 1
        )
        return _merge_summaries(sessionized, "started_at").select(
            "caller_id",
            "started_at",
            F.col("last_at").alias("ended_at"),
            "requests",
            "rejected",
        )

    def _changes(self, requests: DataFrame) -> DataFrame:
        requests_with_caller = requests.select(*self.COLUMNS).filter(
            F.col("caller_id").isNotNull()
        )
        return deduplicate_request_stream(requests_with_caller, self.retention)

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        request_summaries = changes.select(
            "caller_id",
            time_bucket_index("submitted_at", self._gap_us).alias("slot"),
            F.col("submitted_at").alias("first_at"),
            F.col("submitted_at").alias("last_at"),
            F.lit(1).alias("requests"),
            (~F.col("admitted")).cast("int").alias("rejected"),
        )
        self._slots.write(_merge_summaries(request_summaries, "slot"), batch_id)


def _merge_summaries(summaries: DataFrame, key: str) -> DataFrame:
    return summaries.groupBy("caller_id", key).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("requests").alias("requests"),
        F.sum("rejected").alias("rejected"),
    )
