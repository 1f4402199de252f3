"""Produce final request-reply matches with a watermarked interval join in append mode."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoredesk.functions import lifecycle
from scoredesk.functions.clock import DAY, HOUR, MILLISECOND, elapsed_us
from scoredesk.operators.matching import earliest_reply
from scoredesk.streaming.clock import (
    ROW_AFTER_END_ERROR,
    MAX_WATERMARK_OPTIONS,
    LogClockMixin,
    LogClock,
)
from scoredesk.streaming.runner import StreamConfig
from scoredesk.streaming.scoring import start_file_sink

_MATCH_SCHEMA = "request_id string, caller_id bigint, result double, latency_us bigint"
_CALL_COLUMNS = ["request_id", "submitted_at", "timeout_ms", "admitted", "caller_id"]
# Long enough that data rows never advance the watermark.
_UNBOUNDED_DELAY_US = 100_000 * DAY


class FinalMatchStream(LogClockMixin):
    """Appends each request's match to a plain Parquet directory once no later row can change it.

    A request is answered if its earliest reply arrived on time, and within ``max_wait_us`` even if
    it has no deadline. Replies are grouped into tumbling windows of that length. A reply that
    predates the submission invalidates the match only if it falls in the submission's window or the
    previous one. These bounds let the watermark evict all state, so state size depends on recent
    traffic rather than the full history.

    Args:
        hold_us: How far a row's ``submitted_at`` or ``replied_at`` can lag behind the latest in
            either log. Spark drops later rows and counts them in its progress reports; use
            ``OutcomeStream`` for logs with unbounded lateness.
    """

    REQUEST_COLUMNS = tuple(_CALL_COLUMNS)
    REPLY_COLUMNS = ("request_id", "replied_at", "result")

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        max_wait_us: int = HOUR,
        hold_us: int | None = None,
    ):
        if max_wait_us <= 0 or max_wait_us % MILLISECOND:
            raise ValueError(
                "the longest wait must be a positive number of whole milliseconds"
            )
        self.spark = spark
        self.folder = job_dir.rstrip("/")
        self.clock = LogClock(spark, self.folder, hold_us)
        self._max_wait_us = max_wait_us

    def start(
        self, *streams: DataFrame, config: StreamConfig | None = None
    ) -> StreamingQuery:
        """Start processing the request and reply streams in the background and return the query."""
        if self.clock.is_finished():
            row_error = F.when(
                F.col("request_id").isNotNull(), F.raise_error(ROW_AFTER_END_ERROR)
            )
            streams = [stream.filter(row_error.otherwise(True)) for stream in streams]
        # Heartbeats advance the watermark without adding output rows.
        heartbeats = (
            self.clock.marks()
            .withWatermark("clock", "0 seconds")
            .filter("clock IS NULL")
        )
        matches = self._matches(*streams).unionByName(
            heartbeats.select(), allowMissingColumns=True
        )
        config = config or StreamConfig(f"{type(self).__name__} {self.folder}")
        options = MAX_WATERMARK_OPTIONS | dict(config.options)
        return start_file_sink(matches, self.folder, replace(config, options=options))

    def matches(self) -> DataFrame:
        """Return the matches finalized so far."""
        return self.spark.read.schema(_MATCH_SCHEMA).parquet(f"{self.folder}/rows")

    def _matches(self, requests: DataFrame, replies: DataFrame) -> DataFrame:
        delay_us = (
            _UNBOUNDED_DELAY_US if self.clock.hold_us is None else self.clock.hold_us
        )
        watermark_delay = f"{-(-delay_us // MILLISECOND)} milliseconds"
        max_wait = f"{self._max_wait_us // MILLISECOND} milliseconds"
        # Pre-aggregate both sides so a heavily duplicated id reaches the join once per window.
        admitted = requests.filter("admitted").withWatermark(
            "submitted_at", watermark_delay
        )
        calls = admitted.groupBy(*_CALL_COLUMNS).count()
        reply_windows = (
            replies.withWatermark("replied_at", watermark_delay)
            .groupBy(
                F.col("request_id").alias("reply_to"), F.window("replied_at", max_wait)
            )
            .agg(earliest_reply().alias("reply"))
            .select("reply_to", F.window_time("window").alias("slot_end"), "reply")
        )
        join_condition = F.expr(
            f"""request_id = reply_to AND slot_end >= submitted_at - INTERVAL {max_wait}
            AND slot_end <= submitted_at + INTERVAL {max_wait} + INTERVAL {max_wait}"""
        )
        earliest = (
            calls.join(reply_windows, join_condition)
            .groupBy(*_CALL_COLUMNS)
            .agg(F.min("reply").alias("reply"))
        )
        latency = elapsed_us("submitted_at", "replied_at")
        return (
            earliest.select(*_CALL_COLUMNS, "reply.*")
            .filter(lifecycle.is_answered() & (latency <= self._max_wait_us))
            .select("request_id", "caller_id", "result", latency.alias("latency_us"))
        )
