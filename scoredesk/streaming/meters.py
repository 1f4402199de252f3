"""Streaming fleet metrics (four counters, two timers and two gauges) computed from the logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoredesk.functions.clock import MINUTE
from scoredesk.plans.running import running_totals, value_bucket
from scoredesk.plans.workspace import cached
from scoredesk.streaming.runner import StreamJob
from scoredesk.streaming.timeline import DELTA_COLUMNS, Timeline


class MetricsStream(StreamJob):
    """Persists the metrics for each micro-batch and maintains their per-minute history.

    Each batch adds its own deltas without rereading earlier logs. Writes are keyed by batch ID, so
    retries after a failure are idempotent. Rows may arrive out of order; late rows correct past readings.
    """

    REQUEST_COLUMNS, REPLY_COLUMNS = Timeline.REQUEST_COLUMNS, Timeline.REPLY_COLUMNS

    def __init__(
        self, spark: SparkSession, base_dir: str, retention: str | None = None
    ):
        super().__init__(spark, base_dir, retention)
        self._timeline = Timeline(spark, self.folder)
        schema = ", ".join(f"{name} bigint" for name in ("check", *DELTA_COLUMNS))
        self._steps = self._table("steps", schema, squash=_squash, self_compacting=True)
        self._totals = self._table("totals", schema, self_compacting=True)

    def current(self) -> DataFrame:
        """Return the metrics after the latest batch, as of the end of the latest row's minute."""
        latest_batch_id = max(self._totals.batch_ids(), default=0)
        return self._totals.read(since=latest_batch_id).select(_meters())

    def by_batch(self) -> DataFrame:
        """Return the metrics snapshot recorded after each batch."""
        return self._totals.read().select("batch_id", *_meters())

    def readings(self) -> DataFrame:
        """Return the metrics at the end of each minute that contains a log timestamp or a deadline."""
        cumulative_df = running_totals(
            self._steps.rows(), [], "check", value_bucket(F.col("check")), DELTA_COLUMNS
        )
        total_columns = (F.col(f"running_{name}").alias(name) for name in DELTA_COLUMNS)
        return (
            cumulative_df.filter(F.col("moments") > 0)
            .select("check", *total_columns)
            .select(_meters())
        )

    def _event_time(self, stream: DataFrame) -> str:
        return "logged_at"

    def _changes(self, requests: DataFrame, replies: DataFrame) -> DataFrame:
        return self._timeline.follow(requests, replies, self.retention)

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        with cached(changes):
            deltas_by_minute = self._timeline.steps(changes, batch_id).groupBy("check")
            self._steps.write(deltas_by_minute.agg(*_sum_deltas()), batch_id)
        deltas_df = self._steps.read(before=batch_id + 1)
        latest_minute = F.lit(
            deltas_df.filter("requests + replies > 0").agg(F.max("check")).first()[0]
        )
        deltas_to_date_df = deltas_df.filter(
            F.col("check") <= latest_minute
        ).withColumn("check", latest_minute.cast("long"))
        self._totals.write(
            deltas_to_date_df.groupBy("check").agg(*_sum_deltas()), batch_id
        )


def _sum_deltas() -> list[Column]:
    return [F.sum(name).alias(name) for name in DELTA_COLUMNS]


def _squash(steps: DataFrame) -> DataFrame:
    return steps.groupBy("check").agg(
        *_sum_deltas(), F.max("batch_id").alias("batch_id")
    )


def _meters() -> list[Column | str]:
    """Return the metric columns, derived from the cumulative deltas at a given minute (`check`)."""
    return [
        F.timestamp_micros(F.col("check") * MINUTE).alias("read_at"),
        *("requests", "rejected", "timeouts"),
        F.expr("requests - rejected - timeouts - matched AS in_flight"),
        *("queued", "matched", "matched_us"),
        F.expr("replies - matched AS unmatched"),
        F.expr("reply_us - matched_us AS unmatched_us"),
    ]
