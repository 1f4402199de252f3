"""Per-process admission control for the live request stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoredesk.functions.clock import MINUTE, time_bucket_start
from scoredesk.operators.admission import QUEUE_CAPACITY, admit_up_to_capacity
from scoredesk.plans.workspace import cached
from scoredesk.streaming.ordering import OrderedJob
from scoredesk.streaming.state import deduplicate_request_stream

_WINDOW = ["run_id", "window_start"]
_ARRIVAL_ORDER = ["logged_at", "request_id"]


class AdmissionStream(OrderedJob):
    """Accepts the first ``capacity`` requests per process and submission window.

    Requests are ordered by ``logged_at`` and id. Each gets a final decision once the watermark has
    passed it. Used capacity is stored in a table rather than in state keyed by window, where a
    traffic spike would create a hot key handled by a single task.
    """

    COLUMNS = ("request_id", "run_id", "submitted_at", "logged_at")

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        capacity: int = QUEUE_CAPACITY,
        window_us: int = MINUTE,
        retention: str | None = None,
        hold_us: int | None = None,
    ):
        super().__init__(spark, job_dir, retention, hold_us)
        self._capacity = capacity
        self._window_us = window_us
        self._decisions = self._table(
            "decisions",
            "request_id string, run_id bigint, window_start timestamp, accepted boolean",
        )
        self._places = self._table(
            "places",
            "run_id bigint, window_us bigint, taken bigint",
            squash=lambda df: df.orderBy("window_us"),
            self_compacting=True,
        )

    def decisions(self) -> DataFrame:
        """Return the admission decisions made so far."""
        return self._decisions.rows()

    def _changes(self, requests: DataFrame) -> DataFrame:
        ordered = self._in_order(requests.select(*self.COLUMNS))
        deduped = deduplicate_request_stream(ordered, self.retention, "logged_at")
        return deduped.withColumn(
            "window_start", time_bucket_start("submitted_at", self._window_us)
        )

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        with cached(changes):
            min_window_us = changes.agg(F.min(F.unix_micros("window_start"))).first()[0]
            if min_window_us is None:
                return
            usage = self._taken(min_window_us, batch_id)
            decisions = admit_up_to_capacity(
                changes, _WINDOW, _ARRIVAL_ORDER, self._capacity, usage
            )
            stored_decisions = self._decisions.write(decisions, batch_id)
        accepted_counts = (
            stored_decisions.filter("accepted")
            .groupBy("run_id", F.unix_micros("window_start").alias("window_us"))
            .agg(F.count("*").alias("taken"))
        )
        self._places.write(accepted_counts, batch_id)

    def _taken(self, min_window_us: int, batch_id: int) -> DataFrame:
        """Return the capacity used by earlier batches in the windows this batch can affect."""
        return (
            self._places.read(before=batch_id)
            .filter(F.col("window_us") >= min_window_us)
            .groupBy("run_id", F.timestamp_micros("window_us").alias("window_start"))
            .agg(F.sum("taken").alias("taken"))
        )
