"""Streaming totals over per-request state that later rows can revise.

Spark can't aggregate the updates of a streaming aggregation, so these jobs use retractions: each
batch adds the current contributions of the changed requests and subtracts their previous ones.
Both come from the streaming state, so a batch's cost scales with its size, not with the history.
"""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoredesk.functions import lifecycle
from scoredesk.functions.clock import HOUR, MINUTE, SECOND, time_bucket_start
from scoredesk.functions.lifecycle import REJECTED, TIMEOUT
from scoredesk.functions.numeric import is_probability
from scoredesk.plans.workspace import cached
from scoredesk.reports.meters import gauge_deltas
from scoredesk.streaming.runner import StreamJob
from scoredesk.streaming.state import (
    EARLIEST_REPLY,
    LIFECYCLE_COLUMNS,
    StateField,
    StateTracker,
    union_logs,
    with_static_generation,
    request_state_field,
)

_NULL_TIME_SENTINEL = -(2**63)


class RevisableTotals(StreamJob):
    """Sums ``MEASURES`` by ``KEYS`` over the current state (``FACTS``) of every request id."""

    FACTS: tuple[StateField, ...]
    KEYS: dict[str, str]
    MEASURES: tuple[str, ...]

    def __init__(
        self, spark: SparkSession, output_dir: str, retention: str | None = None
    ):
        super().__init__(spark, output_dir, retention)
        self._tracker = StateTracker(*self.FACTS)
        column_types = self.KEYS | dict.fromkeys(self.MEASURES, "bigint")
        schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
        self._deltas = self._table(
            "deltas", schema, squash=self._squash, self_compacting=True
        )

    @abstractmethod
    def _contributions(self, state: DataFrame) -> DataFrame:
        """Map flattened per-id state to the rows of keys and measures it adds to the totals."""

    def _totals(self) -> DataFrame:
        return self._sum(self._deltas.read())

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        with cached(changes):
            self._book(changes, batch_id)

    def _book(self, changes: DataFrame, batch_id: int) -> DataFrame:
        columns = [f"{field.name}.*" for field in self.FACTS]
        previous_state = self._tracker.before(changes, self.folder, batch_id)
        negated = {name: -F.col(name) for name in self.MEASURES}
        retractions = self._contributions(previous_state.select(columns)).withColumns(
            negated
        )
        deltas = self._contributions(changes.select(columns)).unionByName(retractions)
        return self._deltas.write(self._sum(deltas), batch_id)

    def _sum(self, deltas: DataFrame, *extra_aggs: Column) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in self.MEASURES]
        is_nonzero = F.greatest(*map(F.abs, self.MEASURES)) > 0
        return deltas.groupBy(*self.KEYS).agg(*sums, *extra_aggs).filter(is_nonzero)

    def _squash(self, deltas: DataFrame) -> DataFrame:
        return self._sum(deltas, F.max("batch_id").alias("batch_id")).orderBy(
            *self.KEYS
        )


class BacklogStream(RevisableTotals):
    """Tracks per-minute ``queued`` and ``in_flight`` gauges for each process."""

    REQUEST_COLUMNS = ("request_id", *LIFECYCLE_COLUMNS, "run_id", "dequeued_at")
    FACTS = (request_state_field("run_id", "dequeued_at"), EARLIEST_REPLY)
    KEYS = {"run_id": "bigint", "minute_start": "timestamp"}
    MEASURES = ("queued", "in_flight", "steps")

    def gauges(self) -> DataFrame:
        """Return the gauge values at the end of every minute in which either gauge changes."""
        running_window = Window.partitionBy("run_id").orderBy("minute_start")
        running_totals = [
            F.sum(name).over(running_window).alias(name)
            for name in ("queued", "in_flight")
        ]
        return self._totals().select(*self.KEYS, *running_totals)

    def _changes(self, requests: DataFrame, replies: DataFrame) -> DataFrame:
        admitted = requests.filter("admitted").select(*self.REQUEST_COLUMNS)
        return self._tracker.follow(union_logs(admitted, replies, self.retention))

    def _contributions(self, state: DataFrame) -> DataFrame:
        return gauge_deltas(state.filter("admitted"), "run_id").select(
            "run_id",
            time_bucket_start("at", MINUTE).alias("minute_start"),
            "queued",
            "in_flight",
            F.lit(1).alias("steps"),
        )


@dataclass(frozen=True)
class AlertRule:
    """Fires when a model's window reaches both the request count and failure rate thresholds."""

    window_us: int = 5 * MINUTE
    min_requests: int = 10
    failed_percent: int = 25

    def fires(self, requests: Column, timeouts: Column, rejected: Column) -> Column:
        has_high_failure_rate = (
            timeouts + rejected
        ) * 100 >= requests * self.failed_percent
        return (requests >= self.min_requests) & has_high_failure_rate


class AlertStream(RevisableTotals):
    """Alerts on windows in which too many of a model's requests time out or are rejected.

    Each batch writes the alerts that it raises, updates or retracts. An unanswered request counts
    as timed out once stream time reaches its deadline, rounded up to a whole second. Stream time is
    the latest reply timestamp, so a lagging reply log causes no false alerts. If replies stop,
    stream time trails the latest request by ``max_lag_us``.
    """

    REQUEST_COLUMNS = ("request_id", *LIFECYCLE_COLUMNS, "model_name")
    FACTS = (request_state_field("model_name"), EARLIEST_REPLY)
    KEYS = {"window_us": "bigint", "model_name": "string", "due_us": "bigint"}
    MEASURES = ("requests", "timeouts", "rejected")
    _WINDOW = ["window_us", "model_name"]

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        rule: AlertRule = AlertRule(),
        max_lag_us: int = 10 * MINUTE,
        retention: str | None = None,
    ):
        super().__init__(spark, output_dir, retention)
        self._rule = rule
        self._patience_us = max_lag_us
        self._clock = self._table("clock", "now_us bigint", self_compacting=True)
        self._notices = self._table(
            "notices",
            """window_us bigint, model_name string, requests bigint, timeouts bigint,
            rejected bigint, firing boolean""",
        )

    def alerts(self) -> DataFrame:
        """Return the active alerts as of the current stream time."""
        return self._as_alerts(self._notices.latest(self._WINDOW).filter("firing"))

    def final_alerts(self) -> DataFrame:
        """Return the active alerts, assuming the input has ended and every deadline has passed."""
        sums = [F.sum(name).alias(name) for name in self.MEASURES]
        windows = self._deltas.read().groupBy(*self._WINDOW).agg(*sums)
        return self._as_alerts(
            windows.filter(self._rule.fires(*map(F.col, self.MEASURES)))
        )

    def notices(self) -> DataFrame:
        """Return all alert notifications by ``batch_id``; ``firing`` is false for retractions."""
        return self._notices.read()

    def _changes(self, requests: DataFrame, replies: DataFrame) -> DataFrame:
        events = union_logs(
            requests.select(*self.REQUEST_COLUMNS), replies, self.retention
        )
        return self._tracker.follow(events)

    def _contributions(self, state: DataFrame) -> DataFrame:
        status = lifecycle.status()
        just_before_deadline = F.timestamp_micros(
            F.unix_micros(lifecycle.deadline()) - 1
        )
        due_us = F.unix_micros(time_bucket_start(just_before_deadline, SECOND)) + SECOND
        return state.filter(F.col("admitted").isNotNull()).select(
            F.unix_micros(
                time_bucket_start("submitted_at", self._rule.window_us)
            ).alias("window_us"),
            "model_name",
            F.when(status == TIMEOUT, due_us).alias("due_us"),
            F.lit(1).alias("requests"),
            (status == TIMEOUT).cast("int").alias("timeouts"),
            (status == REJECTED).cast("int").alias("rejected"),
        )

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        with cached(changes):
            batch_deltas = self._book(changes, batch_id)
            previous_us, now_us = self._advance_clock(changes, batch_id)

        def sum_measures(included: Column, stream_time_us: int) -> list[Column]:
            is_expired = included & (F.col("due_us") <= stream_time_us)
            conditions = {
                "requests": included,
                "timeouts": is_expired,
                "rejected": included,
            }
            return [
                F.sum(F.when(condition, F.col(name)).otherwise(0))
                for name, condition in conditions.items()
            ]

        previous = sum_measures(F.col("batch_id") < batch_id, previous_us)
        current = sum_measures(F.lit(True), now_us)
        windows = (
            self._affected(batch_deltas, previous_us, now_us)
            .groupBy(*self._WINDOW)
            .agg(
                *[total.alias(name) for name, total in zip(self.MEASURES, current)],
                self._rule.fires(*current).alias("firing"),
                (self._rule.fires(*current) | self._rule.fires(*previous)).alias(
                    "newsworthy"
                ),
            )
        )
        self._notices.write(windows.filter("newsworthy"), batch_id)

    def _advance_clock(self, changes: DataFrame, batch_id: int) -> tuple[int, int]:
        """Advance stream time and return its values before and after the batch."""
        previous = (
            self._clock.read(batch_id - 1, batch_id).first() if batch_id else None
        )
        previous_us = _NULL_TIME_SENTINEL if previous is None else previous.now_us
        latest_reply_us = F.max(F.unix_micros("reply.replied_at"))
        latest_request_us = F.max(F.unix_micros("request.submitted_at"))
        stream_time = F.greatest(
            latest_reply_us, latest_request_us - self._patience_us, F.lit(previous_us)
        )
        return (
            previous_us,
            self._clock.write(changes.agg(stream_time.alias("now_us")), batch_id)
            .first()
            .now_us,
        )

    def _affected(
        self, batch_deltas: DataFrame, previous_us: int, now_us: int
    ) -> DataFrame:
        """Return all deltas for windows that the batch updates or that have a newly expired deadline."""
        history = self._deltas.read()
        newly_expired = history.filter(
            (F.col("due_us") > previous_us) & (F.col("due_us") <= now_us)
        )
        windows = batch_deltas.select(self._WINDOW).union(
            newly_expired.select(self._WINDOW)
        )
        oldest_us = windows.agg(F.min("window_us")).first()[0]
        recent_deltas = history.filter(F.col("window_us") >= F.lit(oldest_us))
        return recent_deltas.join(windows, self._WINDOW, "left_semi")

    def _as_alerts(self, windows: DataFrame) -> DataFrame:
        window_start = F.timestamp_micros("window_us").alias("window_start")
        failure_rate = (F.col("timeouts") + F.col("rejected")) / F.col("requests")
        return windows.select(
            "model_name",
            window_start,
            *self.MEASURES,
            failure_rate.alias("failed_share"),
        )


class AccuracyStream(RevisableTotals):
    """Maintains a confusion matrix per hour of reply delivery as feedback arrives or is corrected.

    Feedback can arrive arbitrarily long after its reply, so this job has no retention setting.
    """

    REPLY_COLUMNS = ("request_id", "replied_at", "result")
    FEEDBACK_COLUMNS = ("request_id", "feedback_id", "labeled_at", "label")
    FACTS = (
        EARLIEST_REPLY,
        StateField("verdict", ("labeled_at", "feedback_id", "label"), highest=True),
    )
    KEYS = {"hour_start": "timestamp"}
    MEASURES = ("true_pos", "false_pos", "false_neg", "true_neg")

    def __init__(self, spark: SparkSession, output_dir: str, threshold: float = 0.5):
        super().__init__(spark, output_dir)
        self._threshold = threshold

    def confusion(self) -> DataFrame:
        """Return the confusion matrix counts for every hour that has a labelled reply."""
        return self._totals()

    def _changes(self, replies: DataFrame, feedback: DataFrame) -> DataFrame:
        events = replies.select(*self.REPLY_COLUMNS).unionByName(
            feedback.select(*self.FEEDBACK_COLUMNS), allowMissingColumns=True
        )
        return self._tracker.follow(with_static_generation(events))

    def _contributions(self, state: DataFrame) -> DataFrame:
        predicted = F.col("result") >= self._threshold
        actual = F.col("label") == 1
        cells = [
            predicted & actual,
            predicted & ~actual,
            ~predicted & actual,
            ~predicted & ~actual,
        ]
        return state.filter(
            is_probability("result") & F.col("label").isin(0, 1)
        ).select(
            time_bucket_start("replied_at", HOUR).alias("hour_start"),
            *[cell.cast("int").alias(name) for name, cell in zip(self.MEASURES, cells)],
        )
