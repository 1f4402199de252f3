"""Streaming alert notifications, evaluated once per minute.

The deltas from :mod:`scoredesk.streaming.timeline` give each window's counts at every check,
regardless of arrival order. A notification is emitted when those counts cross the threshold. Input
rows need no buffering; only notifications are delayed, until the log clock finalizes their check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoredesk.functions.clock import MINUTE, time_bucket_index, time_bucket_start
from scoredesk.plans.workspace import cached
from scoredesk.streaming.clock import (
    ROW_AFTER_END_ERROR,
    END_OF_TIME_US,
    LogClockMixin,
    LogClock,
)
from scoredesk.streaming.runner import StreamJob
from scoredesk.streaming.timeline import Timeline
from scoredesk.streaming.totals import AlertRule

_WINDOW = ["window_us", "model_name"]
_COUNT_COLUMNS = ["requests", "timeouts", "rejected"]
_NO_CHECK = -(2**62)


class NoticeStream(LogClockMixin, StreamJob):
    """Appends a notification whenever a check finds that a window's alert started or stopped firing.

    A check is evaluated once the log clock reaches it. ``hold_us`` is the out-of-order tolerance for
    the files of the two logs. A row that arrives after its check is counted from the next check.
    """

    REQUEST_COLUMNS = (*Timeline.REQUEST_COLUMNS, "model_name")
    REPLY_COLUMNS = Timeline.REPLY_COLUMNS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: AlertRule = AlertRule(),
        hold_us: int | None = None,
        retention: str | None = None,
    ):
        super().__init__(spark, folder, retention)
        self.clock = LogClock(spark, self.folder, hold_us)
        self._rule = rule
        self._timeline = Timeline(spark, self.folder, ["model_name"])
        counts_schema = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        self._steps = self._table(
            "steps",
            f"window_us bigint, model_name string, check bigint, {counts_schema}",
            squash=lambda deltas: deltas.orderBy("window_us"),
            self_compacting=True,
        )
        self._checked = self._table("checked", "check bigint", self_compacting=True)
        self._notices = self._table(
            "notices",
            f"""model_name string, window_start timestamp, notice_no int, kind string,
            checked_at timestamp, {counts_schema}""",
        )

    def notices(self) -> DataFrame:
        """Return all notifications emitted so far. The table is append-only."""
        return self._notices.rows()

    def _event_time(self, stream: DataFrame) -> str:
        return "logged_at"

    def _changes(self, requests: DataFrame, replies: DataFrame) -> DataFrame:
        updates = self._timeline.follow(requests, replies, self.retention)
        timestamped = updates.withColumn("clock", self.clock.shown_by("logged_at"))
        return timestamped.unionByName(self.clock.marks(), allowMissingColumns=True)

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        check_by_batch = {
            row.batch_id: row.check
            for row in self._checked.read(batch_id - 1).collect()
        }
        previous_check = check_by_batch.get(batch_id - 1, _NO_CHECK)
        # A retried batch must advance at least as far as before, even if hold_us has changed.
        min_check = F.lit(check_by_batch.get(batch_id, previous_check))
        with cached(changes):
            latest_check_expr = F.greatest(
                F.max(time_bucket_index("clock", MINUTE)), min_check
            )
            summary = self._timeline.summary(
                changes, F.count("request_id"), latest_check_expr
            )
            *_, row_count, latest_check = summary
            if row_count and previous_check * MINUTE >= END_OF_TIME_US:
                raise ValueError(ROW_AFTER_END_ERROR)
            if row_count:
                self._book(
                    self._timeline.steps(changes, batch_id, summary),
                    previous_check + 1,
                    batch_id,
                )
        self._checked.write(
            self.spark.sql("SELECT ? AS check", [latest_check]), batch_id
        )
        if latest_check > previous_check:
            self._notices.write(
                self._notices_between(previous_check, latest_check, batch_id), batch_id
            )

    def _book(self, deltas: DataFrame, next_check: int, batch_id: int) -> None:
        time_columns = {
            "window_us": F.unix_micros(
                time_bucket_start("submitted_at", self._rule.window_us)
            ),
            "check": F.greatest("check", F.lit(next_check)),
        }
        nonzero_deltas = deltas.filter("requests != 0 OR timeouts != 0")
        self._steps.write(
            _sum_by_check(nonzero_deltas.withColumns(time_columns)), batch_id
        )

    def _notices_between(self, since: int, until: int, batch_id: int) -> DataFrame:
        """Evaluate the checks in ``(since, until]`` for windows with deltas in that range."""
        history = self._steps.read(before=batch_id + 1).filter(F.col("check") <= until)
        window_spec = Window.partitionBy(*_WINDOW).orderBy("check")
        alerting = F.col("alerting")
        return (
            _sum_by_check(_filter_windows_changed_since(history, since))
            .withColumns(
                {name: F.sum(name).over(window_spec) for name in _COUNT_COLUMNS}
            )
            .withColumn("alerting", self._rule.fires(*map(F.col, _COUNT_COLUMNS)))
            .withColumn(
                "changed", alerting != F.lag(alerting, default=False).over(window_spec)
            )
            .filter("changed")
            .withColumn("notice_no", F.row_number().over(window_spec))
            .filter(F.col("check") > since)
            .withColumn("kind", F.when(alerting, "raised").otherwise("withdrawn"))
            .withColumn("window_start", F.timestamp_micros("window_us"))
            .withColumn("checked_at", F.timestamp_micros(F.col("check") * MINUTE))
        )


def _filter_windows_changed_since(history: DataFrame, since: int) -> DataFrame:
    """Return all deltas for windows that changed after ``since``, excluding null window keys."""
    if since == _NO_CHECK:
        # Every window qualifies. One shuffle serves both the per-check sums and the running totals.
        return history.dropna(subset=_WINDOW).repartition(*_WINDOW)
    changed_windows = history.filter(F.col("check") > since).select(_WINDOW)
    min_window_us = changed_windows.agg(F.min("window_us")).first()[0]
    recent_history = history.filter(F.col("window_us") >= F.lit(min_window_us))
    return recent_history.join(changed_windows, _WINDOW, "left_semi")


def _sum_by_check(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*_WINDOW, "check").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
