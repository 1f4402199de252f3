"""Compute per-minute snapshots of log metrics from rows that may arrive out of order.

A check runs at every whole minute and covers the rows logged before it. Each row is converted to
metric *deltas*, keyed by the first check they affect, so the metrics at a check are the cumulative
sum of the deltas up to it.

Whether a request is answered depends on its earliest reply so far, which a later row can change.
The state keeps the first-seen reply per id (``opening``). The rare replies that were logged or
delivered before it go to a side table. For each id it updates, a batch emits the current
contribution of the replies minus their previous contribution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from scoredesk.functions import lifecycle
from scoredesk.functions.clock import MINUTE, elapsed_us, time_bucket_index
from scoredesk.plans.joins import lookup_join
from scoredesk.plans.workspace import materialize
from scoredesk.sources.outputs import BatchTable
from scoredesk.streaming.state import (
    STATE_KEY,
    LIFECYCLE_COLUMNS,
    batch_time,
    with_request_generations,
)

# ``moments`` counts the log timestamps and deadlines in the minute before a check.
DELTA_COLUMNS = (
    "requests",
    "rejected",
    "timeouts",
    "queued",
    "matched",
    "matched_us",
    "replies",
    "reply_us",
    "moments",
)


class Timeline:
    """Tracks the request and reply logs and computes each batch's deltas by ``check``.

    Args:
        labels: Request columns to include in the deltas, in addition to ``submitted_at``.
    """

    REQUEST_COLUMNS = ("request_id", *LIFECYCLE_COLUMNS, "dequeued_at", "logged_at")
    REPLY_COLUMNS = ("request_id", "replied_at", "submitted_at", "logged_at")

    def __init__(
        self, spark: SparkSession, output_dir: str, labels: Sequence[str] = ()
    ):
        self._labels = list(labels)
        schema = """request_id string, generation timestamp, seen bigint, check bigint,
            delivery struct<replied_at: timestamp, echoed_at: timestamp>"""
        self._rivals = BatchTable(
            spark, f"{output_dir}/rivals", schema, self_compacting=True
        )

    def follow(
        self, requests: DataFrame, replies: DataFrame, retention: str | None
    ) -> DataFrame:
        """Return the state of each id updated in a batch, unioned with the batch's reply rows."""
        seen = batch_time().alias("seen")
        check = next_check_minute("logged_at").alias("check")
        request = F.struct(
            seen, check, *LIFECYCLE_COLUMNS, "dequeued_at", *self._labels
        )
        delivery = F.struct("replied_at", F.col("submitted_at").alias("echoed_at"))
        reply_events = replies.select(
            "request_id", "logged_at", check, delivery.alias("delivery")
        )
        request_events = requests.select(
            "request_id", "logged_at", "admitted", request.alias("request")
        )
        events = with_request_generations(
            request_events.unionByName(reply_events, allowMissingColumns=True),
            retention,
        )
        reply = F.when(
            F.col("check").isNotNull(), F.struct("seen", "check", "delivery")
        )
        by_id = events.withColumn("seen", batch_time()).groupBy(*STATE_KEY)
        state = by_id.agg(
            F.min("request").alias("request"),
            F.min(reply).alias("opening"),
            _precedes_opening(F.min("check"), F.min("delivery"), F.min(reply)).alias(
                "contested"
            ),
            F.max("seen").alias("now"),
            F.max("logged_at").alias("logged_at"),
        )
        return state.unionByName(reply_events, allowMissingColumns=True)

    def summary(self, changes: DataFrame, *extra_aggs: Column) -> Row:
        """Compute the batch statistics that :meth:`steps` needs, plus ``extra_aggs``, in one pass."""
        contested = F.col("contested")
        oldest_seen = F.min(
            F.when(contested & F.col("request").isNotNull(), F.col("opening.seen"))
        )
        contested_count = F.count_if(contested).alias("contested")
        return changes.agg(
            contested_count, oldest_seen.alias("oldest"), *extra_aggs
        ).first()

    def steps(
        self, changes: DataFrame, batch_id: int, summary: Row | None = None
    ) -> DataFrame:
        """Compute the deltas for a batch of :meth:`follow` output.

        The result contains ``check``, the labels, ``submitted_at`` and ``DELTA_COLUMNS``.
        """
        summary = summary or self.summary(changes)
        latency_us = elapsed_us("delivery.echoed_at", "delivery.replied_at")
        reply_delta = _step(
            F.col("check"), replies=1, reply_us=latency_us, moments=1
        ).alias("step")
        # Flatten the struct so that Spark can prune this scan for jobs that don't count replies.
        reply_deltas = (
            changes.filter(F.col("check").isNotNull())
            .select(reply_delta)
            .select("step.*")
        )
        intervals = _single_reply_intervals(changes)
        if summary.contested:
            known_replies = self._known_replies(changes, summary.oldest, batch_id)
            intervals = intervals.unionByName(_competing_reply_intervals(known_replies))
        deltas = self._request_steps(changes).union(self._answer_steps(intervals))
        return deltas.unionByName(reply_deltas, allowMissingColumns=True).filter(
            "check IS NOT NULL"
        )

    def _request_steps(self, changes: DataFrame) -> DataFrame:
        """Emit count, enqueue, dequeue and timeout deltas for each new request.

        :meth:`_answer_steps` offsets the timeout if the request is answered.
        """
        new_requests = changes.filter(F.col("request.seen") == F.col("now")).select(
            "request.*"
        )
        check = F.col("check")
        admitted = F.col("admitted")
        deadline_check = next_check_minute(lifecycle.deadline())
        deltas = F.array(
            _step(check, requests=1, rejected=~admitted, queued=admitted, moments=1),
            _step(
                _clamp_to_first_check(
                    check, F.when(admitted, next_check_minute("dequeued_at"))
                ),
                queued=-1,
            ),
            _step(_clamp_to_first_check(check, deadline_check), timeouts=1),
            _step(deadline_check, moments=1),
        )
        return new_requests.select(*self._labels, "submitted_at", F.inline(deltas))

    def _known_replies(
        self, changes: DataFrame, oldest_seen: int | None, batch_id: int
    ) -> DataFrame:
        """Return each ``reply`` that has ever been the earliest for a contested request in the batch."""
        contested = changes.filter("contested").select(
            *STATE_KEY, "request", "opening", "now"
        )
        contested = materialize(contested, "contested")
        new_replies = changes.filter("check IS NOT NULL").select(
            "request_id", "check", "delivery"
        )
        competing_replies = (
            lookup_join(new_replies, contested, ["request_id"])
            .filter(
                _precedes_opening(F.col("check"), F.col("delivery"), F.col("opening"))
            )
            .groupBy(*STATE_KEY, F.col("now").alias("seen"), "check")
            .agg(F.min("delivery").alias("delivery"))
        )
        self._rivals.write(competing_replies, batch_id)
        stored_replies = self._rivals.read(before=batch_id + 1).filter(
            F.col("seen") >= F.lit(oldest_seen)
        )
        reply = F.struct("seen", "check", "delivery").alias("reply")
        known_requests = contested.filter(F.col("request").isNotNull())
        first_replies = known_requests.select(
            "request_id", "request", "now", F.col("opening").alias("reply")
        )
        other_replies = stored_replies.join(known_requests, STATE_KEY)
        return first_replies.union(
            other_replies.select("request_id", "request", "now", reply)
        )

    def _answer_steps(self, intervals: DataFrame) -> DataFrame:
        """Emit deltas at both ends of each interval in which a request's earliest reply answers it."""
        answered = intervals.select("*", "earliest.*").filter(lifecycle.is_answered())
        boundaries = answered.select(
            "*", F.expr("stack(2, since, sign, until, -sign) AS (at, change)")
        )
        effective_check = _clamp_to_first_check(F.col("check"), F.col("at"))
        change = F.col("change")
        deadline_check = next_check_minute(lifecycle.deadline())
        deltas = F.array(
            _step(
                effective_check,
                matched=change,
                matched_us=change * elapsed_us("echoed_at", "replied_at"),
            ),
            _step(
                F.when(
                    deadline_check.isNotNull(),
                    _clamp_to_first_check(deadline_check, effective_check),
                ),
                timeouts=-change,
            ),
        )
        return boundaries.filter("at IS NOT NULL").select(
            *self._labels, "submitted_at", F.inline(deltas)
        )


def next_check_minute(timestamp: Column | str) -> Column:
    """Return the index of the first whole minute strictly after ``timestamp``."""
    return time_bucket_index(timestamp, MINUTE) + 1


def _single_reply_intervals(changes: DataFrame) -> DataFrame:
    """Emit one open-ended interval per uncontested reply, when it first matches its request."""
    is_uncontested = F.col("opening").isNotNull() & ~F.col("contested").eqNullSafe(True)
    return changes.filter(
        F.col("request").isNotNull() & is_uncontested & ~_seen_before_batch("opening")
    ).select(
        "request.*",
        F.lit(1).alias("sign"),
        F.col("opening.delivery").alias("earliest"),
        F.col("opening.check").alias("since"),
        F.lit(None).cast("long").alias("until"),
    )


def _competing_reply_intervals(replies: DataFrame) -> DataFrame:
    """Emit each request's current earliest-reply intervals and retract its pre-batch intervals."""
    sign = F.explode(
        F.when(_seen_before_batch("reply"), F.lit([1, -1])).otherwise(F.lit([1]))
    )
    # An id has at most one reply per minute and batch, so the window partitions are small.
    running_window = Window.partitionBy("request_id", "sign").orderBy(
        "reply.check", "reply.delivery"
    )
    return replies.withColumn("sign", sign).select(
        "request.*",
        "sign",
        F.min("reply.delivery").over(running_window).alias("earliest"),
        F.col("reply.check").alias("since"),
        F.lead("reply.check").over(running_window).alias("until"),
    )


def _seen_before_batch(reply_col: str) -> Column:
    return F.greatest("request.seen", f"{reply_col}.seen") < F.col("now")


def _step(check: Column, **deltas: Column | int) -> Column:
    delta_cols = (
        F.lit(deltas.get(name, 0)).cast("long").alias(name) for name in DELTA_COLUMNS
    )
    return F.struct(check.alias("check"), *delta_cols)


def _clamp_to_first_check(first_check: Column, check: Column) -> Column:
    return F.when(check.isNotNull(), F.greatest(check, first_check))


def _precedes_opening(check: Column, delivery: Column, first_reply: Column) -> Column:
    return (check < first_reply["check"]) | (delivery < first_reply["delivery"])
