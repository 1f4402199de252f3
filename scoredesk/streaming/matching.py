"""Streaming jobs that deduplicate replies and match them to requests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoredesk.functions import lifecycle
from scoredesk.functions.clock import elapsed_us, timestamp_literal
from scoredesk.functions.lifecycle import OK, PENDING, REJECTED, TIMEOUT
from scoredesk.operators.matching import classify_replies, settle
from scoredesk.plans.workspace import cached
from scoredesk.sources.buckets import BucketedTable
from scoredesk.sources.outputs import last_versions
from scoredesk.streaming.ordering import OrderedJob
from scoredesk.streaming.runner import StreamJob
from scoredesk.streaming.state import (
    EARLIEST_REPLY,
    LIFECYCLE_COLUMNS,
    REPLY_COLUMNS,
    StateField,
    StateTracker,
    union_logs,
    aggregate_by_id,
    with_generations,
    generation_at,
    request_state_field,
)

_FIRST_DELIVERY = StateField("delivery", ("replied_at", "submitted_at", "result"))
_COPIES_PER_ROW = 10_000


class FirstReplyStream(OrderedJob):
    """Deduplicates replies by request id, emitting only the first to arrive.

    Arrival order is defined by ``logged_at``, ``replied_at`` and ``result``. A reply is emitted
    once the log clock has passed it, since no earlier reply can arrive after that.
    """

    COLUMNS = ("request_id", "replied_at", "result", "logged_at")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        retention: str | None = None,
        hold_us: int | None = None,
    ):
        super().__init__(spark, folder, retention, hold_us)
        self._replies = self._table(
            "replies",
            "request_id string, result double, replied_at timestamp, logged_at timestamp",
        )

    def replies(self) -> DataFrame:
        """Return the deduplicated replies written so far."""
        return self._replies.rows()

    def _changes(self, replies: DataFrame) -> DataFrame:
        first_reply = F.min(F.struct("logged_at", "replied_at", "result")).alias(
            "first"
        )
        ordered = self._in_order(replies.select(*self.COLUMNS))
        df = with_generations(
            ordered, F.col("logged_at"), F.lit([0, 1]), self.retention
        )
        deduplicated = aggregate_by_id(df, [first_reply], ["generation"]).filter(
            "is_new"
        )
        if self.retention is not None:
            # A reply's entry in the next generation exists only to suppress redeliveries.
            reply_generation = generation_at(F.col("first.logged_at"), self.retention)
            deduplicated = deduplicated.filter(F.col("generation") == reply_generation)
        return deduplicated.select("request_id", "first.*")

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        self._replies.write(changes, batch_id)


class OutcomeStream(StreamJob):
    """Maintains the latest outcome of each request from the request and reply streams.

    Late data can change an outcome, so outcomes are upserted into a table bucketed by id, which can
    be read without a shuffle. An unanswered request is stored with its deadline and reported as
    pending until the deadline passes. For final, immutable outcomes, see ``CompletionStream``.

    Args:
        statuses: The outcome statuses to keep. Selecting a subset reduces write volume.
        keep_unmatched: Whether to maintain the :meth:`unmatched` side table. Requires all statuses
            of admitted requests.
        buckets: The number of buckets in the outcomes table.
    """

    REQUEST_COLUMNS = ("request_id", *LIFECYCLE_COLUMNS, "caller_id")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        statuses: Sequence[str] = (OK, TIMEOUT, REJECTED, PENDING),
        keep_unmatched: bool = False,
        retention: str | None = None,
        buckets: int | None = None,
    ):
        if keep_unmatched and not {OK, TIMEOUT, PENDING} <= set(statuses):
            raise ValueError(
                "the side table needs the outcomes of all admitted requests"
            )
        super().__init__(spark, folder, retention)
        self._wanted = F.col("status").isin(*statuses)
        self._keep_unmatched = keep_unmatched
        state_fields = [
            request_state_field("caller_id"),
            EARLIEST_REPLY,
            *[_FIRST_DELIVERY] * keep_unmatched,
        ]
        self._tracker = StateTracker(*state_fields, revisions=keep_unmatched)
        self._outcomes = BucketedTable(
            spark,
            f"{self.folder}/outcomes",
            """request_id string, caller_id bigint, submitted_at timestamp, timeout_ms int,
            admitted boolean, replied_at timestamp, deadline timestamp, status string,
            result double, latency_us bigint, batch_id bigint""",
            partial(last_versions, key=["request_id"]),
            buckets,
        )
        self._unmatched = self._table(
            "unmatched",
            """request_id string, replied_at timestamp, submitted_at timestamp, result double,
            copies bigint""",
        )

    def outcomes(self, now: datetime | str | None = None) -> DataFrame:
        """Return the outcomes. Without ``now``, assume input is complete and all deadlines passed."""
        outcomes = self._outcomes.read().drop("batch_id")
        if now is not None:
            outcomes = outcomes.withColumn(
                "status", lifecycle.status(timestamp_literal(now))
            )
        return outcomes.filter(self._wanted)

    def live_outcomes(self) -> DataFrame:
        """Return outcomes as of the latest stored reply, so log lag can't cause false timeouts."""
        outcomes = self._outcomes.read().drop("batch_id")
        max_replied_at = outcomes.select(F.max("replied_at")).scalar()
        return outcomes.withColumn("status", lifecycle.status(max_replied_at)).filter(
            self._wanted
        )

    def unmatched(self) -> DataFrame:
        """Return the replies that matched no pending request, each with its current ``reason``."""
        outcomes = self._outcomes.read()
        # Include each request's matched reply so the others are classified relative to it.
        matched_replies = outcomes.filter(F.col("status") == OK).select(
            "request_id", "replied_at"
        )
        all_replies = self._unmatched_deliveries().unionByName(
            matched_replies, allowMissingColumns=True
        )
        classified = classify_replies(outcomes, all_replies).filter(
            F.col("reason").isNotNull()
        )
        elapsed = elapsed_us("submitted_at", "replied_at").alias("elapsed_us")
        return classified.select(
            "request_id", "replied_at", "reason", elapsed, "result"
        )

    def _unmatched_deliveries(self) -> DataFrame:
        """Explode the side table to one row per delivery, splitting large counts across tasks."""
        copies = F.col("copies")
        chunk_offsets = F.sequence(F.lit(0), copies - 1, F.lit(_COPIES_PER_ROW))
        chunk_size = F.least(copies - F.col("run"), F.lit(_COPIES_PER_ROW)).cast("int")
        return (
            _compute_net_changes(self._unmatched.rows())
            .withColumn("run", F.explode(chunk_offsets))
            .repartition(*REPLY_COLUMNS, "run")
            .withColumn("run", F.explode(F.array_repeat("run", chunk_size)))
            .select(*REPLY_COLUMNS)
        )

    def _changes(self, requests: DataFrame, replies: DataFrame) -> DataFrame:
        events = union_logs(
            requests.select(*self.REQUEST_COLUMNS), replies, self.retention
        )
        state_updates = self._tracker.follow(events)
        if not self._keep_unmatched:
            return state_updates
        incoming_replies = replies.select(
            "request_id", F.struct(*_FIRST_DELIVERY.columns).alias("arrived")
        )
        return state_updates.unionByName(incoming_replies, allowMissingColumns=True)

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        if not self._keep_unmatched:
            self._write_outcomes(changes, batch_id)
            return
        with cached(changes):
            self._write_outcomes(changes, batch_id)
            self._write_unmatched(changes, batch_id)

    def _write_outcomes(self, changes: DataFrame, batch_id: int) -> None:
        outcomes = settle(
            changes.select("request_id", "is_new", "request.*", "reply.*")
        )
        # A previously seen id may have a stored row to overwrite, so upsert it regardless of status.
        should_write = F.col("admitted").isNotNull() & (self._wanted | ~F.col("is_new"))
        self._outcomes.upsert(
            outcomes.filter(should_write).withColumn("batch_id", F.lit(batch_id))
        )

    def _write_unmatched(self, changes: DataFrame, batch_id: int) -> None:
        """Write unmatched-reply deltas: incoming replies, minus new matches, plus revoked matches.

        A reply matched in the batch it arrives in nets to zero and is never written. A reply that
        arrives before its request is written, then later retracted with ``copies`` of -1.
        """

        def build_deltas(df: DataFrame, delivery: Column, copies: Column) -> DataFrame:
            flattened = df.select("*", "request.*", "reply.*")
            deltas = flattened.select(
                "request_id", delivery.alias("delivery"), copies.alias("copies")
            )
            return deltas.filter("delivery IS NOT NULL").select(
                "request_id", "delivery.*", "copies"
            )

        incoming_reply = F.col("arrived")
        matched_reply = F.when(lifecycle.is_answered(), F.col("delivery"))
        # Each row is either an incoming reply or a state update, so a single scan covers both.
        copies = F.when(incoming_reply.isNotNull(), 1).otherwise(-1)
        batch_deltas = build_deltas(
            changes, F.coalesce(incoming_reply, matched_reply), copies
        )
        # The first batch has no previous matches, so skip scanning it for them.
        lookup_df = changes if batch_id else changes.limit(0)
        reversals = build_deltas(
            self._tracker.before(lookup_df, self.folder, batch_id),
            matched_reply,
            F.lit(1),
        )
        self._unmatched.write(
            _compute_net_changes(batch_deltas.union(reversals)), batch_id
        )


def _compute_net_changes(deltas: DataFrame) -> DataFrame:
    summed = deltas.groupBy(*REPLY_COLUMNS).agg(F.sum("copies").alias("copies"))
    return summed.filter(F.col("copies") != 0)
