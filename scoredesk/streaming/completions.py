"""Send each caller the final status of its call exactly once.

Requests, replies and a timer event for each cutoff pass through the reorder buffer, so they arrive
in event-time order. They are then aggregated into a fixed-size row per id: the call, its first
reply, its timer, and the batch in which each was seen. A call completes in the first batch that
determines its outcome.

An id needs more than that row only if it is redelivered and its first reply does not complete it.
Its further deliveries go to a side table, which is joined with skew handling for hot ids.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoredesk.functions import lifecycle
from scoredesk.functions.clock import MINUTE, parse_duration_us, add_microseconds
from scoredesk.functions.lifecycle import OK, REJECTED, TIMEOUT
from scoredesk.plans.joins import lookup_join
from scoredesk.plans.workspace import cached, materialize
from scoredesk.streaming.delivery import deliver_epoch, register_receiver
from scoredesk.streaming.handover import MigratableJob
from scoredesk.streaming.ordering import SERIALIZED_BATCH_SCHEMA, OrderedJob
from scoredesk.streaming.receivers import EpochReceiver
from scoredesk.streaming.runner import StreamConfig
from scoredesk.streaming.state import STATE_KEY, batch_time, with_request_generations

COMPLETION_SCHEMA = """request_id string, caller_id bigint, timeout_ms int, status string, result double,
    completed_at timestamp"""
ALLOWED_LATENESS_US = 10 * MINUTE

# The state fields stored per id. Each struct starts with ``seen``, the timestamp of its batch.
_STATE_AGGREGATES = {
    "call": F.min,
    "reply": F.min,
    "alarm_seen": F.min,
    "earliest": F.min,
    "latest": F.max,
    "now": F.max,
}
# The fields that, together with the valid reply, determine a call's outcome.
_PERSISTENT_FIELDS = ("call", "alarm_seen", "now")


def start_completions(
    requests: DataFrame,
    replies: DataFrame,
    job_dir: str,
    receiver: EpochReceiver,
    allowance_us: int = ALLOWED_LATENESS_US,
    trigger_interval: str = "10 seconds",
    hold_us: int | None = MINUTE,
    parallelism: int | None = None,
) -> StreamingQuery:
    """Start a :class:`CompletionStream` on live logs in the background and return its query."""
    job = CompletionStream(
        requests.sparkSession, job_dir, receiver, allowance_us, hold_us
    )
    config = StreamConfig(f"completions {job_dir}", parallelism, trigger_interval)
    return job.start(requests, replies, config=config)


class CompletionStream(MigratableJob, OrderedJob):
    """Completes each call as ``ok``, ``timeout`` or ``rejected``, with ``logged_at`` as event time.

    A call's *cutoff* is its deadline plus ``allowance_us``, the allowed lateness for logging a
    reply. A reply is *valid* if it was delivered at or after submission and before the deadline,
    and logged before the cutoff. The first valid reply logged provides the result. Without one, a
    timeout is emitted when the watermark passes the cutoff. A call with no deadline waits
    indefinitely.

    Args:
        receiver: Receives each batch of completions atomically. If omitted, they are stored in the
            job's own table, which :meth:`completions` reads.
        hold_us: The watermark delay: how far the files of the two logs can be out of order.
        statuses: The completion statuses to emit.
        retention: Evict calls from state after this long, timing out any still pending. Unlike the
            parallelism, it can't be changed later, because pending calls' cutoffs depend on it.
    """

    REQUEST_COLUMNS = (
        "request_id",
        "logged_at",
        "submitted_at",
        "timeout_ms",
        "admitted",
        "caller_id",
    )
    REPLY_COLUMNS = ("request_id", "logged_at", "replied_at", "result")

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        receiver: EpochReceiver | None = None,
        allowance_us: int = ALLOWED_LATENESS_US,
        hold_us: int | None = None,
        statuses: Sequence[str] = (OK, TIMEOUT, REJECTED),
        retention: str | None = None,
    ):
        super().__init__(spark, job_dir, retention, hold_us)
        self._sink = None if receiver is None else register_receiver(spark, receiver)
        self._allowance_us = allowance_us
        self._statuses = list(statuses)
        self._completions = self._table("completions", COMPLETION_SCHEMA)
        self._redeliveries = self._table(
            "redeliveries",
            """request_id string, generation timestamp, other struct<
            seen: bigint, logged_at: timestamp, replied_at: timestamp, result: double>""",
            self_compacting=True,
        )

    def start(
        self, *streams: DataFrame, config: StreamConfig | None = None
    ) -> StreamingQuery:
        """Start processing the request and reply streams in the background and return the query."""
        if (era := self.era()) and era.retention != self.retention:
            raise ValueError(
                f"this folder's calls wait under the retention {era.retention!r}"
            )
        return super().start(*streams, config=config)

    def completions(self) -> DataFrame:
        """Return the completions stored so far by a job without a receiver."""
        return self._completions.rows()

    def _changes(self, requests: DataFrame, replies: DataFrame) -> DataFrame:
        # Nullable to match migrated rows, so the state schema is the same with or without them.
        seen = F.when(F.col("request_id").isNotNull(), batch_time()).alias("seen")
        replied_at = F.col("replied_at")
        call = F.struct(seen, *self.REQUEST_COLUMNS[1:], "cutoff")
        fields = {
            "call": F.when(F.col("admitted").isNotNull(), call),
            "reply": F.when(
                replied_at.isNotNull(), F.struct(seen, *self.REPLY_COLUMNS[1:])
            ),
            "alarm_seen": F.when(F.col("is_alarm"), seen),
            "earliest": replied_at,
            "latest": replied_at,
            "now": seen,
        }
        # Each reply also gets a row keyed by delivery time, so a batch outputs all its deliveries.
        delivery = F.explode(F.array_distinct(F.array(F.lit(None), replied_at))).alias(
            "delivery"
        )
        events = with_request_generations(
            self._events(requests, replies), self.retention
        )
        updates = events.select(
            *STATE_KEY,
            delivery,
            *(fields[name].alias(name) for name in _STATE_AGGREGATES),
        )
        migrated_state = self._inherited(
            "calls", updates.schema.toNullable().toDDL(), STATE_KEY
        )
        if migrated_state is not None:
            updates = updates.unionByName(migrated_state)
        aggregates = (
            agg_fn(name).alias(name) for name, agg_fn in _STATE_AGGREGATES.items()
        )
        return updates.groupBy(*STATE_KEY, "delivery").agg(*aggregates)

    def _events(self, requests: DataFrame, replies: DataFrame) -> DataFrame:
        """Emit each call, reply and timer event in the batch in which the watermark passes it."""
        cutoff = add_microseconds(lifecycle.deadline(), self._allowance_us)
        if self.retention is not None:
            cutoff = F.least(
                cutoff, add_microseconds("logged_at", parse_duration_us(self.retention))
            )
        timer_flags = F.when(cutoff.isNull(), F.lit([False])).otherwise(
            F.lit([False, True])
        )
        calls = requests.select(
            *self.REQUEST_COLUMNS,
            cutoff.alias("cutoff"),
            F.explode(timer_flags).alias("is_alarm"),
        )
        events = calls.unionByName(
            replies.select(*self.REPLY_COLUMNS), allowMissingColumns=True
        )
        due_at = F.greatest("logged_at", F.when(F.col("is_alarm"), F.col("cutoff")))
        return self._in_order(
            events, due_at, self._inherited("waiting", SERIALIZED_BATCH_SCHEMA)
        )

    def _memories(self, state: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        agg_df = state["stateStoreSave"].toDF(
            *STATE_KEY, "delivery", *_STATE_AGGREGATES
        )
        calls = agg_df.where(F.col("delivery").isNull()).withColumn(
            "now", F.lit(0).cast("long")
        )
        buffered_events = state["applyInPandasWithState"].select("label", "_0.parcel")
        return {"calls": calls, "waiting": buffered_events}

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        with cached(changes):
            states = changes.where(F.col("delivery").isNull())
            has_competing = _has_competing_replies()
            min_seen = F.min(
                F.when(has_competing & F.col("call").isNotNull(), F.col("reply.seen"))
            )
            num_rows, num_competing, since = states.agg(
                F.count("*"), F.count_if(has_competing), min_seen
            ).first()
            if not num_rows:
                return
            valid_reply = F.when(
                _can_complete_call(F.col("reply")), F.col("reply")
            ).alias("answer")
            calls = states.where(~has_competing).select(
                *STATE_KEY, *_PERSISTENT_FIELDS, valid_reply
            )
            if num_competing:
                calls = calls.unionByName(self._later_answers(changes, since, batch_id))
            self._deliver(
                _get_new_completions(calls).where(F.col("status").isin(self._statuses)),
                batch_id,
            )

    def _later_answers(
        self, changes: DataFrame, since: int | None, batch_id: int
    ) -> DataFrame:
        """Find the first valid redelivery, up to this batch, for each id with competing replies.

        ``since`` is the earliest batch time of a reply to any such id whose call is known.
        """
        is_summary = F.col("delivery").isNull()
        call_missing = F.col("call").isNull()
        redelivery = F.col("other")
        unresolved = changes.where(is_summary & _has_competing_replies()).select(
            *STATE_KEY, *_PERSISTENT_FIELDS
        )
        unresolved = materialize(unresolved, "contested")
        incoming = changes.where(~is_summary).select(
            *STATE_KEY, F.col("reply").alias("other"), "batch_id"
        )
        stored = self._redeliveries.read(before=batch_id).where(
            redelivery.seen >= F.lit(since)
        )
        # Until the call arrives, a reply with any delivery time may turn out to be valid.
        candidates = (
            lookup_join(
                incoming.unionByName(stored),
                unresolved.select(*STATE_KEY, "call"),
                STATE_KEY,
            )
            .where(
                _can_complete_call(redelivery)
                | (call_missing & (F.col("batch_id") == batch_id))
            )
            .groupBy(*STATE_KEY, F.when(call_missing, redelivery.replied_at))
            .agg(F.min(redelivery).alias("other"))
        )
        stored_candidates = self._redeliveries.write(candidates, batch_id)
        return (
            unresolved.unionByName(stored_candidates, allowMissingColumns=True)
            .groupBy(*STATE_KEY)
            .agg(*(F.min(name).alias(name) for name in [*_PERSISTENT_FIELDS, "other"]))
            .select(
                *STATE_KEY,
                *_PERSISTENT_FIELDS,
                F.when(_can_complete_call(redelivery), redelivery).alias("answer"),
            )
        )

    def _deliver(self, completions: DataFrame, batch_id: int) -> None:
        if self._sink is None:
            self._completions.write(completions, batch_id)
        else:
            deliver_epoch(completions, self._sink, batch_id)


def _can_complete_call(reply: Column) -> Column:
    """Return whether a reply can complete the ``call``; false if either is null."""
    call = F.col("call")
    deadline = add_microseconds(call.submitted_at, call.timeout_ms.cast("long") * 1000)
    before_deadline = (call.timeout_ms == 0) | (reply.replied_at < deadline)
    before_cutoff = call.cutoff.isNull() | (reply.logged_at < call.cutoff)
    was_pending = call.admitted & (reply.replied_at >= call.submitted_at)
    return F.coalesce(was_pending & before_deadline & before_cutoff, F.lit(False))


def _has_competing_replies() -> Column:
    """Return whether a delivery other than the first might complete the call."""
    is_closed = ~F.col("call.admitted") | (F.col("alarm_seen") < F.col("now"))
    is_redelivered = ~F.col("earliest").eqNullSafe(F.col("latest"))
    return (
        is_redelivered
        & ~_can_complete_call(F.col("reply"))
        & ~F.coalesce(is_closed, F.lit(False))
    )


def _get_new_completions(calls: DataFrame) -> DataFrame:
    """Return completions for the calls whose outcome was first determined in this batch."""
    call, reply = F.col("call"), F.col("answer")
    is_rejected = ~call.admitted
    is_answered = reply.isNotNull()
    reply_seen = F.when(is_answered, F.greatest(call.seen, reply.seen))
    outcome_seen = F.when(is_rejected, call.seen).otherwise(
        F.least(reply_seen, "alarm_seen")
    )
    outcome_at = F.when(is_answered, reply.logged_at).when(~is_rejected, call.cutoff)
    return calls.where(outcome_seen == F.col("now")).select(
        "request_id",
        "call.caller_id",
        "call.timeout_ms",
        F.when(is_rejected, REJECTED)
        .when(is_answered, OK)
        .otherwise(TIMEOUT)
        .alias("status"),
        "answer.result",
        F.greatest(call.logged_at, outcome_at).alias("completed_at"),
    )
