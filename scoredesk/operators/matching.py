"""Match replies to requests, subject to request deadlines.

The request log has at-least-once delivery and a reply may be delivered any number of times, so
both logs are deduplicated by id before the join. Map-side partial aggregation reduces a hot key
to one row per task, and the join reuses the aggregation's shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoredesk.functions import lifecycle
from scoredesk.functions.clock import elapsed_us, timestamp_literal
from scoredesk.functions.lifecycle import OK, REJECTED, TIMEOUT
from scoredesk.plans.joins import splittable_join
from scoredesk.plans.ranking import flag_first_salted

OUTCOME_COLUMNS = [
    "request_id",
    "submitted_at",
    "status",
    "result",
    "resolved_at",
    "latency_us",
]

_JOIN_KEY = ["request_id"]


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Keep one row per request id. Duplicates are identical, so apply any filters first."""
    return requests.dropDuplicates(_JOIN_KEY)


def earliest_reply() -> Column:
    """Aggregate to the earliest ``replied_at`` and its ``result``; ties go to the lowest result."""
    reply = F.struct("replied_at", "result")
    return F.min(F.when(F.col("replied_at").isNotNull(), reply))


def has_conflicting_results() -> Column:
    """Return an aggregate that is true if the replies have more than one distinct result."""
    return F.min("result") != F.max("result")


def get_first_replies(replies: DataFrame) -> DataFrame:
    """Return each id's earliest reply with redelivery stats. Only it can complete the request."""
    return replies.groupBy("request_id").agg(
        earliest_reply()["result"].alias("result"),
        F.min("replied_at").alias("replied_at"),
        F.count("*").alias("deliveries"),
        has_conflicting_results().alias("conflicting"),
        F.max("replied_at").alias("last_replied_at"),
    )


def with_first_reply(
    requests: DataFrame, replies: DataFrame, how: str = "left"
) -> DataFrame:
    """Join deduplicated requests to the ``replied_at`` and ``result`` of their earliest reply."""
    first_replies = get_first_replies(replies).select(
        "request_id", "replied_at", "result"
    )
    return deduplicate_requests(requests).join(first_replies, "request_id", how)


def settle(requests: DataFrame, now: Column | None = None) -> DataFrame:
    """Resolve the outcomes of requests that are already joined to their earliest reply.

    Adds ``deadline``, ``status``, ``resolved_at`` and ``latency_us``, and keeps ``result`` only
    where the reply arrived on time.
    """
    status = F.col("status")
    status_df = requests.withColumns(
        {"deadline": lifecycle.deadline(), "status": lifecycle.status(now)}
    )
    return status_df.withColumns(
        {
            "result": F.when(status == OK, F.col("result")),
            "resolved_at": F.when(status == REJECTED, F.col("submitted_at"))
            .when(status == OK, F.col("replied_at"))
            .when(status == TIMEOUT, F.col("deadline")),
            "latency_us": F.when(
                status == OK, elapsed_us("submitted_at", "replied_at")
            ),
        }
    )


def request_outcomes(
    requests: DataFrame, replies: DataFrame, as_of: datetime | str | None = None
) -> DataFrame:
    """Return each distinct request with its outcome (see :func:`settle`).

    If ``as_of`` is set, later rows are ignored and later deadlines are treated as not yet expired.
    Otherwise the logs are assumed to be complete.
    """
    if as_of is None:
        return settle(with_first_reply(requests, replies))
    now = timestamp_literal(as_of)
    submitted = requests.filter(F.col("submitted_at") <= now)
    delivered = replies.filter(F.col("replied_at") <= now)
    return settle(with_first_reply(submitted, delivered), now)


def get_answered_requests(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the outcomes of requests whose earliest reply arrived on time."""
    matched = with_first_reply(requests.filter("admitted"), replies, "inner")
    return settle(matched.filter(lifecycle.is_answered()))


def timed_out_requests(
    requests: DataFrame, replies: DataFrame, as_of: datetime | str | None = None
) -> DataFrame:
    """Return the outcomes of requests that were still pending at their deadline."""
    with_timeout = requests.filter(F.col("admitted") & (F.col("timeout_ms") != 0))
    return request_outcomes(with_timeout, replies, as_of).filter(
        F.col("status") == TIMEOUT
    )


def classify_replies(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Add the ``reason`` each reply did not match a pending request, or null if it matched.

    The reasons, in order of precedence: ``unknown`` (no admitted request has the id),
    ``duplicate`` (not the id's first delivery), ``early`` (before submission) and ``late``.
    Each id's earliest timestamp is aggregated and joined back, so a hot key's rows do not have to
    fit in a single task.
    """
    admitted = deduplicate_requests(requests.filter("admitted")).select(
        "request_id",
        F.col("submitted_at").alias("_since"),
        lifecycle.deadline().alias("_until"),
    )
    reply_stats = replies.groupBy(*_JOIN_KEY).agg(
        F.min("replied_at").alias("_first_at"), (F.count("*") > 1).alias("_redelivered")
    )
    joined = splittable_join(
        replies, reply_stats.join(admitted, _JOIN_KEY, "left"), _JOIN_KEY
    )
    is_earliest = F.col("replied_at") == F.col("_first_at")
    # Only redelivered ids can have a tie at the earliest timestamp.
    needs_tiebreak = is_earliest & F.col("_redelivered")
    ranked = flag_first_salted(
        joined.filter(needs_tiebreak), _JOIN_KEY, ["submitted_at"]
    )
    deliveries = (
        joined.filter(~needs_tiebreak)
        .withColumn("is_first", is_earliest)
        .unionByName(ranked)
    )
    reason = (
        F.when(F.col("_since").isNull(), "unknown")
        .when(~F.col("is_first"), "duplicate")
        .when(F.col("replied_at") < F.col("_since"), "early")
        .when(F.col("replied_at") >= F.col("_until"), "late")
    )
    return deliveries.select(*replies.columns, reason.alias("reason"))


def unmatched_replies(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Return deliveries that did not complete a request, with the reason and elapsed time."""
    deliveries = replies.select("request_id", "replied_at", "submitted_at")
    return (
        classify_replies(requests, deliveries)
        .filter(F.col("reason").isNotNull())
        .select(
            "request_id",
            "replied_at",
            "reason",
            elapsed_us("submitted_at", "replied_at").alias("elapsed_us"),
        )
    )


def check_reply_counts(
    replies: DataFrame, outcomes: DataFrame, unmatched: DataFrame
) -> None:
    """Raise unless the reply count equals answered requests plus unmatched replies."""
    n_replies = replies.count()
    n_answered = outcomes.filter(F.col("status") == OK).count()
    n_unmatched = unmatched.count()
    if n_replies != n_answered + n_unmatched:
        raise RuntimeError(
            f"{n_replies} replies, but {n_answered} answered requests and {n_unmatched} unmatched replies"
        )
