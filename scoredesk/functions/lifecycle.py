"""Request lifecycle rules shared by all batch and streaming jobs.

The expressions read the request's ``submitted_at``, ``timeout_ms``, ``admitted`` and ``replied_at``
columns. ``replied_at`` is the timestamp of the earliest reply, or null if there is none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoredesk.functions.clock import MILLISECOND

OK = "ok"
TIMEOUT = "timeout"
REJECTED = "rejected"
PENDING = "pending"


def deadline() -> Column:
    """Return the request's expiry time, or null if it was rejected or its timeout is 0."""
    timeout_us = F.col("timeout_ms").cast("bigint") * MILLISECOND
    expires_at = F.timestamp_micros(F.unix_micros("submitted_at") + timeout_us)
    return F.when(F.col("admitted") & (F.col("timeout_ms") != 0), expires_at)


def is_answered() -> Column:
    """Check that the earliest reply arrived while the request was pending (deadline exclusive)."""
    replied_at = F.col("replied_at")
    before_deadline = (F.col("timeout_ms") == 0) | (replied_at < deadline())
    was_pending = (
        F.col("admitted") & (replied_at >= F.col("submitted_at")) & before_deadline
    )
    return F.coalesce(was_pending, F.lit(False))


def status(now: Column | None = None) -> Column:
    """Return rejected, ok, timeout or pending. Without ``now``, treat all deadlines as passed."""
    expired = F.col("timeout_ms") != 0 if now is None else deadline() <= now
    return (
        F.when(~F.col("admitted"), REJECTED)
        .when(is_answered(), OK)
        .when(expired, TIMEOUT)
        .otherwise(PENDING)
    )


def queue_exit_time() -> Column:
    """Return when an admitted request was dequeued, clamped to ``submitted_at``; null if never."""
    return _clamp_to_submission(F.col("dequeued_at"))


def resolution_time() -> Column:
    """Return when an admitted request was answered or expired, clamped to ``submitted_at``."""
    return _clamp_to_submission(
        F.when(is_answered(), F.col("replied_at")).otherwise(deadline())
    )


def _clamp_to_submission(timestamp: Column) -> Column:
    return F.when(timestamp.isNotNull(), F.greatest(timestamp, F.col("submitted_at")))
