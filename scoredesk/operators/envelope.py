"""Format rows as requests and replies. All functions accept batch or streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoredesk.functions import lifecycle
from scoredesk.functions.clock import MILLISECOND, elapsed_us, truncating_divide


def with_request_metadata(
    df: DataFrame,
    request_id: Column | None = None,
    submitted_at: Column | None = None,
    timeout_ms: Column | int = 0,
) -> DataFrame:
    """Append ``request_id``, ``submitted_at`` and ``timeout_ms``; a null timeout becomes 0.

    The defaults are a random UUID and the current time. Both are re-evaluated by every job that
    reads the result, so materialize it before joining on them.
    """
    return df.withColumns(
        {
            "request_id": (F.uuid() if request_id is None else request_id).cast(
                "string"
            ),
            "submitted_at": (
                F.current_timestamp() if submitted_at is None else submitted_at
            ),
            "timeout_ms": F.coalesce(F.lit(timeout_ms).cast("int"), F.lit(0)),
        }
    )


def with_deadline(requests: DataFrame) -> DataFrame:
    """Add ``deadline``, which is null for rejected requests and requests without a timeout."""
    return requests.withColumn("deadline", lifecycle.deadline())


def project_replies(
    scored: DataFrame,
    score_col: str = "score",
    null_as: float | None = 0.0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Project scored requests to ``request_id``, ``result``, ``submitted_at`` and ``keep``.

    The score is cast to double, and a null score is replaced with ``null_as``.
    """
    result = F.coalesce(F.col(score_col).cast("double"), F.lit(null_as).cast("double"))
    return scored.select("request_id", result.alias("result"), "submitted_at", *keep)


def with_replied_at(replies: DataFrame) -> DataFrame:
    """Add ``replied_at`` from the executor's clock, per row. Apply this just before the sink.

    Spark's ``current_timestamp`` is fixed at query start, so it would exclude scoring time.
    """
    now_ms = F.reflect(F.lit("java.lang.System"), F.lit("currentTimeMillis"))
    return replies.withColumn("replied_at", F.timestamp_millis(now_ms.cast("long")))


def with_latency(replies: DataFrame) -> DataFrame:
    """Add ``latency_us`` and ``latency_ms``, measured from the ``submitted_at`` in each reply."""
    latency = elapsed_us("submitted_at", "replied_at")
    return replies.withColumns(
        {"latency_us": latency, "latency_ms": truncating_divide(latency, MILLISECOND)}
    )
