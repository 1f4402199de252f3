"""Jobs that match replies to requests and resolve each request's outcome."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from scoredesk.functions.clock import seconds_to_us
from scoredesk.functions.lifecycle import OK, TIMEOUT
from scoredesk.operators import matching, retries
from scoredesk.operators.envelope import with_deadline, with_latency
from scoredesk.operators.ledger import OutcomeLedger
from scoredesk.plans.workspace import new_folder_path, write_and_read
from scoredesk.sources.files import qualify_path
from scoredesk.sources.tables import (
    BATCH_BYTES,
    read_logs,
    read_table,
    require_non_null,
    stream_logs,
    stream_table,
)
from scoredesk.streaming.backlog import resolve_watermark_policy
from scoredesk.streaming.completions import COMPLETION_SCHEMA, CompletionStream
from scoredesk.streaming.correlation import FinalMatchStream
from scoredesk.streaming.delivery import read_epochs
from scoredesk.streaming.matching import FirstReplyStream, OutcomeStream
from scoredesk.streaming.receivers import EpochFolder
from scoredesk.streaming.runner import StreamConfig
from scoredesk.streaming.state import REPLY_COLUMNS


def request_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's deadline, which is null if it has no timeout or was rejected.

    A negative timeout puts the deadline before submission, so the request is already expired.
    """
    requests = with_deadline(
        matching.deduplicate_requests(read_table(spark, data_dir, "requests"))
    )
    return requests.select("request_id", "submitted_at", "timeout_ms", "deadline")


def reply_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-to-end latency of every reply, matched or not, including queue time.

    Latency is measured from the submit time echoed in the reply, so clock skew can make it
    negative.
    """
    replies = with_latency(read_table(spark, data_dir, "replies"))
    return replies.select("request_id", "replied_at", "latency_us", "latency_ms")


def first_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest reply for each request id, with redelivery statistics.

    ``conflicting`` flags ids whose deliveries have different results, which a scorer should never
    produce.
    """
    return matching.get_first_replies(read_table(spark, data_dir, "replies"))


def request_outcomes(
    spark: SparkSession, data_dir: str, as_of: datetime | str | None = None
) -> DataFrame:
    """Classify each request as answered, timed out, rejected or pending, without writing output.

    ``resolved_at`` is when the caller learnt the outcome; ``result`` and ``latency_us`` are set
    only for answered requests. Pass ``as_of`` for a point-in-time view of the logs.
    """
    outcomes = matching.request_outcomes(*read_logs(spark, data_dir), as_of)
    return outcomes.select(matching.OUTCOME_COLUMNS)


def reply_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each request to its earliest reply, if the request was pending when it arrived."""
    return matching.get_answered_requests(*read_logs(spark, data_dir)).select(
        matching.OUTCOME_COLUMNS
    )


def timed_out_requests(
    spark: SparkSession, data_dir: str, as_of: datetime | str | None = None
) -> DataFrame:
    """Return the requests that reached their deadline unanswered."""
    timed_out = matching.timed_out_requests(*read_logs(spark, data_dir), as_of)
    return timed_out.select("request_id", "submitted_at", "timeout_ms", "deadline")


def unmatched_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replies that matched no pending request: unknown, duplicate, early or late.

    Together with the answered requests these account for every row of the reply log.
    """
    return matching.unmatched_replies(*read_logs(spark, data_dir))


def retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each retry to its first attempt, with the attempt count and whether any succeeded.

    Returns one row per request. A first attempt that was never retried is a chain of length one.
    """
    return retries.retry_chains(*read_logs(spark, data_dir))


def outcome_ledger_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the request ``outcomes`` and ``unmatched`` replies, then reconcile the reply counts.

    Fails if a row has a null id or submit time, or if any reply is in neither table or in both.
    """
    folder = output_dir or new_folder_path(spark, "ledger")
    requests, replies = (
        require_non_null(
            read_table(spark, data_dir, table), ["request_id", "submitted_at"], table
        )
        for table in ("requests", "replies")
    )
    resolved = matching.request_outcomes(requests, replies).select(
        matching.OUTCOME_COLUMNS
    )
    outcomes = write_and_read(resolved, f"{folder}/outcomes")
    unmatched = write_and_read(
        matching.unmatched_replies(requests, replies), f"{folder}/unmatched"
    )
    matching.check_reply_counts(replies, outcomes, unmatched)
    return outcomes


def outcome_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    until: date | str | None = None,
) -> DataFrame:
    """Merge each day's newly logged rows into the outcomes table, correcting earlier outcomes.

    Skips days after ``until``, and days already merged into ``output_dir`` that have no new rows.
    ``first_status`` is the status as of the end of the request's own day.
    """
    ledger = OutcomeLedger(
        spark, f"{output_dir or new_folder_path(spark, 'merge')}/outcomes"
    )
    ledger.catch_up(*read_logs(spark, data_dir), until)
    return ledger.outcomes()


def stream_first_reply(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention: str | None = None,
    hold_seconds: float | None = None,
    trigger_interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Deduplicate the reply stream by request id, keeping the first reply to arrive.

    Replies arrive in ``logged_at`` order. Each first reply is written once, and redeliveries are
    dropped however late they are. ``FirstReplyStream.start`` starts the same query and returns it.
    """
    folder = output_dir or new_folder_path(spark, "first-reply")
    hold_us, until = resolve_watermark_policy(
        read_table(spark, data_dir, "replies"), hold_seconds
    )
    job = FirstReplyStream(spark, folder, retention, hold_us)
    replies = stream_table(spark, data_dir, "replies", job.COLUMNS, batch_bytes)
    config = StreamConfig(f"first-reply {folder}", trigger_interval=trigger_interval)
    return job.run(replies, config=config, until=until).replies()


def stream_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention: str | None = None,
) -> DataFrame:
    """Stream both logs and maintain each request's outcome, storing unmatched replies separately.

    Either log may run ahead, and a late-arriving row corrects the affected outcome. The result
    matches the batch ledger.
    """
    folder = output_dir or new_folder_path(spark, "outcomes")
    job = OutcomeStream(spark, folder, keep_unmatched=True, retention=retention)
    return _run_outcome_stream(job, data_dir).select(
        "request_id", "status", "result", "latency_us"
    )


def stream_reply_correlation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention: str | None = None,
) -> DataFrame:
    """Stream both logs and match each pending request to its reply.

    A match is retracted if an earlier reply arrives that predates the submission.
    """
    folder = output_dir or new_folder_path(spark, "answers")
    job = OutcomeStream(spark, folder, statuses=[OK], retention=retention)
    return _run_outcome_stream(job, data_dir).select(
        "request_id", "caller_id", "result", "latency_us"
    )


def stream_timed_out_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention: str | None = None,
) -> DataFrame:
    """Stream both logs and report each request that was unanswered at its deadline.

    A timeout is retracted if an on-time reply is logged later. When the input ends, all deadlines
    are treated as expired.
    """
    folder = output_dir or new_folder_path(spark, "timeouts")
    job = OutcomeStream(spark, folder, statuses=[TIMEOUT], retention=retention)
    return _run_outcome_stream(job, data_dir).select(
        "request_id", "caller_id", "timeout_ms", "deadline"
    )


def stream_final_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_wait_seconds: float = 3600,
    hold_seconds: float | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Run a time-bounded join of both log streams, appending each match once it is final.

    Matches are never retracted, and the state holds only recent traffic. The trade-off is that a
    reply later than ``max_wait_seconds`` is never matched.
    """
    folder = output_dir or new_folder_path(spark, "final-matches")
    job = FinalMatchStream(
        spark, folder, *map(seconds_to_us, (max_wait_seconds, hold_seconds))
    )
    logs = stream_logs(spark, data_dir, job.REQUEST_COLUMNS, job.REPLY_COLUMNS)
    config = StreamConfig(f"final-matches {folder}", trigger_interval=trigger_interval)
    return job.run(*logs, config=config).matches()


def caller_completion_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    allowance_seconds: float = 600,
    hold_seconds: float | None = None,
    trigger_interval: str | None = None,
    parallelism: int | None = None,
) -> DataFrame:
    """Send the caller one completion event per request: a result, a timeout or a rejection.

    Timeouts are sent ``allowance_seconds`` after the deadline, as a reply may take that long to be
    logged. This job uses a file-based receiver and returns its contents. ``start_completions``
    starts the same query with any receiver and returns the query.
    """
    folder = output_dir or new_folder_path(spark, "completions")
    receiver_path = qualify_path(spark, f"{folder}/received")
    delays_us = map(seconds_to_us, (allowance_seconds, hold_seconds))
    job = CompletionStream(spark, folder, EpochFolder(receiver_path), *delays_us)
    logs = stream_logs(spark, data_dir, job.REQUEST_COLUMNS, job.REPLY_COLUMNS)
    job.run(
        *logs,
        config=StreamConfig(f"completions {folder}", parallelism, trigger_interval),
    )
    return read_epochs(spark, receiver_path, COMPLETION_SCHEMA)


def timeout_notice_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    allowance_seconds: float = 600,
    hold_seconds: float | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Write each timeout once, after its deadline plus a grace period for logging delay.

    Unlike the output of ``stream_timed_out_requests``, these notices are never retracted, so they
    can safely trigger a retry or a refund.
    """
    folder = output_dir or new_folder_path(spark, "timeout-notices")
    delays_us = map(seconds_to_us, (allowance_seconds, hold_seconds))
    job = CompletionStream(spark, folder, None, *delays_us, statuses=[TIMEOUT])
    requests, replies = stream_logs(
        spark, data_dir, job.REQUEST_COLUMNS, job.REPLY_COLUMNS
    )
    config = StreamConfig(f"timeouts {folder}", trigger_interval=trigger_interval)
    job.run(requests.filter("admitted AND timeout_ms != 0"), replies, config=config)
    notices = job.completions().withColumnRenamed("completed_at", "noticed_at")
    return notices.drop("status", "result")


def _run_outcome_stream(job: OutcomeStream, data_dir: str) -> DataFrame:
    return job.run(
        *stream_logs(job.spark, data_dir, job.REQUEST_COLUMNS, REPLY_COLUMNS)
    ).outcomes()
