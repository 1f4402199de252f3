"""An outcomes table, updated incrementally by merging each day's log rows."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoredesk.functions import lifecycle
from scoredesk.functions.clock import DAY, is_on_days, time_bucket_index
from scoredesk.operators.matching import earliest_reply, settle
from scoredesk.sources.buckets import BucketedTable
from scoredesk.sources.outputs import BatchTable

_EPOCH_DAY = date(1970, 1, 1)
_REQUEST_COLUMNS = ["submitted_at", "timeout_ms", "admitted"]
_LEDGER_SCHEMA = """
    request_id string, status string, result double, first_status string,
    submitted_at timestamp, timeout_ms int, admitted boolean, logged_on date,
    replies array<struct<reply: struct<replied_at: timestamp, result: double>, logged_on: date>>"""


class OutcomeLedger:
    """An outcomes table bucketed by request id, upserted in daily batches by ``logged_at``.

    Each row holds an outcome and its inputs: the request and each day's earliest reply. Rows for
    the same id can be merged in any order, so merging a day needs only that day's log rows and
    reads need no shuffle. Replies logged before their request are buffered in the id's row.

    The ``<path>.portions`` table records each day's log row count at merge time. A day that has
    received more rows since then, such as the current day, is merged again.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._table = BucketedTable(spark, path, _LEDGER_SCHEMA, _fold, buckets)
        self._merged = BatchTable(spark, f"{self._table.path}.portions", "rows long")

    def finished_days(self) -> list[date]:
        """Return the days that have been merged."""
        return [
            _EPOCH_DAY + timedelta(days=batch_id)
            for batch_id in self._merged.batch_ids()
        ]

    def catch_up(
        self, requests: DataFrame, replies: DataFrame, until: date | str | None = None
    ) -> None:
        """Merge days that are new or have additional rows, oldest first, through ``until``.

        Days that have fully or partially expired from the logs are left unchanged.
        """
        last_day = date.max if until is None else date.fromisoformat(str(until))
        log_times = requests.select("logged_at").union(replies.select("logged_at"))
        merged_counts = {
            row.batch_id: row.rows for row in self._merged.read().collect()
        }
        for day_index, n_rows in sorted(
            log_times.groupBy(time_bucket_index("logged_at", DAY)).count().collect()
        ):
            day = _EPOCH_DAY + timedelta(days=day_index)
            if day <= last_day and n_rows > merged_counts.get(day_index, 0):
                self.merge_day(day, requests, replies)
                self._merged.write(
                    requests.sparkSession.sql("SELECT ? AS rows", [n_rows]), day_index
                )

    def merge_day(self, day: date, requests: DataFrame, replies: DataFrame) -> None:
        """Upsert the rows logged on ``day``. This operation is idempotent."""
        is_on_day = is_on_days("logged_at", [day])
        logged_on = F.lit(day).alias("logged_on")
        daily_replies = replies.filter(is_on_day).select(
            "request_id", "replied_at", "result"
        )
        daily_requests = requests.filter(is_on_day).select(
            "request_id", *_REQUEST_COLUMNS
        )
        reply_entries = F.array(F.struct(earliest_reply().alias("reply"), logged_on))
        updates = (
            daily_requests.unionByName(daily_replies, allowMissingColumns=True)
            .groupBy("request_id")
            .agg(
                *(F.max(column).alias(column) for column in _REQUEST_COLUMNS),
                F.when(F.count("admitted") > 0, logged_on).alias("logged_on"),
                F.filter(reply_entries, lambda entry: entry.reply.isNotNull()).alias(
                    "replies"
                ),
            )
        )
        self._table.upsert(_with_outcome(updates))

    def outcomes(self) -> DataFrame:
        """Return each request's current ``status`` and ``result``, and its status on its log day."""
        logged_requests = self._table.read().filter(F.col("status").isNotNull())
        return logged_requests.select("request_id", "status", "result", "first_status")


def _fold(rows: DataFrame) -> DataFrame:
    """Merge rows into one per request id and recompute the outcome. Duplicates have no effect."""
    merged = rows.groupBy("request_id").agg(
        *(F.max(column).alias(column) for column in (*_REQUEST_COLUMNS, "logged_on")),
        F.array_distinct(F.flatten(F.collect_list("replies"))).alias("replies"),
    )
    return _with_outcome(merged)


def _with_outcome(df: DataFrame) -> DataFrame:
    """Add the outcome based on all replies, and ``first_status`` as of the request's log day."""

    def first_reply_cols(replies: Column) -> dict[str, Column]:
        reply = F.array_min(replies["reply"])
        return {"replied_at": reply["replied_at"], "result": reply["result"]}

    has_request = F.col("admitted").isNotNull()
    initial_replies = F.filter(
        "replies", lambda entry: entry.logged_on <= F.col("logged_on")
    )
    initial_df = df.withColumns(first_reply_cols(initial_replies))
    initial_df = initial_df.withColumn(
        "first_status", F.when(has_request, lifecycle.status())
    )
    resolved_df = settle(initial_df.withColumns(first_reply_cols(F.col("replies"))))
    return resolved_df.withColumn("status", F.when(has_request, F.col("status")))
