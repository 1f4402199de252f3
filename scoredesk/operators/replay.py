"""A persistent reply table, backfilled by replaying requests that have no reply."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoredesk.operators.matching import deduplicate_requests
from scoredesk.operators.scoring import Scorer, length_scorer, score_admitted
from scoredesk.sources.outputs import BatchTable

_REPLY_SCHEMA = (
    "request_id string, result double, submitted_at timestamp, origin string"
)


class ReplyStore:
    """Stores one reply per request id: logged replies in batch 0, then one batch per replay."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(spark, path, _REPLY_SCHEMA)

    def seed(self, replies: DataFrame) -> None:
        """Seed the table with the earliest logged reply per id. No-op if any batch exists."""
        if self._table.batch_ids():
            return
        earliest = F.min(F.struct("replied_at", "result", "submitted_at")).alias(
            "reply"
        )
        logged = (
            replies.groupBy("request_id").agg(earliest).select("request_id", "reply.*")
        )
        self._table.write(logged.withColumn("origin", F.lit("logged")), 0)

    def replay(self, requests: DataFrame, scorer: Scorer = length_scorer) -> None:
        """Score the admitted requests that have no reply in the table and append their replies."""
        admitted = deduplicate_requests(requests.filter("admitted"))
        unanswered = admitted.join(self._table.read(), "request_id", "left_anti")
        replayed = score_admitted(unanswered, scorer).withColumn(
            "origin", F.lit("replayed")
        )
        self._table.write(replayed, max(self._table.batch_ids(), default=0) + 1)

    def replies(self) -> DataFrame:
        """Return all stored replies."""
        return self._table.rows()
