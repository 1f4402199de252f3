"""Streaming jobs that score requests."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoredesk.operators.envelope import with_replied_at
from scoredesk.operators.scoring import Scorer, length_scorer, score_admitted
from scoredesk.operators.versions import select_model_inputs, score_with_versions
from scoredesk.streaming.delivery import deliver_epoch, register_receiver
from scoredesk.streaming.handover import MigratableJob
from scoredesk.streaming.receivers import EpochReceiver
from scoredesk.streaming.runner import StreamConfig, StreamJob, start_stream
from scoredesk.streaming.state import deduplicate_request_stream


class ScoringStream(MigratableJob):
    """Writes exactly one reply per admitted request, despite duplicates and restarts.

    Rows are scored before the shuffle, so only IDs and scores are shuffled and kept in state. Each
    progress report counts the batch's ``rows`` and ``rejected`` under the observation ``traffic``,
    which a ``ProgressLog`` persists. Parallelism and retention may change on restart.

    Args:
        receiver: A sink that commits each batch of replies atomically, replacing the job's table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scorer: Scorer = length_scorer,
        retention: str | None = None,
        receiver: EpochReceiver | None = None,
    ):
        super().__init__(spark, folder, retention)
        self._sink = None if receiver is None else register_receiver(spark, receiver)
        self._scorer = scorer
        self.table = self._table(
            "replies",
            "request_id string, result double, submitted_at timestamp, replied_at timestamp",
        )

    def deliveries(self) -> DataFrame:
        """Return the replies written so far, with ``replied_at``, as a reply log for other jobs."""
        return self.table.rows()

    def replies(self) -> DataFrame:
        """Return the replies written so far, with only the deterministic columns."""
        return self.deliveries().drop("replied_at")

    def _changes(self, requests: DataFrame) -> DataFrame:
        rejected_count = F.count_if(~F.col("admitted")).alias("rejected")
        observed_df = requests.observe(
            "traffic", F.count("*").alias("rows"), rejected_count
        )
        unexpired_df = observed_df.filter(~self._overdue.is_forgotten("submitted_at"))
        schema = "request_id string, submitted_at timestamp"
        key = ["request_id", "submitted_at"]
        answered_df = self._inherited("answered", schema, key)
        return deduplicate_request_stream(
            self._score(unexpired_df), self.retention, inherited=answered_df
        )

    def _score(self, requests: DataFrame) -> DataFrame:
        return score_admitted(requests, self._scorer)

    def _memories(self, state: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        state_df = state["stateStoreSave"].drop("_expiry")
        (time_col,) = (name for name, dtype in state_df.dtypes if dtype == "timestamp")
        return {
            "answered": state_df.select(
                "request_id", F.col(time_col).alias("submitted_at")
            )
        }

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        replies = with_replied_at(changes).select(self.table.schema.names)
        if self._sink is None:
            self.table.write(replies, batch_id)
        else:
            deliver_epoch(replies, self._sink, batch_id)


class RolloverStream(StreamJob):
    """Scores each admitted request once, with the model version active at its submission time.

    ``load_versions`` is called for every batch, so new versions are picked up without a restart.
    """

    COLUMNS = (
        "request_id",
        "model_name",
        "submitted_at",
        "admitted",
        "foo",
        "amount",
        "tenure_days",
        "channel",
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        load_versions: Callable[[], DataFrame],
        retention: str | None = None,
    ):
        super().__init__(spark, folder, retention)
        self._load_versions = load_versions
        self._replies = self._table(
            "replies", "request_id string, version_id bigint, score double"
        )

    def replies(self) -> DataFrame:
        """Return the replies so far. Version and score are null if no version was active."""
        return self._replies.rows()

    def _changes(self, requests: DataFrame) -> DataFrame:
        return deduplicate_request_stream(
            select_model_inputs(requests.filter("admitted")), self.retention
        )

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        self._replies.write(
            score_with_versions(changes, self._load_versions()), batch_id
        )


def start_file_sink(df: DataFrame, folder: str, config: StreamConfig) -> StreamingQuery:
    """Append a stateless stream to ``<folder>/rows`` with exactly-once semantics."""
    writer = df.writeStream.format("parquet").option("path", f"{folder}/rows")
    return start_stream(df.sparkSession, writer, f"{folder}/checkpoint", config)


def drain_to_files(df: DataFrame, folder: str, query_name: str) -> DataFrame:
    """Write all available rows of a stateless stream to Parquet and read the output back."""
    start_file_sink(df, folder, StreamConfig(query_name)).awaitTermination()
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
