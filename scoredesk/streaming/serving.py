"""Entry points that start serving in the background and return the running query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from scoredesk.models.serving import build_model_scorer
from scoredesk.operators.envelope import project_replies, with_replied_at
from scoredesk.operators.features import needs_validation, validate_features
from scoredesk.operators.matching import OUTCOME_COLUMNS, request_outcomes
from scoredesk.operators.scoring import Scorer, length_scorer, score_admitted
from scoredesk.plans.joins import unique_column_name
from scoredesk.plans.workspace import cached
from scoredesk.reports.meters import run_metrics
from scoredesk.sources.outputs import BatchTable
from scoredesk.sources.schemas import TEXT_FEATURES_JSON
from scoredesk.streaming.receivers import EpochReceiver
from scoredesk.streaming.runner import StreamConfig, StreamJob
from scoredesk.streaming.scoring import ScoringStream
from scoredesk.streaming.state import deduplicate_request_stream

# Optional column in which a scorer reports why it could not score a request.
SCORER_ERROR_COLUMN = "_scorer_fault"


def start_serving(
    requests: DataFrame,
    folder: str,
    features: str | StructType = TEXT_FEATURES_JSON,
    model_path: str | None = None,
    config: StreamConfig | None = None,
    retention: str | None = None,
    output: str | int | None = None,
    receiver: EpochReceiver | None = None,
) -> StreamingQuery:
    """Score a request stream with any saved model, using the ``features`` schema.

    Without a ``model_path`` the score is the length of ``foo``; for ``output``, see
    :func:`build_model_scorer`. A model that reads an undeclared column is rejected before the
    query starts. Use ``ServingStream(spark, folder)`` to read the replies and unscored requests.
    """
    scorer = (
        length_scorer
        if model_path is None
        else build_model_scorer(model_path, output, SCORER_ERROR_COLUMN)
    )
    job = ServingStream(
        requests.sparkSession, folder, features, scorer, retention, receiver
    )
    return job.start(requests, config=config)


class ServingStream(ScoringStream):
    """Scores requests that match the feature schema and quarantines those that don't.

    An invalid request gets no reply and never reaches the scorer, so it can't fail the stream. A
    valid request that the model can't score gets a null result and is also listed as faulty.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        features: str | StructType = TEXT_FEATURES_JSON,
        scorer: Scorer = length_scorer,
        retention: str | None = None,
        receiver: EpochReceiver | None = None,
    ):
        super().__init__(spark, folder, scorer, retention, receiver)
        self._features = features
        self._faulty = self._table(
            "faulty", "request_id string, submitted_at timestamp, fault string"
        )

    def faulty(self) -> DataFrame:
        """Return admitted requests that were not scored, with the feature error in ``fault``."""
        return self._faulty.rows().distinct()

    def _changes(self, requests: DataFrame) -> DataFrame:
        envelope_cols = ["request_id", "submitted_at", "admitted"]
        error_col = unique_column_name("fault", requests)
        validated_df = validate_features(
            requests, self._features, envelope_cols, error_col
        )
        is_invalid = F.isnotnull(error_col) & F.col("admitted")
        replies = super()._changes(validated_df.filter(~is_invalid).drop(error_col))
        if not needs_validation(requests, self._features):
            return replies
        quarantine_cols = [
            "request_id",
            "submitted_at",
            F.col(error_col).alias("fault"),
        ]
        return replies.unionByName(
            validated_df.filter(is_invalid).select(quarantine_cols),
            allowMissingColumns=True,
        )

    def _score(self, requests: DataFrame) -> DataFrame:
        scored_df = self._scorer(requests.filter("admitted"))
        error_cols = (
            [SCORER_ERROR_COLUMN] if SCORER_ERROR_COLUMN in scored_df.columns else []
        )
        return project_replies(scored_df, null_as=None, keep=error_cols)

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        error_cols = [
            name for name in ("fault", SCORER_ERROR_COLUMN) if name in changes.columns
        ]
        if not error_cols:
            super()._apply(changes, batch_id)
            return
        with cached(changes):
            valid_df = (
                changes.filter("fault IS NULL") if "fault" in error_cols else changes
            )
            super()._apply(valid_df, batch_id)
            errors_df = changes.withColumn("fault", F.coalesce(*error_cols)).dropna(
                subset="fault"
            )
            self._faulty.write(errors_df.distinct(), batch_id)


class InstrumentedStream(StreamJob):
    """Scores requests and writes request and reply logs for computing outcomes and metrics.

    ``submitted_at`` is the batch start time, and ``replied_at`` is when the scored row is written.
    """

    _METERS = (
        "requests",
        "rejected",
        "timeouts",
        "matched",
        "matched_us",
        "unmatched",
        "unmatched_us",
    )

    def __init__(
        self, spark: SparkSession, folder: str, scorer: Scorer = length_scorer
    ):
        super().__init__(spark, folder)
        self._scorer = scorer
        self._requests = self._table(
            "requests",
            "request_id string, admitted boolean, timeout_ms int, submitted_at timestamp",
        )
        self._replies = self._table(
            "replies",
            "request_id string, result double, submitted_at timestamp, replied_at timestamp",
        )
        metrics_schema = ", ".join(f"{name} bigint" for name in self._METERS)
        self._meters = self._table("batch_meters", metrics_schema, self_compacting=True)

    def live_meters(self) -> DataFrame:
        """Sum the per-batch metrics into running totals of the four counters and two timers."""
        totals = (
            F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in self._METERS
        )
        return self._meters.rows().agg(*totals)

    def logs(self) -> tuple[DataFrame, DataFrame]:
        """Return the timestamped request log, including rejected requests, and the reply log."""
        return self._requests.rows(), self._replies.rows()

    def settle(self) -> tuple[DataFrame, DataFrame]:
        """Write and return ``outcomes`` and ``meters`` snapshots computed from the current logs."""
        requests, replies = self.logs()
        outcomes = request_outcomes(requests, replies).select(OUTCOME_COLUMNS)
        metrics = _compute_single_run_metrics(requests, replies)
        return self._snapshot("outcomes", outcomes), self._snapshot("meters", metrics)

    def _snapshot(self, name: str, df: DataFrame) -> DataFrame:
        return BatchTable(self.spark, f"{self.folder}/{name}", df.schema).write(df, 0)

    def _changes(self, requests: DataFrame) -> DataFrame:
        timestamped_df = requests.withColumn("submitted_at", F.current_timestamp())
        scored_df = score_admitted(
            timestamped_df, self._scorer, keep=["admitted", "timeout_ms"]
        )
        rejected_df = timestamped_df.filter(~F.col("admitted")).select(
            self._requests.schema.names
        )
        return deduplicate_request_stream(
            scored_df.unionByName(rejected_df, allowMissingColumns=True)
        )

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        with cached(changes):
            requests = self._requests.write(changes, batch_id)
            replies = self._replies.write(
                with_replied_at(changes.filter("admitted")), batch_id
            )
        # A request and its reply are in the same batch, so per-batch metrics are additive.
        self._meters.write(_compute_single_run_metrics(requests, replies), batch_id)


def _compute_single_run_metrics(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Compute metrics for logs without a ``run_id`` by treating them as a single run."""
    run_cols = {"run_id": F.lit(0), "dequeued_at": F.col("submitted_at")}
    return run_metrics(
        requests.withColumns(run_cols), replies.withColumns(run_cols)
    ).drop("run_id")
