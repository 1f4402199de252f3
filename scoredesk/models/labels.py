"""Ground-truth labels for requests. Feedback can be corrected, so the latest record is used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoredesk.functions.numeric import is_finite
from scoredesk.operators.matching import deduplicate_requests


def latest_feedback(column: str) -> Column:
    """Aggregate to the latest feedback record as a struct, breaking ties by highest ID."""
    record = F.struct("labeled_at", "feedback_id", column)
    return F.max(F.when(F.col("labeled_at").isNotNull(), record))


def get_latest_labels(feedback: DataFrame) -> DataFrame:
    """Return the latest ``label`` per request ID, dropping requests where it is not 0 or 1."""
    return _get_latest_feedback_values(feedback, "label").filter(
        F.col("label").isin(0, 1)
    )


def get_labelled_requests(requests: DataFrame, feedback: DataFrame) -> DataFrame:
    """Return the deduplicated requests that have a ``label``."""
    return deduplicate_requests(requests).join(
        get_latest_labels(feedback), "request_id"
    )


def get_requests_with_cost(requests: DataFrame, feedback: DataFrame) -> DataFrame:
    """Return the deduplicated requests whose latest feedback has a finite ``handling_cost``."""
    costs = _get_latest_feedback_values(feedback, "handling_cost").filter(
        is_finite(F.col("handling_cost"))
    )
    return deduplicate_requests(requests).join(costs, "request_id")


def _get_latest_feedback_values(feedback: DataFrame, column: str) -> DataFrame:
    return feedback.groupBy("request_id").agg(
        latest_feedback(column)[column].alias(column)
    )
