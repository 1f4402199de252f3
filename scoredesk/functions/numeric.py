"""Column expressions for numeric features and scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check that ``value`` is finite, propagating nulls. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_zero(value: Column) -> Column:
    """Cast ``value`` to double, replacing null, NaN and infinite values with 0."""
    value = value.cast("double")
    return F.when(is_finite(value), value).otherwise(0.0)


def sigmoid(z: Column) -> Column:
    """Apply the logistic function."""
    return 1.0 / (1.0 + F.exp(-z))


def is_probability(score: Column | str) -> Column:
    """Check that ``score`` is in [0, 1]. Scorers signal failure with an out-of-range value."""
    score = F.col(score) if isinstance(score, str) else score
    return score.between(0.0, 1.0)
