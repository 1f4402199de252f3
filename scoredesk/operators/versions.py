"""Score requests with stored versions of the logistic regression models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoredesk.functions.clock import MINUTE, timestamp_literal
from scoredesk.functions.numeric import finite_or_zero, sigmoid
from scoredesk.plans.joins import unique_column_name, lookup_join

_FEATURE_BY_WEIGHT = {
    "w_length": "foo_length",
    "w_amount": "amount",
    "w_tenure": "tenure_days",
}


def select_model_inputs(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the model input columns. The text is reduced to its length at scan time."""
    return requests.select(
        "request_id",
        "model_name",
        "submitted_at",
        F.length("foo").alias("foo_length"),
        "amount",
        "tenure_days",
        "channel",
        *extra_cols,
    )


def score_with_versions(
    inputs: DataFrame, versions: DataFrame, as_of: datetime | str | None = None
) -> DataFrame:
    """Add ``version_id`` and ``score`` to the output of :func:`select_model_inputs`.

    Each request uses the version active at submission time, or at ``as_of`` if given. Both columns
    are null if no version is active. Ties on deployment time go to the highest version id.
    """
    lookup_time = F.col("submitted_at") if as_of is None else timestamp_literal(as_of)
    intervals, in_interval = _build_validity_intervals(versions, lookup_time)
    if as_of is None:
        matched = _join_candidate_intervals(inputs, intervals).filter(in_interval)
    else:
        matched = lookup_join(
            inputs, intervals.filter(in_interval), ["model_name"], "left"
        )
    is_active = lookup_time >= F.col("deployed_at")
    return matched.select(
        *inputs.columns,
        F.when(is_active, F.col("version_id")).alias("version_id"),
        F.when(is_active, sigmoid(_log_odds())).alias("score"),
    )


def _build_validity_intervals(
    versions: DataFrame, lookup_time: Column
) -> tuple[DataFrame, Column]:
    """Return the versions with validity intervals, and a predicate matching ``lookup_time``.

    A model's intervals cover all time: the first also matches requests from before any deployment.
    """
    window = Window.partitionBy("model_name").orderBy("deployed_at", "version_id")
    start, end = F.col("_from"), F.col("_until")
    intervals = versions.withColumns(
        {
            "_from": F.when(F.row_number().over(window) > 1, F.col("deployed_at")),
            "_until": F.lead("deployed_at").over(window),
        }
    )
    return intervals, (start.isNull() | (lookup_time >= start)) & (
        end.isNull() | (lookup_time < end)
    )


def _join_candidate_intervals(inputs: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each request to its model's intervals that overlap its submission time bin.

    This binned range join uses about as many bins as the average model has versions. A request
    thus matches about two versions regardless of history length, and the lookup table only roughly
    doubles in size.
    """
    time_bounds = F.percentile_approx(F.unix_micros("deployed_at"), [0.01, 0.99])
    model_count = F.approx_count_distinct("model_name")
    n_versions, n_models, bounds_us = intervals.agg(
        F.count("*"), model_count, time_bounds
    ).first()
    (lower_us, upper_us), n_bins = (
        bounds_us or (0, 0),
        n_versions // max(n_models, 1) + 1,
    )

    def time_bin(time_col: str) -> Column:
        return F.width_bucket(
            F.unix_micros(time_col), F.lit(lower_us), F.lit(upper_us + MINUTE), n_bins
        )

    bin_col = unique_column_name("_era", inputs, intervals)
    first_bin = F.coalesce(time_bin("_from"), F.lit(0))
    last_bin = F.coalesce(time_bin("_until"), F.lit(n_bins + 1))
    binned_intervals = intervals.withColumn(
        bin_col, F.explode(F.sequence(first_bin, last_bin))
    )
    binned_inputs = inputs.withColumn(bin_col, time_bin("submitted_at"))
    return lookup_join(binned_inputs, binned_intervals, ["model_name", bin_col], "left")


def _log_odds() -> Column:
    """Compute a version's linear predictor. Null, NaN and infinite terms are treated as 0."""

    def add_weight(acc: Column, entry: Column) -> Column:
        return acc + finite_or_zero(
            F.when(entry["channel"] == F.col("channel"), entry["weight"])
        )

    z = finite_or_zero(F.col("intercept"))
    for weight, feature in _FEATURE_BY_WEIGHT.items():
        z += finite_or_zero(F.col(weight) * F.col(feature))
    return z + F.coalesce(
        F.aggregate("channel_weights", F.lit(0.0), add_weight), F.lit(0.0)
    )
