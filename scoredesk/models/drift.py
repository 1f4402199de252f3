"""Feature drift monitoring using the population stability index (PSI)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoredesk.functions.clock import timestamp_literal, utc_day
from scoredesk.models.logistic import FEATURES
from scoredesk.operators.matching import deduplicate_requests
from scoredesk.operators.versions import select_model_inputs
from scoredesk.plans.joins import lookup_join
from scoredesk.plans.percentiles import exact_percentiles
from scoredesk.plans.workspace import materialize

_DECILES = {f"cut_{k}": 10 * k for k in range(1, 10)}
# Ten decile bins, plus one for missing values.
_NUM_BINS = len(_DECILES) + 2
# Additive smoothing for bin counts, which avoids log(0) on empty bins.
_SMOOTHING = 0.5


def feature_drift(requests: DataFrame, baseline_end: datetime | str) -> DataFrame:
    """Compute the daily ``psi`` per model and feature, starting at ``baseline_end``.

    Bin edges are the exact deciles of the model's requests before ``baseline_end``. As a rule of
    thumb, a PSI above 0.25 indicates drift.
    """
    group_cols = ["model_name", "feature"]
    value, day = F.col("value"), F.col("day")
    # Baseline rows get a null day, so they are aggregated as one extra period.
    period = F.when(
        F.col("submitted_at") >= timestamp_literal(baseline_end),
        utc_day("submitted_at"),
    )
    counts = materialize(
        deduplicate_requests(select_model_inputs(requests))
        .withColumn("day", period)
        .unpivot(["model_name", "day"], list(FEATURES), "feature", "value")
        .groupBy(*group_cols, "day", F.when(~F.isnan(value), value).alias("value"))
        .agg(F.count("*").alias("n")),
        "feature-counts",
    )
    baseline = counts.filter(day.isNull() & value.isNotNull())
    bin_edges = materialize(
        exact_percentiles(baseline, group_cols, "value", _DECILES, weight="n").select(
            *group_cols, *_DECILES
        ),
        "deciles",
    )
    bin_index = sum(F.when(F.col(edge) < value, 1).otherwise(0) for edge in _DECILES)
    bin_counts = [
        F.sum(F.when(F.col("bin") == b, F.col("n")).otherwise(0))
        for b in range(_NUM_BINS)
    ]
    proportions = [
        (count + _SMOOTHING) / (F.sum("n") + _NUM_BINS * _SMOOTHING)
        for count in bin_counts
    ]
    histograms = (
        lookup_join(counts, bin_edges, group_cols, "left")
        .withColumn("bin", F.when(value.isNull(), _NUM_BINS - 1).otherwise(bin_index))
        .groupBy(*group_cols, "day")
        .agg(F.sum("n").alias("n"), F.array(*proportions).alias("shares"))
    )

    def psi_term(actual: Column, expected: Column) -> Column:
        return (actual - expected) * F.log(actual / expected)

    psi = F.aggregate(
        F.zip_with("shares", "expected", psi_term), F.lit(0.0), lambda acc, x: acc + x
    )
    baseline_histograms = histograms.filter(day.isNull()).select(
        *group_cols, F.col("shares").alias("expected")
    )
    return (
        histograms.filter(day.isNotNull())
        .join(baseline_histograms, group_cols)
        .select(*group_cols, "day", "n", psi.alias("psi"))
    )
