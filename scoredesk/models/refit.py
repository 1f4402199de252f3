"""Refitting of the stored logistic models and cross-validation of their L2 penalty."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoredesk.functions.clock import DAY, time_bucket_index
from scoredesk.functions.numeric import finite_or_zero, sigmoid
from scoredesk.models.labels import get_labelled_requests
from scoredesk.models.logistic import (
    COEFFICIENTS,
    FEATURES,
    LogisticFit,
    build_coefficient_table,
    fit_all,
    log_odds,
)
from scoredesk.operators.versions import select_model_inputs
from scoredesk.plans.workspace import materialize

# Clip held-out probabilities away from 0 and 1 so one bad prediction can't decide the penalty.
CLIP_EPSILON = 1e-6


def refit_models(
    requests: DataFrame, feedback: DataFrame, penalty: float = 0.01
) -> DataFrame:
    """Refit each model on its ``n`` labelled requests, returning coefficients and ``objective``.

    Models without examples of both classes have no optimum and are omitted.
    """
    spark = requests.sparkSession
    examples = _prepare_examples(requests, feedback)
    model_stats = (
        examples.groupBy("model_name")
        .agg(F.count("*").alias("n"), F.avg("label").alias("rate"))
        .filter((F.col("rate") > 0) & (F.col("rate") < 1))
        .collect()
    )
    if not model_stats:
        placeholder_cols = [
            F.lit(0.0).alias(name) for name in (*COEFFICIENTS, "objective")
        ]
        return examples.limit(0).select(
            "model_name", F.lit(0).cast("bigint").alias("n"), *placeholder_cols
        )
    fits = {
        row.model_name: init_fit([row.model_name], penalty, row.rate)
        for row in model_stats
    }
    fit_all(examples, "model_name", list(fits.values()))
    return build_coefficient_table(
        spark,
        "model_name",
        [(name, fit.coefficients) for name, fit in fits.items()],
        n=[row.n for row in model_stats],
        objective=[fit.objective for fit in fits.values()],
    ).select("model_name", "n", *COEFFICIENTS, "objective")


def to_model_versions(fitted_models: DataFrame, deployed_at: Column) -> DataFrame:
    """Convert models to the ``model_versions`` schema, hashing name and deployment time for IDs."""
    return fitted_models.select(
        F.shiftrightunsigned(F.xxhash64("model_name", deployed_at), 1).alias(
            "version_id"
        ),
        "model_name",
        deployed_at.alias("deployed_at"),
        *COEFFICIENTS,
        F.array()
        .cast("array<struct<channel: string, weight: double>>")
        .alias("channel_weights"),
    )


def cross_validate_penalty(
    requests: DataFrame,
    feedback: DataFrame,
    log10_penalties: Sequence[int] = (-3, -2, -1, 0),
    folds: int = 3,
) -> DataFrame:
    """Compute the held-out ``log_loss`` per penalty, assigning whole days to folds round-robin.

    Features are scaled to unit variance, so one penalty suits them all. The loss is null if any
    fold's training set is missing a class. ``best`` marks the lowest loss, with ties going to the
    larger penalty.
    """
    examples = _prepare_examples(requests, feedback).withColumn(
        "fold", F.pmod(time_bucket_index("submitted_at", DAY), F.lit(folds))
    )
    fold_filters = [F.col("fold") == fold for fold in range(folds)]
    stddevs, positive_rates = examples.agg(
        F.array(*[F.stddev_pop(name) for name in FEATURES]),
        F.array(
            *[
                F.avg(F.when(~is_held_out, F.col("label")))
                for is_held_out in fold_filters
            ]
        ),
    ).first()
    exponent = F.col("log10_penalty")
    loss = F.col("log_loss")
    if all(rate is not None and 0 < rate < 1 for rate in positive_rates):
        scaled = {
            name: F.col(name) / (stddev or 1.0)
            for name, stddev in zip(FEATURES, stddevs)
        }
        losses = _compute_validation_losses(
            examples.withColumns(scaled), log10_penalties, positive_rates
        )
    else:
        losses = examples.agg(F.count("*").alias("n")).select(
            F.explode(F.lit(list(log10_penalties))).alias("log10_penalty"),
            "n",
            F.lit(None).cast("double").alias("log_loss"),
        )
    # There is only one row per penalty, so it is safe to collect them into an array for comparison.
    best_exponent = F.min_by(
        exponent, F.when(loss.isNotNull(), F.struct(loss, -exponent))
    )
    return (
        losses.agg(
            F.collect_list(F.struct("*")).alias("losses"), best_exponent.alias("best")
        )
        .select(F.inline("losses"), "best")
        .withColumn("best", exponent.eqNullSafe(F.col("best")))
    )


def clipped_log_loss() -> Column:
    """Compute the clipped log loss from a row's features, coefficients and ``label``."""
    p = F.least(
        F.greatest(sigmoid(log_odds()), F.lit(CLIP_EPSILON)), F.lit(1 - CLIP_EPSILON)
    )
    return -F.log(F.when(F.col("label") == 1, p).otherwise(1 - p))


def _compute_validation_losses(
    examples: DataFrame,
    log10_penalties: Sequence[int],
    train_positive_rates: Sequence[float],
) -> DataFrame:
    folds = range(len(train_positive_rates))
    fits = {
        (exponent, fold): init_fit(
            [f for f in folds if f != fold], 10.0**exponent, rate
        )
        for exponent in log10_penalties
        for fold, rate in enumerate(train_positive_rates)
    }
    fit_all(examples, "fold", list(fits.values()))
    models = build_coefficient_table(
        examples.sparkSession,
        "fold",
        [(fold, fit.coefficients) for (_, fold), fit in fits.items()],
        log10_penalty=np.array([exponent for exponent, _ in fits], dtype=np.int32),
    )
    # There is only one model per penalty and fold, so the table is small enough to broadcast.
    return (
        examples.join(F.broadcast(models), "fold")
        .groupBy("log10_penalty")
        .agg(F.count("*").alias("n"), F.avg(clipped_log_loss()).alias("log_loss"))
    )


def _prepare_examples(requests: DataFrame, feedback: DataFrame) -> DataFrame:
    features = [finite_or_zero(F.col(name)).alias(name) for name in FEATURES]
    labelled = get_labelled_requests(select_model_inputs(requests), feedback)
    examples = labelled.select("model_name", "submitted_at", *features, "label")
    return materialize(examples, "examples")


def init_fit(groups: Sequence, penalty: float, positive_rate: float) -> LogisticFit:
    """Initialize a fit from the optimal intercept-only model."""
    coefficients = np.zeros(len(COEFFICIENTS))
    coefficients[0] = np.log(positive_rate / (1 - positive_rate))
    return LogisticFit(groups, penalty, coefficients)
