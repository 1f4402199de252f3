"""Batched fitting of many small logistic regressions to their exact optimum.

Fitting one MLlib model per model name, fold and penalty would scan the data hundreds of times.
With three features, Newton's method needs about six scans, and one aggregation per scan computes
the loss, gradient and Hessian of all fits at once. Only those aggregates reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import batched, combinations_with_replacement
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoredesk.functions.numeric import sigmoid

FEATURES = ("foo_length", "amount", "tenure_days")
COEFFICIENTS = ("intercept", "w_length", "w_amount", "w_tenure")

# Maximum number of fits per scan. Limits the size of the broadcast coefficient table.
FITS_PER_SCAN = 10_000
MAX_ITERATIONS = 200
# A fit has converged when the Newton step's predicted decrease in the objective is below this.
TOLERANCE = 1e-11

_NUM_COEFFICIENTS = len(COEFFICIENTS)
_HESSIAN_INDICES = list(combinations_with_replacement(range(_NUM_COEFFICIENTS), 2))


@dataclass
class LogisticFit:
    """Solver state for one L2-regularized logistic regression.

    Minimizes the mean log loss of the rows in ``groups`` plus ``penalty`` / 2 times the sum of the
    squared weights. The intercept is not penalized.
    """

    groups: Sequence[Any]
    penalty: float
    coefficients: np.ndarray = field(
        default_factory=lambda: np.zeros(_NUM_COEFFICIENTS)
    )
    objective: float = np.inf
    converged: bool = False
    _step: np.ndarray = field(
        default_factory=lambda: np.zeros(_NUM_COEFFICIENTS), repr=False
    )

    @property
    def candidate(self) -> np.ndarray:
        """The coefficients to evaluate in the next scan."""
        return self.coefficients + self._step

    def advance(
        self, loss: float, gradient: Sequence[float], hessian_entries: Sequence[float]
    ) -> None:
        """Accept the candidate and compute the next Newton step, or halve the step if it is worse."""
        candidate = self.candidate
        l2_penalties = np.array([0.0] + [self.penalty] * (_NUM_COEFFICIENTS - 1))
        objective = loss + l2_penalties @ candidate**2 / 2
        if not objective <= self.objective + TOLERANCE:
            self._step = self._step / 2
            return
        hessian = np.zeros((_NUM_COEFFICIENTS, _NUM_COEFFICIENTS))
        for (i, j), value in zip(_HESSIAN_INDICES, hessian_entries):
            hessian[i, j] = hessian[j, i] = value
        regularized_gradient = np.array(gradient) + l2_penalties * candidate
        self._step = -np.linalg.solve(
            hessian + np.diag(l2_penalties + 1e-12), regularized_gradient
        )
        self.coefficients, self.objective = candidate, objective
        predicted_decrease = -regularized_gradient @ self._step / 2
        if predicted_decrease < TOLERANCE:
            self.coefficients, self.objective = (
                self.candidate,
                objective - predicted_decrease,
            )
            self.converged = True


def fit_all(examples: DataFrame, group_col: str, fits: Sequence[LogisticFit]) -> None:
    """Run all ``fits`` to convergence, updating them in place.

    ``examples`` must contain ``group_col``, finite ``FEATURES`` and ``label``. It is scanned several
    times, so it should be materialized. Every fit needs examples of both classes.
    """
    inputs = [F.lit(1.0), *map(F.col, FEATURES)]
    z = F.col("z")
    p = F.col("p")
    label = F.col("label")
    loss = F.log1p(F.exp(-F.abs(z))) + F.greatest(z, F.lit(0.0)) - label * z
    agg_exprs = [
        F.avg(loss),
        F.array(*[F.avg((p - label) * x) for x in inputs]),
        F.array(
            *[F.avg(p * (1 - p) * inputs[i] * inputs[j]) for i, j in _HESSIAN_INDICES]
        ),
    ]
    margin = log_odds()
    for active_fits in batched(fits, FITS_PER_SCAN):
        for _ in range(MAX_ITERATIONS):
            candidates = [(g, fit.candidate) for fit in active_fits for g in fit.groups]
            fit_indices = [
                fit_index
                for fit_index, fit in enumerate(active_fits)
                for _ in fit.groups
            ]
            coefficients_df = build_coefficient_table(
                examples.sparkSession, group_col, candidates, fit=fit_indices
            )
            stats_df = (
                examples.join(F.broadcast(coefficients_df), group_col)
                .withColumn("z", margin)
                .withColumn("p", sigmoid(z))
                .groupBy("fit")
                .agg(*agg_exprs)
            )
            for fit_index, *stats in stats_df.collect():
                active_fits[fit_index].advance(*stats)
            active_fits = [fit for fit in active_fits if not fit.converged]
            if not active_fits:
                break
        else:
            raise RuntimeError(
                f"{len(active_fits)} fits did not converge in {MAX_ITERATIONS} scans"
            )


def log_odds() -> Column:
    """Compute the log odds from a row's ``FEATURES`` and ``COEFFICIENTS`` columns."""
    terms = (F.col(weight) * F.col(x) for weight, x in zip(COEFFICIENTS[1:], FEATURES))
    return sum(terms, F.col("intercept"))


def build_coefficient_table(
    spark: SparkSession,
    key: str,
    rows: Sequence[tuple[Any, np.ndarray]],
    **extra: Sequence[Any],
) -> DataFrame:
    """Build a DataFrame of ``key``, ``COEFFICIENTS`` and any ``extra`` columns.

    ``rows`` contains (key, coefficients) pairs.
    """
    keys, coefficients = zip(*rows)
    columns = dict(zip(COEFFICIENTS, np.array(coefficients).T))
    return spark.createDataFrame(pa.table({key: keys, **columns, **extra}))
