"""Small logistic regression models over sparse binary features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A feature is selected only if its chi-square score against the model's residuals reaches this
# threshold, which rarely happens by chance.
_MIN_CHI_SQUARE, _MIN_SUPPORT = 12.0, 2
_INITIAL_ACTIVE_FEATURES = 128
_RIDGE = 0.1


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 * (1 + np.tanh(logits / 2))


def fit_logistic(
    inputs: np.ndarray, labels: np.ndarray, prior: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit an intercept and column weights by Newton's method, L2-regularized towards ``prior``."""
    design = np.column_stack([np.ones(len(labels)), inputs])

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        penalty = ridge / 2 * np.sum((weights - prior) ** 2)
        return np.sum(np.logaddexp(0, logits) - labels * logits) + penalty

    weights = prior.astype(float)
    for _ in range(50):
        predicted = sigmoid(design @ weights)
        gradient = design.T @ (predicted - labels) + ridge * (weights - prior)
        hessian = (design.T * (predicted * (1 - predicted))) @ design
        step = np.linalg.solve(hessian + ridge * np.eye(len(prior)), gradient)
        if gradient @ step < 1e-4:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


@dataclass(frozen=True)
class SparseLogistic:
    """Logistic regression with forward feature selection and no limit on the feature count."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, rows: pa.Array, labels: np.ndarray) -> SparseLogistic:
        """Fit to a list column of distinct feature IDs. With no rows, every logit is 0.

        Features are added in batches of doubling size, highest chi-square first, until no remaining
        feature explains the residuals. Features made redundant by earlier batches get no weight.
        """
        encoded = rows.flatten().dictionary_encode()
        features = encoded.dictionary.to_numpy()
        row_indices = pc.list_parent_indices(rows).to_numpy()
        full_design = _SparseDesignMatrix(
            row_indices,
            encoded.indices.to_numpy().astype(int),
            len(rows),
            len(features),
        )
        eligible = (
            np.bincount(full_design.columns, minlength=len(features)) >= _MIN_SUPPORT
        )
        active = np.empty(0, int)
        weights = np.zeros(1)
        batch_size = _INITIAL_ACTIVE_FEATURES
        while True:
            design = full_design.restricted(active)
            weights = design.solve(labels, weights)
            scores = (
                full_design.chi_squares(labels, sigmoid(design.logits(weights)))
                * eligible
            )
            candidates = np.flatnonzero(scores >= _MIN_CHI_SQUARE)
            if not len(candidates):
                return cls(features[active], weights[1:], weights[0])
            selected = candidates[
                np.lexsort((features[candidates], -scores[candidates]))[:batch_size]
            ]
            eligible[selected] = False
            active = np.append(active, selected)
            weights = np.append(weights, np.zeros(len(selected)))
            batch_size *= 2

    def logits(self, rows: pa.Array) -> np.ndarray:
        row_indices, feature_indices = _find_feature_occurrences(rows, self.features)
        return self.intercept + np.bincount(
            row_indices, self.weights[feature_indices], len(rows)
        )

    def calibration(self, rows: pa.Array, labels: np.ndarray) -> np.ndarray:
        """Fit Platt scaling on held-out rows. Return the shift and scale, or 0 and 1 if empty."""
        return fit_logistic(self.logits(rows), labels, np.array([0, 1]), ridge=1)

    def rescaled(self, shift: float, scale: float) -> SparseLogistic:
        return SparseLogistic(
            self.features, scale * self.weights, scale * self.intercept + shift
        )


def _find_feature_occurrences(
    rows: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and the index into ``features`` for each feature occurrence."""
    feature_indices = pc.index_in(
        rows.flatten(), pa.array(features, rows.type.value_type)
    )
    is_present = feature_indices.is_valid()
    return (
        pc.list_parent_indices(rows).filter(is_present).to_numpy(),
        feature_indices.drop_null().to_numpy(),
    )


@dataclass(frozen=True)
class _SparseDesignMatrix:
    """A binary matrix in coordinate (COO) format. Weight vectors start with the intercept."""

    rows: np.ndarray
    columns: np.ndarray
    n_rows: int
    n_columns: int

    def logits(self, weights: np.ndarray) -> np.ndarray:
        return weights[0] + np.bincount(
            self.rows, weights[1:][self.columns], self.n_rows
        )

    def totals(self, row_values: np.ndarray) -> np.ndarray:
        """Sum ``row_values`` over all rows, then over each column's nonzero rows."""
        return np.append(
            row_values.sum(),
            np.bincount(self.columns, row_values[self.rows], self.n_columns),
        )

    def restricted(self, columns: np.ndarray) -> _SparseDesignMatrix:
        column_map = np.full(self.n_columns, -1)
        column_map[columns] = np.arange(len(columns))
        entry_indices = np.flatnonzero(column_map[self.columns] >= 0)
        return _SparseDesignMatrix(
            self.rows[entry_indices],
            column_map[self.columns[entry_indices]],
            self.n_rows,
            len(columns),
        )

    def chi_squares(self, labels: np.ndarray, predicted: np.ndarray) -> np.ndarray:
        """Return the score test statistic for adding each column, given the current predictions."""
        gradients = self.totals(labels - predicted)
        variances = self.totals(predicted * (1 - predicted))
        centered_variances = variances[1:] * (
            1 - variances[1:] / (variances[0] + _RIDGE)
        )
        return gradients[1:] ** 2 / (centered_variances + _RIDGE)

    def solve(self, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Fit L2-regularized weights by Newton's method. Cost scales with the nonzero count."""

        def loss(weights: np.ndarray) -> float:
            logits = self.logits(weights)
            penalty = _RIDGE / 2 * weights @ weights
            return np.sum(np.logaddexp(0, logits) - labels * logits) + penalty

        for _ in range(50):
            predicted = sigmoid(self.logits(weights))
            gradient = self.totals(predicted - labels) + _RIDGE * weights
            step = self._newton_step(predicted * (1 - predicted), gradient)
            if gradient @ step < 1e-3:
                break
            current_loss = loss(weights)
            while loss(weights - step) > current_loss:
                step /= 2
            weights = weights - step
        return weights

    def _newton_step(self, variances: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        """Solve for the step by preconditioned conjugate gradients, without forming the Hessian."""
        preconditioner = self.totals(variances) + _RIDGE
        step = np.zeros(len(gradient))
        residual = gradient
        direction = gradient / preconditioner
        norm_sq = initial_norm_sq = residual @ direction
        for _ in range(len(gradient)):
            if norm_sq <= 1e-3 * initial_norm_sq:
                break
            hessian_product = (
                self.totals(variances * self.logits(direction)) + _RIDGE * direction
            )
            step_size = norm_sq / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            norm_sq, prev_norm_sq = residual @ (residual / preconditioner), norm_sq
            direction = residual / preconditioner + norm_sq / prev_norm_sq * direction
        return step
