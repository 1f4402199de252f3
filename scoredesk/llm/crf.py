"""A linear-chain conditional random field (CRF), vectorised across sequences.

Sequences are concatenated, with their offsets in ``bounds``. The forward and backward recursions
advance all sequences together, one position per step. Long sequences are split into chunks that
are processed in parallel, which keeps the number of Python iterations low.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np

from scoredesk.llm.chunks import lengths_to_bounds, segment_positions

_STEPS, _STEP_SIZE, _RIDGE = 20, 0.1, 0.1
PIECE_WORDS = 1024


@dataclass(frozen=True)
class Features:
    """Sparse features for a vocabulary, stored as (word id, feature id) pairs."""

    words: np.ndarray
    numbers: np.ndarray
    vocabulary_size: int


# Maps an array of word ids to their features.
FeatureExtractor = Callable[[np.ndarray], Features]


@dataclass(frozen=True)
class LabelledSequences:
    """Labelled sequences of word ids."""

    words: np.ndarray
    labels: np.ndarray
    bounds: np.ndarray

    def transitions(self, n_labels: int) -> np.ndarray:
        """Return the matrix of label transition counts."""
        non_initial = np.flatnonzero(segment_positions(self.bounds) > 0)
        pairs = self.labels[non_initial - 1] * n_labels + self.labels[non_initial]
        return np.bincount(pairs, minlength=n_labels**2).reshape(n_labels, n_labels)

    def batches(self, size: int) -> list[LabelledSequences]:
        """Group whole sequences into one or more batches of about ``size`` words each."""
        splits = [
            0,
            *(np.flatnonzero(np.diff(self.bounds[:-1] // size)) + 1),
            len(self.bounds) - 1,
        ]
        batch_bounds = (
            self.bounds[start : end + 1] for start, end in zip(splits, splits[1:])
        )
        return [
            LabelledSequences(
                self.words[b[0] : b[-1]], self.labels[b[0] : b[-1]], b - b[0]
            )
            for b in batch_bounds
        ]


@dataclass(frozen=True)
class LinearChainCrf:
    """CRF parameters: per-label feature weights and label transition weights."""

    weights: np.ndarray
    transitions: np.ndarray

    def posteriors(
        self, features: Features, words: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's label probabilities and the expected transition counts."""
        scores = np.stack(
            [
                np.bincount(
                    features.words, weights[features.numbers], features.vocabulary_size
                )
                for weights in self.weights
            ],
            axis=1,
        )
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(
            np.float32
        )
        transitions = np.exp(self.transitions, dtype=np.float32)
        return forward_backward(potentials[words], transitions, bounds)


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-position marginals and the summed pairwise marginals of adjacent positions.

    ``potentials`` and ``transitions`` are in linear space, not log space. Messages are normalised
    at each step to prevent underflow on long sequences.
    """
    forward = _compute_messages(potentials, transitions, bounds) * potentials
    backward = _compute_messages(
        potentials[::-1], transitions.T, bounds[-1] - bounds[::-1]
    )[::-1]
    ones = np.ones((len(transitions), 1), potentials.dtype)
    non_initial = np.flatnonzero(segment_positions(bounds) > 0)
    left = forward[non_initial - 1]
    right = (potentials * backward)[non_initial]
    pair_marginals = (
        (left / ((left @ transitions * right) @ ones)).T @ right * transitions
    )
    marginals = forward * backward
    return marginals / (marginals @ ones), pair_marginals


def _compute_messages(
    potentials: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Compute the incoming forward message at each position of each sequence.

    A chunk is recomputed whenever the message from the previous chunk changes by more than rounding
    error. The influence of the initial message decays quickly, so two passes are usually enough.
    """
    positions = segment_positions(bounds)
    starts = np.flatnonzero(positions % PIECE_WORDS == 0)
    lengths = np.diff(starts, append=len(positions))
    continuations = np.flatnonzero(positions[starts] > 0)
    messages = np.ones_like(potentials)
    stale = np.arange(len(starts))
    split_points = starts[continuations]
    rtol = 100 * np.finfo(potentials.dtype).eps
    while len(stale):
        _propagate(messages, potentials, transitions, starts[stale], lengths[stale])
        incoming = (
            messages[split_points - 1] * potentials[split_points - 1]
        ) @ transitions
        incoming /= incoming.sum(axis=1, keepdims=True)
        changed = (np.abs(incoming - messages[split_points]) > rtol * incoming).any(
            axis=1
        )
        messages[split_points[changed]], stale = (
            incoming[changed],
            continuations[changed],
        )
    return messages


def _propagate(
    messages: np.ndarray,
    potentials: np.ndarray,
    transitions: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> None:
    """Propagate each chunk's initial message through the chunk, updating ``messages`` in place."""
    positions = segment_positions(lengths_to_bounds(lengths))
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    step_bounds = lengths_to_bounds(np.bincount(positions))
    # Order by position, then by descending chunk length, so each step's rows are contiguous.
    order = np.empty_like(positions)
    order[step_bounds[positions] + np.repeat(rank, lengths)] = (
        np.repeat(starts, lengths) + positions
    )
    packed_messages = messages.take(order, axis=0)
    packed_potentials = potentials.take(order, axis=0)
    ones = np.ones((len(transitions), 1), potentials.dtype)
    offsets = step_bounds.tolist()
    for prev_start, start, end in zip(offsets, offsets[1:], offsets[2:]):
        previous = slice(prev_start, prev_start + end - start)
        incoming = (
            packed_messages[previous] * packed_potentials[previous]
        ) @ transitions
        packed_messages[start:end] = incoming / (incoming @ ones)
    messages[order] = packed_messages


def fit_crf(
    batches: Sequence[LabelledSequences],
    extract_features: FeatureExtractor,
    shape: tuple[int, int],
) -> LinearChainCrf:
    """Fit a CRF by maximising the L2-regularised likelihood with AdaGrad.

    ``shape`` is (labels, features). Each step processes one batch, so memory scales with batch size
    rather than dataset size.
    """
    n_labels, n_features = shape
    counts = 1 + sum(batch.transitions(n_labels) for batch in batches)
    model = LinearChainCrf(
        np.zeros(shape, np.float32), np.log(counts / counts.sum(axis=1, keepdims=True))
    )
    accumulators = LinearChainCrf(
        np.ones_like(model.weights), np.ones_like(model.transitions)
    )
    for batch in islice(cycle(batches), max(_STEPS, len(batches))):
        vocabulary, words = np.unique(batch.words, return_inverse=True)
        features = extract_features(vocabulary)
        marginals, expected_counts = model.posteriors(features, words, batch.bounds)
        for label, (weights, accumulator) in enumerate(
            zip(model.weights, accumulators.weights)
        ):
            residuals = (batch.labels == label) - marginals[:, label]
            word_residuals = np.bincount(words, residuals, len(vocabulary))
            gradient = np.bincount(
                features.numbers, word_residuals[features.words], n_features
            )
            _adagrad_step(
                weights, gradient - _RIDGE / len(batches) * weights, accumulator
            )
        _adagrad_step(
            model.transitions,
            batch.transitions(n_labels) - expected_counts,
            accumulators.transitions,
        )
    return model


def _adagrad_step(
    params: np.ndarray, gradient: np.ndarray, accumulator: np.ndarray
) -> None:
    accumulator += gradient**2
    params += _STEP_SIZE * gradient / np.sqrt(accumulator)
