"""Exact top-k search within a shard using the Best Position Algorithm (Akbarinia et al., 2007).

Each term has a posting list sorted by descending impact. Scoring a document looks it up in every
query term's list, which also gives its position in each. A list's *best position* is the end of its
contiguous prefix of seen positions, and is often well past the last sequential read. The impacts
just after the best positions bound the score of any unseen document, and the scan resumes there.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Approximate limit on the (term, document) pairs looked up in one batch.
_MAX_LOOKUPS = 2**20


class TopKResult(NamedTuple):
    """The top documents by descending score, and the number of documents scored in the search."""

    documents: np.ndarray
    scores: np.ndarray
    scored: int


class ImpactIndex:
    """Inverted index for one shard, with sorted access by position and random access by document.

    Term and document ids are zero-based. Each (term, document) pair is unique; impacts are positive.
    """

    def __init__(
        self,
        terms: np.ndarray,
        documents: np.ndarray,
        impacts: np.ndarray,
        n_terms: int,
    ):
        keys = terms.astype(np.int64) << 32 | documents
        by_key = np.argsort(keys)
        self._keys = keys[by_key]
        impacts = impacts[by_key]
        by_impact = np.lexsort((-impacts, self._keys >> 32))
        self._documents = documents[by_key][by_impact]
        self._impacts = impacts[by_impact]
        self._positions = np.empty(len(keys), np.int64)
        self._positions[by_impact] = np.arange(len(keys))
        self._tops = np.searchsorted(self._keys, np.arange(n_terms + 1) << 32)
        # Seen positions are tagged with the search id, so no reset is needed between searches.
        self._seen_by = np.zeros(len(keys), np.int32)
        self._search = 0

    def top(
        self, terms: np.ndarray, term_counts: np.ndarray, k: int, min_score: int = 1
    ) -> TopKResult:
        """Return the top ``k`` documents scoring at least ``min_score``, breaking ties by lowest id.

        The search terminates early only when the upper bound is strictly below the k-th score,
        since an unseen document with an equal score could still win the tie-break.
        """
        self._search += 1
        cursors = self._tops[terms]
        ends = self._tops[terms + 1]
        documents = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        stride, n_scored = 2, 0
        while (active := cursors < ends).any():
            # Drop exhausted lists, which cannot contain unseen documents.
            terms, term_counts, cursors, ends = (
                terms[active],
                term_counts[active],
                cursors[active],
                ends[active],
            )
            if term_counts @ self._impacts[cursors] < min_score:
                break
            positions = _next_positions(cursors, ends, stride)
            candidates = np.unique(
                self._documents[positions[self._seen_by[positions] != self._search]]
            )
            batches = np.array_split(
                candidates, -(-len(candidates) * len(terms) // _MAX_LOOKUPS)
            )
            scores = np.concatenate(
                [scores, *(self._score(b, terms, term_counts) for b in batches)]
            )
            documents = np.concatenate([documents, candidates])
            top_indices = np.lexsort((documents, -scores))[
                : min(k, np.count_nonzero(scores >= min_score))
            ]
            documents = documents[top_indices]
            scores = scores[top_indices]
            min_score = scores[-1] if len(scores) == k else min_score
            cursors = self._past_seen(np.minimum(cursors + stride, ends), ends)
            stride = min(2 * stride, _MAX_LOOKUPS // len(terms) + 1)
            n_scored = n_scored + len(candidates)
        return TopKResult(documents, scores, n_scored)

    def _score(
        self, documents: np.ndarray, terms: np.ndarray, term_counts: np.ndarray
    ) -> np.ndarray:
        """Score documents against each term's posting list and mark their positions as seen."""
        lookup_keys = terms.astype(np.int64)[:, None] << 32 | documents
        indices = np.minimum(
            np.searchsorted(self._keys, lookup_keys), len(self._keys) - 1
        )
        present = self._keys[indices] == lookup_keys
        positions = self._positions[indices]
        self._seen_by[positions[present]] = self._search
        return term_counts @ (self._impacts[positions] * present)

    def _past_seen(self, cursors: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Advance each cursor to the first unseen position in its list, or to the end."""
        active, width = np.flatnonzero(cursors < ends), 8
        while len(active):
            seen = (
                self._seen_by[_next_positions(cursors[active], ends[active], width)]
                == self._search
            )
            run_lengths = np.logical_and.accumulate(seen, axis=1).sum(axis=1)
            cursors[active] = np.minimum(cursors[active] + run_lengths, ends[active])
            active = active[(run_lengths == width) & (cursors[active] < ends[active])]
            width *= 2
        return cursors


def _next_positions(starts: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """Return a row of the next ``width`` positions per list, padded with its last position."""
    return np.minimum(starts[:, None] + np.arange(width), ends[:, None] - 1)
