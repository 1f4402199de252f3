"""The pool adjacent violators algorithm (PAVA) for a single group of blocks.

A block is a contiguous range of a model's scores, represented by its lowest ``score``, its request
count ``n`` and its number of ``positives``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def pool_adjacent_violators(blocks: pd.DataFrame, chunk_size: int) -> pd.DataFrame:
    """Merge adjacent blocks until their positive rates are strictly increasing.

    Pools are split into chunks of ``chunk_size``. ``chunk`` holds each chunk's lowest score.
    """
    blocks = blocks.sort_values("score")
    starts, n, positives = _compute_pools(blocks)
    pools = blocks.iloc[starts].assign(n=n, positives=positives)
    chunk_starts = np.arange(len(pools)) // chunk_size * chunk_size
    return pools.assign(chunk=pools["score"].to_numpy()[chunk_starts]).drop(
        columns="group"
    )


def _compute_pools(blocks: pd.DataFrame) -> np.ndarray:
    """Return the start index, request count and positive count of each pool.

    Rates are compared by cross-multiplication to avoid floating-point error.
    """
    pools: list[tuple[int, int, int]] = []
    for start, (n, positives) in enumerate(
        zip(blocks["n"].tolist(), blocks["positives"].tolist())
    ):
        while pools and pools[-1][2] * n >= positives * pools[-1][1]:
            start, prev_n, prev_positives = pools.pop()
            n = n + prev_n
            positives = positives + prev_positives
        pools.append((start, n, positives))
    return np.array(pools).T
