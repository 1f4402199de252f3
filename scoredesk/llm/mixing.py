"""Mix sources to target weights using Poisson sampling.

A source's sampling rate is its target size divided by its current size. Each document's copy count
follows a Poisson distribution with that mean, drawn by inverse transform sampling from a hash of
the document. Documents are therefore sampled independently, and reruns are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoredesk.llm.rows import text_or_empty
from scoredesk.plans.joins import unique_column_name, lookup_join
from scoredesk.plans.shipping import ship_package
from scoredesk.plans.workspace import get_state_partition_count, materialize

Weights = Mapping[str | None, float] | Callable[[Column], Column]

# Approximate limit on how many times a task replicates a row. Higher rates take several steps.
COPIES_PER_STEP = 32
# The tail probability beyond this many standard deviations is too small for a 53-bit draw to resolve.
_FAN_OUT = 10


def temperature_weights(exponent: float) -> Weights:
    """Weight sources by ``size ** exponent``: 1 preserves their shares, 0 makes them uniform."""
    return lambda size: F.pow(size, exponent)


def compute_sampling_rates(
    docs: DataFrame, weights: Weights, scale: float = 1.0
) -> DataFrame:
    """Return ``size``, ``share`` and ``rate`` per ``source`` for a mix ``scale`` times the corpus.

    Size is in characters, with a minimum of one per text. ``weights`` is a mapping keyed by source
    or a function of the size column. Weights are normalized to sum to 1 over the sources present;
    sources missing from the mapping get weight 0. Null is treated as a regular source.
    """
    if scale < 0 or (
        isinstance(weights, Mapping) and min(weights.values(), default=0) < 0
    ):
        raise ValueError("weights and scale must not be negative")
    char_count = F.greatest(F.length(text_or_empty()), F.lit(1))
    sizes = materialize(
        docs.groupBy("source").agg(F.sum(char_count).alias("size")), "sources"
    )
    weighted = sizes.withColumn("weight", _source_weight(weights).cast("double"))
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * float(scale * (total_size or 0)) / F.col("size")
    return weighted.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame, weights: Weights, scale: float = 1.0, seed: int = 0
) -> DataFrame:
    """Resample and shuffle ``docs``, adding ``copy`` and ``shuffle_key`` columns.

    ``copy`` is the zero-based index of a document's copy. Rows are partitioned and locally sorted
    by ``shuffle_key``, so any contiguous range is an unbiased sample; sort by it globally to get
    the same order on any cluster. Null and empty texts are sampled like any other, and identical
    rows get the same copy count. See :func:`compute_sampling_rates` for the weights.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("copy", "shuffle_key")
    join_key, rate_col, hash_col, count_col = (
        unique_column_name(n, docs) for n in ("_source", "_rate", "_draw", "_count")
    )
    rates = compute_sampling_rates(docs, weights, scale).where(F.col("rate") > 0)
    max_source_rate = rates.agg(F.max("rate")).first()[0] or 0
    rates = rates.select(
        F.struct("source").alias(join_key), F.col("rate").alias(rate_col)
    )
    hashed_docs = docs.withColumns(
        {
            join_key: F.struct("source"),
            hash_col: F.xxhash64(F.lit(seed), "doc_id", "text"),
        }
    )
    docs_with_rates = lookup_join(hashed_docs, rates, [join_key])
    copy_count = F.pandas_udf(_poisson_counts, "long")(
        rate_col, F.shiftrightunsigned(hash_col, 11) / 2.0**53
    )

    def sample_docs(condition: Column, max_rate: float) -> DataFrame:
        return _replicate(
            docs_with_rates.where(condition).withColumn(count_col, copy_count),
            count_col,
            hash_col,
            max_rate,
        )

    mixed = sample_docs(F.col(rate_col) <= COPIES_PER_STEP, COPIES_PER_STEP)
    if max_source_rate > COPIES_PER_STEP:
        mixed = mixed.union(
            sample_docs(F.col(rate_col) > COPIES_PER_STEP, max_source_rate)
        )
    return (
        mixed.withColumn("shuffle_key", F.xxhash64(hash_col, "copy"))
        .drop(join_key, rate_col, hash_col, count_col)
        .hint("rebalance", "shuffle_key")
        .sortWithinPartitions("shuffle_key")
    )


def poisson_quantiles(mean: float, uniforms: np.ndarray) -> np.ndarray:
    """For each ``u`` in [0, 1), return the smallest count whose Poisson CDF exceeds it.

    Probabilities are computed in log space around the mean to avoid underflow for large means.
    """
    half_width = _FAN_OUT * (math.sqrt(mean) + 3)
    counts = np.arange(max(0, int(mean - half_width)), int(mean + half_width) + 1)
    log_weights = np.concatenate([[0], np.cumsum(math.log(mean) - np.log(counts[1:]))])
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return counts[np.searchsorted(cumulative / cumulative[-1], uniforms, side="right")]


def _replicate(
    rows: DataFrame, count: str, hash_col: str, max_rate: float
) -> DataFrame:
    """Replicate each row by the value of its ``count`` column, numbering the copies in ``copy``.

    Each intermediate row represents a range of copies. Each step splits and repartitions the
    ranges, which avoids skew even when a single document makes up a third of the mix.
    """
    strides = [1]
    while strides[-1] * COPIES_PER_STEP < max_rate:
        strides.append(strides[-1] * COPIES_PER_STEP)
    start, end = F.lit(0), F.col(count)
    for stride in reversed(strides):
        subrange_starts = F.when(
            end > start, F.sequence(start, end - 1, F.lit(stride).cast("long"))
        )
        rows = rows.withColumn("copy", F.explode(subrange_starts))
        start = F.col("copy")
        end = F.least(F.col("copy") + stride, count)
        if stride > 1:
            rows = rows.repartition(
                get_state_partition_count(rows.sparkSession), hash_col, "copy"
            )
    return rows


def _poisson_counts(means: pd.Series, uniforms: pd.Series) -> pd.Series:
    counts = np.zeros(len(means), np.int64)
    for mean, row_indices in means.groupby(means).indices.items():
        counts[row_indices] = poisson_quantiles(mean, uniforms.to_numpy()[row_indices])
    return pd.Series(counts)


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        return weights(F.col("size"))
    weight = F.when(F.lit(False), 0.0)
    for source, value in weights.items():
        weight = weight.when(F.col("source").eqNullSafe(source), float(value))
    return weight.otherwise(0.0)
