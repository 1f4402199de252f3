"""Model-agnostic score explanations using exact Shapley values.

Each request is scored once per feature subset, with the other features masked to null. A feature's
Shapley value is the weighted mean of its marginal contributions. Subsets are generated and scored
in the scan stage, then partially aggregated to one row per request before the only shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoredesk.operators.scoring import Scorer
from scoredesk.plans.joins import unique_column_name

# Each additional feature doubles the scoring cost. Use feature groups to explain more columns.
MAX_FEATURES = 8


def explain_scores(
    requests: DataFrame,
    scorer: Scorer,
    features: Sequence[str] | Mapping[str, Sequence[str]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``score``, ``base_score`` and the ``from_<feature>`` contributions per request ID.

    ``features`` is a list of columns or a mapping of named column groups to explain together. The
    base score is the score with all features null, and the contributions sum to
    ``score - base_score``. A feature that never changes the score contributes exactly 0.
    Contributions are null if the scorer returns null for any subset. ``keep`` lists additional
    columns of the scored output to return, which must not depend on the features.
    """
    groups = (
        features
        if isinstance(features, Mapping)
        else {name: [name] for name in features}
    )
    columns = [column for group in groups.values() for column in group]
    if not 0 < len(groups) <= MAX_FEATURES:
        raise ValueError(
            f"from 1 to {MAX_FEATURES} features or groups can be explained"
        )
    if len(set(columns) & set(requests.columns)) != len(columns):
        raise ValueError(
            f"the features must be distinct columns of the input, got {columns}"
        )
    subset_col = unique_column_name("_subset", requests)
    n_subsets = 2 ** len(groups)
    masked_features = {
        column: F.when(F.bit_get(subset_col, F.lit(bit)) == 1, F.col(column))
        for bit, group in enumerate(groups.values())
        for column in group
    }
    exploded = requests.withColumn(subset_col, F.explode(F.lit(list(range(n_subsets)))))
    subset_scores = (
        F.max(F.when(F.col(subset_col) == mask, F.col("score")))
        for mask in range(n_subsets)
    )
    scored = (
        scorer(exploded.withColumns(masked_features))
        .withColumn("score", F.col("score").cast("double"))
        .groupBy("request_id", *keep)
        .agg(*(score.alias(f"_{mask}") for mask, score in enumerate(subset_scores)))
    )
    return scored.select(
        "request_id",
        *keep,
        F.col(f"_{n_subsets - 1}").alias("score"),
        F.col("_0").alias("base_score"),
        *(
            _shapley_value(bit, len(groups)).alias(f"from_{name}")
            for bit, name in enumerate(groups)
        ),
    )


def _shapley_value(bit: int, n_features: int) -> Column:
    """Build the Shapley value expression for the feature at position ``bit`` of the subset mask.

    Each subset is weighted by the fraction of permutations in which exactly its members precede
    the feature.
    """
    masks_without_feature = (
        mask for mask in range(2**n_features) if not mask >> bit & 1
    )
    terms = [
        (F.col(f"_{mask | 1 << bit}") - F.col(f"_{mask}"))
        / (n_features * comb(n_features - 1, mask.bit_count()))
        for mask in masks_without_feature
    ]
    while len(terms) > 1:
        terms = [left + right for left, right in zip(terms[::2], terms[1::2])]
    return terms[0]
