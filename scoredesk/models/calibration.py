"""Exact, distributed isotonic regression of labels on served scores."""

from __future__ import annotations

from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoredesk.functions.clock import truncating_divide
from scoredesk.functions.numeric import is_probability
from scoredesk.models.labels import get_labelled_requests
from scoredesk.models.pooling import pool_adjacent_violators
from scoredesk.operators.matching import get_first_replies
from scoredesk.plans import running
from scoredesk.plans.joins import lookup_join
from scoredesk.plans.shipping import ship_package
from scoredesk.plans.workspace import materialize

_POOL_SCHEMA = "model_name string, bucket bigint, score double, n bigint, positives bigint, chunk double"


def score_recalibration(
    requests: DataFrame, replies: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Return the request count, positive count and ``calibrated`` rate per model and served score."""
    return fit_isotonic_rates(labelled_scores(requests, replies, feedback))


def labelled_scores(
    requests: DataFrame, replies: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Count labelled requests (``n``) and ``positives`` per model and served ``score`` in [0, 1]."""
    return (
        get_labelled_requests(requests, feedback)
        .join(get_first_replies(replies), "request_id")
        .where(is_probability("result"))
        .groupBy("model_name", F.col("result").alias("score"))
        .agg(F.count("*").alias("n"), F.sum("label").alias("positives"))
    )


def fit_isotonic_rates(counts: DataFrame) -> DataFrame:
    """Add ``calibrated``: the least-squares non-decreasing fit of ``positives / n`` on ``score``.

    Uses the pool adjacent violators algorithm (PAVA). Scores pooled within a range are also pooled
    in the global fit, so bounded ranges are pooled in parallel, then repeatedly across their
    boundaries until no monotonicity violations remain. Windows that span a whole model process
    only one row per range.
    """
    ship_package(counts.sparkSession)
    points = materialize(
        running.with_range_bucket(counts, ["model_name"], "score"), "score-counts"
    )
    pools = _pool(points.withColumn("group", F.col("bucket")))
    for iteration in count():
        chunks = materialize(
            _assign_merge_groups(pools, shifted=iteration % 2 == 1), "chunks"
        )
        if chunks.where("falls").isEmpty():
            break
        pools = _pool(lookup_join(pools, chunks.drop("falls"), ["model_name", "chunk"]))

    # Rates are non-decreasing, so a running maximum forward-fills each pool's rate to its scores.
    rate = (F.col("positives") / F.col("n")).alias("calibrated")
    pool_starts = pools.select("model_name", "bucket", "score", rate)
    combined_df = points.unionByName(pool_starts, allowMissingColumns=True)
    preceding_window = Window.partitionBy("model_name").orderBy("bucket")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_rates = (
        combined_df.groupBy("model_name", "bucket")
        .agg(F.max("calibrated").alias("calibrated"))
        .withColumn("calibrated", F.max("calibrated").over(preceding_window))
    )
    bucket_window = Window.partitionBy("model_name", "bucket").orderBy("score")
    return (
        combined_df.unionByName(preceding_rates, allowMissingColumns=True)
        .withColumn("calibrated", F.max("calibrated").over(bucket_window))
        .where(F.col("n").isNotNull())
        .select("model_name", "score", "n", "positives", "calibrated")
    )


def _pool(blocks: DataFrame) -> DataFrame:
    chunk_size = 2**running.BUCKET_BITS

    def pool_group(group: pd.DataFrame) -> pd.DataFrame:
        return pool_adjacent_violators(group, chunk_size)

    return materialize(
        blocks.groupBy("model_name", "group").applyInPandas(pool_group, _POOL_SCHEMA),
        "pools",
    )


def _assign_merge_groups(pools: DataFrame, shifted: bool) -> DataFrame:
    """Assign each chunk its next merge ``group``, and set ``falls`` if the rate drops at its start.

    A group contains the chunks that start within an interval of twice the chunk size. ``shifted``
    offsets the intervals by half their length, so that adjacent chunks otherwise separated by an
    interval boundary share a group.
    """
    chunk_size = 2**running.BUCKET_BITS
    rate = F.col("positives") / F.col("n")
    chunks = pools.groupBy("model_name", "chunk").agg(
        F.min(rate).alias("lowest"),
        F.max(rate).alias("highest"),
        F.count("*").alias("pools"),
    )
    chunk_window = Window.partitionBy("model_name").orderBy("chunk")
    start = F.sum("pools").over(chunk_window) - F.col("pools") + chunk_size * shifted
    violation = F.lag("highest").over(chunk_window) > F.col("lowest")
    return chunks.select(
        "model_name",
        "chunk",
        truncating_divide(start, 2 * chunk_size).alias("group"),
        violation.alias("falls"),
    )
