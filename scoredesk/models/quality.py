"""Evaluation of live scores against feedback labels and stored model versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoredesk.functions.clock import utc_day
from scoredesk.functions.numeric import is_probability
from scoredesk.models.labels import get_latest_labels
from scoredesk.operators.matching import get_answered_requests, with_first_reply
from scoredesk.operators.versions import select_model_inputs, score_with_versions
from scoredesk.plans.running import with_range_bucket


def shadow_model_comparison(
    requests: DataFrame, replies: DataFrame, versions: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Compare each stored version's shadow scores with the live scores."""
    shadow_scores = score_with_versions(
        select_model_inputs(requests.filter("admitted")), versions
    )
    live, shadow = F.col("result"), F.col("score")
    return (
        with_first_reply(
            shadow_scores.filter(F.col("version_id").isNotNull()), replies, "inner"
        )
        .filter(is_probability(live))
        .groupBy("version_id")
        .agg(
            F.count("*").alias("n"),
            F.avg(live).alias("mean_live"),
            F.avg(shadow).alias("mean_shadow"),
            F.avg(F.abs(live - shadow)).alias("mean_abs_diff"),
            F.count_if((live >= threshold) != (shadow >= threshold)).alias(
                "disagreements"
            ),
        )
    )


def evaluate_live_scores(
    requests: DataFrame, replies: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Compute the exact ROC AUC and the Brier score per model and day.

    The AUC counts pairs in which a positive scores higher than a negative, without materializing
    them: first within each score bucket, then across buckets using the bucket totals.
    """
    group_cols = ["model_name", "day"]
    pos = F.col("pos")
    neg = F.col("neg")
    score = F.col("score")
    counts = (
        get_answered_requests(requests, replies)
        .filter(is_probability("result"))
        .join(get_latest_labels(feedback), "request_id")
        .groupBy(
            "model_name",
            utc_day("submitted_at").alias("day"),
            F.col("result").alias("score"),
        )
        .agg(F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg"))
    )

    def count_negatives_below(*partition_cols: str, order_by: str) -> Column:
        return (
            F.sum(neg).over(Window.partitionBy(*partition_cols).orderBy(order_by)) - neg
        ).cast("double")

    bucket_totals = (
        with_range_bucket(counts, group_cols, "score")
        .withColumn(
            "wins",
            pos
            * (
                count_negatives_below(*group_cols, "bucket", order_by="score") + neg / 2
            ),
        )
        .groupBy(*group_cols, "bucket")
        .agg(
            F.sum(pos * (1 - score) ** 2 + neg * score**2).alias("error"),
            *[F.sum(name).alias(name) for name in ("pos", "neg", "wins")],
        )
    )
    return (
        bucket_totals.withColumn(
            "wins",
            F.col("wins") + pos * count_negatives_below(*group_cols, order_by="bucket"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum(pos + neg).alias("n"),
            F.sum(pos).alias("positives"),
            F.try_divide(F.sum("wins"), F.sum(pos).cast("double") * F.sum(neg)).alias(
                "auc"
            ),
            (F.sum("error") / F.sum(pos + neg)).alias("brier"),
        )
    )
