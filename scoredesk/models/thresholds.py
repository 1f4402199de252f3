"""Select the decision threshold at which a caller should act on a score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoredesk.plans.running import running_totals, with_range_bucket
from scoredesk.plans.workspace import materialize


def compute_threshold_curve(counts: DataFrame) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 with each score as an inclusive threshold.

    ``counts`` holds the request count ``n`` and ``positives`` per ``model_name`` and ``score``.
    Scores are not binned. Running totals are computed over range buckets, so a model's scores do
    not have to fit in a single task.
    """
    negated = counts.withColumn("negated", -F.col("score"))
    bucketed = materialize(
        with_range_bucket(negated, ["model_name"], "negated"), "score-counts"
    )
    totals = running_totals(
        bucketed, ["model_name"], "negated", F.col("bucket"), ["n", "positives"]
    )
    pred_pos, true_pos, actual_pos = map(
        F.col, ("running_n", "running_positives", "total_positives")
    )
    return totals.select(
        "model_name",
        (0.0 - F.col("negated")).alias("threshold"),
        true_pos.alias("true_pos"),
        (pred_pos - true_pos).alias("false_pos"),
        (actual_pos - true_pos).alias("false_neg"),
        (true_pos / pred_pos).alias("precision"),
        F.try_divide(true_pos, actual_pos).alias("recall"),
        (2 * true_pos / (pred_pos + actual_pos)).alias("f1"),
    )


def select_best_thresholds(curve: DataFrame) -> DataFrame:
    """Return the curve point with the highest F1 per model; ties go to the highest threshold."""
    best = F.max(F.struct("f1", "threshold", "precision", "recall")).alias("best")
    return curve.groupBy("model_name").agg(best).select("model_name", "best.*")
