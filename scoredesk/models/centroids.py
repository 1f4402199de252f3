"""A classifier of vectors by the nearest class mean, as a pipeline that can be saved and served."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The means are part of the model, which every task holds.
MAX_MODEL_VALUES = 1_000_000


def fit_nearest_mean(examples: DataFrame, feature: str, label: str) -> PipelineModel:
    """Average the valid vectors of each label. The model predicts the label of the nearest mean.

    A vector is valid if it is finite and has the most frequent length (ties: the shortest). The
    prediction is null for any other, and for all if no label has one. Ties go to the lowest label.
    """
    lengths = (
        examples.groupBy(F.size(feature).alias("length")).count().where("length > 0")
    )
    usual = lengths.orderBy(F.desc("count"), "length").first()
    length = usual.length if usual else 0
    finite = f"forall({feature}, x -> coalesce(abs(x) < double('inf'), false))"
    valid = f"size({feature}) = {length} AND {finite}"
    means = (
        examples.where(F.col(label).isNotNull() & F.expr(valid))
        .select(
            F.col(label).alias("label"), F.posexplode(feature).alias("place", "value")
        )
        .groupBy("label", "place")
        .agg(F.avg(F.col("value").cast("double")).alias("mean"))
        .limit(MAX_MODEL_VALUES + 1)
        .toPandas()
    )
    if len(means) > MAX_MODEL_VALUES:
        raise ValueError(f"labels times dimensions must not exceed {MAX_MODEL_VALUES}")
    by_label = means.sort_values("place").groupby("label")["mean"]
    classes = ",".join(
        f'{{"label":{name},"mean":{mean.tolist()}}}' for name, mean in by_label
    )
    model = (
        f"from_json('[{classes}]', 'array<struct<label: double, mean: array<double>>>')"
    )
    squares = f"zip_with({feature}, c.mean, (x, m) -> (x - m) * (x - m))"
    distance = f"aggregate({squares}, 0D, (total, square) -> total + square)"
    candidates = (
        f"transform({model}, c -> struct({distance} AS distance, c.label AS label))"
    )
    nearest = f"array_min({candidates}).label"
    statement = f"SELECT *, IF({valid}, {nearest}, NULL) AS prediction FROM __THIS__"
    return PipelineModel([SQLTransformer(statement=statement)])
