"""Build a scorer from a fitted or saved Spark ML model."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidatorModel, TrainValidationSplitModel
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from scoredesk.models.guards import column_names, transform_with_guards
from scoredesk.operators.scoring import Scorer
from scoredesk.plans.joins import unique_column_name
from scoredesk.plans.workspace import new_folder_path

PREDICTION = "prediction"
CONFIDENCE = "confidence"


def build_model_scorer(
    model: Transformer | str, output: str | int | None = None, fault: str | None = None
) -> Scorer:
    """Build a batch and streaming scorer from a fitted model or the path to a saved model.

    ``output`` selects the score:

    * ``"prediction"``: the predicted value or class. If the pipeline maps class indices back to
      labels and all labels are numeric, the label is used.
    * ``"confidence"``: the probability of the most likely class.
    * An integer: the probability of the class with that index.
    * Any other string: the numeric column with that name.
    * None: the probability of class 1 for a binary classifier, otherwise the prediction.

    Missing input columns and unsupported outputs are rejected when the plan is built, before
    execution. Input columns are preserved, even if the model has intermediate columns with the
    same names.

    A row that a stage would fail on or skip gets a null score; see :mod:`scoredesk.models.guards`.
    If such rows are possible and ``fault`` is set, a column with that name holds the reason.
    """
    stages = _get_servable_stages(model)

    def score(df: DataFrame) -> DataFrame:
        df = df.drop("score")
        input_col = unique_column_name("_input", df)
        error_col = unique_column_name("_fault", df)
        input_df = df.withColumn(input_col, F.struct("*")).drop(
            *_get_output_columns(stages)
        )
        try:
            scored = transform_with_guards(stages, input_df, error_col)
        except (AnalysisException, IllegalArgumentException) as error:
            raise ValueError(
                f"the model can't score rows with the columns {df.columns}"
            ) from error
        raw_score = _resolve_output(stages, scored, output)
        if error_col not in scored.columns:
            return scored.select(f"{input_col}.*", raw_score.alias("score"))
        valid_score = F.when(F.isnull(error_col), raw_score).alias("score")
        extra_cols = [F.col(error_col).alias(fault)] if fault else []
        return scored.select(f"{input_col}.*", valid_score, *extra_cols)

    return score


def _get_servable_stages(model: Transformer | str) -> list[Transformer]:
    """Return the model's stages in order, with training summaries removed.

    A newly fitted model references its training data, and through it the SparkSession. The session
    would be serialized with every task, which fails once it has observed a metric. Saving and
    reloading the stage drops that reference.
    """
    spark = SparkSession.active()
    if isinstance(model, str):
        return list(
            _flatten_stages(DefaultParamsReader.loadParamsInstance(model, spark))
        )
    stages = list(_flatten_stages(model))
    for index, stage in enumerate(stages):
        if any(
            getattr(m, "hasSummary", False) for m in getattr(stage, "models", [stage])
        ):
            stage.save(path := new_folder_path(spark, "served-stage"))
            stages[index] = stage.load(path)
    return stages


def _flatten_stages(model: Transformer) -> Iterator[Transformer]:
    if isinstance(model, PipelineModel):
        for stage in model.stages:
            yield from _flatten_stages(stage)
    elif isinstance(model, (CrossValidatorModel, TrainValidationSplitModel)):
        yield from _flatten_stages(model.bestModel)
    else:
        yield model


def _get_column_name(stage: Transformer, param: str) -> str:
    """Return the column name set by a stage's param, or an empty string if there is none."""
    return next(iter(column_names(stage, param)), "")


def _get_output_columns(stages: Sequence[Transformer]) -> set[str]:
    params = ("outputCol", "predictionCol", "probabilityCol", "rawPredictionCol")
    return {
        name
        for stage in stages
        for param in params
        for name in column_names(stage, param)
    }


def _resolve_output(
    stages: Sequence[Transformer], scored: DataFrame, output: str | int | None
) -> Column:
    """Resolve ``output`` to a column, using the column names of the last predictor stage."""
    predictor = next(
        (s for s in reversed(stages) if _get_column_name(s, "predictionCol")), None
    )
    probability_col = _get_column_name(predictor, "probabilityCol") if predictor else ""
    n_classes = getattr(predictor, "numClasses", 0) if probability_col else 0
    if output is None:
        output = 1 if n_classes == 2 else PREDICTION
    if output == CONFIDENCE or isinstance(output, int):
        if not n_classes or (output != CONFIDENCE and output not in range(n_classes)):
            raise ValueError(
                f"the model has probabilities of {n_classes} classes, so no {output!r}"
            )
        probabilities = vector_to_array(scored[probability_col])
        return (
            F.array_max(probabilities)
            if output == CONFIDENCE
            else probabilities[output]
        )
    if output == PREDICTION and predictor:
        return _predicted_label(
            stages, scored, _get_column_name(predictor, "predictionCol")
        )
    numeric_cols = [
        f.name
        for f in scored.schema
        if isinstance(f.dataType, (NumericType, BooleanType))
    ]
    if output not in numeric_cols:
        raise ValueError(
            f"the model has no numeric output {output!r}, only {numeric_cols}"
        )
    return scored[output]


def _predicted_label(
    stages: Sequence[Transformer], scored: DataFrame, prediction_col: str
) -> Column:
    for stage in stages:
        if isinstance(stage, IndexToString) and stage.getInputCol() == prediction_col:
            labels = F.lit(stage.getLabels() if stage.isDefined("labels") else [""])
            all_numeric = F.forall(
                labels, lambda label: label.try_cast("double").isNotNull()
            )
            label = scored[stage.getOutputCol()].try_cast("double")
            return F.when(all_numeric, label).otherwise(scored[prediction_col])
    return scored[prediction_col]
