"""Input validation that prevents ML pipelines from failing on invalid rows or dropping them.

Most Spark ML stages raise an error on a null, an unseen category or a vector of the wrong size.
This is fatal for a streaming query, because every restart replays the same row. With
``handleInvalid="skip"`` they drop the row instead, and the caller never gets a reply.

To avoid both, each stage's input constraints are derived from its params and checked just before
it runs. Invalid values are replaced with safe placeholders, and the row is flagged with its first
error. All rows go through the model in a single pass, and the scores of flagged rows are discarded
afterwards. Constraints can't be inferred for a ``SQLTransformer`` or a custom stage, so those must
handle every possible input themselves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import singledispatch
from typing import NamedTuple

from pyspark.ml import Transformer, feature
from pyspark.ml.base import PredictionModel
from pyspark.ml.clustering import BisectingKMeansModel, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

_Checks = list[tuple[Column, str]]


class _InputGuard(NamedTuple):
    """A column's (failure condition, message) checks and a placeholder for invalid values."""

    field: StructField
    checks: _Checks
    stand_in: Column

    def fault(self) -> Column:
        errors = (
            F.when(condition, f"{self.field.name} {message}")
            for condition, message in self.checks
        )
        return F.coalesce(*errors)


def transform_with_guards(
    stages: Sequence[Transformer], rows: DataFrame, error_col: str
) -> DataFrame:
    """Apply the stages to all ``rows``, recording each row's first input error in ``error_col``.

    The column is null for valid rows, and is omitted if no check can fail for this schema.
    """
    generated_vector_cols: set[str] = set()
    for stage in stages:
        for guard in list(_build_guards(stage, rows)):
            if guard.checks and guard.field.name not in generated_vector_cols:
                rows = _apply_guard(guard, rows, error_col)
        rows = stage.transform(rows)
        vector_cols = {
            field.name for field in rows.schema if isinstance(field.dataType, VectorUDT)
        }
        generated_vector_cols |= vector_cols.intersection(
            column_names(stage, "outputCol")
        )
    return rows


def column_names(stage: Transformer, parameter: str) -> list[str]:
    """Return the column names configured by a parameter such as ``inputCol`` or its plural form."""
    if stage.hasParam(f"{parameter}s") and stage.isSet(f"{parameter}s"):
        return list(stage.getOrDefault(f"{parameter}s"))
    has_value = stage.hasParam(parameter) and stage.isDefined(parameter)
    return [name] if has_value and (name := stage.getOrDefault(parameter)) else []


def _apply_guard(guard: _InputGuard, rows: DataFrame, error_col: str) -> DataFrame:
    name, error = guard.field.name, guard.fault()
    first_error = F.coalesce(error_col, error) if error_col in rows.columns else error
    value = F.when(error.isNull(), F.col(name)).otherwise(guard.stand_in)
    rows = rows.withColumns({error_col: first_error, name: value})
    # Later stages read categories and vector sizes from the metadata.
    return (
        rows.withMetadata(name, guard.field.metadata) if guard.field.metadata else rows
    )


@singledispatch
def _build_guards(stage: Transformer, rows: DataFrame) -> Iterator[_InputGuard]:
    """Yield a stage's input guards. By default, require vectors of the fitted size, if known."""
    if (size := _get_fitted_vector_size(stage)) > 0:
        for field in _get_input_fields(stage, rows):
            yield _vector_guard(field, size)


@_build_guards.register
def _text_guards(
    stage: feature.Tokenizer | feature.RegexTokenizer, rows: DataFrame
) -> Iterator[_InputGuard]:
    for field in _get_input_fields(stage, rows):
        yield _InputGuard(field, _null_check(field), F.lit(""))


@_build_guards.register
def _token_array_guards(
    stage: (
        feature.StopWordsRemover
        | feature.NGram
        | feature.HashingTF
        | feature.CountVectorizerModel
        | feature.Word2VecModel
    ),
    rows: DataFrame,
) -> Iterator[_InputGuard]:
    for field in _get_input_fields(stage, rows):
        yield _InputGuard(field, _null_check(field), F.array().cast(field.dataType))


@_build_guards.register
def _label_guards(
    stage: feature.StringIndexerModel, rows: DataFrame
) -> Iterator[_InputGuard]:
    if stage.getHandleInvalid() == "keep":
        return
    for field, labels in zip(_get_input_fields(stage, rows), stage.labelsArray):
        if not labels:
            raise ValueError(
                f"the model knows no value of {field.name}, so it can score nothing"
            )
        is_unseen = ~F.col(field.name).cast("string").isin(*labels)
        checks = [*_null_check(field), (is_unseen, "is unknown to the model")]
        yield _InputGuard(field, checks, F.lit(labels[0]).try_cast(field.dataType))


@_build_guards.register
def _category_guards(
    stage: feature.OneHotEncoderModel, rows: DataFrame
) -> Iterator[_InputGuard]:
    for field, size in zip(_get_input_fields(stage, rows), stage.categorySizes):
        checks = _null_check(field)
        index = F.col(field.name)
        if stage.getHandleInvalid() != "keep":
            checks.append(((index < 0) | (index >= size), "is unknown to the model"))
        yield _InputGuard(field, checks, F.lit(0))


@_build_guards.register
def _bucketizer_guards(
    stage: feature.Bucketizer, rows: DataFrame
) -> Iterator[_InputGuard]:
    all_splits = (
        stage.getSplitsArray() if stage.isSet("inputCols") else [stage.getSplits()]
    )
    for field, splits in zip(_get_input_fields(stage, rows), all_splits):
        value = F.col(field.name).cast("double")
        checks_by_mode = {
            "error": _nan_check(field),
            "skip": _null_check(field) + _nan_check(field),
        }
        out_of_range = ~F.isnan(value) & ~value.between(splits[0], splits[-1])
        checks = [
            *checks_by_mode.get(stage.getHandleInvalid(), []),
            (out_of_range, "is out of range"),
        ]
        yield _InputGuard(field, checks, F.lit(splits[1]).try_cast(field.dataType))


@_build_guards.register
def _size_hint_guards(
    stage: feature.VectorSizeHint, rows: DataFrame
) -> Iterator[_InputGuard]:
    for field in _get_input_fields(stage, rows):
        yield _vector_guard(field, stage.getSize())


@_build_guards.register
def _assembler_guards(
    stage: feature.VectorAssembler, rows: DataFrame
) -> Iterator[_InputGuard]:
    if stage.getHandleInvalid() == "keep":
        return
    for field in _get_input_fields(stage, rows):
        if not isinstance(field.dataType, VectorUDT):
            checks = _null_check(field) + _nan_check(field)
            yield _InputGuard(field, checks, F.lit(0).cast(field.dataType))
        elif size := field.metadata.get("ml_attr", {}).get("num_attrs"):
            yield _vector_guard(field, size)


def _get_fitted_vector_size(stage: Transformer) -> int:
    """Return the vector size a stage was fitted on, or a non-positive value if unknown."""
    match stage:
        case PredictionModel():
            return stage.numFeatures
        case KMeansModel() | BisectingKMeansModel():
            return len(stage.clusterCenters()[0])
        case feature.StandardScalerModel():
            return len(stage.std)
        case feature.MinMaxScalerModel():
            return len(stage.originalMin)
        case feature.MaxAbsScalerModel():
            return len(stage.maxAbs)
        case feature.RobustScalerModel():
            return len(stage.range)
        case feature.PCAModel():
            return stage.pc.numRows
    return 0


def _get_input_fields(stage: Transformer, rows: DataFrame) -> list[StructField]:
    names = column_names(stage, "inputCol") or column_names(stage, "featuresCol")
    return rows.select(names).schema.fields


def _vector_guard(field: StructField, size: int) -> _InputGuard:
    # Only sparse vectors store their size. For dense vectors, use the number of values.
    vector_struct = F.unwrap_udt(field.name)
    size_mismatch = (
        F.coalesce(vector_struct["size"], F.size(vector_struct["values"])) != size
    )
    checks = [*_null_check(field), (size_mismatch, f"is no vector of {size} values")]
    return _InputGuard(field, checks, array_to_vector(F.array_repeat(F.lit(0.0), size)))


def _null_check(field: StructField) -> _Checks:
    return [(F.isnull(field.name), "is null")] if field.nullable else []


def _nan_check(field: StructField) -> _Checks:
    is_floating_point = isinstance(field.dataType, (FloatType, DoubleType))
    return [(F.isnan(field.name), "is not a number")] if is_floating_point else []
