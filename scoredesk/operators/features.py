"""Conform batch and streaming DataFrames to a feature schema.

Spark casts structs by position and never checks nullability. This module matches fields by name at
every nesting level, drops undeclared fields, and validates every value against the schema.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FloatType,
    FractionalType,
    IntegralType,
    MapType,
    NullType,
    StructField,
    StructType,
)

from scoredesk.plans.joins import unique_column_name
from scoredesk.sources.schemas import TEXT_FEATURES_JSON, parse_feature_schema

_NESTED_TYPES = (StructType, ArrayType, MapType)
_ColumnFn = Callable[[Column], Column]


class _Converter(NamedTuple):
    """A conversion to a target type, plus checks that each return an error message or null."""

    convert: _ColumnFn
    checks: list[_ColumnFn]

    def fault(self, value: Column) -> Column:
        return F.coalesce(
            *(check(value) for check in self.checks), F.lit(None).cast("string")
        )


def validate_features(
    df: DataFrame,
    features: str | StructType = TEXT_FEATURES_JSON,
    keep: Sequence[str] = (),
    error_col: str = "fault",
) -> DataFrame:
    """Select the features in their schema order and types, then ``keep``, then ``error_col``.

    The error is null for valid rows. Otherwise it describes the first invalid value, such as
    ``options[].name is null`` or ``amount is no double``. A value that cannot be cast becomes null,
    as does one that the cast would truncate or overflow: 2.5 to an integer, or 1e300 to a float.
    An incompatible input schema raises ``ValueError`` before execution.
    """
    schema = parse_feature_schema(features)
    row = F.struct(df["*"])
    converter = _build_struct_converter(df.schema, schema, "")
    feature_cols = (converter.convert(row)[name].alias(name) for name in schema.names)
    return df.select(*feature_cols, *keep, converter.fault(row).alias(error_col))


def project_features(
    df: DataFrame,
    features: str | StructType = TEXT_FEATURES_JSON,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the declared features, then ``keep``. An invalid row fails the job that reads it."""
    error_col = unique_column_name("fault", df)
    validated = validate_features(df, features, keep, error_col)
    raise_expr = F.raise_error(
        F.concat(F.lit("a row breaks the declaration: "), F.col(error_col))
    )
    return validated.filter(
        F.when(F.isnull(error_col), True).otherwise(raise_expr)
    ).drop(error_col)


def needs_validation(df: DataFrame, features: str | StructType) -> bool:
    """Return whether a row with the schema of ``df`` could violate the feature schema."""
    return bool(
        _build_struct_converter(df.schema, parse_feature_schema(features), "").checks
    )


def _build_converter(
    source: DataType, target: DataType, nullable: bool, path: str
) -> _Converter:
    if isinstance(source, NullType):
        inner = _Converter(lambda value: value.cast(target), [])
    elif not isinstance(source, _NESTED_TYPES) and not isinstance(
        target, _NESTED_TYPES
    ):
        inner = _build_scalar_converter(source, target, path)
    elif type(source) is not type(target):
        mismatch = f"{target.simpleString()} but comes as {source.simpleString()}"
        raise ValueError(f"the feature {path} is declared as {mismatch}")
    elif isinstance(target, StructType):
        inner = _build_struct_converter(source, target, f"{path}.")
    elif isinstance(target, ArrayType):
        inner = _build_array_converter(source, target, path)
    else:
        inner = _build_map_converter(source, target, path)

    def check(value: Column) -> Column:
        null_error = F.lit(None if nullable else f"{path} is null")
        return F.when(value.isNull(), null_error).otherwise(inner.fault(value))

    return _Converter(inner.convert, [check] if inner.checks or not nullable else [])


def _build_scalar_converter(
    source: DataType, target: DataType, path: str
) -> _Converter:
    if source == target:
        return _Converter(lambda value: value, [])

    def convert(value: Column) -> Column:
        converted = value.try_cast(target)
        if isinstance(source, FractionalType) and isinstance(target, IntegralType):
            return F.when(converted == value, converted)
        if isinstance(target, FloatType):
            overflows = (F.abs(converted) == float("inf")) & (
                converted != value.try_cast("double")
            )
            return F.when(~overflows, converted)
        return converted

    def check(value: Column) -> Column:
        return F.when(convert(value).isNull(), f"{path} is no {target.simpleString()}")

    return _Converter(convert, [check])


def _build_struct_converter(
    source: StructType, target: StructType, prefix: str
) -> _Converter:
    source_fields = {field.name: _resolve_field(source, field.name) for field in target}
    if missing := [
        prefix + name for name, field in source_fields.items() if field is None
    ]:
        raise ValueError(
            f"declared features are missing from the input: {', '.join(missing)}"
        )
    converters = {
        f.name: _build_converter(
            source_fields[f.name].dataType, f.dataType, f.nullable, prefix + f.name
        )
        for f in target
    }

    def convert(value: Column) -> Column:
        fields = (
            c.convert(value[source_fields[n].name]).alias(n)
            for n, c in converters.items()
        )
        return F.when(value.isNotNull(), F.struct(*fields))

    def make_check(name: str) -> _ColumnFn:
        return lambda value: converters[name].fault(value[source_fields[name].name])

    return _Converter(
        convert, [make_check(name) for name, c in converters.items() if c.checks]
    )


def _build_array_converter(
    source: ArrayType, target: ArrayType, path: str
) -> _Converter:
    converter = _build_converter(
        source.elementType, target.elementType, target.containsNull, f"{path}[]"
    )
    checks = (
        [lambda values: _first_error(values, converter)] if converter.checks else []
    )
    return _Converter(lambda values: F.transform(values, converter.convert), checks)


def _build_map_converter(source: MapType, target: MapType, path: str) -> _Converter:
    if source.keyType != target.keyType:
        raise ValueError(
            f"the keys of {path} must come as {target.keyType.simpleString()}"
        )
    converter = _build_converter(
        source.valueType, target.valueType, target.valueContainsNull, f"{path}[]"
    )
    checks = (
        [lambda col: _first_error(F.map_values(col), converter)]
        if converter.checks
        else []
    )
    return _Converter(
        lambda col: F.transform_values(col, lambda _, v: converter.convert(v)), checks
    )


def _first_error(values: Column, converter: _Converter) -> Column:
    return F.get(F.array_compact(F.transform(values, converter.fault)), 0)


def _resolve_field(schema: StructType, name: str) -> StructField | None:
    """Find a field by exact name, then case-insensitively. Return None if missing or ambiguous."""
    exact = [field for field in schema if field.name == name]
    candidates = exact or [
        field for field in schema if field.name.lower() == name.lower()
    ]
    return candidates[0] if len(candidates) == 1 else None
