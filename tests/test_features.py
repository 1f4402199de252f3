"""Tests for resolving features by name, including nested fields, and validating their schema."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import ArrayType, FloatType, MapType, StringType, StructType

from scoredesk.operators.features import (
    needs_validation,
    project_features,
    validate_features,
)
from scoredesk.streaming.serving import ServingStream, start_serving
from tests.compare import assert_same_rows, to_tuples
from tests.made_up import request

PAIR_TYPE = "struct<a: double, b: string>"
REORDERED_STRUCT_EXPR = "named_struct('b', 1, 'extra', 0, 'A', 2)"


def ddl_to_schema_json(ddl: str) -> str:
    return StructType.fromDDL(ddl).json()


def test_projection_resolves_reordered_nested_fields_by_name(spark):
    df = spark.sql(
        f"""SELECT 7 AS id, map('k', {REORDERED_STRUCT_EXPR}) AS m, array({REORDERED_STRUCT_EXPR}, NULL) AS l,
        named_struct('y', 3, 'x', {REORDERED_STRUCT_EXPR}) AS `s.t`, NULL AS nothing"""
    )
    ddl = f"`s.t` struct<x: {PAIR_TYPE}>, l array<{PAIR_TYPE}>, m map<string, {PAIR_TYPE}>, nothing {PAIR_TYPE}"
    projected = project_features(df, ddl_to_schema_json(ddl), keep=["id"])
    pair = {"a": 2.0, "b": "1"}
    assert to_tuples(projected) == [({"x": pair}, [pair, None], [("k", pair)], None, 7)]
    assert projected.dtypes == spark.createDataFrame([], f"{ddl}, id int").dtypes


def test_validation_errors_include_field_path(spark):
    feature_schema = (
        StructType.fromDDL("n tinyint NOT NULL, s struct<a: int NOT NULL>")
        .add("v", ArrayType(FloatType(), containsNull=False))
        .add("m", MapType(StringType(), FloatType(), valueContainsNull=False))
    )
    cases = [
        ("1", (1,), [1.0], {"k": 1.0}, None),
        ("1", None, None, None, None),
        (None, (None,), [], {}, "n is null"),
        ("300", None, [], {}, "n is no tinyint"),
        ("1", (None,), [], {}, "s.a is null"),
        ("1", None, [1.0, None], {}, "v[] is null"),
        ("1", None, [], {"k": None}, "m[] is null"),
    ]
    input_schema = "n string, s struct<a: int>, v array<float>, m map<string, float>, expected string"
    validated = validate_features(
        spark.createDataFrame(cases, input_schema), feature_schema, ["expected"]
    )
    assert_same_rows(
        validated.select("fault", "expected"), [(case[-1],) * 2 for case in cases]
    )


def test_lossy_cast_fails_validation(spark):
    infinity = float("inf")
    cases = [
        (2.0, 0.5),
        (2.5, 0.5),
        (1e19, 0.5),
        (-3.0, 1e300),
        (0.0, -infinity),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "n double, x double")
    expected = [
        (2, 0.5, None),
        (None, 0.5, "n is no bigint"),
        (None, 0.5, "n is no bigint"),
        (-3, None, "x is no float"),
        (0, -infinity, None),
        (None, None, None),
    ]
    assert_same_rows(
        validate_features(df, ddl_to_schema_json("n bigint, x float")), expected
    )


def test_feature_named_fault_does_not_collide_with_error_column(spark, inbox):
    inbox.deliver(
        requests=[request("sound", channel="web"), request("blank", channel=None)]
    )
    requests = inbox.streams(spark)[0].withColumnRenamed("channel", "fault")
    feature_schema = ddl_to_schema_json("foo string, fault string NOT NULL")
    start_serving(requests, inbox.output, feature_schema).awaitTermination()
    job = ServingStream(spark, inbox.output)
    assert to_tuples(job.replies().select("request_id")) == [("sound",)]
    assert to_tuples(job.faulty().select("request_id", "fault")) == [
        ("blank", "fault is null")
    ]


def test_projection_raises_on_null_in_required_feature(spark):
    df = spark.sql("VALUES (1), (NULL) AS (n)")
    feature_schema = ddl_to_schema_json("n int NOT NULL")
    assert needs_validation(df, feature_schema) and not needs_validation(
        df, ddl_to_schema_json("n int")
    )
    with pytest.raises(PySparkException, match="breaks the declaration: n is null"):
        project_features(df, feature_schema).count()
    assert to_tuples(project_features(df.dropna(), feature_schema)) == [(1,)]


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        ("s struct<a: int, c: int>", "missing from the input: s.c"),
        ("s string", "declared as string but comes as struct"),
        ("s struct<b: array<int>>", "s.b is declared as array<int>"),
        ("m map<int, int>", "keys of m"),
    ],
)
def test_incompatible_schema_fails_fast(spark, columns, message):
    with pytest.raises(ValueError, match=message):
        project_features(
            spark.sql(f"SELECT {REORDERED_STRUCT_EXPR} AS s, map('k', 1) AS m"),
            ddl_to_schema_json(columns),
        )


def test_invalid_request_is_quarantined_and_serving_continues(spark, inbox):
    rejected = request("refused", foo=None, admitted=False)
    inbox.deliver(requests=[request("sound"), request("blank", foo=None), rejected] * 2)
    requests = inbox.streams(spark)[0]
    start_serving(
        requests, inbox.output, ddl_to_schema_json("foo string NOT NULL")
    ).awaitTermination()
    job = ServingStream(spark, inbox.output)
    assert to_tuples(job.replies().select("request_id", "result")) == [("sound", 10.0)]
    assert to_tuples(job.faulty().select("request_id", "fault")) == [
        ("blank", "foo is null")
    ]
