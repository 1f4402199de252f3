"""Input table schemas. Declaring them avoids schema inference and catches schema drift."""

from __future__ import annotations

import json

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    IntegerType,
    StringType,
    StructType,
)

# A scorer's default feature schema: one nullable text feature.
TEXT_FEATURES_JSON = StructType().add("foo", StringType()).json()

ALL_FEATURES_JSON = (
    StructType()
    .add("foo", StringType())
    .add("amount", DoubleType())
    .add("tenure_days", IntegerType())
    .add("channel", StringType())
    .json()
)

# A stricter schema, with the scoring process's settings as a nested feature.
PROCESS_FEATURES_JSON = (
    StructType()
    .add("foo", StringType())
    .add("amount", DoubleType(), nullable=False)
    .add("tenure_days", "short")
    .add(
        "process",
        StructType()
        .add(
            "options",
            ArrayType(StructType().add("value", "string").add("name", "string", False)),
        )
        .add("cores", "long"),
        nullable=False,
    )
    .json()
)

VECTOR_FEATURES_JSON = StructType().add("embedding", ArrayType(FloatType())).json()

TABLE_SCHEMAS = {
    "requests": """
        request_id string, foo string, amount double, tenure_days int, channel string,
        caller_id bigint, run_id bigint, model_name string, submitted_at timestamp,
        timeout_ms int, admitted boolean, dequeued_at timestamp, retry_of string,
        logged_at timestamp""",
    "replies": """
        request_id string, result double, submitted_at timestamp, replied_at timestamp,
        run_id bigint, reader_no int, logged_at timestamp""",
    "raw_calls": """
        call_id bigint, caller_id bigint, run_id bigint, schema_id bigint, payload string,
        timeout_ms int, received_at timestamp""",
    "feedback": """
        feedback_id bigint, request_id string, label int, handling_cost double,
        labeled_at timestamp""",
    "runs": """
        run_id bigint, host string, query_name string, cores int, parallelism int,
        trigger_interval string, options array<struct<name: string, value: string>>,
        started_at timestamp, stopped_at timestamp""",
    "feature_schemas": "schema_id bigint, schema_json string",
    "model_versions": """
        version_id bigint, model_name string, deployed_at timestamp, intercept double,
        w_length double, w_amount double, w_tenure double,
        channel_weights array<struct<channel: string, weight: double>>""",
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "labels": "doc_id bigint, quality int",
}


def parse_feature_schema(schema: str | StructType) -> StructType:
    """Parse a JSON feature schema, preserving field order. A ``StructType`` is returned as is."""
    if isinstance(schema, StructType):
        return schema
    return StructType.fromJson(json.loads(schema))


def build_request_schema(features: str | StructType = TEXT_FEATURES_JSON) -> StructType:
    """Build a scorer's input schema: features, request id, submission time and admission flag."""
    return (
        StructType(list(parse_feature_schema(features)))
        .add("request_id", "string", nullable=False)
        .add("submitted_at", "timestamp", nullable=False)
        .add("admitted", "boolean", nullable=False)
    )
