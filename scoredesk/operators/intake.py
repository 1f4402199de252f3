"""Validate raw JSON calls against their declared feature schemas."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoredesk.functions import payload
from scoredesk.functions.text import uuid5
from scoredesk.operators.envelope import with_request_metadata
from scoredesk.plans.joins import lookup_join
from scoredesk.sources.schemas import ALL_FEATURES_JSON, parse_feature_schema

ACCEPTED = "accepted"

_CALL_NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "urn:scoredesk:call")
_DECLARATION_SCHEMA = (
    "fields array<struct<name: string, type: string, nullable: boolean>>"
)


def deduplicate_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate by ``call_id``, since the gateway can send a call more than once."""
    return calls.dropDuplicates(["call_id"])


def calls_to_requests(calls: DataFrame) -> DataFrame:
    """Convert calls to requests. Ids are UUIDs derived from ``call_id``, stable across reruns."""
    request_id = uuid5(_CALL_NAMESPACE, F.col("call_id"))
    return with_request_metadata(
        calls, request_id, F.col("received_at"), F.col("timeout_ms")
    )


def parse_schema_fields(schema_json: Column) -> Column:
    """Parse the name, type and nullability of each field from a Spark JSON schema."""
    return F.from_json(schema_json, _DECLARATION_SCHEMA)["fields"]


def with_payload_members(calls: DataFrame) -> DataFrame:
    """Add ``members``: the payload's top-level members, null unless it is a single JSON object."""
    parsed = calls.withColumn("members", payload.parse_payload("payload"))
    return parsed.withColumn("members", payload.members(F.col("members")))


def with_declared_fields(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """Add ``declared``: the fields of the call's schema, null if the schema is not registered."""
    registry = schemas.select(
        "schema_id", parse_schema_fields(F.col("schema_json")).alias("declared")
    )
    return lookup_join(calls, registry, ["schema_id"], "left")


def validate_calls(
    calls: DataFrame, features: str | StructType = ALL_FEATURES_JSON
) -> DataFrame:
    """Add a ``verdict`` and the decoded ``features`` to calls that have a ``declared`` column.

    The verdict is the first of ``unknown_schema``, ``malformed``, ``missing_field`` and
    ``wrong_type`` that applies, otherwise ``accepted``. A feature is null unless the call is
    accepted and its schema declares it.
    """
    members = F.col("members")
    declared_fields = F.col("declared")
    sent_fields = F.col("sent")

    def with_value(field: Column) -> Column:
        return field.withField("value", payload.get_member(members, field["name"]))

    verdict = (
        F.when(declared_fields.isNull(), "unknown_schema")
        .when(members.isNull(), "malformed")
        .when(
            F.exists(sent_fields, lambda f: ~f["nullable"] & f["value"].isNull()),
            "missing_field",
        )
        .when(
            F.exists(
                sent_fields,
                lambda f: ~payload.matches_spark_type(f["value"], f["type"]),
            ),
            "wrong_type",
        )
        .otherwise(ACCEPTED)
    )
    decoded_features = {
        field.name: F.when(
            (F.col("verdict") == ACCEPTED)
            & F.array_contains(declared_fields["name"], field.name),
            payload.scalar_text(payload.get_member(members, field.name)).try_cast(
                field.dataType
            ),
        )
        for field in parse_feature_schema(features)
    }
    return (
        with_payload_members(calls)
        .withColumn("sent", F.transform(declared_fields, with_value))
        .withColumn("verdict", verdict)
        .withColumns(decoded_features)
        .drop("members", "declared", "sent")
    )
