"""Traffic reports: repeated and frequent feature values, and payload field profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoredesk.functions import payload
from scoredesk.functions.clock import MINUTE, elapsed_us, time_bucket_index, utc_day
from scoredesk.functions.text import text_key
from scoredesk.operators.intake import (
    deduplicate_calls,
    with_declared_fields,
    with_payload_members,
)
from scoredesk.operators.matching import deduplicate_requests


def repeated_feature_savings(
    requests: DataFrame, lookback_us: int = 10 * MINUTE
) -> DataFrame:
    """Count requests whose text the model already received within ``lookback_us``, per model and day.

    The bucket width equals the lookback, so within a bucket every request for a text after the
    first is a repeat. Only the first must be compared with the previous bucket, so the window
    sorts one row per bucket even for a hot key.
    """
    text_requests = requests.filter(
        F.col("admitted") & F.col("foo").isNotNull()
    ).select("request_id", "model_name", "submitted_at", text_key("foo").alias("text"))
    bucket_stats = (
        deduplicate_requests(text_requests)
        .groupBy(
            "model_name",
            "text",
            utc_day("submitted_at").alias("day"),
            time_bucket_index("submitted_at", lookback_us),
        )
        .agg(
            F.count("*").alias("requests"),
            F.min("submitted_at").alias("first_at"),
            F.max("submitted_at").alias("last_at"),
        )
    )
    last_seen = F.lag("last_at").over(
        Window.partitionBy("model_name", "text").orderBy("first_at")
    )
    non_repeat_count = F.when(
        elapsed_us(last_seen, "first_at") <= lookback_us, 0
    ).otherwise(1)
    return (
        bucket_stats.withColumn("repeats", F.col("requests") - non_repeat_count)
        .groupBy("model_name", "day")
        .agg(F.sum("requests").alias("requests"), F.sum("repeats").alias("repeats"))
        .withColumn("repeat_share", F.col("repeats") / F.col("requests"))
    )


def frequent_feature_values(requests: DataFrame, one_in: int = 200) -> DataFrame:
    """Return exact counts of texts found in at least 1/``one_in`` of requests with non-null text.

    Counts are grouped by a fixed-size key. A second scan retrieves the few qualifying texts,
    which avoids shuffling long strings for the count.
    """
    texts = requests.filter(F.col("foo").isNotNull()).withColumn(
        "text", text_key("foo")
    )
    counts = (
        deduplicate_requests(texts).groupBy("text").agg(F.count("*").alias("estimate"))
    )
    total = counts.select(F.sum("estimate")).scalar()
    # At most one_in texts can meet the threshold, which bounds the broadcast size.
    heavy_hitters = F.broadcast(counts.filter(F.col("estimate") * one_in >= total))
    return texts.join(heavy_hitters, "text").select("foo", "estimate").distinct()


def payload_field_profile(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """Profile top-level payload fields by JSON type and flag those declared in the schema."""
    members = F.col("members")

    def describe_field(name: Column) -> Column:
        json_type = payload.json_type(payload.get_member(members, name))
        return F.struct(name.alias("field"), json_type.alias("json_type"))

    call_fields = with_payload_members(calls).select(
        "call_id",
        "schema_id",
        "received_at",
        F.transform(payload.get_member_names(members), describe_field).alias("shape"),
    )
    profile = (
        deduplicate_calls(call_fields)
        .select("schema_id", "received_at", F.inline("shape"))
        .groupBy("schema_id", "field", "json_type")
        .agg(
            F.count("*").alias("calls"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    is_declared = F.coalesce(
        F.array_contains("declared.name", F.col("field")), F.lit(False)
    )
    return with_declared_fields(profile, schemas).select(
        "schema_id",
        "field",
        "json_type",
        is_declared.alias("declared"),
        "calls",
        "first_seen",
        "last_seen",
    )
