"""Ingestion jobs: call validation, request metadata and admission control."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoredesk.functions.clock import MINUTE, time_bucket_start
from scoredesk.functions.lifecycle import OK, REJECTED
from scoredesk.operators.admission import (
    QUEUE_CAPACITY,
    admit_up_to_capacity,
    admit_per_window,
)
from scoredesk.operators.intake import (
    ACCEPTED,
    parse_schema_fields,
    deduplicate_calls,
    calls_to_requests,
    validate_calls,
    with_declared_fields,
)
from scoredesk.operators.scoring import score_admitted
from scoredesk.plans.workspace import (
    materialize,
    new_folder_path,
    write_and_read,
    write_and_read_splits,
)
from scoredesk.sources.schemas import (
    ALL_FEATURES_JSON,
    TEXT_FEATURES_JSON,
    parse_feature_schema,
)
from scoredesk.sources.tables import BATCH_BYTES, read_table, read_tables, stream_table
from scoredesk.streaming.admission import AdmissionStream
from scoredesk.streaming.backlog import resolve_watermark_policy
from scoredesk.streaming.runner import StreamConfig


def call_intake_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw JSON calls into a ``requests`` table, routing invalid calls to ``quarantine``.

    Both tables share a schema and are written in one pass; only invalid calls keep their payload.
    Returns the verdict for every call, plus the stored features, id and time for accepted calls.
    """
    output_path = output_dir or new_folder_path(spark, "intake")
    calls, schemas = read_tables(spark, data_dir, "raw_calls", "feature_schemas")
    request_cols = [
        *parse_feature_schema(ALL_FEATURES_JSON).names,
        "request_id",
        "submitted_at",
        "timeout_ms",
    ]
    audit_cols = ["verdict", "schema_id", "payload", "received_at"]
    is_valid = F.col("verdict") == ACCEPTED
    # Null out the payload of valid calls before deduplicating to reduce shuffle size.
    validated = validate_calls(with_declared_fields(calls, schemas))
    deduped = deduplicate_calls(
        validated.withColumn("payload", F.when(~is_valid, F.col("payload")))
    )
    output_df = calls_to_requests(deduped).select(
        *request_cols, "call_id", "caller_id", "run_id", *audit_cols
    )
    target_table = F.when(is_valid, "requests").otherwise("quarantine")
    requests, quarantine = write_and_read_splits(
        output_df, output_path, target_table, ["requests", "quarantine"]
    )
    return requests.select(
        "call_id", F.lit(ACCEPTED).alias("verdict"), *request_cols
    ).unionByName(quarantine.select("call_id", "verdict"), allowMissingColumns=True)


def call_round_trip_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    capacity: int = QUEUE_CAPACITY,
) -> DataFrame:
    """Process a call log end to end: build, admit and score requests, then respond to each call.

    Each process admits up to ``capacity`` valid calls per minute. Writes the ``requests``,
    ``replies`` and ``counters`` tables. Returns every call as ``ok``, ``rejected`` or ``invalid``.
    """
    output_path = output_dir or new_folder_path(spark, "round-trip")
    calls = deduplicate_calls(read_table(spark, data_dir, "raw_calls"))
    with_schema = calls.withColumn(
        "declared", parse_schema_fields(F.lit(TEXT_FEATURES_JSON))
    )
    is_valid = F.col("verdict") == ACCEPTED
    validated = materialize(
        validate_calls(with_schema, TEXT_FEATURES_JSON).drop("payload"), "calls"
    )
    valid_requests = calls_to_requests(validated.filter(is_valid)).select(
        "foo",
        "request_id",
        "submitted_at",
        "call_id",
        "caller_id",
        "run_id",
        time_bucket_start("submitted_at", MINUTE).alias("minute"),
    )
    decisions = admit_up_to_capacity(
        valid_requests, ["run_id", "minute"], ["submitted_at", "call_id"], capacity
    )
    requests = write_and_read(
        decisions.withColumnRenamed("accepted", "admitted"), f"{output_path}/requests"
    )
    replies = write_and_read(score_admitted(requests), f"{output_path}/replies")
    counters = [
        F.count("*").alias("requests"),
        F.count_if(~F.col("admitted")).alias("rejected"),
    ]
    write_and_read(requests.groupBy("run_id").agg(*counters), f"{output_path}/counters")

    status = F.when(F.col("admitted"), OK).otherwise(REJECTED)
    responses = requests.join(replies, "request_id", "left").select(
        "call_id", "caller_id", "request_id", status.alias("status"), "result"
    )
    invalid = validated.filter(~is_valid).select(
        "call_id", "caller_id", F.lit("invalid").alias("status")
    )
    return responses.unionByName(invalid, allowMissingColumns=True)


def request_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each call a deterministic UUID, a submission time and a timeout (0 for none)."""
    requests = calls_to_requests(
        deduplicate_calls(read_table(spark, data_dir, "raw_calls"))
    )
    return requests.select("call_id", "request_id", "submitted_at", "timeout_ms")


def admission_cap(
    spark: SparkSession, data_dir: str, capacity: int = QUEUE_CAPACITY
) -> DataFrame:
    """Accept the first ``capacity`` requests submitted to each process in each minute.

    Rejected requests remain in the output. Admission decisions recorded in the log are ignored.
    """
    return admit_per_window(read_table(spark, data_dir, "requests"), capacity)


def stream_admission_cap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    capacity: int = QUEUE_CAPACITY,
    retention: str | None = None,
    hold_seconds: float | None = None,
    trigger_interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Admit requests as they arrive, up to ``capacity`` per process and submission minute.

    Requests are processed in ``logged_at`` order, and admission decisions are final.
    Use ``AdmissionStream.start`` to start the same query and get its handle.
    """
    output_path = output_dir or new_folder_path(spark, "admission")
    hold_us, until = resolve_watermark_policy(
        read_table(spark, data_dir, "requests"), hold_seconds
    )
    job = AdmissionStream(
        spark, output_path, capacity, retention=retention, hold_us=hold_us
    )
    requests = stream_table(spark, data_dir, "requests", job.COLUMNS, batch_bytes)
    config = StreamConfig(f"admission {output_path}", trigger_interval=trigger_interval)
    return job.run(requests, config=config, until=until).decisions()
