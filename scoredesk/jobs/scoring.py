"""Jobs that score requests and deliver the replies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoredesk.functions import lifecycle
from scoredesk.functions.clock import utc_day
from scoredesk.operators.backfill import ScoreTable
from scoredesk.operators.envelope import (
    project_replies,
    with_request_metadata,
    with_latency,
)
from scoredesk.operators.features import project_features, validate_features
from scoredesk.operators.matching import deduplicate_requests, with_first_reply
from scoredesk.operators.replay import ReplyStore
from scoredesk.operators.scoring import (
    score_admitted,
    score_by_length,
    distribute_to_readers,
)
from scoredesk.plans.joins import lookup_join
from scoredesk.plans.workspace import new_folder_path
from scoredesk.sources.files import move, qualify_path
from scoredesk.sources.portions import split_into_files, split_at_time_midpoint
from scoredesk.sources.schemas import (
    ALL_FEATURES_JSON,
    PROCESS_FEATURES_JSON,
    TABLE_SCHEMAS,
    TEXT_FEATURES_JSON,
    build_request_schema,
)
from scoredesk.sources.tables import (
    read_logs,
    read_table,
    read_tables,
    stream_files,
    stream_requests,
    stream_table,
    table_path,
)
from scoredesk.streaming.archive import ReplyArchive
from scoredesk.streaming.delivery import read_epochs, read_received, start_delivery
from scoredesk.streaming.progress import ProgressLog
from scoredesk.streaming.receivers import EpochFolder, FolderReceiver
from scoredesk.streaming.runner import StreamConfig
from scoredesk.streaming.scoring import RolloverStream, ScoringStream, drain_to_files
from scoredesk.streaming.serving import InstrumentedStream, start_serving


def length_scoring_stream_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    query_name: str = "length-scoring",
    parallelism: int | None = None,
    trigger_interval: str | None = None,
    options: Mapping[str, str] | None = None,
    retention: str | None = None,
    features: str = TEXT_FEATURES_JSON,
) -> DataFrame:
    """Score the request stream by text length, and write one reply per admitted request.

    This is the main job. ``result`` is the text length in code points, or 0 for null text.
    Duplicate requests are dropped however late they arrive. With a ``trigger_interval`` the job
    runs until stopped; ``start_serving`` starts the same stream without blocking. ``parallelism``
    and ``retention`` can be changed between runs on the same ``output_dir``.
    """
    config = StreamConfig(query_name, parallelism, trigger_interval, options or {})
    requests = stream_requests(spark, table_path(data_dir, "requests"), features)
    folder = output_dir or new_folder_path(spark, "length-scoring")
    start_serving(
        requests, folder, features, None, config, retention
    ).awaitTermination()
    return ScoringStream(spark, folder).replies()


def metered_serving_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve the requests as new calls, then compute status and latency from the job's own logs.

    All times are measured in this run, so they show which timeouts micro-batches can meet. Replies
    that missed their deadline still include their result.
    """
    job = InstrumentedStream(spark, output_dir or new_folder_path(spark, "metered"))
    columns = ["request_id", "foo", "admitted", "timeout_ms"]
    job.run(stream_table(spark, data_dir, "requests", columns)).settle()
    return with_latency(with_first_reply(*job.logs())).select(
        *(
            "request_id",
            "admitted",
            "timeout_ms",
            "submitted_at",
            "replied_at",
            "result",
        ),
        "latency_us",
        lifecycle.status().alias("status"),
    )


def serving_progress_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Run the scorer with a listener that logs per-batch row counts, duration and state metrics.

    The history covers all runs on ``output_dir``, and shows whether the scorer keeps up.
    """
    folder = output_dir or new_folder_path(spark, "serving-progress")
    query_name = f"scoring {folder}"
    with ProgressLog(spark, f"{folder}/progress", query_name) as log:
        length_scoring_stream_job(
            spark, data_dir, folder, query_name, None, trigger_interval
        )
    traffic_cols = (
        F.col("observed")[f"traffic.{metric}"].alias(metric)
        for metric in ("rows", "rejected")
    )
    return log.read().select(
        "batch_id", "started_at", "duration_ms", *traffic_cols, "state_updates"
    )


def reply_archive_compaction_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 10
) -> DataFrame:
    """Simulate a long-running archive by streaming replies into daily files and compacting twice.

    The log is ingested in at least ``batches`` micro-batches, and the table is compacted halfway
    and at the end. Returns the table with each row's file name.
    """
    folder = output_dir or new_folder_path(spark, "archive")
    archive = ReplyArchive(spark, f"{folder}/archive")
    input_dir = f"{folder}/inbox"
    files = split_into_files(
        read_table(spark, data_dir, "replies"), f"{folder}/portions", batches
    )
    files_per_batch = str(max(len(files) // batches, 1))
    for file_group in (files[: len(files) // 2], files[len(files) // 2 :]):
        for file in file_group:
            move(spark, file, f"{input_dir}/{file.rpartition('/')[2]}")
        if file_group:
            archive.run(
                stream_files(
                    spark,
                    input_dir,
                    TABLE_SCHEMAS["replies"],
                    maxFilesPerTrigger=files_per_batch,
                )
            )
            archive.compact()
    return archive.table.read().withColumn("file_name", F.input_file_name())


def scoring_restart_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restart the scorer halfway through the log to demonstrate recovery without data loss.

    Returns the full reply table, with ``start_no`` (1 or 2) marking the run that wrote each row.
    """
    folder = output_dir or new_folder_path(spark, "restart")
    input_dir = f"{folder}/inbox"
    first_half, second_half = split_at_time_midpoint(
        read_table(spark, data_dir, "requests")
    )
    job = ScoringStream(spark, f"{folder}/scorer")

    first_half.select(build_request_schema().names).write.parquet(input_dir)
    initial_config = StreamConfig(
        "scoring-before-restart", trigger_interval="0 seconds"
    )
    query = job.start(stream_requests(spark, input_dir), config=initial_config)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    last_batch_before_restart = max(job.table.batch_ids(), default=-1)

    second_half.select(build_request_schema().names).write.mode("append").parquet(
        input_dir
    )
    job.run(
        stream_requests(spark, input_dir), config=StreamConfig("scoring-after-restart")
    )
    start_no = F.when(F.col("batch_id") <= last_batch_before_restart, 1).otherwise(2)
    return (
        job.table.read().withColumn("start_no", start_no).drop("batch_id", "replied_at")
    )


def reply_callback_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deliver each scored row to a file-based receiver, and return the received rows.

    Delivery is at least once; ``deliveries`` is the delivery count for each request.
    """
    folder = output_dir or new_folder_path(spark, "callback")
    receiver_path = qualify_path(spark, f"{folder}/received")
    requests = stream_requests(spark, table_path(data_dir, "requests"))
    config = StreamConfig("reply-callback")
    query = start_delivery(
        requests, FolderReceiver(receiver_path), f"{folder}/checkpoint", config
    )
    query.awaitTermination()
    return read_received(spark, receiver_path)


def reply_epoch_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deliver replies to a receiver exactly once in atomic batches, and return the received rows.

    A batch is committed only when all its tasks succeed, so failures expose no partial output.
    """
    folder = output_dir or new_folder_path(spark, "epochs")
    receiver_path = qualify_path(spark, f"{folder}/received")
    requests = stream_requests(spark, table_path(data_dir, "requests"))
    start_serving(
        requests, folder, receiver=EpochFolder(receiver_path)
    ).awaitTermination()
    return read_epochs(spark, receiver_path)


def stream_model_rollover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention: str | None = None,
) -> DataFrame:
    """Score the request stream with the model version active at each request's submission.

    Late-arriving rows use the version for their event time, and new versions are picked up between
    batches. ``version_id`` and ``score`` are null if a request predates its model's first version.
    """
    load_versions = partial(read_table, spark, data_dir, "model_versions")
    folder = output_dir or new_folder_path(spark, "rollover")
    job = RolloverStream(spark, folder, load_versions, retention=retention)
    return job.run(stream_table(spark, data_dir, "requests", job.COLUMNS)).replies()


def daily_score_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[date | str] | None = None,
    as_of: datetime | str = "2025-03-10",
    redo_last_day: bool = True,
) -> DataFrame:
    """Rescore stored requests into a day-partitioned table, using the versions active at ``as_of``.

    Overwrites only the partitions in ``days``, or all if it is None. By default, a full backfill
    then reprocesses its last day from a fresh scan, as that day's rows may still have been
    arriving.
    """
    table = ScoreTable(
        spark, f"{output_dir or new_folder_path(spark, 'backfill')}/scores"
    )
    requests, versions = read_tables(spark, data_dir, "requests", "model_versions")
    table.backfill(requests, versions, as_of, days)
    if days is None and redo_last_day:
        last_day = (
            requests.filter("admitted").agg(utc_day(F.max("submitted_at"))).first()[0]
        )
        if last_day is not None:
            table.backfill(
                read_table(spark, data_dir, "requests"), versions, as_of, [last_day]
            )
    return table.read()


def lost_request_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the admitted requests that never got a reply, and merge them into the reply table.

    ``origin`` distinguishes logged replies from replayed ones. Logged replies are never
    overwritten, and the replay is idempotent.
    """
    requests, replies = read_logs(spark, data_dir)
    table = ReplyStore(
        spark, f"{output_dir or new_folder_path(spark, 'replay')}/replies"
    )
    table.seed(replies)
    table.replay(requests)
    return table.replies()


def source_partitioning(
    spark: SparkSession, data_dir: str, readers: int | None = 8
) -> DataFrame:
    """Partition the admitted requests evenly across ``readers`` (one per core if None).

    Each request goes to exactly one reader; ``reader_no`` is its actual partition id.
    """
    admitted = deduplicate_requests(
        read_table(spark, data_dir, "requests").filter("admitted")
    )
    return distribute_to_readers(admitted.select("request_id", "submitted_at"), readers)


def document_length_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-score stored documents with the same length scorer as the streaming job.

    Null text yields a null ``foo_length`` and a result of 0.
    """
    scored = score_by_length(
        _documents_to_requests(read_table(spark, data_dir, "documents"))
    )
    return project_replies(scored, keep=["score"]).select(
        "request_id", F.col("score").alias("foo_length"), "result"
    )


def document_scoring_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the scoring stream over documents. Any source works once request metadata is added."""
    requests = _documents_to_requests(stream_table(spark, data_dir, "documents"))
    job = ScoringStream(spark, output_dir or new_folder_path(spark, "document-scoring"))
    return (
        job.run(requests.withColumn("admitted", F.lit(True)))
        .replies()
        .drop("submitted_at")
    )


def request_stream_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the scorer's input stream: declared features, id, submit time and admission flag."""
    requests = stream_requests(
        spark, table_path(data_dir, "requests"), ALL_FEATURES_JSON
    )
    return drain_to_files(
        requests, output_dir or new_folder_path(spark, "scan"), "request-scan"
    )


def reply_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a reply for every admitted row in a stateless stream, without deduplication."""
    replies = score_admitted(stream_requests(spark, table_path(data_dir, "requests")))
    return drain_to_files(
        replies, output_dir or new_folder_path(spark, "sink"), "reply-sink"
    )


def feature_projection(
    spark: SparkSession, data_dir: str, features: str = ALL_FEATURES_JSON
) -> DataFrame:
    """Project each request onto the features declared in a JSON schema, followed by its id."""
    requests = deduplicate_requests(read_table(spark, data_dir, "requests"))
    return project_features(requests, features, keep=["request_id"])


def feature_screening(
    spark: SparkSession, data_dir: str, features: str = PROCESS_FEATURES_JSON
) -> DataFrame:
    """Validate logged requests against a feature schema, reporting violations in ``fault``.

    Each request is enriched with its row from ``runs`` as the nested feature ``process``. Use this
    before deployment to preview which requests a scorer with that schema would quarantine.
    """
    requests, runs = read_tables(spark, data_dir, "requests", "runs")
    processes = runs.select("run_id", F.struct("*").alias("process"))
    enriched = lookup_join(
        deduplicate_requests(requests), processes, ["run_id"], "left", requests
    )
    validated = validate_features(enriched, features, keep=["request_id"])
    return validated.select("request_id", *validated.drop("request_id").columns)


def string_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's text length in Unicode code points, or null if the text is null."""
    with_length = score_by_length(
        read_table(spark, data_dir, "requests"), output="foo_length"
    )
    return deduplicate_requests(with_length).select("request_id", "foo_length")


def reply_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-score stored requests and project them to replies, one per admitted request."""
    return deduplicate_requests(score_admitted(read_table(spark, data_dir, "requests")))


def _documents_to_requests(documents: DataFrame) -> DataFrame:
    return with_request_metadata(
        documents.withColumnRenamed("text", "foo"), request_id=F.col("doc_id")
    )
