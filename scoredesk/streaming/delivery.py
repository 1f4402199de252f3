"""Streaming sinks that deliver scored rows to a user-supplied receiver."""

from __future__ import annotations

import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoredesk.operators.scoring import Scorer, length_scorer, score_admitted
from scoredesk.sources.files import glob
from scoredesk.streaming import receivers
from scoredesk.streaming.runner import (
    StreamConfig,
    get_batch_partition_count,
    start_stream,
)

REPLY_SCHEMA = "request_id string, result double, submitted_at timestamp"

# Pickle the receivers module by value so the executors don't need the package installed.
cloudpickle.register_pickle_by_value(receivers)


def start_delivery(
    requests: DataFrame,
    receiver: receivers.Receiver,
    checkpoint: str,
    config: StreamConfig,
    scorer: Scorer = length_scorer,
) -> StreamingQuery:
    """Score admitted requests and deliver them to ``receiver`` with at-least-once semantics.

    Each micro-batch is repartitioned to the configured parallelism, with one receiver instance per
    partition. The query is stateless: duplicates and task retries redeliver a request with the same
    values, so the receiver only has to be idempotent on the request id.
    """
    replies = score_admitted(requests, scorer).select(
        "result", "request_id", F.unix_micros("submitted_at").alias("submitted_us")
    )
    spark = requests.sparkSession
    repartitioned = replies.repartition(
        get_batch_partition_count(spark, config.parallelism)
    )
    writer = repartitioned.writeStream.foreach(receivers.ReceiverWriter(receiver))
    return start_stream(spark, writer, checkpoint, config)


def read_received(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``FolderReceiver`` output as one row per request, with a ``deliveries`` count."""
    return (
        spark.read.schema(REPLY_SCHEMA)
        .parquet(*glob(spark, folder))
        .groupBy("request_id")
        .agg(
            F.min("result").alias("result"),
            F.min("submitted_at").alias("submitted_at"),
            F.count("*").alias("deliveries"),
        )
    )


def start_epoch_delivery(
    requests: DataFrame,
    receiver: receivers.EpochReceiver,
    checkpoint: str,
    config: StreamConfig,
    scorer: Scorer = length_scorer,
) -> StreamingQuery:
    """Score admitted requests and deliver them to ``receiver`` with exactly-once semantics.

    Tasks stage their replies as Arrow batches. Spark commits the epoch once all tasks succeed, and
    aborts it otherwise. The query is stateless and does not deduplicate requests; use a
    ``ScoringStream`` with a receiver to send one reply per id.
    """
    spark = requests.sparkSession
    writer = score_admitted(requests, scorer).writeStream.format(
        register_receiver(spark, receiver)
    )
    return start_stream(spark, writer, checkpoint, config)


def register_receiver(spark: SparkSession, receiver: receivers.EpochReceiver) -> str:
    """Register a receiver as a data source in the session and return its format name."""
    format_name = f"receiver_{uuid.uuid4().hex}"
    # Spark looks formats up in the thread's active session, which a new thread doesn't have.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(receivers.as_data_source(receiver, format_name))
    return format_name


def deliver_epoch(df: DataFrame, receiver_format: str, epoch: int) -> None:
    """Write a batch to a registered receiver atomically."""
    df.write.format(receiver_format).mode("append").save(epoch=epoch)


def read_epochs(
    spark: SparkSession, folder: str, schema: str = REPLY_SCHEMA
) -> DataFrame:
    """Read the rows of all epochs committed by an ``EpochFolder``."""
    return spark.read.schema(schema).parquet(*glob(spark, f"{folder}/epoch=*"))
