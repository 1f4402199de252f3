"""Configure and start streaming queries."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from scoredesk.operators.scoring import get_reader_count
from scoredesk.plans.workspace import SHUFFLE_PARTITIONS, get_state_partition_count
from scoredesk.sources.outputs import BatchTable, last_versions
from scoredesk.streaming.overdue import OverdueRowTable

# State is kept per request ID and is far too large for the heap. Session settings take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamConfig:
    """Runtime configuration for a streaming query.

    Attributes:
        name: The query's name in progress reports and in ``spark.streams``.
        parallelism: The number of state and output partitions. If None, see
            :func:`get_batch_partition_count`. A resumed stream keeps its original count, unless
            it is a ``MigratableJob`` restarted with a different one.
        trigger_interval: The time between micro-batches, such as ``"10 seconds"``. If None, the
            stream processes all available input and stops.
        options: Session options that apply to this stream only. Static settings, such as memory
            sizes, must be passed to ``build_session`` instead.
        continuous: Use continuous processing, checkpointing at the trigger interval. Spark
            supports this for stateless scoring with a source and sink such as Kafka.
    """

    name: str
    parallelism: int | None = None
    trigger_interval: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    continuous: bool = False


def start_stream(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, config: StreamConfig
) -> StreamingQuery:
    """Start ``writer`` in the background. Failures are raised when the query is awaited."""
    if config.continuous:
        writer = writer.trigger(continuous=config.trigger_interval)
    elif config.trigger_interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=config.trigger_interval)
    with _start_lock, _temporary_session_options(
        spark, _build_stream_options(spark, config)
    ):
        return (
            writer.queryName(config.name)
            .option("checkpointLocation", checkpoint)
            .start()
        )


class StreamJob(ABC):
    """A stateful streaming job that stores its checkpoint and tables in one directory.

    A job restarted on the same directory resumes from its checkpoint.

    Args:
        retention: The allowed lateness relative to event time, such as ``"7 days"``. Older state
            is evicted, and later rows are recorded in :meth:`overdue`. If None (the default),
            rows are processed however late they arrive. The retention must not change for an
            existing directory, unless the job is a ``MigratableJob``.
    """

    # Session options required by the job's query plan.
    OPTIONS: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str, retention: str | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.retention = retention
        self._overdue = OverdueRowTable(spark, self.folder, retention)
        self._tables = [self._overdue.table]

    def start(
        self, *streams: DataFrame, config: StreamConfig | None = None
    ) -> StreamingQuery:
        """Start processing the input streams in the background."""
        return self._launch(
            streams, self._configured(config), f"{self.folder}/checkpoint", 0
        )

    def run(self, *streams: DataFrame, config: StreamConfig | None = None) -> Self:
        """Run the job until it terminates, by default once all available input is processed."""
        self.start(*streams, config=config).awaitTermination()
        return self

    def overdue(self) -> DataFrame:
        """Return input rows that arrived after the retention: ``event_time``, ``row`` as JSON.

        Includes every dropped row. Because the watermark lags, some of these rows may still have
        been processed; reconcile them by ID, as the batch jobs do.
        """
        return self._overdue.table.rows()

    def compact(self) -> None:
        """Compact the job's tables to keep reads cheap. Safe to call while the job is running."""
        for table in self._tables:
            table.compact()

    def _configured(self, config: StreamConfig | None) -> StreamConfig:
        config = config or StreamConfig(f"{type(self).__name__} {self.folder}")
        return replace(config, options={**self.OPTIONS, **config.options})

    def _batches(self, streams: Sequence[DataFrame]) -> DataFrame:
        return self._overdue.attach(
            self._changes(*streams), self._timed_inputs(streams)
        )

    def _launch(
        self,
        streams: Sequence[DataFrame],
        config: StreamConfig,
        checkpoint: str,
        first_batch_id: int,
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, query_batch_id: int) -> None:
            batch_id = first_batch_id + query_batch_id
            # Spark can pass a batch whose output ordering references a missing column, and then
            # fails to cache it. Any non-trivial projection clears that ordering.
            batch_df = batch_df.withColumn("batch_id", F.lit(batch_id))
            with self._overdue.detached(batch_df, batch_id) as changes:
                self._apply(changes, batch_id)

        writer = (
            self._batches(streams)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        return start_stream(self.spark, writer, checkpoint, config)

    def _table(
        self,
        name: str,
        schema: str | StructType,
        key: Sequence[str] = (),
        squash: Callable[[DataFrame], DataFrame] | None = None,
        self_compacting: bool = False,
    ) -> BatchTable:
        """Register a table. With a ``key`` it holds upserts, compacted to the latest per key."""
        squash = partial(last_versions, key=key) if key else squash
        table = BatchTable(
            self.spark, f"{self.folder}/{name}", schema, squash, self_compacting
        )
        self._tables.append(table)
        return table

    def _timed_inputs(
        self, streams: Sequence[DataFrame]
    ) -> list[tuple[DataFrame, str]]:
        return [(stream, self._event_time(stream)) for stream in streams]

    def _event_time(self, stream: DataFrame) -> str:
        """Return the name of the event-time column that the retention applies to."""
        return "replied_at" if "replied_at" in stream.columns else "submitted_at"

    @abstractmethod
    def _changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming aggregation whose updated rows make up each micro-batch."""

    @abstractmethod
    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. After a failure this is called again with the same rows."""


def get_batch_partition_count(
    spark: SparkSession, parallelism: int | None = None
) -> int:
    """Return ``parallelism`` (must be positive), or :func:`get_state_partition_count` if None."""
    return (
        get_state_partition_count(spark)
        if parallelism is None
        else get_reader_count(spark, parallelism)
    )


def _build_stream_options(spark: SparkSession, config: StreamConfig) -> dict[str, str]:
    num_partitions = get_batch_partition_count(spark, config.parallelism)
    state_options = {
        key: spark.conf.get(key, None) or value
        for key, value in _STATE_DEFAULTS.items()
    }
    return {**state_options, SHUFFLE_PARTITIONS: str(num_partitions), **config.options}


@contextmanager
def _temporary_session_options(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set session options. A stream copies its session's options when it starts."""
    original_values = {key: spark.conf.get(key, None) for key in options}
    changed_keys = []
    try:
        for key, value in options.items():
            if value != original_values[key]:
                spark.conf.set(key, value)
                changed_keys.append(key)
        yield
    finally:
        for key in changed_keys:
            if original_values[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_values[key])
