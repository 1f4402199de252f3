"""Persist per-batch progress and observed metrics of streaming queries."""

from __future__ import annotations

import json
import threading
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from scoredesk.sources.files import glob, make_folder, write_bytes_atomically

_PROGRESS_SCHEMA = """query_id string, batch_id bigint, started_at timestamp, duration_ms bigint,
    input_rows bigint, state_updates bigint, state_bytes bigint, dropped_rows bigint,
    observed map<string, bigint>"""
_LAST_REPORT_TIMEOUT_SECONDS = 60


class ProgressLog(StreamingQueryListener):
    """Listener and context manager that logs each micro-batch of queries with a given name.

    Spark retains only the last 100 progress updates, in memory. This log is readable during and
    after the query. Progress is reported after the commit, so a batch is logged at most once, and
    a crash in between loses its record. Use ``MetricsStream`` when counts must be exact.
    """

    def __init__(self, spark: SparkSession, folder: str, query_name: str):
        self._spark = spark
        self._folder = folder
        self._query_name = query_name
        self._running: set = set()
        self._changed = threading.Condition()
        make_folder(spark, folder)

    def read(self) -> DataFrame:
        """Read the logged batches. ``observed`` holds integer metrics by ``observation.name``."""
        return self._spark.read.schema(_PROGRESS_SCHEMA).json(self._folder)

    def __enter__(self) -> Self:
        self._spark.streams.addListener(self)
        return self

    def __exit__(self, *_: object) -> None:
        """Wait for pending events from terminated queries, then remove the listener."""
        active_run_ids = {query.runId for query in self._spark.streams.active}
        with self._changed:
            self._changed.wait_for(
                lambda: self._running <= active_run_ids, _LAST_REPORT_TIMEOUT_SECONDS
            )
        self._spark.streams.removeListener(self)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self._query_name:
            with self._changed:
                self._running.add(str(event.runId))

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        path = f"{self._folder}/{progress.id}-{progress.batchId}.json"
        should_log = (
            progress.name == self._query_name and "addBatch" in progress.durationMs
        )
        if not should_log or glob(self._spark, path):
            return
        record = {
            "query_id": str(progress.id),
            "batch_id": progress.batchId,
            "started_at": progress.timestamp,
            "duration_ms": progress.batchDuration,
            "input_rows": progress.numInputRows,
            "state_updates": sum(
                state.numRowsUpdated for state in progress.stateOperators
            ),
            "state_bytes": sum(
                state.memoryUsedBytes for state in progress.stateOperators
            ),
            "dropped_rows": sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            ),
            "observed": {
                f"{observation}.{name}": value
                for observation, metrics in progress.observedMetrics.items()
                for name, value in metrics.asDict().items()
                if type(value) is int
            },
        }
        write_bytes_atomically(self._spark, path, json.dumps(record).encode())

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            self._running.discard(str(event.runId))
            self._changed.notify_all()
