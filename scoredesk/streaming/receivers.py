"""Reply receivers. This module runs on the executors and imports nothing from the package."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta, timezone
from itertools import chain
from typing import Any, Protocol

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceStreamArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

_UNIX_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


class Receiver(Protocol):
    """At-least-once sink for scored rows. Each task gets its own copy of the receiver."""

    def open(self, partition_id: int, epoch_id: int) -> None:
        """Prepare to receive one partition of a micro-batch."""

    def receive(
        self, result: float | None, request_id: str, submitted_at: datetime
    ) -> None:
        """Process one scored row. ``result`` is None if the scorer returned no score."""

    def close(self, error: Exception | None) -> None:
        """Finish the partition. ``error`` is the exception that interrupted it, if any."""


class ReceiverWriter:
    """Adapts a receiver to the ``foreach`` writer interface."""

    def __init__(self, receiver: Receiver):
        self._receiver = receiver

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self._receiver.open(partition_id, epoch_id)
        return True

    def process(self, row) -> None:
        result, request_id, submitted_us = row
        self._receiver.receive(
            result, request_id, _UNIX_EPOCH + timedelta(microseconds=submitted_us)
        )

    def close(self, error: Exception | None) -> None:
        self._receiver.close(error)


class FolderReceiver:
    """Writes received rows as Parquet files to a shared directory, given as a full URI."""

    ROWS_PER_FILE = 250_000
    COLUMNS = pa.schema(
        [
            ("result", pa.float64()),
            ("request_id", pa.string()),
            ("submitted_at", pa.timestamp("us", "UTC")),
        ]
    )

    def __init__(self, uri: str):
        self._uri = uri
        self._label = ""
        self._rows: list[tuple] = []

    def open(self, partition_id: int, epoch_id: int) -> None:
        self._label = f"{epoch_id}-{partition_id}"
        self._rows = []

    def receive(
        self, result: float | None, request_id: str, submitted_at: datetime
    ) -> None:
        self._rows.append((result, request_id, submitted_at))
        if len(self._rows) >= self.ROWS_PER_FILE:
            self._flush()

    def close(self, error: Exception | None) -> None:
        if error is None and self._rows:
            self._flush()

    def _flush(self) -> None:
        """Write the buffer to a hidden file and rename it, so readers never see a partial file."""
        file_system, folder = _get_fs_and_path(self._uri)
        file_system.create_dir(folder)
        filename = f"part-{self._label}-{uuid.uuid4().hex}.parquet"
        table = pa.table(list(zip(*self._rows)), schema=self.COLUMNS)
        pq.write_table(table, f"{folder}/.{filename}", filesystem=file_system)
        file_system.move(f"{folder}/.{filename}", f"{folder}/{filename}")
        self._rows = []


class EpochReceiver(Protocol):
    """Transactional sink that commits each micro-batch atomically.

    Every call runs on a copy of the receiver, so calls share data only through commit messages.
    """

    def stage(self, rows: Iterator[pa.RecordBatch]) -> Any:
        """Stage one task's rows without making them visible, and return a commit message."""

    def commit(self, epoch: int, commit_messages: Sequence[Any]) -> None:
        """Atomically publish the staged rows, given one commit message per task.

        Must be idempotent: an already committed epoch may be replayed after a crash.
        """

    def abort(self, epoch: int, commit_messages: Sequence[Any]) -> None:
        """Abort a failed epoch. It will be staged again, so these rows must never be published."""


class EpochFolder:
    """Publishes each epoch as the Parquet directory ``epoch=<n>`` under a URI with one rename.

    Requires a file system with atomic directory renames. Output of failed tasks and epochs stays
    in ``_staged``, which readers skip and the directory's owner may clean up.
    """

    def __init__(self, uri: str):
        self._uri = uri

    def stage(self, rows: Iterator[pa.RecordBatch]) -> str | None:
        if (first_batch := next(rows, None)) is None:
            return None
        file_system, folder = _get_fs_and_path(self._uri)
        file_system.create_dir(f"{folder}/_staged")
        filename = f"part-{uuid.uuid4().hex}.parquet"
        with pq.ParquetWriter(
            f"{folder}/_staged/{filename}", first_batch.schema, file_system
        ) as writer:
            for batch in chain([first_batch], rows):
                writer.write_batch(batch)
        return filename

    def commit(self, epoch: int, commit_messages: Sequence[str | None]) -> None:
        file_system, folder = _get_fs_and_path(self._uri)
        epoch_dir = f"{folder}/epoch={epoch}"
        staging_dir = f"{folder}/_staged/{uuid.uuid4().hex}"
        is_committed = (
            file_system.get_file_info(epoch_dir).type != pyarrow.fs.FileType.NotFound
        )
        if is_committed or not any(commit_messages):
            return
        file_system.create_dir(staging_dir)
        for filename in filter(None, commit_messages):
            file_system.move(
                f"{folder}/_staged/{filename}", f"{staging_dir}/{filename}"
            )
        file_system.move(staging_dir, epoch_dir)

    def abort(self, epoch: int, commit_messages: Sequence[str | None]) -> None:
        """Do nothing: staged rows are not visible, so no rollback is needed."""


def as_data_source(receiver: EpochReceiver, format_name: str) -> type[DataSource]:
    """Wrap a receiver as a data source for ``writeStream``, or ``write`` with option ``epoch``."""

    class ReceiverSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def streamWriter(self, schema: StructType, overwrite: bool) -> _StreamWriter:
            return _StreamWriter(receiver)

        def writer(self, schema: StructType, overwrite: bool) -> _EpochWriter:
            return _EpochWriter(receiver, int(self.options["epoch"]))

    return ReceiverSource


class _StreamWriter(DataSourceStreamArrowWriter):
    def __init__(self, receiver: EpochReceiver):
        self._receiver = receiver

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        rows = iter(iterator)
        message = WriterCommitMessage()
        message.receipt = self._receiver.stage(rows)
        if next(rows, None) is not None:
            raise RuntimeError("the receiver has not staged all its rows")
        return message

    def commit(self, messages: list[WriterCommitMessage], batchId: int) -> None:
        self._receiver.commit(batchId, [message.receipt for message in messages])

    def abort(self, messages: list[WriterCommitMessage | None], batchId: int) -> None:
        self._receiver.abort(
            batchId, [message.receipt for message in messages if message]
        )


class _EpochWriter(DataSourceArrowWriter):
    def __init__(self, receiver: EpochReceiver, epoch: int):
        self._stream = _StreamWriter(receiver)
        self._epoch = epoch

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        return self._stream.write(iterator)

    def commit(self, messages: list[WriterCommitMessage]) -> None:
        self._stream.commit(messages, self._epoch)

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        self._stream.abort(messages, self._epoch)


def _get_fs_and_path(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
