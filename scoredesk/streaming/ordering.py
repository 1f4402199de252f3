"""A stateful reorder buffer that emits rows as the watermark advances.

Some jobs make irreversible decisions as rows arrive, but log files are only roughly ordered. Rows
are therefore buffered in state until the log clock passes them, and each micro-batch emits the next
range of ``logged_at``. A row can also be delayed until a later time to act as a timer.

Rows are buffered as serialized Arrow batches, as split by the scan, each with a state timeout at its
earliest row. Overhead is per batch rather than per row, and hot keys or traffic spikes cause no skew.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from scoredesk.functions.clock import MILLISECOND
from scoredesk.plans.shipping import ship_package
from scoredesk.streaming.clock import (
    ROW_AFTER_END_ERROR,
    END_OF_TIME_US,
    MAX_WATERMARK_OPTIONS,
    LogClockMixin,
    LogClock,
)
from scoredesk.streaming.runner import StreamJob

SERIALIZED_BATCH_SCHEMA = "label string, parcel binary"
_BYTES_PER_PADDING_ROW = 4096


class OrderedJob(LogClockMixin, StreamJob):
    """A job that processes rows in ``logged_at`` order, regardless of file splits or listing order.

    A row that arrives behind the log clock is emitted with the next batch rather than dropped.

    Args:
        hold_us: The out-of-order tolerance for input files; see :class:`LogClock`. Rows within this
            interval are buffered.
    """

    OPTIONS = MAX_WATERMARK_OPTIONS | {
        # This check guards against downstream stateful operators dropping rows emitted on timeout
        # as late. Here they have either no watermark or one delayed by a full retention period.
        "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        retention: str | None = None,
        hold_us: int | None = None,
    ):
        super().__init__(spark, folder, retention)
        self.clock = LogClock(spark, self.folder, hold_us)

    def _timed_inputs(
        self, streams: Sequence[DataFrame]
    ) -> list[tuple[DataFrame, str]]:
        return [
            *((stream, "logged_at") for stream in streams),
            (self.clock.marks(), "clock"),
        ]

    def _in_order(
        self,
        df: DataFrame,
        due_at: Column | None = None,
        initial_state: DataFrame | None = None,
    ) -> DataFrame:
        """Emit each row in the first batch whose clock is past ``due_at`` (default ``logged_at``).

        ``initial_state`` is a stream of ``SERIALIZED_BATCH_SCHEMA`` rows migrated from the state of
        another query.
        """
        ship_package(self.spark)
        due_ms = F.unix_millis("logged_at" if due_at is None else due_at)
        timestamped = df.withColumns(
            {"_due_ms": due_ms, "_clock": self.clock.shown_by("logged_at")}
        )
        inputs = timestamped.mapInArrow(
            _serialize_batches, f"{SERIALIZED_BATCH_SCHEMA}, clock timestamp"
        )
        inputs = inputs.unionByName(self.clock.marks(), allowMissingColumns=True)
        if initial_state is not None:
            inputs = inputs.unionByName(initial_state, allowMissingColumns=True)
        # Serialized batches have a null event time, so the watermark never drops them.
        serialized = inputs.withWatermark("clock", "0 seconds").where(
            F.col("clock").isNull()
        )
        emitted = serialized.groupBy("label").applyInPandasWithState(
            _emit_due_rows,
            "parcel binary",
            "parcel binary",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        return emitted.dropna().mapInArrow(_deserialize_batches, df.schema)


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a payload row for each batch, plus a row with its maximum clock value, if any."""
    for index, batch in enumerate(batches):
        payload = _to_ipc_bytes(batch.drop_columns("_clock"))
        state_key = f"{TaskContext.get().partitionId()}-{index}-{zlib.crc32(payload)}"
        clock = pa.array([None, pc.max(batch["_clock"])], batch["_clock"].type)
        rows = pa.record_batch(
            {"label": [state_key, None], "parcel": [payload, None], "clock": clock}
        )
        yield rows if clock[1].is_valid else rows[:1]


def _emit_due_rows(
    _: tuple, arrived: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit the rows that are due and buffer the rest, with a timeout at the earliest due time."""
    watermark_ms = state.getCurrentWatermarkMs()
    payloads = [payload for pdf in arrived for payload in pdf["parcel"].dropna()]
    if payloads and watermark_ms * MILLISECOND >= END_OF_TIME_US:
        raise ValueError(ROW_AFTER_END_ERROR)
    payloads += state.getOption or []
    rows = pa.concat_tables(
        pa.ipc.open_stream(payload).read_all() for payload in payloads
    )
    is_due = pc.less(rows["_due_ms"], watermark_ms)
    if len(pending_rows := rows.filter(pc.invert(is_due))):
        state.update((_to_ipc_bytes(pending_rows),))
        state.setTimeoutTimestamp(max(pc.min(pending_rows["_due_ms"]).as_py(), 1))
    else:
        state.remove()
    due_rows = rows.filter(is_due).drop_columns("_due_ms")
    # Spark batches output and state by row count only. Null padding makes that a byte limit too.
    padding = [None] * (sum(map(len, payloads)) // _BYTES_PER_PADDING_ROW)
    yield pd.DataFrame(
        {"parcel": [_to_ipc_bytes(due_rows) if len(due_rows) else None, *padding]}
    )


def _deserialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload in batch["parcel"]:
            yield from pa.ipc.open_stream(payload.as_buffer())


def _to_ipc_bytes(rows: pa.RecordBatch | pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write(rows)
    return sink.getvalue().to_pybytes()
