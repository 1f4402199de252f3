"""Watermarks for streams with final results: the time up to which their logs are complete."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoredesk.functions.clock import to_epoch_us, timestamp_literal
from scoredesk.sources.files import make_folder
from scoredesk.sources.tables import stream_folder
from scoredesk.streaming.runner import StreamConfig

END_OF_TIME = "9999-12-31"
END_OF_TIME_US = to_epoch_us(END_OF_TIME)
ROW_AFTER_END_ERROR = (
    "a row came after the logs were declared complete; give logs that grow a hold"
)
# Both heartbeats and data rows advance event time, so use the maximum watermark.
MAX_WATERMARK_OPTIONS = {"spark.sql.streaming.multipleWatermarkPolicy": "max"}

_HEARTBEAT_SCHEMA = "clock timestamp"


class LogClock:
    """A watermark that trails the latest row by ``hold_us`` and can be advanced by heartbeats.

    ``hold_us`` bounds how far input files can be out of order, within and across logs. With None,
    they can arrive in any order and only heartbeats advance the watermark. Heartbeats are rows in a
    directory that the stream reads, so any process can write them and they survive restarts.
    """

    def __init__(self, spark: SparkSession, job_dir: str, hold_us: int | None):
        if hold_us is not None and hold_us < 0:
            raise ValueError(f"the hold must not be negative, got {hold_us}")
        self.hold_us = hold_us
        self._spark = spark
        self._path = f"{job_dir}/marks"

    def advance(self, until: datetime | str) -> None:
        """Signal that all rows before ``until`` have arrived, so timers fire even on idle logs."""
        df = self._spark.range(1, numPartitions=1).select(
            timestamp_literal(until).alias("clock")
        )
        df.write.mode("append").parquet(self._path)

    def finish(self) -> None:
        """Declare the logs complete. All deadlines expire, and further rows are rejected."""
        self.advance(END_OF_TIME)

    def is_finished(self) -> bool:
        """Whether the logs have been declared complete."""
        make_folder(self._spark, self._path)
        heartbeats = self._spark.read.schema(_HEARTBEAT_SCHEMA).parquet(self._path)
        return not heartbeats.filter(
            F.col("clock") >= timestamp_literal(END_OF_TIME)
        ).isEmpty()

    def marks(self) -> DataFrame:
        """Return the heartbeats as a stream with the column ``clock``."""
        return stream_folder(self._spark, self._path, _HEARTBEAT_SCHEMA)

    def shown_by(self, time_column: str) -> Column:
        """Return the watermark implied by a row's event time, or null if rows don't advance it."""
        return F.timestamp_micros(
            F.unix_micros(time_column) - F.lit(self.hold_us).cast("long")
        )


class LogClockMixin:
    """Mixin for streams that finalize results only once the ``clock`` watermark passes them."""

    clock: LogClock
    folder: str
    start: Callable[..., StreamingQuery]

    def run(
        self,
        *streams: DataFrame,
        config: StreamConfig | None = None,
        until: datetime | str | None = None,
    ) -> Self:
        """Run the job to termination; by default, until all available input is processed.

        Without a watermark delay, or with ``until``, the input is treated as a backlog. Once it is
        fully read, the watermark advances to ``until``, or else to ``END_OF_TIME``, and the same
        query finalizes the pending rows.
        """
        config = config or StreamConfig(f"{type(self).__name__} {self.folder}")
        if self.clock.hold_us is not None and until is None:
            self.start(*streams, config=config).awaitTermination()
            return self
        if config.trigger_interval is not None:
            raise ValueError(
                "logs that grow need a hold: how far their files can be out of order"
            )
        query = self.start(
            *streams, config=replace(config, trigger_interval="0 seconds")
        )
        try:
            query.processAllAvailable()
            self.clock.advance(until or END_OF_TIME)
            catch_up(query)
        finally:
            query.stop()
        return self


def catch_up(query: StreamingQuery) -> None:
    """Block until a running query has processed all input written so far."""
    # The first call can return based on a file listing that began before the last file existed.
    query.processAllAvailable()
    query.processAllAvailable()
