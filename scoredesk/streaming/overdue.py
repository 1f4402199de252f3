"""Side output for rows that arrive too late for a stream's retention period.

A watermark drops late rows and reports only a count. To capture them, a copy of the input bypasses
the stateful operators, and each batch is compared with the maximum event time of earlier batches.
The watermark never exceeds that time, so every row it drops is captured.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoredesk.functions.clock import parse_duration_us
from scoredesk.plans.workspace import cached
from scoredesk.sources.outputs import BatchTable

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class OverdueRowTable:
    """Side table for input rows that lag the maximum event time by at least the retention period.

    Rows up to ``forgotten_us`` are always overdue, as an earlier retention setting evicted their ids.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        retention: str | None,
        forgotten_us: int | None = None,
    ):
        self._retention = retention
        self._forgotten_us = forgotten_us
        self._has_limit = retention is not None or forgotten_us is not None
        self.table = BatchTable(
            spark, f"{folder}/overdue", "event_time timestamp, row string"
        )
        self._frontier = BatchTable(
            spark, f"{folder}/frontier", "newest_us bigint", self_compacting=True
        )

    def horizon_us(self, before: int | None = None) -> int | None:
        """Return the inclusive overdue cutoff, if any, based on batches earlier than ``before``."""
        cutoffs = [] if self._forgotten_us is None else [self._forgotten_us]
        if self._retention is not None:
            max_event_us = (
                self._frontier.read(before=before).agg(F.max("newest_us")).first()[0]
            )
            cutoffs += (
                []
                if max_event_us is None
                else [max_event_us - parse_duration_us(self._retention)]
            )
        return max(cutoffs, default=None)

    def is_forgotten(self, event_time_col: str) -> Column:
        """Return a predicate for rows to exclude because their deduplication state was evicted."""
        if self._forgotten_us is None:
            return F.lit(False)
        return F.unix_micros(event_time_col) <= self._forgotten_us

    def attach(
        self, changes: DataFrame, inputs: Sequence[tuple[DataFrame, str]]
    ) -> DataFrame:
        """Union ``changes`` with the raw ``inputs``, given as (stream, event time column) pairs."""
        if not self._has_limit:
            return changes
        for index, (stream, event_time_col) in enumerate(inputs):
            input_df = stream.filter(F.col(event_time_col).isNotNull()).select(
                F.unix_micros(event_time_col).alias("_event_us"),
                F.struct("*").alias(f"_input_{index}"),
            )
            changes = changes.unionByName(input_df, allowMissingColumns=True)
        return changes

    @contextmanager
    def detached(self, batch: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Write the overdue rows of a batch from :meth:`attach` and yield the original ``changes``."""
        if not self._has_limit:
            yield batch
            return
        input_columns = [name for name in batch.columns if name.startswith("_input_")]
        event_us = F.col("_event_us")
        is_overdue = event_us <= F.lit(self.horizon_us(batch_id))
        row_json = F.coalesce(
            *(F.to_json(name, _JSON_OPTIONS) for name in input_columns)
        )
        # For on-time input rows, cache only the event time.
        with cached(
            batch.withColumn("_row", F.when(is_overdue, row_json)).drop(*input_columns)
        ) as df:
            overdue_df = df.filter(is_overdue).select(
                F.timestamp_micros(event_us).alias("event_time"),
                F.col("_row").alias("row"),
            )
            self._frontier.write(df.agg(F.max(event_us).alias("newest_us")), batch_id)
            self.table.write(overdue_df, batch_id)
            yield df.filter(event_us.isNull()).drop("_event_us", "_row")
