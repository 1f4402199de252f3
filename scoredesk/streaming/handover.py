"""Checkpoint migration for changing a stream's parallelism or retention without losing state.

Spark fixes both settings at a checkpoint's first batch. A job restarted with different settings
therefore migrates to a new checkpoint, in four steps:

1. The new checkpoint advances its offsets past the existing input without reading any rows.
2. The old checkpoint processes all available input, including everything the new one skipped.
3. Spark's state reader exports the old state to tables that the new query loads in its first
   batch. Rows read by both checkpoints are therefore recognized as duplicates.
4. The new settings are saved. A migration interrupted before this step is simply rerun.
"""

from __future__ import annotations

import copy
import json
import uuid
from abc import abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from scoredesk.sources.files import glob, write_bytes_atomically, read_bytes
from scoredesk.sources.tables import stream_folder
from scoredesk.streaming.overdue import OverdueRowTable
from scoredesk.streaming.runner import (
    StreamConfig,
    StreamJob,
    get_batch_partition_count,
    start_stream,
)

_NO_EVICTION_US = -(2**63)


@dataclass(frozen=True)
class CheckpointSettings:
    """The settings of one of a job's checkpoints."""

    partitions: int
    retention: str | None
    checkpoint: str = "checkpoint"
    number: int = 0
    first_batch: int = 0
    """Offset added to Spark's batch ids so output batch ids keep increasing across checkpoints."""
    forgotten_us: int | None = None
    """Event time up to which earlier retention settings evicted ids. Such rows stay overdue."""


class MigratableJob(StreamJob):
    """A job that can be restarted with a different parallelism or retention.

    When either changes, ``start`` first processes the backlog with the old settings and migrates
    the state. The old checkpoint is not used again, and its owner may expire it.
    """

    _era: CheckpointSettings

    def start(
        self, *streams: DataFrame, config: StreamConfig | None = None
    ) -> StreamingQuery:
        """Start the query in the background, reusing the previous parallelism if none is set."""
        config = self._configured(config)
        initial = CheckpointSettings(
            get_batch_partition_count(self.spark, config.parallelism), self.retention
        )
        current = self.era() or self._record(initial)
        target = replace(current, partitions=config.parallelism or current.partitions)
        target = replace(target, retention=self.retention)
        if target != current:
            current = self._hand_over(current, target, streams, config)
        return self._in(current)._resume(streams, config)

    def era(self) -> CheckpointSettings | None:
        """Return the settings of the job's last run, or None if it has never run."""
        paths = glob(self.spark, f"{self.folder}/eras/[0-9]*.json")
        return (
            CheckpointSettings(**json.loads(read_bytes(self.spark, paths[-1])))
            if paths
            else None
        )

    @abstractmethod
    def _memories(self, state: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Build the state tables to migrate, keyed by name, from each stateful operator's rows."""

    def _inherited(
        self, name: str, schema: str, key: Sequence[str] = ()
    ) -> DataFrame | None:
        """Stream a state table from :meth:`_memories`, or return None for the first checkpoint."""
        if not self._era.number:
            return None
        df = stream_folder(self.spark, self._memory_path(self._era, name), schema)
        # File sources make all columns nullable, and the state store rejects key nullability changes.
        defaults = {column: F.lit(0).cast(df.schema[column].dataType) for column in key}
        return df.withColumns(
            {column: F.coalesce(column, defaults[column]) for column in key}
        )

    def _hand_over(
        self,
        old: CheckpointSettings,
        new: CheckpointSettings,
        streams: Sequence[DataFrame],
        config: StreamConfig,
    ) -> CheckpointSettings:
        new = replace(
            new, checkpoint=f"checkpoint-{uuid.uuid4().hex}", number=old.number + 1
        )
        if old.retention is not None and old.forgotten_us is None:
            # The new query plan must include the overdue-row branch before the cutoff is known.
            new = replace(new, forgotten_us=_NO_EVICTION_US)
        # No id sorts before the empty string, so file statistics let Spark skip all the data.
        empty_streams = [stream.filter(F.col("request_id") < "") for stream in streams]
        noop_writer = (
            self._in(new)
            ._batches(empty_streams)
            .writeStream.outputMode("update")
            .format("noop")
        )
        run_once_config = replace(
            config, trigger_interval=None, parallelism=new.partitions
        )
        start_stream(
            self.spark, noop_writer, self._checkpoint(new), run_once_config
        ).awaitTermination()

        old_job = self._in(old)
        old_job._resume(streams, run_once_config).awaitTermination()
        if glob(self.spark, f"{self._checkpoint(old)}/commits/[0-9]*"):
            state, last_batch_id = self._read_state(old)
            for name, df in old_job._memories(state).items():
                df.write.mode("append").parquet(self._memory_path(new, name))
            new = replace(new, first_batch=old.first_batch + last_batch_id + 1)
        if (cutoff_us := old_job._overdue.horizon_us()) is not None:
            new = replace(new, forgotten_us=cutoff_us)
        return self._record(new)

    def _read_state(
        self, settings: CheckpointSettings
    ) -> tuple[dict[str, DataFrame], int]:
        """Return state by operator name and the last batch id. Value columns are ``_0``, ``_1``..."""
        checkpoint, state = self._checkpoint(settings), {}
        operators = self.spark.read.format("state-metadata").load(checkpoint).collect()
        for operator in operators:
            df = self.spark.read.load(
                checkpoint, "statestore", operatorId=operator.operatorId
            )
            # Spark names value fields after their aggregates, which produces duplicate names.
            fields = enumerate(df.schema["value"].dataType)
            value_schema = StructType(
                [StructField(f"_{i}", field.dataType) for i, field in fields]
            )
            df = df.withColumn("value", F.col("value").cast(value_schema))
            state[operator.operatorName] = df.select("key.*", "value.*")
        return state, operators[0].maxBatchId

    def _in(self, settings: CheckpointSettings) -> Self:
        """Return a copy of this job that uses the given checkpoint settings."""
        job = copy.copy(self)
        job._era, job.retention = settings, settings.retention
        job._overdue = OverdueRowTable(
            self.spark, self.folder, settings.retention, settings.forgotten_us
        )
        return job

    def _resume(
        self, streams: Sequence[DataFrame], config: StreamConfig
    ) -> StreamingQuery:
        config = replace(config, parallelism=self._era.partitions)
        return self._launch(
            streams, config, self._checkpoint(self._era), self._era.first_batch
        )

    def _record(self, settings: CheckpointSettings) -> CheckpointSettings:
        content = json.dumps(asdict(settings)).encode()
        write_bytes_atomically(
            self.spark, f"{self.folder}/eras/{settings.number:06}.json", content
        )
        return settings

    def _checkpoint(self, settings: CheckpointSettings) -> str:
        return f"{self.folder}/{settings.checkpoint}"

    def _memory_path(self, settings: CheckpointSettings, name: str) -> str:
        return f"{self._checkpoint(settings)}.inherited/{name}"
