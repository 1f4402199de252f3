"""Archive the reply stream to a table partitioned by day, which can be compacted between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoredesk.functions.clock import utc_day
from scoredesk.sources.outputs import DailyTable
from scoredesk.sources.schemas import TABLE_SCHEMAS
from scoredesk.streaming.runner import StreamJob


class ReplyArchive(StreamJob):
    """Writes every reply delivery exactly once to plain Parquet, partitioned by UTC day."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.table = DailyTable(
            spark, f"{self.folder}/replies", f"{TABLE_SCHEMAS['replies']}, day date"
        )

    def compact(self) -> None:
        """Compact each partition's small files. Stop the stream first; it can resume afterwards."""
        self.table.compact()

    def _changes(self, replies: DataFrame) -> DataFrame:
        return replies.withColumn("day", utc_day("replied_at"))

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        self.table.append(changes, batch_id)
