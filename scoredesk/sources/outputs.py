"""Parquet tables with rewritable batches or partitions. This module never deletes files."""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoredesk.sources.files import glob, move

# Number of batches between automatic compactions of a self-compacting table.
LOOSE_BATCHES = 16
ROWS_PER_FILE = 1_000_000

_SUCCESS_MARKER = "/_SUCCESS"
_APPENDED_PREFIX = "appended-"


class _Table:
    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _write_attempt(
        self,
        rows: DataFrame,
        parent_dir: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> str:
        """Write a new attempt under ``parent_dir``. Spark's success marker commits it."""
        attempt_dir = f"{parent_dir}/attempt={time.time_ns()}-{uuid.uuid4().hex[:8]}"
        (
            rows.select([F.col(field.name).cast(field.dataType) for field in schema])
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(*partition_by)
            .parquet(attempt_dir)
        )
        return attempt_dir

    def _finished_attempts(self, parent_dir: str) -> list[str]:
        """List committed attempts under a directory or glob, oldest first within each directory."""
        markers = glob(self.spark, f"{parent_dir}/attempt=*{_SUCCESS_MARKER}")
        return [marker.removesuffix(_SUCCESS_MARKER) for marker in markers]

    def _scan(self, paths: Collection[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema)
        if paths:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*paths).select(schema.names)


class _BatchRange(NamedTuple):
    """The batches in ``[first, end)``, compacted into one directory."""

    first: int
    end: int
    folder: str


class BatchTable(_Table):
    """A table of batches under ``batch_id=<n>/attempt=<id>/``, with exactly-once semantics.

    Rewriting a batch replaces it atomically, and partial writes are never visible. Compaction
    merges old batches into ``_merged/``. After that, their original directories are neither read
    nor listed, and the table's owner may expire them.

    Args:
        squash: Reduces the rows of several batches, including ``batch_id``, during compaction.
        self_compacting: Compact automatically on write, for tables a stream reads every batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        squash: Callable[[DataFrame], DataFrame] | None = None,
        self_compacting: bool = False,
    ):
        super().__init__(spark, path, schema)
        self._numbered = StructType(list(self.schema)).add("batch_id", "long")
        self._squash = squash
        self._self_compacting = self_compacting

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write ``rows`` as a batch with the table's schema, and return a scan of that batch."""
        if self._self_compacting and batch_id >= LOOSE_BATCHES:
            previous_id = max(
                (n for n in self.batch_ids() if n < batch_id), default=batch_id
            )
            if previous_id // LOOSE_BATCHES < batch_id // LOOSE_BATCHES:
                self._merge_recent(batch_id)
        attempt_dir = self._write_attempt(
            rows, f"{self.path}/batch_id={batch_id}", self.schema
        )
        return self.spark.read.schema(self.schema).parquet(attempt_dir)

    def batch_ids(self) -> list[int]:
        """Return the sorted ids of committed, uncompacted batches, always including the latest."""
        return sorted(self._parts()[1])

    def read(self, since: int = 0, before: int | None = None) -> DataFrame:
        """Read the committed batches in ``[since, before)``, including ``batch_id``."""
        ranges, batches = self._parts()
        before = max(batches, default=0) + 1 if before is None else before
        uncompacted_dirs = [
            path for batch_id, path in batches.items() if since <= batch_id < before
        ]
        df = self._scan(uncompacted_dirs, self._numbered)
        if compacted_dirs := [
            r.folder for r in ranges if r.first < before and r.end > since
        ]:
            compacted_df = self.spark.read.schema(self._numbered).parquet(
                *compacted_dirs
            )
            df = df.union(
                compacted_df.filter(F.col("batch_id").between(since, before - 1))
            )
        return df

    def rows(self) -> DataFrame:
        """Read with append semantics: return all rows from all batches."""
        return self.read().drop("batch_id")

    def latest(self, key: Sequence[str]) -> DataFrame:
        """Read with upsert semantics: return each key's row from the latest batch containing it."""
        ranges, batches = self._parts()
        if not ranges and len(batches) <= 1:
            return self._scan(batches.values(), self.schema)
        return last_versions(self.read(), key).select(self.schema.names)

    def compact(self) -> None:
        """Compact all batches except the latest, which may be retried. Safe while a stream runs."""
        ranges, batches = self._parts()
        if len(ranges) + len(batches) > 2:
            self._merge(0, max(batches))

    def _merge_recent(self, end: int) -> None:
        """Merge uncompacted batches, absorbing each preceding range no larger than what follows it.

        Range sizes therefore double, so each row is rewritten a logarithmic number of times.
        """
        ranges, _ = self._parts()
        start = ranges[-1].end if ranges else 0
        while (
            start < end and ranges and ranges[-1].end - ranges[-1].first <= end - start
        ):
            start = ranges.pop().first
        if start < end:
            self._merge(start, end)

    def _merge(self, start: int, end: int) -> None:
        df = self.read(start, end)
        df = df.hint("rebalance") if self._squash is None else self._squash(df)
        self._write_attempt(df, f"{self.path}/_merged/{start}-{end}", self._numbered)

    def _parts(self) -> tuple[list[_BatchRange], dict[int, str]]:
        """Return the longest contiguous compacted ranges from batch 0, and the later batches."""
        ranges, start = [], 0
        while range_dirs := self._finished_attempts(f"{self.path}/_merged/{start}-*"):
            end, path = max(
                (_parse_last_number(r"-(\d+)/attempt=", d), d) for d in range_dirs
            )
            ranges.append(_BatchRange(start, end, path))
            start = end
        attempts = self._finished_attempts(
            f"{self.path}/batch_id={_glob_numbers_from(start)}"
        )
        return ranges, {
            _parse_last_number(r"/batch_id=(\d+)/", path): path for path in attempts
        }


class DailyTable(_Table):
    """A plain Parquet table partitioned as ``day=<date>/``, usable by any Parquet reader.

    Like Spark's partition overwrite, a write stages data outside the table and renames it into
    place. Unlike it, the old partition is moved to ``<path>.replaced`` instead of deleted, and the
    next write completes an interrupted swap. Only one process may write at a time.
    """

    def read(self) -> DataFrame:
        """Read all partitions."""
        return self._scan(glob(self.spark, f"{self.path}/day=*"), self.schema)

    def days(self) -> list[str]:
        """List the days that have data."""
        return [
            path.rpartition("=")[2] for path in glob(self.spark, f"{self.path}/day=*")
        ]

    def write(self, rows: DataFrame, days: Iterable[date | str] = ()) -> None:
        """Overwrite the partitions present in ``rows``, and clear any others listed in ``days``."""
        self._finish_swaps()
        staging_dir = self._write_attempt(
            rows, f"{self.path}.incoming", self.schema, ["day"]
        )
        for day in days:
            if not glob(self.spark, f"{staging_dir}/day={day}"):
                self._set_aside(f"day={day}", staging_dir)
        self._finish_swaps()

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently. A retry only completes the original append."""
        self._finish_swaps()
        batch_dir = f"{self.path}.batches/{batch_id}"
        if not self._finished_attempts(batch_dir):
            self._write_attempt(
                rows.hint("rebalance", "day"), batch_dir, self.schema, ["day"]
            )
        for file in glob(
            self.spark, f"{self._finished_attempts(batch_dir)[0]}/day=*/part-*"
        ):
            *_, partition, file_name = file.split("/")
            move(
                self.spark,
                file,
                f"{self.path}/{partition}/{_APPENDED_PREFIX}{file_name}",
            )

    def compact(self) -> None:
        """Rewrite only the partitions with more than one file per ``ROWS_PER_FILE`` rows.

        Only partitions that were appended to since their last overwrite are scanned.
        """
        self._finish_swaps()
        appended_files = glob(self.spark, f"{self.path}/day=*/{_APPENDED_PREFIX}*")
        if not appended_files:
            return
        candidates = self._scan(
            {file.rpartition("/")[0] for file in appended_files}, self.schema
        )
        file_stats = candidates.groupBy("day", F.col("_metadata.file_path")).count()
        target_files = F.ceil(F.sum("count") / ROWS_PER_FILE).alias("needed")
        day_stats = file_stats.groupBy("day").agg(
            F.count("*").alias("files"), target_files
        )
        if targets := dict(
            day_stats.filter("files > needed").select("day", "needed").collect()
        ):
            file_counts = F.create_map(
                *(F.lit(item) for pair in targets.items() for item in pair)
            )
            row_hash = F.xxhash64(F.spark_partition_id(), *self.schema.names)
            df = candidates.filter(F.col("day").isin(*targets))
            df = df.withColumn("_file", F.pmod(row_hash, file_counts[F.col("day")]))
            self.write(df.repartition(sum(targets.values()), "day", "_file"))

    def _finish_swaps(self) -> None:
        for partition_dir in glob(self.spark, f"{self.path}.incoming/attempt=*/day=*"):
            staging_dir, _, partition = partition_dir.rpartition("/")
            if glob(self.spark, f"{staging_dir}{_SUCCESS_MARKER}"):
                self._set_aside(partition, staging_dir)
                move(self.spark, partition_dir, f"{self.path}/{partition}")

    def _set_aside(self, day: str, staging_dir: str) -> None:
        for path in glob(self.spark, f"{self.path}/{day}"):
            move(
                self.spark,
                path,
                f"{self.path}.replaced/{staging_dir.rpartition('=')[2]}/{day}",
            )


def last_versions(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``batch_id`` for each key."""
    value_columns = [column for column in rows.columns if column not in key]
    return rows.groupBy(*key).agg(
        *[F.max_by(c, "batch_id").alias(c) for c in value_columns]
    )


def _parse_last_number(pattern: str, path: str) -> int:
    return int(re.findall(pattern, path)[-1])


def _glob_numbers_from(min_value: int) -> str:
    """Build a glob pattern matching integers greater than or equal to ``min_value``."""
    digits = str(min_value)
    greater_patterns = [
        f"{digits[:index]}[{int(digit) + 1}-9]{'?' * (len(digits) - index - 1)}"
        for index, digit in enumerate(digits)
        if digit != "9"
    ]
    return (
        "{" + ",".join([digits, *greater_patterns, "?" * (len(digits) + 1) + "*"]) + "}"
    )
