"""A Spark table that is bucketed and sorted by request id and supports upserts on that key."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoredesk.plans.workspace import get_state_partition_count
from scoredesk.sources.files import (
    file_count,
    glob,
    make_folder,
    write_bytes_atomically,
    qualify_path,
    read_bytes,
    total_bytes,
)

# Estimated cost of opening a file; matches the default of spark.sql.files.openCostInBytes.
_FILE_OPEN_COST_BYTES = 4 * 2**20
# Number of files per bucket at which even a small table is worth compacting.
MIN_FILES_PER_BUCKET = 8
_MARKER = "_LAYOUT"


class _TableVersion(NamedTuple):
    """A directory of bucket files and its estimated read cost when it was published."""

    folder: str
    buckets: int
    cost: int


class BucketedTable:
    """A table with shuffle-free reads and joins on ``request_id``. A point lookup scans one bucket.

    Once appended files double the read cost, the table is compacted into a new directory. This
    limits read amplification to about 2x regardless of history length. Older directories are
    never reused and can be deleted by their owner. Only one process may write at a time.

    Args:
        merge_fn: Aggregates rows into one per ``request_id``. Duplicate input rows must not change
            the result, which also makes upserts idempotent and safe to retry after a failure.
        buckets: Bucket count, effective from the next rewrite. Defaults to
            :func:`get_state_partition_count`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        buckets: int | None = None,
    ):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self.schema = StructType.fromDDL(schema)
        self._fold = merge_fn
        self._buckets = buckets or get_state_partition_count(spark)

    def read(self) -> DataFrame:
        """Return the current row for each request id."""
        version = self._edition()
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        self.spark.catalog.refreshTable(table_name := self._register(version))
        return self._fold(self.spark.table(table_name)).select(self.schema.names)

    def upsert(self, df: DataFrame) -> None:
        """Append ``df`` and compact the table if needed. Expects at most a few rows per id."""
        version = self._edition() or self._publish(self._new_edition())
        self._insert(df, version)
        min_compaction_cost = (
            MIN_FILES_PER_BUCKET * version.buckets * _FILE_OPEN_COST_BYTES
        )
        if self._cost(version) >= max(2 * version.cost, min_compaction_cost):
            self.compact()

    def compact(self) -> None:
        """Rewrite the table with one row per id and one file per bucket."""
        if old_version := self._edition():
            self._insert(self.read(), new_version := self._new_edition())
            self._publish(new_version)
            # The table is external, so dropping it only removes the catalog entry.
            self.spark.sql(f"DROP TABLE IF EXISTS {_name(old_version)}")

    def _insert(self, df: DataFrame, version: _TableVersion) -> None:
        typed_df = df.select(
            [F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        typed_df.repartition(version.buckets, "request_id").write.insertInto(
            self._register(version)
        )

    def _register(self, version: _TableVersion) -> str:
        """Register a version as a bucketed table, since a new session's catalog may not have it."""
        location = version.folder.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {_name(version)} ({self.schema.toDDL()}) USING parquet
            CLUSTERED BY (request_id) SORTED BY (request_id) INTO {version.buckets} BUCKETS
            LOCATION '{location}'"""
        )
        return _name(version)

    def _new_edition(self) -> _TableVersion:
        version_numbers = (
            int(path.split("-")[-2])
            for path in glob(self.spark, f"{self.path}/edition-*")
        )
        dir_name = (
            f"edition-{max(version_numbers, default=0) + 1:06}-{uuid.uuid4().hex[:8]}"
        )
        return _TableVersion(f"{self.path}/{dir_name}", self._buckets, 0)

    def _publish(self, version: _TableVersion) -> _TableVersion:
        make_folder(self.spark, version.folder)
        version = version._replace(cost=self._cost(version))
        layout = json.dumps({"buckets": version.buckets, "cost": version.cost})
        write_bytes_atomically(
            self.spark, f"{version.folder}/{_MARKER}", layout.encode()
        )
        return version

    def _cost(self, version: _TableVersion) -> int:
        num_files = file_count(self.spark, version.folder)
        return (
            total_bytes(self.spark, version.folder) + num_files * _FILE_OPEN_COST_BYTES
        )

    def _edition(self) -> _TableVersion | None:
        """Return the latest committed table version, or None if there is none."""
        if not (markers := glob(self.spark, f"{self.path}/edition-*/{_MARKER}")):
            return None
        layout = json.loads(read_bytes(self.spark, markers[-1]))
        return _TableVersion(markers[-1].removesuffix(f"/{_MARKER}"), **layout)


def _name(version: _TableVersion) -> str:
    return f"scoredesk_{hashlib.sha256(version.folder.encode()).hexdigest()[:24]}"
