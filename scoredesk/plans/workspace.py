"""Working directories on the shared storage configured by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from scoredesk.sources.files import glob, move

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def is_local(spark: SparkSession) -> bool:
    """Check whether the session runs in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the partition count for state and buckets: max(cores, shuffle partitions).

    A cluster may scale from two cores to thousands, while state and bucket partitioning is fixed.
    Only a local session, which cannot scale, ignores Spark's default shuffle partition count.
    """
    default_args = [None] if is_local(spark) else []
    shuffle_partitions = spark.conf.get(SHUFFLE_PARTITIONS, *default_args)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 0))


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared root directory. If unset, only local mode falls back to a temporary one."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="scoredesk-"))
    return get_shared_root(spark)


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's working directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_root(spark)}/scoredesk-{app_id}/{label}-{uuid.uuid4().hex}"


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_and_read_splits(
    df: DataFrame, folder: str, target_table: Column, table_names: Sequence[str]
) -> list[DataFrame]:
    """Split ``df`` by ``target_table`` into new tables in ``folder`` in one pass and read them."""
    spark = df.sparkSession
    staging_dir = f"{folder}/_split"
    df.withColumn("table", target_table).write.mode("errorifexists").partitionBy(
        "table"
    ).parquet(staging_dir)
    for name in table_names:
        if partition_paths := glob(spark, f"{staging_dir}/table={name}"):
            move(spark, partition_paths[0], f"{folder}/{name}")
        else:
            write_and_read(df.limit(0), f"{folder}/{name}")
    return [
        spark.read.schema(df.schema).parquet(f"{folder}/{name}") for name in table_names
    ]


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage, truncating its lineage. The result survives executor loss."""
    return write_and_read(df, new_folder_path(df.sparkSession, label))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` while writing it to several tables. Lost partitions are rebuilt from lineage."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
