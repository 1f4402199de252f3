"""Batch and streaming readers for the logs.

A data directory stores each table as ``<name>.parquet``, either a single file or a directory.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoredesk.sources.files import is_file, make_folder
from scoredesk.sources.schemas import (
    TABLE_SCHEMAS,
    TEXT_FEATURES_JSON,
    build_request_schema,
)

# Input size per micro-batch when processing a backlog, so a restart repeats at most this much.
BATCH_BYTES = 256 * 2**30
# By default Spark ignores new files more than a week older than the latest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from one data directory."""
    return [read_table(spark, data_dir, name) for name in names]


def read_logs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the requests and replies tables."""
    return read_tables(spark, data_dir, "requests", "replies")


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    file_format: str = "parquet",
    batch_bytes: int = BATCH_BYTES,
    **options: str,
) -> DataFrame:
    """Read a directory or a single file as a stream."""
    if is_file(spark, path):
        # Spark's file source rejects a single file but accepts a glob that matches only that file.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir or '.'}/{{{file_name}}}"
    options.setdefault("maxFileAge", UNLIMITED_FILE_AGE)
    if "maxFilesPerTrigger" not in options:
        options["maxBytesPerTrigger"] = str(batch_bytes)
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**options)
        .load(path)
    )


def stream_folder(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Stream a job-owned directory with no batch size limit, creating it if needed."""
    make_folder(spark, path)
    return (
        spark.readStream.schema(schema)
        .option("maxFileAge", UNLIMITED_FILE_AGE)
        .parquet(path)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str] | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream a table. Pass the required ``columns``, since file streams do no column pruning."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    if columns is not None:
        schema = StructType([schema[column] for column in columns])
    return stream_files(
        spark, table_path(data_dir, name), schema, batch_bytes=batch_bytes
    )


def stream_logs(
    spark: SparkSession,
    data_dir: str,
    request_columns: Sequence[str],
    reply_columns: Sequence[str],
) -> list[DataFrame]:
    """Stream the requests and replies tables."""
    table_columns = {"requests": request_columns, "replies": reply_columns}
    return [
        stream_table(spark, data_dir, name, columns)
        for name, columns in table_columns.items()
    ]


def stream_requests(
    spark: SparkSession,
    path: str,
    features: str | StructType = TEXT_FEATURES_JSON,
    **options: str,
) -> DataFrame:
    """Stream a scorer's input: features, request id, submission time and admission flag."""
    return stream_files(spark, path, build_request_schema(features), **options)


def require_non_null(
    df: DataFrame, columns: Sequence[str], table_name: str
) -> DataFrame:
    """Fail the job that reads ``df`` if any of ``columns`` is null, without an extra scan."""
    all_non_null = reduce(and_, (F.col(column).isNotNull() for column in columns))
    null_error = F.raise_error(f"{table_name} has a row without {' or '.join(columns)}")
    return df.filter(F.when(all_non_null, True).otherwise(null_error))
