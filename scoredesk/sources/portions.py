"""Split a stored log into chunks to simulate incremental arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoredesk.sources.files import glob


def split_into_files(df: DataFrame, output_dir: str, min_files: int) -> list[str]:
    """Write a log to at least ``min_files`` files, given enough rows, and return their paths."""
    df.write.option("maxRecordsPerFile", max(df.count() // min_files, 1)).parquet(
        output_dir
    )
    return glob(df.sparkSession, f"{output_dir}/part-*")


def split_at_time_midpoint(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split requests at the midpoint of the admitted requests' ``logged_at`` range.

    If two or more requests were admitted, each half contains at least one of them.
    """
    arrival_key = F.struct(F.unix_micros("logged_at").alias("at"), "request_id")
    first, last = (
        requests.filter("admitted").agg(F.min(arrival_key), F.max(arrival_key)).first()
    )
    if first is None:
        return requests, requests.limit(0)
    midpoint = F.timestamp_micros(F.lit((first.at + last.at) // 2))
    in_first_half = (F.col("logged_at") < midpoint) | (
        F.col("request_id") == first.request_id
    )
    return requests.filter(in_first_half), requests.filter(~in_first_half)
