"""Scorers and the parallel readers that run them.

A scorer is any function that adds a numeric ``score`` column to a batch or streaming DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoredesk.operators.envelope import project_replies

Scorer = Callable[[DataFrame], DataFrame]


def score_by_length(
    df: DataFrame, feature_col: str = "foo", output: str = "score"
) -> DataFrame:
    """Score a string column by its length in Unicode code points. Nulls get a null score."""
    return df.withColumn(output, F.length(feature_col))


def length_scorer(df: DataFrame) -> DataFrame:
    """Score by the length of ``foo``, or 0 if it is null. This is the default scorer."""
    return score_by_length(df).withColumn("score", F.coalesce("score", F.lit(0)))


def score_admitted(
    requests: DataFrame, scorer: Scorer = length_scorer, keep: Sequence[str] = ()
) -> DataFrame:
    """Return a reply for each admitted row, even if expired. A null score gives a null result."""
    return project_replies(scorer(requests.filter("admitted")), null_as=None, keep=keep)


def get_reader_count(spark: SparkSession, parallelism: int | None) -> int:
    """Return the number of readers: ``parallelism``, or Spark's default parallelism if None."""
    if parallelism is None:
        return spark.sparkContext.defaultParallelism
    if parallelism <= 0:
        raise ValueError(f"parallelism must be above 0, got {parallelism}")
    return parallelism


def distribute_to_readers(
    requests: DataFrame, parallelism: int | None = None
) -> DataFrame:
    """Hash-partition requests across readers by id and add the partition id as ``reader_no``.

    Ids are unique, so the load is balanced regardless of skew in callers, runs or timestamps.
    """
    n_readers = get_reader_count(requests.sparkSession, parallelism)
    # Partition by a hash of the id. Spark would eliminate a shuffle on the id itself after an
    # identical upstream shuffle, and could then coalesce the partitions.
    repartitioned = requests.repartition(n_readers, F.xxhash64("request_id"))
    return repartitioned.withColumn("reader_no", F.spark_partition_id())
