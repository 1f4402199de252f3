"""Equi-joins whose left side may have hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

BROADCAST_MAX_ROWS = 200_000
BROADCAST_MAX_BYTES = 32 * 2**20
MAX_HOT_KEYS = 1_000
HOT_MIN_ROWS = 10_000
SALTS = 256


def unique_column_name(candidate: str, *tables: DataFrame) -> str:
    """Return a temporary column name that is not used in any of ``tables``, ignoring case."""
    existing_names = {name.lower() for table in tables for name in table.columns}
    while candidate.lower() in existing_names:
        candidate = f"_{candidate}"
    return candidate


def find_hot_keys(rows: DataFrame, on: Sequence[str]) -> list[int]:
    """Return hashes of the keys (at most 1,000) exceeding both 0.1% of rows and ``HOT_MIN_ROWS``.

    Builds a frequent-items sketch in one scan of the key columns. The estimate affects only
    partitioning, never query results.
    """
    top_keys = F.call_function(
        "approx_top_k", F.xxhash64(*on), F.lit(MAX_HOT_KEYS), F.lit(10 * MAX_HOT_KEYS)
    )
    n_rows, candidates = rows.agg(F.count("*"), top_keys).first()
    threshold = max(n_rows // MAX_HOT_KEYS, HOT_MIN_ROWS)
    return [key for key, count in candidates if count > threshold]


def is_hot_key(on: Sequence[str], hot: Sequence[int]) -> Column:
    """Return a predicate matching rows whose key was found by :func:`find_hot_keys`."""
    return F.xxhash64(*on).isin(list(hot))


def salt(rows: DataFrame) -> Column:
    """Return a salt in ``[0, SALTS)`` that spreads even duplicate rows and is stable on retry."""
    hashable_cols = [
        _quoted_column(f.name)
        for f in rows.schema
        if "map<" not in f.dataType.simpleString()
    ]
    return F.pmod(
        F.xxhash64(F.spark_partition_id(), *hashable_cols), F.lit(SALTS)
    ).cast("int")


def splittable_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split skewed partitions of ``rows``.

    AQE only splits joins that shuffle both sides themselves, not those that reuse an aggregation's
    shuffle. Adding a hash of the key to the join keys prevents that reuse. The key columns must
    have the same types on both sides.
    """
    hash_col = unique_column_name("_route", rows, other)
    key_hash = F.xxhash64(*on)
    left = rows.withColumn(hash_col, key_hash)
    right = other.withColumn(hash_col, key_hash)
    return left.join(right, [*on, hash_col], how).drop(hash_col)


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join two large tables, salting the hot keys of ``rows``.

    ``other`` must have few rows per key; only its hot-key rows are replicated. ``how`` is
    ``inner`` or one of the left joins. If ``rows`` is expensive to compute, pass the materialized
    ``source`` it derives from to detect hot keys there instead. AQE splits keys that are below
    the hot-key threshold but still too large for one task.
    """
    hot_keys = find_hot_keys(rows if source is None else source, on)
    if not hot_keys:
        return splittable_join(rows, other, on, how)
    salt_col = unique_column_name("_salt", rows, other)
    salted = rows.withColumn(
        salt_col, F.when(is_hot_key(on, hot_keys), salt(rows)).otherwise(0)
    )
    max_salt = F.when(is_hot_key(on, hot_keys), SALTS - 1).otherwise(0)
    replicated = other.withColumn(salt_col, F.explode(F.sequence(F.lit(0), max_salt)))
    return salted.join(replicated, [*on, salt_col], how).drop(salt_col)


def can_broadcast(table: DataFrame) -> bool:
    """Check whether ``table`` is within the broadcast row and byte limits. Triggers a scan."""
    variable_width_cols = [
        _quoted_column(field.name)
        for field in table.schema
        if _is_variable_width(field.dataType)
    ]
    row_bytes = (
        F.octet_length(F.to_json(F.struct(*variable_width_cols)))
        if variable_width_cols
        else F.lit(0)
    )
    n_rows, total_bytes = table.agg(F.count("*"), F.sum(row_bytes)).first()
    return n_rows <= BROADCAST_MAX_ROWS and (total_bytes or 0) <= BROADCAST_MAX_BYTES


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join a log to a narrow lookup table, broadcasting if it fits and salting otherwise.

    The table is scanned first to measure it, so it should be materialized or cheap to compute.
    """
    if can_broadcast(table):
        return rows.join(F.broadcast(table), list(on), how)
    return skew_join(rows, table, on, how, source)


def _quoted_column(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def _is_variable_width(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return any(_is_variable_width(field.dataType) for field in kind)
    return isinstance(kind, (StringType, BinaryType, ArrayType, MapType))
