"""Running totals that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A bucket holds at most 2**14 distinct values.
BUCKET_BITS = 14


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: str,
    bucket: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Sum ``value_cols`` per group and ``order``, adding ``running_`` and ``total_`` sums.

    ``bucket`` must be non-decreasing in ``order``. The aggregation also yields one subtotal row
    per bucket. Only the subtotals are shuffled to one task per group, where each becomes the
    prefix sum of the preceding buckets. Each then sorts first in its own bucket as the offset.
    """
    bucket_key = [*group_cols, "_bucket"]
    is_subtotal = F.col("_subtotal")
    sums = (
        df.withColumn("_bucket", bucket)
        .groupingSets([[*bucket_key, order], bucket_key], *bucket_key, order)
        .agg(
            (F.grouping(order) == 1).alias("_subtotal"),
            *[F.sum(v).alias(v) for v in value_cols],
        )
        .withColumn("_stays_in", F.when(~is_subtotal, F.struct("_bucket")))
    )
    subtotal_window = Window.partitionBy(*group_cols, "_stays_in").orderBy("_bucket")
    preceding_window = subtotal_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = subtotal_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_offsets = sums.withColumns(
        {
            v: F.when(is_subtotal, F.sum(v).over(preceding_window)).otherwise(F.col(v))
            for v in value_cols
        }
        | {f"total_{v}": F.sum(v).over(full_window) for v in value_cols}
    )
    running_window = (
        Window.partitionBy(*bucket_key)
        .orderBy(is_subtotal.desc(), order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    results = {f"running_{v}": F.sum(v).over(running_window) for v in value_cols}
    results |= {
        f"total_{v}": F.first(f"total_{v}").over(running_window) for v in value_cols
    }
    return (
        with_offsets.withColumns(results)
        .filter(~is_subtotal)
        .select(*group_cols, order, *value_cols, *results)
    )


def with_range_bucket(
    df: DataFrame, group_cols: Sequence[str], order: str
) -> DataFrame:
    """Add a ``bucket`` id for every ``2**BUCKET_BITS`` consecutive rows sorted by (group, order).

    Use this when the value distribution is unknown. ``df`` must have one row per group and value.
    Range boundaries depend on sampling, so materialize the result if a plan reads it twice.
    """
    sorted_df = df.repartitionByRange(*group_cols, order).sortWithinPartitions(
        *group_cols, order
    )
    return sorted_df.withColumn("bucket", value_bucket(F.monotonically_increasing_id()))


def value_bucket(int_value: Column) -> Column:
    """Return the high-order bits of an integer as its bucket id."""
    return F.shiftright(int_value, BUCKET_BITS)
