"""Global ranking and top-N selection for arbitrarily large tables and groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoredesk.plans.joins import unique_column_name, lookup_join, salt
from scoredesk.plans.workspace import materialize

# The largest limit that Spark applies on the map side by default.
_MAP_SIDE_LIMIT = 1_000


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``.

    Spark pushes the limit below the shuffle, so each map task sends ``limit`` rows per group.
    """
    if not 0 < limit <= _MAP_SIDE_LIMIT:
        raise ValueError(f"limit must be from 1 to {_MAP_SIDE_LIMIT}, got {limit}")
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def with_global_rank(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a consecutive 1-based ``rank`` by ``order``. ``df`` is sampled first, so materialize it.

    Range partitions are sorted and numbered in parallel. Only one summary row per partition is
    shuffled to a single task to compute the rank offsets.
    """
    partition_col, row_id_col, offset_col = (
        unique_column_name(name, df) for name in ("_range", "_number", "_shift")
    )
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_exprs = {
        partition_col: F.spark_partition_id(),
        row_id_col: F.monotonically_increasing_id(),
    }
    numbered = materialize(sorted_df.withColumns(id_exprs), "ranges")
    partition_stats = numbered.groupBy(partition_col).agg(
        F.count("*").alias("rows"), F.max(row_id_col).alias("last")
    )
    last_rank = F.sum("rows").over(
        Window.partitionBy(F.col(partition_col) < 0).orderBy(partition_col)
    )
    offsets = materialize(
        partition_stats.select(
            partition_col, (last_rank - F.col("last")).alias(offset_col)
        ),
        "shifts",
    )
    ranked = lookup_join(numbered, offsets, [partition_col]).withColumn(
        "rank", F.col(row_id_col) + F.col(offset_col)
    )
    return ranked.drop(partition_col, row_id_col, offset_col)


def flag_first(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``is_first``, true only for row number 1 of each group by ``order``. For small groups."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("is_first", row_number == 1)


def flag_first_salted(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Run :func:`flag_first` on skewed groups: per salted shard, then across their first rows."""
    flagged_by_shard = flag_first(
        df.withColumn("_shard", salt(df)), [*group_cols, "_shard"], order
    )
    regrouped = flagged_by_shard.withColumn(
        "_shard", F.when(~F.col("is_first"), F.col("_shard"))
    )
    return (
        flag_first(regrouped, [*group_cols, "_shard"], order)
        .withColumn("is_first", F.col("is_first") & F.col("_shard").isNull())
        .drop("_shard")
    )
