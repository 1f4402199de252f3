"""Exact percentiles for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from scoredesk.plans.running import running_totals, value_bucket, with_range_bucket


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Compute ``n_values``, ``mean``, ``max`` and ``percentiles`` of ``value_col`` per group.

    Uses the nearest-rank method without interpolation: percentile p is the value at rank
    ceil(n_values * p / 100) in ascending order. Nulls are not ranked but are included in the row
    count ``n``. For pre-aggregated input, ``weight`` names the count column.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    counts = df.select(
        *group_cols, F.col(value_col).alias("_value"), row_weight.alias("n")
    )
    if isinstance(df.schema[value_col].dataType, IntegralType):
        bucket = value_bucket(F.col("_value"))
    else:
        value_counts = counts.groupBy(*group_cols, "_value").agg(F.sum("n").alias("n"))
        counts = with_range_bucket(value_counts, group_cols, "_value")
        bucket = F.col("bucket")
    counts = counts.withColumn(
        "places", F.when(F.col("_value").isNotNull(), F.col("n"))
    )
    ranked = running_totals(counts, group_cols, "_value", bucket, ["n", "places"])

    def percentile(percent: float) -> Column:
        quantile = Fraction(str(percent)) / 100
        rank = F.col("running_places")
        n_values = F.col("total_places")
        return F.min(
            F.when(
                rank * quantile.denominator >= n_values * quantile.numerator,
                F.col("_value"),
            )
        )

    return ranked.groupBy(*group_cols).agg(
        F.sum("n").alias("n"),
        F.coalesce(F.sum("places"), F.lit(0)).alias("n_values"),
        (
            F.sum(F.col("_value").cast("double") * F.col("places")) / F.sum("places")
        ).alias("mean"),
        F.max("_value").alias("max"),
        *[percentile(percent).alias(name) for name, percent in percentiles.items()],
    )
