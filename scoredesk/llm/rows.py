"""Helpers for row keys, deterministic sampling and filtering by keep/drop decisions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoredesk.plans.joins import (
    can_broadcast,
    unique_column_name,
    lookup_join,
    splittable_join,
)
from scoredesk.plans.workspace import materialize

# The Bloom filter uses one 64-bit word per four keys, capped here to bound its broadcast size.
FILTER_WORDS = 2**22
_BITS_PER_KEY = 4


def row_key() -> Column:
    """Build a row's key. It is never null, so it is safe to join on even if ``doc_id`` is null."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row_key")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def dedup_priority(*order_by: Column) -> Column:
    """Build a sort key whose minimum is the row to keep: by ``order_by``, then id, nulls last."""
    ranks = [col.alias(f"rank_{n}") for n, col in enumerate(order_by)]
    return F.struct(*ranks, F.col("row_key.doc_id").isNull().alias("no_id"), "row_key")


def draw(rows: DataFrame, group_cols: Sequence[str], limit: int) -> DataFrame:
    """Sample the ``limit`` distinct rows with the lowest ``row_key`` hashes from each group.

    ``rows`` is read twice, so it should be materialized. Rows are prefiltered by a hash threshold
    based on group size, so a task gets only about ``2 * limit`` rows per group, however large.
    """
    key_hash = F.xxhash64("row_key")
    group_key = F.struct(F.lit(0).alias("_all"), *group_cols).alias("_group")
    grouped = rows.select("*", group_key)
    sizes = grouped.groupBy("_group").agg(
        F.approx_count_distinct(key_hash, 0.02).alias("_size")
    )
    is_candidate = (key_hash / 2.0**64 + 0.5) * F.col("_size") <= 2 * limit + 100
    if group_cols:
        with_sizes = lookup_join(grouped, materialize(sizes, "sizes"), ["_group"])
    else:
        with_sizes = grouped.withColumn(
            "_size", F.lit(sum(row[1] for row in sizes.collect()))
        )
    candidates = with_sizes.filter(is_candidate)
    rank = F.row_number().over(
        Window.partitionBy("_group").orderBy(key_hash, *rows.columns)
    )
    ranked = candidates.distinct().withColumn("_place", rank)
    return ranked.filter(F.col("_place") <= limit).select(rows.columns)


def prefiltered_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str
) -> DataFrame:
    """Left, semi or anti join wide rows to a materialized table that matches a minority of them.

    If ``lookup`` is too large to broadcast, a Bloom filter of its keys is broadcast instead, and
    only rows that might match are shuffled and joined. The filter never affects the result; a
    saturated filter only causes more rows to be shuffled.
    """
    if can_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key, how)
    word_col, bits_col = (
        unique_column_name(name, rows, lookup) for name in ("_word", "_bits")
    )
    word_idx = F.pmod(
        F.xxhash64(key), F.lit(min(lookup.count() // 4 + 1, FILTER_WORDS))
    )
    one = F.lit(1).cast("long")
    shifts = (F.hash(key, F.lit(salt)) for salt in range(_BITS_PER_KEY))
    flags = (F.call_function("shiftleft", one, shift) for shift in shifts)
    mask = reduce(lambda left, right: left.bitwiseOR(right), flags)
    bloom_filter = lookup.groupBy(word_idx.alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    probed = rows.withColumn(word_col, word_idx).join(
        F.broadcast(bloom_filter), word_col, "left"
    )
    might_match = F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    joined = splittable_join(
        probed.filter(might_match).drop(word_col, bits_col), lookup, [key], how
    )
    if how == "left_semi":
        return joined
    return joined.unionByName(
        probed.filter(~might_match).drop(word_col, bits_col), allowMissingColumns=True
    )


def filter_by_decisions(
    docs: DataFrame, decisions: DataFrame, once: bool = False
) -> DataFrame:
    """Drop the rows of ``docs`` that are rejected in ``decisions`` (``row_key``, ``kept``).

    If ``once`` is set, also deduplicate rows with the same id and text. The only texts shuffled are
    those that the Bloom filter in :func:`prefiltered_join` flags as candidates for removal.
    """
    key = unique_column_name("row_key", docs)
    decisions_by_key = decisions.groupBy(F.col("row_key").alias(key)).agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("rows")
    )
    rejected_or_duplicate = materialize(
        decisions_by_key.filter(~F.col("kept") | (F.lit(once) & (F.col("rows") > 1))),
        "drop",
    )
    keyed = docs.withColumn(key, row_key())
    filtered = prefiltered_join(
        keyed, rejected_or_duplicate.select(key), key, "left_anti"
    )
    duplicate_keys = rejected_or_duplicate.filter("kept").select(key)
    if once and not duplicate_keys.isEmpty():
        deduplicated = prefiltered_join(
            keyed, duplicate_keys, key, "left_semi"
        ).dropDuplicates([key])
        filtered = filtered.union(deduplicated)
    return filtered.drop(key)
