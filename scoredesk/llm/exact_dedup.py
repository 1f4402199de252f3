"""Exact deduplication by progressive refinement, using only built-in Spark functions.

Texts are grouped by length, then groups with more than one row are split by a prefix hash. Only
the remaining duplicate candidates are re-read and hashed in full. No other text is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoredesk.llm.rows import (
    prefiltered_join,
    filter_by_decisions,
    row_key,
    dedup_priority,
    text_or_empty,
)
from scoredesk.plans.joins import lookup_join
from scoredesk.plans.workspace import materialize

PREFIX_LENGTH = 64


def remove_whitespace(text: Column) -> Column:
    """Normalize text for comparison by removing space, tab, LF, VT, FF and CR."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def find_exact_duplicates(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``row_key`` and ``carry`` per row.

    Texts are compared ignoring whitespace, so null, empty and blank texts form one group. Each
    group keeps the row with the most code points, breaking ties by smallest id, nulls last.
    Duplicate rows each count towards ``group_size`` and get the same result. ``carry`` names
    narrow columns of ``docs`` to pass through; all others are ignored.
    """
    normalized = docs.select(
        row_key(),
        remove_whitespace(text_or_empty()).alias("content"),
        F.struct(F.lit(True).alias("_present"), *carry).alias("carried"),
    )
    signatures = normalized.withColumns(
        {
            "length": F.octet_length("content"),
            "prefix": F.xxhash64(F.substring("content", 1, PREFIX_LENGTH)),
        }
    )
    signatures = materialize(signatures.drop("content"), "outlines")
    same_length = _rows_with_duplicate_keys(signatures, ["length"])
    same_prefix = _rows_with_duplicate_keys(
        same_length, ["length", "prefix"], source=signatures
    )

    candidate_keys = materialize(same_prefix.select("row_key").distinct(), "survivors")
    candidates = prefiltered_join(
        docs.select(row_key(), text_or_empty()), candidate_keys, "row_key", "left_semi"
    )
    digest = F.unhex(F.sha2(remove_whitespace(F.col("text")), 256)).alias("digest")
    hashed = candidates.select("row_key", F.length("text").alias("code_points"), digest)
    digests = materialize(hashed, "digests")
    groups = digests.groupBy("digest").agg(
        F.min(dedup_priority(-F.col("code_points")))["row_key"].alias("keeper"),
        F.count("*").alias("group_size"),
    )
    groups = materialize(groups.filter(F.col("group_size") > 1), "copy-groups")
    members = lookup_join(digests, groups, ["digest"]).select(
        "row_key", "keeper", "group_size"
    )

    canonical_key = F.coalesce("keeper", "row_key")
    return prefiltered_join(
        signatures, materialize(members.distinct(), "copies"), "row_key", "left"
    ).select(
        "row_key.doc_id",
        canonical_key["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (canonical_key == F.col("row_key")).alias("kept"),
        "row_key",
        *(F.col("carried")[name].alias(name) for name in carry),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one row per group of equal texts."""
    return filter_by_decisions(docs, find_exact_duplicates(docs), once=True)


def _rows_with_duplicate_keys(
    rows: DataFrame, on: list[str], source: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose ``on`` key occurs more than once."""
    duplicate_keys = rows.groupBy(*on).count().filter(F.col("count") > 1).select(*on)
    return lookup_join(
        rows, materialize(duplicate_keys, "shared"), on, "left_semi", source
    )
