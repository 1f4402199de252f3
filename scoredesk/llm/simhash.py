"""SimHash near-duplicate detection: cluster texts by the Hamming distance of their fingerprints."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoredesk.llm.chunks import (
    lengths_to_bounds,
    map_texts,
    segment_ids,
    segment_positions,
    segment_sums,
)
from scoredesk.llm.components import find_component_roots
from scoredesk.llm.covering import find_similarity_edges
from scoredesk.llm.rows import filter_by_decisions, row_key, dedup_priority
from scoredesk.llm.words import WHITESPACE_TABLE, split_words
from scoredesk.plans.joins import lookup_join, splittable_join
from scoredesk.plans.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return ``row_key`` and the 64-bit SimHash ``fingerprint`` of every row.

    A-Z is lowercased and text is split on ASCII whitespace. A bit is set if it is set in the XXH64
    of more than half the shingles, including duplicates, so a tie gives 0. Text with fewer than
    ``shingle_words`` words forms a single shingle; null, empty or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has one word at least")
    fingerprint_batch = partial(_compute_fingerprints, shingle_words=shingle_words)
    return map_texts(
        docs.select(row_key(), "text"), fingerprint_batch, "fingerprint long"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    n_blocks: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``row_key`` for each row.

    Fingerprints within Hamming distance ``max_distance`` share an edge; fingerprint 0 is not a
    special case. ``component_id`` is the smallest id in the connected component (nulls last), and
    the row with that id is marked ``kept``. Duplicate rows get the same result. Fingerprints are
    deduplicated before the similarity search.
    """
    hashed_df = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct_df = hashed_df.groupBy("fingerprint").agg(
        F.min(dedup_priority()).alias("senior")
    )
    distinct_df = materialize(distinct_df, "distinct-fingerprints")
    roots = find_component_roots(
        find_similarity_edges(distinct_df, max_distance, n_blocks)
    )
    components = lookup_join(
        distinct_df,
        roots.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    representatives = components.groupBy("root").agg(
        F.min("senior")["row_key"].alias("keeper")
    )
    assignments = splittable_join(
        components.select("fingerprint", "root"), representatives, ["root"]
    )
    return splittable_join(hashed_df, assignments, ["fingerprint"]).select(
        "row_key.doc_id",
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        (F.col("keeper") == F.col("row_key")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one row per connected component."""
    return filter_by_decisions(
        docs, find_near_duplicates(docs, shingle_words, max_distance), once=True
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[pa.Array]:
    words = split_words(texts, WHITESPACE_TABLE)
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    bounds = lengths_to_bounds(shingle_counts)
    text_indices = segment_ids(bounds)
    starts = words.bounds[text_indices] + segment_positions(bounds)
    shingles = words.runs(
        starts, np.minimum(starts + shingle_words, words.bounds[text_indices + 1])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    result = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        set_bit_counts = segment_sums(hashes >> bit & 1, bounds)
        result |= (2 * set_bit_counts > shingle_counts).astype(np.uint64) << bit
    return [pa.array(result.view(np.int64))]
