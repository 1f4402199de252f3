"""Feature extraction for the quality classifiers' two views, each a set of feature ids.

``content`` covers the words in the text, plus spelling and repetition statistics. ``metadata``
covers the page's source, declared language and length, plus its size, line structure and
compressibility. The two feature sets are disjoint.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoredesk.llm.chunks import (
    lengths_to_bounds,
    to_list_array,
    map_texts,
    segment_ids,
    segment_sums,
)
from scoredesk.llm.rows import row_key
from scoredesk.llm.words import ALPHANUMERIC_TABLE, concat_texts, split_words

VIEWS = ("content", "metadata")
# Thresholds per metric. A value emits one feature per threshold it reaches (thermometer encoding).
_NUM_BINS = 24
_SYMBOLS = np.array([0x20 < b < 0x7F and not chr(b).isalnum() for b in range(256)])


def extract_feature_views(docs: DataFrame) -> DataFrame:
    """Return ``row_key``, ``has_words`` and both views per row, treating null as a normal value."""
    declared_fields = {
        "source": F.col("source"),
        "lang": F.col("lang"),
        "length": F.floor(F.log2(F.greatest("n_chars", F.lit(1)))),
    }
    feature_ids = (
        F.hash(F.lit(name), value).bitwiseAND(2**31 - 1)
        for name, value in declared_fields.items()
    )
    keyed = docs.select(row_key(), F.array(*feature_ids).alias("declared"), "text")
    features = map_texts(
        keyed,
        _extract_text_features,
        "has_words boolean, content array<int>, shape array<int>",
    )
    return features.select(
        "row_key",
        "has_words",
        "content",
        F.array_union("declared", "shape").alias("metadata"),
    )


def _extract_text_features(texts: pa.Array) -> list[pa.Array]:
    raw, byte_bounds = concat_texts(texts)
    data = np.frombuffer(raw, np.uint8)
    sizes = np.diff(byte_bounds)
    words = split_words(texts, ALPHANUMERIC_TABLE)
    n_words = np.diff(words.bounds)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return segment_sums(mask, byte_bounds, np.int32)

    doc_word_pairs = segment_ids(words.bounds) << 31 | (words.hashes() >> 33).view(
        np.int64
    )
    doc_word_pairs, term_counts = np.unique(doc_word_pairs, return_counts=True)
    max_term_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_counts, doc_word_pairs >> 31, term_counts)
    inv_n_words = 1 / np.maximum(n_words, 1)
    style_features = _bin_features(
        (count_per_text((data >= ord("A")) & (data <= ord("Z"))) / sizes, 1 / 64, 1),
        (count_per_text(_SYMBOLS[data]) / sizes, 1 / 64, 1),
        (
            np.bincount(doc_word_pairs >> 31, minlength=len(texts)) * inv_n_words,
            1 / 64,
            1,
        ),
        (max_term_counts * inv_n_words, 1 / 64, 1),
    )
    compressor = zstandard.ZstdCompressor(level=1)
    compressed_sizes = np.array(
        [len(compressor.compress(text.as_buffer())) for text in texts]
    )
    shape_features = _bin_features(
        (sizes, 16, 2**20),
        (sizes / (count_per_text(data == ord("\n")) + 1), 8, 2**15),
        (sizes / count_per_text(data == ord(" ")), 3, 24),
        (compressed_sizes / sizes, 1 / 32, 1),
    )
    content_features = _build_feature_lists(
        len(texts), (doc_word_pairs >> 31, doc_word_pairs & (2**31 - 1)), style_features
    )
    return [
        pa.array(n_words > 0),
        content_features,
        _build_feature_lists(len(texts), shape_features),
    ]


def _bin_features(
    *metrics: tuple[np.ndarray, float, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Bin each (values, min threshold, max threshold) into row indices and negative feature ids."""
    threshold_masks = [
        values[:, None] >= np.geomspace(*limits, _NUM_BINS)
        for values, *limits in metrics
    ]
    row_indices, col_indices = np.nonzero(np.hstack(threshold_masks))
    return row_indices, -1 - col_indices


def _build_feature_lists(
    n_rows: int, *feature_groups: tuple[np.ndarray, np.ndarray]
) -> pa.Array:
    row_indices, feature_ids = (
        np.concatenate(arrays) for arrays in zip(*feature_groups)
    )
    bounds = lengths_to_bounds(np.bincount(row_indices, minlength=n_rows))
    return to_list_array(
        bounds, feature_ids[np.argsort(row_indices, kind="stable")].astype(np.int32)
    )
