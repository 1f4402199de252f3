"""Selection of documents similar to a target dataset by importance resampling (Xie et al., 2023).

The corpus and target are each modelled as a histogram of hashed word n-grams. A document's weight
is the mean log ratio of the two over its n-grams. Adding Gumbel noise and taking the top-k scores
samples without replacement, in proportion to the exponential of that weight.

Each text is tokenized once. Only its bucket ids are materialized, and both the histogram and the
weights are computed from them. Only partial histograms and a narrow row per document are shuffled.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from scoredesk.llm.chunks import (
    lengths_to_bounds,
    map_texts,
    segment_positions,
    segment_sums,
)
from scoredesk.llm.rows import prefiltered_join, row_key
from scoredesk.llm.words import concat_texts
from scoredesk.plans.joins import unique_column_name, splittable_join
from scoredesk.plans.ranking import with_global_rank
from scoredesk.plans.workspace import materialize

# Word separators after lowercasing A-Z: every ASCII character except letters and digits.
_SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_NEXT_SEPARATOR = re.compile(rf"{_SEPARATOR}|\Z".encode())
# The pre-tokenizer uses many times its input size in memory, so chunk its input at separators.
_PIECE_BYTES = 2**12
_CHUNK_BYTES = 2**19


@dataclass(frozen=True)
class HashedNgrams:
    """Featurizer that buckets space-joined n-grams of 1 to ``longest`` words by CRC-32."""

    longest: int = 2
    buckets: int = 10_000

    def extract(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's word count and the bucket ids of its n-grams, packed as bytes."""
        raw, text_bounds = concat_texts(texts)
        lowered = raw.lower()
        starts, ends = _find_word_offsets(lowered).T
        bounds = np.searchsorted(starts, text_bounds)
        words = list(
            map(lowered.__getitem__, map(slice, starts.tolist(), ends.tolist()))
        )
        # Column j holds the hash of the (j + 1)-gram ending at each word.
        ngram_hashes = np.zeros((len(words), self.longest), np.uint32)
        checksums = list(map(zlib.crc32, words))
        ngram_hashes[:, 0] = checksums
        for j in range(1, self.longest):
            prefix_checksums = map(zlib.crc32, repeat(b" "), checksums)
            checksums = list(map(zlib.crc32, words[j:], prefix_checksums))
            ngram_hashes[j:, j] = checksums
        within_text = segment_positions(bounds)[:, None] >= np.arange(self.longest)
        packed = (ngram_hashes[within_text] % self.buckets).astype(self._dtype)
        offsets = (
            lengths_to_bounds(within_text.sum(axis=1))[bounds] * packed.itemsize
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(packed)]
        return [
            pa.array(np.diff(bounds)),
            pa.Array.from_buffers(pa.binary(), len(texts), buffers),
        ]

    def unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bucket ids of all texts, and the bounds of each text."""
        sizes = pc.binary_length(packed).to_numpy() // self._dtype.itemsize
        return np.frombuffer(
            b"".join(packed.to_numpy(False)), self._dtype
        ), lengths_to_bounds(sizes)

    @property
    def _dtype(self) -> np.dtype:
        return np.min_scalar_type(self.buckets - 1).newbyteorder("<")


def importance_weights(
    docs: DataFrame,
    target: DataFrame,
    ngrams: HashedNgrams = HashedNgrams(),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight`` (in millinats) for each row.

    Both histograms use add-one smoothing, so an empty target is treated as uniform. Log ratios and
    their mean are rounded down. Null, empty and wordless texts have no features and weight 0.
    Neither input is deduplicated. Other columns are dropped unless listed in ``carry``.
    """
    corpus = materialize(
        _features(docs.select("doc_id", "text", *carry), ngrams), "ngram-buckets"
    )
    corpus_counts = _smoothed_histogram(corpus, ngrams)
    target_counts = _smoothed_histogram(
        _features(target.select("text"), ngrams), ngrams
    )
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    log_ratios = np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios])

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, bounds = ngrams.unpack(batch["buckets"])
            counts = np.diff(bounds)
            weights = segment_sums(log_ratios[buckets], bounds) // np.maximum(counts, 1)
            with_counts = batch.drop_columns("buckets").append_column(
                "n_features", pa.array(counts)
            )
            yield with_counts.append_column("weight", pa.array(weights))

    schema = (
        corpus.drop("buckets").schema.add("n_features", "long").add("weight", "long")
    )
    return corpus.mapInArrow(compute_weights, schema)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
    ngrams: HashedNgrams = HashedNgrams(),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the output of :func:`importance_weights` with a noisy ``score`` and a ``rank``.

    Samples ``percent`` of the rows with at least ``min_words`` words, rounded down. Sampled rows
    are ranked from 1 by descending score, then ascending ``doc_id`` with nulls last; all others get
    a null rank. The noise depends only on ``seed`` and the id, so duplicates get adjacent ranks.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must be from 0 to 100, got {percent}")
    weights = importance_weights(docs, target, ngrams, carry)
    scored = materialize(
        weights.withColumn("score", F.col("weight") + _gumbel_noise(seed)), "scores"
    )
    is_eligible = F.col("n_words") >= min_words
    sample_size = percent * scored.filter(is_eligible).count() // 100
    sort_order = [
        is_eligible.desc(),
        F.desc("score"),
        F.asc_nulls_last("doc_id"),
        F.asc("n_features"),
    ]
    rank = F.col("rank")
    return with_global_rank(scored, sort_order).withColumn(
        "rank", F.when(rank <= sample_size, rank)
    )


def draw_documents(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
    ngrams: HashedNgrams = HashedNgrams(),
) -> DataFrame:
    """Return the full rows of ``docs`` sampled by :func:`resample`, with ``rank`` appended.

    Rows with the same id and text are treated as one document, which appears once per time it is
    sampled. Only sampled texts and Bloom filter false positives from :func:`prefiltered_join` are
    shuffled.
    """
    key = unique_column_name("row_key", docs)
    keyed = docs.drop("rank").withColumn(key, row_key())
    ranked = resample(keyed, target, percent, min_words, seed, ngrams, carry=[key])
    ranks = materialize(ranked.filter(F.isnotnull("rank")).select(key, "rank"), "drawn")
    sampled = prefiltered_join(
        keyed, ranks.select(key), key, "left_semi"
    ).dropDuplicates([key])
    return splittable_join(sampled, ranks, [key]).drop(key)


def _find_word_offsets(lowered: bytes) -> np.ndarray:
    """Return the start and end byte offsets of every word."""
    splitter = Split(Regex(f"{_SEPARATOR}+"), behavior="removed")
    offset_chunks, start = [np.empty(0, np.int64)], 0
    while start < len(lowered):
        end = _NEXT_SEPARATOR.search(lowered, start + _PIECE_BYTES).end()
        # Latin-1 decodes each byte to one character, so character offsets equal byte offsets.
        words = splitter.pre_tokenize_str(lowered[start:end].decode("latin-1"))
        offsets = chain.from_iterable(map(itemgetter(1), words))
        offset_chunks.append(np.fromiter(offsets, np.int64, 2 * len(words)) + start)
        start = end
    return np.concatenate(offset_chunks).reshape(-1, 2)


def _features(docs: DataFrame, ngrams: HashedNgrams) -> DataFrame:
    return map_texts(docs, ngrams.extract, "n_words long, buckets binary", _CHUNK_BYTES)


def _smoothed_histogram(features: DataFrame, ngrams: HashedNgrams) -> np.ndarray:
    """Count the features in each bucket, with add-one smoothing."""

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ngrams.buckets, np.int64)
        for batch in batches:
            counts += np.bincount(
                ngrams.unpack(batch["buckets"])[0], minlength=ngrams.buckets
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = features.select("buckets").mapInArrow(
        count_buckets, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    smoothed = np.ones(ngrams.buckets)
    smoothed[totals["bucket"].to_numpy()] += totals["n"].to_numpy()
    return smoothed


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise (x1000) from the first 32 bits of the SHA-256 of ``<seed>:<doc_id>``."""
    digest = F.sha2(
        F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(uniform)))
