"""Benchmark contamination detection using a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles, ordered by corpus frequency. A matching
document must contain all of them, so the prefix filter only needs the rarest one. Document shingles
are joined to those prefixes, candidates whose window would fall outside the document are dropped,
and the rest are verified against the window word for word.

The benchmark may be of any size. Only a size-bounded Bloom filter is broadcast; it prunes
non-matching shingles before the shuffles, and its false positives never affect the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoredesk.llm.chunks import (
    lengths_to_bounds,
    to_list_array,
    map_chunks,
    map_texts,
    segment_ids,
    segment_positions,
)
from scoredesk.llm.rows import filter_by_decisions, row_key
from scoredesk.llm.words import (
    ALPHANUMERIC_TABLE,
    Words,
    iter_ngram_hashes,
    split_words,
)
from scoredesk.plans.joins import lookup_join, splittable_join
from scoredesk.plans.workspace import materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
# A document is contaminated if benchmark windows cover at least 1 / divisor of its words.
CONTAMINATION_DIVISOR = 20
MAX_FILTER_BITS = 2**28
_PROBE_SHIFTS = (0, 18, 36)
_CANDIDATES_PER_BATCH = 20_000


@dataclass(frozen=True)
class _ShingleFilter:
    """A Bloom filter of shingles, with the shingle widths it contains."""

    bits: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, shingles: DataFrame) -> _ShingleFilter:
        count, widths = shingles.agg(F.count("*"), F.collect_set("width")).first()
        n_bits = min(max(2 ** (64 * count).bit_length(), 64), MAX_FILTER_BITS)
        probes = [
            F.shiftrightunsigned("shingle", n).bitwiseAND(n_bits - 1)
            for n in _PROBE_SHIFTS
        ]
        bit_blocks = (
            shingles.select(F.explode(F.array(*probes)).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("cell"))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("set"))
            .toArrow()
        )
        bits = np.zeros(n_bits // 64, np.int64)
        bits[bit_blocks["cell"].to_numpy()] = bit_blocks["set"].to_numpy()
        return cls(bits.view(np.uint64), widths)

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and hash of each shingle that may be in the filter."""
        positions = segment_positions(words.bounds)
        mask = 64 * len(self.bits) - 1
        starts = [np.empty(0, np.int64)]
        matches = [np.empty(0, np.uint64)]
        for width, hashes in enumerate(
            iter_ngram_hashes(words.hashes(), SHINGLE_WORDS), start=1
        ):
            if width in self.widths:
                last_idx = np.flatnonzero(positions >= width - 1)
                for shift in _PROBE_SHIFTS:
                    bit = hashes[last_idx] >> shift & mask
                    last_idx = last_idx[self.bits[bit >> 6] >> (bit & 63) & 1 == 1]
                starts.append(last_idx - width + 1)
                matches.append(hashes[last_idx])
        return np.concatenate(starts), np.concatenate(matches).view(np.int64)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    divisor: int = CONTAMINATION_DIVISOR,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans``, ``contaminated`` per row.

    ``benchmark`` has ``item_id`` and ``text``. A-Z is lower-cased, and words are split on
    non-alphanumeric ASCII characters. A window is ``window_words`` consecutive words of an item, or
    the whole item if it is shorter. ``spans`` lists each window match as a zero-based start word
    and a length; ``n_hit`` counts the words covered by any match; ``item_ids`` lists the matched
    items, sorted. A row is contaminated if matches cover at least ``1 / divisor`` of its words.

    Null, empty and wordless texts never match. An item with a null id can match but is not listed;
    duplicate items count once. Duplicate rows get the same result, and ``row_key`` is included.
    """
    if window_words < 1:
        raise ValueError("a window has one word at least")
    docs = docs.select(row_key(), "text")
    windows = materialize(_build_benchmark_windows(benchmark, window_words), "windows")
    prefixes = materialize(_select_rarest_shingles(windows, docs), "prefixes")
    candidates = materialize(_find_candidates(docs, prefixes, window_words), "probed")

    start = F.col("position") - F.col("offset")
    in_bounds = (start >= 0) & (start + F.col("length") <= F.col("n_words"))
    passage = F.slice(
        F.split("context", " "), F.col("lead") - F.col("offset") + 1, F.col("length")
    )
    occurrences = (
        lookup_join(
            candidates.filter(F.col("shingle").isNotNull()), prefixes, ["shingle"]
        )
        .filter(F.when(in_bounds, F.array_join(passage, " ") == F.col("window")))
        .select(
            "row_key", "window", F.struct(start.alias("start"), "length").alias("span")
        )
    )
    matches = _aggregate_matches(
        occurrences, windows.select("window", "item_id").distinct()
    )

    word_counts = candidates.filter(F.col("shingle").isNull()).select(
        "row_key", "n_words"
    )
    spans = F.sort_array(F.coalesce("spans", F.array()))
    covered = F.transform(
        spans, lambda span: F.sequence(span.start, span.start + span.length - 1)
    )
    n_hit = F.col("n_hit")
    return (
        splittable_join(word_counts, matches, ["row_key"], "left")
        .withColumn("n_hit", F.size(F.array_distinct(F.flatten(covered))).cast("long"))
        .select(
            "row_key.doc_id",
            "n_words",
            "n_hit",
            F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids"),
            spans.alias("spans"),
            ((n_hit > 0) & (divisor * n_hit >= F.col("n_words"))).alias("contaminated"),
            "row_key",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return ``docs`` without the rows that :func:`find_contamination` flags as contaminated."""
    results = find_contamination(docs, benchmark, **options)
    return filter_by_decisions(docs, results.withColumn("kept", ~F.col("contaminated")))


def _aggregate_matches(occurrences: DataFrame, items: DataFrame) -> DataFrame:
    """Collect ``spans`` and ``item_ids`` per matched row, joining each window once per row."""
    by_row = occurrences.groupBy("row_key").agg(
        F.collect_set("span").alias("spans"), F.collect_set("window").alias("windows")
    )
    by_row = materialize(by_row, "occurrences")
    matched_windows = by_row.select("row_key", F.explode("windows").alias("window"))
    items_by_row = splittable_join(matched_windows, items, ["window"]).groupBy(
        "row_key"
    )
    item_ids = items_by_row.agg(F.collect_set("item_id").alias("item_ids"))
    return by_row.drop("windows").join(item_ids, "row_key")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return ``item_id``, ``window``, ``length`` and ordered ``shingles`` of ``width`` words."""
    window_type = (
        "struct<window: string, length: long, width: long, shingles: array<long>>"
    )
    extract = partial(_extract_windows, window_words=window_words)
    items = map_texts(
        benchmark.select("item_id", "text"),
        extract,
        f"windows array<{window_type}>",
        2**20,
    )
    return items.select("item_id", F.inline("windows"))


def _extract_windows(texts: pa.Array, window_words: int) -> list[pa.Array]:
    words = split_words(texts, ALPHANUMERIC_TABLE)
    word_counts = np.diff(words.bounds)
    bounds = lengths_to_bounds(
        np.maximum(word_counts - window_words + 1, np.minimum(word_counts, 1))
    )
    item_idx = segment_ids(bounds)
    starts = words.bounds[item_idx] + segment_positions(bounds)
    lengths = np.minimum(word_counts[item_idx], window_words)
    widths = np.minimum(lengths, SHINGLE_WORDS)
    shingle_bounds = lengths_to_bounds(lengths - widths + 1)
    window_idx = segment_ids(shingle_bounds)
    last_idx = (
        starts[window_idx] + widths[window_idx] - 1 + segment_positions(shingle_bounds)
    )
    shingles = np.stack(list(iter_ngram_hashes(words.hashes(), SHINGLE_WORDS)))[
        widths[window_idx] - 1, last_idx
    ]
    columns = {
        "window": pa.array(words.runs(starts, starts + lengths), pa.string()),
        "length": lengths,
        "width": widths,
        "shingles": to_list_array(shingle_bounds, shingles.view(np.int64)),
    }
    return [
        to_list_array(
            bounds, pa.StructArray.from_arrays(columns.values(), list(columns))
        )
    ]


def _select_rarest_shingles(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each distinct window with its rarest shingle and that shingle's offset.

    Frequencies are counted over the whole corpus. A window containing a shingle that is absent
    from the corpus cannot match, so it is dropped.
    """
    shingles = windows.select(
        "window", "length", "width", F.posexplode("shingles").alias("offset", "shingle")
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(_ShingleFilter.of(shingles))

    def count_shingles(texts: pa.Array, _: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        _, hashes = bloom_filter.value.search(split_words(texts, ALPHANUMERIC_TABLE))
        yield pa.record_batch(
            list(np.unique(hashes, return_counts=True)), ["shingle", "count"]
        )

    partial_counts = map_chunks(
        docs.select("text"), count_shingles, "shingle long, count long"
    )
    frequencies = partial_counts.groupBy("shingle").agg(
        F.sum("count").alias("frequency")
    )
    sort_key = F.struct(
        F.coalesce("frequency", F.lit(0)).alias("frequency"), "shingle", "offset"
    )
    return (
        splittable_join(shingles, frequencies, ["shingle"], "left")
        .groupBy("window", "length", "width")
        .agg(F.min(sort_key).alias("rarest"))
        .filter(F.col("rarest.frequency") > 0)
        .select("window", "length", "width", "rarest.shingle", "rarest.offset")
    )


def _find_candidates(
    docs: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    """Emit one null-shingle row per document, plus one row per shingle that may match a prefix.

    Each candidate includes all the words that a window containing it could cover, ``lead`` of them
    before the shingle, so verification needs no join back to the texts.
    """
    bloom_filter = docs.sparkSession.sparkContext.broadcast(_ShingleFilter.of(prefixes))
    candidate_ddl = (
        "n_words long, shingle long, position long, lead long, context string"
    )
    schema = StructType([docs.schema["row_key"], *StructType.fromDDL(candidate_ddl)])
    names = schema.names

    def probe(
        texts: pa.Array, other_columns: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        words = split_words(texts, ALPHANUMERIC_TABLE)
        keys = other_columns["row_key"]
        word_counts = np.diff(words.bounds)
        null_columns = [
            pa.nulls(len(keys), dtype) for dtype in (*[pa.int64()] * 3, pa.string())
        ]
        yield pa.record_batch([keys, word_counts, *null_columns], names)
        all_starts, shingles = bloom_filter.value.search(words)
        for batch_start in range(0, len(shingles), _CANDIDATES_PER_BATCH):
            batch = slice(batch_start, batch_start + _CANDIDATES_PER_BATCH)
            starts = all_starts[batch]
            doc_idx = np.searchsorted(words.bounds, starts, side="right") - 1
            position = starts - words.bounds[doc_idx]
            lead = np.minimum(position, window_words - 1)
            ends = np.minimum(starts + window_words, words.bounds[doc_idx + 1])
            context = pa.array(words.runs(starts - lead, ends), pa.string())
            columns = [
                keys.take(doc_idx),
                word_counts[doc_idx],
                shingles[batch],
                position,
                lead,
                context,
            ]
            yield pa.record_batch(columns, names)

    return map_chunks(docs, probe, schema)
