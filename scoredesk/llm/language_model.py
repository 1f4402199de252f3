"""Join-based document scoring with a stupid-backoff n-gram model (Brants et al., 2007).

Texts are exploded into one row per document and distinct n-gram. Spark aggregates those rows into a
count table, joins them back with a hash-partitioned join, and sums the log scores per document. No
task holds the full model, so it can grow with the corpus.

:mod:`scoredesk.llm.packed_ngrams` scores a corpus against itself with far smaller shuffles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoredesk.llm.chunks import map_chunks, map_texts, segment_ids, segment_positions
from scoredesk.llm.rows import row_key
from scoredesk.llm.words import WHITESPACE_TABLE, iter_ngram_hashes, split_words
from scoredesk.plans.joins import splittable_join
from scoredesk.plans.workspace import materialize

ORDER = 3
BACKOFF = 0.4
_ROWS_PER_BATCH = 2**16


@dataclass(frozen=True)
class NgramModel:
    """A table of ``gram`` and ``count``, with the metadata needed for n-gram lookups."""

    counts: DataFrame
    order: int
    total_words: int
    exact: bool
    """If true, ``gram`` holds the space-joined words; otherwise it holds their 64-bit hash."""


def fit_ngram_model(
    corpus: DataFrame, order: int = ORDER, exact: bool = False
) -> NgramModel:
    """Count every n-gram of up to ``order`` words. Persist ``counts`` if the model will be reused.

    With a trillion hashed n-grams, one lookup in 18 million hits a hash collision. ``exact``
    avoids collisions at the cost of larger shuffles.
    """
    counts = _aggregate_ngram_counts(_explode_ngrams(corpus, order, exact))
    return NgramModel(counts, order, _total_words(_count_words(corpus)), exact)


def score_documents(
    docs: DataFrame, model: NgramModel, backoff: float = BACKOFF
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log_score`` (base 10) and ``perplexity`` per row.

    A-Z is lower-cased and words are split on ASCII whitespace. A word's score is the relative
    frequency of the longest n-gram in ``model`` ending at it, times ``backoff`` for each context
    word dropped. An unseen word backs off once more, to ``1 / (model.total_words + 1)``. A null,
    empty or blank text has 0 words, log score 0 and a null perplexity. Other columns are ignored.
    """
    matches = splittable_join(
        _explode_ngrams(docs, model.order, model.exact), model.counts, ["gram"]
    )
    word_counts = _count_words(docs).withColumn("model_words", F.lit(model.total_words))
    return _compute_scores(word_counts, matches, model.order, backoff)


def score_against_the_rest(
    docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF, exact: bool = False
) -> DataFrame:
    """Score each row as in :func:`score_documents`, using leave-one-out counts.

    A text included in its own model would never back off, and repetitive junk would score best.
    Duplicates of a row are separate rows, so they do contribute to its counts.
    """
    ngrams = _explode_ngrams(docs, order, exact)
    # Singleton n-grams appear in no other row, so pruning them does not affect the scores.
    counts = _aggregate_ngram_counts(ngrams).filter(F.col("count") > 1)
    other_rows_count = F.col("count") - F.size("places")
    matches = splittable_join(ngrams, counts, ["gram"]).filter(other_rows_count > 0)
    word_counts = materialize(_count_words(docs), "word-counts")
    word_counts = word_counts.withColumn(
        "model_words", _total_words(word_counts) - F.col("n_words")
    )
    return _compute_scores(
        word_counts, matches.withColumn("count", other_rows_count), order, backoff
    )


def with_perplexity(scores: DataFrame) -> DataFrame:
    """Add ``perplexity``, computed from ``log_score`` and ``n_words``; null if ``n_words`` is 0."""
    return scores.withColumn(
        "perplexity", F.pow(10, -F.try_divide("log_score", "n_words"))
    )


def _count_words(docs: DataFrame) -> DataFrame:
    def count(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(np.diff(split_words(texts, WHITESPACE_TABLE).bounds))]

    return map_texts(docs.select(row_key(), "text"), count, "n_words long")


def _total_words(word_counts: DataFrame) -> int:
    return word_counts.agg(F.sum("n_words")).first()[0] or 0


def _explode_ngrams(docs: DataFrame, order: int, exact: bool) -> DataFrame:
    """Return each row's distinct n-grams, with their ``width`` and end positions (``places``)."""
    if order < 1:
        raise ValueError("the order must be 1 at least")
    rows = docs.select(row_key(), "text")
    ngram_ddl = f"gram {'string' if exact else 'long'}, width int, places array<int>"
    schema = StructType([rows.schema["row_key"], *StructType.fromDDL(ngram_ddl)])
    names = schema.names

    def extract_ngrams(
        texts: pa.Array, other_columns: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        words = split_words(texts, WHITESPACE_TABLE)
        doc_idx = segment_ids(words.bounds)
        positions = segment_positions(words.bounds).astype(np.int32)
        for width, hashes in enumerate(
            iter_ngram_hashes(words.hashes(), order), start=1
        ):
            last_idx = np.flatnonzero(positions >= width - 1)
            if exact:
                ngrams = pa.array(
                    words.runs(last_idx - width + 1, last_idx + 1), pa.string()
                )
            else:
                ngrams = hashes[last_idx].view(np.int64)
            table = pa.table(
                {
                    "text": doc_idx[last_idx],
                    "gram": ngrams,
                    "place": positions[last_idx],
                }
            )
            table = table.group_by(["text", "gram"], False).aggregate(
                [("place", "list")]
            )
            keys = other_columns["row_key"].take(table["text"])
            widths = np.full(len(table), width, "i4")
            columns = [keys, table["gram"], widths, table["place_list"]]
            yield from pa.table(columns, names).to_batches(_ROWS_PER_BATCH)

    return map_chunks(rows, extract_ngrams, schema)


def _aggregate_ngram_counts(ngrams: DataFrame) -> DataFrame:
    return ngrams.groupBy("gram").agg(F.sum(F.size("places")).alias("count"))


def _find_longest_matches(matches: DataFrame, order: int) -> DataFrame:
    """Return the longest n-gram's ``width``, ``count`` and ``context`` count per matched word.

    An n-gram scores its last word and is the context for the next word. Unigrams have no context.
    """
    width = F.col("width")
    count = F.col("count")
    ends_here = F.col("step") == 0
    offsets = F.sequence(F.lit(0), (width < order).cast("int"))
    occurrences = matches.select(
        "row_key", width, count, F.explode("places").alias("place")
    )
    occurrences = occurrences.withColumn("step", F.explode(offsets))
    context_counts = (
        F.max(F.when(~ends_here & (width == n), count)) for n in range(order)
    )
    by_word = occurrences.groupBy("row_key", F.col("place") + F.col("step")).agg(
        F.max(F.when(ends_here, width)).alias("width"),
        # Among n-grams ending at the same word, the longest has the lowest count.
        F.min(F.when(ends_here, count)).alias("count"),
        F.array(*context_counts).alias("contexts"),
    )
    return by_word.filter(width.isNotNull()).withColumn(
        "context", F.element_at("contexts", width)
    )


def _compute_scores(
    word_counts: DataFrame, matches: DataFrame, order: int, backoff: float
) -> DataFrame:
    """Sum the matched words' log frequencies, then apply backoff and unseen-word penalties."""
    aggregations = {
        "frequencies": F.sum(F.log10(F.col("count") / F.coalesce("context", F.lit(1)))),
        "n_seen": F.count("*"),
        "n_single": F.count_if(F.col("width") == 1),
        "widths": F.sum("width"),
    }
    by_row = _find_longest_matches(matches, order).groupBy("row_key")
    sums = by_row.agg(*(expr.alias(name) for name, expr in aggregations.items()))
    n_words = F.col("n_words")
    model_words = F.col("model_words")
    total_ngrams = sum(
        F.greatest(n_words - offset, F.lit(0)) for offset in range(order)
    )
    log_score = (
        F.col("frequencies")
        + (total_ngrams - F.col("widths")) * math.log10(backoff)
        - F.col("n_single") * F.log10(F.greatest(model_words, F.lit(1)))
        - (n_words - F.col("n_seen")) * F.log10(model_words + 1)
    )
    rows = splittable_join(word_counts, sums, ["row_key"], "left").fillna(
        0, list(aggregations)
    )
    return with_perplexity(
        rows.select("row_key.doc_id", n_words, log_score.alias("log_score"))
    )
