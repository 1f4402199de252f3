"""Exact BM25 top-k retrieval over a corpus, using integer scores.

Queries are processed in blocks of bounded size. For each block, one scan computes every document's
length and its frequencies of the block's terms, from which Spark aggregates the corpus statistics.
Each task then splits its documents into shards, builds an impact index per shard and searches it
with :mod:`scoredesk.llm.best_positions`. Sharding by document rather than by term avoids skew from
very common terms, and only a few hits per query and shard are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoredesk.functions.clock import truncating_divide
from scoredesk.llm.best_positions import ImpactIndex
from scoredesk.llm.chunks import (
    lengths_to_bounds,
    to_list_array,
    map_texts,
    segment_ids,
)
from scoredesk.llm.rows import text_or_empty
from scoredesk.llm.words import ALPHANUMERIC_TABLE, split_words
from scoredesk.plans.running import running_totals
from scoredesk.plans.workspace import materialize, new_folder_path

# Target size of a query block. The query that crosses this limit is the last one in its block.
BLOCK_BYTES = 8 * 2**20
SHARD_POSTINGS = 2**20
_QUERY_OVERHEAD = 64


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters: term frequency saturation (k1) and document length normalization (b)."""

    k1_tenths: int = 8
    b_percent: int = 75


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries, with each query's distinct terms stored as indices into ``vocabulary``."""

    item_ids: pa.Array
    vocabulary: pa.Array
    terms: pa.Array
    repeats: pa.Array


@dataclass(frozen=True)
class _CorpusStats:
    """Corpus-level statistics and IDF weights for BM25 scoring."""

    formula: Bm25Params
    n_documents: int
    total_length: int
    weights: np.ndarray

    def impact_lists(self, shard: pa.Table) -> ImpactIndex:
        postings = shard["terms"].combine_chunks()
        terms = postings.flatten().to_numpy()
        doc_indices = postings.value_parent_indices().to_numpy()
        tf = shard["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        # Use Python integers, since length times document count can overflow 64 bits.
        lengths = shard["length"].to_numpy().astype(object)
        b = self.formula.b_percent
        norms = (100 - b + b * lengths * self.n_documents // self.total_length).astype(
            np.int64
        )
        saturated_tf = (
            10**9 * tf // (1000 * tf + self.formula.k1_tenths * norms[doc_indices])
        )
        impacts = self.weights[terms] * saturated_tf
        positive = impacts > 0
        return ImpactIndex(
            terms[positive], doc_indices[positive], impacts[positive], len(self.weights)
        )


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    params: Bm25Params = Bm25Params(),
    shard_postings: int = SHARD_POSTINGS,
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` of the top ``k`` documents per query.

    ``queries`` must have ``item_id`` and ``text``. Terms are sequences of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased; every occurrence of a query term counts. Scores are
    about 1e9 times standard BM25 without the (k1 + 1) factor. Only positive scores are returned, with
    ties broken by ascending ``doc_id``, nulls last. ``shard_postings`` bounds memory use per task.

    Null or empty text has no terms: such queries return no hits, and such documents are excluded
    from results and corpus statistics. Duplicate documents are counted and ranked once per row.
    Identical queries are deduplicated; queries with the same id but different text are ranked
    separately. Other columns are ignored.
    """
    if k < 1:
        raise ValueError(f"k must be 1 at least, got {k}")
    spark = docs.sparkSession
    id_fields = [queries.schema["item_id"], docs.schema["doc_id"]]
    schema = StructType(
        [*id_fields, *StructType.fromDDL("query long, score long")]
    ).toNullable()
    hit_paths = []
    for block in _iter_query_blocks(queries):
        candidates = _search_all_shards(docs, block, k, params, shard_postings, schema)
        hit_paths.append(new_folder_path(spark, "hits"))
        _rank_top_k(candidates, k).write.parquet(hit_paths[-1])
    hits = spark.read.schema(StructType(list(schema)).add("rank", "integer")).parquet(
        *hit_paths
    )
    return hits.select("item_id", "rank", "doc_id", "score")


def _iter_query_blocks(queries: DataFrame) -> Iterator[_QueryBlock]:
    """Deduplicate the queries and yield them in blocks of about ``BLOCK_BYTES``."""
    text = F.make_valid_utf8(text_or_empty()).cast("binary").alias("text")
    size = F.octet_length("text") + _QUERY_OVERHEAD
    distinct_df = queries.select("item_id", text).distinct()
    distinct_df = distinct_df.withColumns(
        {"lot": F.xxhash64("item_id", "text"), "size": size}
    )
    running_sizes = running_totals(
        distinct_df, [], "lot", F.shiftright("lot", 52), ["size"]
    )
    block = truncating_divide(F.col("running_size") - F.col("size"), BLOCK_BYTES).alias(
        "block"
    )
    assigned_df = materialize(
        distinct_df.join(running_sizes.select("lot", block), "lot"), "queries"
    )
    for (block_id,) in assigned_df.select("block").distinct().collect():
        block_table = (
            assigned_df.filter(F.col("block") == block_id).toArrow().combine_chunks()
        )
        texts = block_table["text"].chunk(0).cast(pa.binary())
        vocabulary = split_words(texts, ALPHANUMERIC_TABLE).array().unique()
        _, terms, term_freqs = _count_terms(texts, vocabulary)
        yield _QueryBlock(
            block_table["item_id"].chunk(0), vocabulary, terms, term_freqs
        )


def _count_terms(texts: pa.Array, vocabulary: pa.Array) -> list[pa.Array]:
    """Return each text's length in terms, its in-vocabulary term ids and their frequencies."""
    words = split_words(texts, ALPHANUMERIC_TABLE)
    term_ids = pc.index_in(words.array(), vocabulary).fill_null(-1).to_numpy()
    pairs = (segment_ids(words.bounds) << 32 | term_ids)[term_ids >= 0]
    pairs, counts = np.unique(pairs, return_counts=True)
    bounds = np.searchsorted(pairs, np.arange(len(texts) + 1) << 32)
    by_text = (
        to_list_array(bounds, column.astype(np.int32))
        for column in (pairs & (2**32 - 1), counts)
    )
    return [pa.array(np.diff(words.bounds)), *by_text]


def _search_all_shards(
    docs: DataFrame,
    queries: _QueryBlock,
    k: int,
    params: Bm25Params,
    shard_postings: int,
    schema: StructType,
) -> DataFrame:
    """Return up to ``k`` candidates per query and shard, a superset of the global top ``k``."""
    sc = docs.sparkSession.sparkContext
    broadcast_queries = sc.broadcast(queries)
    term_counts = map_texts(
        docs.select("doc_id", "text"),
        lambda texts: _count_terms(texts, broadcast_queries.value.vocabulary),
        "length long, terms array<int>, counts array<int>",
    )
    term_counts = materialize(term_counts.filter(F.col("length") > 0), "term-counts")
    broadcast_stats = sc.broadcast(
        _compute_corpus_stats(term_counts, len(queries.vocabulary), params)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        min_scores = np.ones(len(broadcast_queries.value.item_ids), np.int64)
        for shard in _shards(batches, shard_postings):
            yield _search_shard(
                shard, broadcast_queries.value, broadcast_stats.value, k, min_scores
            )

    return term_counts.mapInArrow(search_partition, schema)


def _compute_corpus_stats(
    term_counts: DataFrame, n_terms: int, params: Bm25Params
) -> _CorpusStats:
    n_documents, total_length = term_counts.agg(F.count("*"), F.sum("length")).first()
    doc_freqs = (
        term_counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    idf = np.zeros(n_terms, np.int64)
    idf[doc_freqs["term"].to_numpy()] = [
        math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))
        for doc_freq in doc_freqs["count"].to_pylist()
    ]
    return _CorpusStats(params, n_documents, total_length, idf)


def _shards(
    batches: Iterator[pa.RecordBatch], shard_postings: int
) -> Iterator[pa.Table]:
    """Yield shards that end once they reach ``shard_postings``, sorted by ``doc_id`` to break ties."""
    buffered, capacity = [], shard_postings
    for batch in batches:
        sizes = batch["terms"].value_lengths().to_numpy().astype(np.int64) + 1
        while sizes.sum() >= capacity:
            split_at = np.searchsorted(np.cumsum(sizes), capacity) + 1
            yield pa.Table.from_batches([*buffered, batch[:split_at]]).sort_by("doc_id")
            buffered = []
            capacity = shard_postings
            batch = batch[split_at:]
            sizes = sizes[split_at:]
        buffered.append(batch)
        capacity -= sizes.sum()
    if capacity < shard_postings:
        yield pa.Table.from_batches(buffered).sort_by("doc_id")


def _search_shard(
    shard: pa.Table,
    queries: _QueryBlock,
    stats: _CorpusStats,
    k: int,
    min_scores: np.ndarray,
) -> pa.RecordBatch:
    """Return a shard's hits, saving each query's k-th score in ``min_scores`` for the next shard."""
    index = stats.impact_lists(shard)
    results = []
    for query_index, (terms, term_freqs) in enumerate(
        zip(queries.terms, queries.repeats)
    ):
        hits = index.top(
            terms.values.to_numpy(),
            term_freqs.values.to_numpy(),
            k,
            min_scores[query_index],
        )
        results.append(hits)
        if len(hits.scores) == k:
            min_scores[query_index] = hits.scores[-1]
    doc_indices, scores, _ = zip(*results)
    query_indices = segment_ids(
        lengths_to_bounds([len(query_scores) for query_scores in scores])
    )
    return pa.record_batch(
        {
            "item_id": queries.item_ids.take(query_indices),
            "doc_id": shard["doc_id"]
            .combine_chunks()
            .take(np.concatenate(doc_indices)),
            "query": query_indices,
            "score": np.concatenate(scores),
        }
    )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
