"""Leave-one-out Stupid Backoff scoring of a corpus, using packed binary columns.

The steps and scores match :mod:`scoredesk.llm.language_model`: explode, count by hash partition,
join, and sum per document. However, shuffling one row per n-gram moves many times the size of the
text. Documents are instead packed into *blocks* of a few megabytes, and each block queries a
:class:`~scoredesk.llm.count_network.CountNetwork` for the counts of its distinct n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from scoredesk.llm.chunks import (
    lengths_to_bounds,
    to_list_array,
    map_chunks,
    segment_ids,
    segment_positions,
    segment_sums,
)
from scoredesk.llm.count_network import (
    COUNT_REQUEST_SCHEMA,
    CountNetwork,
    pack,
    argsort_with_run_starts,
    decode_totals,
    unpack,
)
from scoredesk.llm.language_model import BACKOFF, ORDER, with_perplexity
from scoredesk.llm.words import (
    WHITESPACE_TABLE,
    hash_words,
    iter_ngram_hashes,
    split_words,
)

BLOCK_BYTES = 8 * 2**20
# Corpus bytes per count network node. This bounds the number of counts each task handles.
NODE_BYTES = 4 * 2**20
_NODES_PER_TASK = 4


def score_against_the_rest(
    docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF
) -> DataFrame:
    """Compute :func:`scoredesk.llm.language_model.score_against_the_rest` using 64-bit hashes."""
    if order < 1:
        raise ValueError("the order must be 1 at least")
    total_words, network = _plan_count_network(docs)
    blocks = _encode_blocks(docs, network.tasks)
    schema = (
        StructType([docs.schema["doc_id"]])
        .add("n_words", "long")
        .add("log_score", "double")
    )

    def emit_count_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            keys, counts = np.unique(_ngram_keys(block, order)[0], return_counts=True)
            if len(keys):
                yield from network.ask(block["block"], keys, counts).to_batches()

    def score(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(
            block, decode_totals(responses), order, total_words, backoff
        )

    responses = network.answer(
        blocks.mapInArrow(emit_count_requests, COUNT_REQUEST_SCHEMA)
    )
    by_block = blocks.groupBy("block").cogroup(responses.groupBy("sender"))
    return with_perplexity(by_block.applyInArrow(score, schema.toNullable()))


def _plan_count_network(docs: DataFrame) -> tuple[int, CountNetwork]:
    """Return the total word count and a count network sized for the corpus."""

    def measure_chunk(texts: pa.Array, _: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = split_words(texts, WHITESPACE_TABLE)
        yield pa.record_batch(
            {"words": [int(words.bounds[-1])], "bytes": [len(words.data)]}
        )

    chunk_sizes = map_chunks(
        docs.select("text"), measure_chunk, "words long, bytes long"
    )
    total_words, total_bytes = (
        total or 0 for total in chunk_sizes.agg(F.sum("words"), F.sum("bytes")).first()
    )
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_nodes = max(total_bytes // NODE_BYTES + 1, n_partitions)
    return total_words, CountNetwork.of(
        n_nodes, max(n_nodes // _NODES_PER_TASK, n_partitions)
    )


def _encode_blocks(docs: DataFrame, tasks: int) -> DataFrame:
    """Encode documents as blocks of word IDs. Sorting keeps blocks deterministic on task retry."""
    doc_ids_type = ArrayType(docs.schema["doc_id"].dataType)
    schema_ddl = "block long, lengths binary, vocabulary binary, words binary"
    schema = StructType.fromDDL(schema_ddl).add("doc_ids", doc_ids_type)
    column_names = schema.names

    def encode(texts: pa.Array, others: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = split_words(texts, WHITESPACE_TABLE)
        vocabulary, word_ids = words.encode()
        # Give frequent words the smallest IDs, which compress best.
        by_frequency = np.argsort(-np.bincount(word_ids), kind="stable")
        compressed_vocabulary = zstandard.compress(
            b"".join(map(vocabulary.__getitem__, by_frequency.tolist()))
        )
        packed_fields = (
            pack(np.diff(words.bounds)),
            compressed_vocabulary,
            pack(np.argsort(by_frequency)[word_ids]),
        )
        block_id = (
            TaskContext.get().partitionId() << 32 | others["number"][0].as_py() % 2**32
        )
        doc_ids = to_list_array(np.array([0, len(texts)]), others["doc_id"])
        yield pa.record_batch(
            [[block_id], *([field] for field in packed_fields), doc_ids], column_names
        )

    sorted_docs = docs.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    numbered_docs = sorted_docs.withColumn("number", F.monotonically_increasing_id())
    return map_chunks(numbered_docs, encode, schema, BLOCK_BYTES).repartition(
        tasks, "block"
    )


def _ngram_keys(
    block: dict, order: int
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return a block's n-gram keys (shortest first), text bounds and end positions per order."""
    bounds = lengths_to_bounds(unpack(block["lengths"]).astype(np.int64))
    word_positions = segment_positions(bounds)
    ends_by_order = [
        np.flatnonzero(word_positions >= context_length)
        for context_length in range(order)
    ]
    vocabulary_hashes = hash_words(zstandard.decompress(block["vocabulary"]).split())
    hashes_by_order = iter_ngram_hashes(
        vocabulary_hashes[unpack(block["words"])], order
    )
    return (
        np.concatenate(
            [hashes[ends] for hashes, ends in zip(hashes_by_order, ends_by_order)]
        ),
        bounds,
        ends_by_order,
    )


def _score_block(
    blocks: pa.Table, totals: np.ndarray, order: int, total_words: int, backoff: float
) -> pa.Table:
    """Sum word scores per document, using the longest observed n-gram or the unseen-word score."""
    (block,) = blocks.to_pylist()
    keys, bounds, ends_by_order = _ngram_keys(block, order)
    doc_indices = segment_ids(bounds)
    lengths = np.diff(bounds)
    ngram_counts = _leave_one_out_counts(
        keys, totals, doc_indices[np.concatenate(ends_by_order)]
    )
    context_counts = (total_words - lengths[doc_indices]).astype(np.float64)

    scores = -np.log10(context_counts + 1)
    for ends, order_counts in zip(
        ends_by_order,
        np.split(
            ngram_counts, lengths_to_bounds([len(e) for e in ends_by_order])[1:-1]
        ),
    ):
        counts = np.zeros(len(doc_indices))
        counts[ends] = order_counts
        scores[ends] += math.log10(backoff)
        seen = np.flatnonzero((counts > 0) & (context_counts > 0))
        scores[seen] = np.log10(counts[seen] / context_counts[seen])
        context_counts = np.roll(counts, 1)
    doc_ids = blocks["doc_ids"].combine_chunks().flatten()
    doc_scores = segment_sums(scores, bounds)
    return pa.table({"doc_id": doc_ids, "n_words": lengths, "log_score": doc_scores})


def _leave_one_out_counts(
    keys: np.ndarray, totals: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Return each key's corpus count minus its count in its own document.

    ``totals`` holds the corpus counts of the sorted distinct keys.
    """
    sort_order, is_key_start = argsort_with_run_starts(keys)
    run_starts = np.flatnonzero(
        is_key_start | (np.diff(doc_indices[sort_order], prepend=-1) != 0)
    )
    in_doc_counts = np.diff(run_starts, append=len(keys))
    counts = np.empty(len(keys))
    counts[sort_order] = totals.view(np.int64)[np.cumsum(is_key_start) - 1] - np.repeat(
        in_doc_counts, in_doc_counts
    )
    return counts
