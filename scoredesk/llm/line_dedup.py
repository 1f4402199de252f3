"""Cross-document line deduplication: keep each duplicate line only in its first document.

Lines are hashed to 128 bits and counted by aggregation. The distinct hashes are split into shards,
each a minimal perfect hash function that indexes three flat arrays: fingerprint, document count,
and first document ID. Documents probe those arrays, so lines are never shuffled or joined as text.

If the measured index size is within the broadcast threshold, the index is broadcast and documents
are deduplicated during the scan. Otherwise it stays partitioned: hashes are shuffled to their
shards, and the line numbers to drop are joined back to each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from scoredesk.llm.chunks import (
    lengths_to_bounds,
    to_list_array,
    map_chunks,
    segment_ids,
    segment_positions,
)
from scoredesk.llm.perfect_hash import NO_SLOT, PerfectHash
from scoredesk.llm.rows import prefiltered_join, row_key
from scoredesk.plans.joins import lookup_join
from scoredesk.plans.workspace import materialize

SHARD_KEYS = 2**18
BROADCAST_BYTES = 32 * 2**20
# Shards receiving more probes than this are replicated, so frequent lines don't cause task skew.
PROBES_PER_COPY = 2**19
_WHITESPACE = " \t\n\v\f\r"
_HASH_COLUMNS = ["address", "fingerprint"]
_SHARD_SCHEMA = """shard long, level_sizes array<long>, words binary, fingerprints binary,
    counts binary, n_bytes long"""

_LineSelector = Callable[[pa.Array, pa.RecordBatch], np.ndarray]


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds for treating a line as a duplicate.

    Lines are compared by a normalized *key*, with ASCII whitespace trimmed and A-Z lowercased.
    """

    min_length: int = 10
    """Minimum key length in code points. Shorter lines are always kept."""
    min_documents: int = 2


@dataclass(frozen=True)
class _IndexShard:
    """One shard of the line index. The fingerprint false-positive rate is 1 in 2**64 probes."""

    function: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: pa.Array

    @classmethod
    def read(cls, rows: pa.Table, row_index: int = 0) -> _IndexShard:
        def read_array(column: str, dtype: str) -> np.ndarray:
            return np.frombuffer(rows[column][row_index].as_py(), dtype)

        perfect_hash = PerfectHash(
            read_array("words", "<u8"), rows["level_sizes"][row_index].as_py()
        )
        first_doc_ids = pa.concat_arrays([rows["keepers"][row_index].values])
        return cls(
            perfect_hash,
            read_array("fingerprints", "<u8"),
            read_array("counts", "<u4"),
            first_doc_ids,
        )

    def loses(
        self, hashes: np.ndarray, doc_ids: pa.Array, min_documents: int
    ) -> np.ndarray:
        """Return a mask of lines that meet ``min_documents`` and are kept in another document."""
        slots = self.function.slots(hashes)
        is_indexed = (slots != NO_SLOT) & (self.fingerprints[slots] == hashes[:, 1])
        first_doc_ids = self.keepers.take(np.maximum(slots, 0))
        kept_elsewhere = pc.and_(
            first_doc_ids.is_valid(),
            pc.not_equal(first_doc_ids, doc_ids).fill_null(True),
        )
        return (
            is_indexed
            & (self.counts[slots] >= min_documents)
            & kept_elsewhere.to_numpy(False)
        )


def drop_duplicate_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines`` (original count) and ``n_dropped``.

    Texts are split on LF. All occurrences of a duplicate line are kept under the smallest
    ``doc_id`` containing it (nulls last) and dropped elsewhere. Remaining lines are rejoined with
    LF, unchanged. A null or empty text counts as one empty line and is preserved; a text whose
    lines are all dropped becomes empty. Duplicate rows each count as a document, but share an ID
    and therefore get the same result.
    """
    if config.min_documents < 2:
        raise ValueError("a shared line has 2 documents at least")
    docs = docs.drop("n_lines", "n_dropped")
    lines = materialize(_explode_line_hashes(docs, config), "line-hashes")
    index, n_shards = _build_index(lines)
    others = F.struct("*").withField("text", F.col("text").isNotNull()).alias("others")
    rows = docs.select(row_key(), others, "text")
    if (index.agg(F.sum("n_bytes")).first()[0] or 0) <= BROADCAST_BYTES:
        deduplicated = _remove_lines(
            rows, _probe_broadcast_index(index, n_shards, config)
        )
    else:
        lines_to_drop = materialize(
            _probe_partitioned_index(lines, index, n_shards, config), "lost-lines"
        )
        deduplicated = _remove_lines(
            prefiltered_join(rows, lines_to_drop, "row_key", "left"),
            _select_listed_lines,
        )
    text = F.when(F.col("others.text"), F.col("text").cast("string"))
    restored = deduplicated.withColumn(
        "others", F.col("others").withField("text", text)
    )
    return restored.select("others.*", "n_lines", "n_dropped")


def _hash_line_keys(
    lines: pa.Array, config: LineDedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and hashes (two 64-bit halves) of line keys that meet ``min_length``."""
    keys = pc.ascii_lower(pc.ascii_trim(lines.values.view(pa.string()), _WHITESPACE))
    line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= config.min_length)
    digests = map(
        xxhash.xxh3_128_digest,
        keys.view(pa.binary()).take(line_indices).to_numpy(False),
    )
    return line_indices, np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)


def _explode_line_hashes(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return one row per candidate line. ``opens`` flags a key's first occurrence in a document."""
    rows = docs.select(row_key(), "text")
    added_fields = StructType.fromDDL(
        "line_no int, opens boolean, address long, fingerprint long"
    )
    schema = StructType([rows.schema["row_key"], *added_fields])
    column_names = schema.names

    def hash_lines(texts: pa.Array, others: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lines = pc.split_pattern(texts, "\n")
        bounds = lines.offsets.to_numpy()
        line_indices, hashes = _hash_line_keys(lines, config)
        doc_indices = segment_ids(bounds)[line_indices]
        hash_halves = hashes.view(np.int64).T.copy()
        sort_order = np.lexsort(hash_halves)
        is_first = np.ones(len(line_indices), bool)
        is_first[sort_order[1:]] = np.diff(
            np.vstack([doc_indices, hash_halves])[:, sort_order]
        ).any(axis=0)
        line_no = segment_positions(bounds)[line_indices].astype(np.int32)
        yield pa.record_batch(
            [others["row_key"].take(doc_indices), line_no, is_first, *hash_halves],
            column_names,
        )

    return map_chunks(rows, hash_lines, schema)


def _build_index(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized index and its shard count.

    Lines found in only one document are always kept, so they are not indexed.
    """
    doc_counts = (
        lines.filter("opens")
        .groupBy(*_HASH_COLUMNS)
        .agg(F.count("*").alias("count"), F.min("row_key.doc_id").alias("keeper"))
    )
    duplicates = materialize(doc_counts.filter(F.col("count") > 1), "shared-lines")
    n_shards = duplicates.count() // SHARD_KEYS + 1
    schema = StructType.fromDDL(_SHARD_SCHEMA).add(
        "keepers", ArrayType(duplicates.schema["keeper"].dataType)
    )
    by_shard = duplicates.withColumn("shard", _shard_id(n_shards)).repartition(
        n_shards, "shard"
    )
    shards = by_shard.groupBy("shard").applyInArrow(_build_shard, schema)
    return materialize(shards, "line-index"), n_shards


def _build_shard(keys: pa.Table) -> pa.Table:
    perfect_hash = PerfectHash.build(_extract_hashes(keys))
    by_slot = keys.take(np.argsort(perfect_hash.slots(_extract_hashes(keys))))
    arrays = {
        "words": perfect_hash.words,
        "fingerprints": by_slot["fingerprint"].to_numpy().astype("<i8"),
        "counts": np.minimum(by_slot["count"].to_numpy(), 2**32 - 1).astype("<u4"),
    }
    first_doc_ids = by_slot["keeper"].combine_chunks()
    return pa.table(
        {
            "shard": keys["shard"][:1],
            "level_sizes": [perfect_hash.level_sizes],
            **{name: [values.tobytes()] for name, values in arrays.items()},
            "n_bytes": [
                sum(values.nbytes for values in (*arrays.values(), first_doc_ids))
            ],
            "keepers": to_list_array(np.array([0, len(keys)]), first_doc_ids),
        }
    )


def _probe_broadcast_index(
    index: DataFrame, n_shards: int, config: LineDedupConfig
) -> _LineSelector:
    """Broadcast all shards and return a selector that probes them for lines to drop."""
    rows = index.toArrow()
    shards_by_id = {
        shard_id: _IndexShard.read(rows, i)
        for i, shard_id in enumerate(rows["shard"].to_pylist())
    }
    broadcast_shards = index.sparkSession.sparkContext.broadcast(shards_by_id)

    def probe(lines: pa.Array, others: pa.RecordBatch) -> np.ndarray:
        shards: Mapping[int, _IndexShard] = broadcast_shards.value
        line_indices, hashes = _hash_line_keys(lines, config)
        doc_ids = (
            others["row_key"]
            .field("doc_id")
            .take(segment_ids(lines.offsets.to_numpy())[line_indices])
        )
        shard_ids = hashes[:, 0].view(np.int64) % n_shards
        drop_mask = np.zeros(len(line_indices), bool)
        for shard_id, shard in shards.items():
            probe_indices = np.flatnonzero(shard_ids == shard_id)
            drop_mask[probe_indices] = shard.loses(
                hashes[probe_indices], doc_ids.take(probe_indices), config.min_documents
            )
        return line_indices[drop_mask]

    return probe


def _probe_partitioned_index(
    lines: DataFrame, index: DataFrame, n_shards: int, config: LineDedupConfig
) -> DataFrame:
    """Return ``row_key`` and the line numbers to drop (``lost``) for each affected document."""
    probes = lines.drop("opens").withColumn("shard", _shard_id(n_shards))
    replica_counts = probes.groupBy("shard").agg(
        F.ceil(F.count("*") / PROBES_PER_COPY).alias("copies")
    )
    replica_counts = materialize(
        replica_counts.join(index, "shard", "left_semi"), "shard-demand"
    )
    salt = F.pmod(
        F.xxhash64("row_key", "line_no", F.spark_partition_id()), F.col("copies")
    )
    salted_probes = (
        lookup_join(probes, replica_counts, ["shard"])
        .withColumn("copy", salt)
        .drop("copies")
    )
    replica_id = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("home_copy")
    replica_keys = replica_counts.select(F.col("shard").alias("home"), replica_id)
    replicated_index = replica_keys.join(
        index.withColumnRenamed("shard", "home"), "home"
    )

    def probe(probe_rows: pa.Table, shard: pa.Table) -> pa.Table:
        doc_ids = probe_rows["row_key"].combine_chunks().field("doc_id")
        drop_mask = _IndexShard.read(shard).loses(
            _extract_hashes(probe_rows), doc_ids, config.min_documents
        )
        return probe_rows.select(["row_key", "line_no"]).filter(drop_mask)

    return (
        salted_probes.groupBy("shard", "copy")
        .cogroup(replicated_index.groupBy("home", "home_copy"))
        .applyInArrow(probe, lines.select("row_key", "line_no").schema)
        .groupBy("row_key")
        .agg(F.collect_set("line_no").alias("lost"))
    )


def _select_listed_lines(lines: pa.Array, others: pa.RecordBatch) -> np.ndarray:
    lines_to_drop = others["lost"]
    doc_offsets = np.repeat(
        lines.offsets.to_numpy()[:-1], lines_to_drop.value_lengths().fill_null(0)
    )
    return doc_offsets + lines_to_drop.flatten().to_numpy()


def _remove_lines(rows: DataFrame, selector: _LineSelector) -> DataFrame:
    """Remove the lines at the chunk-relative indices that ``selector`` returns for each chunk."""
    added_fields = StructType.fromDDL("text binary, n_lines long, n_dropped long")
    schema = StructType([rows.schema["others"], *added_fields])
    column_names = schema.names

    def filter_lines(
        texts: pa.Array, others: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        lines = pc.split_pattern(texts, "\n")
        keep_mask = np.ones(len(lines.values), bool)
        keep_mask[selector(lines, others)] = False
        old_bounds = lines.offsets.to_numpy().astype(np.int64)
        new_bounds = lengths_to_bounds(keep_mask)[old_bounds]
        filtered_texts = pc.binary_join(
            to_list_array(new_bounds, lines.values.filter(keep_mask)), b"\n"
        )
        counts = [np.diff(old_bounds), np.diff(old_bounds - new_bounds)]
        yield pa.record_batch([others["others"], filtered_texts, *counts], column_names)

    return map_chunks(rows, filter_lines, schema)


def _shard_id(n_shards: int) -> Column:
    return F.pmod("address", F.lit(n_shards))


def _extract_hashes(rows: pa.Table) -> np.ndarray:
    return np.column_stack([rows[column].to_numpy() for column in _HASH_COLUMNS]).view(
        np.uint64
    )
