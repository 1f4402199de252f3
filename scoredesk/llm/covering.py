"""Hamming-distance similarity join on 64-bit fingerprints using anchor points.

Anchors are the codewords of a covering code: every value is within the covering radius of one, its
*home anchor*. Each value is sent to its home anchor as a *build* row and to every anchor within the
radius plus t as a *probe* row (the ``visitor`` column), so two values that differ in at most t bits
are co-located at either one's home anchor (Afrati et al., "Anchor-Points Algorithms for Hamming
and Edit Distances Using MapReduce", 2014).

A single code over all 64 bits would require tens of thousands of probes per fingerprint. Instead,
the bits are split into blocks, each with a radius-1 Hamming code. Thresholds are chosen so that
every matching pair matches in at least one block, so there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoredesk.llm.components import to_star_edges
from scoredesk.plans.joins import lookup_join
from scoredesk.plans.shipping import ship_package
from scoredesk.plans.workspace import materialize

COVERING_RADIUS = 1
# Skewed anchors are split into tiles of about this many build rows by this many probe rows.
TILE = 2048
# At or above this fingerprint count, two wide blocks (more probes, far more anchors) outperform three.
WIDE_BLOCKS_THRESHOLD = 200_000_000
_ROWS_PER_GROUP = 200_000
_MIN_GROUPS = 64
_MAX_BUFFERED_EDGES = 1_000_000


@dataclass(frozen=True)
class HammingBlock:
    """A bit range using the longest Hamming code that fits; remaining bits are unconstrained."""

    shift: int
    width: int
    threshold: int

    @property
    def code_length(self) -> int:
        return 2 ** ((self.width + 1).bit_length() - 1) - 1

    def offsets(self, distance: int) -> list[list[int]]:
        """Return XOR masks to the anchors within ``distance``, by syndrome and nearest first."""
        by_syndrome: list[list[int]] = [[] for _ in range(self.code_length + 1)]
        for weight in range(distance + 1):
            for bits in combinations(range(self.width), weight):
                syndrome = reduce(
                    xor, (bit + 1 for bit in bits if bit < self.code_length), 0
                )
                by_syndrome[syndrome].append(sum(1 << bit for bit in bits))
        return by_syndrome

    def anchors(self, fingerprint: Column) -> Column:
        """Return the anchors to probe, home anchor first. Anchor ids are unique to this block."""
        value = F.shiftrightunsigned(fingerprint, self.shift).bitwiseAND(
            2**self.width - 1
        )
        parities = []
        for parity_bit in range(self.code_length.bit_length()):
            mask = sum(
                1 << bit
                for bit in range(self.code_length)
                if (bit + 1) >> parity_bit & 1
            )
            parities.append(F.bit_count(value.bitwiseAND(mask)) % 2 * 2**parity_bit)
        offsets_json = str(self.offsets(COVERING_RADIUS + self.threshold))
        offset_table = F.from_json(F.lit(offsets_json), "array<array<long>>")
        tagged_value = value.bitwiseOR(self.shift << 32)
        return F.transform(offset_table[reduce(add, parities)], tagged_value.bitwiseXOR)


def split_into_blocks(max_distance: int, count: int) -> list[HammingBlock]:
    """Split 64 bits into blocks so that any pair within ``max_distance`` matches in at least one."""
    if not 2 <= count <= max_distance + 1:
        raise ValueError(
            f"a distance of {max_distance} takes 2 to {max_distance + 1} blocks"
        )
    widths = [len(range(n, 64, count)) for n in range(count)]
    bit_budgets = [len(range(n, max_distance + 1, count)) for n in range(count)]
    return [
        HammingBlock(sum(widths[:n]), widths[n], bit_budgets[n] - 1)
        for n in range(count)
    ]


def find_similarity_edges(
    fingerprints: DataFrame, max_distance: int, n_blocks: int | None = None
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be materialized and deduplicated. The full pair list is never built: each
    task reduces its matches to one edge per fingerprint. ``n_blocks`` affects only performance.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15")
    spark = fingerprints.sparkSession
    if max_distance == 0:
        return spark.createDataFrame([], "high long, low long")
    ship_package(spark)
    n_fingerprints = fingerprints.count()
    if n_blocks is None:
        min_blocks = 2 if n_fingerprints >= WIDE_BLOCKS_THRESHOLD else 3
        n_blocks = min(max(min_blocks, max_distance // 3 + 1), max_distance + 1)
    blocks = split_into_blocks(max_distance, n_blocks)
    replication_factor = sum(
        len(b.offsets(COVERING_RADIUS + b.threshold)[0]) + 1 for b in blocks
    )
    n_groups = max(_MIN_GROUPS, n_fingerprints * replication_factor // _ROWS_PER_GROUP)
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), n_groups // 16
    )

    def compare_group(rows: pa.Table) -> pa.Table:
        return _compare_at_anchors(rows, max_distance)

    return (
        _salt_skewed_anchors(
            _replicate_to_anchors(
                fingerprints.select("fingerprint").repartition(n_partitions), blocks
            )
        )
        .withColumn("group", F.pmod(F.xxhash64("anchor", "tile"), F.lit(n_groups)))
        .repartition(n_partitions, "group")
        .groupBy("group")
        .applyInArrow(compare_group, "high long, low long")
    )


def _replicate_to_anchors(
    fingerprints: DataFrame, blocks: list[HammingBlock]
) -> DataFrame:
    """Emit a build row at the home anchor and a probe row per anchor, for each fingerprint block."""
    block_anchors = F.array(*(block.anchors(F.col("fingerprint")) for block in blocks))
    exploded = fingerprints.select(
        "fingerprint", F.explode(block_anchors).alias("anchors")
    )
    target_anchors = F.concat(F.slice("anchors", 1, 1), "anchors")
    replicas = exploded.select(
        "fingerprint", F.posexplode(target_anchors).alias("place", "anchor")
    )
    return replicas.select(
        "anchor", "fingerprint", (F.col("place") > 0).alias("visitor")
    )


def _salt_skewed_anchors(replicas: DataFrame) -> DataFrame:
    """Salt skewed anchors across a grid of tiles.

    Each build record is replicated across one grid row, and each probe record down one grid column.
    """
    is_probe = F.col("visitor")
    grid_sizes = replicas.groupBy("anchor").agg(
        F.ceil(F.greatest(F.count_if(~is_probe), F.lit(1)) / TILE).alias("rows"),
        F.ceil(F.count_if(is_probe) / TILE).alias("columns"),
    )
    skewed_anchors = materialize(
        grid_sizes.filter(F.col("columns") > 1), "crowded-anchors"
    )
    n_rows = F.coalesce("rows", F.lit(1))
    n_cols = F.coalesce("columns", F.lit(1))
    salt = F.xxhash64("fingerprint")
    row_start = F.pmod(salt, n_rows) * n_cols
    column = F.pmod(salt, n_cols)
    tiles = F.when(
        is_probe, F.sequence(column, (n_rows - 1) * n_cols + column, n_cols)
    ).otherwise(F.sequence(row_start, row_start + n_cols - 1))
    return lookup_join(replicas, skewed_anchors, ["anchor"], "left").select(
        "anchor", F.explode(tiles).alias("tile"), "visitor", "fingerprint"
    )


def _compare_at_anchors(rows: pa.Table, max_distance: int) -> pa.Table:
    highs = [np.empty(0, np.int64)]
    lows = [np.empty(0, np.int64)]
    n_buffered = 0
    for build_values, probe_values in _iter_candidate_pairs(rows):
        distances = np.bitwise_count((build_values ^ probe_values).view(np.uint64))
        is_match = (distances <= max_distance) & (build_values < probe_values)
        highs.append(probe_values[is_match])
        lows.append(build_values[is_match])
        n_buffered += len(highs[-1])
        if n_buffered > _MAX_BUFFERED_EDGES:
            high, low = to_star_edges(np.concatenate(highs), np.concatenate(lows))
            highs, lows, n_buffered = [high], [low], 0
    return pa.table(
        list(to_star_edges(np.concatenate(highs), np.concatenate(lows))),
        ["high", "low"],
    )


def _iter_candidate_pairs(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (build, probe) arrays; batch i pairs each probe with its tile's i-th build value."""
    rows = rows.sort_by([(name, "ascending") for name in ("anchor", "tile", "visitor")])
    anchor, tile, is_probe, values = (
        rows[name].to_numpy() for name in ("anchor", "tile", "visitor", "fingerprint")
    )
    is_tile_start = np.concatenate(
        [[True], (anchor[1:] != anchor[:-1]) | (tile[1:] != tile[:-1])]
    )
    tile_ids = np.cumsum(is_tile_start) - 1
    build_counts = np.bincount(tile_ids[~is_probe], minlength=tile_ids[-1] + 1)[
        tile_ids[is_probe]
    ]
    probe_order = np.argsort(-build_counts, kind="stable")
    build_starts = np.flatnonzero(is_tile_start)[tile_ids[is_probe]][probe_order]
    probe_values = values[is_probe][probe_order]
    active_counts = len(probe_values) - np.cumsum(np.bincount(build_counts))
    for offset, n_active in enumerate(active_counts[:-1]):
        yield values[build_starts[:n_active] + offset], probe_values[:n_active]
