from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from scoredesk.llm import covering, jobs
from scoredesk.llm.components import find_component_roots
from scoredesk.llm.covering import find_similarity_edges, split_into_blocks
from scoredesk.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import create_df, read, with_clashing_columns


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
def test_near_duplicate_groups_match_pairwise_comparison(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    rows = read(data_dir, "documents").to_pylist()
    hashes = {row["doc_id"]: reference_simhash(row["text"]) for row in rows}
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 4
    ]
    roots = find_connected_components(hashes, edges)
    expected = [
        (n, f"{simhash:016x}", roots[n], roots[n] == n) for n, simhash in hashes.items()
    ]
    assert_same_rows(jobs.near_duplicate_groups(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("distance", "blocks"), [(4, 3), (4, 2), (1, None), (7, None), (0, None)]
)
def test_similarity_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, distance, blocks
):
    monkeypatch.setattr(covering, "TILE", 8)
    rng = random.Random(distance)
    values = {0, 2**64 - 1}
    for size in [2] * 200 + [60]:
        centre = rng.getrandbits(64)
        flips = (
            rng.sample(range(64), rng.randint(1, distance + 1)) for _ in range(size - 1)
        )
        values |= {centre, *(centre ^ sum(1 << bit for bit in bits) for bits in flips)}
    signed = [value - (value >> 63 << 64) for value in values]
    pairs = combinations(signed, 2)
    similar_pairs = [
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )
    edges = to_tuples(find_similarity_edges(fingerprints_df, distance, blocks))
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, similar_pairs
    )


def test_dense_cluster_edge_count_is_linear_in_size(spark):
    values = [(1 << a | 1 << b,) for a, b in combinations(range(63), 2)]
    edges_df = find_similarity_edges(
        spark.createDataFrame(values, "fingerprint long"), 4
    )
    assert len(values) - 1 <= edges_df.count() < 60 * len(values)


def test_blocks_cover_all_bits_and_every_value_has_an_anchor():
    for num_blocks in range(2, 6):
        blocks = split_into_blocks(4, num_blocks)
        assert sum(block.width for block in blocks) == 64
        assert sum(block.threshold + 1 for block in blocks) == 5
        assert all(all(block.offsets(covering.COVERING_RADIUS)) for block in blocks)


def test_connected_components_handle_long_path_star_and_cycles(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((900, n) for n in range(800, 850))]
    edges += [(70, 70), (71, 72), (72, 71)]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    roots_df = find_component_roots(spark.createDataFrame(edges, "a long, b long"))
    assert_same_rows(
        roots_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_deduplication_keeps_one_row_per_group(spark, large_scale_plans):
    text, other = "a b c d e f", "g h i j k l"
    rows = [
        (None, text),
        (7, text),
        (7, text),
        (9, text.upper()),
        (7, other),
        (None, None),
    ]
    docs_df = with_clashing_columns(create_df(spark, "documents", rows))
    flagged_df = find_near_duplicates(docs_df).select("doc_id", "component_id", "kept")
    expected = [
        (None, 7, False),
        *[(7, 7, True)] * 3,
        (9, 7, False),
        (None, None, True),
    ]
    assert_same_rows(flagged_df, expected)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [(7, text), (7, other), (None, None)]
    )
