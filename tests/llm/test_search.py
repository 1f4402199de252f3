from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoredesk.llm import search as search_module
from scoredesk.llm.best_positions import ImpactIndex
from scoredesk.llm.search import Bm25Params, search
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    make_huge_text,
    generate_text,
    with_clashing_columns,
)


def build_impact_lists(impacts: np.ndarray) -> ImpactIndex:
    """Build an impact index from a matrix with one row per term and one column per document."""
    terms, documents = np.nonzero(impacts)
    return ImpactIndex(terms, documents, impacts[terms, documents], len(impacts))


def count_terms(text: str | None) -> Counter:
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_search(
    docs: list, queries: list, k: int = 10, params: Bm25Params = Bm25Params()
) -> list:
    doc_terms = [
        (doc_id, counts) for doc_id, text in docs if (counts := count_terms(text))
    ]
    n = len(doc_terms)
    total_terms = sum(counts.total() for _, counts in doc_terms)
    doc_freqs = Counter(term for _, counts in doc_terms for term in counts)

    def score(query: Counter, counts: Counter) -> int:
        norm = (
            100
            - params.b_percent
            + params.b_percent * counts.total() * n // total_terms
        )
        return sum(
            query[term]
            * math.floor(1000 * math.log((2 * n + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + params.k1_tenths * norm))
            for term in query.keys() & counts.keys()
        )

    hits = []
    for item_id, text in set(queries):
        query = count_terms(text)
        scored = [(doc_id, score(query, counts)) for doc_id, counts in doc_terms]
        scored.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        hits += [
            (item_id, rank, *hit)
            for rank, hit in enumerate(scored[:k], 1)
            if hit[1] > 0
        ]
    return hits


@settings(max_examples=300, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 12),
    st.sampled_from([2, 4, 1000]),
    st.integers(1, 9),
)
def test_top_k_matches_exhaustive_scoring(seed, k, levels, min_score):
    rng = np.random.default_rng(seed)
    shape = (rng.integers(1, 7), rng.integers(1, 200))
    impacts = rng.integers(1, levels, shape) * (
        rng.random(shape) < rng.random((shape[0], 1))
    )
    query_freqs = rng.integers(1, 4, len(impacts))
    scores = query_freqs @ impacts
    expected = [
        doc for doc in np.argsort(-scores, kind="stable") if scores[doc] >= min_score
    ]
    index = build_impact_lists(impacts)
    for _ in range(2):
        hits = index.top(np.arange(len(impacts)), query_freqs, k, min_score)
        assert hits.documents.tolist() == expected[:k]
        assert hits.scores.tolist() == scores[expected[:k]].tolist()


def test_positions_seen_by_lookups_allow_early_termination():
    """Two reads per list reveal its top four; a bound from the last impacts read is too loose."""
    impacts = np.ones((2, 1_000), np.int64)
    impacts[:, :4] = [[100, 99, 60, 59], [59, 60, 99, 100]]
    hits = build_impact_lists(impacts).top(np.arange(2), np.ones(2, np.int64), k=1)
    assert (hits.documents.tolist(), hits.scores.tolist(), hits.scored) == (
        [0],
        [159],
        4,
    )


def test_search_continues_when_bound_equals_kth_score():
    impacts = np.array([[5, 10, 10, 0, 0], [5, 0, 0, 10, 10]])
    assert build_impact_lists(impacts).top(
        np.arange(2), np.ones(2, np.int64), k=1
    ).documents.tolist() == [0]


@pytest.mark.parametrize("small_parts", [False, True])
def test_edge_case_ranking_matches_brute_force(spark, monkeypatch, small_parts):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 60), "ka lo mi") for _ in range(150)),
    ]
    docs = [
        *enumerate(texts + texts[20:25] * 12),
        (None, texts[20]),
        (21, texts[21]),
        (21, "one"),
    ]
    queries = [
        *enumerate(EDGE_CASE_TEXTS[:-1] + texts[18:26]),
        (None, "ka ka lo"),
        (3, "one"),
        (3, "mi"),
    ]
    params = Bm25Params(12, 40) if small_parts else Bm25Params()
    if small_parts:
        monkeypatch.setattr(search_module, "BLOCK_BYTES", 2_000)
    input_dfs = create_df(spark, "documents", docs), create_df(
        spark, "benchmark", queries
    )
    hits_df = search(
        *map(with_clashing_columns, input_dfs),
        15,
        params,
        300 if small_parts else 10**6,
    )
    assert_same_rows(hits_df, brute_force_search(docs, queries, 15, params))


def test_large_document_is_not_truncated(spark):
    docs = [(1, f"{make_huge_text()} finale"), (2, "ka")]
    queries = [(1, "Finale!"), (2, "ka")]
    hits_df = search(
        create_df(spark, "documents", docs), create_df(spark, "benchmark", queries)
    )
    assert_same_rows(hits_df, brute_force_search(docs, queries))


@pytest.mark.parametrize(
    ("docs", "queries"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, "a")], [(1, None)])]
)
def test_empty_corpus_or_queries_return_no_hits(spark, docs, queries):
    hits_df = search(
        create_df(spark, "documents", docs), create_df(spark, "benchmark", queries)
    )
    assert (
        hits_df.columns == ["item_id", "rank", "doc_id", "score"] and hits_df.isEmpty()
    )
