from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace
from functools import partial

import numpy as np
import pytest

from scoredesk.llm import count_network, packed_ngrams
from scoredesk.llm.count_network import (
    COUNT_REQUEST_SCHEMA,
    CountNetwork,
    decode_totals,
)
from scoredesk.llm.language_model import (
    fit_ngram_model,
    score_against_the_rest,
    score_documents,
)
from scoredesk.plans.workspace import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    generate_text,
    with_clashing_columns,
)

SCORING_STRATEGIES = {
    "hashed": score_against_the_rest,
    "exact": partial(score_against_the_rest, exact=True),
    "packed": packed_ngrams.score_against_the_rest,
}


def words_of(text: str | None) -> tuple[bytes, ...]:
    return tuple((text or "").encode().lower().split())


def counts_of(corpus: list[str | None], order: int) -> Counter:
    """Count all n-grams up to ``order``. The empty n-gram maps to the total word count."""
    return Counter(
        words[start : start + size]
        for words in map(words_of, corpus)
        for size in range(order + 1)
        for start in range(len(words) - max(size, 1) + 1)
    )


def brute_force_score(
    text: str | None, counts: Counter, order: int, excluded_counts: Counter
) -> tuple[int, float]:
    def count(ngram: tuple) -> int:
        return counts[ngram] - excluded_counts[ngram]

    def score(ngram: tuple) -> float:
        if not ngram:
            return 1 / (count(()) + 1)
        return (
            count(ngram) / count(ngram[:-1]) if count(ngram) else 0.4 * score(ngram[1:])
        )

    words = words_of(text)
    ngrams = (words[max(0, end - order) : end] for end in range(1, len(words) + 1))
    return len(words), float(sum(math.log10(score(ngram)) for ngram in ngrams))


@pytest.fixture
def tiny_blocks(monkeypatch) -> None:
    """Force even a small corpus to use many blocks and a three-level count network."""
    monkeypatch.setattr(packed_ngrams, "BLOCK_BYTES", 300)
    monkeypatch.setattr(packed_ngrams, "NODE_BYTES", 15_000)
    monkeypatch.setattr(count_network, "FAN_OUT", 3)


@pytest.mark.parametrize("plan", SCORING_STRATEGIES)
@pytest.mark.parametrize("order", [1, 4])
def test_leave_one_out_scores_match_brute_force(spark, tiny_blocks, order, plan):
    rng = random.Random(order)
    rows = list(
        enumerate(EDGE_CASE_TEXTS + [generate_text(rng, 40, "a b") for _ in range(20)])
    )
    rows += [rows[-1], (None, "one two"), (3, "two three"), (99, "w7 w8 w9 w10 w12")]
    counts = counts_of([text for _, text in rows], order)
    expected = [
        (doc_id, *brute_force_score(text, counts, order, counts_of([text], order)))
        for doc_id, text in rows
    ]
    scored = SCORING_STRATEGIES[plan](
        with_clashing_columns(create_df(spark, "documents", rows)), order
    )
    assert_same_rows(scored.drop("perplexity"), expected)


@pytest.mark.parametrize("plan", SCORING_STRATEGIES)
def test_corpus_without_words_has_no_perplexity(spark, plan):
    assert SCORING_STRATEGIES[plan](documents(spark, [])).collect() == []
    assert_same_rows(
        SCORING_STRATEGIES[plan](documents(spark, [None])), [(0, 0, 0.0, None)]
    )


@pytest.mark.parametrize(
    ("corpus_size", "exact"), [(0, False), (15, False), (15, True)]
)
def test_materialized_model_scores_new_documents(spark, corpus_size, exact):
    rng = random.Random(1)
    corpus = [generate_text(rng, 50, "a b c") for _ in range(corpus_size)]
    texts = [
        None,
        "unseen words only",
        *corpus[:1],
        *(generate_text(rng, 30, "a b c d") for _ in range(9)),
    ]
    model = fit_ngram_model(documents(spark, corpus), exact=exact)
    materialized_model = replace(model, counts=materialize(model.counts, "counts"))
    counts = counts_of(corpus, 3)
    expected = [
        (doc_id, *brute_force_score(text, counts, 3, Counter()))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        score_documents(documents(spark, texts), materialized_model).drop("perplexity"),
        expected,
    )


def test_exact_model_stores_ngrams_as_text(spark):
    model = fit_ngram_model(documents(spark, ["A b\ta", "a  b"]), order=2, exact=True)
    assert_same_rows(model.counts, [("a", 3), ("b", 2), ("a b", 2), ("b a", 1)])


@pytest.mark.parametrize("levels", [1, 2])
def test_keys_differing_by_one_bit_are_counted_separately(spark, levels):
    network = CountNetwork(fan_out=3, levels=levels, tasks=2)
    keys = np.array([0, *(2**bit for bit in range(64)), 2**64 - 1], np.uint64)
    counts = np.arange(1, len(keys) + 1) * 2**33
    requests = [
        row
        for sender in range(5)
        for row in network.ask(sender, keys, counts).to_pylist()
    ]
    responses = network.answer(spark.createDataFrame(requests, COUNT_REQUEST_SCHEMA))
    assert (
        decode_totals(responses.filter("sender = 2").toArrow()).tolist()
        == (5 * counts).tolist()
    )


@pytest.mark.parametrize("nodes", [2_048, 260_000, 26_000_000])
def test_request_size_per_block_does_not_grow_with_corpus(nodes):
    keys = np.unique(np.random.default_rng(0).integers(0, 2**64, 1_000_000, np.uint64))
    base_requests, scaled_requests = (
        CountNetwork.of(n, 1).ask(7, keys, np.ones(len(keys))) for n in (200, nodes)
    )
    assert len(scaled_requests) <= count_network.FAN_OUT
    assert scaled_requests.nbytes < 1.1 * base_requests.nbytes


def test_texts_are_scanned_and_exploded_once(spark, sample_dir, capsys):
    scored = SCORING_STRATEGIES["packed"](
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    scored.collect()
    scored.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 1)
