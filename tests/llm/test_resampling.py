from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from scoredesk.llm.resampling import (
    HashedNgrams,
    draw_documents,
    importance_weights,
    resample,
)
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    make_huge_text,
    generate_text,
    with_clashing_columns,
)


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_resample(
    docs: list, target: list, percent: int, ngrams: HashedNgrams
) -> list[tuple]:
    def hash_ngrams(text: str | None) -> list[int]:
        words = tokenize(text)
        return [
            zlib.crc32(b" ".join(words[start : start + size])) % ngrams.buckets
            for size in range(1, ngrams.longest + 1)
            for start in range(len(words) - size + 1)
        ]

    src_counts, tgt_counts = (
        Counter(b for _, text in rows for b in hash_ngrams(text))
        for rows in (docs, target)
    )
    n_src = src_counts.total() + ngrams.buckets
    n_tgt = tgt_counts.total() + ngrams.buckets
    log_ratios = {
        b: math.floor(
            1000 * math.log((tgt_counts[b] + 1) * n_src / ((src_counts[b] + 1) * n_tgt))
        )
        for b in src_counts
    }
    rows = []
    for doc_id, text in docs:
        features = hash_ngrams(text)
        weight = sum(map(log_ratios.get, features)) // max(len(features), 1)
        hash_key = "7" if doc_id is None else f"7:{doc_id}"
        hash_value = int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16)
        score = weight + math.floor(
            -1000 * math.log(-math.log((hash_value + 0.5) / 2**32))
        )
        rows.append((doc_id, len(tokenize(text)), len(features), weight, score))
    rows.sort(key=lambda row: (row[1] < 20, -row[4], row[0] is None, row[0] or 0))
    sample_size = percent * sum(row[1] >= 20 for row in rows) // 100
    return [
        (*row, rank if rank <= sample_size else None)
        for rank, row in enumerate(rows, 1)
    ]


@pytest.mark.parametrize(
    ("percent", "ngrams", "n_targets"),
    [
        (25, HashedNgrams(), 20),
        (100, HashedNgrams(3, 70_000), 20),
        (50, HashedNgrams(1, 1), 0),
    ],
)
def test_resample_matches_brute_force_on_edge_cases(
    spark, many_ranges, percent, ngrams, n_targets
):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.choice([19, 20, 21, 90])) for _ in range(600)),
    ]
    docs = [
        *enumerate(texts, -3),
        (None, texts[-1]),
        (40, texts[43]),
        (40, generate_text(rng, 30)),
    ]
    target = [*enumerate([*EDGE_CASE_TEXTS[:-2], *texts[20:24] * 2])][:n_targets]
    tables = create_df(spark, "documents", docs), create_df(spark, "benchmark", target)
    actual = resample(*map(with_clashing_columns, tables), percent, ngrams=ngrams)
    expected = brute_force_resample(docs, target, percent, ngrams)
    assert_same_rows(actual, expected)
    sampled_scores = [row[4] for row in expected if row[5]]
    assert len(set(sampled_scores)) < len(
        sampled_scores
    ), "the rows should include ties"


@pytest.mark.parametrize("large", [False, True])
def test_sampled_documents_preserve_input_columns(spark, request, large):
    if large:
        request.getfixturevalue("large_scale_plans")
    rng = random.Random(6)
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *(generate_text(rng, 30) for _ in range(80))])
    )
    texts[None] = generate_text(rng, 30)
    rows = [*texts.items(), *list(texts.items())[::3]]
    target = [(1, texts[None])]
    docs = with_clashing_columns(create_df(spark, "documents", rows)).withColumn(
        "rank", F.lit("old")
    )
    sampled = draw_documents(docs, create_df(spark, "benchmark", target), percent=70)
    assert sampled.columns == [*docs.drop("rank").columns, "rank"]
    ranked = brute_force_resample(rows, target, 70, HashedNgrams())
    expected = [
        (doc_id, texts[doc_id], "v", rank) for doc_id, *_, rank in ranked if rank
    ]
    assert_same_rows(sampled.select("doc_id", "text", "tags.k", "rank"), expected)


def test_empty_input_returns_empty_sample(spark):
    assert draw_documents(documents(spark, []), documents(spark, ["ka"])).isEmpty()


def test_sample_favours_documents_similar_to_target(spark):
    rng = random.Random(5)
    target_syllables = "zu vy qe xo"
    texts = [
        (
            generate_text(rng, 50, target_syllables)
            if n % 10 == 0
            else generate_text(rng, 50)
        )
        for n in range(500)
    ]
    target = documents(
        spark, [generate_text(rng, 500, target_syllables) for _ in range(100)]
    )
    sampled = resample(documents(spark, texts), target, percent=10).filter(
        "rank IS NOT NULL"
    )
    assert sampled.count() == 50 and sampled.filter("doc_id % 10 = 0").count() > 25


def test_huge_text_is_not_truncated(spark):
    text = make_huge_text()
    weights = importance_weights(documents(spark, [text]), documents(spark, ["ka"]))
    n_words = len(text.split())
    assert to_tuples(weights.select("n_words", "n_features")) == [
        (n_words, 2 * n_words - 1)
    ]
