from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from scoredesk.llm import line_dedup
from scoredesk.llm.line_dedup import LineDedupConfig, drop_duplicate_lines
from scoredesk.llm.perfect_hash import PerfectHash
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    make_huge_text,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(params=["sent to the documents", "probed at its shards"])
def index_plan(request, monkeypatch) -> None:
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 40)
    if request.param == "probed at its shards":
        request.getfixturevalue("large_scale_plans")
        monkeypatch.setattr(line_dedup, "BROADCAST_BYTES", -1)


def brute_force_dedup_lines(rows: list[tuple], config: LineDedupConfig) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(list)
    for doc_id, text in rows:
        for normalized_line in set(map(normalize, (text or "").split("\n"))):
            doc_ids_by_line[normalized_line].append(doc_id)

    def should_keep(line: str, doc_id: int | None) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        is_duplicate = (
            len(normalize(line)) >= config.min_length
            and len(doc_ids) >= config.min_documents
        )
        return not is_duplicate or doc_id == min(
            (n for n in doc_ids if n is not None), default=None
        )

    deduplicated = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(line, doc_id)]
        deduplicated.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return deduplicated


@pytest.mark.parametrize("n_keys", [1, 2, 63, 64, 1_000, 100_000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    keys = np.random.default_rng(n_keys).integers(0, 2**64, (n_keys, 2), np.uint64)
    keys[::2, 0], keys[1::2, 1] = 5, 2**64 - 1
    perfect_hash = PerfectHash.build(keys)
    assert np.array_equal(np.sort(perfect_hash.slots(keys)), np.arange(n_keys))
    assert perfect_hash.slots(keys + 1).max() < n_keys
    assert sum(perfect_hash.level_sizes) <= 3.6 * n_keys + 512


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


@pytest.mark.parametrize(
    "rule", [LineDedupConfig(), LineDedupConfig(min_length=0, min_documents=4)]
)
def test_dedup_matches_brute_force_on_edge_cases(spark, index_plan, monkeypatch, rule):
    monkeypatch.setattr(line_dedup, "PROBES_PER_COPY", 100)
    rng = random.Random(9)
    line_pool = [generate_text(rng, 4) for _ in range(300)] + [
        "all rights reserved"
    ] * 100
    line_pool += [
        "",
        "123456789",
        "1234567890",
        "\xe9" * 9,
        "\xe9" * 10,
        "\xc9" * 10,
        "\xa0 1234567890",
    ]

    def generate_line() -> str:
        content = rng.choice([str, str.upper])(rng.choice(line_pool))
        return rng.choice(["", " \t"]) + content + rng.choice(["", "\r", "\x0b\x0c"])

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 12)))
        for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        *["\n".join(line_pool[-7:])] * 2,
        "only here, twice\nonly here, twice",
    ]
    rows = [*enumerate(texts, -5), (None, texts[0]), (-5, texts[0]), (7, texts[100])]
    rows += [(None, "no id has this line")] * 2
    docs = with_clashing_columns(create_df(spark, "documents", rows))
    deduplicated = drop_duplicate_lines(docs, rule)
    assert deduplicated.columns == [*docs.columns, "n_lines", "n_dropped"]
    actual = deduplicated.select(
        "doc_id", "text", "n_lines", "n_dropped", "`a.b`", "tags.k"
    )
    assert_same_rows(
        actual, [(*row, "extra", "v") for row in brute_force_dedup_lines(rows, rule)]
    )


def test_removes_duplicate_line_at_end_of_huge_text(spark, index_plan):
    rows = [(1, "the very last line"), (2, f"{make_huge_text()}The very last line")]
    deduplicated = drop_duplicate_lines(
        create_df(spark, "documents", rows).select("doc_id", "text")
    )
    assert_same_rows(deduplicated, brute_force_dedup_lines(rows, LineDedupConfig()))


@pytest.mark.parametrize("texts", [[], ["nothing is shared", "short", "short"]])
def test_texts_without_eligible_duplicates_are_unchanged(spark, index_plan, texts):
    deduplicated = drop_duplicate_lines(documents(spark, texts)).select(
        "text", "n_dropped"
    )
    assert_same_rows(deduplicated, [(text, 0) for text in texts])
