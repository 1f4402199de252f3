from __future__ import annotations

import random

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_corpus_tables


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Synthetic corpus with nulls in every non-id column and many ties and duplicates."""
    rng = random.Random(3)
    items = [generate_text(rng, n) for n in (1, 2, 5, 12, 13, 14, 40, 40)]
    items += [
        items[-1],
        items[-1][20:] + " tail",
        None,
        "",
        "?!",
        "Echo echo ECHO " * 5,
    ]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *items]
    for item in items[:8] * 4:
        item_words = item.split()[rng.choice([0, 0, 1]) :]
        separator = rng.choice([" ", ", ", "\n"])
        padding = [generate_text(rng, rng.choice([0, 3, 300])) for _ in range(2)]
        texts.append(f"{padding[0]} {separator.join(item_words).upper()} {padding[1]}")
    rng.shuffle(texts)
    payloads = [
        None,
        "",
        "a" * 99,
        "a" * 100,
        "\xe9" * 50,
        "x\r\n\r\nWARC/1.1\r\n" * 9,
        *EDGE_CASE_TEXTS,
    ]
    urls = [
        None,
        "",
        "http://example.com/a b\r\nWARC-Type: revisit",
        "http://example.com/\xe9",
    ]
    tables = {
        "documents": [
            (
                n - 5,
                text,
                rng.choice([None, "aa", "bb"]),
                rng.choice([None, "s", "t"]),
                None,
            )
            for n, text in enumerate(texts)
        ],
        "labels": [
            (n, rng.choice([None, 0, 1, 1]), rng.choice([None, 0])) for n in range(40)
        ],
        "benchmark": [(5 * n, item) for n, item in enumerate(items)],
        "pages": [
            (50 - n, rng.choice(urls), html) for n, html in enumerate(payloads * 3)
        ],
    }
    return write_corpus_tables(tmp_path_factory.mktemp("odd-corpus"), tables)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus_tables(tmp_path_factory.mktemp("empty-corpus"), {})
