"""Test that the jobs process a 20 MB text without truncating it."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scoredesk.llm import jobs
from scoredesk.llm.decontamination import find_contamination
from scoredesk.llm.mixing import mix_sources, temperature_weights
from scoredesk.llm.pseudonyms import pseudonymize
from scoredesk.llm.tables import read_corpus_table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    create_df,
    make_huge_text,
    generate_text,
    write_corpus_tables,
)

# The email address is fictitious.
PII_SUFFIX = "only the very end names jane.doe@example.com"


@pytest.fixture(scope="module")
def text() -> str:
    return make_huge_text() + PII_SUFFIX


@pytest.fixture(scope="module")
def folder(tmp_path_factory, text) -> str:
    """Corpus with the huge text (id 0), two of its 200 repeated blocks (id 1) and short documents."""
    rng = random.Random(1)
    short_docs = [(doc_id, generate_text(rng, 60), "aa") for doc_id in range(2, 20)]
    short_docs += [
        (doc_id, generate_text(rng, 60, "wyr ob zhe"), "bb") for doc_id in range(20, 40)
    ]
    tables = {
        "documents": [(0, text), (1, text[:200_000]), *short_docs],
        "labels": [(doc_id, int(lang == "aa"), 0) for doc_id, _, lang in short_docs],
        "benchmark": [(7, PII_SUFFIX)],
        "pages": [(0, None, text)],
    }
    return write_corpus_tables(tmp_path_factory.mktemp("huge"), tables)


def get_huge_text_row(result: DataFrame) -> Row:
    [row] = result.filter(F.col(result.columns[0]) == 0).collect()
    return row


def test_token_counts(spark, folder, text):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    one_block_tokens, two_block_tokens = (
        len(tokenizer.encode(text[:100_000] * n + PII_SUFFIX, add_special_tokens=False))
        for n in (1, 2)
    )
    row = get_huge_text_row(jobs.document_token_counts(spark, folder))
    assert (row.n_bytes, row.n_tokens) == (
        len(text),
        one_block_tokens + 199 * (two_block_tokens - one_block_tokens),
    )


def test_perplexities(spark, folder, text):
    row = get_huge_text_row(jobs.document_perplexities(spark, folder))
    assert row.n_words == len(text.split()) and 1 < row.perplexity < 2


def test_page_archive(spark, folder, text):
    row = get_huge_text_row(jobs.page_archive_round_trip(spark, folder))
    assert row.payload_digest == hashlib.sha256(text.encode()).hexdigest()


def test_source_mixing(spark, folder, text):
    mixed = mix_sources(
        read_corpus_table(spark, folder, "documents"), temperature_weights(1), scale=4
    )
    assert_same_rows(
        mixed.filter("doc_id = 0").select(F.length("text")).distinct(), [(len(text),)]
    )


def test_near_duplicates(spark, folder):
    groups = jobs.near_duplicate_groups(spark, folder)
    assert_same_rows(groups.filter("component_id = 0").select("doc_id"), [(0,), (1,)])


def test_pseudonymization(spark, folder, text):
    docs = read_corpus_table(spark, folder, "documents")
    pseudonymized = get_huge_text_row(
        pseudonymize(docs, "made-up key").select("doc_id", "text")
    ).text
    (prefix_before, email), (prefix_after, pseudonym) = (
        value.rsplit(" ", 1) for value in (text, pseudonymized)
    )
    assert (prefix_after == prefix_before, len(pseudonym)) == (True, len(email))
    assert pseudonym != email


def test_quality(spark, folder):
    assert get_huge_text_row(jobs.document_quality(spark, folder)).quality_content > 0.5


def test_benchmark_overlap(spark, folder):
    row = get_huge_text_row(jobs.benchmark_overlap(spark, folder))
    assert (row.n_hit, row.n_items, row.contaminated) == (9, 1, False)


def test_ngram_shared_by_many_items_is_not_joined_per_occurrence(spark):
    benchmark = create_df(
        spark, "benchmark", [(n, "echo " * 13) for n in range(20_000)]
    )
    row = get_huge_text_row(
        find_contamination(documents(spark, ["echo " * 50_000]), benchmark)
    )
    assert (row.n_hit, len(row.item_ids)) == (50_000, 20_000)


def test_exact_duplicates(spark, tmp_path, text):
    rows = enumerate([text, text[:-1] + "x", text + "\n"])
    groups = jobs.exact_duplicate_groups(
        spark, write_corpus_tables(tmp_path, {"documents": rows})
    )
    assert_same_rows(groups.select("doc_id", "keep_id"), [(0, 2), (1, 1), (2, 2)])


def test_language_detection(spark, folder):
    assert get_huge_text_row(jobs.document_languages(spark, folder)).lang_pred == "aa"
