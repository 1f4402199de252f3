from __future__ import annotations

import os
from itertools import batched
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scoredesk.llm import jobs, token_counts
from scoredesk.llm.token_counts import MergeTable, count_tokens
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, read, with_clashing_columns

TOKENIZER_PATH = str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
LIBRARY = Tokenizer.from_file(TOKENIZER_PATH)
TABLE = MergeTable(TOKENIZER_PATH)


def count_bytes_and_tokens(text: str | None) -> tuple[int, int]:
    return len((text or "").encode()), len(
        LIBRARY.encode(text or "", add_special_tokens=False)
    )


def test_sample_counts_match_reference_tokenizer(spark, sample_dir):
    rows = read(sample_dir, "documents").to_pylist()
    expected_counts = [
        (row["doc_id"], *count_bytes_and_tokens(row["text"])) for row in rows
    ]
    counts_df = jobs.document_token_counts(spark, sample_dir)
    assert_same_rows(counts_df, [(*row, row[2] > 1024) for row in expected_counts])


def test_handles_edge_case_and_duplicate_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (3, "other"), (None, "no id")]
    counts_df = count_tokens(
        with_clashing_columns(create_df(spark, "documents", rows)), TOKENIZER_PATH
    )
    assert_same_rows(
        counts_df, [(doc_id, *count_bytes_and_tokens(text)) for doc_id, text in rows]
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            ["<|endoftext|>", "<|", " ", "  ", "\n", "'s", "'LL", "a", "aa", "=", "0"]
        )
        | st.text(
            st.characters(max_codepoint=0x2FFF, exclude_categories=["Cn"]), max_size=3
        )
    ).map("".join)
)
def test_arbitrary_text_count_matches_reference_tokenizer(text):
    assert TABLE.count(text) == count_bytes_and_tokens(text)[1]


def test_letter_and_number_classes_match_reference_in_all_unicode_planes():
    dense = range(0x34000)
    sparse = range(0x34000, 0x110000, 101)
    code_points = [cp for cp in (*dense, *sparse) if not 0xD800 <= cp <= 0xDFFF]
    for batch in batched(code_points, 1024):
        text = "".join(f"{chr(cp)}'s" for cp in batch)
        assert TABLE.count(text) == count_bytes_and_tokens(text)[1], hex(batch[0])


def test_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(token_counts, "_MEMO_ENTRIES", 10)
    table = MergeTable(TOKENIZER_PATH)
    text = EDGE_CASE_TEXTS[-1]
    assert table.count(text) == count_bytes_and_tokens(text)[1]
    assert len(table._memo) <= 10


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        MergeTable(str(Path(TOKENIZER_PATH).with_name("word_bpe_49k.json")))
