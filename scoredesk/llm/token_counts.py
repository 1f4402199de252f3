"""Count byte-pair encoding (BPE) tokens without materializing them.

Each pre-token starts as one symbol per byte. A heap yields the lowest-ranked adjacent pair, and a
linked list tracks adjacency as pairs merge. The token count is the byte count minus the number of
merges. This takes O(n log n) for a pre-token of n bytes, so even very long words are cheap.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Sequence
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from scoredesk.llm.chunks import map_texts

# Pre-tokenization pattern of byte-level tokenizers. Merges never cross pre-token boundaries.
_PRETOKEN_TEMPLATE = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"""
)
_PRETOKEN_PATTERN = regex.compile(_PRETOKEN_TEMPLATE.format(L=r"\p{L}", N=r"\p{N}"))
# Cache limits per Python worker: maximum number of entries and maximum pre-token length.
_MEMO_ENTRIES, _MEMO_LENGTH = 1_000_000, 48
_TOMBSTONE = -1


class MergeTable:
    """Ranked merge rules of a byte-level BPE tokenizer. Its size depends only on the vocabulary."""

    def __init__(self, tokenizer_file: str) -> None:
        """Load a ``tokenizer.json``, rejecting settings that would change the token counts."""
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self.byte_symbols = [vocab[char] for char in _byte_alphabet()]
        self.ranks = {
            vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in enumerate(merges)
        }
        self.products = [vocab[a + b] for a, b in merges]
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self.special = regex.compile(
            "|".join(map(regex.escape, reversed(added_tokens))) or "(?!)"
        )
        self._memo = _TokenCountCache(self)
        unsupported_ranges = _unsupported_unicode_ranges()
        self._too_new = re.compile(rf"[^\x00-\x7F](?<=[{unsupported_ranges}])")
        char_classes = {
            name: rf"[\p{{{name}}}--[{unsupported_ranges}]]" for name in "LN"
        }
        self._older_piece = regex.compile(
            _PRETOKEN_TEMPLATE.format(**char_classes), regex.VERSION1
        )

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``. Each special token counts as one."""
        parts = self.special.split(text)
        pattern = (
            _PRETOKEN_PATTERN
            if text.isascii() or not self._too_new.search(text)
            else self._older_piece
        )
        token_counts = (
            map(self._memo.__getitem__, pattern.findall(part)) for part in parts
        )
        return len(parts) - 1 + sum(map(sum, token_counts))

    def count_piece(self, pretoken: bytes) -> int:
        """Apply all merges, lowest rank first and leftmost on ties, and return the token count."""
        get_rank, size = self.ranks.get, len(pretoken)
        symbols = [self.byte_symbols[byte] for byte in pretoken]
        symbols.append(_TOMBSTONE)
        prev_index = list(range(-1, size))
        next_index = list(range(1, size + 2))
        heap = [
            (rank, left)
            for left in range(size - 1)
            if (rank := get_rank(symbols[left] << 32 | symbols[left + 1])) is not None
        ]
        heapify(heap)
        n_merges = 0
        while heap:
            rank, left = heappop(heap)
            right = next_index[left]
            if get_rank(symbols[left] << 32 | symbols[right]) != rank:
                continue
            n_merges += 1
            symbols[left] = merged = self.products[rank]
            symbols[right] = _TOMBSTONE
            next_index[left] = successor = next_index[right]
            prev_index[successor] = left
            if (rank := get_rank(merged << 32 | symbols[successor])) is not None:
                heappush(heap, (rank, left))
            if (rank := get_rank(symbols[prev_index[left]] << 32 | merged)) is not None:
                heappush(heap, (rank, prev_index[left]))
        return size - n_merges


class _TokenCountCache(dict):
    """Cache of token counts by pre-token, populated lazily and cleared when full."""

    def __init__(self, table: MergeTable) -> None:
        self.table = table

    def __missing__(self, pretoken: str) -> int:
        count = self.table.count_piece(pretoken.encode())
        if len(pretoken) <= _MEMO_LENGTH:
            if len(self) >= _MEMO_ENTRIES:
                self.clear()
            self[pretoken] = count
        return count


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` per row, in one pass with no shuffle.

    Counts match the ``tokenizers`` library without special token insertion, padding or truncation.
    Only the driver reads ``tokenizer_file``. Null or empty text has 0 bytes and 0 tokens. Duplicate
    rows are counted separately, and other columns are ignored.
    """
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        MergeTable(tokenizer_file)
    )

    def count_batch(texts: pa.Array) -> Sequence[pa.Array]:
        counts = map(broadcast_table.value.count, texts.cast(pa.string()).to_pylist())
        return pc.binary_length(texts).cast(pa.int64()), pa.array(counts, pa.int64())

    return map_texts(
        docs.select("doc_id", "text"), count_batch, "n_bytes long, n_tokens long"
    )


@cache
def _unsupported_unicode_ranges() -> str:
    """Return the letter and number ranges missing from the Unicode version ``tokenizers`` uses.

    NUL is always included so that the result forms a valid, non-empty regex character class.
    """
    known_chars = "".join(
        regex.findall(r"[\p{L}\p{N}]+", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    unmatched = Split(Regex(r"[\p{L}\p{N}]+"), "removed").pre_tokenize_str(known_chars)
    code_points = [0, *(ord(char) for run, _ in unmatched for char in run)]
    runs = [
        list(run)
        for _, run in groupby(enumerate(code_points), lambda pair: pair[1] - pair[0])
    ]
    return "".join(f"{chr(run[0][1])}-{chr(run[-1][1])}" for run in runs)


def _byte_alphabet() -> list[str]:
    """Map each byte to its Latin-1 character if visible, else to the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(name) for name in unsupported_options)
        or any(
            token[name]
            for token in config["added_tokens"]
            for name in unsupported_token_flags
        )
    ):
        raise ValueError(
            "only plain byte-level BPE tokenizers, with no normalizer, are supported"
        )
