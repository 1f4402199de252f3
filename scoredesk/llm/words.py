"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = ord(" ")


def _build_translation_table(word_byte_pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps non-word bytes to spaces."""
    lowercased = (bytes([byte]).lower() for byte in range(256))
    return b"".join(
        byte if re.fullmatch(word_byte_pattern, byte) else b" " for byte in lowercased
    )


# Splits on ASCII whitespace.
WHITESPACE_TABLE = _build_translation_table(rb"[^\x20\x09-\x0D]")
# Splits on every non-alphanumeric ASCII character.
ALPHANUMERIC_TABLE = _build_translation_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts in one contiguous buffer, each with a single trailing space."""

    data: bytes
    starts: np.ndarray
    """Byte offsets: word ``i`` and its trailing space are ``data[starts[i]:starts[i + 1]]``."""
    bounds: np.ndarray
    """Word offsets: text ``t`` spans words ``bounds[t]`` to ``bounds[t + 1]`` (exclusive)."""

    def runs(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> Iterator[bytes]:
        """Iterate over the given non-empty word ranges, each joined by single spaces."""
        slices = map(
            slice,
            self.starts[start_indices].tolist(),
            (self.starts[end_indices] - 1).tolist(),
        )
        return map(self.data.__getitem__, slices)

    def array(self) -> pa.Array:
        """Return all words as an Arrow array, including their trailing spaces."""
        buffers = [None, pa.py_buffer(self.starts), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts) - 1, buffers)

    def encode(self) -> tuple[list[bytes], np.ndarray]:
        """Dictionary-encode the words; return the vocabulary (with trailing spaces) and indices."""
        encoded = self.array().dictionary_encode()
        return encoded.dictionary.to_numpy(False).tolist(), encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocabulary, indices = self.encode()
        return hash_words(vocabulary)[indices]


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each with a trailing space; return the buffer and their byte offsets."""
    padded = pc.binary_join_element_wise(texts, b"", b" ")
    bounds = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1).astype(
        np.int64
    )
    return padded.buffers()[2].slice(0, bounds[-1]).to_pybytes(), bounds


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Split binary ``texts`` into words using ``WHITESPACE_TABLE`` or ``ALPHANUMERIC_TABLE``."""
    raw, text_bounds = concat_texts(texts)
    normalized = np.frombuffer(raw.translate(translation_table), np.uint8)
    is_word_byte = normalized != SPACE
    keep_mask = is_word_byte.copy()
    keep_mask[1:] |= is_word_byte[:-1]
    packed = normalized[keep_mask]
    return Words(
        data=packed.tobytes(),
        starts=np.concatenate([[0], np.flatnonzero(packed == SPACE) + 1]),
        bounds=np.searchsorted(np.flatnonzero(keep_mask ^ is_word_byte), text_bounds),
    )


def hash_words(vocabulary: list[bytes]) -> np.ndarray:
    """Return the XXH64 hash of each vocabulary entry."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def iter_ngram_hashes(hashes: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """For each n from 1 to ``max_n``, yield the hashes of the n-grams ending at each position.

    The caller must discard n-grams that cross a text boundary.
    """
    ngram_hashes = hashes
    yield ngram_hashes
    for _ in range(1, max_n):
        ngram_hashes = mix64(
            np.roll(ngram_hashes, 1) * np.uint64(0x9E3779B97F4A7C15) + hashes
        )
        yield ngram_hashes
