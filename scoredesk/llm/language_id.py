"""Word-level language identification, with support for code-switched text.

A linear-chain conditional random field (CRF) scores each word by its affixes, character n-grams and
lexicon membership, and learns transition weights between languages. Forward-backward gives per-word
marginals, which are averaged, weighted by word length, to score the document.

Labels are only available per document, so the CRF is trained on synthetic code-switched sequences
built by concatenating passages from different documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoredesk.llm.chunks import (
    lengths_to_bounds,
    to_list_array,
    map_texts,
    segment_ids,
    segment_positions,
    segment_sums,
)
from scoredesk.llm.crf import LinearChainCrf, Features, LabelledSequences, fit_crf
from scoredesk.llm.rows import draw, row_key
from scoredesk.llm.words import (
    ALPHANUMERIC_TABLE,
    iter_ngram_hashes,
    mix64,
    split_words,
)
from scoredesk.plans.joins import lookup_join
from scoredesk.plans.workspace import materialize

UNDETERMINED = "und"
PASSAGES_PER_LANGUAGE = 1_000
PASSAGE_WORDS = 32
_PASSAGES_PER_SEQUENCE = 4
# With very many languages, each gets fewer hashed features to cap the broadcast model's size.
_HASHED_FEATURES, _MAX_WEIGHTS = 2**17, 2**24
_CELLS_PER_BATCH = 2**22
# Non-ASCII word separators. Scripts without spaces are split into tokens of a few characters.
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\P{Z}]|[^\x00-\x7F\P{P}]|[^\x00-\x7F\P{S}]"
_UNSPACED_SCRIPTS = (
    "Han",
    "Hiragana",
    "Katakana",
    "Thai",
    "Lao",
    "Khmer",
    "Myanmar",
    "Tibetan",
)
_UNSPACED_WORD = "|".join(rf"\p{{{script}}}{{1,4}}" for script in _UNSPACED_SCRIPTS)
_LONGEST_NGRAM, _LONGEST_AFFIX = 3, 4
_CELLS_PER_CHUNK = 16 * 2**20
_RESULT_SCHEMA = (
    "lang_pred string, score double, n_words long, "
    "spans array<struct<start: long, length: long, lang: string>>"
)


@dataclass(frozen=True)
class Lexicons:
    """Per-language vocabularies, stored as sorted word hashes paired with language indices."""

    hashes: np.ndarray
    labels: np.ndarray
    first_feature: int
    """Index of the first language's lexicon feature. The hashed features come before it."""


@dataclass(frozen=True)
class LanguageTagger:
    """A trained CRF tagger. Its size depends on the number of languages, not the corpus size."""

    languages: list[str]
    lexicons: Lexicons
    chain: LinearChainCrf

    def tag(self, texts: pa.Array) -> list[pa.Array]:
        """Return the prediction columns described in :func:`identify_languages`."""
        vocabulary, word_ids, bounds = _tokenize_words(texts)
        marginals, _ = self.chain.posteriors(
            _features(vocabulary, self.lexicons), word_ids, bounds
        )
        word_counts = np.diff(bounds)
        labels = marginals.argmax(axis=1)
        word_lengths = (np.diff(_to_code_points(vocabulary)[1]) - 1).astype(np.float32)[
            word_ids, None
        ]
        total_chars = np.maximum(segment_sums(word_lengths, bounds, np.float64), 1)
        shares = (
            segment_sums(marginals * word_lengths, bounds, np.float64) / total_chars
        )
        names = pa.array([*self.languages, UNDETERMINED])
        doc_labels = np.where(
            word_counts > 0, shares.argmax(axis=1), len(self.languages)
        )

        positions = segment_positions(bounds)
        starts = np.flatnonzero((positions == 0) | (labels != np.roll(labels, 1)))
        spans = pa.StructArray.from_arrays(
            [
                positions[starts],
                np.diff(starts, append=len(word_ids)),
                names.take(labels[starts]),
            ],
            ["start", "length", "lang"],
        )
        score = np.clip(shares.max(axis=1), 0, 1) * (self.languages != [UNDETERMINED])
        return [
            names.take(doc_labels),
            score,
            word_counts,
            to_list_array(np.searchsorted(starts, bounds), spans),
        ]


def fit_tagger(
    labelled_docs: DataFrame, passages_per_language: int = PASSAGES_PER_LANGUAGE
) -> LanguageTagger:
    """Train a language tagger on ``text`` and ``lang`` only.

    Training uses at most ``passages_per_language`` passages of ``PASSAGE_WORDS`` words per
    language, hash-sampled from up to that many documents, to balance rare and common languages.
    Rows with a null ``lang`` or no letters are skipped; if none remain, every text is tagged
    ``und`` with score 0. A language's lexicon contains every word in its passages.
    """
    passages = _sample_passages(labelled_docs, passages_per_language)
    languages = sorted(set(passages["lang"].to_pylist())) or [UNDETERMINED]
    vocabulary, word_ids, bounds = _tokenize_words(
        passages["text"].combine_chunks().cast(pa.binary())
    )
    passage_labels = (
        pc.index_in(passages["lang"], pa.array(languages)).to_numpy().astype(int)
    )
    labels = passage_labels[segment_ids(bounds)]
    entries, counts = np.unique(word_ids * len(languages) + labels, return_counts=True)
    hashes = _word_hashes(*_to_code_points(vocabulary))[entries // len(languages)]
    n_hashed = min(_HASHED_FEATURES, _MAX_WEIGHTS // len(languages))

    def build_lexicons(min_count: int) -> Lexicons:
        indices = np.flatnonzero(counts >= min_count)
        indices = indices[np.argsort(hashes[indices], kind="stable")]
        return Lexicons(hashes[indices], entries[indices] % len(languages), n_hashed)

    # Leave-one-out to avoid label leakage: training lexicons need another occurrence of the word.
    train_lexicons = build_lexicons(min_count=2)
    sequences = LabelledSequences(
        word_ids, labels, np.append(bounds[:-1:_PASSAGES_PER_SEQUENCE], bounds[-1])
    )
    crf = fit_crf(
        sequences.batches(_CELLS_PER_BATCH // len(languages) + 1),
        lambda ids: _features([vocabulary[word_id] for word_id in ids], train_lexicons),
        (len(languages), n_hashed + len(languages)),
    )
    return LanguageTagger(languages, build_lexicons(min_count=1), crf)


def identify_languages(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``n_words`` and ``spans`` per row.

    ``score`` is the expected fraction of letters in ``lang_pred``; ties are broken by language
    name. ``spans`` lists each single-language run as a zero-based start word and a length. Words
    without letters are skipped, so a text that is null or has no letters is ``und``, with score 0
    and no spans. Predictions depend only on the text, so duplicate rows get the same result; other
    columns are ignored. No shuffle is required.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)
    chunk_bytes = _CELLS_PER_CHUNK // max(len(tagger.languages), 4)
    rows = docs.select("doc_id", "text")
    return map_texts(
        rows,
        lambda texts: broadcast_tagger.value.tag(texts),
        _RESULT_SCHEMA,
        chunk_bytes,
    )


def _sample_passages(labelled_docs: DataFrame, limit: int) -> pa.Table:
    """Sample training passages as ``lang`` and ``text``, ordered by hash to mix the languages."""
    has_letter = F.col("text").rlike(r"\p{L}")
    rows = labelled_docs.filter(F.col("lang").isNotNull() & has_letter).select(
        row_key(), "lang", "text"
    )
    keys = materialize(rows.drop("text"), "language-keys")
    sampled_keys = materialize(draw(keys, ["lang"], limit), "language-sample")
    passage_pattern = rf"(?:[^\p{{L}}]*+\p{{L}}\S{{0,31}}+){{1,{PASSAGE_WORDS}}}+"
    matches = F.regexp_extract_all(
        F.make_valid_utf8("text"), F.lit(rf"\G{passage_pattern}"), 0
    )
    passages = lookup_join(rows, sampled_keys, ["row_key", "lang"]).select(
        "lang", F.explode(matches).alias("text")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text")))
    sampled = passages.withColumn("place", rank).filter(F.col("place") <= limit)
    sampled = sampled.withColumn("lot", F.hash("text", "lang"))
    return sampled.toArrow().sort_by(
        [(name, "ascending") for name in ("lot", "lang", "text")]
    )


def _tokenize_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return the vocabulary, word ids and per-text bounds, skipping words without letters."""
    split_pattern = f"({_UNSPACED_WORD})|{_NON_ASCII_SEPARATOR}"
    spaced = pc.replace_substring_regex(texts.view(pa.string()), split_pattern, r" \1 ")
    words = split_words(spaced.view(pa.binary()), ALPHANUMERIC_TABLE)
    vocabulary, indices = words.encode()
    code_points, word_bounds = _to_code_points(vocabulary)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    has_letter = segment_sums(is_letter, word_bounds, np.int64) > 0
    keep_mask = has_letter[indices]
    word_ids = (np.cumsum(has_letter) - 1)[indices[keep_mask]]
    return (
        list(compress(vocabulary, has_letter)),
        word_ids,
        lengths_to_bounds(keep_mask)[words.bounds],
    )


def _to_code_points(vocabulary: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower-case code points, including each word's trailing space, and word bounds."""
    code_points = np.frombuffer(
        b"".join(vocabulary).decode().lower().encode("utf-32-le"), np.uint32
    )
    return code_points, np.concatenate(
        [[0], np.flatnonzero(code_points == ord(" ")) + 1]
    )


def _word_hashes(code_points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    position_encoded = segment_positions(bounds).astype(np.uint64) << 32 | code_points
    return segment_sums(mix64(position_encoded), bounds)


def _features(vocabulary: Sequence[bytes], lexicons: Lexicons) -> Features:
    """Extract hashed character n-grams, prefixes and suffixes, plus one feature per lexicon."""
    code_points, bounds = _to_code_points(vocabulary)
    word_idx = segment_ids(bounds)
    positions = segment_positions(bounds)
    lengths = np.diff(bounds) - 1
    in_word = positions < lengths[word_idx]
    word_ids, hashes = [], []
    hashes_by_width = iter_ngram_hashes(
        mix64(code_points.astype(np.uint64)), _LONGEST_AFFIX
    )
    for width, ngram_hashes in enumerate(hashes_by_width, start=1):
        if width <= _LONGEST_NGRAM:
            last_idx = np.flatnonzero(in_word & (positions >= width - 1))
            word_ids.append(word_idx[last_idx])
            hashes.append(ngram_hashes[last_idx])
        eligible_ids = np.flatnonzero(lengths >= width)
        prefix_ends = bounds[eligible_ids] + width - 1
        suffix_ends = bounds[eligible_ids + 1] - 2
        word_ids += [eligible_ids, eligible_ids]
        hashes += [
            mix64(ngram_hashes[prefix_ends] + 1),
            mix64(ngram_hashes[suffix_ends] + 2),
        ]
    feature_ids = [(part % lexicons.first_feature).view(np.int64) for part in hashes]
    word_hashes = _word_hashes(code_points, bounds)
    match_starts = np.searchsorted(lexicons.hashes, word_hashes)
    match_bounds = lengths_to_bounds(
        np.searchsorted(lexicons.hashes, word_hashes, side="right") - match_starts
    )
    word_ids.append(segment_ids(match_bounds))
    labels = lexicons.labels[
        match_starts[word_ids[-1]] + segment_positions(match_bounds)
    ]
    feature_ids.append(lexicons.first_feature + labels)
    return Features(
        np.concatenate(word_ids), np.concatenate(feature_ids), len(vocabulary)
    )
