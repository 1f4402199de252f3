from __future__ import annotations

import random
import re
import tracemalloc
import zlib
from dataclasses import replace
from itertools import groupby, pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoredesk.llm import crf, jobs, language_id
from scoredesk.llm.crf import LinearChainCrf, forward_backward
from scoredesk.llm.language_id import fit_tagger, identify_languages
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import (
    documents,
    create_df,
    generate_text,
    read,
    with_clashing_columns,
    write_corpus_tables,
)

# Synthetic languages that share the syllable "na".
SYLLABLES = {"aa": "ka lo mi na su", "bb": "zh\xe9 wyr жу ob na"}


def make_labelled_rows() -> list[tuple]:
    rng = random.Random(1)
    return [
        (doc_id, generate_text(rng, 80, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 20)
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(
        create_df(
            spark, "documents", [*make_labelled_rows(), (99, None, "cc"), (98, "x")]
        )
    )


@pytest.mark.parametrize("piece_words", [1, 2, 100])
def test_forward_backward_matches_sum_over_all_paths(monkeypatch, piece_words):
    monkeypatch.setattr(crf, "PIECE_WORDS", piece_words)
    rng = np.random.default_rng(0)
    bounds = np.array([0, 3, 3, 4, 9, 11])
    potentials = rng.random((11, 3))
    transitions = rng.random((3, 3))
    marginals = np.zeros((11, 3))
    pair_marginals = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        paths = [np.array(path, int) for path in product(range(3), repeat=end - start)]
        positions = np.arange(start, end)
        weights = [
            potentials[positions, p].prod() * transitions[p[:-1], p[1:]].prod()
            for p in paths
        ]
        for path, probability in zip(paths, np.array(weights) / sum(weights)):
            marginals[positions, path] += probability
            np.add.at(pair_marginals, (path[:-1], path[1:]), probability)
    actual = forward_backward(potentials, transitions, bounds)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        pair_marginals
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    predictions = jobs.document_languages(spark, sample_dir).toPandas()
    rows = predictions.merge(read(sample_dir, "documents").to_pandas(), on="doc_id")
    assert rows.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in rows.doc_id
    ]
    assert (rows.lang_pred == rows.lang)[rows.held_out].mean() >= 0.99
    assert rows.score.between(0, 1).all()


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path_factory):
    rows = make_labelled_rows()
    mislabelled_rows = [
        (n, text, "zz" if zlib.crc32(str(n).encode()) % 4 == 2 else lang)
        for n, text, lang in rows
    ]
    data_dirs = (
        write_corpus_tables(tmp_path_factory.mktemp("l"), {"documents": d})
        for d in (rows, mislabelled_rows)
    )
    baseline_df, mislabelled_df = (
        jobs.document_languages(spark, data_dir) for data_dir in data_dirs
    )
    assert_same_rows(mislabelled_df, baseline_df.toArrow())


def test_detects_language_switch_and_disambiguates_shared_words_by_context(
    spark, tagger
):
    rng = random.Random(2)
    aa_text, bb_text = (
        generate_text(rng, 14, syllables.removesuffix(" na"))
        for syllables in SYLLABLES.values()
    )
    text = f"{aa_text} na {aa_text} lomi, 42 wyrob {bb_text} na ob"
    [row] = identify_languages(documents(spark, [text]), tagger).collect()
    assert [tuple(span) for span in row.spans] == [(0, 30, "aa"), (30, 17, "bb")]
    letter_counts = [sum(map(str.isalpha, part)) for part in text.split("42")]
    assert (row.lang_pred, row.score) == (
        "aa",
        pytest.approx(letter_counts[0] / sum(letter_counts), abs=0.02),
    )


def test_script_without_spaces_outweighs_a_few_latin_words(spark):
    """The Chinese text consists of random characters."""
    rng = random.Random(3)

    def generate_chinese(length: int) -> str:
        return "".join(
            rng.choices([*map(chr, range(0x4E00, 0x4F00)), *"，。" * 5], k=length)
        )

    rows = [
        *make_labelled_rows(),
        *((100 + n, generate_chinese(300), "zh") for n in range(20)),
    ]
    docs = documents(
        spark, [f"kalo mina {generate_chinese(1_000)}suka{generate_chinese(1_000)}"] * 2
    )
    predictions = identify_languages(
        docs, fit_tagger(create_df(spark, "documents", rows))
    )
    [(language, score)] = to_tuples(predictions.select("lang_pred", "score").distinct())
    assert language == "zh" and score > 0.95


def test_fits_hundreds_of_languages_in_bounded_memory(spark):
    rng = random.Random(4)
    syllables = [c + v for c in "bdfgklmnprstvz" for v in "aeiou"]
    languages = {f"l{i}": " ".join(rng.sample(syllables, 4)) for i in range(260)}
    rows = [
        (doc_id, generate_text(rng, 96, vocab), lang)
        for doc_id, (lang, vocab) in enumerate(languages.items())
    ]
    test_docs = documents(
        spark, [generate_text(rng, 40, vocab) for vocab in languages.values()]
    )
    tracemalloc.start()
    try:
        tagger = fit_tagger(create_df(spark, "documents", rows))
        assert tracemalloc.get_traced_memory()[1] < 400 * 2**20
    finally:
        tracemalloc.stop()
    correct_predictions = identify_languages(test_docs, tagger).where(
        "lang_pred = concat('l', doc_id)"
    )
    assert correct_predictions.count() >= 0.95 * len(languages)


def test_handles_non_alphabetic_and_very_long_texts(spark, tagger):
    non_alphabetic = [None, "", " ", "123 !?", "\N{GRINNING FACE} ٣\xa0"]
    rows = [
        *((0, text) for text in non_alphabetic),
        (None, "kalo " * 60_000),
        (1, "wyr" * 40_000),
    ]
    predictions = identify_languages(
        with_clashing_columns(create_df(spark, "documents", rows)), tagger
    )
    expected = [(0, "und", 0.0)] * 5 + [(None, "aa", 1.0), (1, "bb", 1.0)]
    assert_same_rows(
        predictions.select("doc_id", "lang_pred", F.round("score", 2)), expected
    )
    assert tagger.languages == ["aa", "bb"]


def test_predicts_undetermined_without_training_labels(spark):
    docs = documents(spark, ["some words"])
    predictions = identify_languages(docs, fit_tagger(docs))
    assert to_tuples(predictions.select("lang_pred", "score")) == [("und", 0.0)]


def brute_force_tag(
    text: str | None, tagger: language_id.LanguageTagger
) -> tuple[str, float, int]:
    """Return the language, score and span count of a short text by summing over all label sequences."""
    words = [word for word in re.findall(r"\w+", text or "") if not word.isdigit()]
    if not words:
        return "und", 0.0, 0
    word_features = (
        language_id._features([f"{w} ".encode()], tagger.lexicons) for w in words
    )
    emissions = np.array(
        [
            tagger.chain.weights[:, features.numbers].sum(axis=1)
            for features in word_features
        ]
    )
    marginals = np.zeros(emissions.shape)
    positions = range(len(words))
    for path in product(range(len(tagger.languages)), repeat=len(words)):
        transition_score = sum(
            tagger.chain.transitions[pair] for pair in pairwise(path)
        )
        marginals[positions, path] += np.exp(
            float(emissions[positions, path].sum()) + transition_score
        )
    marginals /= marginals.sum(axis=1, keepdims=True)
    language_scores = np.average(marginals, axis=0, weights=list(map(len, words)))
    n_spans = len(list(groupby(marginals.argmax(axis=1))))
    return tagger.languages[language_scores.argmax()], language_scores.max(), n_spans


def test_job_matches_brute_force(spark, tmp_path):
    rng = random.Random(5)
    tokens = [*" ".join(SYLLABLES.values()).split(), "KALO,", "42", "wyrob."]
    short_texts = [
        None,
        "",
        *(" ".join(rng.choices(tokens, k=rng.randint(1, 8))) for _ in range(60)),
    ]
    unlabelled = [*enumerate(short_texts, start=100), (110, short_texts[10])]
    data_dir = write_corpus_tables(
        tmp_path, {"documents": [*make_labelled_rows(), *unlabelled]}
    )
    training_rows = [
        row for row in make_labelled_rows() if zlib.crc32(str(row[0]).encode()) % 4 != 2
    ]
    tagger = fit_tagger(create_df(spark, "documents", training_rows))
    predictions = (
        jobs.document_languages(spark, data_dir).where("doc_id >= 100").drop("held_out")
    )
    expected = sorted(
        (doc_id, *brute_force_tag(text, tagger)) for doc_id, text in unlabelled
    )
    assert sorted(to_tuples(predictions)) == [
        pytest.approx(row, abs=1e-4) for row in expected
    ]


def test_breaks_ties_by_language_name(spark, tagger):
    uniform_tagger = replace(
        tagger, chain=LinearChainCrf(0 * tagger.chain.weights, np.zeros((2, 2)))
    )
    predictions = identify_languages(documents(spark, ["wyr ob"]), uniform_tagger)
    assert to_tuples(predictions.select("lang_pred", "score")) == [("aa", 0.5)]
