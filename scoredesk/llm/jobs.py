"""Jobs that run each operator on a full table in a data directory, with production settings."""

from __future__ import annotations

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoredesk.llm import (
    decontamination,
    exact_dedup,
    language_id,
    line_dedup,
    mixing,
    packed_ngrams,
    pseudonyms,
    quality,
    resampling,
    search,
    simhash,
    token_counts,
    warc,
)
from scoredesk.llm.rows import text_or_empty
from scoredesk.llm.tables import read_corpus_table
from scoredesk.plans.workspace import new_folder_path

CONTEXT_TOKENS = 1024
# Weight sources by the square root of their size, downsampling large ones and upsampling small ones.
TARGET_WEIGHTS = mixing.temperature_weights(0.5)
PSEUDONYM_SECRET_CONF = "spark.scoredesk.pseudonym.secret"
_INSECURE_DEMO_KEY = "public key for trials, which protects nothing"


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the 1024-token context length.

    The tokenizer defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """
    if tokenizer_file is None:
        tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.count_tokens(_documents(spark, data_dir), tokenizer_file)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model."""
    return packed_ngrams.score_against_the_rest(_documents(spark, data_dir))


def page_archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each page as a WARC record, read the archives back, and index their records."""
    archive_dir = output_dir or new_folder_path(spark, "warc")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.index_records(warc.read_archives(spark, archive_dir)).drop(
        "url", "path", "offset"
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Resample the documents to the target source proportions, in random order."""
    return mixing.mix_sources(_documents(spark, data_dir), TARGET_WEIGHTS, seed=seed)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(_documents(spark, data_dir))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with format-preserving pseudonyms.

    The key is read from the session's ``spark.scoredesk.pseudonym.secret``. Set it for real data:
    otherwise the job warns and falls back to an insecure key that is public in this file.
    """
    key = spark.conf.get(PSEUDONYM_SECRET_CONF, _INSECURE_DEMO_KEY)
    if key == _INSECURE_DEMO_KEY:
        warnings.warn(
            f"{PSEUDONYM_SECRET_CONF} is unset, so anyone can undo this", stacklevel=2
        )
    rewritten = pseudonyms.pseudonymize(_documents(spark, data_dir), key)
    return rewritten.select(
        "doc_id", "text", F.size("pii_kinds").alias("n_replaced"), "pii_kinds"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and civility, training on the labelled documents."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return quality.classify(_documents(spark, data_dir), labels).drop("row_key")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    overlap = decontamination.find_contamination(_documents(spark, data_dir), benchmark)
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on a 75% split of the documents."""
    docs = _documents(spark, data_dir)
    tagger = language_id.fit_tagger(docs.filter(~_is_holdout()))
    predictions = language_id.identify_languages(docs, tagger)
    n_spans = F.size("spans").alias("n_spans")
    return predictions.select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score", n_spans
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring whitespace."""
    digest = F.sha2(exact_dedup.remove_whitespace(text_or_empty()), 256)
    docs = _documents(spark, data_dir).withColumn("text_sha256", digest)
    return exact_dedup.find_exact_duplicates(docs, carry=["text_sha256"]).drop(
        "row_key"
    )


def benchmark_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` documents for each benchmark item, ranked by BM25."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return search.search(_documents(spark, data_dir), benchmark, k)


def benchmark_like_sample(
    spark: SparkSession, data_dir: str, percent: int = 25
) -> DataFrame:
    """Weight documents by similarity to the benchmark, and sample ``percent`` of them by weight."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return resampling.resample(_documents(spark, data_dir), benchmark, percent).drop(
        "n_words"
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document, and hash each document's remaining text."""
    cleaned = line_dedup.drop_duplicate_lines(
        _documents(spark, data_dir).select("doc_id", "text")
    )
    digest = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
