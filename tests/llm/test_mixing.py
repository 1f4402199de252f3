from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from scoredesk.llm import jobs, mixing
from scoredesk.llm.mixing import (
    mix_sources,
    poisson_quantiles,
    compute_sampling_rates,
    temperature_weights,
)
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, read, with_clashing_columns


@pytest.fixture
def lopsided(spark):
    """Return 20,000 equal-length synthetic documents, skewed by source: 80% "big", 15% "small", 5% null."""
    source = F.when(F.col("id") % 20 < 16, "big").when(F.col("id") % 20 < 19, "small")
    return spark.range(20_000).select(
        F.col("id").alias("doc_id"),
        F.lit("ten chars.").alias("text"),
        source.alias("source"),
    )


@pytest.mark.parametrize("mean", [1e-9, 0.3, 4, 900, 250_000])
def test_poisson_quantiles_invert_cdf(mean):
    uniforms = np.linspace(0.001, 0.999, 99)
    counts = np.arange(int(mean * 1.1) + 200)
    log_pmf = [
        count * math.log(mean) - mean - math.lgamma(count + 1) for count in counts
    ]
    expected = np.searchsorted(np.cumsum(np.exp(log_pmf)), uniforms, side="right")
    assert poisson_quantiles(mean, uniforms).tolist() == expected.tolist()
    assert len(poisson_quantiles(mean, np.array([0, 1 - 2**-53]))) == 2


def test_mix_matches_source_weights_with_poisson_copy_counts(lopsided):
    mixed = mix_sources(
        lopsided, {"big": 1, "small": 2, None: 1, "absent": 9}, scale=2
    ).toPandas()
    sizes = mixed.groupby(mixed.source.fillna("none")).size()
    assert sizes.to_dict() == pytest.approx(
        {"big": 10_000, "small": 20_000, "none": 10_000}, 0.04
    )
    copy_stats = (
        mixed[mixed.source == "small"].groupby("doc_id")["copy"].agg(["size", "max"])
    )
    assert (copy_stats["size"] == copy_stats["max"] + 1).all()
    assert copy_stats["size"].var() == pytest.approx(20_000 / 3_000, rel=0.12)
    first_rows = mixed.head(2_000)
    assert (first_rows.source == "small").mean() == pytest.approx(0.5, abs=0.05)
    assert abs(np.corrcoef(first_rows.doc_id, first_rows.index)[0, 1]) < 0.1


def test_mix_depends_on_seed_but_not_partitioning(lopsided, large_scale_plans):
    mixed = mix_sources(lopsided, temperature_weights(0)).toArrow()
    assert_same_rows(
        mix_sources(lopsided.repartition(7), temperature_weights(0)), mixed
    )
    assert sorted(
        to_tuples(mix_sources(lopsided, temperature_weights(0), seed=1))
    ) != sorted(to_tuples(mixed))


def test_sampling_rates_use_character_counts(spark):
    rows = [
        (1, "x" * 8, None, "long"),
        (2, None, None, "empty"),
        (3, "y", None, "unweighted"),
    ]
    rates = compute_sampling_rates(
        create_df(spark, "documents", rows), {"long": 1, "empty": 1}
    )
    expected = [
        ("long", 8, 0.5, 0.625),
        ("empty", 1, 0.5, 5.0),
        ("unweighted", 1, 0.0, 0.0),
    ]
    assert_same_rows(rates, expected)
    with pytest.raises(ValueError, match="negative"):
        compute_sampling_rates(create_df(spark, "documents", rows), {"long": -1})


def test_preserves_edge_case_rows_and_extra_columns(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]
    docs = with_clashing_columns(create_df(spark, "documents", rows))
    mixed = mix_sources(
        docs.withColumn("copy", F.lit("old")), temperature_weights(1), scale=20
    )
    assert mixed.columns == [*docs.columns, "copy", "shuffle_key"]
    assert_same_rows(mixed.where("copy = 0").select("doc_id", "text"), rows)
    assert mix_sources(docs, {}).isEmpty()


def spark_xxhash64(*fields: bytes | None) -> int:
    """Reproduce Spark's multi-column XXH64: each field's hash seeds the next, and nulls are skipped."""
    hash_value = 42
    for field in fields:
        hash_value = (
            hash_value if field is None else xxhash.xxh64_intdigest(field, hash_value)
        )
    return hash_value


def brute_force_mix(docs: list[dict]) -> list[tuple]:
    """Return ``(doc_id, copy, shuffle_key)`` rows, weighting each source by the square root of its size."""
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += max(len(doc["text"] or ""), 1)
    rate_scale = sizes.total() / sum(map(math.sqrt, sizes.values()))
    rows = []
    for doc in docs:
        text = None if doc["text"] is None else doc["text"].encode()
        row_hash = spark_xxhash64(
            bytes(4), doc["doc_id"].to_bytes(8, "little", signed=True), text
        )
        rate = rate_scale / math.sqrt(sizes[doc["source"]])
        remaining = (row_hash >> 11) / 2**53
        copy = 0
        while (
            remaining := remaining
            - math.exp(copy * math.log(rate) - rate - math.lgamma(copy + 1))
        ) >= 0:
            shuffle_key = spark_xxhash64(
                row_hash.to_bytes(8, "little"), copy.to_bytes(8, "little")
            )
            rows.append((doc["doc_id"], copy, shuffle_key - (shuffle_key >> 63 << 64)))
            copy += 1
    return rows


@pytest.mark.parametrize("folder", ["odd_corpus", "sample_dir"])
def test_job_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    mixed = jobs.source_mix(spark, data_dir).select("doc_id", "copy", "shuffle_key")
    assert_same_rows(mixed, brute_force_mix(read(data_dir, "documents").to_pylist()))


def test_multi_step_upsampling_of_tiny_source_matches_single_step(
    spark, lopsided, monkeypatch, capsys
):
    docs = lopsided.union(
        spark.createDataFrame([(-1, "ten chars.", "tiny")], lopsided.schema)
    )
    multi_step = mix_sources(docs, {"big": 2, "tiny": 1})
    multi_step.explain()
    assert capsys.readouterr().out.count("REPARTITION_BY_NUM") == 2
    monkeypatch.setattr(mixing, "COPIES_PER_STEP", 10**9)
    single_step = mix_sources(docs, {"big": 2, "tiny": 1}).toArrow()
    assert single_step["source"].to_pylist().count("tiny") == pytest.approx(
        20_000 / 3, rel=0.05
    )
    assert_same_rows(multi_step, single_step)
