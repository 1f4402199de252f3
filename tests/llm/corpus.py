"""Helpers for building test corpora. All texts, sources and labels are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoredesk.llm.sql import load_job_sql

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two\nTHREE",
    "one two three",
    "onetwo three",
    "one two three four",
    "one two three four five",
    "\x00nul\x1fbytes\x7f and\xa0hard spaces\x85",
    "\xc9t\xe9 \xe9t\xe9 İstanbul stra\xdfe 中文 \N{GRINNING FACE}",
    "12345 !!! ---",
    "echo " * 40,
    "x" * 70_000,
    " ".join(f"w{n % 5003}" for n in range(30_000)),
]

# Every temporary column name that the operators use, plus one name that needs quoting.
CONFLICTING_COLUMNS = "row_key _row_key _salt _route _found _source _rate _draw kept digest slot a.b".split()


def table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named corpus table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row)) for row in rows], schema(name)
    )


def schema(name: str) -> pa.Schema:
    return pa.schema(SCHEMAS[name])


def create_df(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(table(name, rows)).repartition(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_df(spark, "documents", enumerate(texts))


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    extra_cols = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return docs.select(
        "*", *extra_cols, F.create_map(F.lit("k"), F.lit("v")).alias("tags")
    )


def write_corpus_tables(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write all corpus tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)


def read(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def run_reference_sql(data_dir: str, job: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, read(data_dir, name))
        return connection.sql(load_job_sql(job)).to_arrow_table()


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne su ta ri po"
) -> str:
    """Generate ``n_words`` random words of one to four syllables each."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_huge_text() -> str:
    """Generate a 20 MB text of 200,000 lines by repeating 1,000 distinct lines."""
    rng = random.Random(0)
    return "".join(f"{generate_text(rng, 30)[:99]:99}\n" for _ in range(1_000)) * 200
