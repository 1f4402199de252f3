"""Helpers for comparing Spark results with DuckDB results and expected rows."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scoredesk.jobs.sql import load_job_sql, with_shared_ctes
from scoredesk.sources.schemas import TABLE_SCHEMAS
from tests.made_up import SCHEMAS


def query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(data_dir: str, job: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB and return the result."""
    return query(data_dir, load_job_sql(job))


def query_shared_views(data_dir: str, sql: str) -> pa.Table:
    """Run a query that may use the CTEs shared by the reference SQL definitions."""
    return query(data_dir, with_shared_ctes(sql))


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as tuples, with timestamps as microseconds to avoid time zone conversion."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, with a 1e-9 float tolerance and NaN equal to NaN."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, pa.Table):
        assert _normalize_schema(actual) == _normalize_schema(expected)
        expected = to_tuples(expected)
    actual_rows = sorted(to_tuples(actual), key=_order)
    expected_rows = sorted(expected, key=_order)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if not all(map(_values_equal, a, b))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, ignoring time zones and list element field names."""
    dtypes = (re.sub(r"list<\w+: ", "list<", str(field.type)) for field in table.schema)
    return [
        (name, dtype.partition("[")[0])
        for name, dtype in zip(table.schema.names, dtypes)
    ]


def _order(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so that rounding error can't change the order."""
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=1e-9, abs_tol=1e-9
        )
    return a == b


def create_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the schema of the named table."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name]))
    )
