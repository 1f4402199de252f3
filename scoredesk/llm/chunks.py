"""Helpers for applying vectorised Python functions to a text column in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoredesk.llm.rows import text_or_empty
from scoredesk.plans.shipping import ship_package

CHUNK_BYTES = 2 * 2**20
# Spark's default allows 64 MB per batch, and each batch is held both off-heap and in Python.
_BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", str(8 * 2**20))

ChunkFunction = Callable[[pa.Array, pa.RecordBatch], Iterator[pa.RecordBatch]]


def map_chunks(
    df: DataFrame,
    func: ChunkFunction,
    schema: str | StructType,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func(texts, other_columns)`` to each chunk and return its batches as a DataFrame.

    ``texts`` holds complete texts as UTF-8 bytes, with nulls as empty. A chunk ends with the text
    that crosses ``chunk_bytes``, so memory scales with that size or the longest text. Also sets
    the session's Arrow batch size limit if none is configured.
    """
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES[0], None) is None:
        spark.conf.set(*_BATCH_BYTES)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy() + 1
            _, starts = np.unique(
                (np.cumsum(sizes) - sizes) // chunk_bytes, return_index=True
            )
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                chunk = batch.slice(start, end - start)
                yield from func(
                    chunk["text"].cast(pa.binary()), chunk.drop_columns("text")
                )

    valid_text = F.make_valid_utf8(text_or_empty().cast("string"))
    return df.withColumn("text", valid_text.cast("binary")).mapInArrow(
        process_batches, schema
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    added_schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns ``func`` derives from it, declared in ``added_schema``."""
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(added_schema)])
    column_names = schema.names

    def append_columns(
        texts: pa.Array, other_columns: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch([*other_columns.columns, *func(texts)], column_names)

    return map_chunks(df, append_columns, schema, chunk_bytes)


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array whose row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each segment ``values[bounds[i]:bounds[i + 1]]``. The bounds must cover all values."""
    non_empty = bounds[:-1] < bounds[1:]
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype or values.dtype)
    if len(values):
        sums[non_empty] = np.add.reduceat(
            values, bounds[:-1][non_empty], dtype=sums.dtype
        )
    return sums


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the last segment's end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(bounds: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
