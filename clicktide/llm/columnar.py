"""Utilities for processing whole texts inside Spark tasks, in size-bounded slices of Arrow batches."""

import pickle
import uuid
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A task's working memory is a small multiple of the slice size, or of its longest text if that is larger.
SLICE_BYTES = 2**19
ROW_OVERHEAD_BYTES = 256


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def annotate(
    docs: DataFrame, compute: Callable[[pa.Array], Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Add the columns declared in ``ddl`` by applying ``compute`` to each slice of texts, without a shuffle.

    ``compute`` returns a mapping of column names to values. Existing columns with the same names are replaced.
    All other columns stay in the JVM, where they can be pruned.
    """
    schema = arrow_schema(ddl)

    @arrow_udf(StructType.fromDDL(ddl))
    def compute_annotations(texts: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(compute(text_slice), schema)
            for text_slice in slice_by_bytes(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so that a filter on an output column does not make the optimizer evaluate it twice.
    return with_struct_fields(
        docs, compute_annotations.asNondeterministic()(sanitize_text())
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names."""
    tmp_col = f"_{uuid.uuid4().hex}"
    tmp_df = df.withColumn(tmp_col, struct)
    return tmp_df.withColumns(
        {c: col(tmp_col)[c] for c in tmp_df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of up to ``max_bytes`` without splitting texts. An oversized text gets its own slice."""
    byte_offsets = offsets(pc.binary_length(texts).to_numpy() + ROW_OVERHEAD_BYTES)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right") - 1,
        )
        yield texts.slice(start, stop - start)
        start = stop
    # Arrow's allocator would otherwise retain this memory for the lifetime of the worker.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return all words in order, with the row index of each word."""
    token_lists = pc.ascii_split_whitespace(texts)
    words = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_word),
        pc.list_parent_indices(token_lists).filter(is_word).to_numpy(),
    )


def to_code_points(texts: pa.Array, end: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, each terminated by ``end``, and the offsets of the texts."""
    joined = end.join([*texts.to_pylist(), ""])
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), offsets(
        pc.utf8_length(texts).to_numpy() + len(end)
    )


def factorize_code_points(code_points: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Return the distinct characters and each code point's index into that list."""
    present = np.bincount(code_points) > 0
    return [chr(code_point) for code_point in np.flatnonzero(present)], (
        np.cumsum(present) - 1
    ).take(code_points)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def to_list_array(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Build an array of ``num_lists`` lists from ordered values and the parent list index of each value."""
    return pa.ListArray.from_arrays(
        offsets(np.bincount(parent_indices, minlength=num_lists)).astype(np.int32),
        values,
    )


class PerWorker:
    """A value, such as a model or cache, lazily initialized once per Python worker and reused across a job's tasks.

    The factory function is broadcast, so everything its closure captures must be bounded in size.
    """

    def __init__(self, spark: SparkSession, factory: Callable[[], Any]):
        self._shared = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    def get(self) -> Any:
        cache = self._shared.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["recipe"])()
        return cache["value"]
