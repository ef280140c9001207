"""Helpers for applying user-defined, per-record Python functions to Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickled values can be arbitrarily large, so a row limit alone does not bound the batch size.
ROWS_PER_BATCH = 4_096
BYTES_PER_BATCH = 4 * 2**20

# Apply the same byte limit to the batches that Spark sends to Python.
SMALL_INPUT_BATCHES = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BYTES_PER_BATCH)
}


def map_records(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``transform`` to each partition as an iterator of dicts. Missing output columns are set to null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for chunk in _split_batch(batch)
            for record in to_records(chunk)
        )
        yield from _to_batches(transform(records), arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into zero-copy slices averaging ``BYTES_PER_BATCH`` bytes."""
    rows_per_slice = max(
        1, len(batch) * BYTES_PER_BATCH // max(batch.nbytes, BYTES_PER_BATCH)
    )
    return (
        batch.slice(start, rows_per_slice)
        for start in range(0, len(batch), rows_per_slice)
    )


def _to_batches(records: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Batch records, flushing at ``ROWS_PER_BATCH`` rows or once binary columns reach ``BYTES_PER_BATCH`` bytes."""
    binary_columns = [field.name for field in schema if pa.types.is_binary(field.type)]
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        for name in binary_columns:
            buffered_bytes += len(record.get(name) or b"")
        if len(buffer) == ROWS_PER_BATCH or buffered_bytes >= BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def to_records(batch: pa.RecordBatch) -> list[dict]:
    """Convert a batch to dicts like ``batch.to_pylist()``, several times faster for strings and null-free integers."""
    column_names = batch.schema.names
    return [
        dict(zip(column_names, values))
        for values in zip(*map(_column_to_list, batch.columns))
    ]


def _column_to_list(column: pa.Array) -> list:
    if pa.types.is_string(column.type) or (
        pa.types.is_integer(column.type) and not column.null_count
    ):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()
