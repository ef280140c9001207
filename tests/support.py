"""Shared test helpers."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from clicktide.sources.feeds import PAGE_VIEWS, Feed

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[type_name]) for name, type_name in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def with_arrival_columns(rows: Iterable[Sequence], first_seq: int = 1) -> list[tuple]:
    """Prepend the collector's ``seq`` and ``received_at`` columns, with one arrival per second in input order."""
    return [
        (seq, EPOCH + timedelta(seconds=seq), *row)
        for seq, row in enumerate(rows, first_seq)
    ]


def make_feed_df(
    spark: SparkSession, rows: Iterable[Sequence], feed: Feed = PAGE_VIEWS
) -> DataFrame:
    return make_df(spark, feed.schema, with_arrival_columns(rows))


def write_input_file(input_dir: Path, table: pa.Table) -> str:
    """Atomically add a Parquet file to an input directory and return the directory path."""
    input_dir.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(input_dir.iterdir())):04}.parquet"
    pq.write_table(table, input_dir / f".{name}")
    (input_dir / f".{name}").rename(input_dir / name)
    return str(input_dir)


def write_input_rows(
    input_dir: Path,
    rows: Iterable[Sequence],
    first_seq: int = 1,
    feed: Feed = PAGE_VIEWS,
) -> str:
    return write_input_file(
        input_dir, make_arrow_table(feed.schema, with_arrival_columns(rows, first_seq))
    )


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = checkpoint_dir / "stream" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    return float(f"{value:.12g}") if isinstance(value, float) else value


def to_multiset(rows: DataFrame | pa.Table | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for comparisons that ignore order but count duplicates."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(_normalize_value(value) for value in row) for row in rows)


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {file.stem} AS SELECT * FROM read_parquet('{file}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(
    result_df: DataFrame, statement: str, data_dir: str | Path
) -> None:
    actual = result_df.toArrow()
    expected = run_sql(statement, data_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert to_multiset(actual) == to_multiset(expected)


def run_checks_concurrently(
    request: pytest.FixtureRequest, make_check: Callable[..., Callable]
) -> Iterator[dict[str, Future]]:
    """Submit a check for each selected test that uses the requesting fixture, and yield the futures by test ID.

    Query planning dominates runtime on such small inputs, so running jobs concurrently saves minutes.
    ``make_check`` takes a test's parameters and returns its check, which is called with its own SparkSession.
    """
    spark = request.getfixturevalue("spark")
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            test.nodeid: pool.submit(
                make_check(**test.callspec.params), spark.newSession()
            )
            for test in tests
        }
        pool.shutdown(cancel_futures=True)
