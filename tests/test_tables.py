"""Tests for output tables, job state stores and intermediate storage."""

import pytest
from pyspark.sql.functions import col, lit

from clicktide import storage
from clicktide.functions.event_time import DAY_MS
from clicktide.sinks import tables
from clicktide.sinks.tables import (
    MAX_LOOKUP_RANGES,
    AppendTable,
    KeyedTable,
    read_table,
)
from clicktide.storage import Location
from clicktide.streaming.memory import HistoryStore, PendingRowStore
from tests.support import to_multiset, make_df

SCHEMA = "key string, value bigint"


@pytest.fixture
def location(spark, tmp_path):
    return Location(spark, str(tmp_path / "table"))


def test_append_is_atomic_and_idempotent(spark, location):
    failing_df = spark.range(4).select(
        lit("a").alias("key"), (6 / col("id")).cast("bigint").alias("value")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        AppendTable(location, SCHEMA).append(failing_df, 0)
    assert location.names() == []

    for value in (1, 2):
        assert to_multiset(
            AppendTable(location, SCHEMA).append(
                make_df(spark, SCHEMA, [("a", value)]), 0
            )
        ) == to_multiset([("a", 1)])
    assert to_multiset(read_table(spark, location.path)) == to_multiset([("a", 1)])


def test_upsert_replaces_all_rows_for_matching_keys_only(spark, location):
    table = KeyedTable(location, SCHEMA, key=["key"])
    table.upsert(make_df(spark, SCHEMA, [("a", 1), ("a", 2), ("b", 3), ("b", 3)]), 0)
    table.upsert(make_df(spark, SCHEMA, [("a", 9)]), 1)
    assert to_multiset(read_table(spark, location.path)) == to_multiset(
        [("a", 9), ("b", 3), ("b", 3)]
    )
    assert table.read(before=1).count() == 4


def test_large_table_is_not_rewritten_for_small_upserts(spark, location, monkeypatch):
    monkeypatch.setattr(tables, "MIN_BATCHES_PER_SNAPSHOT", 2)
    table = KeyedTable(location, SCHEMA, key=["key"])
    for batch_id, num_keys in enumerate([20_000, 1, 30_000, 1]):
        table.upsert(
            spark.range(num_keys).selectExpr("string(id) AS key", "id AS value"),
            batch_id,
        )
    assert [table.written(after=n - 1, before=n + 1).count() for n in range(4)] == [
        20_000,
        1,
        30_000,
        30_000,
    ]
    assert all("batch=3" in file for file in table.read().inputFiles())


@pytest.mark.usefixtures("frequent_snapshots")
def test_reads_start_at_latest_snapshot_and_cleanup_is_limited_to_current_run(
    spark, location
):
    KeyedTable(location, SCHEMA, key=["key"]).upsert(
        make_df(spark, SCHEMA, [("old", 7)]), 0
    )
    table = KeyedTable(location, SCHEMA, key=["key"])
    for batch_id in range(1, 6):
        table.accumulate(
            make_df(spark, SCHEMA, [("every", 1), (f"odd-{batch_id % 2}", 10)]),
            batch_id,
        )
    assert to_multiset(read_table(spark, location.path)) == to_multiset(
        [("old", 7), ("every", 5), ("odd-1", 30), ("odd-0", 20)]
    )
    assert AppendTable(location, SCHEMA).batch_ids() == [0, 2, 3, 4, 5]
    assert all(
        "batch=4" in file or "batch=5" in file for file in table.read().inputFiles()
    )


@pytest.mark.parametrize("days", [2, MAX_LOOKUP_RANGES + 5])
def test_lookup_pushes_down_time_filters_to_parquet(spark, location, days):
    history_store = HistoryStore(location, SCHEMA, time="value")
    lookup_rows = [("a", day * DAY_MS) for day in range(days)] + [(None, None)]
    history_store.append(
        make_df(spark, SCHEMA, [*lookup_rows, ("b", 0), ("a", -1), ("a", None)]), 0
    )
    matched_df = history_store.lookup(
        make_df(spark, SCHEMA, lookup_rows), ["key", "value"], before=1
    )
    assert to_multiset(matched_df) == to_multiset(lookup_rows)
    assert (
        "PushedFilters: [Or("
        in matched_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("listed_steps", [8, 10_000])
def test_outlier_timestamp_does_not_cause_full_history_scan(
    spark, monkeypatch, listed_steps
):
    monkeypatch.setattr(tables, "MAX_LISTED_STEPS", listed_steps)
    timestamps = [5, *((20_000 + day) * DAY_MS for day in range(100))]
    ranges = tables.get_covering_time_ranges(
        make_df(spark, "value bigint", zip(timestamps)), "value", reach_ms=1
    )
    assert len(ranges) <= MAX_LOOKUP_RANGES and ranges[0] == (4, 6)
    assert all(any(low < ts < high for low, high in ranges) for ts in timestamps)


def test_pending_store_loads_rows_from_previous_batch(spark, location):
    pending_store = PendingRowStore(location, SCHEMA)
    assert pending_store.load(before=0).isEmpty()
    for batch_id in range(3):
        pending_store.save(make_df(spark, SCHEMA, [("held", batch_id)]), batch_id)
    assert to_multiset(PendingRowStore(location, SCHEMA).load(before=2)) == to_multiset(
        [("held", 1)]
    )
    assert location.names() == ["batch=1", "batch=2"]


def test_intermediate_tables_are_written_under_checkpoint_directory(spark):
    (file,) = storage.materialize(spark.range(0, 3, 1, 1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(storage.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.rpartition(":")[2].strip("/") in file
