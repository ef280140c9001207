"""Test extension points for user-defined code, and row-level operators on streams."""

import random
import tracemalloc
import uuid
from functools import partial

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clicktide import jobs
from clicktide.functions.event_time import Windows
from clicktide.operators import custom_aggregate, custom_state, records, sessions
from clicktide.operators.custom_aggregate import (
    Aggregate,
    aggregate_sessions,
    aggregate_windows,
)
from clicktide.operators.custom_state import KeyedStateProcessor
from clicktide.operators.windows import count_views_per_window
from clicktide.session import settings
from clicktide.sources.feeds import ORDER_FEED, PAGE_VIEWS
from tests.support import to_multiset, write_input_rows, make_feed_df


@pytest.mark.parametrize(
    "operator",
    [
        records.user_ids,
        records.unpivot_fields,
        partial(records.select_users, prefix="Z", names=["jo", ""]),
        partial(records.fan_out, brief_user="probe", full_user="guest"),
        partial(records.log_messages, watched_user="probe"),
        partial(
            records.flat_map,
            function=lambda view: [view] * (view["seq"] % 3),
            schema="seq bigint",
        ),
    ],
)
def test_batch_and_streaming_results_match(spark, start, awkward_shop, operator):
    run, path = start(), PAGE_VIEWS.path(awkward_shop)
    batch_rows = to_multiset(operator(PAGE_VIEWS.read(spark, path)))
    assert (
        batch_rows
        and to_multiset(run.append_to("rows", operator(run.stream(PAGE_VIEWS, path))))
        == batch_rows
    )


def map_with_marker_files(df, marker_dir, map_fn):
    def setup():
        marker = marker_dir / f"{uuid.uuid4().hex}.open"
        marker.touch()
        return marker

    return records.map_with_resource(
        df,
        setup=setup,
        mapping=map_fn,
        teardown=lambda marker: marker.with_suffix(".closed").touch(),
        schema="result bigint",
    )


def test_one_resource_per_task(spark, tmp_path):
    mapped_df = map_with_marker_files(
        spark.range(0, 30_000, 1, 2), tmp_path, lambda _, row: {"result": row["id"] * 2}
    )
    assert mapped_df.agg(F.sum("result")).first()[0] == 29_999 * 30_000
    assert sorted(file.suffix for file in tmp_path.iterdir()) == [
        ".closed",
        ".closed",
        ".open",
        ".open",
    ]


def test_teardown_runs_after_mapping_failure(spark, tmp_path):
    mapped_df = map_with_marker_files(
        spark.range(-3, 2, 1, 1), tmp_path, lambda _, row: {"result": 1 // row["id"]}
    )
    with pytest.raises(PySparkException, match="ZeroDivisionError"):
        mapped_df.collect()
    assert sorted(file.suffix for file in tmp_path.iterdir()) == [".closed", ".open"]


def test_merges_partial_aggregates_of_long_session(spark, monkeypatch):
    monkeypatch.setattr(custom_aggregate, "MERGE_FAN_IN", 3)
    rng = random.Random(5)
    rows = [("guest", "/", ts_ms) for ts_ms in range(0, 20_000, 10)] + [
        ("guest", "/", 500)
    ] * 800
    rows += [
        (rng.choice(["guest", "b", "c"]), "/", rng.randrange(30_000))
        for _ in range(800)
    ]
    views_df = make_feed_df(spark, rows)
    count_and_merges = Aggregate(
        start=lambda: [0, 0],
        add=lambda acc, view: [acc[0] + 1, acc[1]],
        merge=lambda left, right: [left[0] + right[0], left[1] + right[1] + 1],
        result=list,
        result_field="tally array<bigint>",
    )
    result_df = aggregate_sessions(views_df, count_and_merges, gap_ms=10)
    expected_df = sessions.sessionize(views_df, gap_ms=10).select(
        "user_id", "first_ts_ms", "views"
    )
    assert to_multiset(
        result_df.select("user_id", "session_start_ms", col("tally")[0])
    ) == to_multiset(expected_df)
    assert result_df.agg(F.max(col("tally")[1])).first()[0] > 10


def test_full_window_function_receives_rows_from_earlier_batches(start, tmp_path):
    def build_click_path(views: pd.DataFrame) -> pd.DataFrame:
        path = " ".join(views.sort_values("ts_ms")["url"])
        return views[["user_id", "window_start_ms"]].head(1).assign(path=path)

    def compute(groups):
        return groups.applyInPandas(
            build_click_path, "user_id string, window_start_ms bigint, path string"
        )

    batches = {1: [("u", "/a", 1), ("u", "/c", 7)], 3: [("u", "/b", 4), ("v", "/x", 9)]}
    for first_seq, rows in batches.items():
        views_path = write_input_rows(tmp_path / "views", rows, first_seq)
        result_df = jobs.windows.user_window_presence(
            start(), views=views_path, size_ms=10, slide_ms=5, compute=compute
        )
    assert to_multiset(
        result_df.select("user_id", "window_start_ms", "path")
    ) == to_multiset(
        [
            ("u", -5, "/a /b"),
            ("u", 0, "/a /b /c"),
            ("u", 5, "/c"),
            ("v", 0, "/x"),
            ("v", 5, "/x"),
        ]
    )


@pytest.mark.parametrize(
    ("windows", "keys"), [(Windows(10, 4, 1), ["user_id"]), (Windows.tumbling(7), [])]
)
def test_window_aggregate_with_hot_key(spark, monkeypatch, windows, keys):
    monkeypatch.setattr(custom_aggregate, "MAX_OPEN_PARTIALS", 5)
    monkeypatch.setattr(custom_aggregate, "MERGE_FAN_IN", 2)
    views_df = spark.range(9_000).selectExpr(
        "if(id % 3 = 0, 'guest', string(id % 7)) user_id", "id % 3 * id % 50 ts_ms"
    )
    count_aggregate = Aggregate(
        int, lambda count, view: count + 1, int.__add__, int, "views bigint"
    )
    assert to_multiset(
        aggregate_windows(views_df, count_aggregate, windows, keys)
    ) == to_multiset(count_views_per_window(views_df, windows, keys))


def test_task_flushes_partial_aggregates_with_few_hot_windows(spark):
    views_df = spark.range(0, 600_000, 1, 1).selectExpr("id % 2 * 10 AS ts_ms")
    count_and_max_partial_size = Aggregate(
        start=lambda: (0, 0),
        add=lambda acc, view: (acc[0] + 1, acc[1] + 1),
        merge=lambda left, right: (left[0] + right[0], max(left[1], right[1])),
        result=tuple,
        result_field="views bigint, most_held bigint",
    )
    rows = aggregate_windows(
        views_df, count_and_max_partial_size, Windows.tumbling(10)
    ).collect()
    assert to_multiset((row.window_start_ms, row.views) for row in rows) == to_multiset(
        [(0, 300_000), (10, 300_000)]
    )
    assert sum(row.most_held for row in rows) <= 200_000


def test_merges_large_partial_aggregates_with_bounded_memory(spark):
    def measure_memory(acc):
        if not tracemalloc.is_tracing():
            tracemalloc.start()
        allocated_bytes = tracemalloc.get_traced_memory()[0]
        if acc[0] == 47:
            tracemalloc.stop()
        return acc[0], len(acc), allocated_bytes

    result_schema = "filling bigint, size bigint, held bigint"
    large_aggregate = Aggregate(
        bytes,
        lambda _, view: bytes([view["ts_ms"]]) * 2**20,
        bytes.__add__,
        measure_memory,
        result_schema,
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        rows = aggregate_windows(
            spark.range(48).toDF("ts_ms"), large_aggregate, Windows.tumbling(1)
        ).collect()
    assert to_multiset(
        (row.window_start_ms, row.filling, row.size) for row in rows
    ) == to_multiset((n, n, 2**20) for n in range(48))
    assert max(row.held for row in rows) < 20 * 2**20


def test_mergeable_state_distributes_hot_key_across_tasks(spark):
    def assign_row_number(count, record):
        return count + 1, [
            {
                "seq": record["seq"],
                "number": count,
                "task": TaskContext.get().partitionId(),
            }
        ]

    processor = KeyedStateProcessor(
        int, assign_row_number, "seq bigint, number bigint, task int", join=int.__add__
    )
    hot_key_df = spark.range(20_000).selectExpr("'guest' AS _key", "id AS seq")
    empty_state_df = spark.createDataFrame([], custom_state.STATE_SCHEMA)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = custom_state.run_by_key(hot_key_df, empty_state_df, processor)
        rows = result_df.where("row IS NOT NULL").select("row.*").toPandas()
    assert len(rows) == 20_000 and (rows["seq"] == rows["number"]).all()
    assert rows["task"].value_counts().max() < 10_000


def test_keyed_state_processor_can_clear_state(start, tmp_path):
    def update_basket(basket, view):
        if view["url"] == "/pay":
            return None, [{"seq": view["seq"], "item": item} for item in basket]
        return [*basket, view["url"]], []

    processor = KeyedStateProcessor(list, update_basket, "seq bigint, item string")
    for first_seq, urls in [
        (1, ["/a"]),
        (2, ["/b", "/pay"]),
        (4, ["/c", "/pay", "/pay"]),
    ]:
        views_path = write_input_rows(
            tmp_path / "views", [("u", url, None) for url in urls], first_seq
        )
        result_df = jobs.custom.custom_keyed_state(
            start(), views=views_path, logic=processor
        )
    assert to_multiset(result_df) == to_multiset([(3, "/a"), (3, "/b"), (5, "/c")])


def test_late_order_can_retract_cogroup_output(start, tmp_path):
    def count_views_without_orders(orders, views):
        return [] if orders else [{"views": len(views)}]

    options = {
        "function": count_views_without_orders,
        "columns": "views int",
        "order_key": "lower(user_id)",
        "size_ms": 10,
    }
    views_path = write_input_rows(
        tmp_path / "views", [("u", "/", 9)] + [("guest", "/", 10)] * 10_000
    )
    for order_rows, expected in [
        ([], [("u", 0, 1), ("guest", 10, 10_000)]),
        ([("o", "U", 0)], [("guest", 10, 10_000)]),
    ]:
        orders_path = write_input_rows(tmp_path / "orders", order_rows, feed=ORDER_FEED)
        assert to_multiset(
            jobs.custom.custom_window_cogroup(
                start(), orders=orders_path, views=views_path, **options
            )
        ) == to_multiset(expected)
