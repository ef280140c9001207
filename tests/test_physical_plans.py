"""Tests for physical plan properties that only matter on a large cluster."""

import re
import uuid

import pytest

from clicktide.operators import catalog, ordered, sharding, skew
from clicktide.plans.catalog import QUERIES
from clicktide.session import settings
from clicktide.sources.feeds import PAGE_VIEWS, SITE_PAGES, Feed
from tests.support import to_multiset


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        yield


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["filter_views_by_user", "conditional_fan_out", "view_messages"]
)
def test_narrow_queries_push_down_filters_and_do_not_shuffle(spark, small_shop, name):
    plan = get_physical_plan(QUERIES[name](spark, small_shop))
    assert (
        "Exchange" not in plan
        and "PushedFilters: []" not in plan
        and "received_at" not in plan
    )


@pytest.mark.parametrize("name", ["sliding_window_with_offset", "user_sessions"])
def test_column_pruning_and_partial_aggregation_precede_shuffle(
    spark, small_shop, name
):
    pre_shuffle_plan = get_physical_plan(QUERIES[name](spark, small_shop)).rpartition(
        "Exchange"
    )[2]
    assert "partial_" in pre_shuffle_plan
    assert "ReadSchema: struct<user_id:string,ts_ms:bigint>" in pre_shuffle_plan


@pytest.mark.parametrize(
    "name",
    [
        "order_view_full_outer_join",
        "order_last_view_attribution",
        "visit_conversion",
        "unmatched_payments",
    ],
)
def test_queries_use_equi_joins_without_single_partition_exchange(
    spark, small_shop, name
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition",
        get_physical_plan(QUERIES[name](spark, small_shop)),
    )


def test_blocks_and_partitions_scale_with_input_without_interpreted_lambdas(
    spark, monkeypatch
):
    monkeypatch.setattr(ordered, "MAX_BLOCK_ROWS", 100)
    numbered_df = ordered.running(
        spark.range(25_600), order=["id"], row_no=ordered.count()
    )
    assert re.search(
        r"hashpartitioning\(_block#\d+, 64\)", get_physical_plan(numbered_df)
    ) and "lambda" not in get_physical_plan(numbered_df)
    assert numbered_df.filter("row_no = id + 1").count() == 25_600


@pytest.mark.parametrize(
    "name",
    [
        "order_view_interval_join",
        "order_view_window_groups",
        "event_time_timers",
        "views_per_visitor",
        "unique_visitors",
    ],
)
def test_streaming_job_scans_views_once(spark, small_shop, tmp_path, monkeypatch, name):
    original_stream = Feed.stream

    def write_scan_marker(batches):
        (tmp_path / uuid.uuid4().hex).touch()
        yield from batches

    def stream_spy(feed, *args, **kwargs):
        df = original_stream(feed, *args, **kwargs)
        return df.mapInArrow(write_scan_marker, df.schema) if feed == PAGE_VIEWS else df

    monkeypatch.setattr(Feed, "stream", stream_spy)
    assert QUERIES[name](spark, small_shop).count() > 0
    assert len(list(tmp_path.iterdir())) == 1


def test_sharding_does_not_shuffle(spark, small_shop):
    views_df = PAGE_VIEWS.table(spark, small_shop)
    for sharded_df in (
        sharding.shard_round_robin(views_df, 4),
        sharding.shard_by_key(views_df, 4, key="user_id"),
    ):
        assert "Exchange" not in get_physical_plan(sharded_df)


def test_pages_table_is_broadcast_only_within_size_limit(
    spark, awkward_shop, monkeypatch
):
    views_df = PAGE_VIEWS.table(spark, awkward_shop)
    pages_df = SITE_PAGES.table(spark, awkward_shop)
    broadcast_df = catalog.with_sections(views_df, pages_df)
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", 100)
    shuffled_df = catalog.with_sections(views_df, pages_df)
    monkeypatch.setattr(skew, "MIN_SHARE_ROWS", 1)
    salted_df = catalog.with_sections(views_df, pages_df)

    assert (
        "Broadcast" in get_physical_plan(broadcast_df)
        and "Broadcast" not in get_physical_plan(shuffled_df)
        and "_salt" in get_physical_plan(salted_df)
    )
    assert (
        to_multiset(broadcast_df) == to_multiset(shuffled_df) == to_multiset(salted_df)
    )
