"""Tests for sharding and the single-file export."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, least, lit

from clicktide import jobs
from clicktide.operators import sharding
from clicktide.plans.catalog import QUERIES
from clicktide.plans.sql import BOTH_CLICK_FEEDS
from tests.support import to_multiset, write_input_rows, run_sql


def run_sharding_query(spark, data_dir, query_name):
    """Run a sharding query, assert that every view appears exactly once, and return the result."""
    result_df = QUERIES[query_name](spark, data_dir)
    assert to_multiset(result_df.drop("shard")) == to_multiset(
        run_sql("SELECT seq, user_id, url, ts_ms FROM page_views", data_dir)
    )
    return result_df


def shard_sizes(df) -> dict[int, int]:
    return dict(df.groupBy("shard").count().collect())


def test_each_user_maps_to_one_shard(spark, medium_shop):
    assignments = (
        run_sharding_query(spark, medium_shop, "shard_by_user")
        .select("user_id", "shard")
        .distinct()
        .collect()
    )
    assert len({row.user_id for row in assignments}) == len(assignments)
    assert (
        max(Counter(row.shard for row in assignments).values()) < len(assignments) / 3
    )


def test_random_sharding_balances_all_rows_and_hot_key(spark, medium_shop):
    views_df = run_sharding_query(spark, medium_shop, "shard_at_random")
    for sizes in (
        shard_sizes(views_df),
        shard_sizes(views_df.filter("user_id = 'guest'")),
    ):
        total = sum(sizes.values())
        assert all(
            abs(sizes[shard] - total / 4) <= 2 * math.sqrt(total) for shard in range(4)
        )


def test_round_robin_balances_shards(spark, awkward_shop):
    sizes = shard_sizes(run_sharding_query(spark, awkward_shop, "shard_evenly"))
    assert (
        sorted(sizes) == [0, 1, 2, 3] and max(sizes.values()) - min(sizes.values()) <= 1
    )


def test_round_robin_balances_shards_with_small_and_empty_partitions(spark):
    df = spark.range(0, 120, 1, 120).filter(col("id") % 4 == 0)
    assert sorted(shard_sizes(sharding.shard_round_robin(df, 4)).values()) == [
        7,
        7,
        8,
        8,
    ]


def test_round_robin_is_roughly_balanced_above_max_counted_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "MAX_COUNTED_PARTITIONS", 20)
    # Each partition has a remainder of one row, so starting all uncounted ones at one shard would skew it by 400 rows.
    sizes = shard_sizes(sharding.shard_round_robin(spark.range(0, 5 * 420, 1, 420), 4))
    assert sum(sizes.values()) == 5 * 420
    assert sorted(sizes) == [0, 1, 2, 3] and max(sizes.values()) - min(
        sizes.values()
    ) <= 2 * math.sqrt(400)


def test_each_feed_is_balanced_across_dedicated_shards(spark, awkward_shop):
    lines_df = QUERIES["shard_within_feed"](spark, awkward_shop)
    assert to_multiset(lines_df.drop("shard")) == to_multiset(
        run_sql(f"SELECT feed, seq, line FROM {BOTH_CLICK_FEEDS}", awkward_shop)
    )
    for feed, expected_shards in {"web": [0, 1], "mobile": [2, 3]}.items():
        sizes = shard_sizes(lines_df.filter(col("feed") == feed))
        assert (
            sorted(sizes) == expected_shards
            and max(sizes.values()) - min(sizes.values()) <= 1
        )


def test_custom_sharding_rule_determines_output_partition(spark, tmp_path):
    views_path = write_input_rows(
        tmp_path / "views", [("a", "/", 1), ("b", "/long", 1)]
    )
    options = {"views": views_path, "shards": 3, "key": "length(url)"}
    jobs.exports.shard_by_rule(
        spark,
        output=str(tmp_path / "shards"),
        rule=lambda key, shards: least(key, lit(shards - 1)),
        **options,
    )
    assert (
        spark.read.parquet(str(tmp_path / "shards" / "shard=2")).first().user_id == "b"
    )
    with pytest.raises(Exception, match="chose shard 5 of 3"):
        jobs.exports.shard_by_rule(
            spark,
            output=str(tmp_path / "other"),
            rule=lambda key, shards: key,
            **options,
        )


def test_single_file_export_overwrites_existing_file(spark, tmp_path):
    output_path = tmp_path / "export" / "minutes.csv"
    for times, expected_csv in [
        ([60_000, None], "60000,1\n"),
        ([-1, 119_999], "-60000,1\n60000,2\n"),
    ]:
        views_path = write_input_rows(
            tmp_path / "views", [(None, None, time) for time in times]
        )
        jobs.exports.single_file_export(
            spark, views=views_path, output=str(output_path)
        )
        assert output_path.read_text() == expected_csv
    assert [
        entry for entry in output_path.parent.iterdir() if entry.suffix != ".crc"
    ] == [output_path]
    with pytest.raises(IsADirectoryError):
        jobs.exports.single_file_export(spark, views=views_path, output=views_path)
