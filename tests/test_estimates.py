"""Test sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, rand, timestamp_millis, when

from clicktide import jobs
from clicktide.functions.event_time import DAY_MS
from clicktide.operators import sketches
from clicktide.plans import sql
from clicktide.plans.catalog import QUERIES
from tests.support import to_multiset, write_input_rows, delete_last_commit, run_sql

SHOPS = ["awkward_shop", "medium_shop"]


@pytest.fixture(params=SHOPS)
def shop(request):
    return request.getfixturevalue(request.param)


def assert_visitors_close(estimates, exact):
    """Assert that estimates are within tolerance. Rows in both inputs hold key columns followed by the visitor count."""
    estimates, exact = (
        {row[:-1]: row[-1] for row in to_multiset(rows)} for rows in (estimates, exact)
    )
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[key] - exact_count) <= max(3, 0.05 * exact_count)
        for key, exact_count in exact.items()
    )


def test_visitors_per_window(spark, shop):
    exact_sql = f"""SELECT window_start_ms, window_end_ms, count(*), {sql.VISITOR_COUNT}
                FROM {sql.assign_windows_sql("page_views", 3_600_000, 600_000)} GROUP BY ALL"""
    assert_visitors_close(
        QUERIES["approx_unique_visitors"](spark, shop), run_sql(exact_sql, shop)
    )


def test_page_reach(spark, shop):
    exact_sql = f"""SELECT string_split(url, '?')[1] AS path, window_start_ms, {sql.VISITOR_COUNT}
                FROM {sql.assign_windows_sql(sql.TIMED_URL_VIEWS, DAY_MS, DAY_MS)} GROUP BY path, ROLLUP (window_start_ms)"""
    assert_visitors_close(
        QUERIES["approx_page_reach"](spark, shop), run_sql(exact_sql, shop)
    )


def test_returning_visitors_are_counted_once_after_crash_recovery(start, tmp_path):
    for users in (range(40_000), range(20_000, 60_000)):
        views_path = write_input_rows(
            tmp_path / "views", [(f"user-{user}", "/", 5) for user in users]
        )
        estimates_df = jobs.estimates.approx_unique_visitors(
            start(), views=views_path, size_ms=10, slide_ms=10
        )
        delete_last_commit(tmp_path / "checkpoint")
    assert_visitors_close(estimates_df, [(0, 10, 80_000, 60_000)])


def test_date_range_reach_uses_bounded_size_sketches(spark, start, tmp_path):
    for days in ([0, 1], [1, 2]):
        rows = [
            (f"user-{user + 10_000 * day}", "/?q", day * DAY_MS)
            for day in days
            for user in range(20_000)
        ]
        summaries_df = jobs.estimates.page_reach_summaries(
            start(), views=write_input_rows(tmp_path / "views", rows)
        )
    assert (
        summaries_df.agg(F.max(length("sketch"))).first()[0]
        <= 2**sketches.VISITOR_SKETCH_BITS + 64
    )
    reach_df = jobs.estimates.approx_page_reach(
        spark, summaries_output=str(tmp_path / "output"), first_day_ms=DAY_MS
    )
    assert_visitors_close(
        reach_df,
        [("/", DAY_MS, 20_000), ("/", 2 * DAY_MS, 20_000), ("/", None, 30_000)],
    )


def assert_heavy_urls(estimates, exact_counts: Counter):
    estimates, total = dict(estimates.collect()), exact_counts.total()
    assert {
        url for url, view_count in exact_counts.items() if view_count >= 0.001 * total
    } <= estimates.keys()
    assert all(exact_counts[url] >= 0.0008 * total for url in estimates)
    assert all(
        abs(view_count - exact_counts[url]) <= 0.0002 * total
        for url, view_count in estimates.items()
    )


def test_heavy_hitter_urls(spark, shop):
    urls = run_sql("SELECT url FROM page_views WHERE url IS NOT NULL", shop)[
        "url"
    ].to_pylist()
    assert_heavy_urls(QUERIES["approx_heavy_urls"](spark, shop), Counter(urls))


def test_heavy_hitter_urls_when_cardinality_exceeds_sketch_capacity(spark, monkeypatch):
    monkeypatch.setattr(sketches, "MERGE_FAN_IN", 2)
    bucket = col("id") % 10_000
    url = (
        when(bucket < 10, "just heavy")
        .when(bucket < 17, "just light")
        .otherwise(col("id").cast("string"))
    )
    views_df = spark.range(0, 600_000, 1, 6).select(url.alias("url"))
    exact_counts = Counter(views_df.toArrow()["url"].to_pylist())
    assert_heavy_urls(
        sketches.find_heavy_hitter_urls(views_df, share=0.001, error=0.0002),
        exact_counts,
    )


def assert_quantiles(estimates_df, hours_and_delays):
    delays_by_hour = defaultdict(list)
    for hour, delay in sorted(hours_and_delays):
        delays_by_hour[hour].append(delay)
    rows = estimates_df.collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (hour, percentile) for hour in delays_by_hour for percentile in (50, 95, 99)
    )
    for hour, percentile, view_count, delay in rows:
        lower_rank = bisect_left(delays_by_hour[hour], delay)
        upper_rank = bisect_right(delays_by_hour[hour], delay)
        assert view_count == len(delays_by_hour[hour]) and lower_rank < upper_rank
        assert (
            lower_rank <= (percentile + 0.5) / 100 * view_count
            and upper_rank >= (percentile - 0.5) / 100 * view_count
        )


def test_delay_quantiles(spark, shop):
    exact_sql = """SELECT epoch_us(received_at) // 3600000000 * 3600000, epoch_us(received_at) // 1000 - ts_ms
               FROM page_views WHERE ts_ms IS NOT NULL"""
    assert_quantiles(
        QUERIES["approx_delay_quantiles"](spark, shop),
        to_multiset(run_sql(exact_sql, shop)).elements(),
    )


def test_delay_quantiles_when_hourly_volume_exceeds_sketch_capacity(spark):
    views_df = spark.range(300_000).select(
        timestamp_millis(lit(0)).alias("received_at"),
        (-1 / rand(seed=2) * 1000).cast("bigint").alias("ts_ms"),
    )
    delays = [(0, -ts_ms) for ts_ms in views_df.toArrow()["ts_ms"].to_pylist()]
    assert_quantiles(
        sketches.estimate_delay_quantiles(views_df, percents=[50, 95, 99]), delays
    )
