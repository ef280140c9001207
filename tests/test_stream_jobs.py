"""Tests for streaming job guarantees: quarantining, restarts, idempotency and late data."""

import threading
import time

import pytest
from pyspark.errors import StreamingQueryException

from clicktide import jobs
from clicktide.sinks.tables import read_table
from clicktide.sources.feeds import (
    APP_PAYMENTS,
    ORDER_FEED,
    PROVIDER_PAYMENTS,
    WEB_LINES,
)
from clicktide.streaming.runner import Run
from tests.support import to_multiset, write_input_rows, delete_last_commit

# The malformed lines in this module are synthetic test data.
MALFORMED_LINE = "no commas here"


@pytest.fixture
def output(spark, tmp_path):
    return lambda name: read_table(spark, str(tmp_path / "output" / name))


def write_input_lines(input_dir, lines, first_seq=1):
    return write_input_rows(
        input_dir, [(line,) for line in lines], first_seq, WEB_LINES
    )


def write_views_at_times(input_dir, timestamps, first_seq=1):
    return write_input_rows(input_dir, [("u", "/", ts) for ts in timestamps], first_seq)


def test_malformed_lines_are_quarantined_once_with_feed_name(start, tmp_path, output):
    web = write_input_lines(tmp_path / "web", ["u, /, 1", MALFORMED_LINE])
    mobile = write_input_lines(tmp_path / "mobile", [None])
    for _ in range(2):
        assert (
            jobs.ingestion.union_click_feeds(start(), web=web, mobile=mobile).count()
            == 1
        )
    expected_quarantine = [
        ("web", 2, MALFORMED_LINE, "too_few_fields"),
        ("mobile", 1, None, "null_line"),
    ]
    assert to_multiset(output("quarantine")) == to_multiset(expected_quarantine)


def test_strict_ingestion_commits_no_rows_from_invalid_batch(start, tmp_path, output):
    lines = write_input_lines(tmp_path / "lines", ["u, /, 1"])
    jobs.ingestion.ingest_click_lines(start(), lines=lines, strict=True)
    write_input_lines(tmp_path / "lines", ["u, /, 2", MALFORMED_LINE], first_seq=2)
    with pytest.raises(StreamingQueryException, match="invalid click line at seq 3"):
        jobs.ingestion.ingest_click_lines(start(), lines=lines, strict=True)
    assert to_multiset(output("views")) == to_multiset([(1, "u", "/", 1)])
    assert jobs.ingestion.ingest_click_lines(start(), lines=lines).count() == 2


@pytest.mark.usefixtures("frequent_snapshots")
def test_rankings_use_pane_counts_for_heavily_overlapping_windows(start, tmp_path):
    batches = [
        [("/a", 1), ("/b", 12)],
        [("/b", 3), (None, 3), ("/b", None)],
        [("/a", 9), ("/a", 9)],
    ]
    for batch_id, rows in enumerate(batches):
        views = write_input_rows(
            tmp_path / "views", [("u", *row) for row in rows], 10 * batch_id
        )
        top_urls_df = jobs.windows.top_urls_per_window(
            start(), views=views, places=1, size_ms=60, slide_ms=10
        )
        if batch_id == 1:
            delete_last_commit(tmp_path / "checkpoint")
    expected = [
        (start_ms, start_ms + 60, 1, "/a", 3) for start_ms in range(-50, 1, 10)
    ] + [(10, 70, 1, "/b", 1)]
    assert to_multiset(top_urls_df) == to_multiset(expected)
    assert not (tmp_path / "checkpoint" / "stream" / "state").exists()


def test_restart_requires_same_directories_and_parameters(spark, start, tmp_path):
    views = write_views_at_times(tmp_path / "views", [1])
    jobs.windows.site_views_per_window(start(), views=views)
    with pytest.raises(ValueError, match="was started with"):
        jobs.windows.site_views_per_window(start(), views=views, size_ms=5)
    for output_dir, checkpoint_dir in [
        ("output", "other_checkpoint"),
        ("other_output", "checkpoint"),
    ]:
        run = Run(spark, str(tmp_path / output_dir), str(tmp_path / checkpoint_dir))
        with pytest.raises(ValueError, match="was not written with checkpoint"):
            jobs.windows.site_views_per_window(run, views=views)


def test_long_running_job_updates_output_after_each_batch(
    spark, start, tmp_path, output
):
    input_dir = tmp_path / "texts"
    input_dir.mkdir()
    job_thread = threading.Thread(
        target=lambda: jobs.words.word_count_stream(
            start(trigger_seconds=0.2), lines=str(input_dir), plain_text=True
        )
    )
    job_thread.start()
    try:
        for batch_id, (text, expected_counts) in enumerate(
            [("a b", {"a": 1, "b": 1}), ("b", {"a": 1, "b": 2})]
        ):
            (tmp_path / "next.txt").write_text(text)
            (tmp_path / "next.txt").rename(input_dir / f"{batch_id}.txt")
            deadline = time.monotonic() + 120
            while not (
                tmp_path / "output" / "word_counts" / f"batch={batch_id}"
            ).exists():
                assert job_thread.is_alive() and time.monotonic() < deadline
                time.sleep(0.1)
            assert to_multiset(output("word_counts")) == to_multiset(
                expected_counts.items()
            )
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        job_thread.join()


def test_rollup_is_idempotent_for_redelivered_loads(start, tmp_path):
    hour_ms = 3_600_000
    first_load = [("a", "/", 1), (None, "/", 2), ("a", None, 3), ("a", "/", None)]
    second_load = [("a", "/", hour_ms), ("a", "/", 4), (None, "/", 5), ("", "/", 6)]
    for first_seq, rows in [
        (1, first_load),
        (5, second_load),
        (5, [*second_load, ("b", "/", hour_ms)]),
    ]:
        rollup_df = jobs.traffic.incremental_url_rollup(
            start(), loads=write_input_rows(tmp_path / "loads", rows, first_seq)
        )
    assert to_multiset(rollup_df) == to_multiset([("/", 0, 5, 3), ("/", hour_ms, 2, 2)])


def test_rollup_deduplicates_loads_within_one_run(start, tmp_path):
    load = [("a", "/", 1), ("a", "/", 1), ("b", "/", 2)]
    for rows in (load[:2], load, load):
        loads = write_input_rows(tmp_path / "loads", rows)
    assert to_multiset(
        jobs.traffic.incremental_url_rollup(start(), loads=loads)
    ) == to_multiset([("/", 0, 3, 2)])


def test_late_provider_record_resolves_unmatched_payment(start, tmp_path, output):
    payment_attempts = [
        ("o", "phone", 1_000),
        (None, "phone", 1_000),
        ("p", "phone", None),
    ]
    app = write_input_rows(tmp_path / "app", payment_attempts, feed=APP_PAYMENTS)
    provider = write_input_rows(tmp_path / "provider", [], feed=PROVIDER_PAYMENTS)
    outcomes_df = jobs.payments.reconcile_payments(start(), app=app, provider=provider)
    assert to_multiset(outcomes_df.select("order_id", "outcome")) == to_multiset(
        [("o", "provider_missing")]
    )

    write_input_rows(tmp_path / "app", payment_attempts, feed=APP_PAYMENTS)
    write_input_rows(
        tmp_path / "provider", [("o", "one", "settled", 2_000)], feed=PROVIDER_PAYMENTS
    )
    jobs.payments.reconcile_payments(start(), app=app, provider=provider)
    assert to_multiset(output("outcomes").select("order_id", "outcome")) == to_multiset(
        [("o", "matched")]
    )
    assert to_multiset(output("quarantine").select("side", "seq")) == to_multiset(
        [("app", 2), ("app", 3)]
    )


def test_rankings_support_custom_top_n_and_include_counts(start, tmp_path, output):
    views = write_input_rows(tmp_path / "views", [("u", url, 1) for url in "aaabbccd"])
    rankings_df = jobs.windows.top_urls_per_window(
        start(), views=views, places=3, size_ms=10, slide_ms=10
    )
    assert to_multiset(rankings_df.select("place", "url", "views")) == to_multiset(
        [(1, "a", 3), (2, "b", 2), (3, "c", 2)]
    )
    assert output("url_counts").count() == 4


def test_user_history_is_returned_in_arrival_order(spark, start, tmp_path):
    views = write_input_rows(
        tmp_path / "views",
        [("a", "/1", 9), ("b", "/2", 8), ("a", None, None), ("a", "/4", 1)],
    )
    jobs.users.user_state_summary(start(), views=views)
    history_df = jobs.users.user_history(
        spark, summary_output=str(tmp_path / "output"), user_id="a"
    )
    assert [(row.url, row.ts_ms) for row in history_df.collect()] == [
        ("/1", 9),
        (None, None),
        ("/4", 1),
    ]


def test_watermarked_windows_drop_views_beyond_max_lateness(start, tmp_path):
    for timestamps in [[1], [115], [116], [2, 95]]:
        views = write_views_at_times(tmp_path / "views", timestamps)
        counts_df = jobs.windows.site_views_per_window(
            start(), views=views, size_ms=10, max_lateness_ms=21
        )
    assert to_multiset(counts_df.drop("window_end_ms")) == to_multiset(
        [(0, 1), (90, 1), (110, 2)]
    )


def test_watermarked_sessions_are_emitted_only_when_closed(start, tmp_path):
    for timestamps in [[100, 104], [102, 1_000]]:
        views = write_views_at_times(tmp_path / "views", timestamps)
        sessions_df = jobs.windows.user_sessions(
            start(), views=views, gap_ms=2, max_lateness_ms=2
        )
    assert to_multiset(sessions_df) == to_multiset([("u", 100, 106, 3)])


def test_watermarked_outer_join_waits_for_slower_input(start, tmp_path):
    def run_join():
        joined_df = jobs.joins.order_view_window_join(
            start(),
            orders=orders,
            views=views,
            how="full",
            size_ms=10,
            max_lateness_ms=0,
        )
        return to_multiset(joined_df.select("order_ts_ms", "view_ts_ms"))

    for _ in range(2):
        orders = write_input_rows(
            tmp_path / "orders", [("o", "u", 101)], feed=ORDER_FEED
        )
    views = write_views_at_times(tmp_path / "views", [105, 115, 9_000], first_seq=7)
    assert run_join() == to_multiset([(101, 105)])
    write_input_rows(
        tmp_path / "orders", [("p", "v", 9_000)], first_seq=9, feed=ORDER_FEED
    )
    write_views_at_times(tmp_path / "views", [9_001], first_seq=10)
    assert run_join() == to_multiset([(101, 105), (None, 115)])


def test_watermarked_interval_join_matches_across_restart(start, tmp_path):
    orders = write_input_rows(
        tmp_path / "orders", [("o", "u", 100_000)], first_seq=100, feed=ORDER_FEED
    )
    for first_seq, timestamps in [(110, [94_999, 110_000, 110_001]), (113, [95_000])]:
        views = write_views_at_times(tmp_path / "views", timestamps, first_seq)
        joined_df = jobs.joins.order_view_interval_join(
            start(), orders=orders, views=views, max_lateness_ms=15_001
        )
    assert to_multiset(joined_df.select("view_ts_ms")) == to_multiset(
        [(95_000,), (110_000,)]
    )
