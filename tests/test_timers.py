"""Tests for timers, checked against row-by-row Python reference implementations."""

import random
import time
from collections import defaultdict

import pytest

from clicktide import jobs
from clicktide.operators import activity
from clicktide.plans.catalog import get_reference_sql
from clicktide.session import settings
from clicktide.streaming import runner
from tests import odd_shop
from tests.support import (
    to_multiset,
    write_input_rows,
    make_feed_df,
    delete_last_commit,
    run_sql,
)


def arrivals(key: str) -> list[dict]:
    views = odd_shop.generate_tables()["page_views"].sort_by("seq").to_pylist()
    return [
        view for view in views if view[key] is not None and view["ts_ms"] is not None
    ]


def test_event_time_timers_sql_matches_python_reference(awkward_shop):
    expected, pending_timers, watermark = [], {}, None
    for view in arrivals("user_id"):
        expected.append(
            ("arrived", view["seq"], view["user_id"], view["ts_ms"], watermark)
        )
        if watermark is None or view["ts_ms"] - 1 > watermark:
            watermark = view["ts_ms"] - 1
            for timer in [timer for timer in pending_timers if timer[1] <= watermark]:
                expected.append(("timer", pending_timers.pop(timer), *timer, watermark))
        pending_timers.setdefault(
            (view["user_id"], view["ts_ms"] + 10_000), view["seq"]
        )
    expected += [("timer", seq, *timer, None) for timer, seq in pending_timers.items()]
    assert to_multiset(
        run_sql(get_reference_sql("event_time_timers"), awkward_shop)
    ) == to_multiset(expected)


def test_window_timers_sql_matches_python_reference(awkward_shop):
    expected, open_windows, max_ts = [], defaultdict(list), None

    def close_windows(windows, trigger_seq):
        for url, start_ms in windows:
            view_seqs = open_windows.pop((url, start_ms))
            expected.append(
                (
                    url,
                    start_ms,
                    start_ms + 10_000,
                    view_seqs[0],
                    trigger_seq,
                    len(view_seqs),
                )
            )

    for view in arrivals("url"):
        if max_ts is None or view["ts_ms"] > max_ts:
            max_ts = view["ts_ms"]
            close_windows(
                [window for window in open_windows if window[1] + 12_000 <= max_ts],
                view["seq"],
            )
        open_windows[view["url"], view["ts_ms"] // 10_000 * 10_000].append(view["seq"])
    close_windows(list(open_windows), None)
    assert to_multiset(
        run_sql(get_reference_sql("url_counts_by_timer"), awkward_shop)
    ) == to_multiset(expected)


def test_periodic_reports_match_python_reference(start, tmp_path):
    rng = random.Random(3)
    views = [
        (rng.choice("aabc"), "/", rng.randrange(-100, 100) + 3 * i) for i in range(80)
    ]
    max_ts = max(view[2] for view in views)
    report_times = defaultdict(list)
    for user in "abc":
        timestamps = [view[2] for view in views if view[0] == user]
        for report_ts in range(timestamps[0] + 10, max_ts, 10):
            report_times[user, sum(ts <= report_ts for ts in timestamps)].append(
                report_ts
            )

    reports_df = jobs.timers.periodic_user_views(
        start(), views=write_input_rows(tmp_path / "views", views), period_ms=10
    )
    assert to_multiset(reports_df) == to_multiset(
        (*key, timestamps[0], timestamps[-1])
        for key, timestamps in report_times.items()
    )


@pytest.mark.parametrize("after_ms", [1, 7])
def test_activity_timers_chain_across_block_boundaries(spark, after_ms):
    rng = random.Random(after_ms)
    range_ms = 4 * after_ms * activity.TIMERS_PER_BLOCK
    timestamps_by_user = {
        "every instant": list(range(-range_ms, range_ms)),
        "busy": [rng.randrange(-range_ms, range_ms) for _ in range(3_000)],
        "now and then": [rng.randrange(-range_ms, range_ms) for _ in range(300)],
        "at borders": [
            -range_ms - 1,
            -range_ms,
            -1,
            0,
            after_ms - 1,
            after_ms,
            range_ms - 1,
            9 * range_ms,
        ],
    }
    expected = []
    for user, timestamps in timestamps_by_user.items():
        due_ms = None
        for ts in sorted(timestamps):
            if due_ms is None or ts > due_ms:
                due_ms = ts + after_ms
                expected.append(
                    (user, due_ms, sum(view_ts <= due_ms for view_ts in timestamps))
                )

    views_df = make_feed_df(
        spark,
        [
            (user, "/", ts)
            for user, timestamps in timestamps_by_user.items()
            for ts in timestamps
        ],
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert to_multiset(
            activity.activity_reports(views_df, after_ms=after_ms)
        ) == to_multiset(expected)


def test_processing_time_timers_recover_after_stop_and_crash(start, tmp_path):
    views = write_input_rows(
        tmp_path / "views",
        [("a", "/", 1), ("a", "/", None), ("", "/", 1), (None, "/", 1)],
    )
    log = jobs.timers.processing_time_timers(start(), views=views, after_ms=2_000)
    assert to_multiset(log.select("kind", "seq")) == to_multiset(
        ("arrived", seq) for seq in (1, 2, 3, 4)
    )
    assert to_multiset(
        log.filter("due_ms IS NULL").select("seq", "user_id")
    ) == to_multiset([(4, None)])

    delete_last_commit(tmp_path / "checkpoint")
    write_input_rows(tmp_path / "views", [("a", "/", 1)], first_seq=5)
    log = jobs.timers.processing_time_timers(
        start(end_of_input=True), views=views, after_ms=2_000
    ).collect()
    arrived, fired = (
        [row for row in log if row.kind == kind and row.due_ms]
        for kind in ("arrived", "timer")
    )
    assert len(arrived) == 4 and all(
        row.due_ms == row.clock_ms + 2_000 for row in arrived
    )
    assert to_multiset((row.user_id, row.due_ms) for row in fired) == to_multiset(
        {(row.user_id, row.due_ms) for row in arrived}
    )
    assert sorted(row.seq for row in fired) == [1, 3, 5]
    assert all(row.due_ms <= row.clock_ms <= time.time() * 1000 for row in fired)


def test_processing_time_timers_cap_default_state_partitions_at_core_count(
    spark, start, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "is_local", lambda session: False)
    num_cores = spark.sparkContext.defaultParallelism
    views = write_input_rows(tmp_path / "views", [("a", "/", 1)])
    with settings(spark, {"spark.sql.shuffle.partitions": str(3 * num_cores)}):
        jobs.timers.processing_time_timers(start(), views=views)
    assert (
        len(list((tmp_path / "checkpoint/stream/state/0").glob("[0-9]*"))) == num_cores
    )
    assert (
        start(state_partitions=3 * num_cores)
        .in_batches_within(seconds=1)
        .state_partitions
        == 3 * num_cores
    )


def test_processing_time_timers_batch_one_backlog_file_per_core(spark, start, tmp_path):
    # Use a synthetic URL of random data to make each input file about 1 MB.
    num_cores = spark.sparkContext.defaultParallelism
    url = random.Random(1).randbytes(2**19).hex()
    for seq in range(num_cores):
        views = write_input_rows(
            tmp_path / "views", [(f"user-{seq}", url, 1)], first_seq=seq
        )
    log = jobs.timers.processing_time_timers(
        start(end_of_input=True), views=views, after_ms=100
    )
    assert to_multiset(log.select("kind", "seq")) == to_multiset(
        (kind, seq) for kind in ("arrived", "timer") for seq in range(num_cores)
    )
    assert log.filter("kind = 'arrived'").select("clock_ms").distinct().count() == 1
