"""Test that jobs with bounded state account for every row regardless of event time, and evict closed windows."""

import pytest

from clicktide import jobs
from clicktide.functions.event_time import MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS, Windows
from clicktide.sinks.tables import read_table
from tests.support import to_multiset, write_input_rows, delete_last_commit, make_df

# Test rows arrive one per second, starting at this time.
FIRST_SEQ = 1_000
NOW_MS = 1_000 * FIRST_SEQ


@pytest.fixture
def deliver_times(tmp_path):
    written_times = []

    def write_views(*event_times):
        written_times.extend(event_times)
        first_seq = FIRST_SEQ + len(written_times) - len(event_times)
        return write_input_rows(
            tmp_path / "views", [("u", "/", ts_ms) for ts_ms in event_times], first_seq
        )

    return write_views


@pytest.fixture
def set_aside(spark, tmp_path):
    return lambda: to_multiset(
        read_table(spark, str(tmp_path / "output" / "set_aside")).select(
            "ts_ms", "reason"
        )
    )


def test_far_future_timestamp_does_not_make_other_views_late(
    start, tmp_path, deliver_times, set_aside
):
    for event_times in [(900_000, 900_000_000), (900_003, 0), (900_006,)]:
        means_df = jobs.windows.user_mean_time_per_window(
            start(), views=deliver_times(*event_times), max_lateness_ms=60_000
        )
        delete_last_commit(tmp_path / "checkpoint")
    assert to_multiset(means_df) == to_multiset([("u", 900_000, 910_000, 900_003)])
    assert set_aside() == to_multiset([(900_000_000, "ahead"), (0, "late")])


def test_sessions_support_pre_epoch_times_and_flush_at_end_of_input(
    start, deliver_times, set_aside
):
    for is_last, event_times in [
        (False, (-5, -4, 100, MAX_TIMESTAMP_MS)),
        (True, (97, 98)),
    ]:
        options = {
            "views": deliver_times(*event_times),
            "gap_ms": 2,
            "max_lateness_ms": 2,
        }
        sessions_df = jobs.windows.user_sessions(start(end_of_input=is_last), **options)
    assert to_multiset(sessions_df) == to_multiset(
        [("u", -5, -2, 2), ("u", 98, 102, 2)]
    )
    assert set_aside() == to_multiset([(MAX_TIMESTAMP_MS, "ahead"), (97, "late")])


def test_fits_excludes_times_whose_windows_overflow_int64(spark):
    event_times = [
        base_ms + offset_ms
        for base_ms in (MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS - 39)
        for offset_ms in range(40)
    ]
    expected = [
        (ts_ms,)
        for ts_ms in event_times
        if ts_ms // 5 * 5 - 5 >= MIN_TIMESTAMP_MS
        and ts_ms // 5 * 5 + 10 <= MAX_TIMESTAMP_MS
    ]
    assert to_multiset(
        make_df(spark, "ts_ms bigint", zip(event_times)).filter(Windows(10, 5).fits())
    ) == to_multiset(expected)
