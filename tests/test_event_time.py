"""Tests for window assignment and windowed aggregations with arbitrary window sizes, slides and offsets."""

from collections import defaultdict

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from clicktide.functions.event_time import Windows
from clicktide.operators import joins, sessions, sketches, visitors
from clicktide.sources.feeds import ORDER_FEED
from tests.support import to_multiset, make_feed_df

VIEWS = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "", None]), st.just("/"), st.integers(-700, 700)
    ),
    max_size=40,
)
WINDOWS = st.builds(
    Windows, st.integers(1, 300), st.integers(1, 40), st.integers(-100, 100)
)
SPREAD_VIEWS = [
    (user, "/", time)
    for user in ("a", None)
    for time in (-641, -64, -1, 0, 6, 63, 64, 640)
]


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(views=VIEWS, windows=WINDOWS)
@example(views=SPREAD_VIEWS, windows=Windows(200, 1))
@example(views=SPREAD_VIEWS, windows=Windows(3, 10, offset_ms=-1))
@example(views=SPREAD_VIEWS, windows=Windows(25, 10, offset_ms=33))
def test_view_and_visitor_counts_for_arbitrary_windows(spark, views, windows):
    users_by_window = defaultdict(list)
    for user, _, time in views:
        for start in range(time - windows.size_ms + 1, time + 1):
            if (start - windows.offset_ms) % windows.slide_ms == 0:
                users_by_window[start].append(user)
    expected = [
        (start, start + windows.size_ms, len(users), len(set(users)))
        for start, users in users_by_window.items()
    ]

    views_df = make_feed_df(spark, views)
    assert to_multiset(
        visitors.aggregate_site_traffic(views_df, windows).drop("ratio")
    ) == to_multiset(expected)
    assert to_multiset(
        sketches.build_window_sketches(views_df, windows).drop("sketch")
    ) == to_multiset(expected)


def test_window_size_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        Windows(0, 5)
