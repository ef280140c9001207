"""Tests on small inputs with hand-computed expected results."""

from pyspark.sql.functions import col

from clicktide import jobs
from clicktide.operators import (
    joins,
    parsing,
    payments,
    ranking,
    records,
    sessions,
    users,
    words,
)
from clicktide.session import settings
from clicktide.sources.feeds import (
    APP_PAYMENTS,
    ORDER_FEED,
    PROVIDER_PAYMENTS,
    TEXT_LINES,
    WEB_LINES,
)
from tests.support import to_multiset, write_input_rows, make_feed_df, make_df

VIEWS = [
    ("Mary", "./home", 1000),
    ("Bob", "./cart", 2000),
    ("John", "./fav", 3000),
    ("James", "prod?id=10", 4000),
    ("Bob", "./fav", 3000),
    ("John", "./home", 4000),
    ("Bob", "./fav", 4000),
    ("John", "./cart", 5000),
]


def in_arrival_order(df, *columns):
    return [
        tuple(row) if len(columns) > 1 else row[0]
        for row in df.orderBy("seq").select(*columns).collect()
    ]


def test_word_count_handles_empty_tokens(spark):
    lines_df = make_feed_df(
        spark, [("a  b ",), (" a",), ("",), ("  ",), (None,)], TEXT_LINES
    )
    assert to_multiset(words.word_counts(lines_df)) == to_multiset(
        [("a", 2), ("b", 1), ("", 3)]
    )


def test_word_count_over_files(spark, tmp_path):
    (tmp_path / "one.txt").write_bytes(b"hello spark\r\nhello\rworld\n\n")
    (tmp_path / "two.txt").write_bytes(
        "hello caf\N{LATIN SMALL LETTER E WITH ACUTE}\r\r\nspark".encode()
    )
    assert to_multiset(
        jobs.words.word_count_files(spark, folder=str(tmp_path))
    ) == to_multiset(
        [
            ("hello", 2),
            ("spark", 2),
            ("hello\rworld", 1),
            ("", 1),
            ("caf\N{LATIN SMALL LETTER E WITH ACUTE}\r", 1),
        ]
    )


def test_parse_clicks_separates_valid_and_invalid_lines(spark):
    # The malformed lines are synthetic test data.
    lines = [
        "\tMary , ./home,+007, extra",
        ",,-1",
        None,
        "Mary;./home;1",
        "Mary, ./home, 1.0",
    ]
    parsed_df = parsing.parse_clicks(
        make_feed_df(spark, [(line,) for line in lines], WEB_LINES)
    )
    assert in_arrival_order(
        parsing.filter_valid_clicks(parsed_df), *parsing.VIEW_FIELDS
    ) == [("Mary", "./home", 7), ("", "", -1)]
    assert in_arrival_order(parsing.filter_invalid_clicks(parsed_df), "reason") == [
        "null_line",
        "too_few_fields",
        "bad_time",
    ]


def test_log_message_formatting(spark):
    views = [
        ("Mary", "./home", 1050),
        (None, None, -1000),
        ("a", "b", 253_402_300_799_999),
        ("a", "b", 2**60),
    ]
    assert to_multiset(
        records.log_messages(make_feed_df(spark, views), watched_user="Mary")
    ) == to_multiset(
        [
            (
                1,
                "record",
                "Event{userID='Mary', urls='./home', timestamp=1970-01-01 00:00:01.05}",
            ),
            (1, "notice", "Mary clicks ./home"),
            (
                2,
                "record",
                "Event{userID='null', urls='null', timestamp=1969-12-31 23:59:59.0}",
            ),
            (
                3,
                "record",
                "Event{userID='a', urls='b', timestamp=9999-12-31 23:59:59.999}",
            ),
        ]
    )


def test_max_event_time_and_latest_view_per_user(spark):
    views_df = make_feed_df(spark, VIEWS).filter(col("user_id").isin("Bob", "John"))
    assert to_multiset(users.get_max_event_times(views_df)) == to_multiset(
        [("Bob", "./cart", 4000), ("John", "./fav", 5000)]
    )
    assert to_multiset(users.latest_views(views_df)) == to_multiset(
        [("Bob", 7, "./fav", 4000), ("John", 8, "./cart", 5000)]
    )


def test_leader_changelog_breaks_ties_by_latest_arrival(spark):
    leaders = in_arrival_order(
        users.leader_changelog(make_feed_df(spark, VIEWS)), "leader_id", "leader_views"
    )
    assert leaders == list(
        zip([user for user, _, _ in VIEWS], [1, 1, 1, 1, 2, 2, 3, 3])
    )


def test_timer_fires_one_millisecond_after_due_time(start, tmp_path):
    views_path = write_input_rows(
        tmp_path / "views",
        [("Mary", "/", 1000), ("Bob", "/", 11000), ("John", "/", 11001)],
    )
    assert to_multiset(
        jobs.timers.event_time_timers(start(end_of_input=True), views=views_path)
    ) == to_multiset(
        [
            ("arrived", 1, "Mary", 1000, None),
            ("arrived", 2, "Bob", 11000, 999),
            ("arrived", 3, "John", 11001, 10999),
            ("timer", 1, "Mary", 11000, 11000),
            ("timer", 2, "Bob", 21000, None),
            ("timer", 3, "John", 21001, None),
        ]
    )


def test_window_joins_and_groups(spark):
    order_events = [("a", 1000), ("a", 2000), ("b", 1000), ("b", 2000), ("c", 2000)]
    orders_df = make_feed_df(
        spark, [("o", user, time) for user, time in order_events], ORDER_FEED
    )
    views_df = make_feed_df(
        spark, [("a", "/", 3000), ("a", "/", 4000), ("b", "/", 4500), ("b", "/", 5500)]
    )
    matched = [
        ("a", 1000, 3000),
        ("a", 1000, 4000),
        ("a", 2000, 3000),
        ("a", 2000, 4000),
    ]
    matched += [("b", 1000, 4500), ("b", 2000, 4500)]

    for how, unmatched in {
        "inner": [],
        "left": [("c", 2000, None)],
        "right": [("b", None, 5500)],
    }.items():
        joined_df = joins.window_join(orders_df, views_df, size_ms=5_000, how=how)
        assert to_multiset(
            joined_df.select("user_id", "order_ts_ms", "view_ts_ms")
        ) == to_multiset(matched + unmatched)
    assert to_multiset(
        joins.window_groups(orders_df, views_df, size_ms=5_000)
    ) == to_multiset(
        [
            ("a", 0, 5000, [1000, 2000], [3000, 4000]),
            ("b", 0, 5000, [1000, 2000], [4500]),
            ("b", 5000, 10000, [], [5500]),
            ("c", 0, 5000, [2000], []),
        ]
    )


def test_interval_join_bounds_are_inclusive(spark):
    orders_df = make_feed_df(spark, [("o", "James", 20_000)], ORDER_FEED)
    views_df = make_feed_df(
        spark, [("James", "/", time) for time in (14_999, 15_000, 30_000, 30_001)]
    )
    joined_df = joins.interval_join(
        orders_df, views_df, before_ms=5_000, after_ms=10_000
    )
    assert to_multiset(joined_df.select("view_ts_ms")) == to_multiset(
        [(15_000,), (30_000,)]
    )


def test_payment_reconciliation(spark):
    attempts = [
        ("paid", 1000),
        ("silent", 2000),
        ("retried", 0),
        ("retried", 3000),
        ("slow", 0),
    ]
    notifications = [("paid", 6000), ("retried", 3000), ("slow", 5001)]
    app_df = make_feed_df(
        spark, [(order, "phone", time) for order, time in attempts], APP_PAYMENTS
    )
    provider_df = make_feed_df(
        spark,
        [(order, "one", "settled", time) for order, time in notifications],
        PROVIDER_PAYMENTS,
    )
    outcomes_df = payments.reconcile(
        payments.deduplicate_payment_records(app_df, provider_df), wait_ms=5_000
    )
    assert to_multiset(
        outcomes_df.select("order_id", "outcome", "app_ts_ms", "provider_ts_ms")
    ) == to_multiset(
        [
            ("paid", "matched", 1000, 6000),
            ("silent", "provider_missing", 2000, None),
            ("retried", "matched", 3000, 3000),
            ("slow", "provider_missing", 0, None),
            ("slow", "app_missing", None, 5001),
        ]
    )


def test_session_spans_multiple_blocks(spark):
    length = 2 * 3 * sessions.CELLS_PER_BLOCK
    times = [*range(-length, length + 1, 2), length + 3]
    sessions_df = sessions.sessionize(
        make_feed_df(spark, [("guest", "/", time) for time in times]), gap_ms=2
    )
    assert to_multiset(
        sessions_df.select("first_ts_ms", "last_ts_ms", "views")
    ) == to_multiset([(-length, length, length + 1), (length + 3, length + 3, 1)])


def test_top_n_above_window_group_limit_threshold(spark):
    counts_df = make_df(
        spark,
        "hour bigint, url string, views bigint",
        [(0, f"/{n:02}", n // 2) for n in range(60)],
    )
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}):
        top_df = ranking.rank_top_urls(counts_df, per="hour", places=3)
        assert to_multiset(top_df.select("place", "url")) == to_multiset(
            [(1, "/58"), (2, "/59"), (3, "/56")]
        )
