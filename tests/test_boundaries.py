"""Test boundary conditions of the standard queries against hand-computed results."""

from datetime import timedelta

import pytest

from clicktide import jobs
from clicktide.functions.event_time import HOUR_MS
from clicktide.operators import funnels
from clicktide.plans.catalog import QUERIES
from clicktide.sources import feeds
from tests import odd_shop
from tests.support import (
    EPOCH,
    make_arrow_table,
    to_multiset,
    with_arrival_columns,
    write_input_rows,
    make_feed_df,
)


@pytest.fixture
def query(spark, tmp_path):
    """Return a query runner that takes rows by feed name, with or without the collector's arrival columns."""

    def run_query(name, **rows_by_feed):
        tables = {}
        for feed_name, rows in rows_by_feed.items():
            feed = getattr(feeds, feed_name.upper())
            tables[feed_name] = make_arrow_table(
                feed.schema,
                (
                    rows
                    if len(rows[0]) == len(feed.columns)
                    else with_arrival_columns(rows)
                ),
            )
        return to_multiset(QUERIES[name](spark, odd_shop.write(tmp_path, tables)))

    return run_query


def test_order_payment_funnel(query):
    orders = [
        ("a", "u", HOUR_MS),
        ("a", "u", HOUR_MS - 1),
        ("b", "u", 0),
        ("c", "u", 0),
        ("d", "u", HOUR_MS),
    ]
    provider_payments = [("a", "p", "SETTLED", None), ("b", "p", "settled ", 0)]
    provider_payments += [("C", "p", "settled", 0), ("d", "p", "settled", 0)]
    app_payments = [(order_id, "phone", None) for order_id in "aabc"]
    result = query(
        "order_payment_funnel",
        order_feed=orders,
        app_payments=app_payments,
        provider_payments=provider_payments,
    )
    assert result == to_multiset([(0, 3, 3, 2, 1), (HOUR_MS, 1, 0, 0, 0)])


def test_provider_reconciliation_report(query):
    app_payments = [
        ("a", "phone", 0),
        ("b", "phone", 0),
        ("c", "phone", 7),
        ("d", "phone", HOUR_MS - 1),
    ]
    provider_payments = [
        ("a", "p", None, 5_000),
        ("b", None, None, 5_001),
        ("c", "p", None, 7),
        ("c", "p", None, 8),
    ]
    provider_payments += [("d", "p", None, HOUR_MS), (None, "p", None, 0)]
    result = query(
        "provider_reconciliation_report",
        app_payments=app_payments,
        provider_payments=provider_payments,
    )
    assert result == to_multiset(
        [("p", 0, 3, 2, 2_500.0), (None, 0, 1, 0, None), ("p", HOUR_MS, 1, 1, 1.0)]
    )


def test_unmatched_payments(query):
    app_payments = with_arrival_columns(
        [("a", "phone", None), ("b", "phone", 2), (None, "phone", 3)]
    )
    provider_payments = [
        ("a", "p", None, 9 * HOUR_MS),
        ("b ", "p", None, 2),
        (None, "p", None, 3),
    ]
    assert query(
        "unmatched_payments",
        app_payments=app_payments + app_payments,
        provider_payments=provider_payments,
    ) == to_multiset(
        [
            ("app", 2, "b", 2),
            ("app", 3, None, 3),
            ("provider", 2, "b ", 2),
            ("provider", 3, None, 3),
        ]
    )


def test_order_last_view_attribution(query):
    views = [
        ("u", None, 1_000),
        ("u", "/tied", 1_000),
        ("u", "/earlier", 999),
        (None, "/", 1_000),
    ]
    orders = [
        ("a", "u", 1_000),
        ("b", "u", 6_000),
        ("c", "u", 6_001),
        ("d", "u", 998),
        ("e", None, 1_000),
    ]
    assert query(
        "order_last_view_attribution", page_views=views, order_feed=orders
    ) == to_multiset(
        [
            (1, "a", "u", 1, None, 0),
            (2, "b", "u", 1, None, 5_000),
            (3, "c", "u", None, None, None),
        ]
        + [(4, "d", "u", None, None, None), (5, "e", None, None, None, None)]
    )


def test_previous_view_with_expiry(query):
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    arrival_times = [
        EPOCH,
        EPOCH + hour - microsecond,
        EPOCH + 2 * hour - microsecond,
        EPOCH + 2 * hour,
    ]
    views = [
        (seq, received_at, "u", f"/{seq}", None)
        for seq, received_at in enumerate(arrival_times)
    ]
    assert query("previous_view_with_expiry", page_views=views) == to_multiset(
        [(0, "u", "none", None, None), (1, "u", "live", 0, "/0")]
        + [(2, "u", "expired", None, None), (3, "u", "live", 2, "/2")]
    )


def test_url_count_messages(query):
    template = "UrlViewCount{url='/', count=%d, windowStart=%s, windowEnd=%s}"
    assert query(
        "url_count_messages",
        page_views=[("u", "/", 4_999), ("u", "/", 5_000), ("u", "/", 10**15)],
    ) == to_multiset(
        [
            (
                "/",
                -5_000,
                template % (1, "1969-12-31 23:59:55.0", "1970-01-01 00:00:05.0"),
            ),
            ("/", 0, template % (2, "1970-01-01 00:00:00.0", "1970-01-01 00:00:10.0")),
            (
                "/",
                5_000,
                template % (1, "1970-01-01 00:00:05.0", "1970-01-01 00:00:15.0"),
            ),
        ]
    )


def test_max_time_and_latest_view_changelogs(query):
    views = [
        ("u", "/untimed", None),
        ("u", None, 5),
        ("u", "/tied", 5),
        ("u", "/later", 6),
        ("u", "/older", 4),
    ]
    assert query("max_time_per_user_changelog", page_views=views) == to_multiset(
        [(2, "u", None, 5), (3, "u", None, 5), (4, "u", None, 6), (5, "u", None, 6)]
    )
    assert query("latest_view_per_user_changelog", page_views=views) == to_multiset(
        [
            (2, "u", 2, None, 5),
            (3, "u", 2, None, 5),
            (4, "u", 4, "/later", 6),
            (5, "u", 4, "/later", 6),
        ]
    )


def test_ordered_step_funnel(query):
    steps = ["/p/1", "/basket?x", "/checkout"]
    views = [
        (user, url, HOUR_MS - 1) for user in ("in time", "too slow") for url in steps
    ]
    views += [("backwards", url, 0) for url in reversed(steps)]
    views += [
        ("twice", "/p/", 0),
        ("twice", "/p/", 1),
        ("twice", "/basket", 1_800_001),
        ("next", "/p/", HOUR_MS),
    ]
    orders = [
        (None, "in time", HOUR_MS + 1_799_999),
        ("o", "too slow", HOUR_MS + 1_800_000),
        ("o", "twice", 1_800_001),
    ]
    assert query(
        "ordered_step_funnel", page_views=views, order_feed=orders
    ) == to_multiset(
        [
            (0, 1, 4),
            (0, 2, 3),
            (0, 3, 2),
            (0, 4, 1),
            (HOUR_MS, 1, 1),
            (HOUR_MS, 2, 0),
            (HOUR_MS, 3, 0),
            (HOUR_MS, 4, 0),
        ]
    )


def test_view_matching_two_funnel_steps_counts_once(spark):
    views_df = make_feed_df(
        spark, [("once", "/a", 0), ("twice", "/a", 0), ("twice", "/a", 0)]
    )
    funnel_df = funnels.step_funnel(
        views_df,
        make_feed_df(spark, [], feeds.ORDER_FEED),
        pages=["/*", "/a"],
        within_ms=0,
    )
    assert to_multiset(funnel_df) == to_multiset([(0, 1, 2), (0, 2, 1), (0, 3, 0)])


def test_basket_alert_is_emitted_when_due_and_retracted_by_late_order(start, tmp_path):
    def run_alerts_job(**options):
        return to_multiset(
            jobs.funnels.abandoned_basket_alerts(
                start(**options), views=views_path, orders=orders_path, wait_ms=10
            )
        )

    basket_views = [("a", "/basket", 5), ("b", "/basket?", 5), ("c", "/basket", 6)]
    views_path = write_input_rows(
        tmp_path / "views", [*basket_views, ("x", "/", 15), ("wild clock", "/", 10**15)]
    )
    orders_path = write_input_rows(
        tmp_path / "orders", [("o", "a", 4)], feed=feeds.ORDER_FEED
    )
    assert run_alerts_job() == to_multiset([("a", 5, 15), ("b", 5, 15)])
    write_input_rows(
        tmp_path / "orders", [(None, "b", 15)], first_seq=2, feed=feeds.ORDER_FEED
    )
    assert run_alerts_job() == to_multiset([("a", 5, 15)])
    assert run_alerts_job(end_of_input=True) == to_multiset(
        [("a", 5, 15), ("c", 6, 16)]
    )
