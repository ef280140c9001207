"""A small shop dataset covering edge cases in the feeds. All data, including the malformed lines, is synthetic.

Views are skewed: one user and one URL account for a third of them, and one view has dozens of duplicates.
Event times fall on and near window boundaries, cross zero, cover every relevant lateness threshold, and end
so high that summing a few overflows 64 bits. ``seq`` starts negative, and rows are stored out of order.
"""

import random
from datetime import timedelta
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clicktide.sources import feeds
from tests.support import EPOCH, make_arrow_table

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
COMPOSED = "Zo\N{LATIN SMALL LETTER E WITH ACUTE}"
DECOMPOSED = "Zoe\N{COMBINING ACUTE ACCENT}"

USERS = ["guest"] * 6 + [
    "probe",
    "probe",
    "Jo",
    "jo",
    "Jo ",
    "",
    None,
    COMPOSED,
    DECOMPOSED,
    'a"b\\',
    "line\nbreak",
]
URLS = ["/"] * 7 + [
    "/basket",
    "/basket?item=1",
    "/basket?",
    "?only=query",
    "/A",
    "/a",
    "",
    None,
    '/it\'s,"quoted"\\',
    "/cr\r\x00",
    # The first of these two URLs sorts first in UTF-8; the order is reversed in UTF-16.
    "/\N{FULLWIDTH TILDE}",
    "/\N{GRINNING FACE}",
    "/long" + "x" * 5_000,
]
STEPS_MS = [0, 0, 1, 499, 500, 500, 1_000, 1_000, 2_000, 2_001, 4_999]
LATENESS_MS = [0] * 14 + [
    1,
    1_000,
    1_001,
    2_000,
    5_000,
    10_000,
    12_000,
    62_000,
    72_000,
    4_000_000,
]
ARRIVAL_STEPS_US = [0, 1, 999, 500_000, 500_000, 2_000_000] * 8 + [
    3_600_000_000,
    3_599_999_999,
]
FAR_FUTURE_MS = 4 * 10**18

MALFORMED_LINES = [
    None,
    "",
    ",",
    "user, url, ts",
    "a;b;5",
    "a, b,",
    "a, b, 1.5",
    "a, b, 1e3",
    "a, b, +",
    "a, b, 1 2",
]
MALFORMED_LINES += [
    "a, b, 9223372036854775808",
    f"a, b, {NO_BREAK_SPACE}5",
    "a, b, \N{ARABIC-INDIC DIGIT FIVE}",
]
LINE_LAYOUTS = ["{}, {}, {}"] * 5 + [
    "{},{},{:+}",
    "\t{} ,\x01{}\r, {:020} \n",
    "{}, {}, {}, more, fields",
]
TEXTS = [
    None,
    "",
    " ",
    "   ",
    " lead",
    "trail  ",
    "in  ner",
    "tab\tbed \t",
    f"{COMPOSED} {DECOMPOSED}",
    "The the the.",
]
TEXTS += [f"no{NO_BREAK_SPACE}break {NO_BREAK_SPACE}", "the " * 300]


def _generate_event_times(rng: random.Random, count: int) -> list[int]:
    base_times = accumulate(
        (rng.choice(STEPS_MS) for _ in range(count - 1)), initial=-60_000
    )
    gap_offsets = [1_800_000 * (i * 4 // count) for i in range(count)]
    return [
        base_ms + offset_ms - rng.choice(LATENESS_MS)
        for base_ms, offset_ms in zip(base_times, gap_offsets)
    ]


def _simulate_collector(
    rng: random.Random, rows: list[tuple], replay_share: float = 0.0
) -> list[tuple]:
    seq = -(2**40)
    received_at = EPOCH + timedelta(days=20_000)
    feed_rows = []
    for row in rows:
        seq += rng.choice([1, 2, 7, 2**35])
        received_at += timedelta(microseconds=rng.choice(ARRIVAL_STEPS_US))
        feed_rows += [(seq, received_at, *row)] * (
            3 if rng.random() < replay_share else 1
        )
    rng.shuffle(feed_rows)
    return feed_rows


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.04 else value


def _generate_views(rng: random.Random) -> list[tuple]:
    views = [
        (rng.choice(USERS), rng.choice(URLS), _maybe_null(rng, ts_ms))
        for ts_ms in _generate_event_times(rng, 900)
    ]
    for _ in range(60):
        views.insert(rng.randrange(100, len(views)), ("guest", "/", 10_000))
    views.insert(300, ("early", "/", -FAR_FUTURE_MS))
    return views + [
        ("late", "/a", FAR_FUTURE_MS + rng.randrange(15_000)) for _ in range(12)
    ]


def _generate_click_lines(rng: random.Random, count: int) -> list[tuple]:
    lines = [
        rng.choice(LINE_LAYOUTS).format(
            rng.choice(USERS) or "", rng.choice(URLS) or "", ts_ms
        )
        for ts_ms in _generate_event_times(rng, count)
    ]
    for line in MALFORMED_LINES + rng.sample(lines, 20):
        lines.insert(rng.randrange(count // 2, len(lines)), line)
    return [(line,) for line in lines]


def _generate_orders_and_payments(
    rng: random.Random, views: list[tuple]
) -> tuple[list[tuple], ...]:
    orders = []
    app_payments = []
    provider_payments = []
    for i, (user_id, _, view_ms) in enumerate(views[::6]):
        order_id = "busy" if i % 3 == 0 else f"O-{i}"
        ts_ms = (view_ms or 0) + rng.choice(
            [-10_001, -10_000, 0, 0, 1, 700, 5_000, 5_001]
        )
        orders.append((_maybe_null(rng, order_id), user_id, _maybe_null(rng, ts_ms)))
        for _ in range(rng.choice([0, 1, 1, 1, 3])):
            ts_ms += rng.choice([0, 100, 5_000, 5_001])
            app_payments.append(
                (
                    _maybe_null(rng, order_id),
                    _maybe_null(rng, "phone"),
                    _maybe_null(rng, ts_ms),
                )
            )
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            ts_ms += rng.choice([-1, 0, 300, 5_000, 5_001])
            order_id_variant = rng.choice(
                [order_id] * 8 + [order_id.lower(), f" {order_id}"]
            )
            status = rng.choice(
                [
                    "settled",
                    "SETTLED",
                    "settled\n",
                    "\N{LATIN SMALL LETTER LONG S}ettled",
                    None,
                ]
            )
            provider_payments.append(
                (
                    _maybe_null(rng, order_id_variant),
                    rng.choice(["one", "two", None]),
                    status,
                    _maybe_null(rng, ts_ms),
                )
            )
    rng.shuffle(provider_payments)
    return orders, app_payments, provider_payments


def generate_tables(seed: int = 7) -> dict[str, pa.Table]:
    rng = random.Random(seed)
    views = _generate_views(rng)
    orders, app_payments, provider_payments = _generate_orders_and_payments(rng, views)
    rows_by_feed = {
        feeds.PAGE_VIEWS: _simulate_collector(rng, views),
        feeds.WEB_LINES: _simulate_collector(rng, _generate_click_lines(rng, 500)),
        feeds.MOBILE_LINES: _simulate_collector(rng, _generate_click_lines(rng, 200)),
        feeds.TEXT_LINES: _simulate_collector(
            rng, [(rng.choice(TEXTS),) for _ in range(60)]
        ),
        feeds.ORDER_FEED: _simulate_collector(rng, orders, replay_share=0.1),
        feeds.APP_PAYMENTS: _simulate_collector(rng, app_payments, replay_share=0.1),
        feeds.PROVIDER_PAYMENTS: _simulate_collector(
            rng, provider_payments, replay_share=0.1
        ),
        feeds.SITE_PAGES: [
            ("/", "front"),
            ("/basket", "till"),
            ("/a", None),
            ("", "nameless"),
            ("/unseen", "till"),
        ],
    }
    return {
        feed.name: make_arrow_table(feed.schema, feed_rows)
        for feed, feed_rows in rows_by_feed.items()
    }


def write(data_dir: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
