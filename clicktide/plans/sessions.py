"""Queries over sessions and visits."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clicktide.functions.event_time import MINUTE_MS, SECOND_MS
from clicktide.operators import sessions
from clicktide.operators.custom_aggregate import Aggregate, aggregate_sessions
from clicktide.plans import sql
from clicktide.sources.feeds import ORDER_FEED, PAGE_VIEWS

SESSION_GAP_MS = 2 * SECOND_MS
VISIT_GAP_MS = 30 * MINUTE_MS


def _numbered_sessions_sql(rows: str, gap_ms: int) -> str:
    return f"""(
    SELECT *, count(*) FILTER (WHERE is_break) OVER (PARTITION BY user_id ORDER BY ts_ms, seq) AS session_no
    FROM (SELECT *, ts_ms > lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, seq) + {gap_ms} AS is_break
          FROM {rows}))"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's views with a two-second inactivity gap."""
    sessionized = sessions.sessionize(
        PAGE_VIEWS.table(spark, data_dir), gap_ms=SESSION_GAP_MS
    )
    return sessions.to_session_windows(sessionized, gap_ms=SESSION_GAP_MS)


USER_SESSIONS_SQL = f"""
SELECT user_id, min(ts_ms) AS session_start_ms, max(ts_ms) + 2000 AS session_end_ms, count(*) AS views
FROM {_numbered_sessions_sql(sql.TIMED_USER_VIEWS, 2_000)} GROUP BY user_id, session_no"""


@dataclass(slots=True)
class _UrlTally:
    """Aggregation buffer holding a view count and the set of distinct URLs."""

    views: int = 0
    urls: set[str] = field(default_factory=set)

    def add(self, view: dict) -> "_UrlTally":
        self.views += 1
        self.urls.add(view["url"])
        return self

    def merge(self, other: "_UrlTally") -> "_UrlTally":
        self.views += other.views
        self.urls |= other.urls
        return self

    def views_per_url(self) -> float:
        return self.views / len(self.urls)


def custom_session_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean views per distinct URL in each session using a custom Python aggregate."""
    views = (
        PAGE_VIEWS.table(spark, data_dir)
        .filter(col("url").isNotNull())
        .drop("received_at")
    )
    aggregate = Aggregate(
        _UrlTally,
        _UrlTally.add,
        _UrlTally.merge,
        _UrlTally.views_per_url,
        "views_per_url double",
    )
    return aggregate_sessions(views, aggregate, gap_ms=SESSION_GAP_MS)


CUSTOM_SESSION_AGGREGATE_SQL = f"""
SELECT user_id, min(ts_ms) AS session_start_ms, count(*) / count(DISTINCT url) AS views_per_url
FROM {_numbered_sessions_sql(sql.TIMED_USER_VIEWS + " WHERE url IS NOT NULL", 2_000)} GROUP BY user_id, session_no"""


def visit_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit with its entry page and order count, using a 30-minute inactivity gap."""
    views = PAGE_VIEWS.table(spark, data_dir)
    orders = ORDER_FEED.table(spark, data_dir)
    return sessions.attribute_orders_to_visits(
        views, orders, gap_ms=VISIT_GAP_MS, grace_ms=5 * SECOND_MS
    )


VISIT_CONVERSION_SQL = f"""
WITH visits AS (
    SELECT user_id, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms, count(*) AS views,
           first(url ORDER BY ts_ms, seq) AS entry_url
    FROM {_numbered_sessions_sql(sql.TIMED_USER_VIEWS, 1_800_000)} GROUP BY user_id, session_no)
SELECT visits.*, count(DISTINCT order_id) AS orders
FROM visits LEFT JOIN order_feed
  ON order_feed.user_id = visits.user_id AND order_feed.ts_ms BETWEEN first_ts_ms AND last_ts_ms + 5000
GROUP BY ALL"""
