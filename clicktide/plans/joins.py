"""Queries that join orders to page views."""

from pyspark.sql import DataFrame, SparkSession

from clicktide import jobs
from clicktide.functions.event_time import SECOND_MS
from clicktide.operators import joins
from clicktide.plans import sql
from clicktide.sources.feeds import ORDER_FEED, PAGE_VIEWS
from clicktide.streaming.runner import Run


def _input_paths(data_dir: str) -> dict[str, str]:
    return {"orders": ORDER_FEED.path(data_dir), "views": PAGE_VIEWS.path(data_dir)}


def _read_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return ORDER_FEED.table(spark, data_dir), PAGE_VIEWS.table(spark, data_dir)


def _window_join_sql(kind: str) -> str:
    return f"""
SELECT orders.seq AS order_seq, views.seq AS view_seq, user_id, order_id, orders.ts_ms AS order_ts_ms,
       url, views.ts_ms AS view_ts_ms, window_start_ms, window_end_ms
FROM {sql.assign_windows_sql(sql.TIMED_ORDERS, 5_000, 5_000)} AS orders
{kind} JOIN {sql.assign_windows_sql(sql.USER_VIEWS, 5_000, 5_000)} AS views USING (user_id, window_start_ms, window_end_ms)"""


def order_view_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the same user's views from five seconds before to ten seconds after the order."""
    return jobs.joins.order_view_interval_join(
        Run.once(spark), **_input_paths(data_dir)
    )


ORDER_VIEW_INTERVAL_JOIN_SQL = f"""
SELECT orders.seq AS order_seq, views.seq AS view_seq, user_id, order_id, orders.ts_ms AS order_ts_ms,
       url, views.ts_ms AS view_ts_ms
FROM {sql.TIMED_ORDERS} AS orders JOIN page_views AS views USING (user_id)
WHERE views.ts_ms BETWEEN orders.ts_ms - 5000 AND orders.ts_ms + 10000"""


def order_view_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join orders to views on user and five-second tumbling window."""
    return jobs.joins.order_view_window_join(Run.once(spark), **_input_paths(data_dir))


ORDER_VIEW_WINDOW_JOIN_SQL = _window_join_sql("INNER")


def order_view_right_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches from ``order_view_window_join`` plus unmatched views."""
    return jobs.joins.order_view_right_outer_join(
        Run.once(spark), **_input_paths(data_dir)
    )


ORDER_VIEW_RIGHT_OUTER_JOIN_SQL = _window_join_sql("RIGHT")


def order_view_left_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches from ``order_view_window_join`` plus unmatched orders."""
    return joins.window_join(
        *_read_tables(spark, data_dir), size_ms=5 * SECOND_MS, how="left"
    )


ORDER_VIEW_LEFT_OUTER_JOIN_SQL = _window_join_sql("LEFT")


def order_view_full_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches from ``order_view_window_join`` plus unmatched rows from both sides."""
    return joins.window_join(
        *_read_tables(spark, data_dir), size_ms=5 * SECOND_MS, how="full"
    )


ORDER_VIEW_FULL_OUTER_JOIN_SQL = _window_join_sql("FULL")


def order_view_window_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect order and view timestamps per user and five-second tumbling window."""
    return jobs.joins.order_view_window_groups(
        Run.once(spark), **_input_paths(data_dir)
    )


ORDER_VIEW_WINDOW_GROUPS_SQL = f"""
WITH sides AS (SELECT true AS is_order, user_id, ts_ms FROM {sql.TIMED_ORDERS}
               UNION ALL SELECT false, user_id, ts_ms FROM {sql.USER_VIEWS})
SELECT user_id, window_start_ms, window_end_ms,
       coalesce(list(ts_ms ORDER BY ts_ms) FILTER (WHERE is_order), []) AS order_times,
       coalesce(list(ts_ms ORDER BY ts_ms) FILTER (WHERE NOT is_order), []) AS view_times
FROM {sql.assign_windows_sql("sides", 5_000, 5_000)} GROUP BY ALL"""


def order_last_view_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the user's last page view within a five-second lookback window."""
    return joins.last_view_before(
        *_read_tables(spark, data_dir), within_ms=5 * SECOND_MS
    )


ORDER_LAST_VIEW_ATTRIBUTION_SQL = """
SELECT orders.seq AS order_seq, order_id, orders.user_id, views.seq AS view_seq, url,
       orders.ts_ms - views.ts_ms AS lead_ms
FROM order_feed AS orders LEFT JOIN page_views AS views
  ON views.user_id = orders.user_id AND views.ts_ms BETWEEN orders.ts_ms - 5000 AND orders.ts_ms
QUALIFY row_number() OVER (PARTITION BY orders.seq ORDER BY views.ts_ms DESC, views.seq) = 1"""
