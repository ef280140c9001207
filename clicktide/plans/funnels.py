"""Queries for the product-to-order conversion funnel."""

from pyspark.sql import DataFrame, SparkSession

from clicktide import jobs
from clicktide.plans import sql
from clicktide.sources.feeds import ORDER_FEED, PAGE_VIEWS
from clicktide.streaming.runner import Run


def ordered_step_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per hour who reach each step (product, basket, checkout, order) in sequence within 30 minutes."""
    return jobs.funnels.ordered_step_funnel(
        spark, views=PAGE_VIEWS.path(data_dir), orders=ORDER_FEED.path(data_dir)
    )


ORDERED_STEP_FUNNEL_SQL = f"""
WITH RECURSIVE
events AS MATERIALIZED (
    SELECT user_id, ts_ms, step, row_number() OVER (PARTITION BY user_id ORDER BY ts_ms, step = 4, seq) AS place
    FROM (SELECT user_id, ts_ms, seq,
                 CASE WHEN starts_with(url, '/p/') THEN 1 WHEN split_part(url, '?', 1) = '/basket' THEN 2
                      WHEN split_part(url, '?', 1) = '/checkout' THEN 3 END AS step
          FROM {sql.TIMED_USER_VIEWS}
          UNION ALL SELECT user_id, ts_ms, seq, 4 FROM {sql.TIMED_ORDERS})
    WHERE step IS NOT NULL),
chains AS (
    SELECT user_id, ts_ms AS first_ms, step, place FROM events WHERE step = 1
    UNION
    SELECT user_id, first_ms, events.step, events.place FROM chains JOIN events USING (user_id)
    WHERE events.step = chains.step + 1 AND events.place > chains.place AND ts_ms <= first_ms + 1800000)
SELECT {sql.floor_to_sql("first_ms", 3_600_000)} AS hour_start_ms, CAST(step_no AS INTEGER) AS step_no,
       count(DISTINCT user_id) FILTER (WHERE step = step_no) AS users
FROM chains, range(1, 5) AS steps(step_no) GROUP BY ALL"""


def abandoned_basket_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find basket views not followed by an order or another basket view from the same user within 30 minutes."""
    paths = {"views": PAGE_VIEWS.path(data_dir), "orders": ORDER_FEED.path(data_dir)}
    return jobs.funnels.abandoned_basket_alerts(Run.once(spark), **paths)


ABANDONED_BASKET_ALERTS_SQL = f"""
WITH timers AS (SELECT DISTINCT user_id, ts_ms AS basket_ts_ms, ts_ms + 1800000 AS alert_ms
                FROM {sql.TIMED_USER_VIEWS} WHERE split_part(url, '?', 1) = '/basket')
SELECT * FROM timers
WHERE NOT EXISTS (SELECT 1 FROM timers AS later
                  WHERE later.user_id = timers.user_id
                    AND later.basket_ts_ms > timers.basket_ts_ms AND later.basket_ts_ms <= timers.alert_ms)
  AND NOT EXISTS (SELECT 1 FROM order_feed
                  WHERE order_feed.user_id = timers.user_id AND ts_ms BETWEEN basket_ts_ms AND alert_ms)"""
