"""Queries driven by event-time and processing-time timers."""

from pyspark.sql import DataFrame, SparkSession

from clicktide import jobs
from clicktide.functions.event_time import SECOND_MS
from clicktide.operators import activity
from clicktide.plans import sql
from clicktide.sources.feeds import PAGE_VIEWS
from clicktide.streaming.runner import Run


def event_time_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each view's arrival and the per-user timer that fires ten seconds later in event time."""
    return jobs.timers.event_time_timers(
        Run.once(spark), views=PAGE_VIEWS.path(data_dir)
    )


EVENT_TIME_TIMERS_SQL = f"""
WITH traced AS {sql.with_high_water(sql.USER_VIEWS)},
     ticks AS (SELECT seq, ts_ms FROM traced WHERE high_water_ms IS NULL OR ts_ms > high_water_ms),
     fired AS (SELECT traced.seq, user_id, traced.ts_ms + 10000 AS time_ms,
                      CASE WHEN later.seq >= due.seq THEN later.ts_ms WHEN later.seq < due.seq THEN due.ts_ms END - 1
                          AS watermark_ms
               FROM traced ASOF LEFT JOIN ticks AS later ON traced.seq < later.seq
                           ASOF LEFT JOIN ticks AS due ON traced.ts_ms + 10000 < due.ts_ms)
SELECT 'arrived' AS kind, seq, user_id, ts_ms AS time_ms, high_water_ms - 1 AS watermark_ms FROM traced
UNION ALL
SELECT 'timer', min(seq), user_id, time_ms, watermark_ms FROM fired GROUP BY ALL"""


def processing_time_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each view's arrival and the per-user timer that fires ten seconds later in processing time.

    The query waits ten seconds for the timers to fire.
    """
    return jobs.timers.processing_time_timers(
        Run.once(spark), views=PAGE_VIEWS.path(data_dir)
    )


def url_counts_by_timer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit view counts per URL when each ten-second window's timer fires, reporting late views separately."""
    return jobs.timers.url_counts_by_timer(
        Run.once(spark), views=PAGE_VIEWS.path(data_dir)
    )


URL_COUNTS_BY_TIMER_SQL = f"""
WITH traced AS {sql.assign_windows_sql(sql.with_high_water(sql.TIMED_URL_VIEWS), 10_000, 10_000)},
     ticks AS (SELECT seq, ts_ms FROM traced WHERE high_water_ms IS NULL OR ts_ms > high_water_ms)
SELECT url, window_start_ms, window_end_ms, min(traced.seq) AS first_seq,
       CASE WHEN later.seq >= due.seq THEN later.seq WHEN later.seq < due.seq THEN due.seq END AS reported_seq,
       count(*) AS views
FROM traced ASOF LEFT JOIN ticks AS later ON traced.seq < later.seq
            ASOF LEFT JOIN ticks AS due ON window_end_ms + 2000 <= due.ts_ms
GROUP BY ALL"""


def periodic_user_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's running view count every ten seconds from their first view, collapsing unchanged reports."""
    return jobs.timers.periodic_user_views(
        Run.once(spark), views=PAGE_VIEWS.path(data_dir)
    )


PERIODIC_USER_VIEWS_SQL = f"""
WITH started AS (SELECT user_id, ts_ms, max(ts_ms) OVER () AS now_ms,
                        CAST(first_value(ts_ms) OVER (PARTITION BY user_id ORDER BY seq) AS HUGEINT) AS start_ms
                 FROM {sql.TIMED_USER_VIEWS}),
     rises AS (SELECT user_id, start_ms, greatest(1, (ts_ms - start_ms + 9999) // 10000) AS report_no,
                      (now_ms - 1 - start_ms) // 10000 AS reports, count(*) AS added
               FROM started GROUP BY ALL)
SELECT user_id, CAST(sum(added) OVER own AS BIGINT) AS views,
       CAST(start_ms + report_no * 10000 AS BIGINT) AS first_report_ms,
       CAST(start_ms + coalesce(lead(report_no) OVER own - 1, reports) * 10000 AS BIGINT) AS last_report_ms
FROM rises WHERE report_no <= reports WINDOW own AS (PARTITION BY user_id ORDER BY report_no)"""


def user_views_after_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a user's running view count ten seconds after each time they become active."""
    return activity.activity_reports(
        PAGE_VIEWS.table(spark, data_dir), after_ms=10 * SECOND_MS
    )


USER_VIEWS_AFTER_ACTIVITY_SQL = f"""
WITH RECURSIVE
totals AS MATERIALIZED (
    SELECT DISTINCT user_id, ts_ms, count(*) OVER (PARTITION BY user_id ORDER BY ts_ms) AS views
    FROM {sql.TIMED_USER_VIEWS}),
candidates AS MATERIALIZED (
    SELECT starts.user_id, starts.ts_ms, covered.views, successor.ts_ms AS next_ms
    FROM totals AS starts
    ASOF JOIN totals AS covered ON starts.user_id = covered.user_id AND starts.ts_ms + 10000 >= covered.ts_ms
    ASOF LEFT JOIN totals AS successor
      ON starts.user_id = successor.user_id AND starts.ts_ms + 10000 < successor.ts_ms),
chain AS (
    SELECT user_id, min(ts_ms) AS ts_ms FROM totals GROUP BY user_id
    UNION ALL
    SELECT user_id, next_ms FROM candidates JOIN chain USING (user_id, ts_ms) WHERE next_ms IS NOT NULL)
SELECT user_id, ts_ms + 10000 AS report_ms, views FROM chain JOIN candidates USING (user_id, ts_ms)"""
