"""Time window, count window and ranking queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clicktide import jobs
from clicktide.functions.event_time import HOUR_MS, MINUTE_MS, SECOND_MS, Windows
from clicktide.functions.numeric import integer_divide
from clicktide.functions.rendering import is_formattable_time, format_url_count
from clicktide.operators.count_windows import count_windows, number_views
from clicktide.operators.windows import count_views_per_window
from clicktide.plans import sql
from clicktide.sources.feeds import PAGE_VIEWS
from clicktide.streaming.runner import Run


def url_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per URL in 10-second windows sliding every 5 seconds."""
    return jobs.windows.url_view_counts(
        Run.once(spark), views=PAGE_VIEWS.path(data_dir)
    )


URL_VIEW_COUNTS_SQL = f"""
SELECT url, window_start_ms, window_end_ms, count(*) AS views
FROM {sql.assign_windows_sql(sql.TIMED_URL_VIEWS, 10_000, 5_000)} GROUP BY ALL"""


def url_count_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format ``url_view_counts`` as log messages, skipping windows whose bounds cannot be formatted."""
    counts = count_views_per_window(
        PAGE_VIEWS.table(spark, data_dir),
        Windows(10 * SECOND_MS, 5 * SECOND_MS),
        ["url"],
    )
    valid_df = counts.filter(
        is_formattable_time("window_start_ms") & is_formattable_time("window_end_ms")
    )
    return valid_df.select(
        "url", "window_start_ms", format_url_count().alias("message")
    )


URL_COUNT_MESSAGES_SQL = f"""
WITH printable AS MATERIALIZED (
    SELECT * FROM ({URL_VIEW_COUNTS_SQL})
    WHERE window_start_ms >= epoch_ms(TIMESTAMP '1900-01-01') AND window_end_ms < epoch_ms(TIMESTAMP '10000-01-01'))
SELECT url, window_start_ms,
       'UrlViewCount{{url=''' || url || ''', count=' || views || ', windowStart=' || epoch_ms(window_start_ms)
       || '.0, windowEnd=' || epoch_ms(window_end_ms) || '.0}}' AS message
FROM printable"""


def top_urls_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two most viewed URLs in 10-second windows sliding every 5 seconds."""
    return jobs.windows.top_urls_per_window(
        Run.once(spark), views=PAGE_VIEWS.path(data_dir)
    )


TOP_URLS_PER_WINDOW_SQL = f"""
SELECT window_start_ms, window_end_ms,
       CAST(row_number() OVER (PARTITION BY window_start_ms ORDER BY views DESC, url) AS INTEGER) AS place, url, views
FROM ({URL_VIEW_COUNTS_SQL}) QUALIFY place <= 2"""


def top_urls_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the ``top_urls_per_window`` rankings as one text report per window."""
    return jobs.windows.top_urls_report(
        Run.once(spark), views=PAGE_VIEWS.path(data_dir)
    )


TOP_URLS_REPORT_SQL = f"""
SELECT window_start_ms, window_end_ms,
       string_agg('No. ' || place || ' url: ' || url || ' count: ' || views, chr(10) ORDER BY place) AS report
FROM ({TOP_URLS_PER_WINDOW_SQL}) GROUP BY ALL"""


def user_views_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per user in 10-second tumbling windows."""
    return jobs.windows.user_views_per_window(
        Run.once(spark), views=PAGE_VIEWS.path(data_dir)
    )


USER_VIEWS_PER_WINDOW_SQL = f"""
SELECT user_id, window_start_ms, window_end_ms, count(*) AS views
FROM {sql.assign_windows_sql(sql.USER_VIEWS, 10_000, 10_000)} GROUP BY ALL"""


def user_mean_time_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean event time of each user's views in 10-second tumbling windows."""
    return jobs.windows.user_mean_time_per_window(
        Run.once(spark), views=PAGE_VIEWS.path(data_dir)
    )


USER_MEAN_TIME_PER_WINDOW_SQL = f"""
SELECT user_id, window_start_ms, window_end_ms, CAST(sum(ts_ms) // count(*) AS BIGINT) AS mean_ts_ms
FROM {sql.assign_windows_sql(sql.USER_VIEWS, 10_000, 10_000)} GROUP BY ALL"""


def user_window_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10-second windows, sliding every 2 seconds, in which each user was active."""
    return jobs.windows.user_window_presence(
        Run.once(spark), views=PAGE_VIEWS.path(data_dir)
    )


USER_WINDOW_PRESENCE_SQL = f"""
SELECT user_id, window_start_ms, window_end_ms, window_end_ms - 1 AS last_instant_ms,
       count(DISTINCT user_id) AS visitors
FROM {sql.assign_windows_sql(sql.USER_VIEWS, 10_000, 2_000)} GROUP BY ALL"""


def tumbling_window_with_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per user in 10-hour tumbling windows with a 5-minute offset."""
    windows = Windows.tumbling(10 * HOUR_MS, offset_ms=5 * MINUTE_MS)
    return count_views_per_window(
        PAGE_VIEWS.table(spark, data_dir), windows, ["user_id"]
    )


TUMBLING_WINDOW_WITH_OFFSET_SQL = f"""
SELECT user_id, window_start_ms, window_end_ms, count(*) AS views
FROM {sql.assign_windows_sql(sql.USER_VIEWS, 36_000_000, 36_000_000, 300_000)} GROUP BY ALL"""


def sliding_window_with_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per user in 1-hour windows sliding every 10 minutes, with a 4-second offset."""
    windows = Windows(HOUR_MS, 10 * MINUTE_MS, offset_ms=4 * SECOND_MS)
    return count_views_per_window(
        PAGE_VIEWS.table(spark, data_dir), windows, ["user_id"]
    )


SLIDING_WINDOW_WITH_OFFSET_SQL = f"""
SELECT user_id, window_start_ms, window_end_ms, count(*) AS views
FROM {sql.assign_windows_sql(sql.USER_VIEWS, 3_600_000, 600_000, 4_000)} GROUP BY ALL"""


def hourly_site_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count site-wide views per hour."""
    return count_views_per_window(
        PAGE_VIEWS.table(spark, data_dir), Windows.tumbling(HOUR_MS)
    )


HOURLY_SITE_VIEWS_SQL = f"""
SELECT window_start_ms, window_end_ms, count(*) AS views
FROM {sql.assign_windows_sql("page_views", 3_600_000, 3_600_000)} GROUP BY ALL"""


def count_window_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and event-time bounds of each user's tumbling count windows of 10 views."""
    size = 10
    summaries = count_windows(
        number_views(PAGE_VIEWS.table(spark, data_dir)), size=size, slide=size
    )
    window_no = integer_divide(col("view_no"), size).alias("window_no")
    return summaries.select(
        "user_id", window_no, "first_seq", "last_seq", "min_ts_ms", "max_ts_ms"
    )


COUNT_WINDOW_TUMBLING_SQL = f"""
SELECT user_id, window_no, min(seq) AS first_seq, max(seq) AS last_seq,
       min(ts_ms) AS min_ts_ms, max(ts_ms) AS max_ts_ms
FROM (SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY seq) + 9) // 10 AS window_no
      FROM {sql.TIMED_USER_VIEWS})
GROUP BY ALL HAVING count(*) = 10"""


def count_window_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and event-time bounds of each user's last 10 views, sliding every 2 views."""
    summaries = count_windows(
        number_views(PAGE_VIEWS.table(spark, data_dir)), size=10, slide=2
    )
    return summaries.select(
        "user_id", "view_no", "views", "first_seq", "last_seq", "min_ts_ms", "max_ts_ms"
    )


COUNT_WINDOW_SLIDING_SQL = f"""
SELECT user_id, row_number() OVER last_ten AS view_no, count(*) OVER last_ten AS views,
       min(seq) OVER last_ten AS first_seq, seq AS last_seq,
       min(ts_ms) OVER last_ten AS min_ts_ms, max(ts_ms) OVER last_ten AS max_ts_ms
FROM {sql.TIMED_USER_VIEWS}
WINDOW last_ten AS (PARTITION BY user_id ORDER BY seq ROWS 9 PRECEDING)
QUALIFY view_no % 2 = 0"""
