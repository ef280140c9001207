"""Queries for per-user aggregates and state."""

from pyspark.sql import DataFrame, SparkSession

from clicktide import jobs
from clicktide.operators import users
from clicktide.plans import sql
from clicktide.sources.feeds import PAGE_VIEWS
from clicktide.streaming.runner import Run


def views_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per user."""
    return jobs.users.views_per_user(Run.once(spark), views=PAGE_VIEWS.path(data_dir))


VIEWS_PER_USER_SQL = (
    f"SELECT user_id, count(*) AS views FROM {sql.USER_VIEWS} GROUP BY user_id"
)


def views_per_user_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the user's running view count after each view."""
    return users.view_count_changelog(PAGE_VIEWS.table(spark, data_dir))


VIEWS_PER_USER_CHANGELOG_SQL = f"""
SELECT seq, user_id, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS views FROM {sql.USER_VIEWS}"""


def most_active_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user with the most views."""
    return jobs.users.most_active_user(Run.once(spark), views=PAGE_VIEWS.path(data_dir))


MOST_ACTIVE_USER_SQL = (
    f"{VIEWS_PER_USER_SQL} ORDER BY views DESC, max(seq) DESC LIMIT 1"
)


def most_active_user_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the user with the highest running view count after each view."""
    return users.leader_changelog(PAGE_VIEWS.table(spark, data_dir))


MOST_ACTIVE_USER_CHANGELOG_SQL = f"""
SELECT seq,
       last_value(CASE WHEN views = leader_views THEN user_id END IGNORE NULLS) OVER (ORDER BY seq) AS leader_id,
       leader_views
FROM (SELECT *, max(views) OVER (ORDER BY seq) AS leader_views FROM ({VIEWS_PER_USER_CHANGELOG_SQL}))"""


def max_time_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first received URL and maximum event time."""
    return jobs.users.max_time_per_user(
        Run.once(spark), views=PAGE_VIEWS.path(data_dir)
    )


MAX_TIME_PER_USER_SQL = f"""
SELECT user_id, first(url ORDER BY seq) AS first_url, max(ts_ms) AS max_ts_ms
FROM {sql.TIMED_USER_VIEWS} GROUP BY user_id"""


def max_time_per_user_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the user's first received URL and running maximum event time after each view."""
    return users.max_event_time_changelog(PAGE_VIEWS.table(spark, data_dir))


MAX_TIME_PER_USER_CHANGELOG_SQL = f"""
SELECT seq, user_id, first_value(url) OVER so_far AS first_url, max(ts_ms) OVER so_far AS max_ts_ms
FROM {sql.TIMED_USER_VIEWS} WINDOW so_far AS (PARTITION BY user_id ORDER BY seq)"""


def latest_view_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest view by event time."""
    return jobs.users.latest_view_per_user(
        Run.once(spark), views=PAGE_VIEWS.path(data_dir)
    )


LATEST_VIEW_PER_USER_SQL = f"""
SELECT user_id, seq, url, ts_ms FROM {sql.TIMED_USER_VIEWS}
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts_ms DESC, seq) = 1"""


def latest_view_per_user_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the user's latest view by event time after each view."""
    return users.latest_view_changelog(PAGE_VIEWS.table(spark, data_dir))


LATEST_VIEW_PER_USER_CHANGELOG_SQL = f"""
WITH firsts AS (SELECT * FROM {sql.TIMED_USER_VIEWS}
                QUALIFY row_number() OVER (PARTITION BY user_id, ts_ms ORDER BY seq) = 1)
SELECT steps.seq, steps.user_id, firsts.seq AS latest_seq, firsts.url, firsts.ts_ms
FROM ({MAX_TIME_PER_USER_CHANGELOG_SQL}) AS steps
JOIN firsts ON firsts.user_id = steps.user_id AND firsts.ts_ms = steps.max_ts_ms"""


def mean_time_every_fifth_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """On every fifth view per user, emit the cumulative mean event time and the mean over the last five views."""
    return jobs.users.mean_time_every_fifth_view(
        Run.once(spark), views=PAGE_VIEWS.path(data_dir)
    )


MEAN_TIME_EVERY_FIFTH_VIEW_SQL = f"""
SELECT user_id, row_number() OVER so_far AS view_no, seq,
       CAST(sum(ts_ms) OVER so_far // count(*) OVER so_far AS BIGINT) AS mean_ts_ms,
       CAST(sum(ts_ms) OVER (so_far ROWS 4 PRECEDING) // 5 AS BIGINT) AS recent_mean_ts_ms
FROM {sql.TIMED_USER_VIEWS} WINDOW so_far AS (PARTITION BY user_id ORDER BY seq)
QUALIFY view_no % 5 = 0"""


def user_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's view count, first URL, last view and the site-wide view count as of that view."""
    return jobs.users.user_state_summary(
        Run.once(spark), views=PAGE_VIEWS.path(data_dir)
    )


USER_STATE_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS views, first(url ORDER BY seq) AS first_url, last(url ORDER BY seq) AS last_url,
       last(ts_ms ORDER BY seq) AS last_ts_ms, max(row_no) AS site_views
FROM (SELECT *, row_number() OVER (ORDER BY seq) AS row_no FROM {sql.USER_VIEWS}) GROUP BY user_id"""


def previous_view_with_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each view, look up the user's previous view in state with a one-hour TTL."""
    return jobs.users.previous_view_with_expiry(
        Run.once(spark), views=PAGE_VIEWS.path(data_dir)
    )


PREVIOUS_VIEW_WITH_EXPIRY_SQL = f"""
SELECT seq, user_id,
       CASE WHEN last_seq IS NULL THEN 'none'
            WHEN epoch_us(received_at) - last_received_us >= 3600000000 THEN 'expired' ELSE 'live' END AS memory,
       CASE WHEN memory = 'live' THEN last_seq END AS previous_seq,
       CASE WHEN memory = 'live' THEN last_url END AS previous_url
FROM (SELECT *, lag(seq) OVER own AS last_seq, lag(url) OVER own AS last_url,
             lag(epoch_us(received_at)) OVER own AS last_received_us
      FROM {sql.USER_VIEWS} WINDOW own AS (PARTITION BY user_id ORDER BY seq))"""
