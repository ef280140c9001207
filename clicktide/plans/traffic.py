"""Queries for exact and approximate traffic metrics."""

from pyspark.sql import DataFrame, SparkSession

from clicktide import jobs
from clicktide.operators import catalog, sketches
from clicktide.plans import sql
from clicktide.sources.feeds import MOBILE_LINES, PAGE_VIEWS, SITE_PAGES, WEB_LINES
from clicktide.streaming.runner import Run


def views_per_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute site-wide views per visitor over ten-second windows sliding every two seconds."""
    return jobs.traffic.views_per_visitor(
        Run.once(spark), views=PAGE_VIEWS.path(data_dir)
    )


VIEWS_PER_VISITOR_SQL = f"""
SELECT window_start_ms, window_end_ms, count(*) AS views, {sql.VISITOR_COUNT} AS visitors, views / visitors AS ratio
FROM {sql.assign_windows_sql("page_views", 10_000, 2_000)} GROUP BY window_start_ms, window_end_ms"""


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact site-wide unique visitor counts over ten-second windows sliding every two seconds."""
    return jobs.traffic.unique_visitors(
        Run.once(spark), views=PAGE_VIEWS.path(data_dir)
    )


UNIQUE_VISITORS_SQL = (
    f"SELECT window_start_ms, window_end_ms, visitors FROM ({VIEWS_PER_VISITOR_SQL})"
)


def section_traffic_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, unique visitors and views per visitor by site section and hour."""
    return catalog.section_traffic(
        PAGE_VIEWS.table(spark, data_dir), SITE_PAGES.table(spark, data_dir)
    )


SECTION_TRAFFIC_HOURLY_SQL = f"""
SELECT site_section, window_start_ms AS hour_start_ms, count(*) AS views, {sql.VISITOR_COUNT} AS visitors,
       views / visitors AS ratio
FROM {sql.assign_windows_sql("page_views", 3_600_000, 3_600_000)} LEFT JOIN site_pages ON page_path = string_split(url, '?')[1]
GROUP BY site_section, window_start_ms"""


def raw_feeds_hourly_top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed URLs per hour across both raw click feeds after deduplication."""
    return jobs.traffic.raw_feeds_hourly_top_urls(
        Run.once(spark),
        web=WEB_LINES.path(data_dir),
        mobile=MOBILE_LINES.path(data_dir),
    )


RAW_FEEDS_HOURLY_TOP_URLS_SQL = f"""
WITH clicks AS (SELECT DISTINCT user_id, url, ts_ms FROM {sql.parse_clicks_sql(sql.BOTH_CLICK_FEEDS)}),
     counts AS (SELECT window_start_ms AS hour_start_ms, url, count(*) AS views, count(DISTINCT user_id) AS visitors
                FROM {sql.assign_windows_sql("clicks", 3_600_000, 3_600_000)} GROUP BY ALL)
SELECT hour_start_ms,
       CAST(row_number() OVER (PARTITION BY hour_start_ms ORDER BY views DESC, url) AS INTEGER) AS place,
       url, views, visitors
FROM counts QUALIFY place <= 10"""


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate site-wide unique visitors over one-hour windows sliding every ten minutes."""
    return jobs.estimates.approx_unique_visitors(
        Run.once(spark), views=PAGE_VIEWS.path(data_dir)
    )


def approx_page_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall unique visitors per page from stored daily sketches."""
    run = Run.once(spark)
    jobs.estimates.page_reach_summaries(run, views=PAGE_VIEWS.path(data_dir))
    return jobs.estimates.approx_page_reach(spark, summaries_output=run.output.path)


def approx_heavy_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter URLs with an estimated share of at least 0.1% of all views."""
    return sketches.find_heavy_hitter_urls(
        PAGE_VIEWS.table(spark, data_dir), share=0.001, error=0.0002
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 arrival delay of views per hour."""
    return sketches.estimate_delay_quantiles(
        PAGE_VIEWS.table(spark, data_dir), percents=[50, 95, 99]
    )
