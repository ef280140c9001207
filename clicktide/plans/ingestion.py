"""Queries that clean, merge, split and enrich the raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from clicktide import jobs
from clicktide.plans import sql
from clicktide.sources.feeds import MOBILE_LINES, PAGE_VIEWS, SITE_PAGES, WEB_LINES
from clicktide.streaming.runner import Run


def ingest_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid web feed lines into typed view records."""
    return jobs.ingestion.ingest_click_lines(
        Run.once(spark), lines=WEB_LINES.path(data_dir)
    )


INGEST_CLICK_LINES_SQL = f"SELECT seq, user_id, url, ts_ms FROM {sql.parse_clicks_sql('web_lines')} WHERE ts_ms IS NOT NULL"


def union_click_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the web and mobile feeds and parse valid lines into typed view records."""
    return jobs.ingestion.union_click_feeds(
        Run.once(spark),
        web=WEB_LINES.path(data_dir),
        mobile=MOBILE_LINES.path(data_dir),
    )


UNION_CLICK_FEEDS_SQL = f"""
SELECT feed, seq, user_id, url, ts_ms FROM {sql.parse_clicks_sql(sql.BOTH_CLICK_FEEDS)} WHERE ts_ms IS NOT NULL"""


def rejected_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed lines from both click feeds with their rejection reasons."""
    return jobs.ingestion.rejected_click_lines(
        Run.once(spark),
        web=WEB_LINES.path(data_dir),
        mobile=MOBILE_LINES.path(data_dir),
    )


REJECTED_CLICK_LINES_SQL = f"""
SELECT feed, seq, line,
       CASE WHEN line IS NULL THEN 'null_line' WHEN len(fields) < 3 THEN 'too_few_fields' ELSE 'bad_time' END AS reason
FROM {sql.parse_clicks_sql(sql.BOTH_CLICK_FEEDS)} WHERE ts_ms IS NULL"""


def deduplicate_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate views by user, URL and event time, keeping the first to arrive."""
    return jobs.ingestion.deduplicate_views(
        Run.once(spark), views=PAGE_VIEWS.path(data_dir)
    )


DEDUPLICATE_VIEWS_SQL = (
    "SELECT min(seq) AS seq, user_id, url, ts_ms FROM page_views GROUP BY ALL"
)


def catalog_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each view's page and site section in the page catalog."""
    enriched_views = jobs.ingestion.catalog_lookup(
        Run.once(spark),
        views=PAGE_VIEWS.path(data_dir),
        pages=SITE_PAGES.path(data_dir),
    )
    return enriched_views.select("seq", "page_path", "listed", "site_section")


CATALOG_LOOKUP_SQL = """
SELECT seq, string_split(url, '?')[1] AS page_path, pages.page_path IS NOT NULL AS listed, site_section
FROM page_views LEFT JOIN site_pages AS pages ON pages.page_path = string_split(url, '?')[1]"""


def split_views_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route views to the main output or one of two service account side outputs, and return their union."""
    return jobs.ingestion.split_views_by_account(
        Run.once(spark), views=PAGE_VIEWS.path(data_dir)
    )


SPLIT_VIEWS_BY_ACCOUNT_SQL = """
SELECT CASE WHEN user_id IN ('probe', 'guest') THEN user_id ELSE 'main' END AS output_name, user_id, url,
       CASE WHEN user_id IS DISTINCT FROM 'guest' THEN ts_ms END AS ts_ms
FROM page_views"""
