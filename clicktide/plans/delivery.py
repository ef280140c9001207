"""Queries that write views to a sink and read back the result."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from clicktide import jobs
from clicktide.plans import sql
from clicktide.sinks.documents import FolderIndex, with_decoded_member
from clicktide.sinks.relational import embedded_database_url
from clicktide.sources.feeds import PAGE_VIEWS
from clicktide.streaming.runner import Run

JDBC_URL_SETTING = "spark.clicktide.jdbc.url"
JDBC_PROPERTIES_SETTING = "spark.clicktide.jdbc.propertiesFile"


def rolling_file_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all views as text and return the archived lines."""
    return jobs.delivery.rolling_file_archive(
        Run.once(spark), views=PAGE_VIEWS.path(data_dir)
    )


ROLLING_FILE_ARCHIVE_SQL = rf"""
WITH printable AS MATERIALIZED (SELECT * FROM page_views WHERE {sql.IS_PRINTABLE})
SELECT {sql.VIEW_TEXT} AS line FROM printable WHERE NOT regexp_matches(concat(user_id, url), '[\r\n]')"""


def relational_view_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each view's user and URL into a new relational table and return its contents.

    Uses the database set by the ``JDBC_URL_SETTING`` session config, falling back to an embedded database.
    """
    return jobs.delivery.relational_view_load(
        Run.once(spark),
        views=PAGE_VIEWS.path(data_dir),
        url=spark.conf.get(JDBC_URL_SETTING, None) or embedded_database_url(spark),
        table=f"clicks_{uuid.uuid4().hex[:8]}",
        properties_file=spark.conf.get(JDBC_PROPERTIES_SETTING, None),
    )


RELATIONAL_VIEW_LOAD_SQL = "SELECT user_id, url FROM page_views"


def latest_url_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's most recently received URL into a key-value store and return its contents."""
    return jobs.delivery.latest_url_upsert(
        Run.once(spark), views=PAGE_VIEWS.path(data_dir)
    )


LATEST_URL_UPSERT_SQL = f"""
SELECT user_id, url FROM {sql.USER_VIEWS} WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1"""


def document_index_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index one JSON document per view, then read back and decode the documents."""
    run = Run.once(spark)
    jobs.delivery.document_index_load(
        run, views=PAGE_VIEWS.path(data_dir), hosts=run.output.path, index="clicks"
    )
    return with_decoded_member(FolderIndex(run.output / "clicks").read())


def buffered_batch_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the views delivered in full batches of ten."""
    return jobs.delivery.buffered_batch_delivery(
        Run.once(spark), views=PAGE_VIEWS.path(data_dir)
    )


BUFFERED_BATCH_DELIVERY_SQL = """
SELECT *
FROM (SELECT seq, (row_number() OVER (ORDER BY seq) + 9) // 10 AS batch_no, user_id, url, ts_ms FROM page_views)
QUALIFY count(*) OVER (PARTITION BY batch_no) = 10"""
