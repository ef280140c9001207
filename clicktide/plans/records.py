"""Queries that apply row-level transformations to page views."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators import records
from clicktide.plans import sql
from clicktide.sources.feeds import ANONYMOUS_USER, MONITOR_USER, PAGE_VIEWS


def extract_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the user ID of each view."""
    return records.user_ids(PAGE_VIEWS.table(spark, data_dir))


EXTRACT_USER_IDS_SQL = "SELECT user_id FROM page_views"


def filter_views_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter views to the two service accounts and users whose ID starts with ``J``."""
    return records.select_users(
        PAGE_VIEWS.table(spark, data_dir),
        prefix="J",
        names=[MONITOR_USER, ANONYMOUS_USER],
    )


FILTER_VIEWS_BY_USER_SQL = """
SELECT 'prefix' AS filter_name, seq, user_id, url, ts_ms FROM page_views WHERE starts_with(user_id, 'J')
UNION ALL
SELECT user_id, seq, user_id, url, ts_ms FROM page_views WHERE user_id IN ('probe', 'guest')"""


def unpivot_view_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each view's user ID, URL and timestamp into three text rows."""
    return records.unpivot_fields(PAGE_VIEWS.table(spark, data_dir))


UNPIVOT_VIEW_FIELDS_SQL = """
SELECT seq, 1 AS field_no, user_id AS field_text FROM page_views
UNION ALL SELECT seq, 2, url FROM page_views
UNION ALL SELECT seq, 3, CAST(ts_ms AS VARCHAR) FROM page_views"""


def conditional_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one text row per monitoring account view and three per anonymous view."""
    return records.fan_out(
        PAGE_VIEWS.table(spark, data_dir),
        brief_user=MONITOR_USER,
        full_user=ANONYMOUS_USER,
    )


CONDITIONAL_FAN_OUT_SQL = """
SELECT seq, 1 AS field_no, user_id AS field_text FROM page_views WHERE user_id IN ('probe', 'guest')
UNION ALL SELECT seq, 2, url FROM page_views WHERE user_id = 'guest'
UNION ALL SELECT seq, 3, CAST(ts_ms AS VARCHAR) FROM page_views WHERE user_id = 'guest'"""


def view_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format views as log messages, adding a notice for each monitoring account view."""
    return records.log_messages(
        PAGE_VIEWS.table(spark, data_dir), watched_user=MONITOR_USER
    )


VIEW_MESSAGES_SQL = f"""
WITH printable AS MATERIALIZED (SELECT * FROM page_views WHERE {sql.IS_PRINTABLE})
SELECT seq, 'record' AS kind, {sql.VIEW_TEXT} AS message FROM printable
UNION ALL
SELECT seq, 'notice', 'probe clicks ' || coalesce(url, 'null') FROM printable WHERE user_id = 'probe'"""


class _UserReader:
    """A connection-like resource that reads a view's user ID and raises if read after closing."""

    def __init__(self) -> None:
        self.is_open = True

    def read(self, view: dict) -> dict:
        if not self.is_open:
            raise RuntimeError("the reader is closed")
        return {"seq": view["seq"], "mapped": view["user_id"]}

    def close(self) -> None:
        self.is_open = False


def map_with_setup_and_teardown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each view to its user ID using a resource that is opened and closed per task."""
    return records.map_with_resource(
        PAGE_VIEWS.table(spark, data_dir).select("seq", "user_id"),
        setup=_UserReader,
        mapping=_UserReader.read,
        teardown=_UserReader.close,
        schema="seq bigint, mapped string",
    )


MAP_WITH_SETUP_AND_TEARDOWN_SQL = "SELECT seq, user_id AS mapped FROM page_views"
