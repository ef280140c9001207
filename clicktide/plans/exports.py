"""Queries that export data as shards or a single file and read the output back."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clicktide import jobs
from clicktide.plans import sql
from clicktide.sinks.files import read_export, read_shards
from clicktide.sources.feeds import MOBILE_LINES, PAGE_VIEWS, VIEW_SCHEMA, WEB_LINES
from clicktide.storage import create_scratch_folder


def _sharded_views(
    spark: SparkSession, data_dir: str, shard: Callable[..., None]
) -> DataFrame:
    output_path = (create_scratch_folder(spark) / "shards").path
    shard(spark, views=PAGE_VIEWS.path(data_dir), output=output_path)
    return read_shards(spark, output_path, VIEW_SCHEMA).select(
        "seq", "shard", "user_id", "url", "ts_ms"
    )


def shard_by_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition views into two shards by the parity of ``seq``."""
    return _sharded_views(spark, data_dir, jobs.exports.shard_by_rule)


SHARD_BY_PARITY_SQL = "SELECT seq, CAST(abs(seq % 2) AS INTEGER) AS shard, user_id, url, ts_ms FROM page_views"


def shard_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition views into four shards, keeping each user's views in the same shard."""
    return _sharded_views(spark, data_dir, jobs.exports.shard_by_user)


def shard_at_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute views randomly across four shards."""
    return _sharded_views(spark, data_dir, jobs.exports.shard_at_random)


def shard_evenly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute views evenly across four shards."""
    return _sharded_views(spark, data_dir, jobs.exports.shard_evenly)


def shard_within_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition web lines into shards 0 and 1, and mobile lines into shards 2 and 3."""
    output_path = (create_scratch_folder(spark) / "shards").path
    web_path = WEB_LINES.path(data_dir)
    mobile_path = MOBILE_LINES.path(data_dir)
    jobs.exports.shard_within_feed(
        spark, web=web_path, mobile=mobile_path, output=output_path
    )
    return read_shards(
        spark, output_path, "feed string, seq bigint, line string"
    ).select("feed", "seq", "shard", "line")


def single_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export site-wide view counts per minute to a single CSV file and return its rows."""
    output_file = create_scratch_folder(spark) / "views_per_minute.csv"
    jobs.exports.single_file_export(
        spark, views=PAGE_VIEWS.path(data_dir), output=output_file.path
    )
    return read_export(output_file, "minute_start_ms bigint, views bigint")


SINGLE_FILE_EXPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY window_start_ms) AS line_no, window_start_ms AS minute_start_ms, count(*) AS views
FROM {sql.assign_windows_sql("page_views", 60_000, 60_000)} GROUP BY window_start_ms"""
