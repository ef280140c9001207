"""Jobs that shard and export data for downstream consumers."""

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

from clicktide.functions.event_time import MINUTE_MS, Windows
from clicktide.jobs.registry import batch_job
from clicktide.operators import sharding
from clicktide.operators.windows import count_views_per_window
from clicktide.sinks.files import export_csv, write_shards
from clicktide.sources.feeds import MOBILE_LINES, PAGE_VIEWS, WEB_LINES
from clicktide.storage import Location


@batch_job
def shard_by_rule(
    spark: SparkSession,
    *,
    views: str,
    output: str,
    shards: int = 2,
    key: str = "seq",
    rule: Callable[[Column, int], Column] = sharding.remainder,
) -> None:
    """Shard views by applying a partitioning function to a SQL key expression. Defaults to seq modulo 2."""
    write_shards(
        sharding.by_rule(
            PAGE_VIEWS.read(spark, views), shards, key=expr(key), rule=rule
        ),
        output,
    )


@batch_job
def shard_by_user(
    spark: SparkSession, *, views: str, output: str, shards: int = 4
) -> None:
    """Shard views by user ID so that all of a user's views are written to the same shard."""
    write_shards(
        sharding.shard_by_key(PAGE_VIEWS.read(spark, views), shards, key="user_id"),
        output,
    )


@batch_job
def shard_at_random(
    spark: SparkSession, *, views: str, output: str, shards: int = 4, seed: int = 0
) -> None:
    """Shard views randomly to avoid skew from high-volume users."""
    write_shards(
        sharding.shard_randomly(PAGE_VIEWS.read(spark, views), shards, seed=seed),
        output,
    )


@batch_job
def shard_evenly(
    spark: SparkSession, *, views: str, output: str, shards: int = 4
) -> None:
    """Write views round-robin to evenly sized shards."""
    write_shards(
        sharding.shard_round_robin(PAGE_VIEWS.read(spark, views), shards), output
    )


@batch_job
def shard_within_feed(
    spark: SparkSession, *, web: str, mobile: str, output: str, shards_per_feed: int = 2
) -> None:
    """Distribute web lines evenly across the first shards and mobile lines across the rest."""
    feeds = {
        "web": WEB_LINES.read(spark, web),
        "mobile": MOBILE_LINES.read(spark, mobile),
    }
    write_shards(sharding.shard_within_feeds(shards_per_feed, **feeds), output)


@batch_job
def single_file_export(
    spark: SparkSession, *, views: str, output: str, period_ms: int = MINUTE_MS
) -> None:
    """Export site-wide view counts (per minute by default) to one sorted CSV file, overwriting any previous export."""
    counts_df = count_views_per_window(
        PAGE_VIEWS.read(spark, views), Windows.tumbling(period_ms)
    )
    export_csv(
        counts_df.select("window_start_ms", "views"),
        Location(spark, output),
        order=["window_start_ms"],
    )
