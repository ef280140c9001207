"""Per-user aggregates and state.

The plain aggregates support both batch and streaming input. The ``*_changelog`` variants return the
running value after each view, in arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
)

from clicktide.operators import ordered
from clicktide.storage import materialize

PROFILE_SCHEMA = "user_id string, views bigint, first_url string, last_url string, last_ts_ms bigint, site_views bigint"


def filter_user_views(views: DataFrame) -> DataFrame:
    """Return views with a non-null user ID."""
    return views.filter(col("user_id").isNotNull())


def filter_timed_user_views(views: DataFrame) -> DataFrame:
    """Return views with a non-null user ID and event time."""
    return filter_user_views(views).filter(col("ts_ms").isNotNull())


def count_views_per_user(views: DataFrame) -> DataFrame:
    """Count views per user."""
    return filter_user_views(views).groupBy("user_id").agg(count("*").alias("views"))


def view_count_changelog(views: DataFrame) -> DataFrame:
    """Return the user's running view count after each view."""
    user_views = filter_user_views(views).select("seq", "user_id")
    return ordered.running(
        user_views, keys=["user_id"], order=["seq"], views=ordered.count()
    )


def compute_leaderboard(views: DataFrame) -> DataFrame:
    """Return each user's view count and the ``seq`` at which they reached it."""
    return (
        filter_user_views(views)
        .groupBy("user_id")
        .agg(count("*").alias("views"), F.max("seq").alias("seq"))
    )


def leader(candidates: DataFrame) -> DataFrame:
    """Return the leaderboard row with the most views, breaking ties by highest ``seq``."""
    return candidates.orderBy(desc("views"), desc("seq")).limit(1)


def leader_changelog(views: DataFrame) -> DataFrame:
    """Return the current leader after each view."""
    running_counts = materialize(view_count_changelog(views))
    leaders = ordered.running(
        running_counts,
        order=["seq"],
        best=ordered.running_max(struct("views", "seq", "user_id")),
    )
    return leaders.select(
        "seq",
        col("best.user_id").alias("leader_id"),
        col("best.views").alias("leader_views"),
    )


def get_max_event_times(views: DataFrame) -> DataFrame:
    """Return each user's first received URL and maximum event time."""
    return (
        filter_timed_user_views(views)
        .groupBy("user_id")
        .agg(min_by("url", "seq").alias("first_url"), F.max("ts_ms").alias("max_ts_ms"))
    )


def max_event_time_changelog(views: DataFrame) -> DataFrame:
    """Return the user's ``get_max_event_times`` row after each view."""
    running_df = ordered.running(
        filter_timed_user_views(views),
        keys=["user_id"],
        order=["seq"],
        opening=ordered.first(struct("url")),
        max_ts_ms=ordered.running_max(col("ts_ms")),
    )
    return running_df.select(
        "seq", "user_id", col("opening.url").alias("first_url"), "max_ts_ms"
    )


def _recency_key() -> Column:
    """Build a struct whose maximum is the latest view by event time, breaking ties by earliest arrival."""
    return struct("ts_ms", ordered.descending("seq").alias("precedence"), "seq", "url")


def latest_views(views: DataFrame) -> DataFrame:
    """Return each user's latest view by event time."""
    latest = (
        filter_timed_user_views(views)
        .groupBy("user_id")
        .agg(F.max(_recency_key()).alias("latest"))
    )
    return latest.select("user_id", "latest.seq", "latest.url", "latest.ts_ms")


def latest_view_changelog(views: DataFrame) -> DataFrame:
    """Return the user's ``latest_views`` row after each view."""
    running_df = ordered.running(
        filter_timed_user_views(views),
        keys=["user_id"],
        order=["seq"],
        latest=ordered.running_max(_recency_key()),
    )
    return running_df.select(
        "seq",
        "user_id",
        col("latest.seq").alias("latest_seq"),
        "latest.url",
        "latest.ts_ms",
    )


def get_last_received_urls(views: DataFrame) -> DataFrame:
    """Return each user's most recently received URL, ignoring nulls."""
    with_url = filter_user_views(views).filter(col("url").isNotNull())
    return with_url.groupBy("user_id").agg(max_by("url", "seq").alias("url"))


def to_single_view_profiles(numbered_views: DataFrame) -> DataFrame:
    """Convert each view to a single-view user profile. ``site_views`` is its row number in the whole feed."""
    return numbered_views.select(
        "user_id",
        lit(1).cast("bigint").alias("views"),
        col("url").alias("first_url"),
        col("url").alias("last_url"),
        col("ts_ms").alias("last_ts_ms"),
        "site_views",
    )


def combine_profiles(profiles: DataFrame) -> DataFrame:
    """Merge partial profiles from non-overlapping ranges of the feed into one profile per user."""
    return profiles.groupBy("user_id").agg(
        F.sum("views").alias("views"),
        min_by("first_url", "site_views").alias("first_url"),
        max_by("last_url", "site_views").alias("last_url"),
        max_by("last_ts_ms", "site_views").alias("last_ts_ms"),
        F.max("site_views").alias("site_views"),
    )


def get_last_received_views(views: DataFrame) -> DataFrame:
    """Return each user's last view in arrival order, which is the only state ``lookup_previous_views`` needs."""
    last_views = (
        filter_user_views(views)
        .groupBy("user_id")
        .agg(max_by(struct("seq", "received_at", "url"), "seq").alias("v"))
    )
    return last_views.select("user_id", "v.*")


def lookup_previous_views(views: DataFrame, *, ttl_ms: int) -> DataFrame:
    """Look up the user's previous view for each view, with a state TTL based on the collector's ``received_at``.

    ``memory`` is ``none`` for a user's first view, ``expired`` after ``ttl_ms`` or more, and ``live`` otherwise.
    """
    state = struct("seq", "url", unix_micros("received_at").alias("received_us"))
    with_previous = ordered.running(
        filter_user_views(views),
        keys=["user_id"],
        order=["seq"],
        last=ordered.previous_non_null(state),
    )
    within_ttl = unix_micros("received_at") - col("last.received_us") < ttl_ms * 1000
    return with_previous.select(
        "seq",
        "user_id",
        when(col("last").isNull(), "none")
        .when(within_ttl, "live")
        .otherwise("expired")
        .alias("memory"),
        when(within_ttl, col("last.seq")).alias("previous_seq"),
        when(within_ttl, col("last.url")).alias("previous_url"),
    )
