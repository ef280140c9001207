"""Jobs that maintain per-user state and aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clicktide.functions.event_time import HOUR_MS
from clicktide.jobs.registry import batch_job, stream_job
from clicktide.operators import count_windows, ordered, users
from clicktide.sinks.tables import AppendTable, KeyedTable, read_table
from clicktide.sources.feeds import PAGE_VIEWS, VIEW_SCHEMA
from clicktide.streaming.arrival import ArrivalTracker
from clicktide.streaming.changelog import log_running_count
from clicktide.streaming.runner import MicroBatch, Run, upsert_batch


@stream_job()
def views_per_user(run: Run, *, views: str) -> DataFrame:
    """Upsert each user's view count into the totals table."""
    return run.upsert_to(
        "totals", users.count_views_per_user(run.stream(PAGE_VIEWS, views)), ["user_id"]
    )


@stream_job(by_arrival=True)
def views_per_user_changelog(run: Run, *, views: str) -> DataFrame:
    """Append every view to the changelog table with its user's running view count."""
    stream = users.filter_user_views(run.stream(PAGE_VIEWS, views)).select(
        "seq", "user_id"
    )
    return log_running_count(run, stream, key="user_id", order=["seq"], name="views")


@stream_job()
def most_active_user(run: Run, *, views: str) -> DataFrame:
    """Upsert the user with the most views into the leader table. Ties go to the last user to reach that count."""
    schema = "user_id string, views bigint, seq bigint"
    standings = KeyedTable(run.output / "standings", schema, key=["user_id"])
    leader = KeyedTable(run.output / "leader", f"place int, {schema}", key=["place"])

    def process_batch(batch: MicroBatch) -> None:
        # Totals never decrease, so the only candidates are the current leader and the users in this batch.
        leader.merge(
            upsert_batch(standings, batch).withColumn("place", lit(1)),
            batch.id,
            users.leader,
        )

    run.consume(
        users.compute_leaderboard(run.stream(PAGE_VIEWS, views)),
        process_batch,
        output_mode="update",
    )
    return leader.read().select("user_id", "views")


@stream_job()
def max_time_per_user(run: Run, *, views: str) -> DataFrame:
    """Upsert each user's first received URL and maximum event time into the max_times table."""
    return run.upsert_to(
        "max_times",
        users.get_max_event_times(run.stream(PAGE_VIEWS, views)),
        ["user_id"],
    )


@stream_job()
def latest_view_per_user(run: Run, *, views: str) -> DataFrame:
    """Upsert each user's latest view by event time into the latest_views table."""
    return run.upsert_to(
        "latest_views", users.latest_views(run.stream(PAGE_VIEWS, views)), ["user_id"]
    )


@stream_job("size", "slide", by_arrival=True)
def user_count_windows(
    run: Run, *, views: str, size: int = 10, slide: int = 10
) -> DataFrame:
    """Append a summary of a user's last ``size`` views to the count_windows table every ``slide`` views."""
    summaries = AppendTable(run.output / "count_windows", count_windows.SUMMARY_SCHEMA)
    view_buffer = KeyedTable(
        run.checkpoint / "last_views", count_windows.NUMBERED_SCHEMA, key=["user_id"]
    )
    arrivals = ArrivalTracker(run)

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.cache(batch.rows)
        before, _ = arrivals.advance(batch_df, batch.id)
        buffered_df = (
            batch.cache(view_buffer.lookup(batch_df, before=batch.id))
            if before.rows
            else None
        )
        numbered_df = batch.cache(count_windows.number_views(batch_df, buffered_df))
        windows_df = count_windows.count_windows(numbered_df, size=size, slide=slide)
        summaries.append(before.newer(windows_df, "last_seq"), batch.id)
        view_buffer.upsert(count_windows.get_latest_views(numbered_df, size), batch.id)

    run.consume(
        users.filter_timed_user_views(run.stream(PAGE_VIEWS, views)).select(
            "seq", "user_id", "ts_ms"
        ),
        process_batch,
    )
    return summaries.read()


@stream_job()
def mean_time_every_fifth_view(run: Run, *, views: str, every: int = 5) -> DataFrame:
    """Every N views (five by default), report a user's mean event time over all their views and over the last N."""
    reports_df = user_count_windows(run, views=views, size=every, slide=every)
    return reports_df.select(
        "user_id",
        "view_no",
        col("last_seq").alias("seq"),
        "mean_ts_ms",
        "recent_mean_ts_ms",
    )


@stream_job(by_arrival=True)
def user_state_summary(run: Run, *, views: str) -> DataFrame:
    """Upsert each user's profile into the profiles table and append all their views to the history table."""
    history = AppendTable(run.output / "history", f"{VIEW_SCHEMA}, site_views bigint")
    profiles = KeyedTable(
        run.output / "profiles", users.PROFILE_SCHEMA, key=["user_id"]
    )
    arrivals = ArrivalTracker(run)

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.cache(batch.rows)
        before, after = arrivals.advance(batch_df, batch.id)
        numbered_df = ordered.running(
            batch_df,
            order=["seq"],
            row_count=after.rows - before.rows,
            row_no=ordered.count(),
        )
        new_views_df = history.append(
            numbered_df.withColumn("site_views", col("row_no") + before.rows), batch.id
        )
        profiles.merge(
            users.combine_profiles(users.to_single_view_profiles(new_views_df)),
            batch.id,
            users.combine_profiles,
        )

    run.consume(
        users.filter_user_views(run.stream(PAGE_VIEWS, views)).drop("received_at"),
        process_batch,
    )
    return profiles.read()


@batch_job
def user_history(
    spark: SparkSession, *, summary_output: str, user_id: str
) -> DataFrame:
    """Return one user's views in arrival order, from the output directory of user_state_summary."""
    history_df = read_table(spark, f"{summary_output}/history")
    return history_df.filter(col("user_id") == user_id).orderBy("seq")


@stream_job("ttl_ms", by_arrival=True)
def previous_view_with_expiry(
    run: Run, *, views: str, ttl_ms: int = HOUR_MS
) -> DataFrame:
    """For each view, look up the user's previous view, subject to a TTL, and append the result to the lookups table."""
    lookups = AppendTable(
        run.output / "lookups",
        "seq bigint, user_id string, memory string, previous_seq bigint, previous_url string",
    )
    stream = users.filter_user_views(run.stream(PAGE_VIEWS, views)).drop("ts_ms")
    last_view_state = KeyedTable(
        run.checkpoint / "last_views", stream.schema, key=["user_id"]
    )
    arrivals = ArrivalTracker(run)

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.cache(batch.rows)
        before, _ = arrivals.advance(batch_df, batch.id)
        state_df = batch.cache(last_view_state.lookup(batch_df, before=batch.id))
        lookups.append(
            before.newer(
                users.lookup_previous_views(
                    batch_df.unionByName(state_df), ttl_ms=ttl_ms
                )
            ),
            batch.id,
        )
        last_view_state.upsert(users.get_last_received_views(batch_df), batch.id)

    run.consume(stream, process_batch)
    return lookups.read()
