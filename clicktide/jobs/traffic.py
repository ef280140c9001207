"""Jobs that compute view counts and exact distinct visitor counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.event_time import Windows
from clicktide.jobs.registry import stream_job
from clicktide.operators import parsing, visitors
from clicktide.sinks.tables import KeyedTable
from clicktide.sources.feeds import PAGE_VIEWS
from clicktide.streaming.clicks import ClickFeed
from clicktide.streaming.memory import HistoryStore
from clicktide.streaming.rankings import StoredRanking
from clicktide.streaming.rollup import HourlyRollup
from clicktide.streaming.runner import MicroBatch, Run


class _UserPresenceTracker:
    """Tracks the windows in which each user has been seen."""

    def __init__(self, run: Run, windows: Windows):
        self._seen = HistoryStore(
            run.checkpoint / "presence", visitors.PRESENCE_SCHEMA, time="span_ms"
        )
        self._windows = windows

    def newcomers(self, views: DataFrame, batch: MicroBatch) -> DataFrame:
        """Store and return presence bitmaps for the (user, window) pairs not seen in earlier batches."""
        presence_df = batch.cache(visitors.build_presence_bitmaps(views, self._windows))
        existing_df = self._seen.lookup(
            presence_df, ["span_ms", "user_id"], before=batch.id
        )
        return self._seen.append(
            visitors.subtract_presence(presence_df, existing_df), batch.id
        )


@stream_job("size_ms", "slide_ms")
def views_per_visitor(
    run: Run, *, views: str, size_ms: int = 10_000, slide_ms: int = 2_000
) -> DataFrame:
    """Upsert site-wide views, exact distinct visitors and their ratio per sliding window into the traffic table."""
    windows = Windows(size_ms, slide_ms)
    presence = _UserPresenceTracker(run, windows)
    traffic = KeyedTable(
        run.output / "traffic",
        "window_start_ms bigint, window_end_ms bigint, views bigint, visitors bigint, ratio double",
        key=["window_start_ms"],
        time="window_start_ms",
    )

    def merge_counts(df: DataFrame) -> DataFrame:
        totals_df = df.groupBy("window_start_ms").agg(
            F.sum("views").alias("views"), F.sum("visitors").alias("visitors")
        )
        return visitors.with_views_per_visitor(windows.with_end(totals_df))

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.cache(batch.rows)
        traffic.merge(
            visitors.aggregate_window_traffic(
                batch_df, presence.newcomers(batch_df, batch), windows
            ),
            batch.id,
            merge_counts,
        )

    run.consume(run.stream(PAGE_VIEWS, views).select("user_id", "ts_ms"), process_batch)
    return traffic.read()


@stream_job("size_ms", "slide_ms")
def unique_visitors(
    run: Run, *, views: str, size_ms: int = 10_000, slide_ms: int = 2_000
) -> DataFrame:
    """Upsert the exact site-wide distinct visitor count per sliding window into the traffic table."""
    windows = Windows(size_ms, slide_ms)
    presence = _UserPresenceTracker(run, windows)
    traffic = KeyedTable(
        run.output / "traffic",
        "window_start_ms bigint, window_end_ms bigint, visitors bigint",
        key=["window_start_ms", "window_end_ms"],
        time="window_start_ms",
    )

    def process_batch(batch: MicroBatch) -> None:
        new_presence_df = presence.newcomers(batch.rows, batch)
        traffic.accumulate(
            windows.with_end(visitors.count_window_visitors(new_presence_df, windows)),
            batch.id,
        )

    run.consume(run.stream(PAGE_VIEWS, views).select("user_id", "ts_ms"), process_batch)
    return traffic.read()


@stream_job()
def incremental_url_rollup(run: Run, *, loads: str) -> DataFrame:
    """Incrementally merge new page view files from a directory into the hourly_urls table.

    The checkpoint tracks which files have been processed. Rows redelivered in another file, in the same run or a
    later one, are deduplicated by ``seq``.
    """
    processed_seqs = HistoryStore(run.checkpoint / "applied", "seq bigint", time="seq")
    rollup = HourlyRollup(run)

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.cache(batch.rows.distinct())
        overlap_df = processed_seqs.around(
            processed_seqs.append(batch_df, batch.id), before=batch.id
        )
        rollup.add(
            (
                batch_df
                if overlap_df.isEmpty()
                else batch_df.join(overlap_df, "seq", "left_anti")
            ),
            batch,
        )

    run.consume(run.stream(PAGE_VIEWS, loads).drop("received_at"), process_batch)
    return rollup.table.read()


@stream_job("places")
def raw_feeds_hourly_top_urls(
    run: Run, *, web: str, mobile: str, places: int = 10
) -> DataFrame:
    """Parse, union and deduplicate both raw click feeds, then write each hour's top URLs to the rankings table."""
    feed = ClickFeed.merged(run, web=web, mobile=mobile)
    dedup_store = HistoryStore(
        run.checkpoint / "views",
        "user_id string, url string, ts_ms bigint",
        time="ts_ms",
    )
    rollup = HourlyRollup(run)
    rankings = StoredRanking(
        run.output / "rankings",
        "hour_start_ms bigint, place int, url string, views bigint, visitors bigint",
        per="hour_start_ms",
        places=places,
    )

    def process_batch(batch: MicroBatch) -> None:
        distinct_views_df = feed.views(batch).select(*parsing.VIEW_FIELDS).distinct()
        new_views_df = dedup_store.admit(
            distinct_views_df, batch.id, parsing.VIEW_FIELDS
        )
        rankings.revise(rollup.add(new_views_df, batch), batch.id)

    run.consume(feed.stream, process_batch)
    return rankings.table.read()
