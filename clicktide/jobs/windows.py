"""Jobs that maintain windowed aggregates. Late views update the windows they belong to.

For jobs that accept ``max_lateness_ms``, setting it bounds the state: windows older than that threshold are
evicted. Views for evicted windows, and views with future timestamps, are routed to the set_aside table.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col

from clicktide.functions.event_time import HOUR_MS, Windows, saturating_add
from clicktide.functions.numeric import integer_divide
from clicktide.jobs.registry import stream_job
from clicktide.operators import ranking, sessions, users
from clicktide.operators.lateness import URL_COUNT_SCHEMA
from clicktide.operators.skew import Salting
from clicktide.operators.windows import (
    apply_per_window,
    count_users,
    count_views,
    mean_time,
    has_high_overlap,
    count_views_per_window,
)
from clicktide.sinks.tables import KeyedTable, any_of, get_covering_time_ranges
from clicktide.sources.feeds import PAGE_VIEWS, VIEW_SCHEMA
from clicktide.streaming import bounded
from clicktide.streaming.memory import HistoryStore
from clicktide.streaming.rankings import StoredRanking
from clicktide.streaming.runner import MicroBatch, Run, upsert_batch

RANKING_SCHEMA = (
    "window_start_ms bigint, window_end_ms bigint, place int, url string, views bigint"
)


class _WindowUpdates:
    """Emits the updated ``views`` (or ``mean_ts_ms`` if ``of_mean`` is set) for the windows each batch changes.

    A streaming aggregation duplicates each view into all of its windows. When windows overlap heavily, each batch is
    pre-aggregated by pane instead, and the counts are added to checkpointed totals.
    """

    def __init__(
        self,
        run: Run,
        views: str,
        windows: Windows,
        keys: list[str],
        lateness_ms: int | None,
        of_mean: bool = False,
    ):
        run.pin("lateness", {"max_lateness_ms": lateness_ms})
        self.run = run
        self.key = [*keys, "window_start_ms"]
        self.views = run.stream(PAGE_VIEWS, views)
        self.windows = windows
        self.keys = keys
        self.by_pane = has_high_overlap(windows) and not of_mean
        self.aggregate = apply_per_window(
            self.views, windows, keys, mean_time if of_mean else count_views
        )
        self.open_windows = (
            None
            if lateness_ms is None
            else bounded.OpenWindows(run, windows, keys, lateness_ms)
        )

    def consume(self, handler: Callable[[MicroBatch], object]) -> None:
        def process_batch(batch: MicroBatch) -> None:
            mean = integer_divide(col("time_sum"), col("views"))
            handler(
                replace(
                    batch,
                    rows=self.open_windows.advance(batch).withColumn(
                        "mean_ts_ms", mean
                    ),
                )
            )

        if self.open_windows is not None:
            self.run.consume(self.views, process_batch)
        elif self.by_pane:
            self._consume_by_pane(handler)
        else:
            self.run.consume(self.aggregate, handler, output_mode="update")

    def upsert_to(self, table_name: str) -> DataFrame:
        table = KeyedTable(
            self.run.output / table_name, self.aggregate.schema, key=self.key
        )
        self.consume(lambda batch: upsert_batch(table, batch))
        return table.read()

    def _consume_by_pane(self, handler: Callable[[MicroBatch], object]) -> None:
        key_cols = [*self.key, "window_end_ms"]
        totals = KeyedTable(
            self.run.checkpoint / "totals",
            self.aggregate.schema,
            key=key_cols,
            time="window_start_ms",
        )

        def process_batch(batch: MicroBatch) -> None:
            handler(
                replace(
                    batch,
                    rows=totals.accumulate(
                        count_views_per_window(batch.rows, self.windows, self.keys),
                        batch.id,
                    ),
                )
            )

        self.run.consume(self.views.select(*self.keys, "ts_ms"), process_batch)


@stream_job("size_ms", "slide_ms")
def url_view_counts(
    run: Run,
    *,
    views: str,
    size_ms: int = 10_000,
    slide_ms: int = 5_000,
    max_lateness_ms: int | None = None,
) -> DataFrame:
    """Upsert view counts per URL and sliding window into the url_counts table."""
    return _WindowUpdates(
        run, views, Windows(size_ms, slide_ms), ["url"], max_lateness_ms
    ).upsert_to("url_counts")


@stream_job("size_ms", "slide_ms", "offset_ms")
def user_views_per_window(
    run: Run,
    *,
    views: str,
    size_ms: int = 10_000,
    slide_ms: int | None = None,
    offset_ms: int = 0,
    max_lateness_ms: int | None = None,
) -> DataFrame:
    """Upsert view counts per user and window into the user_counts table. Windows are tumbling unless a slide is set."""
    windows = Windows(size_ms, size_ms if slide_ms is None else slide_ms, offset_ms)
    return _WindowUpdates(run, views, windows, ["user_id"], max_lateness_ms).upsert_to(
        "user_counts"
    )


@stream_job("size_ms")
def site_views_per_window(
    run: Run, *, views: str, size_ms: int = HOUR_MS, max_lateness_ms: int | None = None
) -> DataFrame:
    """Upsert site-wide view counts per tumbling window into the site_counts table."""
    return _WindowUpdates(
        run, views, Windows.tumbling(size_ms), [], max_lateness_ms
    ).upsert_to("site_counts")


@stream_job("size_ms")
def user_mean_time_per_window(
    run: Run, *, views: str, size_ms: int = 10_000, max_lateness_ms: int | None = None
) -> DataFrame:
    """Upsert the mean event time per user and tumbling window into the mean_times table."""
    means = _WindowUpdates(
        run,
        views,
        Windows.tumbling(size_ms),
        ["user_id"],
        max_lateness_ms,
        of_mean=True,
    )
    return means.upsert_to("mean_times")


class _UrlRankings:
    """Maintains the ``url_counts`` and ``rankings`` output tables from streaming counts per URL and window."""

    def __init__(self, run: Run, places: int):
        self.counts = KeyedTable(
            run.output / "url_counts", URL_COUNT_SCHEMA, key=["url", "window_start_ms"]
        )
        self.rankings = StoredRanking(
            run.output / "rankings",
            RANKING_SCHEMA,
            per="window_start_ms",
            places=places,
        )

    def update(self, batch: MicroBatch) -> DataFrame:
        return self.rankings.revise(upsert_batch(self.counts, batch), batch.id)


@stream_job("places", "size_ms", "slide_ms")
def top_urls_per_window(
    run: Run,
    *,
    views: str,
    places: int = 2,
    size_ms: int = 10_000,
    slide_ms: int = 5_000,
    max_lateness_ms: int | None = None,
) -> DataFrame:
    """Maintain the most viewed URLs per sliding window in the rankings table, and all counts in url_counts."""
    counts = _WindowUpdates(
        run, views, Windows(size_ms, slide_ms), ["url"], max_lateness_ms
    )
    tables = _UrlRankings(run, places)
    counts.consume(tables.update)
    return tables.rankings.table.read()


@stream_job("places", "size_ms", "slide_ms")
def top_urls_report(
    run: Run,
    *,
    views: str,
    places: int = 2,
    size_ms: int = 10_000,
    slide_ms: int = 5_000,
    max_lateness_ms: int | None = None,
) -> DataFrame:
    """Upsert one formatted URL ranking per sliding window into the reports table."""
    counts = _WindowUpdates(
        run, views, Windows(size_ms, slide_ms), ["url"], max_lateness_ms
    )
    tables = _UrlRankings(run, places)
    reports = KeyedTable(
        run.output / "reports",
        "window_start_ms bigint, window_end_ms bigint, report string",
        key=["window_start_ms"],
    )
    counts.consume(
        lambda batch: reports.upsert(
            ranking.format_ranking_reports(tables.update(batch)), batch.id
        )
    )
    return reports.read()


@stream_job("size_ms", "slide_ms")
def user_window_presence(
    run: Run,
    *,
    views: str,
    size_ms: int = 10_000,
    slide_ms: int = 2_000,
    compute: Callable[[GroupedData], DataFrame] = count_users,
) -> DataFrame:
    """Apply a full-window function per user and sliding window, and upsert the results into the user_windows table.

    ``compute`` is rerun over all views in a user's window whenever one is added, so it need not be incremental.
    It may use any aggregate or ``applyInPandas``; the latter loads the entire window into memory.
    """
    windows = Windows(size_ms, slide_ms)
    key_cols = ["user_id", "window_start_ms"]
    history = HistoryStore(run.checkpoint / "views", VIEW_SCHEMA, time="ts_ms")

    def aggregate_windows(windowed_df: DataFrame) -> DataFrame:
        result_df = compute(windowed_df.groupBy(*key_cols))
        last_instant = saturating_add("window_start_ms", size_ms - 1).alias(
            "last_instant_ms"
        )
        return result_df.select(
            *key_cols, windows.end(), last_instant, *result_df.drop(*key_cols).columns
        )

    def process_batch(batch: MicroBatch) -> None:
        new_views_df = history.append(batch.rows, batch.id)
        windowed_df = windows.assign(new_views_df)
        history_df = windows.assign(
            history.around(new_views_df, before=batch.id, reach_ms=size_ms)
        )
        affected_df = Salting.measure(key_cols, left=history_df).join(
            history_df, windowed_df.select(*key_cols).distinct(), "left_semi"
        )
        table.upsert(aggregate_windows(windowed_df.unionByName(affected_df)), batch.id)

    table = KeyedTable(
        run.output / "user_windows",
        aggregate_windows(windows.assign(history.empty())).schema,
        key=key_cols,
    )
    run.consume(
        users.filter_timed_user_views(run.stream(PAGE_VIEWS, views)).drop(
            "received_at"
        ),
        process_batch,
    )
    return table.read()


@stream_job("gap_ms", "max_lateness_ms")
def user_sessions(
    run: Run, *, views: str, gap_ms: int = 2_000, max_lateness_ms: int | None = None
) -> DataFrame:
    """Sessionize each user's views into the sessions table. A late view may extend a session or merge two.

    The output table is the job's only state. Each batch reads and rewrites only the sessions near its own views.
    """
    stream = run.stream(PAGE_VIEWS, views)
    if max_lateness_ms is not None:
        return bounded.write_closed_sessions(
            run, stream, gap_ms=gap_ms, max_lateness_ms=max_lateness_ms
        )
    key_cols = ["user_id", "session_start_ms"]
    table = KeyedTable(
        run.output / "sessions",
        sessions.WINDOW_SCHEMA,
        key=key_cols,
        time=key_cols[1],
        required="views",
    )
    start = col("session_start_ms")
    end = col("session_end_ms")

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.cache(batch.rows)
        overlaps_batch = any_of(
            [
                (start <= high) & (end >= low)
                for low, high in get_covering_time_ranges(batch_df, "ts_ms", gap_ms)
            ]
        )
        existing_df = batch.cache(
            table.lookup(
                batch_df, on=["user_id"], before=batch.id, within=overlaps_batch
            )
        )
        merged_df = batch.cache(
            sessions.extend_session_windows(existing_df, batch_df, gap_ms=gap_ms)
        )
        # Sessions only grow and tombstones retain the session end, so a lookup never returns a stale version.
        tombstones_df = existing_df.join(merged_df, key_cols, "left_anti").drop("views")
        changed_df = merged_df.join(existing_df, [*key_cols, "views"], "left_anti")
        table.upsert(
            changed_df.unionByName(tombstones_df, allowMissingColumns=True), batch.id
        )

    run.consume(
        users.filter_timed_user_views(stream).drop("received_at"), process_batch
    )
    return table.read()
