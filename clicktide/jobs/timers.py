"""Jobs that emit results when event-time or processing-time timers fire."""

import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from clicktide.functions.event_time import Windows, saturating_add
from clicktide.jobs.registry import batch_job, stream_job
from clicktide.operators import activity, periodic, timers, users, watermarks
from clicktide.sinks.tables import AppendTable, KeyedTable
from clicktide.sources.feeds import PAGE_VIEWS
from clicktide.storage import Location
from clicktide.streaming import wall_clock
from clicktide.streaming.arrival import ArrivalTracker
from clicktide.streaming.memory import HistoryStore, PendingRowStore
from clicktide.streaming.runner import MicroBatch, Run


class _EventTimers:
    """Tracks a job's event-time progress and its pending timers."""

    def __init__(self, run: Run, timer_schema: str):
        self.arrivals = ArrivalTracker(run)
        self.pending = PendingRowStore(run.checkpoint / "timers", timer_schema)

    def advance(
        self, batch: MicroBatch, create_timers: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the batch's views with their high-water marks, and the fired timers. Persist the pending timers."""
        batch_df = batch.cache(batch.rows)
        before, after = self.arrivals.advance(batch_df, batch.id)
        row_count = after.rows - before.rows
        pending_df = self.pending.load(before=batch.id)
        views_df = batch.cache(
            watermarks.with_high_water(
                batch_df, start_ms=before.high_water_ms, row_count=row_count
            )
        )
        row_count += pending_df.count() if batch.id else 0
        timers_df = batch.cache(
            timers.fire_timers(
                create_timers(views_df).unionByName(pending_df), views_df, row_count
            )
        )
        self.pending.save(timers_df.filter(col("tick_seq").isNull()), batch.id)
        batch_df.unpersist()
        return views_df, timers_df.filter(col("tick_seq").isNotNull())

    def fire_the_rest(self) -> tuple[DataFrame, int]:
        """Mark the end of input and fire all pending timers. Return them with the batch ID to write them under."""
        final_batch_id = self.arrivals.end()
        return (
            timers.fire_timers_at_end(self.pending.load(before=final_batch_id)),
            final_batch_id,
        )


def _read_user_timestamps(run: Run, views: str) -> DataFrame:
    return users.filter_timed_user_views(run.stream(PAGE_VIEWS, views)).select(
        "seq", "user_id", "ts_ms"
    )


@stream_job("after_ms", by_arrival=True)
def event_time_timers(run: Run, *, views: str, after_ms: int = 10_000) -> DataFrame:
    """Set an event-time timer for each view's user, and append arrivals and timer firings to the log table."""
    log = AppendTable(run.output / "log", timers.TIMER_LOG_SCHEMA)
    timer_service = _EventTimers(run, timers.USER_TIMER_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        views_df, fired_df = timer_service.advance(
            batch, partial(timers.user_timers, after_ms=after_ms)
        )
        log.append(
            timers.build_arrival_log(views_df).unionByName(
                timers.build_firing_log(fired_df)
            ),
            batch.id,
        )

    run.consume(_read_user_timestamps(run, views), process_batch)
    if run.end_of_input:
        remaining_df, final_batch_id = timer_service.fire_the_rest()
        log.append(timers.build_firing_log(remaining_df), final_batch_id)
    return log.read()


@stream_job("size_ms", "delay_ms", by_arrival=True)
def url_counts_by_timer(
    run: Run, *, views: str, size_ms: int = 10_000, delay_ms: int = 2_000
) -> DataFrame:
    """Append each URL's view count to the reports table when its window closes, then clear its state.

    Late views start a new partial count, which is emitted the next time event time advances.
    """
    windows = Windows.tumbling(size_ms)
    reports = AppendTable(run.output / "reports", timers.WINDOW_REPORT_SCHEMA)
    timer_service = _EventTimers(run, timers.WINDOW_TIMER_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        create_timers = partial(
            timers.window_timers, windows=windows, delay_ms=delay_ms
        )
        _, fired_df = timer_service.advance(
            batch, lambda df: batch.cache(create_timers(df))
        )
        reports.append(timers.build_window_reports(fired_df, windows), batch.id)

    run.consume(
        run.stream(PAGE_VIEWS, views).select("seq", "url", "ts_ms").dropna(),
        process_batch,
    )
    if run.end_of_input:
        remaining_df, final_batch_id = timer_service.fire_the_rest()
        reports.append(
            timers.build_window_reports(remaining_df, windows), final_batch_id
        )
    return reports.read()


@stream_job("after_ms")
def processing_time_timers(
    run: Run, *, views: str, after_ms: int = 10_000
) -> DataFrame:
    """Set a processing-time timer for each view's user, and append arrivals and timer firings to the log table.

    Timers that expire while the job is stopped fire on restart. At end of input, the job waits for pending
    timers. The wall clock is read once per micro-batch, so batches are sized to about one second of work.
    """
    run = run.in_batches_within(
        seconds=1, core_bytes_per_second=wall_clock.CORE_BYTES_PER_SECOND
    )
    stream = wall_clock.build_timer_log(
        run.stream(PAGE_VIEWS, views), after_ms=after_ms
    )
    log_df = run.append_to("log", stream)
    if (
        run.end_of_input
        and (last_due_ms := log_df.agg(F.max("due_ms")).first()[0]) is not None
    ):
        time.sleep(max(0.0, (last_due_ms + 1) / 1000 - time.time()))
        log_df = run.append_to("log", stream)
    return log_df


def _periodic_tables(output: Location) -> tuple[KeyedTable, KeyedTable]:
    key_cols = ["user_id", "report_ms"]
    clock = KeyedTable(
        output / "clock", "period_ms bigint, now_ms bigint", key=["period_ms"]
    )
    return (
        KeyedTable(
            output / "reports", periodic.TOTAL_SCHEMA, key=key_cols, time="report_ms"
        ),
        clock,
    )


@stream_job("period_ms", by_arrival=True)
def periodic_user_views(run: Run, *, views: str, period_ms: int = 10_000) -> DataFrame:
    """Upsert periodic view totals per user into the reports table, and the current event time into the clock table.

    Only reports that increase a total are stored, so idle users add no cost; periodic_reports derives the unchanged
    reports in between. A batch rewrites reports only for its own users, starting at their earliest new view.
    """
    reports, clock = _periodic_tables(run.output)
    totals = KeyedTable(
        run.checkpoint / "users",
        "user_id string, start_ms bigint, total bigint",
        key=["user_id"],
    )
    arrivals = ArrivalTracker(run)

    def sum_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id", "start_ms").agg(F.sum("total").alias("total"))

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.cache(batch.rows)
        _, after = arrivals.advance(batch_df, batch.id)
        previous_totals_df = (
            batch.cache(totals.lookup(batch_df, before=batch.id)) if batch.id else None
        )
        deltas_df = batch.cache(
            periodic.compute_report_increments(
                batch_df, period_ms=period_ms, known=previous_totals_df
            )
        )
        totals_df = totals.merge(
            sum_totals(deltas_df.withColumnRenamed("added", "total")),
            batch.id,
            sum_totals,
        )
        if batch.id:
            stale_df = reports.since(
                deltas_df.groupBy("user_id").agg(F.min("report_ms").alias("since_ms")),
                before=batch.id,
            )
            combined_df = deltas_df.unionByName(stale_df, allowMissingColumns=True)
            deltas_df = batch.cache(
                combined_df.groupBy("user_id", "report_ms").agg(
                    F.sum("added").alias("added")
                )
            )
        reports.upsert(periodic.with_running_totals(deltas_df, totals_df), batch.id)
        clock.upsert(
            run.spark.sql(
                "SELECT ? AS period_ms, ? AS now_ms", [period_ms, after.high_water_ms]
            ),
            batch.id,
        )

    run.consume(_read_user_timestamps(run, views), process_batch)
    return periodic_reports(run.spark, reports_output=run.output.path)


@batch_job
def periodic_reports(spark: SparkSession, *, reports_output: str) -> DataFrame:
    """Return each user's run-length encoded reports to date, from the output directory of periodic_user_views."""
    reports, clock = _periodic_tables(Location(spark, reports_output))
    # Each batch commits the clock table last, so the reports are complete up to that table's latest batch.
    next_batch_id = max(clock.batch_ids(), default=-1) + 1
    period_ms, now_ms = clock.written(after=next_batch_id - 2).first() or (1, None)
    return periodic.build_periodic_reports(
        reports.read(before=next_batch_id), period_ms=period_ms, now_ms=now_ms
    )


@stream_job("after_ms")
def user_views_after_activity(
    run: Run, *, views: str, after_ms: int = 10_000
) -> DataFrame:
    """Upsert a user's total views into the reports table at a fixed delay after each time they become active.

    A late view can shift all of its user's subsequent timers. Each batch therefore reprocesses its users from their
    earliest new view, or from the start of the timer pending at that time. Earlier reports are unchanged.
    """
    key_cols = ["user_id", "report_ms"]
    history = HistoryStore(
        run.checkpoint / "views", "user_id string, ts_ms bigint", time="ts_ms"
    )
    totals = KeyedTable(
        run.checkpoint / "users", "user_id string, total bigint", key=["user_id"]
    )
    schema = "user_id string, report_ms bigint, views bigint"
    reports = KeyedTable(
        run.output / "reports", schema, key=key_cols, time="report_ms", required="views"
    )

    def get_min_event_times(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id").agg(F.min("ts_ms").alias("since_ms"))

    def process_batch(batch: MicroBatch) -> None:
        new_views_df = history.append(batch.rows, batch.id)
        totals_df = totals.accumulate(
            new_views_df.groupBy("user_id").agg(count("*").alias("total")), batch.id
        )
        stale_df = batch.cache(
            reports.since(get_min_event_times(new_views_df), before=batch.id)
        )
        timer_starts_df = stale_df.select(
            "user_id", saturating_add("report_ms", -after_ms).alias("ts_ms")
        )
        replay_starts_df = batch.cache(
            get_min_event_times(new_views_df.unionByName(timer_starts_df))
        )
        replay_df = batch.cache(
            new_views_df.unionByName(history.since(replay_starts_df, before=batch.id))
        )
        recomputed_df = batch.cache(
            activity.activity_reports(replay_df, after_ms=after_ms, keep=batch.cache)
            .join(
                replay_df.groupBy("user_id").count().join(totals_df, "user_id"),
                "user_id",
            )
            .select(
                *key_cols, (col("views") + col("total") - col("count")).alias("views")
            )
        )
        tombstones_df = stale_df.select(*key_cols).join(
            recomputed_df, key_cols, "left_anti"
        )
        reports.upsert(
            recomputed_df.unionByName(tombstones_df, allowMissingColumns=True), batch.id
        )

    run.consume(_read_user_timestamps(run, views), process_batch)
    return reports.read()
