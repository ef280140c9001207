"""Streaming operators that bound their state by evicting entries older than the allowed lateness.

Event time is the maximum ``ts_ms`` of earlier micro-batches. Rows up to ``max_lateness_ms`` behind it are always
accepted. Rows too old to be included are *late*. Rows timestamped after their own arrival are *ahead* and do not
advance event time, so one producer's clock skew cannot make the others late. Both are quarantined in the output
table ``set_aside`` with a ``reason``. Spark's watermarks instead drop late rows silently and trust every timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from clicktide.functions.event_time import SECOND_MS, Windows, saturating_add
from clicktide.functions.numeric import widen_to_decimal
from clicktide.operators import joins, sessions
from clicktide.operators.lateness import AHEAD, LATE, is_future_dated
from clicktide.operators.users import filter_timed_user_views
from clicktide.operators.windows import drop_null_keys
from clicktide.sinks.tables import AppendTable
from clicktide.sources.feeds import VIEW_SCHEMA
from clicktide.streaming.arrival import BatchMetadataStore, max_non_null
from clicktide.streaming.memory import PendingRowStore
from clicktide.streaming.runner import MicroBatch, Run

# Clock skew tolerance: how far a producer's clock may run ahead of the collector's.
MAX_LEAD_MS = SECOND_MS


class EventClock(BatchMetadataStore):
    """Tracks event time across batches. With multiple ``feeds`` (column ``feed``), uses the minimum across them."""

    def __init__(self, run: Run, feeds: Sequence[str] = ()):
        super().__init__(run.checkpoint / "clock")
        self.feeds = list(feeds) or [""]
        self.feed = col("feed") if feeds else lit("")

    def advance(self, df: DataFrame, batch_id: int) -> tuple[int | None, int | None]:
        """Record a batch and return the event time before and after it."""
        before = self._noted_before(batch_id)
        max_ts_by_feed = dict(
            df.groupBy(self.feed)
            .agg(F.max(when(~is_future_dated(MAX_LEAD_MS), col("ts_ms"))))
            .collect()
        )
        after = {
            feed: max_non_null(before.get(feed), max_ts_by_feed.get(feed))
            for feed in self.feeds
        }
        self._note(batch_id, after, has_rows=bool(max_ts_by_feed))
        return self._slowest(before), self._slowest(after)

    def _slowest(self, high_water_marks: dict) -> int | None:
        event_times = [high_water_marks.get(feed) for feed in self.feeds]
        return None if None in event_times else min(event_times)


def has_reached(event_time_ms: int | None, threshold: Column) -> Column:
    """Return a non-null boolean column that is true when event time is at or past ``threshold``."""
    return coalesce(threshold <= lit(event_time_ms), lit(False))


def _divert_early_and_late_rows(
    df: DataFrame, is_late: Column, quarantine: AppendTable, batch_id: int
) -> DataFrame:
    """Quarantine future-dated and late rows, and return the remaining rows."""
    flagged_df = df.withColumn(
        "reason", when(is_future_dated(MAX_LEAD_MS), AHEAD).when(is_late, LATE)
    )
    quarantine.append(flagged_df.filter(col("reason").isNotNull()), batch_id)
    return flagged_df.filter(col("reason").isNull()).drop("reason")


class OpenWindows:
    """Maintains the ``views`` count and ``time_sum`` per key for windows that are still open."""

    def __init__(
        self, run: Run, windows: Windows, keys: Sequence[str], max_lateness_ms: int
    ):
        self.windows, self.keys = windows, list(keys)
        self.closing = saturating_add(
            "window_start_ms", windows.size_ms + max_lateness_ms
        )
        self.clock = EventClock(run)
        self.set_aside = AppendTable(
            run.output / "set_aside",
            f"{VIEW_SCHEMA}, window_start_ms bigint, reason string",
        )
        fields = [
            *(f"{key} string" for key in keys),
            "window_start_ms bigint, views bigint, time_sum decimal(38,0)",
        ]
        self.totals = PendingRowStore(
            run.checkpoint / "open_windows", ", ".join(fields)
        )

    def advance(self, batch: MicroBatch) -> DataFrame:
        """Aggregate a batch of views and return the window totals it updated."""
        views = batch.cache(drop_null_keys(batch.rows, self.keys))
        before_ms, after_ms = self.clock.advance(views, batch.id)
        on_time_df = _divert_early_and_late_rows(
            self.windows.assign(views),
            has_reached(before_ms, self.closing),
            self.set_aside,
            batch.id,
        )
        increments = on_time_df.withColumns(
            {
                "views": lit(1),
                "time_sum": widen_to_decimal("ts_ms"),
                "is_new": lit(True),
            }
        )
        totals = batch.cache(
            increments.unionByName(
                self.totals.load(before=batch.id), allowMissingColumns=True
            )
            .groupBy(*self.keys, "window_start_ms")
            .agg(
                F.sum("views").alias("views"),
                F.sum("time_sum").alias("time_sum"),
                F.max("is_new").alias("is_new"),
            )
        )
        self.totals.save(totals.filter(~has_reached(after_ms, self.closing)), batch.id)
        return self.windows.with_end(totals.filter("is_new").drop("is_new"))


def write_closed_sessions(
    run: Run, views: DataFrame, *, gap_ms: int, max_lateness_ms: int
) -> DataFrame:
    """Append each session to the ``sessions`` table once it can no longer be extended, and return the table."""
    table = AppendTable(run.output / "sessions", sessions.WINDOW_SCHEMA)
    quarantine = AppendTable(run.output / "set_aside", f"{VIEW_SCHEMA}, reason string")
    session_store = PendingRowStore(
        run.checkpoint / "open_sessions", sessions.WINDOW_SCHEMA
    )
    clock = EventClock(run)

    def process_batch(batch: MicroBatch) -> None:
        df = batch.cache(batch.rows)
        before_ms, after_ms = clock.advance(df, batch.id)
        on_time_df = _divert_early_and_late_rows(
            df,
            has_reached(before_ms, saturating_add("ts_ms", max_lateness_ms + 1)),
            quarantine,
            batch.id,
        )
        sessions_df = batch.cache(
            sessions.extend_session_windows(
                session_store.load(before=batch.id), on_time_df, gap_ms=gap_ms
            )
        )
        is_closed = has_reached(
            after_ms, saturating_add("session_end_ms", max_lateness_ms + 1)
        )
        table.append(sessions_df.filter(is_closed), batch.id)
        session_store.save(sessions_df.filter(~is_closed), batch.id)

    run.consume(filter_timed_user_views(views), process_batch)
    if run.end_of_input:
        final_batch_id = clock.end()
        table.append(session_store.load(before=final_batch_id), final_batch_id)
    return table.read()


def join(
    run: Run, stream: DataFrame, rule: joins.JoinRule, *, max_lateness_ms: int, how: str
) -> DataFrame:
    """Join a stream's ``orders`` and ``views`` feeds into the ``pairs`` table, and return the table.

    Matches are appended as soon as both sides arrive. Outer joins append unmatched rows when their bucket closes.
    """
    order_store = PendingRowStore(
        run.checkpoint / "open_orders", joins.ORDER_SIDE_SCHEMA
    )
    view_store = PendingRowStore(run.checkpoint / "open_views", joins.VIEW_SIDE_SCHEMA)
    table = AppendTable(
        run.output / "pairs",
        rule.pair(order_store.load(before=0), view_store.load(before=0), how).schema,
    )
    quarantine = AppendTable(
        run.output / "set_aside",
        f"feed string, {VIEW_SCHEMA}, order_id string, reason string",
    )
    clock = EventClock(run, ["orders", "views"])

    def get_unmatched_rows(order_side: DataFrame, view_side: DataFrame) -> DataFrame:
        if how == "inner":
            return table.empty()
        return rule.pair(order_side, view_side, how).filter(
            col("order_seq").isNull() | col("view_seq").isNull()
        )

    def process_batch(batch: MicroBatch) -> None:
        df = batch.cache(batch.rows)
        before_ms, after_ms = clock.advance(df, batch.id)
        df = _divert_early_and_late_rows(
            df,
            has_reached(before_ms, saturating_add("ts_ms", max_lateness_ms + 1)),
            quarantine,
            batch.id,
        )
        buffered_orders = order_store.load(before=batch.id)
        buffered_views = view_store.load(before=batch.id)
        new_orders = rule.order_side(df.filter("feed = 'orders'")).select(
            *buffered_orders.columns
        )
        new_orders = batch.cache(new_orders.subtract(buffered_orders))
        new_views = rule.view_side(df.filter("feed = 'views'"))
        all_orders = buffered_orders.unionByName(new_orders)
        all_views = buffered_views.unionByName(new_views)

        is_closed = has_reached(
            after_ms,
            saturating_add(
                "window_start_ms", rule.bucket_ms + rule.lag_ms + max_lateness_ms
            ),
        )
        matched_df = rule.pair(new_orders, all_views).unionByName(
            rule.pair(buffered_orders, new_views)
        )
        table.append(
            matched_df.unionByName(
                get_unmatched_rows(
                    all_orders.filter(is_closed), all_views.filter(is_closed)
                )
            ),
            batch.id,
        )
        order_store.save(all_orders.filter(~is_closed), batch.id)
        view_store.save(all_views.filter(~is_closed), batch.id)

    run.consume(filter_timed_user_views(stream), process_batch)
    if run.end_of_input:
        final_batch_id = clock.end()
        table.append(
            get_unmatched_rows(
                order_store.load(before=final_batch_id),
                view_store.load(before=final_batch_id),
            ),
            final_batch_id,
        )
    return table.read()
