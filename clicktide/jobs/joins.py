"""Stream-stream joins between orders and page views.

A matching row can arrive at any time, so the full history of both inputs is retained. Where supported, setting
``max_lateness_ms`` switches to a bounded-state join that writes excluded rows to the 'set_aside' table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from clicktide.jobs.registry import stream_job
from clicktide.operators import joins
from clicktide.operators.joins import JOIN_KEY, JoinRule, SameWindow, WithinInterval
from clicktide.sinks.tables import AppendTable, KeyedTable
from clicktide.sources.feeds import ORDER_FEED, PAGE_VIEWS
from clicktide.streaming import bounded
from clicktide.streaming.memory import HistoryStore
from clicktide.streaming.runner import MicroBatch, Run

# Builds the result DataFrame from the order and view sides of a join.
Combine = Callable[[DataFrame, DataFrame], DataFrame]


def orders_and_views(run: Run, orders: str, views: str) -> DataFrame:
    """Union both feeds into one stream, with the ``feed`` column set to ``orders`` or ``views``."""
    orders_df = run.stream(ORDER_FEED, orders).withColumn("feed", lit("orders"))
    views_df = run.stream(PAGE_VIEWS, views).withColumn("feed", lit("views"))
    return orders_df.unionByName(views_df, allowMissingColumns=True)


class _JoinInputs:
    """The unioned input stream and a history store for each side of the join."""

    def __init__(self, run: Run, orders: str, views: str, rule: JoinRule):
        self.run = run
        self.rule = rule
        self.orders = HistoryStore(
            run.checkpoint / "orders", joins.ORDER_SIDE_SCHEMA, time="window_start_ms"
        )
        self.views = HistoryStore(
            run.checkpoint / "views", joins.VIEW_SIDE_SCHEMA, time="window_start_ms"
        )
        self.stream = orders_and_views(run, orders, views).drop("received_at")

    def append_pairs(self) -> DataFrame:
        """Append each matched pair to the 'pairs' table in the micro-batch where its second row arrives."""
        table = AppendTable(
            self.run.output / "pairs", self._empty(self.rule.pair).schema
        )

        def process_batch(batch: MicroBatch) -> None:
            orders_df, views_df = self._take_in(batch)
            pairs_df = self.rule.pair(
                orders_df,
                views_df.unionByName(self.views.recall(orders_df, JOIN_KEY, batch)),
            )
            if batch.id:
                pairs_df = pairs_df.unionByName(
                    self.rule.pair(
                        self.orders.recall(views_df, JOIN_KEY, batch), views_df
                    )
                )
            table.append(pairs_df, batch.id)

        self.run.consume(self.stream, process_batch)
        return table.read()

    def refresh_windows(self, table_name: str, combine: Combine) -> DataFrame:
        """Recompute and upsert each user and window with new rows, for results that a later match can invalidate."""
        table = KeyedTable(
            self.run.output / table_name, self._empty(combine).schema, key=JOIN_KEY
        )

        def process_batch(batch: MicroBatch) -> None:
            orders_df, views_df = self._take_in(batch)
            affected_keys_df = orders_df.select(*JOIN_KEY).unionByName(
                views_df.select(*JOIN_KEY)
            )
            orders_df = orders_df.unionByName(
                self.orders.recall(affected_keys_df, JOIN_KEY, batch)
            )
            views_df = views_df.unionByName(
                self.views.recall(affected_keys_df, JOIN_KEY, batch)
            )
            table.upsert(combine(orders_df, views_df), batch.id)

        self.run.consume(self.stream, process_batch)
        return table.read()

    def _take_in(self, batch: MicroBatch) -> tuple[DataFrame, DataFrame]:
        """Store and return a batch's new rows. One scan stages them by feed; the views partition is kept as history."""
        combined_df = self.rule.view_side(
            batch.rows, "feed", "order_id"
        ).sortWithinPartitions("feed", "window_start_ms")
        with self.views.location.draft() as staging_dir:
            combined_df.write.partitionBy("feed").parquet(staging_dir.path)
            orders_dir = staging_dir / "feed=orders"
            views_dir = staging_dir / "feed=views"
            orders_dir.make_folder()
            views_dir.make_folder()
            staged_df = self.run.spark.read.schema(
                combined_df.drop("feed").schema
            ).parquet(orders_dir.path)
            orders_df = self.rule.order_side(
                staged_df.withColumnsRenamed({"view_seq": "seq", "view_ts_ms": "ts_ms"})
            )
            new_orders_df = self.orders.admit(
                orders_df.distinct(), batch.id, ["order_seq", "window_start_ms"]
            )
            return new_orders_df, self.views.adopt(views_dir, batch.id)

    def _empty(self, combine: Combine) -> DataFrame:
        return combine(self.orders.empty(), self.views.empty())


def _run_stream_join(
    run: Run,
    orders: str,
    views: str,
    rule: JoinRule,
    how: str,
    max_lateness_ms: int | None,
) -> DataFrame:
    if max_lateness_ms is not None:
        return bounded.join(
            run,
            orders_and_views(run, orders, views),
            rule,
            how=how,
            max_lateness_ms=max_lateness_ms,
        )
    inputs = _JoinInputs(run, orders, views, rule)
    return (
        inputs.append_pairs()
        if how == "inner"
        else inputs.refresh_windows("pairs", partial(rule.pair, how=how))
    )


@stream_job("before_ms", "after_ms", "max_lateness_ms")
def order_view_interval_join(
    run: Run,
    *,
    orders: str,
    views: str,
    before_ms: int = 5_000,
    after_ms: int = 10_000,
    max_lateness_ms: int | None = None,
) -> DataFrame:
    """Join each order to the same user's views within an interval around it, and append to the 'pairs' table."""
    return _run_stream_join(
        run,
        orders,
        views,
        WithinInterval(before_ms, after_ms),
        "inner",
        max_lateness_ms,
    )


@stream_job("how", "size_ms", "max_lateness_ms")
def order_view_window_join(
    run: Run,
    *,
    orders: str,
    views: str,
    how: str = "inner",
    size_ms: int = 5_000,
    max_lateness_ms: int | None = None,
) -> DataFrame:
    """Join orders and views on user and tumbling window, and maintain the result in the 'pairs' table.

    A left join also includes unmatched orders, a right join unmatched views, and a full join both. An unmatched
    row is replaced by its joined rows once a match arrives.
    """
    return _run_stream_join(
        run, orders, views, SameWindow(size_ms), how, max_lateness_ms
    )


@stream_job()
def order_view_right_outer_join(
    run: Run, *, orders: str, views: str, size_ms: int = 5_000
) -> DataFrame:
    """Right-join orders to views on user and tumbling window into the 'pairs' table, keeping unmatched views."""
    return order_view_window_join(
        run, orders=orders, views=views, how="right", size_ms=size_ms
    )


@stream_job("size_ms")
def order_view_window_groups(
    run: Run, *, orders: str, views: str, size_ms: int = 5_000
) -> DataFrame:
    """Cogroup order and view timestamps by user and tumbling window, and upsert into the 'groups' table."""
    rule = SameWindow(size_ms)
    return _JoinInputs(run, orders, views, rule).refresh_windows("groups", rule.group)
