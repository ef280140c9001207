"""Event-time joins between orders and views of the same user.

Every join key includes a time bucket as well as the user. This spreads a high-volume user across tasks
and avoids comparing an order with the user's entire history. The order feed can replay rows, so orders
are deduplicated.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from clicktide.functions.event_time import Windows, floor_to, saturating_add
from clicktide.operators import ordered
from clicktide.operators.skew import salted_join
from clicktide.operators.users import filter_timed_user_views

JOIN_KEY = ["user_id", "window_start_ms"]
PAIR_COLUMNS = [
    "order_seq",
    "view_seq",
    "user_id",
    "order_id",
    "order_ts_ms",
    "url",
    "view_ts_ms",
]

ORDER_SIDE_SCHEMA = "user_id string, window_start_ms bigint, order_seq bigint, order_id string, order_ts_ms bigint"
VIEW_SIDE_SCHEMA = "user_id string, window_start_ms bigint, view_seq bigint, url string, view_ts_ms bigint"


def _select_order_columns(orders: DataFrame) -> DataFrame:
    return orders.select(
        col("seq").alias("order_seq"),
        "order_id",
        "user_id",
        col("ts_ms").alias("order_ts_ms"),
    )


def _select_view_columns(views: DataFrame, *extra_cols: str) -> DataFrame:
    return views.select(
        col("seq").alias("view_seq"),
        "user_id",
        "url",
        col("ts_ms").alias("view_ts_ms"),
        *extra_cols,
    )


class JoinRule(ABC):
    """Defines which orders and views match. Only rows assigned to the same ``bucket_ms`` time bucket can match."""

    bucket_ms: int
    # How far past the end of a view's bucket a matching order can still occur.
    lag_ms = 0
    kinds = ("inner",)

    @abstractmethod
    def order_side(self, orders: DataFrame) -> DataFrame:
        """Return each order with the ``JOIN_KEY`` of every bucket it must probe. Replays are not deduplicated."""

    def view_side(self, views: DataFrame, *extra_cols: str) -> DataFrame:
        """Return each view with the ``JOIN_KEY`` of its bucket and any ``extra_cols``."""
        return _select_view_columns(
            filter_timed_user_views(views), *extra_cols
        ).withColumn("window_start_ms", floor_to("view_ts_ms", self.bucket_ms))

    @abstractmethod
    def finish(self, joined: DataFrame) -> DataFrame:
        """Select the result rows from the candidates joined on ``JOIN_KEY``."""

    def pair(
        self, order_side: DataFrame, view_side: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Return one row per matching order and view. Hot buckets are salted to reduce skew."""
        if how not in self.kinds:
            raise ValueError(f"this join is one of {self.kinds}, not {how!r}")
        return self.finish(salted_join(order_side, view_side, JOIN_KEY, how))


class SameWindow(JoinRule):
    """Matches orders and views that fall in the same tumbling window."""

    kinds = ("inner", "left", "right", "full")

    def __init__(self, size_ms: int):
        self.windows = Windows.tumbling(size_ms)
        self.bucket_ms = size_ms

    def order_side(self, orders: DataFrame) -> DataFrame:
        return _select_order_columns(filter_timed_user_views(orders)).withColumn(
            "window_start_ms", floor_to("order_ts_ms", self.bucket_ms)
        )

    def finish(self, joined: DataFrame) -> DataFrame:
        return joined.select(*PAIR_COLUMNS, "window_start_ms", self.windows.end())

    def group(self, order_side: DataFrame, view_side: DataFrame) -> DataFrame:
        """Collect sorted ``order_times`` and ``view_times`` per user and window. Either array may be empty.

        Duplicate timestamps are counted first and expanded at the end, so the per-window shuffle carries at most one
        row per distinct timestamp on each side.
        """

        def collect_timestamps(side: str) -> Column:
            ts = col(f"{side}_ts_ms").alias("time")
            sorted_counts = sort_array(
                collect_list(when(ts.isNotNull(), struct(ts, "count")))
            )
            expanded = transform(
                sorted_counts, lambda x: array_repeat(x["time"], x["count"].cast("int"))
            )
            return flatten(expanded).alias(f"{side}_times")

        combined = order_side.unionByName(view_side, allowMissingColumns=True)
        ts_counts = combined.groupBy(*JOIN_KEY, "order_ts_ms", "view_ts_ms").count()
        return self.windows.with_end(
            ts_counts.groupBy(*JOIN_KEY).agg(
                collect_timestamps("order"), collect_timestamps("view")
            )
        )


class WithinInterval(JoinRule):
    """Matches an order with views from ``before_ms`` before it to ``after_ms`` after it, inclusive.

    Buckets are as wide as the interval, so each order probes at most two buckets.
    """

    def __init__(self, before_ms: int, after_ms: int):
        if before_ms + after_ms < 0:
            raise ValueError(
                f"no time lies from {before_ms} ms before to {after_ms} ms after an order"
            )
        self.earliest = saturating_add("order_ts_ms", -before_ms)
        self.latest = saturating_add("order_ts_ms", after_ms)
        self.bucket_ms = before_ms + after_ms + 1
        self.lag_ms = max(before_ms, 0)

    def order_side(self, orders: DataFrame) -> DataFrame:
        buckets = array(
            floor_to(self.earliest, self.bucket_ms),
            floor_to(self.latest, self.bucket_ms),
        )
        return _select_order_columns(filter_timed_user_views(orders)).withColumn(
            "window_start_ms", explode(array_distinct(buckets))
        )

    def finish(self, joined: DataFrame) -> DataFrame:
        return joined.filter(
            col("view_ts_ms").between(self.earliest, self.latest)
        ).select(*PAIR_COLUMNS)


def _prepare_join_sides(
    rule: JoinRule, orders: DataFrame, views: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return rule.order_side(orders).distinct(), rule.view_side(views)


def window_join(
    orders: DataFrame, views: DataFrame, *, size_ms: int, how: str = "inner"
) -> DataFrame:
    """Join by user and window. ``left`` keeps unmatched orders, ``right`` unmatched views and ``full`` both."""
    rule = SameWindow(size_ms)
    return rule.pair(*_prepare_join_sides(rule, orders, views), how)


def window_groups(orders: DataFrame, views: DataFrame, *, size_ms: int) -> DataFrame:
    """Cogroup order and view timestamps by user and window."""
    rule = SameWindow(size_ms)
    return rule.group(*_prepare_join_sides(rule, orders, views))


def interval_join(
    orders: DataFrame, views: DataFrame, *, before_ms: int, after_ms: int
) -> DataFrame:
    """Join each order to the same user's views within a time interval around the order."""
    rule = WithinInterval(before_ms, after_ms)
    return rule.pair(*_prepare_join_sides(rule, orders, views))


def last_view_before(
    orders: DataFrame, views: DataFrame, *, within_ms: int
) -> DataFrame:
    """Join each order to the user's latest view at most ``within_ms`` before it, breaking ties by earliest arrival.

    This as-of join unions both sides into one timeline per user, which avoids generating candidate pairs.
    """
    deduped_orders = _select_order_columns(orders).distinct()
    has_join_keys = col("user_id").isNotNull() & col("order_ts_ms").isNotNull()
    order_events = deduped_orders.filter(has_join_keys).select(
        "user_id",
        col("order_ts_ms").alias("ts_ms"),
        col("order_seq").alias("seq"),
        "order_id",
    )
    timeline = (
        filter_timed_user_views(views)
        .select("user_id", "ts_ms", "seq", "url", lit(0).alias("is_order"))
        .unionByName(
            order_events.withColumn("is_order", lit(1)), allowMissingColumns=True
        )
    )
    with_last_view = ordered.running(
        timeline,
        keys=["user_id"],
        order=["ts_ms", "is_order", ordered.descending("seq")],
        view=ordered.previous_non_null(
            when(col("is_order") == 0, struct("seq", "url", "ts_ms"))
        ),
    )
    matched_view = when(
        col("view.ts_ms") >= saturating_add("ts_ms", -within_ms), col("view")
    )
    attributed = with_last_view.filter(col("is_order") == 1).select(
        col("seq").alias("order_seq"),
        "order_id",
        "user_id",
        matched_view["seq"].alias("view_seq"),
        matched_view["url"].alias("url"),
        (col("ts_ms") - matched_view["ts_ms"]).alias("lead_ms"),
    )
    return attributed.unionByName(
        deduped_orders.filter(~has_join_keys).drop("order_ts_ms"),
        allowMissingColumns=True,
    )
