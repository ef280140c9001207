"""Sessionization: grouping a user's consecutive views that are at most an inactivity gap apart.

A shared account can produce one unbounded session, so sessions are built from bounded fragments. Views are
aggregated into cells, time buckets one gap wide that cannot contain a session boundary. Cells are merged
within blocks, and only the fragments at block boundaries are compared across a user's whole history.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    struct,
)

from clicktide.functions.event_time import floor_to, saturating_add
from clicktide.operators.skew import Salting
from clicktide.operators.users import filter_timed_user_views
from clicktide.storage import materialize

CELLS_PER_BLOCK = 4096

WINDOW_SCHEMA = (
    "user_id string, session_start_ms bigint, session_end_ms bigint, views bigint"
)


def sessionize(views: DataFrame, *, gap_ms: int) -> DataFrame:
    """Return one row per session, with ``first_ts_ms``, ``last_ts_ms``, ``views`` and the ``entry`` view."""
    return merge_cells(aggregate_cells(views, gap_ms=gap_ms), gap_ms=gap_ms)


def to_session_windows(user_sessions: DataFrame, *, gap_ms: int) -> DataFrame:
    """Convert sessions to windows that end ``gap_ms`` after their last view."""
    return user_sessions.select(
        "user_id",
        col("first_ts_ms").alias("session_start_ms"),
        saturating_add("last_ts_ms", gap_ms).alias("session_end_ms"),
        "views",
    )


def extend_session_windows(
    existing_windows: DataFrame, views: DataFrame, *, gap_ms: int
) -> DataFrame:
    """Merge new views into existing session windows.

    The views are sessionized first, so the rows in a user's task scale with the time range rather than with traffic.
    """
    first_ts_ms = col("session_start_ms").alias("first_ts_ms")
    last_ts_ms = saturating_add("session_end_ms", -gap_ms)
    existing_sessions = existing_windows.select(
        "user_id", first_ts_ms, last_ts_ms.alias("last_ts_ms"), "views"
    )
    new_sessions = merge_cells(
        aggregate_cells(views, gap_ms=gap_ms).drop("entry"), gap_ms=gap_ms
    )
    return to_session_windows(
        _merge_adjacent_fragments(existing_sessions.unionByName(new_sessions), gap_ms),
        gap_ms=gap_ms,
    )


def aggregate_cells(views: DataFrame, *, gap_ms: int) -> DataFrame:
    """Aggregate views into one session fragment per user and cell."""
    if gap_ms < 1:
        raise ValueError(f"a session gap must be positive, not {gap_ms}")
    fragments = filter_timed_user_views(views).select(
        "user_id",
        col("ts_ms").alias("first_ts_ms"),
        col("ts_ms").alias("last_ts_ms"),
        lit(1).alias("views"),
        struct("ts_ms", "seq", "url").alias("entry"),
    )
    return _aggregate_fragments(
        fragments.withColumn("cell", floor_to("first_ts_ms", gap_ms)), "cell"
    )


def merge_cells(fragments: DataFrame, *, gap_ms: int) -> DataFrame:
    """Merge single-cell fragments into complete sessions. A cell may contain several fragments."""
    block_ms = gap_ms * CELLS_PER_BLOCK
    block_fragments = _merge_adjacent_fragments(
        fragments.withColumn("block", floor_to("first_ts_ms", block_ms)),
        gap_ms,
        "block",
    )
    lookback_block = floor_to(saturating_add("first_ts_ms", -gap_ms), block_ms)
    lookahead_block = floor_to(saturating_add("last_ts_ms", gap_ms), block_ms)
    is_near_boundary = lookback_block != lookahead_block
    return block_fragments.filter(~is_near_boundary).unionByName(
        _merge_adjacent_fragments(block_fragments.filter(is_near_boundary), gap_ms)
    )


def _merge_adjacent_fragments(
    fragments: DataFrame, gap_ms: int, *partition_columns: str
) -> DataFrame:
    window = Window.partitionBy("user_id", *partition_columns).orderBy("first_ts_ms")
    prev_max_ts_ms = F.max("last_ts_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_break_flag = fragments.withColumn(
        "is_break", col("first_ts_ms") > saturating_add(prev_max_ts_ms, gap_ms)
    )
    session_no = count_if("is_break").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return _aggregate_fragments(
        with_break_flag.withColumn("session_no", session_no),
        *partition_columns,
        "session_no",
    )


def _aggregate_fragments(fragments: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate fragments into one per user and group."""
    agg_functions = {
        "first_ts_ms": F.min,
        "last_ts_ms": F.max,
        "views": F.sum,
        "entry": F.min,
    }
    agg_exprs = [
        agg_function(name).alias(name)
        for name, agg_function in agg_functions.items()
        if name in fragments.columns
    ]
    return (
        fragments.groupBy("user_id", *group_columns)
        .agg(*agg_exprs)
        .drop(*group_columns)
    )


def attribute_orders_to_visits(
    views: DataFrame, orders: DataFrame, *, gap_ms: int, grace_ms: int
) -> DataFrame:
    """Return each visit with its ``entry_url`` and count of distinct ``orders``, up to ``grace_ms`` after it ends."""
    visits = materialize(
        sessionize(views, gap_ms=gap_ms)
        .withColumn("entry_url", col("entry.url"))
        .drop("entry")
    )
    # Include the cell in the join key to avoid comparing each of a user's orders with all of their visits.
    attribution_end_ms = saturating_add("last_ts_ms", grace_ms)
    covered_cells = sequence(
        floor_to("first_ts_ms", gap_ms),
        floor_to(attribution_end_ms, gap_ms),
        lit(gap_ms),
    )
    valid_orders = (
        filter_timed_user_views(orders)
        .filter(col("order_id").isNotNull())
        .select("user_id", "order_id", "ts_ms", floor_to("ts_ms", gap_ms).alias("cell"))
    )
    order_counts = (
        Salting.measure(["user_id", "cell"], left=valid_orders)
        .join(
            valid_orders.distinct(), visits.withColumn("cell", explode(covered_cells))
        )
        .filter(col("ts_ms").between(col("first_ts_ms"), attribution_end_ms))
        .groupBy("user_id", "first_ts_ms")
        .agg(count_distinct("order_id").alias("orders"))
    )
    return visits.join(order_counts, ["user_id", "first_ts_ms"], "left").fillna(
        0, ["orders"]
    )
