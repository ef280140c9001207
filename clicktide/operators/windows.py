"""Aggregations over event-time windows. Late views are always included."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from clicktide.functions.event_time import Windows, floor_to
from clicktide.functions.numeric import integer_divide, widen_to_decimal

# Computes results from rows grouped by key and window, preserving the grouping columns,
# for example with ``agg`` or ``applyInPandas``.
WindowFunction = Callable[[GroupedData], DataFrame]

# Above this many windows per view, views are pre-aggregated per pane before window assignment.
MAX_DIRECT_OVERLAP = 4


def drop_null_keys(views: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop views with a null in any key column."""
    for key in keys:
        views = views.where(col(key).isNotNull())
    return views


def apply_per_window(
    views: DataFrame, windows: Windows, keys: Sequence[str], window_fn: WindowFunction
) -> DataFrame:
    """Apply ``window_fn`` to views grouped by key and window, and add the window end."""
    return windows.with_end(
        window_fn(
            windows.assign(drop_null_keys(views, keys)).groupBy(
                *keys, "window_start_ms"
            )
        )
    )


def count_views(groups: GroupedData) -> DataFrame:
    """Count ``views`` per group."""
    return groups.agg(count("*").alias("views"))


def mean_time(groups: GroupedData) -> DataFrame:
    """Compute the exact mean event time as ``mean_ts_ms``, truncated toward zero."""
    return groups.agg(
        integer_divide(F.sum(widen_to_decimal("ts_ms")), count("*")).alias("mean_ts_ms")
    )


def count_users(groups: GroupedData) -> DataFrame:
    """Count distinct users per group as ``visitors``."""
    return groups.agg(count_distinct("user_id").alias("visitors"))


def has_high_overlap(windows: Windows) -> bool:
    """Return whether the windows overlap enough to benefit from pre-aggregating per pane."""
    return windows.size_ms > MAX_DIRECT_OVERLAP * windows.slide_ms


def count_views_per_window(
    views: DataFrame, windows: Windows, keys: Sequence[str] = ()
) -> DataFrame:
    """Count views per key and window, or site-wide per window if no keys are given."""
    if views.isStreaming or not has_high_overlap(windows):
        return apply_per_window(views, windows, keys, count_views)
    pane_start = floor_to(
        "ts_ms", math.gcd(windows.size_ms, windows.slide_ms), windows.offset_ms
    ).alias("ts_ms")
    pane_counts = count_views(
        drop_null_keys(views, [*keys, "ts_ms"]).groupBy(*keys, pane_start)
    )
    return apply_per_window(
        pane_counts,
        windows,
        keys,
        lambda groups: groups.agg(F.sum("views").alias("views")),
    )
