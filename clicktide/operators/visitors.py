"""Exact distinct visitor counts. All views with a null user ID count as one visitor.

Sliding windows overlap, so emitting every (window, user) pair would shuffle several rows per view. Instead,
user presence is stored as a bitmap covering 64 consecutive windows per row, which shuffles fewer rows
than there are views. The bitmaps are exploded only after the shuffle and then aggregated immediately.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    explode,
    from_json,
    greatest,
    lit,
    sequence,
    shiftright,
    try_multiply,
)

from clicktide.functions.event_time import HOUR_MS, Windows, floor_to
from clicktide.functions.numeric import integer_divide

SPAN_BITS = 6
WINDOWS_PER_SPAN = 2**SPAN_BITS
SET_BITS_OF_BYTE = [[bit for bit in range(8) if byte >> bit & 1] for byte in range(256)]

PRESENCE_SCHEMA = "span bigint, span_ms bigint, user_id string, windows bigint"


def build_presence_bitmaps(views: DataFrame, windows: Windows) -> DataFrame:
    """Build a bitmap of the ``windows`` in which a user has a view, per user and span of 64 windows.

    ``span_ms`` is the approximate start of the span, used for time-based lookups.
    """
    offset_ms = windows.offset_ms % windows.slide_ms
    first, last = col("first"), col("last")
    window_ranges = views.filter(col("ts_ms").isNotNull()).select(
        "user_id",
        integer_divide(windows.first_start() - offset_ms, windows.slide_ms).alias(
            "first"
        ),
        integer_divide(windows.last_start() - offset_ms, windows.slide_ms).alias(
            "last"
        ),
    )
    if windows.size_ms < windows.slide_ms:
        window_ranges = window_ranges.filter(first <= last)

    spans = sequence(shiftright(first, SPAN_BITS), shiftright(last, SPAN_BITS))
    span_start = col("span") * WINDOWS_PER_SPAN
    full_mask = lit(-1).cast("bigint")
    start_mask = call_function(
        "shiftleft", full_mask, greatest(first - span_start, lit(0))
    )
    end_mask = call_function(
        "shiftrightunsigned",
        full_mask,
        greatest(span_start - last + WINDOWS_PER_SPAN - 1, lit(0)),
    )
    return (
        window_ranges.withColumn("span", explode(spans))
        .groupBy("span", "user_id")
        .agg(bit_or(start_mask.bitwiseAND(end_mask)).alias("windows"))
        .withColumn(
            "span_ms", try_multiply("span", lit(WINDOWS_PER_SPAN * windows.slide_ms))
        )
    )


def subtract_presence(current: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the bits of ``current`` not set in ``existing``, which may have several rows per user and span."""
    seen = existing.groupBy("span", "user_id").agg(bit_or("windows").alias("seen"))
    seen = seen.withColumnsRenamed({"span": "seen_span", "user_id": "seen_user_id"})
    join_condition = [
        col("span") == col("seen_span"),
        col("user_id").eqNullSafe(col("seen_user_id")),
    ]
    new_bits = col("windows").bitwiseAND(bitwise_not(coalesce("seen", lit(0))))
    delta = current.join(seen, join_condition, "left").select(
        "span", "span_ms", "user_id", new_bits.alias("windows")
    )
    return delta.filter(col("windows") != 0)


def count_window_visitors(bitmaps: DataFrame, windows: Windows) -> DataFrame:
    """Count ``visitors`` per window from presence bitmaps."""
    return (
        _explode_presence(bitmaps, windows)
        .groupBy("window_start_ms")
        .agg(count("*").alias("visitors"))
    )


def aggregate_window_traffic(
    views: DataFrame, bitmaps: DataFrame, windows: Windows
) -> DataFrame:
    """Count ``views`` and ``visitors`` per window, taking visitors from the presence bitmaps."""
    visitor_rows = _explode_presence(bitmaps, windows).withColumns(
        {"views": lit(0), "visitors": lit(1)}
    )
    view_rows = windows.assign(views).select(
        "window_start_ms", lit(1).alias("views"), lit(0).alias("visitors")
    )
    return (
        view_rows.unionByName(visitor_rows)
        .groupBy("window_start_ms")
        .agg(F.sum("views").alias("views"), F.sum("visitors").alias("visitors"))
    )


def aggregate_site_traffic(views: DataFrame, windows: Windows) -> DataFrame:
    """Compute site-wide views, visitors and views per visitor for each window."""
    return with_views_per_visitor(
        windows.with_end(
            aggregate_window_traffic(
                views, build_presence_bitmaps(views, windows), windows
            )
        )
    )


def count_user_views_by_group(views: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count ``views`` per group and user. Grouping by user first spreads a hot group across all tasks."""
    return views.groupBy(*group_cols, "user_id").agg(count("*").alias("views"))


def aggregate_group_traffic(views: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count ``views`` and distinct ``visitors`` per group."""
    per_user = count_user_views_by_group(views, group_cols)
    return per_user.groupBy(*group_cols).agg(
        F.sum("views").alias("views"), count("*").alias("visitors")
    )


def with_hour_start(views: DataFrame) -> DataFrame:
    """Add ``hour_start_ms``, dropping views with a null event time."""
    return views.filter(col("ts_ms").isNotNull()).withColumn(
        "hour_start_ms", floor_to("ts_ms", HOUR_MS)
    )


def with_views_per_visitor(traffic: DataFrame) -> DataFrame:
    """Add ``ratio``, the views per visitor."""
    return traffic.withColumn("ratio", col("views") / col("visitors"))


def _explode_presence(bitmaps: DataFrame, windows: Windows) -> DataFrame:
    """Emit a ``window_start_ms`` row per set bit. A per-byte lookup table avoids generating rows for unset bits."""
    set_bits = from_json(lit(json.dumps(SET_BITS_OF_BYTE)), "array<array<int>>")
    byte = (
        call_function("shiftrightunsigned", "windows", "shift")
        .bitwiseAND(255)
        .cast("int")
    )
    window_index = col("span") * WINDOWS_PER_SPAN + col("shift") + col("bit")
    return (
        bitmaps.withColumn(
            "shift", explode(sequence(lit(0), lit(WINDOWS_PER_SPAN - 1), lit(8)))
        )
        .withColumn("bit", explode(set_bits[byte]))
        .select(
            (
                window_index * windows.slide_ms + windows.offset_ms % windows.slide_ms
            ).alias("window_start_ms")
        )
    )
