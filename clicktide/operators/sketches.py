"""Approximate aggregations using bounded-size sketches, for when exact results would need too much memory."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    spark_partition_id,
    try_subtract,
    unix_millis,
    when,
    xxhash64,
)

from clicktide.functions.event_time import (
    DAY_MS,
    MIN_TIMESTAMP_MS,
    HOUR_MS,
    MAX_TIMESTAMP_MS,
    Windows,
    floor_to,
)
from clicktide.functions.text import page_path

# 2**14 registers: at most 16 KiB per sketch and a standard error of 0.8%.
VISITOR_SKETCH_BITS = 14

# A rank error of about 0.04% at 99% confidence.
QUANTILE_SKETCH_SIZE = 8192

# The count error of a frequent-items sketch tracking m items is at most this factor * total rows / m.
FREQUENCY_ERROR_FACTOR = 3.5

# Number of input partitions whose sketches are merged in one task before the final merge.
MERGE_FAN_IN = 256

WINDOW_SKETCH_SCHEMA = "window_start_ms bigint, window_end_ms bigint, views bigint, visitors bigint, sketch binary"
DAILY_SKETCH_SCHEMA = "page_path string, day_start_ms bigint, sketch binary"


def _visitor_sketch() -> Column:
    # HLL sketches ignore nulls and empty strings. Hash the user ID so that both count as visitors.
    return hll_sketch_agg(xxhash64("user_id"), VISITOR_SKETCH_BITS).alias("sketch")


def _visitor_estimate() -> Column:
    return hll_sketch_estimate("sketch").alias("visitors")


def build_window_sketches(views: DataFrame, windows: Windows) -> DataFrame:
    """Compute exact ``views``, estimated ``visitors`` and the underlying HLL ``sketch`` per window.

    Each view is added only to its pane's sketch; pane sketches are then merged into windows.
    """
    pane_start = floor_to(
        "ts_ms", math.gcd(windows.size_ms, windows.slide_ms), windows.offset_ms
    )
    pane_sketches = (
        views.filter(col("ts_ms").isNotNull())
        .groupBy(pane_start.alias("pane_ms"))
        .agg(count("*").alias("views"), _visitor_sketch())
    )
    return combine_window_sketches(
        windows.with_end(windows.assign(pane_sketches, "pane_ms"))
    )


def combine_window_sketches(parts: DataFrame) -> DataFrame:
    """Merge partial sketches and view counts into one row per window, as in ``build_window_sketches``."""
    combined = parts.groupBy("window_start_ms", "window_end_ms").agg(
        F.sum("views").alias("views"), hll_union_agg("sketch").alias("sketch")
    )
    return combined.select(
        "window_start_ms", "window_end_ms", "views", _visitor_estimate(), "sketch"
    )


def build_daily_page_sketches(views: DataFrame) -> DataFrame:
    """Build a visitor ``sketch`` per page and day."""
    return (
        views.filter(col("url").isNotNull() & col("ts_ms").isNotNull())
        .groupBy(
            page_path().alias("page_path"),
            floor_to("ts_ms", DAY_MS).alias("day_start_ms"),
        )
        .agg(_visitor_sketch())
    )


def combine_daily_sketches(parts: DataFrame) -> DataFrame:
    """Merge partial sketches into one sketch per page and day."""
    return parts.groupBy("page_path", "day_start_ms").agg(
        hll_union_agg("sketch").alias("sketch")
    )


def estimate_page_reach(daily: DataFrame) -> DataFrame:
    """Estimate each page's daily ``visitors``, plus a rollup across all input days in a row with a null day."""
    overall = daily.groupBy("page_path").agg(hll_union_agg("sketch").alias("sketch"))
    return daily.unionByName(overall, allowMissingColumns=True).select(
        "page_path", "day_start_ms", _visitor_estimate()
    )


def find_heavy_hitter_urls(
    views: DataFrame, *, share: float, error: float
) -> DataFrame:
    """Find URLs with at least ``share`` of all views, in one pass with a fixed number of counters.

    There are no false negatives. URLs below ``share - error`` are never reported, and each ``views`` estimate
    is off by at most ``error / 2`` of all views.
    """
    if not 0 < error < share:
        raise ValueError(
            f"the error must lie between zero and the share, not at {error}"
        )
    num_counters = lit(math.ceil(FREQUENCY_ERROR_FACTOR / (error / 2)))
    top_k = lit(math.ceil(1 / (share - error)))
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("url"), num_counters
    ).alias("sketch")
    combined_sketch = call_function(
        "approx_top_k_combine", col("sketch"), num_counters
    ).alias("sketch")
    merged = (
        views.filter(col("url").isNotNull())
        .select("url", floor(spark_partition_id() / MERGE_FAN_IN).alias("branch"))
        .groupBy("branch")
        .agg(partial_sketch, count("*").alias("n"))
        # Combining zero sketches raises an error. Group by a constant so that empty tasks skip the combine.
        .groupBy(lit("all"))
        .agg(combined_sketch, F.sum("n").alias("n"))
    )
    return (
        merged.select(
            "n", inline(call_function("approx_top_k_estimate", col("sketch"), top_k))
        )
        .filter(col("count") >= col("n") * (share - error / 2))
        .select(col("item").alias("url"), col("count").alias("views"))
    )


def estimate_delay_quantiles(views: DataFrame, *, percents: Sequence[int]) -> DataFrame:
    """Estimate percentiles of the delay between event time and arrival time, per arrival hour."""
    arrival_ms = unix_millis("received_at")
    overflow_bound = when(col("ts_ms") < 0, MAX_TIMESTAMP_MS).otherwise(
        MIN_TIMESTAMP_MS
    )
    delay = coalesce(try_subtract(arrival_ms, "ts_ms"), overflow_bound)
    hourly_sketches = (
        views.filter(col("ts_ms").isNotNull())
        .groupBy(floor_to(arrival_ms, HOUR_MS).alias("hour_start_ms"))
        .agg(
            count("*").alias("views"),
            kll_sketch_agg_bigint(delay, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([percent / 100 for percent in percents])
    )
    return hourly_sketches.select(
        "hour_start_ms", "views", posexplode(quantiles).alias("place", "delay_ms")
    ).select(
        "hour_start_ms",
        lit(list(percents))[col("place")].alias("percent"),
        "views",
        "delay_ms",
    )
