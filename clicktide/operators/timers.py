"""Event-time timers implemented as a join instead of per-key callbacks.

Event time advances only at *ticks*: views whose timestamp exceeds that of all earlier views. A timer fires
at the first tick past its threshold, so firing is an as-of join of timers to ticks on event time.
The ``traced`` inputs are views annotated with ``high_water_ms``, the high-water mark when they arrived.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from clicktide.functions.event_time import Windows, saturating_add
from clicktide.operators import ordered
from clicktide.operators.watermarks import watermark

TIMER_LOG_SCHEMA = (
    "kind string, seq bigint, user_id string, time_ms bigint, watermark_ms bigint"
)
USER_TIMER_SCHEMA = "user_id string, due_ms bigint, seq bigint, beyond_ms bigint"

WINDOW_REPORT_SCHEMA = "url string, window_start_ms bigint, window_end_ms bigint, first_seq bigint, reported_seq bigint, views bigint"
WINDOW_TIMER_SCHEMA = (
    "url string, window_start_ms bigint, views bigint, seq bigint, beyond_ms bigint"
)


def fire_timers(
    timers: DataFrame, traced: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Add ``tick_seq`` and ``tick_ms`` of the first tick after each timer's ``beyond_ms``, or null if there is none.

    Timers are identified by ``seq``. ``row_count`` is an optional estimate of the number of timers and ticks.
    """
    ticks = traced.filter(
        col("high_water_ms").isNull() | (col("ts_ms") > col("high_water_ms"))
    ).select("seq", col("ts_ms").alias("beyond_ms"), lit(0).alias("is_timer"))
    is_tick = col("is_timer") == 0
    # Ticks increase monotonically in both time and seq, so both suffix minimums come from the same tick.
    matched = ordered.running(
        timers.withColumn("is_timer", lit(1)).unionByName(
            ticks, allowMissingColumns=True
        ),
        order=["beyond_ms", "is_timer", "seq"],
        row_count=row_count,
        tick_seq=ordered.suffix_min(when(is_tick, col("seq"))),
        tick_ms=ordered.suffix_min(when(is_tick, col("beyond_ms"))),
    )
    return matched.filter(~is_tick).drop("is_timer")


def fire_timers_at_end(timers: DataFrame) -> DataFrame:
    """Add null tick columns, as ``fire_timers`` does for timers still pending at the end of the input."""
    return timers.withColumns(
        {"tick_seq": lit(None).cast("bigint"), "tick_ms": lit(None).cast("bigint")}
    )


def _firing_threshold(due_ms: Column, delay_ms: int) -> Column:
    """Return the time a tick must exceed to follow the timer's source view and advance the watermark to ``due_ms``."""
    return greatest(saturating_add(due_ms, delay_ms), "high_water_ms", "ts_ms").alias(
        "beyond_ms"
    )


def user_timers(traced: DataFrame, *, after_ms: int) -> DataFrame:
    """Create a user timer for each view, due ``after_ms`` after its event time."""
    due_ms = saturating_add("ts_ms", after_ms)
    return traced.select(
        "user_id", due_ms.alias("due_ms"), "seq", _firing_threshold(due_ms, 0)
    )


def build_arrival_log(traced: DataFrame) -> DataFrame:
    """Return one ``arrived`` row per view, with the watermark at its arrival."""
    return traced.select(
        lit("arrived").alias("kind"),
        "seq",
        "user_id",
        col("ts_ms").alias("time_ms"),
        watermark(0).alias("watermark_ms"),
    )


def build_firing_log(fired_timers: DataFrame) -> DataFrame:
    """Return one ``timer`` row per firing, deduplicated by user, due time and tick."""
    firings = fired_timers.groupBy("user_id", "due_ms", "tick_ms").agg(
        F.min("seq").alias("seq")
    )
    return firings.select(
        lit("timer").alias("kind"),
        "seq",
        "user_id",
        col("due_ms").alias("time_ms"),
        watermark(0, "tick_ms").alias("watermark_ms"),
    )


def window_timers(traced: DataFrame, windows: Windows, *, delay_ms: int) -> DataFrame:
    """Compute partial view counts per URL, each with a timer due at the last millisecond of its window."""
    return (
        windows.assign(traced)
        .groupBy(
            "url",
            "window_start_ms",
            _firing_threshold(
                saturating_add("window_start_ms", windows.size_ms - 1), delay_ms
            ),
        )
        .agg(count("*").alias("views"), F.min("seq").alias("seq"))
    )


def build_window_reports(fired_timers: DataFrame, windows: Windows) -> DataFrame:
    """Return the view count since the window's previous report, per URL, window and tick."""
    reports = fired_timers.groupBy(
        "url", "window_start_ms", col("tick_seq").alias("reported_seq")
    ).agg(F.min("seq").alias("first_seq"), F.sum("views").alias("views"))
    return windows.with_end(reports)
