"""Conversion funnels and abandoned basket detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    least,
    lit,
    posexplode,
    try_subtract,
    when,
)

from clicktide.functions.event_time import HOUR_MS, floor_to, saturating_add
from clicktide.functions.text import page_path
from clicktide.operators import ordered
from clicktide.operators.users import filter_timed_user_views
from clicktide.storage import IterationCheckpointer

SLOT_KEY = ["user_id", "slot_ms"]
SLOT_SCHEMA = "user_id string, slot_ms bigint, first_basket bigint, last_basket bigint, first_order bigint, last_order bigint"


def step_funnel(
    views: DataFrame, orders: DataFrame, *, pages: Sequence[str], within_ms: int
) -> DataFrame:
    """Count the ``users`` who entered the funnel in each hour and reached each ``step_no`` within ``within_ms``.

    Each item in ``pages`` is a path, or a path prefix followed by ``*``. The final step, after the last page, is an
    order. Other events may occur between steps. The earliest match is always optimal, so steps are matched in
    reverse, linking each event to the next event of the following step. This takes one ordered pass per page, over
    progressively fewer rows and without a pairwise join.
    """
    if not pages:
        raise ValueError("a funnel needs at least one page")
    sort_cols = ["ts_ms", "is_order", "seq"]
    reached_cols = [f"reached_{len(pages) + 1}"]
    funnel = (
        filter_timed_user_views(orders)
        .select("user_id", "ts_ms", lit(1).alias("is_order"), lit(0).alias("seq"))
        .distinct()
    )
    funnel = funnel.withColumn(reached_cols[0], col("ts_ms"))
    checkpointer = IterationCheckpointer()
    for step_no, page in reversed(list(enumerate(pages, 1))):
        step_views = (
            filter_timed_user_views(views)
            .filter(_matches_page(page))
            .select("user_id", "ts_ms", lit(0).alias("is_order"), "seq")
        )
        # When a view matches two steps, its later-step row sorts first so the view cannot be its own successor.
        timeline = step_views.withColumn("is_own", lit(1)).unionByName(
            funnel.withColumn("is_own", lit(0)), True
        )
        running_aggs = {name: ordered.suffix_min(col(name)) for name in reached_cols}
        matched = ordered.running(
            timeline, keys=["user_id"], order=[*sort_cols, "is_own"], **running_aggs
        )
        reached_cols.append(f"reached_{step_no}")
        funnel = checkpointer.advance(
            matched.filter(col("is_own") == 1).withColumn(
                reached_cols[-1], col("ts_ms")
            )
        )

    depth = sum(
        when(col(name) <= saturating_add("ts_ms", within_ms), 1).otherwise(0)
        for name in reached_cols
    )
    user_counts = array(
        *[count_if(col("depth") > step_idx) for step_idx in range(len(reached_cols))]
    )
    return (
        funnel.groupBy(floor_to("ts_ms", HOUR_MS).alias("hour_start_ms"), "user_id")
        .agg(F.max(depth).alias("depth"))
        .groupBy("hour_start_ms")
        .agg(user_counts.alias("users"))
        .select("hour_start_ms", posexplode("users").alias("step_no", "users"))
        .withColumn("step_no", col("step_no") + 1)
    )


def _matches_page(pattern: str) -> Column:
    return (
        page_path().startswith(pattern[:-1])
        if pattern.endswith("*")
        else page_path() == pattern
    )


def basket_slots(events: DataFrame, *, wait_ms: int) -> DataFrame:
    """Aggregate basket views and orders (``is_order``) to first and last timestamps per user and ``wait_ms`` slot.

    Only the last basket view in a slot can trigger an alert, so no other state is needed.
    """
    basket_ts = when(~col("is_order"), col("ts_ms"))
    order_ts = when(col("is_order"), col("ts_ms"))
    ts_cols = {
        "first_basket": basket_ts,
        "last_basket": basket_ts,
        "first_order": order_ts,
        "last_order": order_ts,
    }
    return combine_slots(
        events.withColumns({"slot_ms": floor_to("ts_ms", wait_ms), **ts_cols})
    )


def combine_slots(slots: DataFrame) -> DataFrame:
    """Merge partial slot aggregates into one row per user and slot."""
    min_aggs = [F.min(name).alias(name) for name in ("first_basket", "first_order")]
    return slots.groupBy(*SLOT_KEY).agg(
        *min_aggs, *[F.max(name).alias(name) for name in ("last_basket", "last_order")]
    )


def basket_timers(slots: DataFrame, *, wait_ms: int) -> DataFrame:
    """Return each slot's timer (``basket_ts_ms``, ``alert_ms``) unless an event in that slot or the next cancels it."""
    next_slots = slots.select(
        "user_id",
        try_subtract("slot_ms", lit(wait_ms)).alias("slot_ms"),
        least("first_basket", "first_order").alias("next_ms"),
    )
    basket_ts = col("last_basket")
    alert_ts = saturating_add("last_basket", wait_ms)
    is_cancelled = coalesce(
        (col("last_order") >= basket_ts) | (col("next_ms") <= alert_ts), lit(False)
    )
    return (
        slots.join(next_slots, SLOT_KEY, "left")
        .filter(basket_ts.isNotNull() & ~is_cancelled)
        .select(*SLOT_KEY, basket_ts.alias("basket_ts_ms"), alert_ts.alias("alert_ms"))
    )
