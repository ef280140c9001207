"""Reports of each user's cumulative view count at fixed event-time intervals, starting from their first view.

Reports continue while a user is idle, so they are never materialized individually. An *increment* marks a report
time at which a user's total increases, and a *run* is the sequence of equal reports until the next increment.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    try_add,
)

from clicktide.functions.event_time import MAX_TIMESTAMP_MS, saturating_add
from clicktide.operators import ordered
from clicktide.operators.users import filter_timed_user_views

TOTAL_SCHEMA = "user_id string, report_ms bigint, added bigint, views bigint"


def compute_report_increments(
    views: DataFrame, *, period_ms: int, known: DataFrame | None = None
) -> DataFrame:
    """Count the newly included views (``added``) per user and report time.

    A user's reports fall at whole periods after ``start_ms``, the timestamp of their first received view.
    ``known`` provides the ``start_ms`` of previously seen users.
    """
    rows = filter_timed_user_views(views).select(
        "user_id", "ts_ms", lit(1).alias("is_view"), "seq"
    )
    if known is not None:
        start_times = known.select("user_id", col("start_ms").alias("ts_ms")).distinct()
        rows = rows.unionByName(
            start_times.withColumns({"is_view": lit(0), "seq": lit(0)})
        )
    with_start_time = ordered.running(
        rows,
        keys=["user_id"],
        order=["is_view", "seq"],
        start_ms=ordered.first(col("ts_ms")),
    )

    earliest_ms = greatest("ts_ms", saturating_add("start_ms", period_ms))
    offset_ms = pmod(
        col("start_ms") % period_ms - earliest_ms % period_ms, lit(period_ms)
    )
    report_ms = coalesce(try_add(earliest_ms, offset_ms), lit(MAX_TIMESTAMP_MS))
    return (
        with_start_time.filter(col("is_view") == 1)
        .groupBy("user_id", "start_ms", report_ms.alias("report_ms"))
        .agg(count("*").alias("added"))
    )


def with_running_totals(recent_increments: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the cumulative ``views`` to each user's most recent increments, given the user's final ``total``."""
    recent_totals = recent_increments.groupBy("user_id").agg(
        F.sum("added").alias("recent")
    )
    prior_totals = recent_totals.join(totals, "user_id").select(
        "user_id", (col("total") - col("recent")).alias("earlier")
    )
    running_totals = ordered.running(
        recent_increments,
        keys=["user_id"],
        order=["report_ms"],
        views=ordered.total(col("added")),
    )
    return running_totals.join(prior_totals, "user_id").withColumn(
        "views", col("views") + col("earlier")
    )


def build_periodic_reports(
    increments: DataFrame, *, period_ms: int, now_ms: int | None
) -> DataFrame:
    """Return the first and last report time of each run, considering only reports before ``now_ms``."""
    now = lit(now_ms).cast("bigint")
    first_report_ms = col("report_ms")
    due_increments = increments.filter(first_report_ms < now).select(
        "user_id", "report_ms", "views"
    )
    runs = ordered.running(
        due_increments,
        keys=["user_id"],
        order=[first_report_ms],
        next_report_ms=ordered.next_value(first_report_ms),
    )
    upper_bound_ms = least("next_report_ms", now) - 1
    last_report_ms = upper_bound_ms - pmod(
        upper_bound_ms % period_ms - first_report_ms % period_ms, lit(period_ms)
    )
    return runs.select(
        "user_id",
        "views",
        first_report_ms.alias("first_report_ms"),
        last_report_ms.alias("last_report_ms"),
    )
