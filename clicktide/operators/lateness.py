"""Windowed URL counts with watermarks and late data handling.

Input views must be *traced*, meaning each carries the high-water mark (``high_water_ms``) as of its arrival.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_millis, when

from clicktide.functions.event_time import Windows, saturating_add
from clicktide.operators import ordered
from clicktide.operators.watermarks import had_closed
from clicktide.storage import materialize

ON_TIME = "on_time"
TOLERATED = "tolerated"
TOO_LATE = "too_late"

# Reasons a job with bounded state excludes a row from its counts.
AHEAD, LATE = "ahead", "late"

URL_COUNT_SCHEMA = (
    "url string, window_start_ms bigint, window_end_ms bigint, views bigint"
)


@dataclass(frozen=True)
class LatenessPolicy:
    """A window fires once the watermark passes its end, then accepts late updates for ``allowed_lateness_ms``."""

    windows: Windows
    delay_ms: int
    allowed_lateness_ms: int = 0

    def classify(self, traced_views: DataFrame) -> DataFrame:
        """Return one row per view and window, with ``timing`` set to on time, tolerated or too late."""
        timing = (
            when(
                had_closed("window_end_ms", self.delay_ms + self.allowed_lateness_ms),
                TOO_LATE,
            )
            .when(had_closed("window_end_ms", self.delay_ms), TOLERATED)
            .otherwise(ON_TIME)
        )
        return self.windows.with_end(self.windows.assign(traced_views)).withColumn(
            "timing", timing
        )


def is_future_dated(max_lead_ms: int) -> Column:
    """Check whether event time exceeds arrival time by more than ``max_lead_ms``, which indicates clock skew."""
    return col("ts_ms") > saturating_add(unix_millis("received_at"), max_lead_ms)


def url_counts(windowed_views: DataFrame) -> DataFrame:
    """Count rows per URL and window."""
    return windowed_views.groupBy("url", "window_start_ms", "window_end_ms").agg(
        count("*").alias("views")
    )


def filter_accepted_views(classified_views: DataFrame) -> DataFrame:
    """Return views that arrived on time or within their window's allowed lateness."""
    return classified_views.filter(col("timing") != TOO_LATE)


def filter_too_late_views(classified_views: DataFrame) -> DataFrame:
    """Return views that arrived after their window's allowed lateness expired."""
    return classified_views.filter(col("timing") == TOO_LATE)


def compute_window_firings(classified_views: DataFrame) -> DataFrame:
    """Return every count a window emits: one for its on-time views, then one per tolerated late view (``late_seq``)."""
    late_seq = when(col("timing") == TOLERATED, col("seq")).alias("late_seq")
    increments = (
        filter_accepted_views(classified_views)
        .groupBy("url", "window_start_ms", "window_end_ms", late_seq)
        .agg(count("*").alias("views"), F.min("seq").alias("seq"))
    )
    running_counts = ordered.running(
        materialize(increments),
        keys=["url", "window_start_ms"],
        order=["seq"],
        views=ordered.total(col("views")),
    )
    return running_counts.select(
        "url", "window_start_ms", "window_end_ms", "views", "late_seq"
    )
