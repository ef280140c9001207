"""Time-based holdout that excludes the most recent views from training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.event_time import MIN_TIMESTAMP_MS
from clicktide.operators.navigation import filter_navigable_views


def cutoff_ms(views: DataFrame, *, holdout_ms: int) -> int:
    """Return the timestamp ``holdout_ms`` before the latest navigable view."""
    latest_ms = filter_navigable_views(views).agg(F.max("ts_ms")).first()[0]
    return (
        MIN_TIMESTAMP_MS
        if latest_ms is None
        else max(latest_ms - holdout_ms, MIN_TIMESTAMP_MS)
    )
