"""Per-user processing-time timers backed by Spark's state store.

Processing time is used as the stream's event time. Each timer is a group in an append-mode aggregation,
which Spark buffers until the watermark passes it, then emits once and evicts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, unix_millis, when

# Parquet input throughput per core for the timer log. Only seq and user_id are read, and nothing is formatted.
CORE_BYTES_PER_SECOND = 4 * 2**20


def build_timer_log(views: DataFrame, *, after_ms: int) -> DataFrame:
    """Return a stream with an ``arrived`` row per view and a ``timer`` row per user and due time.

    ``clock_ms`` is when the row was logged. A view's arrival time is its micro-batch's start time, which Spark
    preserves on replay. A user's views in one batch therefore share a timer and are aggregated map-side,
    even for hot keys. Views with a null ``user_id`` are logged, but set no timer and have a null ``due_ms``.
    """
    now = current_timestamp()
    has_user = col("user_id").isNotNull()
    due_ms = when(has_user, unix_millis("arrived_at") + after_ms)
    time_cols = due_ms.alias("due_ms"), unix_millis(now).alias("clock_ms")
    arrivals = views.select("seq", "user_id", now.alias("arrived_at"))

    # One heartbeat row with a null user_id per batch advances the watermark while the source is idle.
    heartbeat = views.sparkSession.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    fired_timers = (
        arrivals.unionByName(
            heartbeat.select(now.alias("arrived_at")), allowMissingColumns=True
        )
        .withWatermark("arrived_at", f"{after_ms} milliseconds")
        .groupBy("user_id", "arrived_at")
        .agg(F.min(when(has_user, col("seq"))).alias("seq"))
        .filter(col("seq").isNotNull())
    )
    return arrivals.select(
        lit("arrived").alias("kind"), "seq", "user_id", *time_cols
    ).unionByName(
        fired_timers.select(lit("timer").alias("kind"), "seq", "user_id", *time_cols)
    )
