"""An incrementally maintained hourly rollup of view counts and exact distinct visitors per URL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from clicktide.operators import visitors
from clicktide.sinks.tables import KeyedTable
from clicktide.streaming.memory import HistoryStore
from clicktide.streaming.runner import MicroBatch, Run

GROUP_KEYS = ["url", "hour_start_ms"]


class HourlyRollup:
    """Maintains the output table ``hourly_urls`` and checkpoints the users already counted per URL and hour."""

    def __init__(self, run: Run):
        self.table = KeyedTable(
            run.output / "hourly_urls",
            "url string, hour_start_ms bigint, views bigint, visitors bigint",
            key=GROUP_KEYS,
            time="hour_start_ms",
        )
        self.counted_users = HistoryStore(
            run.checkpoint / "counted_users",
            "url string, hour_start_ms bigint, user_id string",
            time="hour_start_ms",
        )

    def add(self, views: DataFrame, batch: MicroBatch) -> DataFrame:
        """Add ``views`` to the rollup and return the updated rows. Views must not repeat those of earlier batches."""
        hourly_views = visitors.with_hour_start(views.filter(col("url").isNotNull()))
        user_view_counts = batch.cache(
            visitors.count_user_views_by_group(hourly_views, GROUP_KEYS)
        )
        new_visitors = self.counted_users.admit(
            user_view_counts.drop("views"), batch.id, [*GROUP_KEYS, "user_id"]
        )
        increments = (
            user_view_counts.unionByName(new_visitors, allowMissingColumns=True)
            .groupBy(*GROUP_KEYS)
            .agg(
                F.sum("views").alias("views"),
                count_if(col("views").isNull()).alias("visitors"),
            )
        )
        return self.table.accumulate(increments, batch.id)
