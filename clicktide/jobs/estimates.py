"""Jobs that estimate distinct visitors with bounded-size sketches instead of storing visitor IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clicktide.functions.event_time import (
    MIN_TIMESTAMP_MS,
    HOUR_MS,
    MAX_TIMESTAMP_MS,
    MINUTE_MS,
    Windows,
)
from clicktide.jobs.registry import batch_job, stream_job
from clicktide.operators import sketches
from clicktide.sinks.tables import KeyedTable
from clicktide.sources.feeds import PAGE_VIEWS
from clicktide.storage import Location
from clicktide.streaming.runner import MicroBatch, Run


@stream_job("size_ms", "slide_ms")
def approx_unique_visitors(
    run: Run, *, views: str, size_ms: int = HOUR_MS, slide_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Maintain site-wide view counts and approximate distinct visitors per sliding window in the 'visitors' table.

    Each window's only state is its output row, which holds a sketch of at most 16 KiB.
    """
    windows = Windows(size_ms, slide_ms)
    table = KeyedTable(
        run.output / "visitors",
        sketches.WINDOW_SKETCH_SCHEMA,
        key=["window_start_ms"],
        time="window_start_ms",
    )

    def process_batch(batch: MicroBatch) -> None:
        table.merge(
            sketches.build_window_sketches(batch.rows, windows),
            batch.id,
            sketches.combine_window_sketches,
        )

    run.consume(run.stream(PAGE_VIEWS, views).select("user_id", "ts_ms"), process_batch)
    return table.read().drop("sketch")


def _daily_sketch_table(output: Location) -> KeyedTable:
    key_cols = ["page_path", "day_start_ms"]
    return KeyedTable(
        output / "daily_sketches",
        sketches.DAILY_SKETCH_SCHEMA,
        key=key_cols,
        time="day_start_ms",
    )


@stream_job()
def page_reach_summaries(run: Run, *, views: str) -> DataFrame:
    """Maintain one visitor sketch per page and day in the 'daily_sketches' table."""
    table = _daily_sketch_table(run.output)
    run.consume(
        run.stream(PAGE_VIEWS, views).select("user_id", "url", "ts_ms"),
        lambda batch: table.merge(
            sketches.build_daily_page_sketches(batch.rows),
            batch.id,
            sketches.combine_daily_sketches,
        ),
    )
    return table.read()


@batch_job
def approx_page_reach(
    spark: SparkSession,
    *,
    summaries_output: str,
    first_day_ms: int = MIN_TIMESTAMP_MS,
    last_day_ms: int = MAX_TIMESTAMP_MS
) -> DataFrame:
    """Estimate distinct visitors per page, daily and over a date range, from the output of page_reach_summaries."""
    daily_df = _daily_sketch_table(Location(spark, summaries_output)).read()
    return sketches.estimate_page_reach(
        daily_df.filter(col("day_start_ms").between(first_day_ms, last_day_ms))
    )
