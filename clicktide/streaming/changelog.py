"""Running counts per key, emitted for every row rather than once per batch as in a streaming aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by

from clicktide.operators import ordered
from clicktide.sinks.tables import AppendTable, KeyedTable
from clicktide.streaming.arrival import ArrivalTracker
from clicktide.streaming.runner import MicroBatch, Run


def log_running_count(
    run: Run, stream: DataFrame, *, key: str, order: Sequence[str], name: str
) -> DataFrame:
    """Append each row to the output table ``changelog`` with its per-key running count in the column ``name``."""
    stream = stream.withColumn(name, lit(1).cast("bigint"))
    changelog = AppendTable(run.output / "changelog", stream.schema)
    latest_by_key = KeyedTable(run.checkpoint / "last_rows", stream.schema, key=[key])
    arrival_tracker = ArrivalTracker(run)

    def process_batch(batch: MicroBatch) -> None:
        df = batch.cache(batch.rows)
        prev_progress, _ = arrival_tracker.advance(df, batch.id)
        # Each key's latest logged row sorts first and seeds the running sum with the previous count.
        seeded_df = df.unionByName(
            batch.cache(latest_by_key.lookup(df, before=batch.id))
        )
        counts_df = ordered.running(
            seeded_df, keys=[key], order=order, **{name: ordered.total(col(name))}
        )
        appended_df = changelog.append(prev_progress.newer(counts_df), batch.id)
        latest_exprs = [
            max_by(column, name).alias(column)
            for column in appended_df.drop(key).columns
        ]
        latest_by_key.upsert(appended_df.groupBy(key).agg(*latest_exprs), batch.id)

    run.consume(stream, process_batch)
    return changelog.read()
