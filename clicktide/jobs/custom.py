"""Streaming jobs that run user-defined code, specified on the command line as ``module:name``."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from clicktide.functions.arrow import SMALL_INPUT_BATCHES
from clicktide.functions.event_time import Windows
from clicktide.jobs.registry import stream_job
from clicktide.operators import custom_aggregate, custom_state, records
from clicktide.operators.custom_aggregate import Aggregate
from clicktide.operators.custom_state import CoGroupFunction, KeyedStateProcessor
from clicktide.operators.windows import drop_null_keys
from clicktide.session import settings, get_unset_defaults
from clicktide.sinks.tables import AppendTable, KeyedTable
from clicktide.sources.feeds import ORDER_FEED, PAGE_VIEWS
from clicktide.streaming.arrival import ArrivalTracker
from clicktide.streaming.memory import HistoryStore
from clicktide.streaming.runner import MicroBatch, Run


@stream_job("columns")
def custom_flat_map(
    run: Run, *, views: str, function: Callable[[dict], Iterable[dict]], columns: str
) -> DataFrame:
    """Flat-map a function over views and append its output, with the given columns, to the 'rows' table."""
    return run.append_to(
        "rows",
        records.flat_map(
            run.stream(PAGE_VIEWS, views).drop("received_at"), function, columns
        ),
    )


@stream_job("key", "size_ms", "slide_ms")
def custom_window_aggregate(
    run: Run,
    *,
    views: str,
    aggregate: Aggregate,
    key: str | None = None,
    size_ms: int = 10_000,
    slide_ms: int | None = None,
    where: str = "true",
) -> DataFrame:
    """Aggregate views matching a SQL predicate by key column and window, and upsert into the 'results' table.

    The aggregate is site-wide if no key is given, and windows are tumbling if no slide is given. State holds
    one partial aggregate per key and window, never raw views. Late views update the windows they belong to.
    """
    windows = Windows(size_ms, size_ms if slide_ms is None else slide_ms)
    key_cols = [] if key is None else [key]
    stream = drop_null_keys(
        run.stream(PAGE_VIEWS, views).filter(where), [*key_cols, "ts_ms"]
    ).drop("received_at")
    group_fields = [
        f"{name} {dtype}" for name, dtype in stream.dtypes if name in key_cols
    ] + ["window_start_ms bigint"]
    group_cols = [*key_cols, "window_start_ms"]
    state_schema = ", ".join([*group_fields, "_partial binary"])
    result_schema = ", ".join(
        [*group_fields, "window_end_ms bigint", aggregate.result_field]
    )
    state_table = KeyedTable(
        run.checkpoint / "partials",
        state_schema,
        key=group_cols,
        time="window_start_ms",
    )
    result_table = KeyedTable(run.output / "results", result_schema, key=group_cols)

    def process_batch(batch: MicroBatch) -> None:
        partials_df = custom_aggregate.compute_window_partials(
            batch.rows, aggregate, windows, key_cols
        )
        if batch.id:
            partials_df = batch.cache(partials_df).unionByName(
                state_table.lookup(partials_df, before=batch.id)
            )
        merged_df = batch.cache(
            custom_aggregate.merge_partials(
                partials_df, aggregate, group_cols, with_result=True
            )
        )
        state_table.upsert(merged_df, batch.id)
        result_table.upsert(windows.with_end(merged_df), batch.id)

    with settings(run.spark, get_unset_defaults(run.spark, SMALL_INPUT_BATCHES)):
        run.consume(stream, process_batch)
    return result_table.read()


@stream_job("key", by_arrival=True)
def custom_keyed_state(
    run: Run,
    *,
    views: str,
    logic: KeyedStateProcessor,
    key: str = "user_id",
    where: str = "true",
) -> DataFrame:
    """Run a stateful processor over each key's views in arrival order and append its output to the 'rows' table.

    The key is a SQL expression. Views that have a null key or do not match the SQL predicate are skipped.
    """
    output_table = AppendTable(run.output / "rows", logic.columns)
    state_table = KeyedTable(
        run.checkpoint / "states",
        custom_state.STATE_SCHEMA,
        key=["_key"],
        required="_state",
    )
    arrival_tracker = ArrivalTracker(run)

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.cache(batch.rows)
        arrival_tracker.advance(batch_df, batch.id)
        result_df = batch.cache(
            custom_state.run_by_key(
                batch_df, state_table.lookup(batch_df, before=batch.id), logic
            )
        )
        output_table.append(
            result_df.filter(col("row").isNotNull()).select("row.*"), batch.id
        )
        state_table.upsert(result_df.filter(col("row").isNull()), batch.id)

    stream = (
        run.stream(PAGE_VIEWS, views)
        .filter(where)
        .withColumn("_key", expr(key).cast("string"))
    )
    run.consume(drop_null_keys(stream, ["_key"]).drop("received_at"), process_batch)
    return output_table.read()


@stream_job("columns", "order_key", "view_key", "size_ms")
def custom_window_cogroup(
    run: Run,
    *,
    orders: str,
    views: str,
    function: CoGroupFunction,
    columns: str,
    order_key: str = "user_id",
    view_key: str = "user_id",
    size_ms: int = 5_000,
) -> DataFrame:
    """Cogroup orders and views by key and tumbling window, apply a function, and upsert into the 'rows' table.

    The keys are SQL expressions. Rows with a null key or timestamp are skipped. Whenever a window receives a row,
    however late, the function reruns on both full groups and replaces all previous output for that key and window.
    """
    group_cols = ["key", "window_start_ms"]
    windows = Windows.tumbling(size_ms)
    inputs = {
        name: windows.assign(
            drop_null_keys(
                run.stream(feed, path).withColumn("key", expr(key).cast("string")),
                ["key"],
            )
        )
        for name, feed, path, key in [
            ("orders", ORDER_FEED, orders, order_key),
            ("views", PAGE_VIEWS, views, view_key),
        ]
    }
    orders_df, views_df = (
        df.drop("received_at").withColumn("feed", lit(name))
        for name, df in inputs.items()
    )
    stream = orders_df.unionByName(views_df, allowMissingColumns=True)
    history = HistoryStore(
        run.checkpoint / "rows", stream.schema, time="window_start_ms"
    )
    schema = f"key string, window_start_ms bigint, row_no int, {columns}"
    table = KeyedTable(run.output / "rows", schema, key=group_cols, required="row_no")

    def process_batch(batch: MicroBatch) -> None:
        new_df = history.admit(
            batch.rows.distinct(), batch.id, ["feed", "seq", "window_start_ms"]
        )
        combined_df = new_df.unionByName(history.recall(new_df, group_cols, batch))
        left_df, right_df = (
            combined_df.filter(col("feed") == name).select(
                *df.drop("received_at").columns
            )
            for name, df in inputs.items()
        )
        table.upsert(
            custom_state.cogroup(left_df, right_df, group_cols, function, columns),
            batch.id,
        )

    run.consume(stream, process_batch)
    return table.read().drop("row_no")
