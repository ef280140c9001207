"""Conversion funnel and basket abandonment jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from clicktide.functions.event_time import MINUTE_MS, saturating_add
from clicktide.functions.text import page_path
from clicktide.jobs.joins import orders_and_views
from clicktide.jobs.registry import batch_job, stream_job
from clicktide.operators import funnels
from clicktide.operators.funnels import SLOT_KEY
from clicktide.operators.users import filter_timed_user_views
from clicktide.sinks.tables import KeyedTable
from clicktide.sources.feeds import ORDER_FEED, PAGE_VIEWS
from clicktide.streaming.bounded import EventClock, has_reached
from clicktide.streaming.memory import PendingRowStore
from clicktide.streaming.runner import MicroBatch, Run

ALERT_SCHEMA = "user_id string, slot_ms bigint, basket_ts_ms bigint, alert_ms bigint"


@batch_job
def ordered_step_funnel(
    spark: SparkSession,
    *,
    views: str,
    orders: str,
    pages: str = "/p/* /basket /checkout",
    within_ms: int = 30 * MINUTE_MS,
) -> DataFrame:
    """Count users per hour who visit the given pages in sequence and then place an order within a time limit.

    Pages are whitespace-separated paths. A trailing asterisk matches any path with that prefix.
    """
    input_dfs = PAGE_VIEWS.read(spark, views), ORDER_FEED.read(spark, orders)
    return funnels.step_funnel(*input_dfs, pages=pages.split(), within_ms=within_ms)


@stream_job("page", "wait_ms")
def abandoned_basket_alerts(
    run: Run,
    *,
    views: str,
    orders: str,
    page: str = "/basket",
    wait_ms: int = 30 * MINUTE_MS,
) -> DataFrame:
    """Maintain an 'alerts' table of basket views whose user did not order or revisit the basket before a timeout.

    An alert is emitted once event time reaches its deadline, and retracted if a late order or basket view cancels it.
    """
    if wait_ms < 1:
        raise ValueError(f"the wait must be positive, not {wait_ms}")
    slot_table = KeyedTable(
        run.checkpoint / "slots", funnels.SLOT_SCHEMA, key=SLOT_KEY, time="slot_ms"
    )
    alert_table = KeyedTable(
        run.output / "alerts",
        ALERT_SCHEMA,
        key=SLOT_KEY,
        time="slot_ms",
        required="alert_ms",
    )
    timer_store = PendingRowStore(run.checkpoint / "timers", ALERT_SCHEMA)
    clock = EventClock(run)

    def get_neighbour_slots(df: DataFrame, *offsets: int) -> DataFrame:
        slot_starts = array(
            *[saturating_add("slot_ms", offset * wait_ms) for offset in offsets]
        )
        return df.select("user_id", explode(slot_starts).alias("slot_ms")).distinct()

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.cache(batch.rows)
        _, now_ms = clock.advance(batch_df, batch.id)
        new_slots_df = batch.cache(
            funnels.basket_slots(
                batch_df.filter("is_order OR is_basket"), wait_ms=wait_ms
            )
        )
        slot_table.merge(new_slots_df, batch.id, funnels.combine_slots)

        # A row can cancel the timer in its own slot or the previous one, and each timer also depends on the next slot.
        affected_df = get_neighbour_slots(new_slots_df, -1, 0)
        slot_state_df = batch.cache(
            slot_table.lookup(
                get_neighbour_slots(new_slots_df, -1, 0, 1), before=batch.id + 1
            )
        )
        active_df = funnels.basket_timers(slot_state_df, wait_ms=wait_ms).join(
            affected_df, SLOT_KEY, "left_semi"
        )
        timers_df = batch.cache(
            active_df.unionByName(
                timer_store.load(before=batch.id).join(
                    affected_df, SLOT_KEY, "left_anti"
                )
            )
        )
        is_due = has_reached(now_ms, col("alert_ms"))
        retracted_df = alert_table.lookup(affected_df, before=batch.id).join(
            timers_df.filter(is_due), SLOT_KEY, "left_anti"
        )
        alert_table.upsert(
            timers_df.filter(is_due).unionByName(
                retracted_df.select(*SLOT_KEY), allowMissingColumns=True
            ),
            batch.id,
        )
        timer_store.save(timers_df.filter(~is_due), batch.id)

    event_flags = (col("feed") == "orders").alias("is_order"), (
        page_path() == page
    ).alias("is_basket")
    run.consume(
        filter_timed_user_views(orders_and_views(run, orders, views)).select(
            "user_id", "ts_ms", "received_at", *event_flags
        ),
        process_batch,
    )
    if run.end_of_input:
        final_batch_id = clock.end()
        alert_table.upsert(timer_store.load(before=final_batch_id), final_batch_id)
    return alert_table.read().drop("slot_ms")
