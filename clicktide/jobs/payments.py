"""Streaming jobs that process the app and provider payment logs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from clicktide.functions.event_time import floor_to, saturating_add
from clicktide.jobs.registry import stream_job
from clicktide.operators import payments
from clicktide.operators.skew import Salting
from clicktide.sinks.tables import AppendTable, KeyedTable
from clicktide.sources.feeds import APP_PAYMENTS, PROVIDER_PAYMENTS
from clicktide.storage import Location
from clicktide.streaming.memory import HistoryStore
from clicktide.streaming.runner import MicroBatch, Run


class _PaymentStore(HistoryStore):
    """Stores payment records in the common schema, deduplicating any that the logs replay."""

    def __init__(
        self, location: Location, *, sorted_by: str = "ts_ms", is_output: bool = True
    ):
        super().__init__(
            location, payments.RECORD_SCHEMA, time=sorted_by, is_output=is_output
        )

    def take_in(self, df: DataFrame, batch_id: int) -> DataFrame:
        # Duplicates also match on the sort column, and including it in the key lets the lookup prune most history.
        return self.admit(df.distinct(), batch_id, ["side", "seq", self.time])


def _read_payment_streams(run: Run, app: str, provider: str) -> DataFrame:
    return payments.union_payment_logs(
        run.stream(APP_PAYMENTS, app), run.stream(PROVIDER_PAYMENTS, provider)
    )


@stream_job()
def connect_payment_logs(run: Run, *, app: str, provider: str) -> DataFrame:
    """Normalize both payment logs to a common schema and write them to the records table."""
    records = _PaymentStore(run.output / "records")
    run.consume(
        _read_payment_streams(run, app, provider),
        lambda batch: records.take_in(batch.rows, batch.id),
    )
    return records.read()


@stream_job("wait_ms")
def reconcile_payments(
    run: Run, *, app: str, provider: str, wait_ms: int = 5_000
) -> DataFrame:
    """Upsert matched payments and unmatched records from either log into the outcomes table.

    Each record triggers a recomputation of its order's outcomes near its event time, so a late provider
    notification still resolves an earlier mismatch. Records with no order ID or timestamp are quarantined.
    """
    bucket_size_ms = wait_ms + 1
    bucket_key = ["order_id", "slot_ms"]
    bucket_start = floor_to("ts_ms", bucket_size_ms)
    quarantine = _PaymentStore(run.output / "quarantine")
    records = HistoryStore(
        run.checkpoint / "records",
        f"{payments.RECORD_SCHEMA}, slot_ms bigint",
        time="slot_ms",
    )
    outcomes = KeyedTable(
        run.output / "outcomes",
        f"{payments.OUTCOME_SCHEMA}, slot_ms bigint",
        key=bucket_key,
        required="outcome",
    )

    def get_neighboring_buckets(df: DataFrame, radius: int) -> DataFrame:
        buckets = array(
            *[
                saturating_add("slot_ms", i * bucket_size_ms)
                for i in range(-radius, radius + 1)
            ]
        )
        return df.select("order_id", explode(buckets).alias("slot_ms")).distinct()

    def process_batch(batch: MicroBatch) -> None:
        quarantine.take_in(batch.rows.filter(~payments.is_reconcilable()), batch.id)
        valid_df = (
            batch.rows.filter(payments.is_reconcilable())
            .distinct()
            .withColumn("slot_ms", bucket_start)
        )
        new_df = records.admit(valid_df, batch.id, ["side", "seq", "slot_ms"])
        # A new record can change outcomes one time bucket away, and those depend on records one bucket further out.
        context_df = new_df.unionByName(
            records.recall(get_neighboring_buckets(new_df, 2), bucket_key, batch)
        )
        updates_df = payments.reconcile_per_record(
            context_df, wait_ms=wait_ms
        ).withColumn("slot_ms", bucket_start)
        if batch.id:
            updates_df = Salting.measure(bucket_key, left=context_df).join(
                updates_df, get_neighboring_buckets(new_df, 1), "left_semi"
            )
        outcomes.upsert(updates_df, batch.id)

    run.consume(_read_payment_streams(run, app, provider), process_batch)
    return outcomes.read().drop("slot_ms")


@stream_job()
def payment_history_join(run: Run, *, app: str, provider: str) -> DataFrame:
    """Join app records to provider notifications on order ID and append to the pairs table. State never expires."""
    records = _PaymentStore(
        run.checkpoint / "records", sorted_by="order_id", is_output=False
    )
    pairs = AppendTable(
        run.output / "pairs",
        payments.join_by_order(records.empty(), records.empty()).schema,
    )

    def process_batch(batch: MicroBatch) -> None:
        new_df = records.take_in(batch.rows, batch.id)
        history_df = records.recall(new_df, ["order_id"], batch)
        new_app_pairs_df = payments.join_by_order(
            new_df, new_df.unionByName(history_df)
        )
        pairs.append(
            new_app_pairs_df.unionByName(payments.join_by_order(history_df, new_df)),
            batch.id,
        )

    run.consume(
        _read_payment_streams(run, app, provider).filter(col("order_id").isNotNull()),
        process_batch,
    )
    return pairs.read()
