"""Queries over the app and provider payment logs."""

from pyspark.sql import DataFrame, SparkSession

from clicktide import jobs
from clicktide.functions.event_time import SECOND_MS
from clicktide.operators import payments
from clicktide.plans import sql
from clicktide.sources.feeds import APP_PAYMENTS, ORDER_FEED, PROVIDER_PAYMENTS
from clicktide.storage import materialize
from clicktide.streaming.runner import Run


def _input_paths(data_dir: str) -> dict[str, str]:
    return {
        "app": APP_PAYMENTS.path(data_dir),
        "provider": PROVIDER_PAYMENTS.path(data_dir),
    }


def _read_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return APP_PAYMENTS.table(spark, data_dir), PROVIDER_PAYMENTS.table(spark, data_dir)


def connect_payment_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the app and provider payment logs into a common schema."""
    return jobs.payments.connect_payment_logs(Run.once(spark), **_input_paths(data_dir))


CONNECT_PAYMENT_LOGS_SQL = """
SELECT 'app' AS side, seq, order_id, source AS channel, CAST(NULL AS VARCHAR) AS status, ts_ms FROM app_payments
UNION
SELECT 'provider', seq, order_id, platform, status, ts_ms FROM provider_payments"""


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match app records to provider notifications up to five seconds later, keeping unmatched rows from both logs."""
    return jobs.payments.reconcile_payments(Run.once(spark), **_input_paths(data_dir))


RECONCILE_PAYMENTS_SQL = f"""
WITH records AS (
    SELECT *, lead(seq) OVER own AS next_seq, lead(ts_ms) OVER own AS next_ms,
           CASE WHEN lead(ts_ms) OVER own <= ts_ms + 5000 THEN lead(side) OVER own END AS next_in_time
    FROM ({CONNECT_PAYMENT_LOGS_SQL}) WHERE order_id IS NOT NULL AND ts_ms IS NOT NULL
    WINDOW own AS (PARTITION BY order_id ORDER BY ts_ms, side, seq)),
matches AS (
    SELECT order_id, 'matched' AS outcome, seq AS app_seq, ts_ms AS app_ts_ms,
           next_seq AS provider_seq, next_ms AS provider_ts_ms
    FROM records WHERE side = 'app' AND next_in_time = 'provider')
SELECT * FROM matches
UNION ALL
SELECT order_id, 'provider_missing', seq, ts_ms, NULL, NULL FROM records WHERE side = 'app' AND next_in_time IS NULL
UNION ALL
SELECT order_id, 'app_missing', NULL, NULL, seq, ts_ms FROM records
WHERE side = 'provider' AND seq NOT IN (SELECT provider_seq FROM matches)"""


def provider_reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total and matched notification counts and mean notification latency per provider and hour."""
    records = materialize(
        payments.deduplicate_payment_records(*_read_tables(spark, data_dir)).drop(
            "status"
        )
    )
    return payments.build_provider_report(
        payments.reconcile(records, wait_ms=5 * SECOND_MS)
    )


PROVIDER_RECONCILIATION_REPORT_SQL = f"""
SELECT platform, {sql.floor_to_sql("provider_ts_ms", 3_600_000)} AS hour_start_ms, count(*) AS notices,
       count(app_seq) AS matched, avg(provider_ts_ms - app_ts_ms) AS mean_wait_ms
FROM ({RECONCILE_PAYMENTS_SQL}) JOIN (SELECT DISTINCT seq, platform FROM provider_payments) ON seq = provider_seq
GROUP BY ALL"""


def payment_history_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join app records to provider notifications on ``order_id`` with no time bound."""
    return jobs.payments.payment_history_join(Run.once(spark), **_input_paths(data_dir))


PAYMENT_HISTORY_JOIN_SQL = """
SELECT order_id, app.seq AS app_seq, source, app.ts_ms AS app_ts_ms,
       provider.seq AS provider_seq, platform, status, provider.ts_ms AS provider_ts_ms
FROM (SELECT DISTINCT * FROM app_payments) AS app
JOIN (SELECT DISTINCT * FROM provider_payments) AS provider USING (order_id)"""


def unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment records with no matching ``order_id`` in the other log."""
    return payments.find_unmatched_records(*_read_tables(spark, data_dir))


UNMATCHED_PAYMENTS_SQL = f"""
WITH records AS ({CONNECT_PAYMENT_LOGS_SQL})
SELECT side, seq, order_id, ts_ms FROM records AS own
WHERE NOT EXISTS (SELECT 1 FROM records AS other WHERE other.order_id = own.order_id AND other.side <> own.side)"""


def order_payment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per hour that reached each payment stage: attempt, provider response and settlement."""
    return payments.compute_payment_funnel(
        ORDER_FEED.table(spark, data_dir), *_read_tables(spark, data_dir)
    )


ORDER_PAYMENT_FUNNEL_SQL = f"""
WITH orders AS (
    SELECT min(ts_ms) AS ts_ms, order_id IN (SELECT order_id FROM app_payments) AS has_try,
           order_id IN (SELECT order_id FROM provider_payments) AS has_notice,
           order_id IN (SELECT order_id FROM provider_payments WHERE translate(status, 'SETLD', 'setld') = 'settled')
               AS has_settlement
    FROM order_feed WHERE order_id IS NOT NULL AND ts_ms IS NOT NULL GROUP BY order_id)
SELECT {sql.floor_to_sql("ts_ms", 3_600_000)} AS hour_start_ms, count(*) AS orders,
       count(*) FILTER (WHERE has_try) AS tried,
       count(*) FILTER (WHERE has_try AND has_notice) AS answered,
       count(*) FILTER (WHERE has_try AND has_settlement) AS settled
FROM orders GROUP BY ALL"""
