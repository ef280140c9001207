"""Reconciliation of app and provider payment logs. Both logs contain replayed rows, which are deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, lit, struct, when

from clicktide.functions.event_time import HOUR_MS, floor_to, saturating_add
from clicktide.operators import ordered
from clicktide.operators.skew import Salting, salted_join

APP, PROVIDER = "app", "provider"

RECORD_SCHEMA = "side string, seq bigint, order_id string, channel string, status string, ts_ms bigint"
OUTCOME_SCHEMA = "order_id string, outcome string, app_seq bigint, app_ts_ms bigint, provider_seq bigint, provider_ts_ms bigint"

# ``(?i)`` is case-insensitive for ASCII letters only, so Unicode look-alikes do not match.
SETTLED_PATTERN = r"(?i)\Asettled\z"


def union_payment_logs(app: DataFrame, provider: DataFrame) -> DataFrame:
    """Union both logs, batch or streaming, into a common schema tagged by ``side``. Duplicates are retained."""
    null_status = lit(None).cast("string").alias("status")
    return app.select(
        lit(APP).alias("side"),
        "seq",
        "order_id",
        col("source").alias("channel"),
        null_status,
        "ts_ms",
    ).unionByName(
        provider.select(
            lit(PROVIDER).alias("side"),
            "seq",
            "order_id",
            col("platform").alias("channel"),
            "status",
            "ts_ms",
        )
    )


def deduplicate_payment_records(app: DataFrame, provider: DataFrame) -> DataFrame:
    """Return the distinct records of both logs in their common schema."""
    return union_payment_logs(app, provider).distinct()


def is_reconcilable() -> Column:
    """Return whether a record has an order ID and a timestamp. Never null."""
    return col("order_id").isNotNull() & col("ts_ms").isNotNull()


def reconcile(records: DataFrame, *, wait_ms: int) -> DataFrame:
    """Match each app record with the provider notice that follows it within ``wait_ms``.

    The ``outcome`` is ``matched``, ``provider_missing`` or ``app_missing``. An app record that is followed
    within ``wait_ms`` by a retry for the same order is superseded and produces no row.
    """
    return (
        reconcile_per_record(records, wait_ms=wait_ms)
        .filter(col("outcome").isNotNull())
        .drop("ts_ms")
    )


def reconcile_per_record(records: DataFrame, *, wait_ms: int) -> DataFrame:
    """Return each record's ``ts_ms`` and its ``reconcile`` output row; ``outcome`` is null if it produces none.

    A match is emitted on the provider notice. An outcome depends only on the two adjacent records, and only if
    they are within ``wait_ms``, so a heavily skewed order is spread across tasks like any other key.
    """
    is_notice = col("side") == PROVIDER
    record = struct(is_notice.alias("is_notice"), "seq", "ts_ms")
    with_adjacent_records = ordered.running(
        records.filter(is_reconcilable()),
        keys=["order_id"],
        order=["ts_ms", is_notice.cast("int"), "seq"],
        before=ordered.previous_non_null(record),
        next_ts_ms=ordered.next_value(col("ts_ms")),
    )
    is_match = (
        is_notice
        & ~col("before.is_notice")
        & (col("ts_ms") <= saturating_add("before.ts_ms", wait_ms))
    )
    is_timed_out = col("next_ts_ms").isNull() | (
        col("next_ts_ms") > saturating_add("ts_ms", wait_ms)
    )
    app_record = when(~is_notice, record).when(is_match, col("before"))
    return with_adjacent_records.select(
        "order_id",
        "ts_ms",
        when(is_match, "matched")
        .when(is_notice, "app_missing")
        .when(is_timed_out, "provider_missing")
        .alias("outcome"),
        app_record["seq"].alias("app_seq"),
        app_record["ts_ms"].alias("app_ts_ms"),
        when(is_notice, col("seq")).alias("provider_seq"),
        when(is_notice, col("ts_ms")).alias("provider_ts_ms"),
        when(is_notice, col("channel")).alias("platform"),
    )


def build_provider_report(reconciled: DataFrame) -> DataFrame:
    """Aggregate the ``notices`` count, ``matched`` count and mean match latency per platform and hour."""
    latency_ms = col("provider_ts_ms") - col("app_ts_ms")
    return (
        reconciled.filter(col("provider_seq").isNotNull())
        .groupBy("platform", floor_to("provider_ts_ms", HOUR_MS).alias("hour_start_ms"))
        .agg(
            count("*").alias("notices"),
            count(latency_ms).alias("matched"),
            avg(latency_ms).alias("mean_wait_ms"),
        )
    )


def join_by_order(app_source: DataFrame, provider_source: DataFrame) -> DataFrame:
    """Join the app records in ``app_source`` to the provider notices in ``provider_source`` on ``order_id``."""
    attempts = app_source.filter(col("side") == APP).select(
        "order_id",
        col("seq").alias("app_seq"),
        col("channel").alias("source"),
        col("ts_ms").alias("app_ts_ms"),
    )
    notices = provider_source.filter(col("side") == PROVIDER).select(
        "order_id",
        col("seq").alias("provider_seq"),
        col("channel").alias("platform"),
        "status",
        col("ts_ms").alias("provider_ts_ms"),
    )
    return salted_join(attempts, notices, ["order_id"])


def find_unmatched_records(app: DataFrame, provider: DataFrame) -> DataFrame:
    """Return the records whose ``order_id`` is null or absent from the other log."""
    records = union_payment_logs(app, provider).select(
        "side", "seq", "order_id", "ts_ms"
    )
    keyed_records = records.filter(col("order_id").isNotNull())
    matched_orders = (
        keyed_records.groupBy("order_id")
        .agg(
            (bool_or(col("side") == APP) & bool_or(col("side") == PROVIDER)).alias(
                "in_both"
            )
        )
        .filter("in_both")
    )
    unmatched_records = Salting.measure(["order_id"], left=keyed_records).join(
        keyed_records.distinct(), matched_orders, "left_anti"
    )
    # Records with a null join key bypass the join, which would shuffle them all to one partition.
    return (
        records.filter(col("order_id").isNull())
        .distinct()
        .unionByName(unmatched_records)
    )


def compute_payment_funnel(
    orders: DataFrame, app: DataFrame, provider: DataFrame
) -> DataFrame:
    """Count the ``orders`` placed per hour, and how many reached the ``tried``, ``answered`` and ``settled`` stages.

    The three logs are unioned and aggregated instead of joined, so duplicate rows cause no fan-out.
    """
    notices = provider.select(
        "order_id",
        lit(True).alias("answered"),
        col("status").rlike(SETTLED_PATTERN).alias("settled"),
    )
    stages = (
        orders.select("order_id", "ts_ms")
        .unionByName(
            app.select("order_id", lit(True).alias("tried")), allowMissingColumns=True
        )
        .unionByName(notices, allowMissingColumns=True)
        .filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("ts_ms").alias("ts_ms"),
            *[bool_or(name).alias(name) for name in ("tried", "answered", "settled")]
        )
    )
    has_attempt = col("tried")
    has_notice = col("answered")
    is_settled = col("settled")
    return (
        stages.filter(col("ts_ms").isNotNull())
        .groupBy(floor_to("ts_ms", HOUR_MS).alias("hour_start_ms"))
        .agg(
            count("*").alias("orders"),
            count_if(has_attempt).alias("tried"),
            count_if(has_attempt & has_notice).alias("answered"),
            count_if(has_attempt & has_notice & is_settled).alias("settled"),
        )
    )
