"""Queries that plug user-defined functions into the jobs. Each also serves as a usage example."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from clicktide import jobs
from clicktide.operators import records
from clicktide.operators.custom_aggregate import Aggregate
from clicktide.operators.custom_state import KeyedStateProcessor
from clicktide.plans import sql
from clicktide.sinks.stores import FolderStore
from clicktide.sources.feeds import ORDER_FEED, PAGE_VIEWS, PROVIDER_PAYMENTS
from clicktide.streaming.runner import Run


def _parse_query_parameters(view: dict) -> Iterator[dict]:
    params = filter(None, view["url"].partition("?")[2].split("&"))
    for position, param in enumerate(params, 1):
        name, sep, value = param.partition("=")
        yield {
            "seq": view["seq"],
            "param_no": position,
            "param_name": name,
            "param_value": value if sep else None,
        }


def custom_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the undecoded query parameters of each viewed URL using a custom flat map function."""
    views = PAGE_VIEWS.table(spark, data_dir).select("seq", "url").dropna()
    return records.flat_map(
        views,
        _parse_query_parameters,
        "seq bigint, param_no int, param_name string, param_value string",
    )


CUSTOM_FLAT_MAP_SQL = """
SELECT seq, CAST(param_no AS INTEGER) AS param_no, split_part(piece, '=', 1) AS param_name,
       CASE WHEN contains(piece, '=') THEN substr(piece, strpos(piece, '=') + 1) END AS param_value
FROM (SELECT seq, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS param_no
      FROM (SELECT seq, [p FOR p IN string_split(substr(url, strpos(url, '?') + 1), '&') IF p <> ''] AS pieces
            FROM page_views WHERE contains(url, '?')))"""


def _count_url(counts: dict[str, int], view: dict) -> dict[str, int]:
    counts[view["url"]] = counts.get(view["url"], 0) + 1
    return counts


def _merge_counts(counts: dict[str, int], others: dict[str, int]) -> dict[str, int]:
    for url, view_count in others.items():
        counts[url] = counts.get(url, 0) + view_count
    return counts


def _concentration(counts: dict[str, int]) -> tuple[int, float]:
    total_views = sum(counts.values())
    return total_views, sum(count**2 for count in counts.values()) / total_views**2


URL_CONCENTRATION = Aggregate(
    dict,
    _count_url,
    _merge_counts,
    _concentration,
    "views bigint, concentration double",
)


def custom_window_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum squared URL view shares over 10-second windows sliding every 2 seconds, using a Python aggregate."""
    options = {
        "aggregate": URL_CONCENTRATION,
        "slide_ms": 2_000,
        "where": "url IS NOT NULL",
    }
    return jobs.custom.custom_window_aggregate(
        Run.once(spark), views=PAGE_VIEWS.path(data_dir), **options
    )


CUSTOM_WINDOW_AGGREGATE_SQL = f"""
SELECT window_start_ms, window_end_ms, CAST(sum(n) AS BIGINT) AS views, sum(n * n) / (sum(n) * sum(n)) AS concentration
FROM (SELECT window_start_ms, window_end_ms, url, count(*) AS n
      FROM {sql.assign_windows_sql(sql.TIMED_URL_VIEWS, 10_000, 2_000)} GROUP BY ALL)
GROUP BY ALL"""


# State of a user's latest streak: URL, first seq, length, and whether it started at the first view processed.
Streak = tuple[str | None, int | None, int, bool]


def _update_streak(streak: Streak, view: dict) -> tuple[Streak, list[dict]]:
    url, first_seq, length, is_first = streak
    if view["url"] == url:
        return (url, first_seq, length + 1, is_first), []
    ended_streak = {
        "user_id": view["user_id"],
        "url": url,
        "first_seq": first_seq,
        "views": length,
        "ended_seq": view["seq"],
    }
    return (view["url"], view["seq"], 1, length == 0), (
        [ended_streak] if length > 1 else []
    )


def _merge_streaks(earlier: Streak, later: Streak) -> Streak:
    (url, first_seq, length, is_first), (
        later_url,
        later_seq,
        later_length,
        is_contiguous,
    ) = (earlier, later)
    if is_contiguous and later_url == url:
        return url, first_seq, length + later_length, is_first
    return later_url, later_seq, later_length, False


URL_STREAKS = KeyedStateProcessor(
    start=lambda: (None, None, 0, True),
    step=_update_streak,
    join=_merge_streaks,
    columns="user_id string, url string, first_seq bigint, views bigint, ended_seq bigint",
)


def custom_keyed_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's completed streaks of consecutive views of one URL, using a stateful Python processor."""
    options = {"logic": URL_STREAKS, "where": "url IS NOT NULL"}
    return jobs.custom.custom_keyed_state(
        Run.once(spark), views=PAGE_VIEWS.path(data_dir), **options
    )


CUSTOM_KEYED_STATE_SQL = f"""
WITH streaks AS (
    SELECT user_id, url, min(seq) AS first_seq, count(*) AS views
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq)
                    - row_number() OVER (PARTITION BY user_id, url ORDER BY seq) AS other_views
          FROM {sql.USER_VIEWS} WHERE url IS NOT NULL)
    GROUP BY user_id, url, other_views)
SELECT *, lead(first_seq) OVER (PARTITION BY user_id ORDER BY first_seq) AS ended_seq FROM streaks
QUALIFY views > 1 AND ended_seq IS NOT NULL"""


def _attribute_views_to_orders(orders: list[dict], views: list[dict]) -> Iterator[dict]:
    pending_urls = []
    for record in [
        *sorted(
            views + orders,
            key=lambda row: (row["ts_ms"], "order_id" in row, row["seq"]),
        ),
        {},
    ]:
        if "url" in record:
            pending_urls.append(record["url"])
        elif record or pending_urls:
            yield {
                "order_seq": record.get("seq"),
                "views": len(pending_urls),
                "first_url": next(iter(pending_urls), None),
            }
            pending_urls = []


VIEW_SHARES = {
    "function": _attribute_views_to_orders,
    "columns": "order_seq bigint, views bigint, first_url string",
}


def custom_window_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each view to the user's next order in the same 5-second window, using a custom cogroup function."""
    paths = {"orders": ORDER_FEED.path(data_dir), "views": PAGE_VIEWS.path(data_dir)}
    attributions = jobs.custom.custom_window_cogroup(
        Run.once(spark), **paths, **VIEW_SHARES
    )
    return attributions.withColumnRenamed("key", "user_id")


CUSTOM_WINDOW_COGROUP_SQL = f"""
WITH sides AS (SELECT true AS is_order, user_id, ts_ms, seq, NULL AS url FROM {sql.TIMED_ORDERS}
               UNION ALL SELECT false, user_id, ts_ms, seq, url FROM {sql.USER_VIEWS})
SELECT user_id, window_start_ms, order_seq, count(*) FILTER (WHERE NOT is_order) AS views,
       first(url ORDER BY ts_ms, is_order, seq) AS first_url
FROM (SELECT *, first_value(CASE WHEN is_order THEN seq END IGNORE NULLS) OVER (
                    PARTITION BY user_id, window_start_ms ORDER BY ts_ms, is_order, seq
                    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS order_seq
      FROM {sql.assign_windows_sql("sides", 5_000, 5_000)})
GROUP BY user_id, window_start_ms, order_seq"""


def custom_store_writer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each order's last received payment status into a key-value store and read it back."""
    run = Run.once(spark)
    entry_options = {"feed": PROVIDER_PAYMENTS, "key": "order_id", "value": "status"}
    store_options = {"address": run.output.path, "collection": "payment_status"}
    jobs.delivery.custom_store_writer(
        run, records=PROVIDER_PAYMENTS.path(data_dir), **entry_options, **store_options
    )
    return FolderStore(run.output / "payment_status").read().toDF("order_id", "status")


CUSTOM_STORE_WRITER_SQL = """
SELECT order_id, arg_max(status, seq) AS status FROM provider_payments
WHERE order_id IS NOT NULL AND status IS NOT NULL GROUP BY order_id"""
