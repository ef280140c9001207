"""Tests that streaming jobs produce the same result regardless of input chunking, restarts and replays.

The input arrives in three chunks, and the job stops after each. The second stop simulates a crash: the
micro-batch is fully written but not committed to the checkpoint, so it is replayed on restart.
"""

import inspect
import random
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from clicktide.jobs import JOBS
from clicktide.plans import custom
from clicktide.plans.catalog import get_reference_sql
from clicktide.sources.feeds import SITE_PAGES
from clicktide.storage import Location
from clicktide.streaming.runner import Run
from tests import odd_shop
from tests.support import (
    assert_matches_sql,
    write_input_file,
    delete_last_commit,
    run_checks_concurrently,
)

NUM_CHUNKS = 3
INPUTS = {
    "views": "page_views",
    "web": "web_lines",
    "mobile": "mobile_lines",
    "orders": "order_feed",
    "app": "app_payments",
    "provider": "provider_payments",
}
INJECTED_FAILURE_MESSAGE = "power cut made up for the test"


@dataclass(frozen=True)
class ResumeCase:
    """A job and the reference query its output must match after dropping the ``extra`` columns."""

    query: str
    job: str = ""
    in_order: bool = False
    lines: str = "web_lines"
    options: dict = field(default_factory=dict)
    extra: tuple[str, ...] = ()


ORDER_INDEPENDENT_JOBS = [
    "abandoned_basket_alerts",
    "connect_payment_logs",
    "ingest_click_lines",
    "latest_url_upsert",
    "latest_view_per_user",
    "max_time_per_user",
    "most_active_user",
    "order_view_interval_join",
    "order_view_right_outer_join",
    "order_view_window_groups",
    "order_view_window_join",
    "payment_history_join",
    "raw_feeds_hourly_top_urls",
    "reconcile_payments",
    "rejected_click_lines",
    "rolling_file_archive",
    "split_views_by_account",
    "top_urls_per_window",
    "top_urls_report",
    "union_click_feeds",
    "unique_visitors",
    "url_view_counts",
    "user_mean_time_per_window",
    "user_sessions",
    "user_views_after_activity",
    "user_views_per_window",
    "user_window_presence",
    "views_per_user",
    "views_per_visitor",
]
MULTI_TABLE_JOBS = [
    "top_urls_report",
    "raw_feeds_hourly_top_urls",
    "periodic_user_views",
    "reconcile_payments",
]


def split_into_chunks(table: pa.Table, in_order: bool) -> list[pa.Table]:
    if in_order:
        table = table.sort_by("seq")
    else:
        table = table.take(random.Random(1).sample(range(len(table)), len(table)))
    chunk_size = -(-len(table) // NUM_CHUNKS)
    return [
        table.slice(chunk_index * chunk_size, chunk_size)
        for chunk_index in range(NUM_CHUNKS)
    ]


def retry_on_injected_failure(run_job):
    while True:
        try:
            return run_job()
        except StreamingQueryException as exc:
            if INJECTED_FAILURE_MESSAGE not in str(exc):
                raise


def run_in_parts(
    case: ResumeCase, whole_shop: str, folder: Path, spark: SparkSession
) -> None:
    job = JOBS[case.job or case.query]
    tables = odd_shop.generate_tables()
    inputs = {**INPUTS, "lines": case.lines}
    parameters = inspect.signature(job).parameters
    input_chunks = {
        name: split_into_chunks(tables[inputs[name]], case.in_order)
        for name in parameters
        if name in inputs
    }
    options = (
        {**case.options, "pages": SITE_PAGES.path(whole_shop)}
        if "pages" in parameters
        else case.options
    )

    for chunk_index in range(NUM_CHUNKS):
        is_last = chunk_index == NUM_CHUNKS - 1
        input_dirs = {
            name: write_input_file(folder / name, chunks[chunk_index])
            for name, chunks in input_chunks.items()
        }
        if is_last:
            delete_last_commit(folder / "checkpoint")
        run = Run(
            spark,
            str(folder / "output"),
            str(folder / "checkpoint"),
            end_of_input=is_last,
        )
        result_df = retry_on_injected_failure(
            partial(job, run, **input_dirs, **options)
        )
    assert_matches_sql(
        result_df.drop(*case.extra).withColumnRenamed("key", "user_id"),
        get_reference_sql(case.query),
        whole_shop,
    )


@pytest.fixture(scope="module")
def resumed_jobs(request, awkward_shop, tmp_path_factory):
    yield from run_checks_concurrently(
        request,
        lambda case: partial(
            run_in_parts, case, awkward_shop, tmp_path_factory.mktemp(case.query)
        ),
    )


@pytest.mark.usefixtures("frequent_snapshots")
@pytest.mark.parametrize("query", MULTI_TABLE_JOBS)
def test_job_recovers_from_crash_after_each_table_write(
    spark, awkward_shop, tmp_path, monkeypatch, query
):
    original_publish = Location.publish_as

    def publish_then_fail(self, target):
        original_publish(self, target)
        if "/batch=" in target.path:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    monkeypatch.setattr(Location, "publish_as", publish_then_fail)
    run_in_parts(ResumeCase(query, in_order=True), awkward_shop, tmp_path, spark)
