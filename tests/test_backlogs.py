"""Test streaming jobs on realistic input backlogs, and per-batch cost as history grows."""

import os
import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from clicktide import jobs
from clicktide.jobs import JOBS
from clicktide.plans.catalog import get_reference_sql
from clicktide.sinks.tables import read_table
from clicktide.storage import Location
from clicktide.streaming import memory
from clicktide.streaming.memory import HistoryStore
from clicktide.streaming.runner import Run
from tests import odd_shop
from tests.support import (
    assert_matches_sql,
    to_multiset,
    write_input_file,
    write_input_rows,
    delete_last_commit,
    make_df,
    run_checks_concurrently,
)

SCHEMA = "code string, time bigint"


def run_on_scattered_files(name, whole_shop, folder, spark):
    views = odd_shop.generate_tables()["page_views"].sort_by("seq")
    rng = random.Random(2)
    for file_index, offset in enumerate(range(0, len(views), 100)):
        write_input_file(
            folder / "views" / f"day={file_index // 4}", views.slice(offset, 100)
        )
    files = list(folder.glob("views/*/*"))
    for file in files:
        os.utime(file, (0, 1_700_000_000 + rng.randrange(10_000)))

    limits = {
        "max_files_per_trigger": 1,
        "max_batch_bytes": sum(file.stat().st_size for file in files) // 4,
    }
    run = Run(
        spark,
        str(folder / "output"),
        str(folder / "checkpoint"),
        end_of_input=True,
        **limits,
    )
    assert_matches_sql(
        JOBS[name](run, views=str(folder / "views")),
        get_reference_sql(name),
        whole_shop,
    )
    assert len(list(folder.glob("checkpoint/arrivals/[0-9]"))) > 1


@pytest.fixture(scope="module")
def scattered_runs(request, awkward_shop, tmp_path_factory):
    yield from run_checks_concurrently(
        request,
        lambda name: partial(
            run_on_scattered_files, name, awkward_shop, tmp_path_factory.mktemp(name)
        ),
    )


@pytest.mark.parametrize(
    "name",
    ["buffered_batch_delivery", "previous_view_with_expiry", "deduplicate_views"],
)
def test_partitioned_backlog_is_processed_in_seq_order(request, scattered_runs, name):
    scattered_runs[request.node.nodeid].result()


def test_out_of_order_file_fails_job_until_quarantined(spark, start, tmp_path):
    views_path = write_input_rows(tmp_path / "views", [("u", "/", 1)], first_seq=9)
    jobs.ingestion.deduplicate_views(start(), views=views_path)
    write_input_rows(tmp_path / "views", [("u", "/", 1)], first_seq=1)
    write_input_rows(tmp_path / "views", [("u", "/", 2)], first_seq=10)
    with pytest.raises(StreamingQueryException, match="seq 1 came after seq 9"):
        jobs.ingestion.deduplicate_views(start(), views=views_path)
    for _ in range(2):
        deduplicated_df = jobs.ingestion.deduplicate_views(
            start(set_aside_strays=True), views=views_path
        )
        delete_last_commit(tmp_path / "checkpoint")
    assert to_multiset(deduplicated_df.select("seq")) == to_multiset([(9,), (10,)])
    assert to_multiset(
        read_table(spark, str(tmp_path / "output" / "strays"))
    ) == to_multiset([(1, "u", "/", 1)])


def rows_rewritten(name, table, folder, spark):
    """Return the output row counts for three on-time views after a short history and one ten times as long."""
    row_counts = []
    for length in (50, 500):
        history = [
            (user, "/", 30_000 * step)
            for step in range(-length, 0)
            for user in ("guest", f"idle{step}")
        ]
        for first_seq, rows in [
            (1, history),
            (9_000, [("guest", "/", 30_000 * step) for step in range(3)]),
        ]:
            run = Run(
                spark,
                str(folder / f"output{length}"),
                str(folder / f"checkpoint{length}"),
            )
            JOBS[name](
                run, views=write_input_rows(folder / f"views{length}", rows, first_seq)
            )
        row_counts.append(spark.read.parquet(f"{run.output}/{table}/batch=1").count())
    return row_counts


@pytest.fixture(scope="module")
def rewrites(request, tmp_path_factory):
    yield from run_checks_concurrently(
        request,
        lambda name, table: partial(
            rows_rewritten, name, table, tmp_path_factory.mktemp(name)
        ),
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("user_sessions", "sessions"),
        ("user_views_after_activity", "reports"),
        ("periodic_user_views", "reports"),
    ],
)
def test_rows_written_per_batch_do_not_grow_with_history(
    request, rewrites, name, table
):
    assert rewrites[request.node.nodeid].result() == [3, 3]


def test_history_compaction_deletes_only_current_run_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(memory, "MERGE_FACTOR", 2)
    location = Location(spark, str(tmp_path))
    rows = [("a", i) for i in range(8)]
    HistoryStore(location, SCHEMA, time="time").append(
        make_df(spark, SCHEMA, rows[:1]), 0
    )
    history = HistoryStore(location, SCHEMA, time="time")
    for batch_id in range(1, 8):
        history.append(make_df(spark, SCHEMA, [rows[batch_id]]), batch_id)

    restarted = HistoryStore(location, SCHEMA, time="time")
    assert (to_multiset(restarted.read(before=7)), to_multiset(restarted.read())) == (
        to_multiset(rows[:7]),
        to_multiset(rows),
    )
    assert location.glob("*/[0-9]*") == ["_merged/0-4", "_merged/4-6"]
    assert restarted.batch_ids() == [0, 6, 7]


def test_history_lookup_pushes_down_sort_key_filter(spark, tmp_path):
    history = HistoryStore(Location(spark, str(tmp_path)), SCHEMA, time="code")
    history.append(make_df(spark, SCHEMA, [("a", 1), ("b", 2), ("c", 3), (None, 4)]), 0)
    matched_df = history.lookup(
        make_df(spark, SCHEMA, [("a", 0), ("c", 0), (None, 0)]), ["code"], before=1
    )
    assert to_multiset(matched_df) == to_multiset([("a", 1), ("c", 3), (None, 4)])
    assert (
        "PushedFilters: [Or("
        in matched_df._jdf.queryExecution().executedPlan().toString()
    )
