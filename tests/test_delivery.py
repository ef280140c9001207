"""Test exactly-once delivery to archives, topics, databases and indexes."""

import json
import uuid

import pyarrow.parquet as pq
import pytest

from clicktide import jobs
from clicktide.plans.catalog import QUERIES
from clicktide.sinks.documents import FolderIndex, open_index
from clicktide.sinks.tables import read_table
from clicktide.sources.topics import RECORDS, FolderTopic
from clicktide.storage import Location
from tests.support import to_multiset, delete_last_commit, make_df, run_sql


@pytest.fixture
def quarantine(spark, tmp_path):
    return lambda *columns: to_multiset(
        read_table(spark, str(tmp_path / "output" / "quarantine")).select(*columns)
    )


def test_new_consumer_starts_at_latest_partition_offsets(spark, start, tmp_path):
    topics_root = Location(spark, str(tmp_path / "topics"))
    segments = [
        [(0, 7, "old")],
        [(0, 8, None), (1, 0, "")],
        [(0, 9, " x\r\n"), (1, 1, "")],
    ]
    for segment_id, records in enumerate(segments):
        FolderTopic(topics_root / "clicks").add_segment(
            make_df(spark, RECORDS.schema, records), str(segment_id)
        )
        landed_df = jobs.ingestion.topic_landing(
            start(), servers=topics_root.path, topic="clicks", group="test"
        )
        delete_last_commit(tmp_path / "checkpoint")
    assert to_multiset(landed_df) == to_multiset(segments[1] + segments[2])


def test_json_documents_match_source_views(spark, awkward_shop):
    documents = QUERIES["document_index_load"](spark, awkward_shop).collect()
    views = run_sql(
        "SELECT seq, user_id, url FROM page_views WHERE user_id IS NOT NULL",
        awkward_shop,
    )
    assert to_multiset(
        (row.seq, row.member_name, row.member_value) for row in documents
    ) == to_multiset(views)
    assert all(
        json.loads(row.document) == {row.member_name: row.member_value}
        for row in documents
    )


def test_index_writes_are_idempotent(spark, tmp_path):
    index = open_index(spark, str(tmp_path), "clicks")
    assert isinstance(index, FolderIndex)
    for _ in range(2):
        index.write(make_df(spark, "seq bigint, document string", [(1, "{}")]))
    assert index.read().count() == 1
