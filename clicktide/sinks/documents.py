"""Search index sinks for JSON documents. Documents are keyed by ``seq``, so writes are idempotent."""

import json
import urllib.request
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import Protocol

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    explode_outer,
    lit,
    parse_json,
    struct,
    to_json,
)

from clicktide.sinks.tables import KeyedTable
from clicktide.storage import Location

DOCUMENTS_PER_REQUEST = 1_000
REQUEST_TIMEOUT_SECONDS = 60


def to_view_documents(views: DataFrame) -> DataFrame:
    """Convert each view to a JSON ``document`` of the form ``{user_id: url}``. ``user_id`` must not be null."""
    return views.select("seq", to_json(create_map("user_id", "url")).alias("document"))


def with_decoded_member(documents: DataFrame) -> DataFrame:
    """Add the decoded ``member_name`` and ``member_value`` of each document."""
    members = parse_json("document").cast("map<string, string>")
    return documents.select(
        "*", explode_outer(members).alias("member_name", "member_value")
    )


class IndexWriter(Protocol):
    """Interface for writing documents to a search index."""

    def write(self, documents: DataFrame) -> None:
        """Upsert each ``document``, keyed by ``seq``."""


def open_index(spark: SparkSession, hosts: str, name: str) -> IndexWriter:
    """Return a writer for index ``name``. ``hosts`` is either comma-separated HTTP(S) URLs or a directory path."""
    if hosts.startswith(("http://", "https://")):
        return BulkIndex(hosts.split(","), name)
    return FolderIndex(Location(spark, hosts) / name)


class FolderIndex:
    """An index backed by a keyed table in a shared directory."""

    def __init__(self, folder: Location):
        self.table = KeyedTable(folder, "seq bigint, document string", key=["seq"])

    def write(self, documents: DataFrame) -> None:
        self.table.upsert(documents, max(self.table.batch_ids(), default=-1) + 1)

    def read(self) -> DataFrame:
        return self.table.read()


def post_json_lines(url: str, body: bytes) -> dict:
    """POST an NDJSON body and return the parsed JSON response."""
    request = urllib.request.Request(
        url, body, {"Content-Type": "application/x-ndjson"}
    )
    with urllib.request.urlopen(request, timeout=REQUEST_TIMEOUT_SECONDS) as response:
        return json.load(response)


@dataclass(frozen=True)
class BulkIndex:
    """An index writer for the ``_bulk`` HTTP API. Each task sends its own partition; a retry uses the next host."""

    hosts: Sequence[str]
    name: str
    post: Callable[[str, bytes], dict] = post_json_lines

    def write(self, documents: DataFrame) -> None:
        action = to_json(
            struct(struct(col("seq").cast("string").alias("_id")).alias("index"))
        )
        documents.select(
            concat(action, lit("\n"), "document", lit("\n"))
        ).foreachPartition(self._send)

    def _send(self, rows: Iterable[Row]) -> None:
        task_context = TaskContext.get()
        host = self.hosts[
            (task_context.partitionId() + task_context.attemptNumber())
            % len(self.hosts)
        ]
        payloads = (row[0] for row in rows)
        while body := "".join(islice(payloads, DOCUMENTS_PER_REQUEST)):
            if self.post(f"{host}/{self.name}/_bulk", body.encode()).get("errors"):
                raise RuntimeError(f"index {self.name} refused some documents")
