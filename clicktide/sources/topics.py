"""Topics of string records, backed by Kafka or a directory.

Both backends expose records as ``partition``, ``seq`` (the offset within the partition) and ``line`` (the value).
"""

from __future__ import annotations

import re
import time
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from clicktide.functions.event_time import MINUTE_MS
from clicktide.sources.feeds import Feed
from clicktide.storage import Location, read_properties
from clicktide.streaming.runner import Run

KAFKA_FORMAT = "kafka"
RECORDS = Feed("records", "partition int, seq bigint, line string")

# Matches the optional security protocol prefix of a broker address.
BROKER_PROTOCOL = re.compile(r"\b(?:SASL_)?(?:PLAINTEXT|SSL)://", re.IGNORECASE)

# How far an executor's clock, which sets record timestamps, may lag behind the driver's.
CLOCK_SKEW_MS = 5 * MINUTE_MS


def open_topic(
    spark: SparkSession, servers: str, name: str, properties_file: str | None = None
) -> KafkaTopic | FolderTopic:
    """Open topic ``name``. ``servers`` is either ``[protocol://]host:port,...`` or a path to a directory of topics."""
    if "/" in BROKER_PROTOCOL.sub("", servers):
        return FolderTopic(Location(spark, servers) / name)
    return KafkaTopic(
        spark,
        name,
        {"kafka.bootstrap.servers": servers, **read_properties(spark, properties_file)},
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``options`` are passed to Spark's Kafka connector, which must be on the classpath."""

    spark: SparkSession
    name: str
    options: Mapping[str, str] = field(repr=False)

    def stream(self, run: Run, group: str) -> DataFrame:
        """Stream records from the checkpointed offsets, or from the latest offsets if there is no checkpoint."""
        options = {
            **self.options,
            "kafka.group.id": group,
            "subscribe": self.name,
            "startingOffsets": "latest",
        }
        records = self.spark.readStream.load(format=KAFKA_FORMAT, **options)
        return records.select(
            "partition",
            col("offset").alias("seq"),
            col("value").cast("string").alias("line"),
        )

    def publish(self, records: DataFrame, run: Run, batch_id: int) -> None:
        """Publish a batch, keyed by job identity, source partition and offset. A replay sends only missing records.

        The connector does not support transactions, so a task retried after a partial write can still produce
        duplicates. These duplicates share the same key.
        """
        key = concat_ws(":", lit(run.identity), "partition", "seq")
        messages = records.select(key.alias("key"), col("line").alias("value"))
        attempt_marker = run.checkpoint / "published" / str(batch_id)
        if attempt_marker.exists():
            messages = messages.join(
                self._keys_since(attempt_marker.read_json() - CLOCK_SKEW_MS),
                "key",
                "left_anti",
            )
        attempt_marker.write_json_once(int(time.time() * 1000))
        messages.write.save(
            format=KAFKA_FORMAT, mode="append", topic=self.name, **self.options
        )

    def _keys_since(self, timestamp_ms: int) -> DataFrame:
        start_options = {
            "startingTimestamp": timestamp_ms,
            "startingOffsetsByTimestampStrategy": "latest",
        }
        records = self.spark.read.load(
            format=KAFKA_FORMAT, subscribe=self.name, **start_options, **self.options
        )
        return records.select(col("key").cast("string"))


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet segments in a shared directory, for replays and deployments without a broker."""

    folder: Location

    def read(self) -> DataFrame:
        self.folder.make_folder()
        reader = self.folder.spark.read.schema(RECORDS.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self.folder.path)

    def stream(self, run: Run, group: str) -> DataFrame:
        """Stream records after the consumer group's saved offsets, or after the latest offsets if none are saved."""
        offsets_file = run.checkpoint / f"start-of-{group}.json"
        if not offsets_file.exists():
            offsets_file.write_json_once(
                dict(self.read().groupBy("partition").agg(F.max("seq")).collect())
            )
        records = run.stream(RECORDS, f"{self.folder}/segment-*")
        for partition, offset in offsets_file.read_json().items():
            records = records.filter(
                (col("partition") != int(partition)) | (col("seq") > offset)
            )
        return records

    def publish(self, records: DataFrame, run: Run, batch_id: int) -> None:
        """Publish a batch as one segment, exactly once."""
        self.add_segment(records, f"{run.identity}-{batch_id}")

    def add_segment(self, records: DataFrame, name: str) -> None:
        """Atomically publish ``records`` as a segment, unless one with that name already exists."""
        segment = self.folder / f"segment-{name}"
        if not segment.exists():
            with segment.draft() as staging_dir:
                records.select("partition", "seq", "line").write.parquet(
                    staging_dir.path
                )
                staging_dir.publish_as(segment)
