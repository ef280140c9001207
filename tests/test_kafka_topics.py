"""Tests for the Kafka jobs, using a fake connector that stores each topic in a file."""

import json
import sys
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
)
from pyspark.sql.datasource import WriterCommitMessage as Done

from clicktide import jobs
from clicktide.sources import topics


class TopicFile:
    def __init__(self, options):
        if options["kafka.bootstrap.servers"] != "broker.invalid:9092":
            raise ConnectionError("unknown servers")
        self.options = dict(options)
        self.file = Path(
            options["folder"], options.get("subscribe") or options["topic"]
        )

    def records(self, start=0, end=None):
        messages = [json.loads(line) for line in self.file.read_text().splitlines()]
        return [
            (key.encode(), value.encode(), 0, offset)
            for offset, (key, value) in enumerate(messages)
        ][start:end]


class Consumer(TopicFile, SimpleDataSourceStreamReader):
    def initialOffset(self):
        is_new_group = (
            self.options["kafka.group.id"] == "relay"
            and self.options["startingoffsets"] == "latest"
        )
        return {"next": len(self.records()) if is_new_group else 0}

    def read(self, start):
        records = self.records(start["next"])
        return iter(records), {"next": start["next"] + len(records)}

    def readBetweenOffsets(self, start, end):
        return iter(self.records(start["next"], end["next"]))


class BatchReader(TopicFile, DataSourceReader):
    def read(self, partition):
        return iter(self.records())


class Producer(TopicFile, DataSourceWriter):
    def write(self, rows):
        with self.file.open("a") as file:
            file.write("".join(json.dumps([row.key, row.value]) + "\n" for row in rows))
        return Done()


class FakeKafkaDataSource(DataSource):
    def schema(self):
        return "key binary, value binary, partition int, offset bigint"

    def simpleStreamReader(self, schema):
        return Consumer(self.options)

    def reader(self, schema):
        return BatchReader(self.options)

    def writer(self, schema, overwrite):
        return Producer(self.options)


@pytest.fixture
def connection(spark, tmp_path, monkeypatch):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(topics, "KAFKA_FORMAT", FakeKafkaDataSource.name())
    (tmp_path / "kafka.json").write_text(json.dumps({"folder": str(tmp_path)}))
    return {
        "servers": "broker.invalid:9092",
        "properties_file": str(tmp_path / "kafka.json"),
    }


def test_open_topic_distinguishes_broker_addresses_from_paths(spark, tmp_path):
    for servers in (
        "a.invalid:9092",
        "SSL://a.invalid:9093",
        "sasl_ssl://a.invalid:1,PLAINTEXT://b.invalid:2",
    ):
        assert isinstance(
            topics.open_topic(spark, servers, "clicks"), topics.KafkaTopic
        )
    for folder in (str(tmp_path), tmp_path.as_uri()):
        assert isinstance(
            topics.open_topic(spark, folder, "clicks"), topics.FolderTopic
        )
