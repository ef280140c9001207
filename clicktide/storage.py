"""Helpers for paths and materialized intermediate tables on the cluster's shared file system."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clicktide.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Location:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def parent(self) -> Location:
        return Location(
            self.spark, self._fs.makeQualified(self._hadoop_path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path)
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern such as ``day=*/*``, relative to this directory."""
        statuses = self._fs.globStatus((self / pattern)._hadoop_path) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def size_bytes(self) -> int:
        """Return the size of this file, or the total size of all files under this directory."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    @contextmanager
    def draft(self) -> Iterator[Location]:
        """Yield a unique hidden staging path next to this one. Unpublished data is deleted on exit."""
        staging_path = self.parent / f".draft-{uuid.uuid4().hex}"
        try:
            yield staging_path
        finally:
            staging_path.discard()

    def publish_as(self, target: Location) -> None:
        """Atomically rename this staging path to ``target``, which must not already exist."""
        if target.exists() or not self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(
                f"cannot publish {target}: is another job writing there?"
            )

    def publish_over(self, target: Location) -> None:
        """Atomically replace ``target`` with this file, so readers never see a partial write."""
        jvm = self.spark._jvm
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        flags = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        flags[0] = rename_enum.OVERWRITE
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(self._hadoop_path, target._hadoop_path, flags)

    def discard(self) -> None:
        """Recursively delete this path. Use only for paths the caller created during this run."""
        self._fs.delete(self._hadoop_path, True)

    def discard_on_exit(self) -> None:
        """Like ``discard``, but deferred until the Spark application exits."""
        self._fs.deleteOnExit(self._hadoop_path)

    def read_json(self) -> Any:
        with closing(self._fs.open(self._hadoop_path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json_once(self, value: Any) -> Any:
        """Write a small JSON value unless the file already exists, and return the stored value."""
        if self.exists():
            return self.read_json()
        with self.draft() as staging_path:
            with closing(self._fs.create(staging_path._hadoop_path)) as stream:
                stream.write(json.dumps(value).encode())
            staging_path.publish_as(self)
        return value


def read_properties(spark: SparkSession, path: str | None) -> dict[str, str]:
    """Read connection properties from a file with one JSON object, keeping credentials off the command line."""
    properties = {} if path is None else Location(spark, path).read_json()
    return {
        key: value if isinstance(value, str) else json.dumps(value)
        for key, value in properties.items()
    }


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create a temporary directory under the session's checkpoint directory, deleted on application exit."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clicktide-"))
        root = spark.sparkContext.getCheckpointDir()
    scratch_dir = Location(spark, root) / f"clicktide-{uuid.uuid4().hex}"
    scratch_dir.make_folder()
    scratch_dir.discard_on_exit()
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, to truncate lineage and survive executor loss."""
    return _materialize(rows, create_scratch_folder(rows.sparkSession))


class IterationCheckpointer:
    """Checkpoints each iteration of a loop, retaining only the latest checkpoint."""

    def __init__(self) -> None:
        self._folder: Location | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete the previous checkpoint, which must not be read again."""
        scratch_dir = create_scratch_folder(rows.sparkSession)
        materialized_df = _materialize(rows, scratch_dir)
        if self._folder is not None:
            self._folder.discard()
        self._folder = scratch_dir
        return materialized_df


def _materialize(rows: DataFrame, scratch_dir: Location) -> DataFrame:
    table_dir = scratch_dir / "rows"
    rows.write.parquet(table_dir.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(table_dir.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
