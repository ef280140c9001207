"""Parquet output tables with one directory per micro-batch.

A batch is written to a hidden staging directory and then renamed to ``batch=<id>``. Readers therefore see only
complete batches, and a batch that Spark replays after a failure is skipped if its directory already exists.
This requires a file system with atomic directory renames and a single writer per table.

Reads accept ``before=<id>``, so a replayed batch sees the same table state as its first attempt.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, cached_property, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.types import StringType, StructType

from clicktide.functions.event_time import (
    HOUR_MS,
    MAX_TIMESTAMP_MS,
    floor_to,
    saturating_add,
)
from clicktide.storage import Location, cached

BATCH = "batch"
DESCRIPTION_FILE = "_table.json"
SNAPSHOT_MARKER = "_SNAPSHOT"
MIN_BATCHES_PER_SNAPSHOT = 16

# A lookup collects the hourly buckets it needs, using coarser buckets if there are more than MAX_LISTED_STEPS,
# then merges the closest ones until at most MAX_LOOKUP_RANGES ranges remain.
MAX_LISTED_STEPS = 10_000
MAX_LOOKUP_RANGES = 32


class AppendTable:
    """An append-only table whose directory is readable by any Parquet reader.

    ``time`` names the column that lookups filter on: an event time, or a code that increases with time. Files are
    sorted by it, so lookups can use Parquet statistics to skip data that a micro-batch does not need.
    """

    def __init__(
        self, location: Location, schema: str | StructType, *, time: str | None = None
    ):
        self.location = location
        self.spark = location.spark
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.time = time
        self._written_by_this_run: set[int] = set()

    @cached_property
    def _committed(self) -> set[int]:
        name_parts = (name.partition("=") for name in self.location.names())
        return {int(batch_id) for prefix, _, batch_id in name_parts if prefix == BATCH}

    def batch_ids(
        self, *, after: int | None = None, before: int | None = None
    ) -> list[int]:
        """Return the committed batch IDs between the exclusive bounds, in ascending order."""
        return sorted(
            n
            for n in self._committed
            if (after is None or n > after) and (before is None or n < before)
        )

    def adopt(self, folder: Location, batch_id: int) -> DataFrame:
        """Commit a batch like ``append``, from a directory this run already wrote on the same file system."""
        return self._commit(batch_id, folder.publish_as)

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Commit a batch unless it is already committed, and return its stored rows."""
        return self._commit(
            batch_id, lambda staging_dir: self._write(rows, staging_dir)
        )

    def read(self, *, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``."""
        return self.written(before=before)

    def written(
        self, *, after: int | None = None, before: int | None = None
    ) -> DataFrame:
        """Return all rows written by batches between the exclusive bounds."""
        return self._scan(self.batch_ids(after=after, before=before)).drop(BATCH)

    def since(self, cutoffs: DataFrame, *, before: int) -> DataFrame:
        """Return rows prior to batch ``before`` whose time is at or after their key's ``since_ms`` in ``cutoffs``."""
        if not self.batch_ids(before=before):
            return self.empty()
        time = col(self.time)
        earliest_ms = cutoffs.agg(F.min("since_ms")).first()[0]
        recent = self.read(before=before).filter(time >= lit(earliest_ms))
        return (
            recent.join(cutoffs, cutoffs.drop("since_ms").columns)
            .filter(time >= col("since_ms"))
            .drop("since_ms")
        )

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with this table's schema that Catalyst can prune from joins and unions."""
        null_exprs = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self.schema
        ]
        return self.spark.range(0).selectExpr(*null_exprs).filter("false")

    def release(self, *, before: int) -> None:
        """Delete the batches written by this run whose IDs are less than ``before``."""
        for batch_id in self._written_by_this_run.intersection(
            self.batch_ids(before=before)
        ):
            self._folder(batch_id).discard()
            self._committed.remove(batch_id)
            self._written_by_this_run.remove(batch_id)

    def _folder(self, batch_id: int) -> Location:
        return self.location / f"{BATCH}={batch_id}"

    def _commit(self, batch_id: int, write_fn: Callable[[Location], None]) -> DataFrame:
        if batch_id not in self._committed:
            batch_dir = self._folder(batch_id)
            with batch_dir.draft() as staging_dir:
                write_fn(staging_dir)
                staging_dir.publish_as(batch_dir)
            self._committed.add(batch_id)
            self._written_by_this_run.add(batch_id)
        return self._scan([batch_id]).drop(BATCH)

    def _write(self, rows: DataFrame, folder: Location) -> None:
        rows = rows.select(*self.schema.names).to(self.schema)
        if self.time is not None:
            rows = rows.sortWithinPartitions(self.time)
        rows.write.parquet(folder.path)

    def _load(self, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.location.path)
            .parquet(*paths)
        )

    def _scan(self, batch_ids: Sequence[int]) -> DataFrame:
        paths = [f"{self.location}/{BATCH}={batch_id}" for batch_id in batch_ids]
        return self._load(paths) if paths else self.empty()

    def _near(self, keys_df: DataFrame, reach_ms: int = 0) -> Column:
        """Build a Parquet pushdown predicate that covers the times in ``keys_df``.

        Ranges are padded by ``reach_ms`` unless the time column is a string.
        """
        time = col(self.time)
        if isinstance(self.schema[self.time].dataType, StringType):
            partitioned_df = (
                keys_df.select(time)
                .distinct()
                .repartitionByRange(MAX_LOOKUP_RANGES, time)
            )
            bounds = (
                partitioned_df.groupBy(spark_partition_id())
                .agg(F.min(time), F.max(time))
                .collect()
            )
            return any_of(
                [time.isNull(), *(time.between(low, high) for _, low, high in bounds)]
            )
        ranges = get_covering_time_ranges(keys_df, self.time, reach_ms)
        return any_of(
            [
                time.isNull() if low is None else time.between(low, high)
                for low, high in ranges
            ]
        )


def get_covering_time_ranges(
    rows: DataFrame, time: str, reach_ms: int = 0
) -> list[tuple[int | None, int | None]]:
    """Return a bounded number of ranges that cover all times within ``reach_ms`` of the rows.

    Null times are represented by ``(None, None)``.
    """
    bounds = saturating_add(F.min(time), -reach_ms), saturating_add(
        F.max(time), reach_ms
    )
    for bucket_ms in (
        HOUR_MS,
        HOUR_MS << 10,
        HOUR_MS << 20,
        MAX_TIMESTAMP_MS // (MAX_LISTED_STEPS // 4),
    ):
        buckets = (
            rows.groupBy(floor_to(time, bucket_ms))
            .agg(*bounds)
            .limit(MAX_LISTED_STEPS + 1)
            .collect()
        )
        if len(buckets) <= MAX_LISTED_STEPS:
            break
    ranges = sorted((low, high) for _, low, high in buckets if low is not None)
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_points = [0, *sorted(indices_by_gap[: MAX_LOOKUP_RANGES - 1]), len(ranges)]
    merged_ranges = [
        (ranges[start][0], ranges[stop - 1][1])
        for start, stop in pairwise(split_points)
        if stop
    ]
    return merged_ranges + [(None, None)] * (len(ranges) < len(buckets))


def any_of(conditions: Sequence[Column]) -> Column:
    return reduce(lambda acc, condition: acc | condition, conditions, lit(False))


class KeyedTable(AppendTable):
    """A merge-on-read table where each key's rows come from the latest batch containing it. Keys must not be null.

    A batch stores only the keys it changes. Once these deltas outgrow the last snapshot, a batch writes a new
    full snapshot. This keeps read and rewrite costs proportional to the amount of data written.
    Use ``read_table`` to read the table from outside its job.

    A row with a null ``required`` column is a tombstone: it deletes its key's earlier rows and is hidden from reads.
    """

    def __init__(
        self,
        location: Location,
        schema: str | StructType,
        *,
        key: Sequence[str],
        time: str | None = None,
        required: str | None = None,
    ):
        super().__init__(location, schema, time=time)
        self.key = list(key)
        self.required = required
        # Committed directories are immutable, so their file system metadata is safe to cache.
        self._is_snapshot = cache(
            lambda batch_id: (self._folder(batch_id) / SNAPSHOT_MARKER).exists()
        )
        self._size_bytes = cache(lambda batch_id: self._folder(batch_id).size_bytes())

    def upsert(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Replace the stored rows for each key in ``rows``, and return the current rows for at least those keys."""
        metadata = {
            "schema": self.schema.jsonValue(),
            "key": self.key,
            "required": self.required,
        }
        (self.location / DESCRIPTION_FILE).write_json_once(metadata)
        live = self._live_batches(batch_id)
        if len(live) < MIN_BATCHES_PER_SNAPSHOT or sum(
            map(self._size_bytes, live[1:])
        ) < self._size_bytes(live[0]):
            return self.append(rows, batch_id)

        def write_snapshot(staging_dir: Location) -> None:
            with cached(rows.select(*self.schema.names)) as updates:
                unchanged = self.read(before=batch_id).join(
                    updates.select(*self.key).distinct(), self.key, "left_anti"
                )
                self._write(updates.unionByName(unchanged), staging_dir)
            (staging_dir / SNAPSHOT_MARKER).write_json_once(batch_id)

        # Readers may still be using the batches this snapshot replaces, so delete only older ones.
        self.release(before=live[0])
        return self._commit(batch_id, write_snapshot)

    def lookup(
        self,
        keys_df: DataFrame,
        *,
        before: int,
        on: Sequence[str] = (),
        within: Column | None = None,
    ) -> DataFrame:
        """Return the rows matching ``keys_df`` from the table's state prior to batch ``before``.

        The join key is the table key, or the subset of it given by ``on``.

        Intended for tables with few rows per key, since all versions of a key are shuffled to one task. ``within``
        filters the scan; if it matches one version of a key, it must match all later versions.
        """
        on = list(on or self.key)
        live_batch_ids = self._live_batches(before)
        if not live_batch_ids:
            return self.empty()
        versions = self._scan(live_batch_ids)
        if self.time in on:
            versions = versions.filter(self._near(keys_df))
        if within is not None:
            versions = versions.filter(within)
        versions = versions.join(keys_df.select(*on).distinct(), on, "left_semi")
        if len(live_batch_ids) > 1:
            is_latest = col(BATCH) == F.max(BATCH).over(Window.partitionBy(*self.key))
            versions = versions.withColumn("_is_newest", is_latest).filter("_is_newest")
        return self._visible(versions)

    def merge(
        self, rows: DataFrame, batch_id: int, combine: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Union ``rows`` with the existing rows for the same keys, apply ``combine`` and upsert the result."""
        if not self.batch_ids(before=batch_id):
            return self.upsert(combine(rows), batch_id)
        with cached(rows):
            existing_df = self.lookup(rows, before=batch_id)
            return self.upsert(
                combine(rows.unionByName(existing_df, allowMissingColumns=True)),
                batch_id,
            )

    def accumulate(self, increments: DataFrame, batch_id: int) -> DataFrame:
        """Add ``increments`` to the stored totals, summing every non-key column."""
        sum_exprs = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.key
        ]
        return self.merge(
            increments, batch_id, lambda rows: rows.groupBy(*self.key).agg(*sum_exprs)
        )

    def read(self, *, before: int | None = None) -> DataFrame:
        live_batch_ids = self._live_batches(before)
        versions = self._scan(live_batch_ids)
        if len(live_batch_ids) > 1:
            # Use a join rather than a window so that a skewed key can be split across tasks.
            latest_batches = versions.groupBy(*self.key).agg(F.max(BATCH).alias(BATCH))
            versions = versions.join(latest_batches, [*self.key, BATCH], "left_semi")
        return self._visible(versions)

    def _visible(self, latest_df: DataFrame) -> DataFrame:
        rows = latest_df.select(*self.schema.names)
        return (
            rows
            if self.required is None
            else rows.filter(col(self.required).isNotNull())
        )

    def _live_batches(self, before: int | None) -> list[int]:
        """Return the batch IDs from the latest snapshot onward, in ascending order."""
        live_batch_ids = []
        for batch_id in reversed(self.batch_ids(before=before)):
            live_batch_ids.append(batch_id)
            if self._is_snapshot(batch_id):
                break
        return live_batch_ids[::-1]


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current contents of a job's Parquet output table, whether or not the job is running."""
    location = Location(spark, path)
    if not (location / DESCRIPTION_FILE).exists():
        return spark.read.parquet(location.path).drop(BATCH)
    metadata = (location / DESCRIPTION_FILE).read_json()
    schema = StructType.fromJson(metadata.pop("schema"))
    return KeyedTable(location, schema, **metadata).read()
