"""A page view table partitioned by event-time hour, with small-file compaction during ingestion.

Each partition holds *parts* named ``<first batch>-<last batch>-<generation>``. A micro-batch adds a generation 0
part, and compaction adds a next-generation part that supersedes its inputs. Each part is published with an atomic
rename, so the current parts can be determined from their names alone, even if a job is interrupted.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    element_at,
    floor,
    greatest,
    lit,
    pmod,
    split,
    substring_index,
    try_subtract,
    xxhash64,
)

from clicktide.functions.event_time import HOUR_MS
from clicktide.operators.skew import join_lookup
from clicktide.sources.feeds import VIEW_SCHEMA
from clicktide.storage import Location, cached

HOUR = "hour_start_ms"

# Spark's placeholder for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TablePart(NamedTuple):
    first: int
    last: int
    generation: int

    def __str__(self) -> str:
        return f"{self.first}-{self.last}-{self.generation}"


class HourlyTable:
    """A page view table with hourly partitions.

    Superseded parts are deleted only if this instance wrote them. Others are never read again and can be expired.
    """

    def __init__(self, location: Location):
        self.location = location
        self._written_by_this_run: set[tuple[str, TablePart]] = set()

    def append(self, views: DataFrame, batch_id: int) -> None:
        """Append a batch, skipping partitions that already have it. Null event times go to the null partition."""
        hour_start_ms = try_subtract("ts_ms", pmod("ts_ms", lit(HOUR_MS)))
        current_parts = self._current_parts()
        with (self.location / "hours").draft() as staging_dir:
            views.withColumn(HOUR, hour_start_ms).write.partitionBy(HOUR).parquet(
                staging_dir.path
            )
            for partition in staging_dir.glob(f"{HOUR}=*"):
                if all(
                    part.last < batch_id for part in current_parts.get(partition, [])
                ):
                    self._publish(
                        staging_dir, partition, TablePart(batch_id, batch_id, 0)
                    )

    def compact(self, max_file_rows: int) -> None:
        """Compact partitions that have oversized files or too many small files.

        A partition is rewritten if any file exceeds ``max_file_rows``, or if it has more files than it would
        need at half that many rows per file.
        """
        current_parts = self._current_parts()
        file_stats = self._scan(current_parts).groupBy("partition", "file_name").count()
        partition_stats = file_stats.groupBy("partition").agg(
            F.sum("count").alias("rows"),
            F.max("count").alias("largest"),
            count("*").alias("files"),
        )
        eligible = (col("largest") > max_file_rows) | (
            col("files") > ceil(2 * col("rows") / max_file_rows)
        )
        # Each writer produces at most one partially filled file, so this keeps the file count within the limit.
        num_writers = greatest(floor(col("rows") / max_file_rows), lit(1)).alias(
            "writers"
        )
        with cached(
            partition_stats.filter(eligible).select("partition", num_writers)
        ) as compaction_plan:
            parts_to_compact = {
                row.partition: current_parts[row.partition]
                for row in compaction_plan.collect()
            }
            if parts_to_compact:
                df = join_lookup(
                    self._scan(parts_to_compact), compaction_plan, "partition"
                )
                salted_df = df.repartition(HOUR, pmod(xxhash64("seq"), "writers"))
                self._replace(
                    parts_to_compact,
                    salted_df.drop("partition", "file_name", "writers"),
                    max_file_rows,
                )

    def read(self) -> DataFrame:
        """Read all views, including the ``hour_start_ms`` partition value and source ``file_name``."""
        return self._scan(self._current_parts()).drop("partition")

    def read_hour(self, hour_start_ms: int | None) -> DataFrame:
        """Read one partition without listing the others. Returns the same columns as ``read``."""
        partition = NULL_PARTITION if hour_start_ms is None else str(hour_start_ms)
        return self._scan(self._current_parts(partition)).drop("partition")

    def _replace(
        self,
        old_parts: Mapping[str, Sequence[TablePart]],
        df: DataFrame,
        max_file_rows: int,
    ) -> None:
        with (self.location / "hours").draft() as staging_dir:
            df.write.option("maxRecordsPerFile", max_file_rows).partitionBy(
                HOUR
            ).parquet(staging_dir.path)
            for partition, parts in old_parts.items():
                generation = max(part.generation for part in parts) + 1
                self._publish(
                    staging_dir,
                    partition,
                    TablePart(parts[0].first, parts[-1].last, generation),
                )
                for part in parts:
                    if (partition, part) in self._written_by_this_run:
                        (self.location / f"{partition}/{part}").discard()
                        self._written_by_this_run.remove((partition, part))

    def _publish(self, staging_dir: Location, partition: str, part: TablePart) -> None:
        (self.location / partition).make_folder()
        (staging_dir / partition).publish_as(self.location / f"{partition}/{part}")
        self._written_by_this_run.add((partition, part))

    def _current_parts(self, hour_glob: str = "*") -> dict[str, list[TablePart]]:
        """Return the non-superseded parts in ascending order, keyed by partition directory name."""
        entries = [
            entry.split("/")
            for entry in self.location.glob(f"{HOUR}={hour_glob}/[0-9]*")
        ]
        all_parts = [
            (TablePart(*map(int, name.split("-"))), partition)
            for partition, name in entries
        ]
        current_parts = defaultdict(list)
        for part, partition in sorted(
            all_parts, key=lambda entry: (entry[0].first, -entry[0].generation)
        ):
            if (
                not current_parts[partition]
                or current_parts[partition][-1].last < part.first
            ):
                current_parts[partition].append(part)
        return dict(current_parts)

    def _scan(self, parts: Mapping[str, Sequence[TablePart]]) -> DataFrame:
        paths = [
            f"{self.location}/{partition}/{part}"
            for partition in parts
            for part in parts[partition]
        ]
        path_segments = split("_metadata.file_path", "/")
        return (
            self.location.spark.read.schema(VIEW_SCHEMA)
            .parquet(*paths)
            .select(
                "*",
                element_at(path_segments, -3).alias("partition"),
                substring_index(element_at(path_segments, -3), "=", -1)
                .try_cast("bigint")
                .alias(HOUR),
                substring_index("_metadata.file_path", "/", -2).alias("file_name"),
            )
        )
