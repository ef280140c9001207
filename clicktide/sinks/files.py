"""File sinks with a specific output layout: text archives, shards and single-file exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, octet_length

from clicktide.operators import ordered
from clicktide.sinks.tables import AppendTable
from clicktide.storage import Location


class TextArchive(AppendTable):
    """An archive of UTF-8 text files with one ``line`` per row, each file capped at ``max_file_bytes``.

    Each task writes its own files, and a batch is distributed across at least ``min_writers`` tasks. Files are
    finalized and become visible when their micro-batch commits.
    """

    def __init__(self, location: Location, *, max_file_bytes: int, min_writers: int):
        super().__init__(location, "line string")
        self.max_file_bytes = max_file_bytes
        self.min_writers = min_writers

    def _write(self, df: DataFrame, folder: Location) -> None:
        """Write typical and long lines with separate row limits, since Spark caps files by rows rather than bytes."""
        line_bytes = octet_length("line") + len("\n")
        total_bytes, max_line_bytes, row_count = df.agg(
            F.sum(line_bytes), F.max(line_bytes), count("*")
        ).first()
        if not row_count or total_bytes <= self.max_file_bytes:
            self._write_lines(df, folder, lines_per_file=0)
            return
        cutoff_bytes = min(max_line_bytes, 3 * total_bytes // (2 * row_count))
        self._write_lines(
            df.filter(line_bytes <= cutoff_bytes),
            folder,
            max(1, self.max_file_bytes // cutoff_bytes),
        )
        if max_line_bytes > cutoff_bytes:
            long_lines = df.filter(line_bytes > cutoff_bytes).hint("rebalance")
            writer = long_lines.write.option(
                "maxRecordsPerFile", max(1, self.max_file_bytes // max_line_bytes)
            )
            writer.mode("append").text(folder.path)

    def _write_lines(
        self, df: DataFrame, folder: Location, lines_per_file: int
    ) -> None:
        if df.rdd.getNumPartitions() < self.min_writers:
            df = df.repartition(self.min_writers)
        df.write.option("maxRecordsPerFile", lines_per_file).text(folder.path)

    def _load(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).text(paths, lineSep="\n")


def write_shards(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet partitioned by ``shard``. The output directory must not already exist."""
    df.write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all shards, including the ``shard`` partition column."""
    return spark.read.schema(f"{schema}, shard int").parquet(path)


def export_csv(df: DataFrame, file: Location, *, order: Sequence[str]) -> None:
    """Write a summary as one sorted CSV file without a header, atomically replacing any previous export.

    Only the last stage runs as a single task; upstream stages keep their parallelism.
    """
    if file.exists() and not file.is_file():
        raise IsADirectoryError(f"cannot export to {file}")
    with file.draft() as staging_dir:
        df.repartition(1).sortWithinPartitions(*order).write.option(
            "maxRecordsPerFile", 0
        ).csv(staging_dir.path)
        (part_file,) = [
            name for name in staging_dir.names() if name.startswith("part-")
        ]
        (staging_dir / part_file).publish_over(file)


def read_export(file: Location, schema: str) -> DataFrame:
    """Read an exported CSV file and add a 1-based ``line_no`` column."""
    df = file.spark.read.schema(schema).csv(file.path)
    indexed = df.withColumns(
        {
            "_offset": col("_metadata.file_block_start"),
            "_row": monotonically_increasing_id(),
        }
    )
    return ordered.running(
        indexed, order=["_offset", "_row"], line_no=ordered.count()
    ).select("line_no", *df.columns)
