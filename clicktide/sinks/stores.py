"""Key-value stores that expose the latest value per key to downstream systems."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from clicktide.storage import Location

ENTRY_SCHEMA = "key string, value string"
DEFAULT_BUCKETS = 16


class StoreWriter(Protocol):
    """Interface for writing entries to a key-value store."""

    def upsert(self, entries: DataFrame) -> None:
        """Upsert ``key``/``value`` entries. Keys must be unique; the same entries are replayed after a failure."""


def open_store(spark: SparkSession, base_path: str, collection: str) -> StoreWriter:
    """Return a writer for ``collection`` under the directory ``base_path``."""
    return FolderStore(Location(spark, base_path) / collection)


class FolderStore:
    """A plain Parquet directory with one row per key and one file per hash bucket.

    An upsert rewrites the affected buckets and replaces each atomically, so readers never see duplicate or missing
    keys. The number of ``buckets`` is fixed by the first write and should be large enough for each to fit in one file.
    """

    def __init__(self, folder: Location, buckets: int | None = None):
        self.folder = folder
        self.buckets = buckets or max(
            DEFAULT_BUCKETS, folder.spark.sparkContext.defaultParallelism
        )

    def upsert(self, entries: DataFrame) -> None:
        num_buckets = (self.folder / "_buckets.json").write_json_once(self.buckets)
        bucket_col = pmod(xxhash64("key"), lit(num_buckets)).alias("bucket")
        affected_buckets = [
            row.bucket for row in entries.select(bucket_col).distinct().collect()
        ]
        unchanged_df = self._read(
            {self._file(bucket) for bucket in affected_buckets}
        ).join(entries, "key", "left_anti")
        df = (
            entries.select("key", "value")
            .unionByName(unchanged_df)
            .select("*", bucket_col)
        )
        with (self.folder / "buckets").draft() as staging:
            df.repartition("bucket").write.option("maxRecordsPerFile", 0).partitionBy(
                "bucket"
            ).parquet(staging.path)
            for part_file in staging.glob("bucket=*/part-*"):
                bucket = int(part_file.partition("/")[0].removeprefix("bucket="))
                (staging / part_file).publish_over(self.folder / self._file(bucket))

    def read(self) -> DataFrame:
        return self._read(
            {name for name in self.folder.names() if name.startswith("bucket-")}
        )

    def _read(self, names: set[str]) -> DataFrame:
        paths = [
            f"{self.folder}/{name}" for name in names.intersection(self.folder.names())
        ]
        return self.folder.spark.read.schema(ENTRY_SCHEMA).parquet(*paths)

    @staticmethod
    def _file(bucket: int) -> str:
        return f"bucket-{bucket:05}.parquet"
