"""The shop's input tables and their declared schemas.

The collector adds ``seq``, a sequence number in arrival order, and ``received_at`` to every feed row.
``ts_ms`` is the producer's event time and can arrive out of order.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clicktide.storage import Location


@dataclass(frozen=True)
class Feed:
    """A Parquet source that supports batch and streaming reads."""

    name: str
    schema: str

    @property
    def columns(self) -> list[str]:
        """The declared column names. Discovered partition columns, such as ``day``, are excluded."""
        return [field.split()[0] for field in self.schema.split(",")]

    def path(self, data_dir: str) -> str:
        """Return this feed's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(path).select(*self.columns)

    def table(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this feed from ``data_dir`` as a batch DataFrame."""
        return self.read(spark, self.path(data_dir))

    def stream(self, spark: SparkSession, path: str, **options: int) -> DataFrame:
        """Read a directory or a single file as a stream, passing ``options`` to Spark's file source."""
        # By default Spark ignores files over a week older than the latest one, which would skip restored files.
        reader = spark.readStream.schema(self.schema).options(
            maxFileAge="36500d", **options
        )
        if Location(spark, path).is_file():
            # The file source accepts only directories and glob patterns, so match the file with a glob.
            parent_dir, separator, file_name = path.rpartition("/")
            path = f"{parent_dir}{separator}{{{file_name}}}"
        return reader.parquet(path).select(*self.columns)


_COLLECTED = "seq bigint, received_at timestamp"

PAGE_VIEWS = Feed(
    "page_views", f"{_COLLECTED}, user_id string, url string, ts_ms bigint"
)
WEB_LINES = Feed("web_lines", f"{_COLLECTED}, line string")
MOBILE_LINES = Feed("mobile_lines", f"{_COLLECTED}, line string")
TEXT_LINES = Feed("text_lines", f"{_COLLECTED}, line string")
ORDER_FEED = Feed(
    "order_feed", f"{_COLLECTED}, order_id string, user_id string, ts_ms bigint"
)
APP_PAYMENTS = Feed(
    "app_payments", f"{_COLLECTED}, order_id string, source string, ts_ms bigint"
)
PROVIDER_PAYMENTS = Feed(
    "provider_payments",
    f"{_COLLECTED}, order_id string, platform string, status string, ts_ms bigint",
)
SITE_PAGES = Feed("site_pages", "page_path string, site_section string")

# The user ID shared by all anonymous visitors, and the ID of the monitor that polls the site at a fixed interval.
ANONYMOUS_USER = "guest"
MONITOR_USER = "probe"

# Schema of the page views that jobs store.
VIEW_SCHEMA = "seq bigint, user_id string, url string, ts_ms bigint"
