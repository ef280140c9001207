"""String formatting for logged, archived and published records."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, timestamp_add, when

# Downstream consumers of the logs, archives and topics parse these formats; each %s is one field.
VIEW_FORMAT = "Event{userID='%s', urls='%s', timestamp=%s}"
URL_COUNT_FORMAT = "UrlViewCount{url='%s', count=%s, windowStart=%s, windowEnd=%s}"
RANKING_ENTRY_FORMAT = "No. %s url: %s count: %s"
CLICK_NOTICE_FORMAT = "%s clicks %s"

# The first millisecond of 1900 and the last millisecond of 9999, in UTC.
MIN_FORMATTABLE_MS = -2_208_988_800_000
MAX_FORMATTABLE_MS = 253_402_300_799_999


def format_template(template: str, *fields: Column) -> Column:
    """Replace each ``%s`` in ``template`` with the corresponding field, rendering nulls as ``null``.

    Produces the same output as ``format_string`` without parsing the template for every row.
    """
    prefix, *separators = template.split("%s")
    parts = [lit(prefix)]
    for field, separator in zip(fields, separators, strict=True):
        parts += [coalesce(field.cast("string"), lit("null")), lit(separator)]
    return concat(*parts)


def is_formattable_time(ts_col: str = "ts_ms") -> Column:
    """Check whether a timestamp is non-null and in the range ``format_timestamp`` supports. Never returns null."""
    return col(ts_col).isNotNull() & col(ts_col).between(
        MIN_FORMATTABLE_MS, MAX_FORMATTABLE_MS
    )


def format_timestamp(ts_col: str = "ts_ms") -> Column:
    """Format an in-range timestamp in UTC, e.g. ``1970-01-01 00:00:01.05``. Whole seconds end in ``.0``."""
    timestamp = timestamp_add(
        "MILLISECOND", col(ts_col), lit("1970-01-01").cast("timestamp_ntz")
    )
    return concat(
        timestamp.cast("string"), when(col(ts_col) % 1000 == 0, ".0").otherwise("")
    )


def format_view() -> Column:
    """Format ``user_id``, ``url`` and ``ts_ms`` as one record. The timestamp must be formattable."""
    return format_template(VIEW_FORMAT, col("user_id"), col("url"), format_timestamp())


def format_url_count() -> Column:
    """Format ``url``, ``views`` and the window bounds as one record. The bounds must be formattable."""
    return format_template(
        URL_COUNT_FORMAT,
        col("url"),
        col("views"),
        format_timestamp("window_start_ms"),
        format_timestamp("window_end_ms"),
    )
