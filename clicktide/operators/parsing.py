"""Parsing and validation of raw click lines of the form ``user, url, epoch milliseconds``."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    raise_error,
    size,
    split,
    when,
)

from clicktide.functions.rendering import format_template
from clicktide.functions.text import parse_strict_integer, trim_padding

VIEW_FIELDS = ("user_id", "url", "ts_ms")


def union_feeds(**feeds: DataFrame) -> DataFrame:
    """Union feeds that share a schema, adding a leading ``feed`` column that identifies each row's source."""
    tagged_feeds = [
        df.select(lit(name).alias("feed"), "*") for name, df in feeds.items()
    ]
    return reduce(DataFrame.unionByName, tagged_feeds)


def parse_clicks(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into view fields and add ``reason``, which is null unless the line is invalid.

    Lines are split at every comma; quoting is not supported. Fields are trimmed and may be empty. Any
    fields after the third are ignored.
    """
    fields = split("line", ",", len(VIEW_FIELDS) + 1)
    user_id, url, raw_timestamp = (
        trim_padding(get(fields, index)) for index in range(len(VIEW_FIELDS))
    )
    reason = (
        when(col("line").isNull(), "null_line")
        .when(size(fields) < len(VIEW_FIELDS), "too_few_fields")
        .otherwise("bad_time")
    )
    return lines.withColumns(
        {"user_id": user_id, "url": url, "ts_ms": parse_strict_integer(raw_timestamp)}
    ).withColumn("reason", when(col("ts_ms").isNull(), reason))


def filter_valid_clicks(parsed: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return valid parsed lines as views. With ``strict``, an invalid line fails the query instead of being skipped."""
    if strict:
        error_message = format_template(
            "invalid click line at seq %s: %s", col("seq"), col("reason")
        )
        parsed = parsed.withColumn(
            "ts_ms", coalesce("ts_ms", raise_error(error_message))
        )
    else:
        parsed = parsed.filter(col("ts_ms").isNotNull())
    return parsed.drop("line", "reason")


def filter_invalid_clicks(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines unchanged, with their rejection ``reason``."""
    return parsed.filter(col("ts_ms").isNull()).drop(*VIEW_FIELDS)
