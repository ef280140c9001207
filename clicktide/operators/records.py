"""Row-level view transformations. All but ``first_arrivals`` are stateless and shuffle-free, so work on streams."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, posexplode, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktide.functions.arrow import map_records, to_records
from clicktide.functions.rendering import (
    CLICK_NOTICE_FORMAT,
    format_template,
    is_formattable_time,
    format_view,
)


def user_ids(views: DataFrame) -> DataFrame:
    """Select each view's ``user_id``, including duplicates and nulls."""
    return views.select("user_id")


def select_users(views: DataFrame, *, prefix: str, names: Sequence[str]) -> DataFrame:
    """Return the views whose user ID is in ``names`` or starts with ``prefix``, in a single pass.

    ``filter_name`` is the user ID if it is in ``names``, and otherwise the literal ``"prefix"``.
    """
    user_id = col("user_id")
    is_listed = user_id.isin(list(names))
    return views.where(is_listed | user_id.startswith(prefix)).select(
        when(is_listed, user_id).otherwise("prefix").alias("filter_name"),
        "seq",
        "user_id",
        "url",
        "ts_ms",
    )


def unpivot_fields(views: DataFrame) -> DataFrame:
    """Unpivot each view into three numbered text rows: user ID, URL and timestamp."""
    return _unpivot_leading_fields(views, lit(3))


def fan_out(views: DataFrame, *, brief_user: str, full_user: str) -> DataFrame:
    """Unpivot all three fields for ``full_user`` and only the user ID for ``brief_user``; drop other users."""
    user_id = col("user_id")
    return _unpivot_leading_fields(
        views.where(user_id.isin(brief_user, full_user)),
        when(user_id == full_user, 3).otherwise(1),
    )


def _unpivot_leading_fields(views: DataFrame, num_fields: Column) -> DataFrame:
    fields = F.slice(
        array("user_id", "url", col("ts_ms").cast("string")), 1, num_fields
    )
    return views.select("seq", posexplode(fields).alias("place", "field_text")).select(
        "seq", (col("place") + 1).alias("field_no"), "field_text"
    )


def log_messages(views: DataFrame, *, watched_user: str) -> DataFrame:
    """For each view with a formattable timestamp, emit a ``record`` message, plus a ``notice`` for ``watched_user``."""
    record = struct(lit("record").alias("kind"), format_view().alias("message"))
    notice = struct(
        lit("notice").alias("kind"),
        format_template(CLICK_NOTICE_FORMAT, col("user_id"), col("url")).alias(
            "message"
        ),
    )
    messages = when(col("user_id") == watched_user, array(record, notice)).otherwise(
        array(record)
    )
    return views.where(is_formattable_time()).select("seq", inline(messages))


def split_by_account(
    views: DataFrame, *, monitor: str, anonymous: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split views into those of other users, ``monitor`` and ``anonymous``. Anonymous views omit ``ts_ms``."""
    user_id = col("user_id")
    views = views.select("user_id", "url", "ts_ms")
    return (
        views.where(user_id.isNull() | ~user_id.isin(monitor, anonymous)),
        views.where(user_id == monitor),
        views.where(user_id == anonymous).drop("ts_ms"),
    )


def first_arrivals(views: DataFrame) -> DataFrame:
    """Deduplicate views, keeping the lowest ``seq``. Partial aggregation combines duplicates before the shuffle."""
    return views.groupBy("user_id", "url", "ts_ms").agg(F.min("seq").alias("seq"))


def flat_map(
    rows: DataFrame, function: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Map each row to zero or more rows with ``function``. The output need not fit in memory."""
    return map_records(
        rows,
        lambda records: (row for record in records for row in function(record)),
        schema,
    )


def map_with_resource(
    rows: DataFrame,
    *,
    setup: Callable[[], Any],
    mapping: Callable[[Any, dict], dict],
    teardown: Callable[[Any], None],
    schema: str,
) -> DataFrame:
    """Apply ``mapping(resource, record)`` to every row, with one resource per task.

    ``setup`` opens the resource before a task's first record. ``teardown`` releases it after the last,
    even if the mapping fails. Records are dicts, transferred to and from Python in Arrow batches.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resource = setup()
        try:
            for batch in batches:
                mapped = [mapping(resource, record) for record in to_records(batch)]
                yield pa.RecordBatch.from_pylist(mapped, schema=arrow_schema)
        finally:
            teardown(resource)

    return rows.mapInArrow(map_partition, schema)
