"""Count-based windows over each user's views in arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, max_by, pmod, sequence

from clicktide.functions.numeric import integer_divide, widen_to_decimal
from clicktide.operators import ordered
from clicktide.operators.ranking import rank_top_rows
from clicktide.operators.users import filter_timed_user_views

NUMBERED_SCHEMA = (
    "user_id string, seq bigint, ts_ms bigint, view_no bigint, ts_total decimal(38,0)"
)
SUMMARY_SCHEMA = (
    "user_id string, view_no bigint, views bigint, first_seq bigint, last_seq bigint, "
    "min_ts_ms bigint, max_ts_ms bigint, mean_ts_ms bigint, recent_mean_ts_ms bigint"
)


def number_views(views: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Return timestamped views with a per-user row number (``view_no``) and running timestamp sum (``ts_total``).

    ``history`` holds numbered views that precede all of ``views`` and must include at least each user's latest one.
    Numbering resumes from these rows, and they are included in the result.
    """
    increments = filter_timed_user_views(views).select(
        "user_id",
        "seq",
        "ts_ms",
        lit(1).cast("bigint").alias("view_no"),
        widen_to_decimal("ts_ms").alias("ts_total"),
    )
    if history is not None:
        # Seed the running totals with one row per user that summarizes their history and has a null timestamp.
        seed_rows = history.groupBy("user_id").agg(
            F.max("seq").alias("seq"),
            F.max("view_no").alias("view_no"),
            max_by("ts_total", "seq").alias("ts_total"),
        )
        increments = increments.unionByName(seed_rows, allowMissingColumns=True)
    numbered = ordered.running(
        increments,
        keys=["user_id"],
        order=["seq"],
        view_no=ordered.total(col("view_no")),
        ts_total=ordered.total(col("ts_total")),
    )
    return (
        numbered
        if history is None
        else numbered.filter(col("ts_ms").isNotNull()).unionByName(history)
    )


def get_latest_views(numbered: DataFrame, n: int) -> DataFrame:
    """Return each user's latest ``n`` numbered views, the only history that later windows of size ``n`` need."""
    return rank_top_rows(
        numbered, per="user_id", order=[desc("view_no")], identity="seq", places=n
    ).drop("place")


def count_windows(numbered: DataFrame, *, size: int, slide: int) -> DataFrame:
    """Summarize each user's last ``size`` views every ``slide`` views. The first windows may hold fewer views.

    ``mean_ts_ms`` is the mean timestamp of all the user's views so far, and ``recent_mean_ts_ms`` is the mean within
    the window. Both use exact arithmetic and are truncated toward zero.
    """
    if size < 1 or slide < 1:
        raise ValueError(
            f"count windows need a positive size and slide, not {size} and {slide}"
        )
    view_no = col("view_no")
    end_no = col("end_no")
    next_end_no = view_no + pmod(-view_no, lit(slide))
    windowed_views = (
        numbered.withColumn(
            "ahead", explode(sequence(lit(0), lit(size - 1), lit(slide)))
        )
        .withColumn("end_no", next_end_no + col("ahead"))
        .filter(end_no - view_no < size)
    )
    summaries = windowed_views.groupBy("user_id", "end_no").agg(
        F.max("view_no").alias("view_no"),
        count("*").alias("views"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min("ts_ms").alias("min_ts_ms"),
        F.max("ts_ms").alias("max_ts_ms"),
        integer_divide(max_by("ts_total", "view_no"), F.max("view_no")).alias(
            "mean_ts_ms"
        ),
        integer_divide(F.sum(widen_to_decimal("ts_ms")), count("*")).alias(
            "recent_mean_ts_ms"
        ),
    )
    return summaries.filter(view_no == end_no).drop("end_no")
