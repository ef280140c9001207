"""Top-N rankings per group, including the most viewed URLs of each period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    desc,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from clicktide.functions.rendering import RANKING_ENTRY_FORMAT, format_template
from clicktide.session import get_shuffle_partitions


def rank_top_rows(
    rows: DataFrame, *, per: str, order: Sequence[Column], identity: str, places: int
) -> DataFrame:
    """Return the top ``places`` rows per group, ranked in ``place``. Ties are broken by ascending ``identity``.

    Each group is pruned before its rows are shuffled to one task. Catalyst does this on the map side for
    small limits; larger ones first take a partial top-N within each salt bucket of the group.
    """
    if places < 1:
        raise ValueError(f"a ranking needs at least one place, not {places}")
    spark = rows.sparkSession

    def select_top_n(
        candidates: DataFrame, *partition_columns: Column | str
    ) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_columns).orderBy(*order, identity)
        )
        return candidates.withColumn("place", rank).filter(col("place") <= places)

    if places > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        rows = select_top_n(
            rows, per, pmod(xxhash64(identity), lit(get_shuffle_partitions(spark)))
        )
    return select_top_n(rows, per)


def rank_top_urls(counts: DataFrame, *, per: str, places: int) -> DataFrame:
    """Return the URLs with the most ``views`` in each period, breaking ties by URL byte order."""
    return rank_top_rows(
        counts, per=per, order=[desc("views")], identity="url", places=places
    )


def update_top_urls(
    ranking: DataFrame, updated_counts: DataFrame, *, per: str, places: int
) -> DataFrame:
    """Incrementally update a ranking, given the new totals of the URLs whose counts increased.

    Counts never decrease, so a URL that was neither ranked nor updated cannot have entered the ranking, and
    the period's other counts need not be read.
    """
    unchanged = ranking.join(
        updated_counts.select(per, "url"), [per, "url"], "left_anti"
    )
    return rank_top_urls(
        updated_counts.unionByName(unchanged.select(*updated_counts.columns)),
        per=per,
        places=places,
    )


def format_ranking_reports(ranking: DataFrame) -> DataFrame:
    """Format one ``report`` per window, with one line per rank."""
    entry = format_template(
        RANKING_ENTRY_FORMAT, col("place"), col("url"), col("views")
    )
    entries = sort_array(collect_list(struct("place", entry.alias("text"))))
    return ranking.groupBy("window_start_ms", "window_end_ms").agg(
        array_join(entries["text"], "\n").alias("report")
    )
