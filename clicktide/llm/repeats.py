"""Deduplication of rows with so many duplicates that they would skew a shuffle on any partition key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from clicktide.operators.skew import Salting


def deduplicate_hot_keys(
    df: DataFrame, on: Sequence[str], *, census: DataFrame
) -> DataFrame:
    """Keep one row per hot key, deduplicating map-side before any shuffle. All other rows pass through unchanged.

    Hot keys are detected in ``census``, a narrow table with the same keys that is cheaper to sample than ``df``.
    """
    hot_keys = Salting.measure(on, left=census).left
    if hot_keys is None:
        return df
    hot_rows, other_rows = (
        df.join(broadcast(hot_keys), list(on), how)
        for how in ("left_semi", "left_anti")
    )
    return other_rows.unionByName(hot_rows.dropDuplicates(list(on)))
