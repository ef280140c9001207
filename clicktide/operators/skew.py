"""Salted equi-joins that spread hot keys across tasks.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and never
splits the nullable side of an outer join. This module detects hot keys by sampling and salts them,
regardless of the skewed side or the join type. All other keys are joined unsalted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from clicktide.session import get_shuffle_partitions

# Equal-sized target partitions (shares) per task, with a capped total. A key is hot if it exceeds one share.
SHARES_PER_TASK = 4
MAX_SHARES = 2**16
SAMPLES_PER_SHARE = 32

# Minimum rows per share; fewer rows than this cannot cause a straggler task.
MIN_SHARE_ROWS = 20_000

# Maximum lookup table size to broadcast, and the estimated overhead added to each row's string length.
BROADCAST_LIMIT_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES = 64


def target_partition_count(rows: DataFrame) -> int:
    """Return a power-of-two partition count that balances load across the session's tasks."""
    target_count = min(
        SHARES_PER_TASK * get_shuffle_partitions(rows.sparkSession), MAX_SHARES
    )
    return 1 << (target_count - 1).bit_length()


@dataclass(frozen=True)
class Salting:
    """Hot keys and their salt counts (``salts``) for each side of a join; ``None`` for a side with no hot keys.

    Each side has fewer hot keys than target partitions, so these tables stay small regardless of input size.
    """

    on: list[str]
    left: DataFrame | None
    right: DataFrame | None

    @classmethod
    def measure(
        cls,
        on: Sequence[str],
        *,
        left: DataFrame | None = None,
        right: DataFrame | None = None,
    ) -> Salting:
        """Detect hot keys by sampling the given sides. Each side is scanned twice."""
        return cls(
            list(on),
            *(
                None if side is None else _find_hot_keys(side, on)
                for side in (left, right)
            ),
        )

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Compute ``left.join(right, on, how)`` with salting. Outer joins must use the inputs given to ``measure``.

        A hot key's rows are distributed across its salts, and its rows on the other side are replicated to each salt.
        Duplicate rows get the same salt, so deduplicate a side first if it may contain many.
        """
        if self.left is None and self.right is None:
            return left.join(right, self.on, how)
        if self.right is not None and how in ("left_semi", "left_anti"):
            raise ValueError(
                f"the right side of a {how} join should be reduced to its distinct keys, not salted"
            )

        left = left.withColumn("_in_left", lit(True))
        right = right.withColumn("_in_right", lit(True))
        salt_cols, is_valid = [], lit(True)
        if self.left is not None:
            left, right = self._salt(left, right, self.left, "_left")
            salt_cols.append("_left_salt")
            is_valid &= col("_in_left").isNotNull() | col("_left_salts").isNull()
        if self.right is not None:
            right, left = self._salt(right, left, self.right, "_right")
            salt_cols.append("_right_salt")
            is_valid &= col("_in_right").isNotNull() | col("_right_salts").isNull()

        joined = left.join(right, [*self.on, *salt_cols], how)
        if how in ("left", "right", "full"):
            # Drop unmatched replicas: the key is hot on the other side, so the row matches under another salt.
            joined = joined.filter(is_valid)
        return joined.drop(
            *salt_cols, "_in_left", "_in_right", "_left_salts", "_right_salts"
        )

    def _salt(
        self, skewed: DataFrame, other: DataFrame, hot_keys: DataFrame, side: str
    ) -> tuple[DataFrame, DataFrame]:
        hot_keys = broadcast(hot_keys.withColumnRenamed("salts", f"{side}_salts"))
        num_salts = coalesce(f"{side}_salts", lit(1))
        # Use a row hash rather than a random number so that a recomputed task assigns the same salts.
        row_salt = pmod(xxhash64(*skewed.columns), num_salts)
        return (
            skewed.join(hot_keys, self.on, "left")
            .withColumn(f"{side}_salt", row_salt)
            .drop(f"{side}_salts"),
            other.join(hot_keys, self.on, "left").withColumn(
                f"{side}_salt", explode(sequence(lit(0), num_salts - 1))
            ),
        )


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two DataFrames that may both have hot keys. Supports ``inner``, ``left``, ``right`` and ``full``."""
    if how == "inner" and left.isEmpty():
        return left.limit(0).join(right, list(on))
    return Salting.measure(on, left=left, right=right).join(left, right, how)


def join_lookup(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join a stored lookup table with one row per ``key``; its columns are null for unmatched rows.

    The table's size is estimated first. If it is within the limit, it is broadcast to avoid a shuffle.
    Otherwise both sides are shuffled and hot keys are salted.
    """
    row_bytes = octet_length(concat_ws("", *table.columns)) + ROW_OVERHEAD_BYTES
    if (table.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_LIMIT_BYTES:
        joined = rows.join(broadcast(table), key, "left")
    else:
        keyed_rows = rows.filter(col(key).isNotNull())
        joined = Salting.measure([key], left=keyed_rows).join(keyed_rows, table, "left")
        joined = joined.unionByName(
            rows.filter(col(key).isNull()), allowMissingColumns=True
        )
    return joined.select(*rows.columns, *table.drop(key).columns)


def _find_hot_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame | None:
    row_count = rows.count()
    rows_per_partition = max(row_count / target_partition_count(rows), MIN_SHARE_ROWS)
    if row_count <= rows_per_partition:
        return None
    fraction = min(1.0, SAMPLES_PER_SHARE / rows_per_partition)
    num_salts = ceil(count("*") / fraction / rows_per_partition).alias("salts")
    hot_keys = (
        rows.select(*on)
        .sample(fraction, seed=0)
        .groupBy(*on)
        .agg(num_salts)
        .filter(col("salts") > 1)
        .toArrow()
    )
    return rows.sparkSession.createDataFrame(hot_keys) if len(hot_keys) else None
