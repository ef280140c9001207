"""Strategies for assigning rows to numbered shards.

A shard is a column, not a Spark partition. Each task writes its own rows to the shard directories, so
there is no shuffle, the shard count does not limit write parallelism, and hot keys do not skew tasks.
"""

import json
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    spark_partition_id,
    when,
    xxhash64,
)

from clicktide.functions.rendering import format_template
from clicktide.operators.parsing import union_feeds

# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
ROW_NUMBER_MASK = 2**33 - 1

# Maximum number of partitions whose row counts are collected to the driver (about 8 TB of input).
MAX_COUNTED_PARTITIONS = 2**16


def by_rule(
    rows: DataFrame, shards: int, *, key: Column, rule: Callable[[Column, int], Column]
) -> DataFrame:
    """Assign each row to shard ``rule(key, shards)``. The query fails if the rule returns an invalid shard."""
    if shards < 1:
        raise ValueError(f"there must be at least one shard, not {shards}")
    shard_id = rule(key, shards)
    range_error = raise_error(
        format_template(f"the routing rule chose shard %s of {shards}", shard_id)
    )
    return rows.withColumn(
        "shard",
        when(shard_id.between(0, shards - 1), shard_id)
        .otherwise(range_error)
        .cast("int"),
    )


def remainder(key: Column, shards: int) -> Column:
    """Route an integer key by its non-negative remainder modulo the shard count."""
    return pmod(key, lit(shards))


def shard_by_key(rows: DataFrame, shards: int, *, key: str) -> DataFrame:
    """Shard rows by key hash, so each key maps to the same shard in every run."""
    return by_rule(rows, shards, key=xxhash64(key), rule=remainder)


def shard_randomly(rows: DataFrame, shards: int, *, seed: int = 0) -> DataFrame:
    """Distribute rows uniformly by a seeded hash of ``seq``, so task retries are deterministic."""
    return by_rule(rows, shards, key=xxhash64(lit(seed), "seq"), rule=remainder)


def shard_round_robin(rows: DataFrame, shards: int) -> DataFrame:
    """Shard a batch DataFrame round-robin, so shard sizes differ by at most one row.

    Each partition continues where the previous one ended, which requires a row count per partition. Partitions
    beyond ``MAX_COUNTED_PARTITIONS`` start at a hash of their ID instead. Each of those may add one row to the
    imbalance, but the errors tend to cancel out, so n such partitions add about sqrt(n) rows.
    """
    partition_ids = rows.select(spark_partition_id().alias("part")).filter(
        col("part") < MAX_COUNTED_PARTITIONS
    )
    row_counts = dict(partition_ids.groupBy("part").count().collect())
    offsets = accumulate(
        (
            row_counts.get(partition, 0)
            for partition in range(max(row_counts, default=0))
        ),
        initial=0,
    )
    first_shards = from_json(
        lit(json.dumps([offset % shards for offset in offsets])), "array<int>"
    )
    first_shard = coalesce(
        get(first_shards, spark_partition_id()), F.hash(spark_partition_id())
    )
    position = first_shard + monotonically_increasing_id().bitwiseAND(ROW_NUMBER_MASK)
    return by_rule(
        rows.withColumn("_turn", position), shards, key=col("_turn"), rule=remainder
    ).drop("_turn")


def shard_within_feeds(shards_per_feed: int, **feeds: DataFrame) -> DataFrame:
    """Assign each feed its own contiguous shard range and distribute its rows round-robin within it."""
    return union_feeds(
        **{
            name: shard_round_robin(df, shards_per_feed).withColumn(
                "shard", col("shard") + index * shards_per_feed
            )
            for index, (name, df) in enumerate(feeds.items())
        }
    )
