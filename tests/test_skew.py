"""Tests that salted joins return the same rows as unsalted joins and balance the load across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from clicktide.operators import skew
from clicktide.session import settings
from tests.support import to_multiset, make_df

# (left, right) row counts for each join key.
ROW_COUNTS_BY_KEY = {
    "left": (90, 2),
    "right": (1, 90),
    "both": (30, 30),
    "left only": (40, 0),
    "right only": (0, 40),
}
ROW_COUNTS_BY_KEY |= {
    None: (30, 30),
    "cold": (1, 1),
    "lone left": (1, 0),
    "lone right": (0, 1),
}


@pytest.fixture
def sides(spark, monkeypatch):
    monkeypatch.setattr(skew, "MIN_SHARE_ROWS", 1)
    monkeypatch.setattr(skew, "SHARES_PER_TASK", 16)
    left_rows, right_rows = (
        [
            (key, n // 2)
            for key, counts in ROW_COUNTS_BY_KEY.items()
            for n in range(counts[side])
        ]
        for side in (0, 1)
    )
    return make_df(spark, "key string, one int", left_rows), make_df(
        spark, "key string, other int", right_rows
    )


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_salted_join_matches_unsalted_with_hot_keys_on_either_side(sides, how):
    left_df, right_df = sides
    salted_df = skew.salted_join(left_df, right_df, ["key"], how)
    expected_df = left_df.join(right_df, "key", how)
    assert salted_df.columns == expected_df.columns and to_multiset(
        salted_df
    ) == to_multiset(expected_df)


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_salted_semi_and_anti_joins_match_unsalted_on_distinct_keys(sides, how):
    left_df = sides[0]
    keys_df = sides[1].select("key").distinct()
    salted_df = skew.Salting.measure(["key"], left=left_df).join(left_df, keys_df, how)
    expected_df = left_df.join(keys_df, "key", how)
    assert salted_df.columns == expected_df.columns and to_multiset(
        salted_df
    ) == to_multiset(expected_df)


def test_left_join_splits_right_side_hot_key_across_tasks(spark):
    left_df = spark.range(300_000).withColumnRenamed("id", "key")
    right_df = spark.range(300_000).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = skew.salted_join(left_df, right_df, ["key"], "left").withColumn(
            "task", spark_partition_id()
        )
        rows_per_task = [
            count for _, count in joined_df.groupBy("task").agg(F.count("id")).collect()
        ]
    assert sum(rows_per_task) == 300_000 and max(rows_per_task) < 100_000
