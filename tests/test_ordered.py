"""Tests for running aggregates against a pure Python reference implementation."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from clicktide.operators import ordered
from clicktide.session import settings
from tests.support import to_multiset, make_df

SCHEMA = "key string, major bigint, minor bigint, value bigint"
EXTREMES = [-(2**63), 2**63 - 1]


def generate_skewed_rows(num_rows: int) -> list[tuple]:
    """Generate rows where about half share a hot key, many tie on ``major``, and most values are null."""
    rng = random.Random(num_rows)
    return [
        (
            rng.choice(["hot", "hot", None, f"cold-{rng.randrange(40)}"]),
            rng.choice([0, 0, rng.randrange(-50, 50), rng.choice(EXTREMES)]),
            minor,
            rng.randrange(-99, 99) if rng.random() < 0.03 else None,
        )
        for minor in rng.sample(range(num_rows), num_rows)
    ]


def compute_expected_rows(rows: list[tuple], keyed: bool) -> list[tuple]:
    def get_group_key(row):
        return repr(row[0]) if keyed else ""

    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (get_group_key(row), row[1], row[2])),
        get_group_key,
    ):
        _, _, minors, values = zip(*group_rows)
        for i, minor in enumerate(minors):
            preceding, prefix, suffix = (
                [value for value in frame if value is not None]
                for frame in (values[:i], values[: i + 1], values[i:])
            )
            expected.append(
                (
                    minor,
                    i + 1,
                    sum(prefix),
                    max(prefix, default=None),
                    max(preceding, default=None),
                    minors[0],
                    preceding[-1] if preceding else None,
                    minors[i + 1] if i + 1 < len(minors) else None,
                    min(suffix, default=None),
                )
            )
    return expected


@pytest.mark.parametrize("keyed", [True, False])
@pytest.mark.parametrize("count", [0, 3, 1_500])
def test_running_aggregates_match_reference(spark, count, keyed):
    rows = generate_skewed_rows(count)
    value = col("value")
    minor = col("minor")
    result_df = ordered.running(
        make_df(spark, SCHEMA, rows),
        keys=["key"] if keyed else [],
        order=["major", "minor"],
        number=ordered.count(),
        total=ordered.total(value),
        greatest=ordered.running_max(value),
        greatest_before=ordered.running_max(value, including_row=False),
        first=ordered.first(minor),
        previous=ordered.previous_non_null(value),
        following=ordered.next_value(minor),
        least_to_come=ordered.suffix_min(value),
    )
    assert to_multiset(result_df.drop("key", "major", "value")) == to_multiset(
        compute_expected_rows(rows, keyed)
    )


def test_rows_with_duplicate_key_and_time_are_split_across_blocks(spark):
    is_duplicate = col("id") % 3 == 0
    df = spark.range(90_000).select(
        "id",
        when(is_duplicate, -1).otherwise(col("id")).alias("key"),
        when(is_duplicate, 5).otherwise(0).alias("time"),
    )
    block_sizes_df = (
        ordered.with_blocks(df, keys=["key"], order=["time", "id"])
        .groupBy("key", ordered.BLOCK)
        .count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] < 90_000 / 16


def test_plan_scales_to_many_shuffle_partitions(spark):
    df = spark.range(5_000).select(
        (col("id") % 3).alias("key"), (col("id") % 7).alias("major"), "id"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "4000"}):
        numbered_df = ordered.running(
            df, keys=["key"], order=["major", "id"], number=ordered.count()
        )
        assert (
            numbered_df.filter("key > 0").select("key", "number").distinct().count()
            == 3_333
        )
