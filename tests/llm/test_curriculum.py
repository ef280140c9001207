"""Tests for curriculum targets and positions against reference implementations."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from clicktide.llm import queries
from clicktide.llm.curriculum import (
    STANDARD_CURRICULUM,
    Curriculum,
    plan_mix,
    training_order,
)
from clicktide.session import settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    records,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, make_df

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, source string, text string"


def reference_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    targets = {}
    while weights:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if words_per_weight * weights[source] > 2 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                words_per_weight * weights.pop(source), 2 * sizes[source]
            )
    return targets


def assert_follows_targets(rows: list[dict]) -> None:
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        assert row["size"] == len(split_words(row["text"]))
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in rows if row["source"] == source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row["size"] for row in source_rows) / 2
        )


def test_edge_case_rows_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(7)
    sources = rng.choices(["a", "B", "", "Ａ", "😀", None], [9, 1, 2, 6, 3, 2], k=400)
    rows = [
        (doc_id, source, "w " * rng.randrange(50))
        for doc_id, source in enumerate(sources)
    ]
    rows += (
        [(None, "a", text) for text in EDGE_CASE_TEXTS]
        + rows[:5]
        + [(900, "wordless", None), (901, "a", "w " * 3000)]
    )
    docs = with_conflicting_columns(
        make_df(spark, SOURCE_DOCUMENT_SCHEMA, rows), "size", "queue", "doc", "Target"
    )
    plan = plan_mix(docs, STANDARD_CURRICULUM).toArrow()
    assert_follows_targets(plan.to_pylist())
    assert len(plan) == len(rows) and set(plan["queue"].to_pylist()) == {"extra"}
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert to_multiset(
            plan_mix(docs.repartition(5), STANDARD_CURRICULUM)
        ) == to_multiset(plan)


def test_mix_follows_weight_schedules(spark):
    schedules = {"falls": (4, 0), "late": (0, 0, 0, 3, 6), "off": (0, 0)}
    source = lit([*schedules, "flat"])[col("id").cast("int") % 4]
    docs = spark.range(8000).select(col("id").alias("doc_id"), source.alias("source"))
    plan = plan_mix(
        docs,
        Curriculum(rotation=[(1, 1)], named=schedules, budget=0.9),
        size=col("doc_id") % 7 + 1,
    )
    samples = training_order(plan).toArrow().to_pylist()
    assert [row["position"] for row in samples] == sorted(
        row["position"] for row in samples
    )

    positions = (np.arange(10_000) + 0.5) / 10_000
    weights = {
        name: np.interp(positions, np.linspace(0, 1, len(knots)), knots)
        for name, knots in (schedules | {"flat": (1, 1)}).items()
    }
    words_per_weight = (
        0.9
        * sum(doc_id % 7 + 1 for doc_id in range(8000))
        / np.sum(list(weights.values()))
    )
    for name in weights:
        for cutoff in (0.1, 0.5, 0.7, 1.0):
            num_words = sum(
                row["size"]
                for row in samples
                if row["source"] == name and row["position"] <= cutoff
            )
            assert num_words == pytest.approx(
                words_per_weight * weights[name][positions < cutoff].sum(), abs=4
            )


def test_empty_table_and_null_text(spark):
    assert training_order(
        plan_mix(make_df(spark, SOURCE_DOCUMENT_SCHEMA, []), STANDARD_CURRICULUM)
    ).isEmpty()
    (row,) = records(
        plan_mix(
            make_df(spark, SOURCE_DOCUMENT_SCHEMA, [(1, None, None)]),
            STANDARD_CURRICULUM,
        )
    )
    assert (row["size"], row["target"], row["positions"]) == (0, 0, [])


def test_counts_all_words_in_long_text(spark):
    assert_follows_targets(
        records(
            plan_mix(
                make_df(spark, SOURCE_DOCUMENT_SCHEMA, [(1, "a", "w " * 1_000_000)]),
                STANDARD_CURRICULUM,
            )
        )
    )


def test_query_uses_no_python_udfs(spark, medium_shop):
    mix = queries.source_mix(spark, medium_shop)
    assert_follows_targets(
        records(mix.join(queries.read_table(spark, medium_shop, "documents"), "doc_id"))
    )
    plan = mix._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(position" in plan
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
