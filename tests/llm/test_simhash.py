"""Tests for SimHash fingerprints, BK-trees and connected components against brute-force implementations."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktide.llm import queries, simhash
from clicktide.llm.bk_tree import Forest
from clicktide.llm.components import find_connected_components
from clicktide.operators import skew
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    records,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, make_df


def plain_fingerprint(text: str | None) -> int:
    words = split_words((text or "").encode().lower().decode())
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        2**bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & 1).sum() > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_components(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    component_ids = {}
    for start in sorted(fingerprints):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in component_ids:
                component_ids[node] = start
                frontier += [
                    other
                    for other in fingerprints
                    if hamming_distance(fingerprints[node], fingerprints[other])
                    <= radius
                ]
    return component_ids


@settings(deadline=None)
@given(
    st.lists(
        st.sets(st.integers(-200, 200), min_size=1, max_size=40), min_size=1, max_size=3
    ),
    st.integers(0, 3),
)
def test_bk_tree_search_finds_all_values_within_radius(trees, radius):
    forest = Forest.from_arrow(
        Forest.grow(pa.array([list(tree) for tree in trees])).to_arrow()
    )
    for tree_index, tree in enumerate(trees):
        matches = forest.search(np.arange(-20, 20), np.full(40, tree_index), radius)
        assert sorted(zip(*matches)) == [
            (a, b)
            for a in range(-20, 20)
            for b in sorted(tree)
            if hamming_distance(a, b) <= radius
        ]


def test_connected_components_of_long_chain(spark):
    nodes = random.Random(16).sample(range(200), 200)
    edges = make_df(
        spark,
        "node bigint, root bigint",
        [sorted(pair, reverse=True) for pair in zip(nodes, nodes[1:])],
    )
    assert to_multiset(find_connected_components(edges)) == to_multiset(
        (node, 0) for node in range(1, 200)
    )


@pytest.mark.parametrize(("broadcast_limit", "radius"), [(0, 2), (10**6, 3)])
def test_skewed_buckets_preserve_connectivity(
    spark, monkeypatch, broadcast_limit, radius
):
    monkeypatch.setattr(simhash, "SHARD_NODES", 8)
    monkeypatch.setattr(simhash, "MAX_PENDING_EDGES", 50)
    monkeypatch.setattr(simhash, "MAX_BROADCAST_NODES", broadcast_limit)
    rng = random.Random(17)
    fingerprints = [rng.getrandbits(64) for _ in range(3)]
    for _ in range(500):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(2**bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    signed = {value - 2**63: value - 2**63 for value in fingerprints}
    edges = simhash.build_spanning_edges(
        make_df(spark, "fingerprint bigint", zip(signed)), radius
    )
    expected = [
        (node, root)
        for node, root in reference_components(signed, radius).items()
        if node != root
    ]
    assert to_multiset(find_connected_components(edges)) == to_multiset(expected)


def test_groups_edge_case_and_long_texts(spark):
    rng = random.Random(18)
    article = generate_text(rng, 1500)
    book = generate_text(rng, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "SAME\ntext",
        "ÜNÏ 😀 çödé\x00 İß",
        "a b c d",
        book,
        book + " end",
    ]
    texts += [
        f"{article} {generate_text(rng, extra_words)}" for extra_words in range(12)
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    groups = records(
        simhash.near_duplicate_groups(
            with_conflicting_columns(
                make_documents_df(spark, texts), "fingerprint", "root"
            )
        )
    )
    assert {row["doc_id"]: row["fingerprint"] % 2**64 for row in groups} == fingerprints
    assert {
        row["doc_id"]: row["component_id"] for row in groups
    } == reference_components(fingerprints, 2)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (5, "a b"),
        (3, "A  b"),
        (3, "A  b"),
        (None, "a b"),
        (3, "other"),
        (None, "lone"),
        (8, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows), "identity"
    )
    expected = [(3, "A  b"), (3, "other"), (None, "lone"), (8, None)]
    assert to_multiset(simhash.drop_near_duplicates(docs)) == to_multiset(
        (*row, "extra", "extra") for row in expected
    )


def test_heavily_duplicated_text_forms_one_component(spark):
    docs = spark.range(90_000).selectExpr(
        "id as doc_id", "if(id % 3 = 1, 'copy', string(id)) as text"
    )
    sizes = simhash.near_duplicate_groups(docs).groupBy("component_id").count()
    assert to_multiset(sizes.filter("count > 1")) == to_multiset([(1, 30_000)])


def test_heavily_duplicated_row_is_aggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(skew, "MIN_SHARE_ROWS", 100)
    docs = spark.range(3000).selectExpr(
        "if(id % 3 = 1, null, id) as doc_id", "if(id % 3 = 1, 'a', string(id)) as text"
    )
    deduplicated = simhash.drop_near_duplicates(
        docs.selectExpr("*", "map('odd', 1) as identity")
    )
    assert (
        "partial_first" in deduplicated._jdf.queryExecution().executedPlan().toString()
    )
    assert to_multiset(deduplicated.drop("identity")) == to_multiset(
        [(None, "a"), *((n, str(n)) for n in range(3000) if n % 3 != 1)]
    )


def test_fingerprints_are_independent_of_chunk_size(monkeypatch):
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 7)
    texts = [generate_text(random.Random(2), 100), *EDGE_CASE_TEXTS[1:], "a b c " * 20]
    actual = simhash._compute_fingerprints(pa.array(texts), 3)["fingerprint"]
    assert actual.view(np.uint64).tolist() == [
        plain_fingerprint(text) for text in texts
    ]


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_components(spark, medium_shop):
    docs = records(queries.read_table(spark, medium_shop, "documents"))
    fingerprints = {doc["doc_id"]: plain_fingerprint(doc["text"]) for doc in docs}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_components(fingerprints, 2).items()
    ]
    assert to_multiset(
        queries.near_duplicate_documents(spark, medium_shop)
    ) == to_multiset(expected)
