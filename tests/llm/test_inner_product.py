"""Tests for the pruned top-k inner product search against brute-force scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest

from clicktide.llm import inner_product, queries
from clicktide.llm.inner_product import (
    NO_ID,
    NO_SCORE,
    Rotation,
    quantize,
    top_inner_products,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, to_multiset


def make_embeddings_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def brute_force_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    result = []
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
        ]
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        result += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return result


@pytest.mark.parametrize("seed_rows", [3, 40])
def test_many_shards_and_blocks_with_ties_and_duplicates(spark, monkeypatch, seed_rows):
    monkeypatch.setattr(inner_product, "SEED_ROWS", seed_rows)
    rng = np.random.default_rng(1)
    matrix = np.round(
        rng.normal(size=(900, 6))
        * rng.lognormal(size=(900, 1))
        * [3, 2, 1, 1, 0.5, 0.5]
    )
    matrix[::3], matrix[::50] = matrix[1] * 4, 0
    vectors = quantize(make_embeddings_df(spark, enumerate(matrix.tolist())), scale=1)
    actual = top_inner_products(
        vectors.filter("vec_id % 5 = 0"), vectors, 5, block_bytes=64 * 6 * 8
    )
    assert to_multiset(actual) == to_multiset(
        brute_force_top_k(
            dict(enumerate(matrix.astype(int).tolist())), list(range(0, 900, 5)), 5
        )
    )


def test_shard_is_replicated_only_to_blocks_that_search_it(spark):
    vectors = spark.range(64).selectExpr(
        "id as vec_id", "array(1L) as vector", "1L as squared_length"
    )
    query_vectors = vectors.selectExpr(
        "*", "0L as floor", "0L as floor_id", "if(vec_id % 16 = 0, 5, 0) as last_shard"
    )
    blocks, replicas = inner_product._pair_blocks_with_shards(
        query_vectors, vectors.selectExpr("*", "int(vec_id % 8) as shard"), 16
    )
    expected_pairs = [(0, shard) for shard in range(6)] + [
        (block, 0) for block in (1, 2, 3)
    ]
    assert to_multiset(blocks.select("block", "shard").distinct()) == to_multiset(
        expected_pairs
    )
    assert to_multiset(replicas.select("block", "shard")) == to_multiset(
        expected_pairs * 8
    )


def test_negative_top_scores_do_not_prune_smallest_norm_vectors(spark, monkeypatch):
    monkeypatch.setattr(inner_product, "SEED_ROWS", 8)
    embeddings = {
        0: [-3, -1],
        **{vec_id: [vec_id, vec_id % 7] for vec_id in range(1, 200)},
    }
    vectors = quantize(make_embeddings_df(spark, embeddings.items()), scale=1)
    actual = top_inner_products(
        vectors.filter("vec_id < 2"), vectors, 5, block_bytes=16 * 2 * 8
    )
    assert to_multiset(actual) == to_multiset(brute_force_top_k(embeddings, [0, 1], 5))


def test_empty_blocks_and_shards_do_not_drop_results(spark):
    embeddings = {vec_id: [vec_id - 1, 3 - vec_id] for vec_id in range(5)}
    vectors = quantize(make_embeddings_df(spark, embeddings.items()), scale=1)
    assert to_multiset(
        top_inner_products(vectors, vectors, 2, block_bytes=1)
    ) == to_multiset(brute_force_top_k(embeddings, list(embeddings), 2))


def test_edge_case_vectors(spark):
    valid = {
        1: [0.5, -0.001],
        2: [-1.0],
        3: [],
        4: [8e6, 8e6, 1.0],
        5: [8e6, 8e6, 0.99],
    }
    invalid = [
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (10, [1e30]),
        (None, [1.0]),
    ]
    df = with_conflicting_columns(
        make_embeddings_df(spark, [*valid.items(), (2, [-1.0]), (2, [7.0]), *invalid]),
        "vector",
    )
    vectors = with_conflicting_columns(quantize(df), "shard", "score")
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in valid.items()
    }
    assert to_multiset(top_inner_products(vectors, vectors, 5)) == to_multiset(
        brute_force_top_k(quantized, list(valid), 5)
    )


def test_empty_input_or_only_self_match_returns_no_rows(spark):
    single_row_df = quantize(make_embeddings_df(spark, [(1, [1.0])]))
    empty_df = quantize(make_embeddings_df(spark, []))
    for inputs in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_inner_products(*inputs, 5).isEmpty()


def test_bounds_prune_most_candidates_before_exact_scoring(monkeypatch):
    rng = np.random.default_rng(2)
    matrix = (100 * rng.normal(size=(5000, 16)) * 0.7 ** np.arange(16)).astype(np.int64)
    matrix = matrix[np.argsort(-np.linalg.norm(matrix, axis=1))]
    candidates = Rotation(np.eye(16), 4).apply(
        pa.table({"vec_id": np.arange(5000), "vector": list(matrix)})
    )
    scored = []
    exact_scores = inner_product._exact_scores
    monkeypatch.setattr(
        inner_product,
        "_exact_scores",
        lambda *args: scored.extend(args[1]) or exact_scores(*args),
    )
    inner_product._search_top_k(
        candidates[::50], candidates, 5, np.full(100, NO_SCORE), np.full(100, NO_ID)
    )
    assert len(scored) < 0.02 * 100 * 5000


def test_query_matches_reference_sql(spark, small_shop):
    assert_matches_sql(
        queries.nearest_embeddings(spark, small_shop),
        queries.NEAREST_EMBEDDINGS_SQL,
        small_shop,
    )
