"""Exact top-k inner product search with norm and partial-product pruning (based on Li et al., SIGMOD 2017).

Vectors are rotated onto the right singular vectors of the candidates, which preserves inner products and concentrates
most of the energy in the leading dimensions (the head). Candidates are scanned by descending norm, and Cauchy-Schwarz
gives two pruning rules: stop once ``|q| |p|`` is below a query's k-th score, and skip a candidate if the inner product
of the heads plus the product of the tail norms is below it. The remaining candidates are scored in integer arithmetic.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    desc,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    size,
    sqrt,
    struct,
    transform,
)

from clicktide.llm.columnar import PerWorker
from clicktide.operators.ordered import BLOCK, descending, with_blocks
from clicktide.session import get_shuffle_partitions
from clicktide.storage import materialize

# The head is the shortest prefix of dimensions that captures this fraction of the candidates' squared norms.
HEAD_ENERGY = 0.8

# Number of largest-norm candidates searched first to give each query a lower bound on its k-th score.
SEED_ROWS = 2048
TILE_QUERIES, TILE_CANDIDATES = 256, 512
MAX_COMPONENTS_AT_ONCE = 2**21

# Bounds are widened by this fraction of |q| |p| so they remain valid despite floating-point rounding.
ROUNDING_SLACK = 1e-9
MAX_SQUARED_LENGTH = 9e18
NO_SCORE = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max
MATCHES = "query_id long, vec_id long, score long"


@dataclass(frozen=True)
class Vectors:
    """A batch of integer vectors with their rotated heads, full norms and rotated tail norms."""

    ids: np.ndarray
    components: np.ndarray
    heads: np.ndarray
    lengths: np.ndarray
    tail_lengths: np.ndarray

    def __getitem__(self, rows: slice | np.ndarray) -> "Vectors":
        return Vectors(*(values[rows] for values in vars(self).values()))


@dataclass(frozen=True)
class Rotation:
    basis: np.ndarray
    head_size: int

    def apply(self, rows: pa.Table | pa.RecordBatch) -> Vectors:
        components = _to_matrix(rows["vector"], len(self.basis))
        heads, tails = np.hsplit(components @ self.basis, [self.head_size])
        norms = np.linalg.norm(components, axis=1)
        tail_norms = np.linalg.norm(tails, axis=1)
        return Vectors(rows["vec_id"].to_numpy(), components, heads, norms, tail_norms)


def quantize(embeddings: DataFrame, scale: float = 256) -> DataFrame:
    """Quantize each valid ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and an integer ``vector``.

    Drops null vectors, vectors with a null or non-finite component, and vectors whose norm is so large (3 billion
    after scaling) that an inner product could overflow 64 bits.
    """
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_embeddings = embeddings.filter(squared_norm < MAX_SQUARED_LENGTH)
    return valid_embeddings.select(
        "vec_id", transform(scaled, lambda component: floor(component)).alias("vector")
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, *, block_bytes: int = 2**25
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs use the schema returned by ``quantize``. Candidates are partitioned by norm into shards, and queries
    into blocks, of up to ``block_bytes``; a task holds one of each. A query is sent only to shards whose norms are
    large enough to affect its result, and a shard only to blocks containing such a query. The rotation, ``SEED_ROWS``
    candidates and two numbers per shard are broadcast.

    Self-matches by id are excluded, and ties go to the smaller ``vec_id``. If there are fewer than ``k`` candidates,
    all are returned. Rows with a null id or vector are dropped, and ids are deduplicated by keeping the
    lexicographically smallest vector. Vectors with fewer dimensions are zero-padded. Other columns are ignored, and
    the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = _materialize_vectors(queries), _materialize_vectors(
        candidates
    )
    dimensions = max(
        df.agg(F.max(size("vector"))).first()[0] or 1 for df in (queries, candidates)
    )
    block_rows = max(block_bytes // (8 * dimensions), 1)
    row_count = candidates.count()
    shard_rows = min(
        block_rows,
        max(row_count // get_shuffle_partitions(candidates.sparkSession), SEED_ROWS),
    )

    norm_desc_order = [descending("squared_length"), col("vec_id")]
    shards = with_blocks(
        candidates, order=norm_desc_order, block_rows=shard_rows, row_count=row_count
    )
    shards = shards.withColumnRenamed(BLOCK, "shard")
    rotation = _fit_rotation(candidates, dimensions)
    seeds = rotation.apply(
        candidates.orderBy(*norm_desc_order).limit(SEED_ROWS).toArrow()
    )
    blocks, shard_replicas = _pair_blocks_with_shards(
        _with_score_lower_bounds(queries, seeds, shards, rotation, k),
        shards,
        block_rows,
    )
    worker_rotation = PerWorker(queries.sparkSession, lambda: rotation)

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        rotation = worker_rotation.get()
        matches = [np.empty((3, 0), np.int64)]
        if len(block) and len(shard):
            shard_vectors = rotation.apply(
                shard.sort_by(
                    [("squared_length", "descending"), ("vec_id", "ascending")]
                )
            )
            matches += [
                _find_shard_matches(tile, rotation, shard_vectors, k)
                for tile in _iter_query_tiles(block)
            ]
        return pa.table(list(np.hstack(matches)), ["query_id", "vec_id", "score"])

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        blocks.groupBy("block", "shard")
        .cogroup(shard_replicas.groupBy("block", "shard"))
        .applyInArrow(search_shard, MATCHES)
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def _materialize_vectors(vectors: DataFrame) -> DataFrame:
    """Add squared norms, deduplicate by id, and materialize the result for later passes."""
    squared_norm = aggregate("vector", lit(0).cast("long"), lambda acc, x: acc + x * x)
    return materialize(
        vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
        .withColumn("squared_length", squared_norm)
        .dropna()
        .groupBy("vec_id")
        .agg(F.min(struct("vector", "squared_length")).alias("least"))
        .select("vec_id", "least.*")
    )


def _with_score_lower_bounds(
    queries: DataFrame, seeds: Vectors, shards: DataFrame, rotation: Rotation, k: int
) -> DataFrame:
    """Add each query's k-th best seed score and id (``floor``, ``floor_id``) and the ``last_shard`` to search."""
    shard_norms = (
        shards.groupBy("shard")
        .agg(sqrt(F.max("squared_length")).alias("length"))
        .toArrow()
        .sort_by("shard")
    )
    worker_state = PerWorker(
        queries.sparkSession,
        lambda: (rotation, seeds, *(column.to_numpy() for column in shard_norms)),
    )

    def compute_lower_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rotation, seeds, shard_ids, max_norms = worker_state.get()
        for tile in (tile for batch in batches for tile in _iter_query_tiles(batch)):
            query_vectors = rotation.apply(tile)
            scores, ids = _search_top_k(
                query_vectors,
                seeds,
                k,
                np.full(len(tile), NO_SCORE),
                np.full(len(tile), NO_ID),
            )
            # Clamping is safe: an integer vector with norm below 1 is zero, so every candidate meets its lower bound.
            required_norms = scores[:, -1] / (
                np.maximum(query_vectors.lengths, 1) * (1 + ROUNDING_SLACK)
            )
            last_shard = np.r_[-1, shard_ids][
                np.searchsorted(-max_norms, -required_norms, "right")
            ].astype(np.int32)
            bound_columns = {
                "floor": scores[:, -1],
                "floor_id": ids[:, -1],
                "last_shard": last_shard,
            }
            yield pa.record_batch(
                {"vec_id": tile["vec_id"], "vector": tile["vector"], **bound_columns}
            )

    schema = (
        "vec_id long, vector array<long>, floor long, floor_id long, last_shard int"
    )
    return materialize(
        queries.mapInArrow(compute_lower_bounds, schema).filter(col("last_shard") >= 0)
    )


def _pair_blocks_with_shards(
    queries: DataFrame, shards: DataFrame, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate queries and candidates for each (``block``, ``shard``) pair that must be searched.

    Queries that need the most shards go in the first blocks, so each shard is replicated only to a prefix of blocks.
    """
    blocks = with_blocks(
        queries, order=[descending("last_shard"), col("vec_id")], block_rows=block_rows
    )
    blocks = blocks.withColumnRenamed(BLOCK, "block")
    depths = (
        blocks.groupBy("block")
        .agg(F.max("last_shard").alias("depth"))
        .toArrow()
        .sort_by("block")
    )
    block_ids, depths = (column.to_numpy() for column in depths)
    shard_ids = np.arange(depths.max(initial=-1) + 1, dtype=np.int32)
    last_blocks = pa.table(
        {
            "shard": shard_ids,
            "last_block": block_ids[np.searchsorted(-depths, -shard_ids, "right") - 1],
        }
    )
    required_shards = shards.join(
        broadcast(shards.sparkSession.createDataFrame(last_blocks)), "shard"
    )

    shard_col = explode(sequence(lit(0), "last_shard")).alias("shard")
    block_col = explode(sequence(lit(0), "last_block")).alias("block")
    return (
        blocks.select("block", shard_col, "vec_id", "vector", "floor", "floor_id"),
        required_shards.select(
            block_col, "shard", "vec_id", "vector", "squared_length"
        ),
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = pc.list_flatten(vectors)
    return matrix


def _iter_query_tiles(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[pa.Table | pa.RecordBatch]:
    return (
        rows.slice(start, TILE_QUERIES) for start in range(0, len(rows), TILE_QUERIES)
    )


def _fit_rotation(candidates: DataFrame, dimensions: int) -> Rotation:
    """Compute the candidates' right singular vectors from their Gram matrix, summed across partitions."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dimensions, dimensions))
        for batch in batches:
            matrix = _to_matrix(batch["vector"], dimensions).astype(float)
            gram += matrix.T @ matrix
        yield pa.record_batch({"cell": np.flatnonzero(gram), "part": gram[gram != 0]})

    partial_grams = candidates.select("vector").mapInArrow(
        compute_partial_gram, "cell long, part double"
    )
    cells = partial_grams.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    gram = np.bincount(
        cells["cell"].to_numpy(), cells["total"].to_numpy(), dimensions**2
    )
    basis, energies, _ = np.linalg.svd(gram.reshape(dimensions, dimensions))
    return Rotation(
        basis,
        int(np.searchsorted(np.cumsum(energies), HEAD_ENERGY * energies.sum())) + 1,
    )


def _find_shard_matches(
    tile: pa.Table, rotation: Rotation, offered: Vectors, k: int
) -> np.ndarray:
    """Return query ids, candidate ids and scores for a shard's top matches that meet each query's lower bound."""
    query_vectors = rotation.apply(tile)
    bound_ids = tile["floor_id"].to_numpy()
    scores, ids = _search_top_k(
        query_vectors, offered, k, tile["floor"].to_numpy(), bound_ids
    )
    is_bound = ids == bound_ids[:, None]
    # Emit the candidate that set the lower bound only once, from the shard that contains it.
    is_local_bound = (is_bound.cumsum(axis=1) == 1) & np.isin(bound_ids, offered.ids)[
        :, None
    ]
    rows, ranks = np.nonzero((~is_bound | is_local_bound) & (scores != NO_SCORE))
    return np.stack([query_vectors.ids[rows], ids[rows, ranks], scores[rows, ranks]])


def _search_top_k(
    asked: Vectors,
    offered: Vectors,
    k: int,
    lower_bounds: np.ndarray,
    bound_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` scores and ids for each query in ``asked``, padded with its lower bound.

    The candidates in ``offered`` must be sorted by descending norm.
    """
    scores = np.repeat(lower_bounds[:, None], k, axis=1)
    ids = np.repeat(bound_ids[:, None], k, axis=1)
    start = 0
    while start < len(offered.ids):
        # Start with small tiles to raise the pruning threshold before comparing many pairs.
        tile = offered[start : start + min(start + 4 * k, TILE_CANDIDATES)]
        start += len(tile.ids)
        norm_bounds = asked.lengths * tile.lengths[0]
        active = np.flatnonzero(norm_bounds * (1 + ROUNDING_SLACK) >= scores[:, -1])
        if not active.size:
            break
        upper_bounds = asked.heads[active] @ tile.heads.T + np.outer(
            asked.tail_lengths[active], tile.tail_lengths
        )
        # Scores are integers, so a candidate that would lose the tie-break must score at least 1 higher.
        thresholds = (scores[active, -1] - ROUNDING_SLACK * norm_bounds[active])[
            :, None
        ] + (tile.ids > ids[active, -1:])
        rows, columns = np.nonzero(
            (upper_bounds >= thresholds) & (tile.ids != asked.ids[active, None])
        )
        rows = active[rows]
        _merge(
            scores,
            ids,
            rows,
            _exact_scores(asked, rows, tile, columns),
            tile.ids[columns],
        )
    return scores, ids


def _exact_scores(
    asked: Vectors, rows: np.ndarray, offered: Vectors, columns: np.ndarray
) -> np.ndarray:
    num_chunks = len(rows) * asked.components.shape[1] // MAX_COMPONENTS_AT_ONCE + 1
    pairs = zip(np.array_split(rows, num_chunks), np.array_split(columns, num_chunks))
    return np.concatenate(
        [
            np.einsum("ij,ij->i", asked.components[q], offered.components[p])
            for q, p in pairs
        ]
    )


def _merge(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> None:
    """Merge new matches into each query's top-k ``scores`` and ``ids`` in place."""
    k = scores.shape[1]
    meets_threshold = new_scores >= scores[rows, -1]
    updated_rows = np.unique(rows[meets_threshold])
    query_rows = np.concatenate([np.repeat(updated_rows, k), rows[meets_threshold]])
    all_scores = np.concatenate(
        [scores[updated_rows].ravel(), new_scores[meets_threshold]]
    )
    all_ids = np.concatenate([ids[updated_rows].ravel(), new_ids[meets_threshold]])
    order = np.lexsort((all_ids, ~all_scores, query_rows))
    top_indices = order[
        np.searchsorted(query_rows[order], updated_rows)[:, None] + np.arange(k)
    ]
    scores[updated_rows], ids[updated_rows] = (
        all_scores[top_indices],
        all_ids[top_indices],
    )
