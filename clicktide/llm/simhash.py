"""Near-duplicate detection using SimHash fingerprints and BK-tree neighbour search.

Fingerprints are deduplicated first, so exact copies add no search cost. Bucketing loses no matches: when split into
``max_distance + 2`` bit blocks, matching fingerprints agree on at least two, so each pair of blocks forms a bucket key.
Each bucket with multiple members is indexed in size-bounded BK-trees, which are probed with those members. Matching
pairs are reduced to spanning edges within each task, then merged into connected components across the cluster.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from clicktide.llm.bk_tree import TREE, Forest
from clicktide.llm.columnar import (
    annotate,
    to_list_array,
    offsets,
    concat_ranges,
    split_words,
    sanitize_text,
)
from clicktide.llm.components import compress_edges, find_connected_components
from clicktide.llm.repeats import deduplicate_hot_keys
from clicktide.operators.skew import Salting
from clicktide.session import get_shuffle_partitions
from clicktide.storage import materialize

HASH_SEED = 42
SHINGLES_AT_ONCE = 2**17
BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)

# Average nodes per tree in a large bucket, and the maximum number of nodes to broadcast (about 64 bytes each).
SHARD_NODES = 4096
MAX_BROADCAST_NODES = 500_000

# These bound a task's memory: the probe batch size, and the number of edges buffered before a flush.
PROBES_AT_ONCE = 512
MAX_PENDING_EDGES = 1_000_000


def simhash(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add or replace ``fingerprint``, the 64-bit SimHash of ``text`` as a signed long.

    Text is ASCII-lowercased and split on ASCII whitespace. Each shingle of ``shingle_words`` words (or all words, for
    shorter texts) is joined with spaces and hashed with XXH64. A bit is set if it is set in over half of the hashes.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return annotate(
        docs,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint long",
    )


def near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest ID in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and blank texts have
    fingerprint 0 and are matched normally; tied bits are 0; long texts are not truncated. Each input row, including
    duplicates, gives one output row. ``component_id`` is null only if every ``doc_id`` in the component is null.
    Other columns are ignored, and empty input gives empty output.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    component_ids = materialize(
        members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    return (
        Salting.measure(["root"], left=members)
        .join(members, component_ids)
        .select("doc_id", "fingerprint", "component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` from each of the ``near_duplicate_groups``, preserving all columns.

    Rows are shuffled by ID and text to spread copies across partitions. Hot (ID, text) keys are deduplicated first.
    """
    members = _assign_groups(docs, shingle_words, max_distance).select(
        "root", "doc_id", _dedup_key(col("text_hash"))
    )
    min_member = F.min(struct(col("doc_id").isNull(), "doc_id", "identity"))
    representatives = members.groupBy("root").agg(
        min_member["identity"].alias("identity")
    )
    keyed_docs = docs.select(
        struct("*").alias("doc"), _dedup_key(xxhash64(sanitize_text()))
    )
    return (
        deduplicate_hot_keys(keyed_docs, ["identity"], census=members)
        .join(representatives, "identity", "left_semi")
        .withColumn(
            "copy",
            row_number().over(Window.partitionBy("identity").orderBy("identity")),
        )
        .filter(col("copy") == 1)
        .select("doc.*")
    )


def build_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges from ``node`` to a smaller ``root`` that span each component of distinct matching fingerprints."""
    if not 0 <= max_distance <= 30:
        raise ValueError("max_distance must lie between 0 and 30")
    trees = _build_shard_trees(fingerprints, max_distance)
    # Each shard probes its own tree and those of later shards in its bucket, each as a separate task.
    probes = trees.select(
        "bucket",
        col("shard").alias("home"),
        explode(sequence("shard", col("shards") - 1)).alias("shard"),
        col("tree.fingerprint").alias("probes"),
    )
    if (trees.agg(F.sum(size("tree"))).first()[0] or 0) <= MAX_BROADCAST_NODES:
        probes = probes.repartition(
            get_shuffle_partitions(trees.sparkSession), "bucket", "home", "shard"
        )
        trees = broadcast(trees)
    search_inputs = probes.join(trees, ["bucket", "shard"]).select("probes", "tree")
    return search_inputs.mapInArrow(
        partial(_search_trees, radius=max_distance), "node long, root long"
    )


def _dedup_key(text_hash: Column) -> Column:
    """Build a key shared only by duplicate rows. A single string column lets a join and a window share one shuffle."""
    return concat_ws(":", "doc_id", text_hash).alias("identity")


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``fingerprint`` and ``root``, its group's smallest fingerprint."""
    hashed = docs.select("doc_id", "text", xxhash64(sanitize_text()).alias("text_hash"))
    fingerprints = materialize(simhash(hashed, shingle_words).drop("text"))
    roots = find_connected_components(
        build_spanning_edges(
            materialize(fingerprints.select("fingerprint").distinct()), max_distance
        )
    )
    roots = roots.withColumnRenamed("node", "fingerprint")
    with_roots = Salting.measure(["fingerprint"], left=fingerprints).join(
        fingerprints, roots, "left"
    )
    return materialize(with_roots.withColumn("root", coalesce("root", "fingerprint")))


def _build_shard_trees(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Split each ``bucket`` with at least two fingerprints into ``shards`` and build one ``tree`` per ``shard``."""
    boundaries = [64 * block // (max_distance + 2) for block in range(max_distance + 3)]
    block_masks = [2**high - 2**low for low, high in pairwise(boundaries)]
    masks = np.array(
        [first | second for first, second in combinations(block_masks, 2)], np.uint64
    ).view(np.int64)
    buckets = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask))
        for mask in masks.tolist()
    ]
    bucketed = fingerprints.select(
        "fingerprint", explode(array(*buckets)).alias("bucket")
    )
    candidate_buckets = bucketed.groupBy("bucket").count().filter(col("count") > 1)
    candidate_buckets = materialize(
        candidate_buckets.select(
            "bucket", ceil(col("count") / SHARD_NODES).alias("shards")
        )
    )

    @arrow_udf(TREE)
    def build_trees(members: pa.Array) -> pa.Array:
        return Forest.grow(members).to_arrow()

    return materialize(
        Salting.measure(["bucket"], left=bucketed)
        .join(bucketed, candidate_buckets)
        .groupBy(
            "bucket", "shards", pmod(xxhash64("fingerprint"), "shards").alias("shard")
        )
        .agg(sort_array(collect_set("fingerprint")).alias("members"))
        .select("bucket", "shards", "shard", build_trees("members").alias("tree"))
    )


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    edge_buffer = [np.empty((2, 0), np.int64)]
    n_buffered_edges = 0
    for batch in batches:
        probes = batch["probes"].flatten().to_numpy()
        row_indices = pc.list_parent_indices(batch["probes"]).to_numpy()
        for start in range(0, len(probes), PROBES_AT_ONCE):
            probe_chunk = probes[start : start + PROBES_AT_ONCE]
            tree_indices = row_indices[start : start + PROBES_AT_ONCE]
            forest = Forest.from_arrow(
                batch["tree"][tree_indices[0] : tree_indices[-1] + 1]
            )
            edge_buffer.append(
                np.stack(
                    compress_edges(
                        *forest.search(
                            probe_chunk, tree_indices - tree_indices[0], radius
                        )
                    )
                )
            )
            n_buffered_edges += edge_buffer[-1].shape[1]
            if n_buffered_edges > MAX_PENDING_EDGES:
                yield pa.record_batch(
                    list(compress_edges(*np.hstack(edge_buffer))), ["node", "root"]
                )
                edge_buffer, n_buffered_edges = edge_buffer[:1], 0
    yield pa.record_batch(
        list(compress_edges(*np.hstack(edge_buffer))), ["node", "root"]
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> dict:
    words, doc_indices = split_words(pc.ascii_lower(texts))
    n_words = np.bincount(doc_indices, minlength=len(texts))
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    doc_indices = np.repeat(np.arange(len(texts)), n_shingles)
    shingle_starts = concat_ranges(offsets(n_words)[:-1], n_shingles)

    # Building a histogram of byte values first takes one eighth of the work of counting individual bits.
    byte_counts = np.zeros((8, 256 * len(texts)), np.int64)
    for start in range(0, len(doc_indices), SHINGLES_AT_ONCE):
        chunk = slice(start, start + SHINGLES_AT_ONCE)
        hashes = _hash_shingles(
            words,
            shingle_starts[chunk],
            np.minimum(n_words, shingle_words)[doc_indices[chunk]],
        )
        bin_offsets = doc_indices[chunk] * 256
        for counts, byte_values in zip(
            byte_counts, hashes.view(np.uint8).reshape(-1, 8).T
        ):
            counts += np.bincount(bin_offsets + byte_values, minlength=len(counts))
    bit_counts = (
        (byte_counts.reshape(8, len(texts), 256) @ BITS_OF_BYTE)
        .transpose(1, 0, 2)
        .reshape(len(texts), 64)
    )
    return {
        "fingerprint": np.packbits(
            2 * bit_counts > n_shingles[:, None], bitorder="little"
        ).view("<i8")
    }


def _hash_shingles(
    words: pa.Array, starts: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    tokens = words.cast(pa.binary()).take(concat_ranges(starts, widths))
    shingles = pc.binary_join(
        to_list_array(tokens, np.repeat(np.arange(len(widths)), widths), len(widths)),
        b" ",
    )
    digests = map(
        xxhash.xxh64_intdigest,
        shingles.to_numpy(zero_copy_only=False),
        repeat(HASH_SEED),
    )
    return np.fromiter(digests, "<u8", len(shingles))
