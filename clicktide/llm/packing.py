"""Pack tokenized documents into full sequences of several context sizes, grouped into balanced training steps.

Each task packs pools of consecutive documents as it reads them. No shuffle is needed, memory is bounded by the
pool size, and curriculum order is preserved at pool granularity.
"""

import heapq
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import count, pairwise
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit

from clicktide.llm.columnar import (
    PerWorker,
    arrow_schema,
    slice_by_bytes,
    sanitize_text,
)
from clicktide.llm.tokenizing import TextEncoder

SEQUENCE_SCHEMA = """
    section long, step_id long, sequence_id long, context_size int, input_ids array<int>,
    pieces array<struct<doc_id: long, start: long, length: long, ids_crc32: long, doc_tokens: long, offset: long>>
"""
ENCODE_BYTES = 6 * 2**20
MAX_POOL_DOCS = 2**15

# Sequence and step ids store the partition id in the high bits and a per-task counter in the low bits.
IDS_PER_TASK = 2**33


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: context sizes in ascending order, tokens per training step, and tokens per pool."""

    tiers: Sequence[int] = (512, 1024, 2048, 4096)
    step_tokens: int = 2**16
    pool_tokens: int = 2**22

    def __post_init__(self) -> None:
        sizes = [*self.tiers, self.step_tokens]
        if (
            not self.tiers
            or min(sizes) < 1
            or any(longer % shorter for shorter, longer in pairwise(sizes))
        ):
            raise ValueError(
                "each tier must be positive and divide the next, and the last must divide step_tokens"
            )


class Document(NamedTuple):
    section: int | None
    doc_id: int | None
    ids: np.ndarray


class Piece(NamedTuple):
    """A slice of ``length`` tokens at offset ``start`` in the document at pool index ``doc``."""

    length: int
    doc: int
    start: int


@dataclass
class ContextWindow:
    size: int
    pieces: list[Piece] = field(default_factory=list)

    @property
    def attention_cost(self) -> int:
        """The sum of squared piece lengths, since tokens attend only within their own piece."""
        return sum(piece.length**2 for piece in self.pieces)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    layout: PackingConfig = PackingConfig(),
    section: Column | None = None
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and return one row per training sequence.

    Each sequence contains its ``input_ids`` and their source ``pieces``. Every token belongs to exactly one piece.
    Sequences fill their ``context_size`` exactly, except for at most one of the smallest size per pool. Sequences
    sharing a ``step_id`` total ``step_tokens`` (fewer in a pool's last step), and attention cost is roughly balanced
    across a pool's steps. Pools never mix ``section`` values; train in order of ``section`` and ``step_id``.

    Packing depends on row order, so read ``docs`` from a stored table to keep task retries deterministic. A null or
    empty text produces only ``end_id``, and a long text spans multiple sequences. Duplicate rows are packed
    separately, a null ``doc_id`` is preserved, and length ties are broken by position in the pool.
    Other columns are ignored, and empty input gives empty output.
    """
    encoder = PerWorker(
        docs.sparkSession,
        partial(TextEncoder, Path(tokenizer_file).read_text(encoding="utf-8")),
    )
    schema = arrow_schema(SEQUENCE_SCHEMA)
    end_token = np.array([end_id], np.int32)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Document]:
        for batch in batches:
            encoded = (
                ids
                for texts in slice_by_bytes(batch["text"], ENCODE_BYTES)
                for ids in encoder.get().encode(texts)
            )
            for section_id, doc_id, ids in zip(
                batch["section"].to_pylist(), batch["doc_id"].to_pylist(), encoded
            ):
                yield Document(section_id, doc_id, np.concatenate([ids, end_token]))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step_ids, sequence_ids = (
            count(TaskContext.get().partitionId() * IDS_PER_TASK) for _ in range(2)
        )
        for pool in _iter_document_pools(tokenize(batches), layout.pool_tokens):
            windows = fill_windows([len(doc.ids) for doc in pool], layout.tiers)
            for step, step_id in zip(
                balance_steps(windows, layout.step_tokens), step_ids
            ):
                rows = [
                    {
                        "step_id": step_id,
                        "sequence_id": next(sequence_ids),
                        **_build_sequence_row(window, pool),
                    }
                    for window in step
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)
            pool.clear()

    section = (lit(0) if section is None else section).cast("long").alias("section")
    return docs.select(section, "doc_id", sanitize_text().alias("text")).mapInArrow(
        pack_partition, SEQUENCE_SCHEMA
    )


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, each with its own ``input_ids``.

    ``start`` is the piece's token offset in the document and ``offset`` is its token offset in the sequence.
    ``ids_crc32`` is the checksum of its token ids as little-endian 32-bit integers.
    """
    ids = F.slice(
        "input_ids", (col("offset") + 1).cast("int"), col("length").cast("int")
    )
    return sequences.select("*", inline("pieces")).select(
        *(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
        ),
        *("context_size", "section", "step_id", ids.alias("input_ids")),
    )


def fill_windows(lengths: Sequence[int], tiers: Sequence[int]) -> list[ContextWindow]:
    """Assign each document to the smallest tier it fits in, then bin-pack the tiers from largest to smallest.

    Each window takes the longest pieces that fit from its own tier, then fills the remaining space from smaller tiers.
    """
    queues = _TierQueues(tiers)
    for doc_index, length in enumerate(lengths):
        for start in range(0, length, tiers[-1]):
            queues.route(Piece(min(tiers[-1], length - start), doc_index, start))

    windows, tokens_left = [], sum(lengths)
    while tokens_left > 0:
        # Near the end of a pool, fall back to smaller windows that the remaining tokens can fill.
        max_fillable_size = tiers[max(bisect_right(tiers, tokens_left) - 1, 0)]
        window = ContextWindow(min(queues.longest_tier(), max_fillable_size))
        capacity = min(window.size, tokens_left)
        tokens_left -= capacity
        while capacity:
            window.pieces.append(queues.take(capacity))
            capacity -= window.pieces[-1].length
        windows.append(window)
    return windows


def balance_steps(
    windows: Sequence[ContextWindow], step_tokens: int
) -> list[list[ContextWindow]]:
    """Greedily assign windows, largest first, to the step with enough capacity and lowest attention cost per token."""
    full_steps, remainder = divmod(sum(window.size for window in windows), step_tokens)
    step_sizes = [step_tokens] * full_steps + [remainder] * (remainder > 0)
    steps = [[] for _ in step_sizes]
    capacity = list(step_sizes)
    load = [0.0] * len(step_sizes)
    for size in sorted({window.size for window in windows}, reverse=True):
        load_heap = sorted(
            (load[step], step) for step in range(len(steps)) if capacity[step] >= size
        )
        for window in sorted(
            (w for w in windows if w.size == size),
            key=attrgetter("attention_cost"),
            reverse=True,
        ):
            _, step = heapq.heappop(load_heap)
            steps[step].append(window)
            capacity[step] -= size
            load[step] += window.attention_cost / step_sizes[step]
            if capacity[step] >= size:
                heapq.heappush(load_heap, (load[step], step))
    return steps


class _TierQueues:
    """Per-tier queues of pieces waiting to be packed, sorted by ascending length."""

    def __init__(self, tiers: Sequence[int]):
        self._tiers = tiers
        self._queues: list[list[Piece]] = [[] for _ in tiers]

    def route(self, piece: Piece) -> None:
        insort(self._queues[bisect_left(self._tiers, piece.length)], piece)

    def longest_tier(self) -> int:
        return max(tier for tier, queue in zip(self._tiers, self._queues) if queue)

    def take(self, capacity: int) -> Piece:
        """Pop the longest piece that fits in ``capacity``. If none fits, split the shortest and requeue the rest."""
        for queue in reversed(self._queues):
            if queue and queue[0].length <= capacity:
                return queue.pop(
                    bisect_right(queue, capacity, key=attrgetter("length")) - 1
                )
        length, doc_index, start = next(queue for queue in self._queues if queue).pop(0)
        self.route(Piece(length - capacity, doc_index, start + capacity))
        return Piece(capacity, doc_index, start)


def _iter_document_pools(
    docs: Iterable[Document], pool_tokens: int
) -> Iterator[list[Document]]:
    pool, token_count = [], 0
    for doc in docs:
        if pool and (
            token_count >= pool_tokens
            or len(pool) == MAX_POOL_DOCS
            or doc.section != pool[0].section
        ):
            yield pool
            pool, token_count = [], 0
        pool.append(doc)
        token_count += len(doc.ids)
    if pool:
        yield pool


def _build_sequence_row(window: ContextWindow, pool: Sequence[Document]) -> dict:
    token_slices, pieces, offset = [], [], 0
    for length, doc_index, start in window.pieces:
        doc = pool[doc_index]
        token_slices.append(doc.ids[start : start + length])
        pieces.append(
            (
                doc.doc_id,
                start,
                length,
                zlib.crc32(token_slices[-1].astype("<u4")),
                len(doc.ids),
                offset,
            )
        )
        offset += length
    ids = np.concatenate(token_slices)
    return {
        "section": pool[0].section,
        "context_size": window.size,
        "input_ids": ids,
        "pieces": pieces,
    }
