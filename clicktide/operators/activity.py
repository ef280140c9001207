"""Report each user's cumulative view count a fixed delay after they become active.

A view starts a timer unless one is already running, so each timer depends on the previous one. To avoid a single
long sequential task for a high-volume user, event time is split into blocks. A block depends on its predecessor
only through the timer that is still running at the block boundary:

1. Compute each block's transition table, which maps every possible incoming timer to the outgoing timer.
2. Chain these small tables per user to resolve the timer each block actually inherits.
3. Compute the timers within each block.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    lag,
    lit,
    sort_array,
    struct,
    try_add,
)

from clicktide.functions.event_time import MAX_TIMESTAMP_MS, floor_to
from clicktide.operators.users import filter_timed_user_views
from clicktide.storage import materialize

# Block length in timer durations. Bounds the number of distinct timestamps per block regardless of traffic.
TIMERS_PER_BLOCK = 128

# Sentinel for "no timer running": a due offset that precedes the start of the block.
IDLE = -1


def activity_reports(
    views: DataFrame,
    *,
    after_ms: int,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Return one row per user and timer with its due time (``report_ms``) and cumulative ``views`` at that time.

    The blocks DataFrame is read twice; ``keep`` controls how it is persisted between reads.
    """
    if after_ms < 1:
        raise ValueError(f"a timer needs a positive length, not {after_ms}")
    block_ms = after_ms * TIMERS_PER_BLOCK
    blocks = keep(_group_into_blocks(views, block_ms))

    @arrow_udf("array<struct<due: bigint, views: bigint>>")
    def compute_timers(
        offsets: pa.Array, counts: pa.Array, inherited: pa.Array
    ) -> pa.Array:
        return _Timeline(offsets, after_ms).timers(
            counts.flatten().to_numpy(), inherited.to_numpy()
        )

    timers = blocks.join(
        _compute_carryover_state(blocks, after_ms), ["user_id", "block_ms"]
    ).select(
        "user_id",
        "block_ms",
        "views_before",
        inline(compute_timers("offsets", "counts", "inherited")),
    )
    # A timer that crosses a block boundary is emitted by both blocks; the later one has the complete view count.
    report_ms = coalesce(try_add("block_ms", "due"), lit(MAX_TIMESTAMP_MS))
    return timers.groupBy("user_id", report_ms.alias("report_ms")).agg(
        F.max(col("views_before") + col("views")).alias("views")
    )


def _group_into_blocks(views: DataFrame, block_ms: int) -> DataFrame:
    """Group views by user and block, collecting sorted ``offsets`` from the block start and their view ``counts``."""
    ts_counts = (
        filter_timed_user_views(views)
        .groupBy("user_id", "ts_ms")
        .count()
        .withColumn("block_ms", floor_to("ts_ms", block_ms))
    )
    offset = greatest(col("ts_ms") - col("block_ms"), lit(0))
    blocks = ts_counts.groupBy("user_id", "block_ms").agg(
        sort_array(collect_list(struct(offset.alias("offset"), "count"))).alias(
            "instants"
        ),
        F.sum("count").alias("block_views"),
    )
    return blocks.withColumns(
        {"offsets": col("instants.offset"), "counts": col("instants.count")}
    ).drop("instants")


def _compute_carryover_state(blocks: DataFrame, after_ms: int) -> DataFrame:
    """Compute the ``inherited`` timer's due offset and the prior view count (``views_before``) per user and block."""
    block_ms = after_ms * TIMERS_PER_BLOCK

    @arrow_udf("struct<entries: array<bigint>, exits: array<bigint>>")
    def compute_transitions(offsets: pa.Array) -> pa.Array:
        return _Timeline(offsets, after_ms).passages()

    def propagate_timers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        due = IDLE
        for batch in batches:
            entries, exits = (
                batch[name].flatten().to_numpy() for name in ("entries", "exits")
            )
            bounds = _list_offsets(batch["entries"]).tolist()
            inherited = []
            for is_adjacent, start, end in zip(
                batch["adjacent"].to_pylist(), bounds, bounds[1:]
            ):
                due = due if is_adjacent else IDLE
                inherited.append(due)
                entry_idx = (
                    start
                    if due == IDLE
                    else start + np.searchsorted(entries[start:end], due, side="right")
                )
                due = (
                    max(int(exits[entry_idx]) - block_ms, IDLE)
                    if entry_idx < end
                    else IDLE
                )
            output_batch = batch.select(["user_id", "block_ms", "views_before"])
            yield output_batch.append_column(
                "inherited", pa.array(inherited, pa.int64())
            )

    # One row per block, so a user's window partition grows with the time range rather than with traffic.
    user_window = Window.partitionBy("user_id").orderBy("block_ms")
    return (
        blocks.select(
            "user_id",
            "block_ms",
            "block_views",
            compute_transitions("offsets").alias("passage"),
        )
        .select(
            "user_id",
            "block_ms",
            (F.sum("block_views").over(user_window) - col("block_views")).alias(
                "views_before"
            ),
            (lag("block_ms").over(user_window) + block_ms)
            .eqNullSafe(col("block_ms"))
            .alias("adjacent"),
            "passage.*",
        )
        .sortWithinPartitions("user_id", "block_ms")
        .mapInArrow(
            propagate_timers,
            "user_id string, block_ms bigint, views_before bigint, inherited bigint",
        )
    )


def _list_offsets(list_array: pa.Array) -> np.ndarray:
    """Return each list's start index in the flattened values, followed by the end index of the last list."""
    bounds = list_array.offsets.to_numpy()
    return bounds - bounds[0]


class _Timeline:
    """The blocks of one Arrow batch, concatenated so that timer computation is vectorized across blocks."""

    def __init__(self, offsets: pa.Array, after_ms: int):
        self.after_ms = after_ms
        self.offsets = offsets.flatten().to_numpy()
        bounds = _list_offsets(offsets)
        self.starts, self.ends = bounds[:-1], bounds[1:]
        self.blocks = np.arange(len(offsets))
        self.block_of = np.repeat(self.blocks, self.ends - self.starts)
        self.stride = after_ms * (TIMERS_PER_BLOCK + 2)
        self.positions = self.block_of * self.stride + self.offsets

    def passages(self) -> pa.Array:
        """Map each possible start offset of a block's first timer to the due offset of its last timer."""
        last_entry_idx = self._first_after(self.blocks, self.after_ms - 1)
        entries = np.flatnonzero(
            np.arange(len(self.offsets)) <= last_entry_idx[self.block_of]
        )
        next_idx = self._first_after(self.block_of, self.offsets + self.after_ms)
        final_idx = np.where(
            next_idx < self.ends[self.block_of], next_idx, np.arange(len(next_idx))
        )
        for _ in range(TIMERS_PER_BLOCK.bit_length()):
            final_idx = final_idx[final_idx]
        columns = (
            self.offsets[entries],
            self.offsets[final_idx[entries]] + self.after_ms,
        )
        list_arrays = [
            self._per_block(self.block_of[entries], pa.array(column))
            for column in columns
        ]
        return pa.StructArray.from_arrays(list_arrays, names=["entries", "exits"])

    def timers(self, counts: np.ndarray, inherited: np.ndarray) -> pa.Array:
        """Return the due offsets of each block's timers, with the block's cumulative view count at each one."""
        blocks, due_offsets = self.blocks, inherited
        timer_chunks = [(blocks[due_offsets != IDLE], due_offsets[due_offsets != IDLE])]
        while len(blocks):
            next_idx = self._first_after(blocks, due_offsets)
            has_next = next_idx < self.ends[blocks]
            blocks = blocks[has_next]
            due_offsets = self.offsets[next_idx[has_next]] + self.after_ms
            timer_chunks.append((blocks, due_offsets))
        blocks, due_offsets = (np.concatenate(chunks) for chunks in zip(*timer_chunks))
        sort_idx = np.argsort(blocks, kind="stable")
        blocks = blocks[sort_idx]
        due_offsets = due_offsets[sort_idx]
        prefix_sums = np.concatenate([[0], np.cumsum(counts)])
        views = (
            prefix_sums[self._first_after(blocks, due_offsets)]
            - prefix_sums[self.starts[blocks]]
        )
        return self._per_block(
            blocks,
            pa.StructArray.from_arrays([due_offsets, views], names=["due", "views"]),
        )

    def _first_after(self, blocks: np.ndarray, offsets: np.ndarray | int) -> np.ndarray:
        return np.searchsorted(
            self.positions, blocks * self.stride + offsets, side="right"
        )

    def _per_block(self, block_ids: np.ndarray, values: pa.Array) -> pa.Array:
        bounds = np.searchsorted(block_ids, np.arange(len(self.blocks) + 1))
        return pa.ListArray.from_arrays(bounds.astype(np.int32), values)
