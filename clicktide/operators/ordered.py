"""Skew-resistant running aggregates over ordered rows.

A plain window sends all rows of a key to one task, or the whole table if there is no key. Here the rows
are first range-partitioned into similarly sized blocks at sampled boundaries, so a key that holds a third
of the table spans a third of the blocks. Each block is windowed independently, and the carry-over from
other blocks comes from a summary with at most two rows per block. The rows are shuffled once.

The input is scanned several times, so it should be a table, a cheap projection of one, or cached.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from clicktide.operators.skew import (
    MAX_SHARES,
    SAMPLES_PER_SHARE,
    SHARES_PER_TASK,
    target_partition_count,
)

BLOCK = "_block"
SPLIT = "_split"

# If the session's default block count would exceed this many rows per block, more blocks and tasks are used.
MAX_BLOCK_ROWS = 1_000_000

# An expression with this many comparisons is still small enough for the JVM to compile.
MAX_TREE_COMPARISONS = 96


@dataclass(frozen=True)
class Fold:
    """The definition of one running aggregate.

    ``within`` computes the block-local value, ``summary`` aggregates a block (given the rows' sort key),
    ``across`` derives each block's carry-over from the other blocks' summaries, and ``combine`` merges
    the local value with the carry-over. A ``backward`` fold runs in reverse order; mixing it with forward
    folds costs a second sort of each block.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    backward: bool = False


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def total(value: Column) -> Fold:
    """Compute the running sum of ``value``, including the current row. Nulls count as zero."""
    return Fold(
        within=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda sort_key: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=lambda local, carry: coalesce(local, lit(0)) + coalesce(carry, lit(0)),
    )


def count() -> Fold:
    """Compute the 1-based row number."""
    return total(lit(1))


def running_max(value: Column, *, including_row: bool = True) -> Fold:
    """Compute the running maximum of ``value``; null until a non-null value is seen."""
    frame = _cumulative_frame if including_row else _preceding_frame
    return Fold(
        within=lambda window: F.max(value).over(frame(window)),
        summary=lambda sort_key: F.max(value),
        across=lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        combine=greatest,
    )


def first(value: Column) -> Fold:
    """Get ``value`` from the key's first row. It must not be null."""
    return Fold(
        within=lambda window: F.first(value).over(_cumulative_frame(window)),
        summary=lambda sort_key: min_by(value, sort_key),
        across=lambda summary, window: F.first(summary).over(_preceding_frame(window)),
        combine=lambda local, carry: coalesce(carry, local),
    )


def previous_non_null(value: Column) -> Fold:
    """Get the last non-null ``value`` before the current row."""
    return Fold(
        within=lambda window: last(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        across=lambda summary, window: last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        combine=coalesce,
    )


def next_value(value: Column) -> Fold:
    """Get ``value`` from the next row; null for the key's last row. Wrap a nullable value in a struct."""
    return Fold(
        within=lambda window: lead(value).over(window),
        summary=lambda sort_key: min_by(value, sort_key),
        across=lambda summary, window: lead(summary).over(window),
        combine=coalesce,
    )


def suffix_min(value: Column) -> Fold:
    """Compute the minimum ``value`` over the current and following rows; null if there is none."""
    return Fold(
        within=lambda window: F.min(value).over(_cumulative_frame(window)),
        summary=lambda sort_key: F.min(value),
        across=lambda summary, window: F.min(summary).over(_preceding_frame(window)),
        combine=least,
        backward=True,
    )


def descending(column: str) -> Column:
    """Reverse the sort order of an integer column. Unlike negation, this cannot overflow."""
    return bitwise_not(column)


def running(
    rows: DataFrame,
    *,
    order: Sequence[Column | str],
    keys: Sequence[str] = (),
    ties: Sequence[str] = (),
    row_count: int | None = None,
    **folds: Fold,
) -> DataFrame:
    """Add one running aggregate column per keyword argument, computed per key in the given order.

    ``order`` lists non-null integer columns. ``ties`` lists tie-breaker columns, which may be of any type.
    Passing ``row_count``, even an estimate, saves a scan.
    """
    row_count = rows.count() if row_count is None else row_count
    partitioned = with_blocks(rows, order=order, keys=keys, row_count=row_count)
    group, order = [*keys, BLOCK], [*order, *ties]

    # At most two rows per block, regardless of input size: small enough for one window and a broadcast.
    summaries = (
        partitioned.filter(SPLIT)
        .groupBy(*group)
        .agg(
            *[
                fold.summary(_sort_key(order)).alias(name)
                for name, fold in folds.items()
            ]
        )
    )
    carry_overs = summaries.select(
        *[col(name).alias(f"_of_{name}") for name in group],
        *[
            fold.across(col(name), _window_spec(fold, keys, [BLOCK])).alias(
                f"_inherited_{name}"
            )
            for name, fold in folds.items()
        ],
    )
    if (num_blocks := _block_count(rows, row_count)) > target_partition_count(rows):
        partitioned = partitioned.repartition(num_blocks // SHARES_PER_TASK, *group)
    return (
        partitioned.withColumns(
            {
                f"_own_{name}": fold.within(_window_spec(fold, group, order))
                for name, fold in folds.items()
            }
        )
        .join(
            broadcast(carry_overs),
            [col(name).eqNullSafe(col(f"_of_{name}")) for name in group],
            "left",
        )
        .select(
            *[name for name in rows.columns if name not in folds],
            *[
                fold.combine(col(f"_own_{name}"), col(f"_inherited_{name}")).alias(name)
                for name, fold in folds.items()
            ],
        )
    )


def with_blocks(
    rows: DataFrame,
    *,
    order: Sequence[Column | str],
    keys: Sequence[str] = (),
    block_rows: int | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add ``BLOCK``, an ID that is non-decreasing within a key, and ``SPLIT``, true if the key may span blocks.

    Boundaries are embedded in the plan as literals, so a recomputed task assigns the same blocks. They come
    from a sample, which affects block balance but not results. There are a few blocks per task by default;
    with ``block_rows``, just enough to keep the mean block size within that limit.
    """
    row_count = rows.count() if row_count is None else row_count
    num_blocks = (
        _block_count(rows, row_count)
        if block_rows is None
        else _power_of_two_block_count(row_count, block_rows)
    )
    sort_columns = [xxhash64(*keys)] if keys else []
    sort_columns += [column.cast("bigint") for column in _to_columns(order)]
    names = [f"_part_{index}" for index in range(len(sort_columns))]
    with_sort_keys = rows.withColumns(dict(zip(names, sort_columns)))
    boundaries = _sample_boundaries(
        with_sort_keys.select(*names), num_blocks, row_count
    )
    boundary_keys_sql = ", ".join(
        f"{key_hash}L" for key_hash in np.unique(boundaries[:, 0])
    )
    is_split = (
        expr(f"{names[0]} IN ({boundary_keys_sql})")
        if keys and boundary_keys_sql
        else lit(True)
    )
    return (
        _with_block_id_by_binary_search(with_sort_keys, names, boundaries)
        .withColumn(SPLIT, is_split)
        .drop(*names)
    )


def with_block_id(rows: DataFrame, column: str, boundaries: Sequence[int]) -> DataFrame:
    """Add ``BLOCK``: the number of ascending ``boundaries`` less than or equal to an integer column."""
    padded = np.pad(
        boundaries, (0, 2 ** len(boundaries).bit_length() - 1 - len(boundaries)), "edge"
    )
    return _with_block_id_by_binary_search(rows, [column], padded[:, None]).withColumn(
        BLOCK, least(BLOCK, lit(len(boundaries)))
    )


def _with_block_id_by_binary_search(
    rows: DataFrame, names: Sequence[str], boundaries: np.ndarray
) -> DataFrame:
    """Add ``BLOCK``: how many of the ``2**n - 1`` boundaries sort at or before the named columns, by binary search.

    The top levels form one nested conditional. Each extra level is a single-row generator: Spark compiles those like
    projections, but does not inline them into each other, which would produce an expression of exponential size.
    """

    def build_boundary_predicate(boundary: Sequence[str]) -> str:
        predicate = f"{names[-1]} >= {boundary[-1]}"
        for name, value in zip(names[-2::-1], boundary[-2::-1]):
            predicate = f"IF({name} = {value}, {predicate}, {name} > {value})"
        return predicate

    def build_search_tree(low: int, high: int) -> str:
        middle = (low + high) // 2
        if middle == low:
            return str(low)
        boundary = [f"{value}L" for value in boundaries[(middle << extra_levels) - 1]]
        return f"IF({build_boundary_predicate(boundary)}, {build_search_tree(middle, high)}, {build_search_tree(low, middle)})"

    extra_levels = (len(boundaries) * len(names) // MAX_TREE_COMPARISONS).bit_length()
    columns = rows.columns
    rows = rows.withColumn(
        BLOCK, expr(build_search_tree(0, (len(boundaries) + 1) >> extra_levels))
    )
    for power in reversed(range(extra_levels)):
        level_boundaries = boundaries[2**power - 1 :: 2 ** (power + 1)]
        boundary = [
            f"get(from_json('{json.dumps(values.tolist())}', 'array<bigint>'), {BLOCK})"
            for values in level_boundaries.T
        ]
        rows = rows.select(
            *columns,
            expr(
                f"explode(array(2 * {BLOCK} + int({build_boundary_predicate(boundary)})))"
            ).alias(BLOCK),
        )
    return rows


def _block_count(rows: DataFrame, row_count: int) -> int:
    return max(
        target_partition_count(rows),
        min(_power_of_two_block_count(row_count, MAX_BLOCK_ROWS), MAX_SHARES),
    )


def _power_of_two_block_count(row_count: int, block_rows: int) -> int:
    """Return the smallest power-of-two block count that keeps the mean block size within ``block_rows``."""
    return 1 << (max(row_count - 1, 0) // block_rows).bit_length()


def _to_columns(order: Sequence[Column | str]) -> list[Column]:
    return [col(column) if isinstance(column, str) else column for column in order]


def _window_spec(
    fold: Fold, group: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return Window.partitionBy(*group).orderBy(
        *[column.desc() if fold.backward else column for column in _to_columns(order)]
    )


def _sort_key(order: Sequence[Column | str]) -> Column:
    return struct(*order) if len(order) > 1 else _to_columns(order)[0]


def _sample_boundaries(
    sort_keys: DataFrame, num_blocks: int, row_count: int
) -> np.ndarray:
    """Return ascending boundaries that split the rows into similarly sized blocks.

    The sample size depends on the number of blocks, not on the number of rows.
    """
    if row_count == 0 or num_blocks == 1:
        return np.empty((0, len(sort_keys.columns)), np.int64)
    sample_table = sort_keys.sample(
        min(1.0, num_blocks * SAMPLES_PER_SHARE / row_count), seed=0
    ).toArrow()
    sample = np.column_stack([column.to_numpy() for column in sample_table.columns])
    if not len(sample):
        return sample
    ranks = np.arange(1, num_blocks) * len(sample) // num_blocks
    return sample[np.lexsort(sample.T[::-1])[ranks]]
