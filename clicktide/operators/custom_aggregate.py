"""User-defined Python aggregates over session, tumbling and sliding windows."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.types import StructType

from clicktide.functions.arrow import map_records
from clicktide.functions.event_time import Windows, floor_to
from clicktide.functions.numeric import integer_divide
from clicktide.operators.ordered import BLOCK, SPLIT, with_blocks
from clicktide.operators.users import filter_timed_user_views
from clicktide.storage import materialize

# Number of blocks or tasks whose partial aggregates are pre-merged to keep the final merge small.
MERGE_FAN_IN = 64

# A task flushes its partial aggregates on reaching either limit. Views are capped too, as each may grow a partial.
MAX_OPEN_PARTIALS = 100_000
MAX_OPEN_VIEWS = 200_000


@dataclass(frozen=True)
class Aggregate:
    """A user-defined aggregate built from partial aggregates, which must be picklable.

    ``add(partial, view)`` receives a view as a dict. Both it and ``merge(partial, other)`` return the updated partial
    aggregate and may mutate ``partial``. ``result_field`` is the DDL schema of the result, e.g. ``"share double"``.
    If it declares multiple fields, ``result`` must return a tuple.
    """

    start: Callable[[], Any]
    add: Callable[[Any, dict], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], Any]
    result_field: str

    def finisher(self) -> Callable[[Any], dict]:
        """Return a function that finalizes a partial aggregate into a dict of result fields."""
        names = StructType.fromDDL(self.result_field).names
        if len(names) == 1:
            return lambda partial: {names[0]: self.result(partial)}
        return lambda partial: dict(zip(names, self.result(partial), strict=True))


@dataclass(slots=True)
class _SessionFragment:
    """The part of a session within one block. ``is_open`` means the session may extend into another block."""

    user_id: str
    block: int | None
    first_ms: int
    last_ms: int
    partial: Any
    is_open: bool


def aggregate_sessions(
    views: DataFrame, aggregate: Aggregate, *, gap_ms: int
) -> DataFrame:
    """Return one row per session with ``user_id``, ``session_start_ms`` and the aggregate result.

    Views are aggregated within blocks of bounded size. For users who span multiple blocks, only the first and last
    fragment of each block are shuffled again, as partial aggregates. These are first merged within groups of adjacent
    blocks, so only sessions at a group boundary reach the user's final merge task.
    """
    result_schema = f"user_id string, session_start_ms bigint, {aggregate.result_field}"
    fragment_schema = (
        f"{result_schema}, {BLOCK} bigint, _last_ms bigint, _partial binary"
    )
    finalize = aggregate.finisher()
    is_open = col("_partial").isNotNull()

    def to_rows(fragments: Iterator[_SessionFragment]) -> Iterator[dict]:
        for frag in fragments:
            metadata = {
                "user_id": frag.user_id,
                "session_start_ms": frag.first_ms,
                "_last_ms": frag.last_ms,
            }
            payload = (
                {"_partial": cloudpickle.dumps(frag.partial)}
                if frag.is_open
                else finalize(frag.partial)
            )
            yield {**metadata, BLOCK: frag.block, **payload}

    def merge_blocks(fragments: DataFrame, *, is_last: bool) -> DataFrame:
        regrouped = fragments.withColumn(
            BLOCK, lit(0) if is_last else integer_divide(col(BLOCK), MERGE_FAN_IN)
        )
        sorted_df = regrouped.repartition("user_id", BLOCK).sortWithinPartitions(
            "user_id", BLOCK, "session_start_ms"
        )
        return map_records(
            sorted_df,
            lambda rows: to_rows(
                _merge_open_fragments(rows, aggregate, gap_ms, is_last)
            ),
            fragment_schema,
        )

    block_views = with_blocks(
        filter_timed_user_views(views), keys=["user_id"], order=["ts_ms", "seq"]
    )
    block_views = block_views.repartition("user_id", BLOCK).sortWithinPartitions(
        "user_id", BLOCK, "ts_ms"
    )
    fragments = map_records(
        block_views,
        lambda rows: to_rows(_build_fragments(rows, aggregate, gap_ms)),
        fragment_schema,
    )
    fragments = materialize(fragments)
    merged = materialize(merge_blocks(fragments.filter(is_open), is_last=False))
    sessions = (
        fragments.unionByName(merged)
        .filter(~is_open)
        .unionByName(merge_blocks(merged.filter(is_open), is_last=True))
    )
    return sessions.select(*StructType.fromDDL(result_schema).names)


def aggregate_windows(
    views: DataFrame, aggregate: Aggregate, windows: Windows, keys: Sequence[str] = ()
) -> DataFrame:
    """Apply ``aggregate`` to a table of views, returning one row per key and window."""
    partials = compute_window_partials(
        views.dropna(subset=[*keys, "ts_ms"]), aggregate, windows, keys
    )
    merged = merge_partials(
        partials, aggregate, [*keys, "window_start_ms"], with_result=True
    )
    return windows.with_end(merged.drop("_partial"))


def compute_window_partials(
    views: DataFrame, aggregate: Aggregate, windows: Windows, keys: Sequence[str]
) -> DataFrame:
    """Pre-aggregate views into a few pickled ``_partial`` values per key and window. Timestamps must be non-null.

    Each view is added once, map-side, to the pane shared by all its windows. Raw views are never shuffled.
    """
    group = [*keys, "_pane_ms"]
    pane_ms = math.gcd(windows.size_ms, windows.slide_ms)
    pane_views = views.withColumn(
        "_pane_ms", floor_to("ts_ms", pane_ms, windows.offset_ms)
    )

    def aggregate_partition(records: Iterator[dict]) -> Iterator[dict]:
        partials = {}
        for view_count, view in enumerate(records, 1):
            pane_key = (*(view[key] for key in keys), view.pop("_pane_ms"))
            partials[pane_key] = aggregate.add(
                partials[pane_key] if pane_key in partials else aggregate.start(), view
            )
            if len(partials) == MAX_OPEN_PARTIALS or view_count % MAX_OPEN_VIEWS == 0:
                yield from _serialize_partials(partials, group)
                partials = {}
        yield from _serialize_partials(partials, group)

    task_partials = map_records(
        pane_views,
        aggregate_partition,
        f"{_to_nullable_ddl(pane_views, group)}, _partial binary",
    )
    task_partials = task_partials.withColumn(
        "_tasks", integer_divide(spark_partition_id(), MERGE_FAN_IN)
    )
    pane_partials = merge_partials(task_partials, aggregate, [*group, "_tasks"])
    return windows.assign(pane_partials, "_pane_ms").select(
        *keys, "window_start_ms", "_partial"
    )


def merge_partials(
    partials: DataFrame,
    aggregate: Aggregate,
    group: Sequence[str],
    *,
    with_result: bool = False,
) -> DataFrame:
    """Merge partial aggregates into one ``_partial`` per group, adding the result fields if ``with_result`` is set."""
    finalize = aggregate.finisher() if with_result else lambda partial: {}

    def merge_groups(records: Iterator[dict]) -> Iterator[dict]:
        for group_key, rows in groupby(
            records, lambda record: [record[name] for name in group]
        ):
            partial = reduce(
                aggregate.merge, (cloudpickle.loads(row["_partial"]) for row in rows)
            )
            yield {
                **dict(zip(group, group_key)),
                "_partial": cloudpickle.dumps(partial),
                **finalize(partial),
            }

    fields = [
        _to_nullable_ddl(partials, group),
        "_partial binary",
        *[aggregate.result_field] * with_result,
    ]
    return map_records(
        partials.repartition(*group).sortWithinPartitions(*group),
        merge_groups,
        ", ".join(fields),
    )


def _to_nullable_ddl(rows: DataFrame, names: Sequence[str]) -> str:
    return rows.select(*names).schema.toNullable().toDDL()


def _serialize_partials(
    partials: dict[tuple, Any], group: Sequence[str]
) -> Iterator[dict]:
    for group_key, partial in partials.items():
        yield {**dict(zip(group, group_key)), "_partial": cloudpickle.dumps(partial)}


def _build_fragments(
    views: Iterable[dict], aggregate: Aggregate, gap_ms: int
) -> Iterator[_SessionFragment]:
    """Build session fragments from views sorted by user, block and timestamp."""
    current, current_is_split = None, False
    for view in views:
        user_id = view["user_id"]
        ts_ms = view["ts_ms"]
        block = view.pop(BLOCK)
        is_split = view.pop(SPLIT)
        is_new_block = (
            current is None or current.user_id != user_id or current.block != block
        )
        if is_new_block or ts_ms - current.last_ms > gap_ms:
            if current is not None:
                current.is_open |= is_new_block and current_is_split
                yield current
            current = _SessionFragment(
                user_id,
                block,
                ts_ms,
                ts_ms,
                aggregate.start(),
                is_open=is_new_block and is_split,
            )
            current_is_split = is_split
        current.last_ms = ts_ms
        current.partial = aggregate.add(current.partial, view)
    if current is not None:
        current.is_open |= current_is_split
        yield current


def _merge_open_fragments(
    rows: Iterable[dict], aggregate: Aggregate, gap_ms: int, is_last: bool
) -> Iterator[_SessionFragment]:
    """Merge open fragments sorted by user, block and time. Boundary fragments stay open until the final merge."""
    for (user_id, block), fragments in groupby(
        rows, lambda row: (row["user_id"], row[BLOCK])
    ):
        current = None
        for row in fragments:
            first_ms = row["session_start_ms"]
            last_ms = row["_last_ms"]
            partial = cloudpickle.loads(row["_partial"])
            if current is not None and first_ms - current.last_ms <= gap_ms:
                current.last_ms = max(current.last_ms, last_ms)
                current.partial = aggregate.merge(current.partial, partial)
                continue
            if current is not None:
                yield current
            current = _SessionFragment(
                user_id,
                block,
                first_ms,
                last_ms,
                partial,
                is_open=current is None and not is_last,
            )
        current.is_open = not is_last
        yield current
