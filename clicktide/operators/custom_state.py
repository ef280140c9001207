"""User-defined stateful processing of each key's records in arrival order, and user-defined cogroup functions."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from clicktide.functions.arrow import map_records
from clicktide.operators.ordered import BLOCK, SPLIT, with_blocks

STATE_SCHEMA = "_key string, _state binary"

# Takes the left and right records for one key and window and returns zero or more rows. Records and rows are dicts.
CoGroupFunction = Callable[[list[dict], list[dict]], Iterable[dict]]


@dataclass(frozen=True)
class KeyedStateProcessor:
    """A user-defined processor that updates per-key state for each record. The state must be picklable.

    ``step(state, record)`` returns the new state (or ``None`` to clear it) and the record's output rows, as dicts
    matching the ``columns`` schema. A key with no state is initialized with ``start()``.

    Processing is sequential by default, so a single task streams through all records for a key. Providing
    ``join(earlier, later)`` allows a hot key to be split across tasks. It takes the state before a block of records
    and the state that block produces from ``start()``, and returns the state after the block. It is only valid for
    processors that never clear their state.
    """

    start: Callable[[], Any]
    step: Callable[[Any, dict], tuple[Any, Iterable[dict]]]
    columns: str
    join: Callable[[Any, Any], Any] | None = None


def run_by_key(
    records: DataFrame, states: DataFrame, processor: KeyedStateProcessor
) -> DataFrame:
    """Run ``processor`` over the records of each ``_key`` in ``seq`` order, resuming from the pickled ``states``.

    Returns the output rows in the ``row`` struct, plus one row per key with a null ``row`` and the updated
    ``_state`` (null if cleared). ``records`` is read multiple times if the processor defines ``join``.
    """
    if processor.join is None:
        records = records.withColumn(BLOCK, lit(0))
        initial_states = states.withColumns({BLOCK: lit(0), "_is_last": lit(True)})
    else:
        block_records = with_blocks(records, keys=["_key"], order=["seq"])
        empty_states = states.limit(0).withColumns(
            {BLOCK: lit(0), "_is_last": lit(True)}
        )
        partials = _run_blocks(
            block_records.filter(SPLIT).drop(SPLIT), empty_states, processor
        ).filter(col("row").isNull())
        initial_states = _compute_initial_states(
            states.unionByName(partials.drop("row"), allowMissingColumns=True),
            processor,
        )
        records = block_records.withColumn(
            BLOCK, when(col(SPLIT), col(BLOCK)).otherwise(0)
        ).drop(SPLIT)
    return _run_blocks(records, initial_states, processor).drop(BLOCK)


def _run_blocks(
    records: DataFrame, initial_states: DataFrame, processor: KeyedStateProcessor
) -> DataFrame:
    """Process each key and block from its initial state. The state row sorts first because its ``seq`` is null."""

    def process_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for (key, block), group in groupby(rows, itemgetter("_key", BLOCK)):
            state, is_last = None, True
            for record in group:
                pickled_state = record.pop("_state")
                last_block_flag = record.pop("_is_last")
                if last_block_flag is not None:
                    state = cloudpickle.loads(pickled_state)
                    is_last = last_block_flag
                    continue
                del record["_key"], record[BLOCK]
                state, output_rows = processor.step(
                    processor.start() if state is None else state, record
                )
                yield from ({"row": row} for row in output_rows)
            if is_last:
                yield {
                    "_key": key,
                    BLOCK: block,
                    "_state": None if state is None else cloudpickle.dumps(state),
                }

    combined = records.unionByName(initial_states, allowMissingColumns=True)
    sorted_df = combined.repartition("_key", BLOCK).sortWithinPartitions(
        "_key", BLOCK, "seq"
    )
    return map_records(
        sorted_df,
        process_partition,
        f"{STATE_SCHEMA}, {BLOCK} int, row struct<{processor.columns}>",
    )


def _compute_initial_states(
    states: DataFrame, processor: KeyedStateProcessor
) -> DataFrame:
    """Compute each block's initial state from the key's stored state and the partial states of preceding blocks."""

    def propagate_states(rows: Iterator[dict]) -> Iterator[dict]:
        for key, group in groupby(rows, itemgetter("_key")):
            state, pending_row = processor.start(), None
            for row in group:
                if row["_state"] is None:
                    raise ValueError("code that clears its state cannot have a join")
                if row[BLOCK] is None:
                    state = cloudpickle.loads(row["_state"])
                    continue
                if pending_row is not None:
                    yield {**pending_row, "_is_last": False}
                pending_row = {
                    "_key": key,
                    BLOCK: row[BLOCK],
                    "_state": cloudpickle.dumps(state),
                }
                state = processor.join(state, cloudpickle.loads(row["_state"]))
            yield {
                **(
                    pending_row
                    or {"_key": key, BLOCK: 0, "_state": cloudpickle.dumps(state)}
                ),
                "_is_last": True,
            }

    sorted_df = states.repartition("_key").sortWithinPartitions("_key", BLOCK)
    return map_records(
        sorted_df, propagate_states, f"{STATE_SCHEMA}, {BLOCK} int, _is_last boolean"
    )


def cogroup(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    function: CoGroupFunction,
    output_schema: str,
) -> DataFrame:
    """Call ``function`` once per ``on`` key present on either side, with both groups fully loaded in memory.

    The result has the ``on`` columns, a 1-based ``row_no`` and the ``output_schema`` fields. A group with no output
    yields one row with a null ``row_no``. Groups are sliced from sorted batches, which is much cheaper than one UDF
    call per group when there are many small groups.
    """
    side_columns = [
        [name for name in side.columns if name not in on] for side in (left, right)
    ]

    def process_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for _, records in groupby(rows, itemgetter(*on)):
            groups, records = ([], []), list(records)
            for record in records:
                groups[record["_side"]].append(
                    {name: record[name] for name in side_columns[record["_side"]]}
                )
            key = {name: records[0][name] for name in on}
            yield from [
                {**row, **key, "row_no": row_no}
                for row_no, row in enumerate(function(*groups), 1)
            ] or [key]

    combined = left.withColumn("_side", lit(0)).unionByName(
        right.withColumn("_side", lit(1)), allowMissingColumns=True
    )
    schema = (
        f"{left.select(*on).schema.toNullable().toDDL()}, row_no int, {output_schema}"
    )
    return map_records(
        combined.repartition(*on).sortWithinPartitions(*on), process_partition, schema
    )
