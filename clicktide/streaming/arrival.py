"""Feed progress tracking for jobs whose results depend on arrival order.

Spark's watermark advances between micro-batches, so which rows are late depends on the batch
boundaries. These jobs instead order each batch by ``seq`` and carry progress metadata across batches,
which makes the result independent of batching.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.types import StructType

from clicktide.operators import ordered
from clicktide.sinks.tables import AppendTable
from clicktide.storage import Location

if TYPE_CHECKING:
    from clicktide.streaming.runner import Run

UNKNOWN_SIZE = 2**60
ESTIMATED_ROW_BYTES = 32


class ArrivalOrderError(RuntimeError):
    """Raised when rows arrive out of order across batches, or after the declared end of input."""


@dataclass(frozen=True)
class Progress:
    """The cumulative row count, maximum ``seq`` and maximum event time of a feed."""

    rows: int = 0
    last_seq: int | None = None
    high_water_ms: int | None = None

    def newer(self, df: DataFrame, seq_col: str = "seq") -> DataFrame:
        """Return the rows with a sequence number above ``last_seq``, or all rows if it is unset."""
        return df if self.last_seq is None else df.filter(col(seq_col) > self.last_seq)


class BatchMetadataStore:
    """Stores a small metadata record per micro-batch in the job's checkpoint."""

    def __init__(self, folder: Location):
        self.folder = folder
        self.end_marker = folder / "ended"

    def end(self) -> int:
        """Mark the input as complete and return the batch id to use for flushing pending rows."""
        batch_ids = [int(name) for name in self.folder.names() if name.isdigit()]
        return self.end_marker.write_json_once(max(batch_ids, default=-1) + 1)

    def _noted_before(self, batch_id: int) -> dict:
        return (self.folder / str(batch_id - 1)).read_json() if batch_id else {}

    def _note(self, batch_id: int, metadata: dict, *, has_rows: bool) -> None:
        if (
            has_rows
            and self.end_marker.exists()
            and batch_id >= self.end_marker.read_json()
        ):
            raise ArrivalOrderError(
                "more input came after the job was told that its input had ended"
            )
        (self.folder / str(batch_id)).write_json_once(metadata)


class ArrivalTracker(BatchMetadataStore):
    """Tracks feed progress per micro-batch and validates arrival order.

    Rows within a batch may be in any order, but every ``seq`` must exceed those of all earlier batches.
    """

    def __init__(self, run: Run):
        super().__init__(run.checkpoint / "arrivals")

    def before(self, batch_id: int) -> Progress:
        return Progress(**self._noted_before(batch_id))

    def advance(self, df: DataFrame, batch_id: int) -> tuple[Progress, Progress]:
        """Record a batch and return the progress before and after it."""
        before = self.before(batch_id)
        event_time = col("ts_ms") if "ts_ms" in df.columns else lit(None).cast("bigint")
        count, min_seq, max_seq, max_ts_ms = df.agg(
            F.count("*"), F.min("seq"), F.max("seq"), F.max(event_time)
        ).first()
        if count and before.rows and min_seq <= before.last_seq:
            raise ArrivalOrderError(
                f"seq {min_seq} came after seq {before.last_seq}; to go on without such rows, set strays aside"
            )
        after = Progress(
            before.rows + count,
            max_non_null(before.last_seq, max_seq),
            max_non_null(before.high_water_ms, max_ts_ms),
        )
        self._note(batch_id, asdict(after), has_rows=count > 0)
        return before, after


class BacklogSplitter:
    """Splits a trigger's input into size-bounded micro-batches in ascending ``seq`` order.

    Boundaries are saved before any batch is processed, so a replay assigns every row to the same batch.
    """

    def __init__(self, run: Run, schema: StructType):
        self.run = run
        self.folder = run.checkpoint / "backlog"
        self.strays = AppendTable(run.output / "strays", schema)

    def work_off(
        self, df: DataFrame, trigger_id: int, handler: Callable[[DataFrame, int], None]
    ) -> None:
        first_id, boundaries = self._plan(df, trigger_id)
        df = self._without_strays(df, first_id)
        if not boundaries:
            handler(df, first_id)
            return
        # Filters are not pushed down to a trigger's scan, so stage the rows partitioned by batch in one pass.
        with (self.folder / "batches").draft() as staging_dir:
            ordered.with_block_id(df, "seq", boundaries).write.partitionBy(
                ordered.BLOCK
            ).parquet(staging_dir.path)
            for i in range(len(boundaries) + 1):
                batch_dir, done_marker = (
                    staging_dir / f"{ordered.BLOCK}={i}",
                    self.folder / f"done-{first_id + i}",
                )
                if not done_marker.exists():
                    batch_dir.make_folder()
                    handler(
                        df.sparkSession.read.schema(df.schema).parquet(batch_dir.path),
                        first_id + i,
                    )
                    done_marker.write_json_once(True)

    def _plan(self, df: DataFrame, trigger_id: int) -> tuple[int, list[int]]:
        """Return the trigger's first batch id and the starting ``seq`` of each subsequent batch."""
        plan_file, prev_plan_file = (
            self.folder / f"trigger-{i}" for i in (trigger_id, trigger_id - 1)
        )
        if plan_file.exists():
            return plan_file.read_json()
        prev_first_id, prev_boundaries = (
            prev_plan_file.read_json()
            if prev_plan_file.exists()
            else (trigger_id - 1, [])
        )
        num_batches = -(-_size_bytes(df) // self.run.max_batch_bytes)
        quantiles = [i / num_batches for i in range(1, num_batches)]
        boundaries = (
            df.agg(percentile_approx("seq", quantiles, 20 * num_batches)).first()[0]
            if quantiles
            else None
        )
        return plan_file.write_json_once(
            (prev_first_id + len(prev_boundaries) + 1, sorted(set(boundaries or [])))
        )

    def _without_strays(self, df: DataFrame, batch_id: int) -> DataFrame:
        if not self.run.set_aside_strays:
            return df
        progress = ArrivalTracker(self.run).before(batch_id)
        self.strays.append(df.filter(col("seq") <= lit(progress.last_seq)), batch_id)
        return progress.newer(df)


def _size_bytes(df: DataFrame) -> int:
    """Return a trigger's input size from plan statistics (no scan), falling back to a row count estimate."""
    plan_size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return plan_size if plan_size < UNKNOWN_SIZE else df.count() * ESTIMATED_ROW_BYTES


def max_non_null(*values: int | None) -> int | None:
    """Return the maximum non-null value, or ``None`` if there is none."""
    return max((value for value in values if value is not None), default=None)
