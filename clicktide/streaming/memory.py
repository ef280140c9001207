"""Parquet-backed storage for cross-batch state that is a poor fit for Spark's state store.

Aggregates use the state store. Row histories do not: they grow with the input, the state store would
send every row of a hot key to one task, and losing an executor would mean reloading them all. As Parquet
tables they use regular joins, with map-side aggregation and adaptive skew handling.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from clicktide.sinks.tables import AppendTable
from clicktide.storage import Location, cached
from clicktide.streaming.runner import MicroBatch

# Compaction fan-in: the number of batches or segments merged into one segment of the next tier.
MERGE_FACTOR = 16


class HistoryStore(AppendTable):
    """Stores every row a job has ingested, for joins and deduplication with no time bound.

    Older batches are compacted into tiered segments, sorted by ``time`` across their files, so the number of
    directories a lookup opens grows logarithmically with the batch count. Compacted inputs written by this run are
    then deleted, except for batch directories when ``is_output`` is set, because downstream systems read them.

    All key comparisons are null-safe.
    """

    def __init__(
        self,
        location: Location,
        schema: str | StructType,
        *,
        time: str,
        is_output: bool = False,
    ):
        super().__init__(location, schema, time=time)
        self.is_output = is_output
        self._merged_by_this_run: set[range] = set()

    def read(self, *, before: int | None = None) -> DataFrame:
        segments = self._live_segments(before)
        if not segments:
            return super().read(before=before)
        compacted_df = self.spark.read.schema(self.schema).parquet(
            *(self._segment(span).path for span in segments)
        )
        return compacted_df.unionByName(
            self.written(after=segments[-1].stop - 1, before=before)
        )

    def around(
        self, probe_df: DataFrame, *, before: int, reach_ms: int = 0
    ) -> DataFrame:
        """Return a superset of the rows from earlier batches within ``reach_ms`` of any row in ``probe_df``."""
        history_df = self.read(before=before)
        return (
            history_df.filter(self._near(probe_df, reach_ms))
            if self.batch_ids(before=before)
            else history_df
        )

    def lookup(
        self, probe_df: DataFrame, on: Sequence[str], *, before: int
    ) -> DataFrame:
        """Return the rows from earlier batches that match ``probe_df`` on the join keys ``on``."""
        history_df = (
            self.around(probe_df, before=before)
            if self.time in on
            else self.read(before=before)
        )
        return _null_safe_join(
            history_df, probe_df.select(*on).distinct(), on, "left_semi"
        )

    def recall(
        self, probe_df: DataFrame, on: Sequence[str], batch: MicroBatch
    ) -> DataFrame:
        """Run ``lookup`` and cache the result for the duration of the batch."""
        if not self.batch_ids(before=batch.id):
            return self.empty()
        return batch.cache(self.lookup(probe_df, on, before=batch.id))

    def admit(
        self, rows: DataFrame, batch_id: int, identity: Sequence[str]
    ) -> DataFrame:
        """Append and return the rows whose ``identity`` key is in no earlier batch. ``rows`` must be distinct."""
        if not self.batch_ids(before=batch_id):
            return self.append(rows, batch_id)
        with cached(rows):
            # Semi-join first so that a small batch can be broadcast, which avoids shuffling the history.
            existing_df = self.lookup(rows, identity, before=batch_id)
            return self.append(
                _null_safe_join(rows, existing_df, identity, "left_anti"), batch_id
            )

    @cached_property
    def _segments(self) -> set[range]:
        names = (
            name for name in (self.location / "_merged").names() if name[0].isdigit()
        )
        return {range(*map(int, name.split("-"))) for name in names}

    def _segment(self, span: range) -> Location:
        return self.location / f"_merged/{span.start}-{span.stop}"

    def _live_segments(self, before: int | None) -> list[range]:
        """Return the fewest segments that contiguously cover the batches from 0, in ascending order."""
        segments: list[range] = []
        for span in sorted(self._segments, key=lambda span: (span.start, -span.stop)):
            if span.start == (segments[-1].stop if segments else 0) and (
                before is None or span.stop <= before
            ):
                segments.append(span)
        return segments

    def _commit(self, batch_id: int, write: Callable[[Location], None]) -> DataFrame:
        committed_df = super()._commit(batch_id, write)
        # This batch's query plans may still reference the files it compacts, so only clean up earlier compactions.
        self._release_merged(self._live_segments(batch_id - 1))
        self._merge(batch_id)
        return committed_df

    def _merge(self, before: int) -> None:
        segments = self._live_segments(before)
        span = range(segments[-1].stop if segments else 0, before)
        if len(span) < MERGE_FACTOR:
            return
        df = self.written(after=span.start - 1, before=before)
        while len(tier := segments[1 - MERGE_FACTOR :]) == MERGE_FACTOR - 1 and len(
            tier[0]
        ) <= len(span):
            df = df.union(
                self.spark.read.schema(self.schema).parquet(
                    *(self._segment(s).path for s in tier)
                )
            )
            span = range(tier[0].start, before)
            segments = segments[: 1 - MERGE_FACTOR]
        with self._segment(span).draft() as staging_dir:
            self._write(
                df.repartitionByRange(self.time, xxhash64(*df.columns)), staging_dir
            )
            staging_dir.publish_as(self._segment(span))
        self._segments.add(span)
        self._merged_by_this_run.add(span)

    def _release_merged(self, live_spans: list[range]) -> None:
        if not live_spans:
            return
        if not self.is_output:
            self.release(before=live_spans[-1].stop)
        for span in [
            s
            for s in self._merged_by_this_run
            if s.stop <= live_spans[-1].stop and s not in live_spans
        ]:
            self._segment(span).discard()
            self._segments.remove(span)
            self._merged_by_this_run.remove(span)


def _null_safe_join(
    rows: DataFrame, right_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    keys_df = right_df.select(*[col(name).alias(f"_other_{name}") for name in on])
    return rows.join(
        keys_df, [col(name).eqNullSafe(col(f"_other_{name}")) for name in on], how
    )


class PendingRowStore:
    """Buffers pending rows, such as open windows or timers. Each batch saves a full snapshot."""

    def __init__(self, location: Location, schema: str | StructType):
        self.versions = AppendTable(location, schema)

    def load(self, *, before: int) -> DataFrame:
        """Return the rows that were pending at the start of batch ``before``."""
        return self.versions.written(after=before - 2, before=before)

    def save(self, rows: DataFrame, batch_id: int) -> None:
        """Save ``rows`` for the next batch and expire snapshots that are no longer needed for replay."""
        self.versions.append(rows, batch_id)
        self.versions.release(before=batch_id - 1)
