"""Event-time arithmetic on client-supplied timestamps in epoch milliseconds.

A device can send any 64-bit value, including values far outside the range of Spark's timestamp type, and
one such row must not fail a stream. Windows are therefore computed with integer arithmetic, and results
saturate at the 64-bit limits instead of overflowing. Nothing here depends on the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

MIN_TIMESTAMP_MS = -(2**63)
MAX_TIMESTAMP_MS = 2**63 - 1


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def _clamp_min(ts: Column, lower_bound: int) -> Column:
    return when(ts < lower_bound, lower_bound).otherwise(ts)


def saturating_add(ts: Column | str, delta_ms: int) -> Column:
    """Return ``ts + delta_ms``, clamped to the 64-bit range. Nulls are preserved."""
    ts = _to_column(ts)
    if delta_ms < 0:
        return _clamp_min(ts, MIN_TIMESTAMP_MS - delta_ms) + delta_ms
    return when(ts > MAX_TIMESTAMP_MS - delta_ms, MAX_TIMESTAMP_MS).otherwise(
        ts + delta_ms
    )


def floor_to(ts: Column | str, step_ms: int, offset_ms: int = 0) -> Column:
    """Round ``ts`` down to the nearest boundary of the form ``n * step_ms + offset_ms``."""
    ts = _clamp_min(_to_column(ts), MIN_TIMESTAMP_MS + step_ms)
    return ts - pmod(ts - offset_ms % step_ms, lit(step_ms))


@dataclass(frozen=True)
class Windows:
    """Half-open event-time windows of ``size_ms`` that start ``offset_ms`` after every multiple of ``slide_ms``."""

    size_ms: int
    slide_ms: int
    offset_ms: int = 0

    def __post_init__(self) -> None:
        if self.size_ms <= 0 or self.slide_ms <= 0:
            raise ValueError(f"window size and slide must be positive: {self}")

    @classmethod
    def tumbling(cls, size_ms: int, offset_ms: int = 0) -> Windows:
        """Create contiguous, non-overlapping windows."""
        return cls(size_ms, size_ms, offset_ms)

    def last_start(self, ts: Column | str = "ts_ms") -> Column:
        """Return the start of the last window that begins at or before ``ts``."""
        return floor_to(self._in_range(ts), self.slide_ms, self.offset_ms)

    def first_start(self, ts: Column | str = "ts_ms") -> Column:
        """Return the start of the first window that ends after ``ts``."""
        return saturating_add(
            floor_to(self._in_range(ts) - self.size_ms, self.slide_ms, self.offset_ms),
            self.slide_ms,
        )

    def fits(self, ts: Column | str = "ts_ms") -> Column:
        """Check whether the bounds of every window containing ``ts`` fit in 64 bits."""
        min_start = (
            MIN_TIMESTAMP_MS + (self.offset_ms - MIN_TIMESTAMP_MS) % self.slide_ms
        )
        max_start = (
            MAX_TIMESTAMP_MS
            - self.size_ms
            - (MAX_TIMESTAMP_MS - self.size_ms - self.offset_ms) % self.slide_ms
        )
        min_ts = min_start - self.slide_ms + self.size_ms
        max_ts = max_start + self.slide_ms - 1
        return _to_column(ts).between(
            max(min_ts, MIN_TIMESTAMP_MS), min(max_ts, MAX_TIMESTAMP_MS)
        )

    def end(self) -> Column:
        """Compute ``window_end_ms`` from ``window_start_ms``."""
        return saturating_add("window_start_ms", self.size_ms).alias("window_end_ms")

    def assign(self, df: DataFrame, ts_col: str = "ts_ms") -> DataFrame:
        """Emit each row once per window containing it, adding ``window_start_ms``. Drop rows with a null timestamp."""
        df = df.filter(col(ts_col).isNotNull()).withColumn(
            "window_start_ms", self.last_start(ts_col)
        )
        if self.size_ms > self.slide_ms:
            slide_offsets = sequence(
                lit(0).cast("bigint"), lit(self.size_ms - 1), lit(self.slide_ms)
            )
            df = (
                df.withColumn("_back_ms", explode(slide_offsets))
                .withColumn("window_start_ms", col("window_start_ms") - col("_back_ms"))
                .drop("_back_ms")
            )
        if self.size_ms % self.slide_ms:
            df = df.filter(
                self._in_range(ts_col) - col("window_start_ms") < self.size_ms
            )
        return df

    def with_end(self, df: DataFrame) -> DataFrame:
        """Insert ``window_end_ms`` after ``window_start_ms``. Call last to keep it out of shuffles and state."""
        insert_index = df.columns.index("window_start_ms") + 1
        return df.select(
            *df.columns[:insert_index], self.end(), *df.columns[insert_index:]
        )

    def _in_range(self, ts: Column | str) -> Column:
        return _clamp_min(
            _to_column(ts), MIN_TIMESTAMP_MS + self.size_ms + self.slide_ms
        )
