"""Streaming job execution: output locations, triggers and the micro-batch loop."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clicktide.session import (
    is_local,
    settings,
    get_shuffle_partitions,
    get_unset_defaults,
)
from clicktide.sinks.tables import AppendTable, KeyedTable
from clicktide.sources.feeds import Feed
from clicktide.storage import Location, cached, create_scratch_folder
from clicktide.streaming.arrival import BacklogSplitter

IDENTITY_FILE = "_job.json"

# Default limit on micro-batch input size, per shuffle partition.
BATCH_BYTES_PER_TASK = 64 * 2**20

# Conservative estimate of Parquet input throughput per core.
SLOW_CORE_BYTES_PER_SECOND = 2**19

# Applied only to settings that the session has not configured.
STREAM_DEFAULTS = {
    # Keep state on disk instead of the executor heap, and upload only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Caches last only one batch, so skip compression and let AQE coalesce small partitions.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@dataclass(frozen=True)
class MicroBatch:
    """A batch of input rows. After a failure, it is replayed with the same rows and id."""

    id: int
    rows: DataFrame
    cleanup: ExitStack

    def cache(self, rows: DataFrame) -> DataFrame:
        """Cache ``rows`` until this batch completes."""
        return self.cleanup.enter_context(cached(rows))


class Run:
    """A single run of a streaming job. Reusing the same output and checkpoint directories resumes the job.

    Without ``trigger_seconds`` the job processes the available input and stops; with it, the job polls at that
    interval until interrupted. Stopping does not imply the input is complete: jobs that buffer results until
    a later event time flush them only if ``end_of_input`` is set.
    ``state_partitions`` is the state store partition count for streaming aggregations, fixed on the first run.

    A backlog is processed in micro-batches limited by ``max_files_per_trigger`` if set, else ``max_batch_bytes``.
    Jobs that depend on arrival order split it by ``seq`` and size only. They fail on rows that precede already
    processed ones or, with ``set_aside_strays``, quarantine them in the output table ``strays``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        *,
        trigger_seconds: float | None = None,
        max_files_per_trigger: int | None = None,
        max_batch_bytes: int | None = None,
        state_partitions: int | None = None,
        set_aside_strays: bool = False,
        end_of_input: bool = False,
    ):
        if end_of_input and trigger_seconds is not None:
            raise ValueError(
                "a job that runs without end cannot be at the end of its input"
            )
        self.spark = spark
        self.output = Location(spark, output)
        self.checkpoint = Location(spark, checkpoint)
        self.trigger_seconds = trigger_seconds
        self.max_files_per_trigger = max_files_per_trigger
        self.max_batch_bytes = (
            max_batch_bytes or BATCH_BYTES_PER_TASK * get_shuffle_partitions(spark)
        )
        self.state_partitions = state_partitions or _default_state_partitions(spark)
        self._chosen_state_partitions = state_partitions
        self.set_aside_strays = set_aside_strays
        self.end_of_input = end_of_input
        self.by_arrival = False

    @classmethod
    def once(cls, spark: SparkSession) -> Run:
        """Create a one-off run over a complete input, using scratch space in the session's checkpoint directory."""
        scratch_dir = create_scratch_folder(spark)
        return cls(
            spark,
            f"{scratch_dir}/output",
            f"{scratch_dir}/checkpoint",
            end_of_input=True,
        )

    def in_arrival_order(self) -> Run:
        """Return a copy of this run that orders micro-batches by ``seq``, regardless of file order."""
        ordered_run = copy.copy(self)
        ordered_run.by_arrival = True
        return ordered_run

    def in_batches_within(
        self, seconds: float, core_bytes_per_second: int = SLOW_CORE_BYTES_PER_SECOND
    ) -> Run:
        """Return a copy of this run with micro-batches sized to finish in ``seconds`` at the given core throughput.

        Every state store commits files in every batch, however small. Unless set explicitly, the number of state
        partitions is therefore capped at the core count so that they can all commit in parallel.
        """
        limited_run = copy.copy(self)
        num_cores = self.spark.sparkContext.defaultParallelism
        limited_run.max_batch_bytes = min(
            self.max_batch_bytes, int(seconds * num_cores * core_bytes_per_second) + 1
        )
        limited_run.state_partitions = self._chosen_state_partitions or min(
            self.state_partitions, num_cores
        )
        return limited_run

    @property
    def identity(self) -> str:
        """The job id, stable across restarts. Combined with a batch id, it identifies a batch globally."""
        return (self.checkpoint / IDENTITY_FILE).write_json_once(uuid.uuid4().hex)

    def pin(self, job_name: str, params: dict) -> None:
        """Save a job's parameters on the first run, and reject restarts with different parameters."""
        saved_params = (self.checkpoint / f"{job_name}.json").write_json_once(params)
        if saved_params != params:
            raise ValueError(
                f"{job_name} was started with {saved_params}; for {params} use a new checkpoint and output"
            )

    def stream(self, feed: Feed, path: str) -> DataFrame:
        if self.by_arrival:
            # With a rate limit, Spark would select files by modification time, which is unrelated to seq.
            return feed.stream(self.spark, path)
        if self.max_files_per_trigger is not None:
            return feed.stream(
                self.spark, path, maxFilesPerTrigger=self.max_files_per_trigger
            )
        return feed.stream(self.spark, path, maxBytesPerTrigger=self.max_batch_bytes)

    def consume(
        self,
        stream: DataFrame,
        handler: Callable[[MicroBatch], object],
        output_mode: str = "append",
    ) -> None:
        """Pass each micro-batch of ``stream`` to ``handler``, which must be idempotent as batches can be replayed."""
        self._check_folders_belong_together()
        # Spark disables AQE for stateful streams, but per-batch processing is ordinary batch SQL.
        batch_settings = {
            "spark.sql.adaptive.enabled": self.spark.conf.get(
                "spark.sql.adaptive.enabled"
            ),
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(self.spark)),
        }

        def on_batch(rows: DataFrame, batch_id: int) -> None:
            with ExitStack() as cleanup:
                handler(MicroBatch(batch_id, rows, cleanup))

        splitter = BacklogSplitter(self, stream.schema) if self.by_arrival else None

        def on_trigger(rows: DataFrame, trigger_id: int) -> None:
            with settings(rows.sparkSession, batch_settings):
                if splitter is None:
                    on_batch(rows, trigger_id)
                else:
                    splitter.work_off(rows, trigger_id, on_batch)

        writer = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", (self.checkpoint / "stream").path)
            .foreachBatch(on_trigger)
        )
        if self.trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{int(self.trigger_seconds * 1000)} milliseconds"
            )

        with settings(
            self.spark,
            {**get_unset_defaults(self.spark, STREAM_DEFAULTS), **batch_settings},
        ):
            with settings(
                self.spark, {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            ):
                query = writer.start()
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def append_to(self, name: str, stream: DataFrame) -> DataFrame:
        """Append a stream to the output table ``name``, and return the table."""
        table = AppendTable(self.output / name, stream.schema)
        self.consume(stream, lambda batch: _append_batch(table, batch))
        return table.read()

    def upsert_to(self, name: str, aggregate: DataFrame, key: list[str]) -> DataFrame:
        """Upsert a streaming aggregation into the output table ``name``, and return the table."""
        table = KeyedTable(self.output / name, aggregate.schema, key=key)
        self.consume(
            aggregate, lambda batch: upsert_batch(table, batch), output_mode="update"
        )
        return table.read()

    def _check_folders_belong_together(self) -> None:
        """Reject a mismatched output: batch ids are per checkpoint, so new batches would be mistaken for replays."""
        job_id_file = self.output / IDENTITY_FILE
        job_id = self.identity
        is_resumed = (self.checkpoint / "stream").exists()
        if (is_resumed and not job_id_file.exists()) or job_id_file.write_json_once(
            job_id
        ) != job_id:
            raise ValueError(
                f"output {self.output} was not written with checkpoint {self.checkpoint}"
            )


def _default_state_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, capped at the cores in local mode as each store commits files per batch."""
    num_partitions = get_shuffle_partitions(spark)
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else num_partitions
    )


def upsert_batch(table: KeyedTable, batch: MicroBatch) -> DataFrame:
    """Upsert the rows updated by a streaming aggregation, and return them as stored."""
    _consume_if_replayed(table, batch)
    return table.upsert(batch.rows, batch.id)


def _append_batch(table: AppendTable, batch: MicroBatch) -> None:
    _consume_if_replayed(table, batch)
    table.append(batch.rows, batch.id)


def _consume_if_replayed(table: AppendTable, batch: MicroBatch) -> None:
    """Evaluate a replayed batch that ``table`` will skip, since Spark commits state only when the rows are read."""
    if batch.id in table.batch_ids():
        batch.rows.write.format("noop").mode("append").save()
