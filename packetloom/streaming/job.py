"""Base classes and helpers for starting, stopping and resuming streaming jobs."""

from __future__ import annotations

import json
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from packetloom.plans.parallel import run_concurrently
from packetloom.session import default_settings, is_local
from packetloom.storage.scratch import scratch_scope

BatchWriter = Callable[[DataFrame, int], None]
Display = Callable[[str], None]

PREVIEW_ROWS = 10
# Use RocksDB to keep state on disk when it may outgrow the executor heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Let Spark coalesce the partitions of a small cached batch, so that it writes fewer files.
_STREAM_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
_POLL_SECONDS = 0.02


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and results under ``folder``.

    Restarting a job with the same folder resumes it.
    """

    interval = "10 seconds"
    settings: Mapping[str, str] = {}
    # A non-replayable source, such as a socket, restarts at offset zero on each run and must not reuse a checkpoint.
    source_replays = True

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's query and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output from storage."""

    def start(self, *streams: DataFrame) -> StreamingQuery:
        """Trigger a micro-batch every ``interval`` until the returned query is stopped."""
        return self._launch(streams, processingTime=self.interval)

    def drain(self, *streams: DataFrame) -> DataFrame:
        """Process all currently available input and return the result."""
        self._launch(streams, availableNow=True).awaitTermination()
        return self.result()

    def run_for(self, seconds: float, *streams: DataFrame, follow: bool = True) -> bool:
        """Run for a limited time and then stop gracefully.

        If ``follow`` is false, process only the available input and return true if that finishes before the timeout.
        """
        query = (
            self.start(*streams) if follow else self._launch(streams, availableNow=True)
        )
        if query.awaitTermination(seconds):
            return True
        stop_gracefully(query)
        return False

    def _launch(self, streams: tuple[DataFrame, ...], **trigger: Any) -> StreamingQuery:
        checkpoint = "checkpoint" if self.source_replays else f"runs/{uuid.uuid4().hex}"
        writer = (
            self.writer(*streams)
            .option("checkpointLocation", f"{self.folder}/{checkpoint}")
            .trigger(**trigger)
        )
        settings = {**_STREAM_SETTINGS, **self.settings}
        if is_local(self.spark):
            # State partitions are never coalesced, so by default one machine would commit 200 of them in every batch.
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        # A query copies the session's settings when it starts.
        with default_settings(self.spark, settings):
            return writer.start()


class BatchwiseJob(StreamJob):
    """A job that writes micro-batches with ``foreachBatch``. After a failure, Spark replays the last batch."""

    output_mode = "append"

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede ``foreachBatch``."""
        (stream,) = streams
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_no: int) -> None:
        """Write one micro-batch of the prepared stream. Must be idempotent."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        process = scratch_scope()(self.process)
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process)
        )


class FileSinkJob(StreamJob):
    """Append a streaming DataFrame to ``<folder>/rows`` using Spark's exactly-once file sink."""

    settings = LARGE_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        super().__init__(spark, folder)
        self._schema = schema

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.format("parquet").option(
            "path", f"{self.folder}/rows"
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(f"{self.folder}/rows")


def stop_gracefully(query: StreamingQuery) -> None:
    """Wait for the current batch to commit, then stop the query. Raises the query's error if it has failed."""

    def get_last_progress_ts() -> str | None:
        return query.lastProgress and query.lastProgress["timestamp"]

    def is_busy() -> bool:
        status = query.status
        return status["isTriggerActive"] or status["message"].startswith("Initializing")

    initial_progress_ts = get_last_progress_ts()
    while (
        query.isActive and is_busy() and get_last_progress_ts() == initial_progress_ts
    ):
        time.sleep(_POLL_SECONDS)
    query.stop()
    query.awaitTermination()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def fan_out(*writers: BatchWriter, cached_rows: int | None = None) -> BatchWriter:
    """Return a writer that caches each batch and runs all ``writers`` on it concurrently, skipping empty batches.

    If the batch is already cached and counted, pass its row count as ``cached_rows``.
    """

    def write(batch: DataFrame, batch_no: int) -> None:
        with ExitStack() as stack:
            row_count = (
                stack.enter_context(cached(batch)).count()
                if cached_rows is None
                else cached_rows
            )
            if row_count:
                run_concurrently(
                    batch.sparkSession,
                    *(partial(writer, batch, batch_no) for writer in writers),
                )

    return write


def preview(batch: DataFrame, batch_no: int, display: Display = print) -> int:
    """Display the first rows of a batch and return the number displayed. Only those rows are computed."""
    rows = batch.take(PREVIEW_ROWS)
    if rows:
        json_lines = (
            json.dumps(row.asDict(recursive=True), default=str, ensure_ascii=False)
            for row in rows
        )
        display("\n".join([f"Batch {batch_no}", *json_lines]))
    return len(rows)
