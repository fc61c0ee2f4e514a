"""Shared reader configuration for streaming file sources."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

_BATCH_BYTES_PER_CORE = 2 * 1024**3
# By default Spark silently skips new files modified over a week before the newest one, which would drop archives.
_UNLIMITED_FILE_AGE = "1000000d"


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a reader that processes a backlog in cluster-sized micro-batches to limit reprocessing on restart."""
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger",
        _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )
