"""Helpers for measuring a workload's peak memory usage and its passes over cached data."""

from __future__ import annotations

import json
import tracemalloc
from collections import Counter
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession


def capture_spark_events(
    spark: SparkSession, folder: Path, action: Callable[[], object]
) -> list[dict]:
    """Run ``action`` and return the Spark events it emits, using an event log written to ``folder``."""
    folder.mkdir()
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    return list(map(json.loads, (folder / "events").read_text().splitlines()))


def measure_peak_task_bytes(
    spark: SparkSession, folder: Path, action: Callable[[], object]
) -> int:
    """Return the peak per-task execution memory (sorts, joins, aggregations) of ``action``, logging to ``folder``."""
    events = capture_spark_events(spark, folder, action)
    return max(
        event["Task Metrics"]["Peak Execution Memory"]
        for event in events
        if "Task Metrics" in event
    )


def count_stages_per_cache(
    spark: SparkSession, folder: Path, action: Callable[[], object]
) -> list[int]:
    """Count the stages that populate or read each table cached by ``action``, ordered by RDD ID."""
    events = capture_spark_events(spark, folder, action)
    stages = [
        event["Stage Info"]
        for event in events
        if event["Event"] == "SparkListenerStageSubmitted"
    ]
    counts = Counter(
        rdd["RDD ID"]
        for stage in stages
        for rdd in stage["RDD Info"]
        if rdd["Storage Level"]["Use Memory"]
    )
    return [counts[rdd_id] for rdd_id in sorted(counts)]


def measure_peak_python_bytes(batches: Iterator[pa.RecordBatch]) -> int:
    """Return peak Python, NumPy and Arrow memory while producing ``batches``, releasing each once the next arrives."""
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        peak_arrow_bytes = max(
            pa.total_allocated_bytes() - baseline_bytes for _ in batches
        )
        return peak_arrow_bytes + tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
