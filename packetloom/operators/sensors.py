"""Sensor performance metrics that correlate the packet feed with sensor telemetry.

Telemetry has one-second resolution, so packets are pre-aggregated per sensor and second. This avoids skew by
bounding each sensor's row count regardless of its traffic volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from packetloom.functions.clock import (
    MICROS_PER_SECOND,
    epoch_micros,
    micros_between,
    period_index,
)
from packetloom.functions.columns import floor_div, zero_if_null
from packetloom.operators.packets import deduplicated_feed_packets
from packetloom.plans.ordering import (
    max_before,
    position_block,
    with_running_aggregates,
)
from packetloom.plans.quantiles import percentile, with_cumulative_counts
from packetloom.storage.scratch import store


def _to_tick(ts_col: str) -> Column:
    """Bucket a timestamp into a tick: twice its epoch second, plus one if it has a fractional part.

    Comparing a timestamp with a whole second gives the same result as comparing their ticks.
    """
    micros = epoch_micros(ts_col)
    return 2 * floor_div(micros, MICROS_PER_SECOND) + (
        micros % MICROS_PER_SECOND != 0
    ).cast("long")


def sensor_throughput(lines: DataFrame) -> DataFrame:
    """Compute each sensor's mean, 99th percentile and peak bytes per second, counting seconds without traffic as 0."""
    sensor_window = Window.partitionBy("sensor")
    histogram = (
        deduplicated_feed_packets(lines, "sensor", "length")
        .groupBy("sensor", period_index("ts").alias("second"))
        .agg(zero_if_null(F.sum("length")).alias("bytes"))
        .groupBy("sensor", "bytes")
        .agg(
            count("*").alias("active"),
            F.min("second").alias("first"),
            F.max("second").alias("last"),
        )
        .withColumns(
            {
                "silent": F.max("last").over(sensor_window)
                - F.min("first").over(sensor_window)
                + 1
                - F.sum("active").over(sensor_window),
                "lowest": col("bytes") == F.min("bytes").over(sensor_window),
            }
        )
    )
    # Add one zero-byte bin per sensor instead of generating a row for every second without traffic.
    bins = array(
        struct("bytes", col("active").alias("seconds")),
        struct(
            lit(0).alias("bytes"), when(col("lowest"), col("silent")).alias("seconds")
        ),
    )
    histogram = histogram.select("sensor", "silent", inline(bins)).filter(
        col("seconds") > 0
    )
    return (
        with_cumulative_counts(histogram, ["sensor"], "bytes", "seconds")
        .groupBy("sensor")
        .agg(
            F.sum("seconds").alias("seconds"),
            F.max("silent").alias("silent_seconds"),
            (F.sum(col("bytes") * col("seconds")) / F.sum("seconds")).alias(
                "avg_bytes"
            ),
            percentile("bytes", 99).alias("p99_bytes"),
            F.max("bytes").alias("peak_bytes"),
        )
    )


def _build_asof_timeline(events: DataFrame, traffic: DataFrame) -> DataFrame:
    """Union events and traffic, setting each traffic row's ``latest`` to its sensor's last ``event`` at or before it.

    ``latest`` is null if there is none. This avoids a range join, which would pair every event with all nearby traffic.
    """
    timeline = store(events.unionByName(traffic, allowMissingColumns=True)).rows
    order_by = ["tick", isnull("event")]
    return with_running_aggregates(
        timeline,
        ["sensor"],
        order_by,
        position_block("tick"),
        latest=max_before("event"),
    )


def packet_delay_by_cpu_load(
    lines: DataFrame, samples: DataFrame, max_sample_age_seconds: int = 10
) -> DataFrame:
    """Aggregate capture-to-collector latency by sensor and CPU load, in bands of ten percent.

    Each packet takes the load of the latest sample at most ``max_sample_age_seconds`` before it, or null if none exists.
    """
    tick = _to_tick("ts").alias("tick")
    load_events = samples.groupBy("sensor", tick).agg(
        F.max(struct("ts", "report_id", "busy")).alias("event")
    )
    traffic = (
        deduplicated_feed_packets(
            lines, "sensor", micros_between("ts", "received_at").alias("delay")
        )
        .groupBy("sensor", tick)
        .agg(
            count("*").alias("packets"),
            F.sum(col("delay").cast("double")).alias("total_delay"),
            F.max("delay").alias("max_delay_us"),
        )
    )
    busy_percent = when(
        col("tick") <= _to_tick("latest.ts") + 2 * max_sample_age_seconds,
        col("latest.busy"),
    )
    load_band = (
        when(busy_percent >= 90, 90)
        .otherwise(floor(busy_percent / 10) * 10)
        .cast("int")
    )
    return (
        _build_asof_timeline(load_events, traffic)
        .filter(isnull("event"))
        .groupBy("sensor", load_band.alias("load_band"))
        .agg(
            F.sum("packets").alias("packets"),
            (F.sum("total_delay") / F.sum("packets")).alias("avg_delay_us"),
            F.max("max_delay_us").alias("max_delay_us"),
        )
    )


def sensor_outages(spans: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the gaps between each sensor's uptime spans, with the packet and byte counts captured during each gap."""
    next_heartbeat = lead("first_beat").over(
        Window.partitionBy("sensor").orderBy("first_beat")
    )
    outages = (
        spans.withColumn("next_beat", next_heartbeat)
        .filter(isnotnull("next_beat"))
        .select(
            "sensor",
            _to_tick("last_beat").alias("tick"),
            struct("last_beat", "next_beat").alias("event"),
        )
    )
    traffic = (
        deduplicated_feed_packets(lines, "sensor", "length")
        .groupBy("sensor", _to_tick("ts").alias("tick"))
        .agg(count("*").alias("packets"), F.sum("length").alias("bytes"))
    )
    is_during_outage = (col("tick") > _to_tick("latest.last_beat")) & (
        col("tick") < _to_tick("latest.next_beat")
    )
    gap_seconds = period_index("next_beat") - period_index("last_beat")
    return (
        _build_asof_timeline(outages, traffic)
        .withColumn("outage", coalesce("event", when(is_during_outage, col("latest"))))
        .filter(isnotnull("outage"))
        .select("sensor", "outage.*", "packets", "bytes")
        .groupBy("sensor", "last_beat", "next_beat")
        .agg(
            gap_seconds.alias("gap_seconds"),
            *(zero_if_null(F.sum(name)).alias(name) for name in ("packets", "bytes")),
        )
    )
