"""Detect attack indicators in typed packets: port scans, beaconing, traffic spikes and new host pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    every,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
)

from packetloom.functions.clock import (
    DAY,
    MINUTE,
    micros_between,
    period_index,
    period_start,
)
from packetloom.functions.columns import all_not_null, floor_div, zero_if_null
from packetloom.operators.packets import filter_and_select
from packetloom.plans.ordering import max_before, with_running_aggregates
from packetloom.plans.projection import distinct_with_barrier
from packetloom.plans.skew import lookup_join
from packetloom.storage.scratch import store

_CONNECTION_KEYS = ("src_ip", "dst_ip", "dst_port")
# Block size in seconds. Attempts have distinct microsecond timestamps, so a block has at most ten million rows.
_BEACON_BLOCK = 10


def connection_attempts(packets: DataFrame, *columns: str) -> DataFrame:
    """Return initial SYN packets with ``ts``, the connection keys and any extra ``columns``."""
    syn_packets = packets.filter(col("flags") == "S")
    return filter_and_select(
        syn_packets,
        all_not_null("ts", *_CONNECTION_KEYS),
        "ts",
        *_CONNECTION_KEYS,
        *columns,
    )


def detect_port_scans(
    packets: DataFrame, window_seconds: int = 5 * MINUTE, min_targets: int = 15
) -> DataFrame:
    """Find hosts that probe at least ``min_targets`` services within a tumbling window of ``window_seconds``.

    A scan is ``vertical`` if it covers more ports than hosts, else ``horizontal``.
    """
    scan_type = when(col("ports") > col("hosts"), "vertical").otherwise("horizontal")
    return (
        connection_attempts(packets)
        .select(
            period_index("ts", window_seconds).alias("window_start"), *_CONNECTION_KEYS
        )
        .distinct()
        .groupBy("src_ip", "window_start")
        .agg(
            F.count("*").alias("targets"),
            count_distinct("dst_ip").alias("hosts"),
            count_distinct("dst_port").alias("ports"),
        )
        .filter(col("targets") >= min_targets)
        .withColumns(
            {
                "window_start": period_start("window_start", window_seconds),
                "kind": scan_type,
            }
        )
    )


def detect_beacons(
    packets: DataFrame, min_attempts: int = 6, min_regularity: int = 10
) -> DataFrame:
    """Measure the regularity of connection attempts per host, service and day.

    ``is_beacon`` is true if the mean gap between attempts is at least ``min_regularity`` times its standard deviation.
    """
    keys = ["capture_date", *_CONNECTION_KEYS]
    attempts = distinct_with_barrier(connection_attempts(packets, "capture_date"))
    attempts = with_running_aggregates(
        attempts,
        keys,
        ["ts"],
        period_index("ts", _BEACON_BLOCK),
        previous=max_before("ts"),
    )
    gap = col("gap").cast("decimal(11, 0)")
    gap_sum = F.sum("gap").cast("decimal(11, 0)")
    gap_count = F.count("gap")
    # Square and cross-multiply to compare the standard deviation with the mean in exact integer arithmetic.
    is_regular = F.sum(
        gap * gap
    ) * gap_count * min_regularity**2 <= gap_sum * gap_sum * (min_regularity**2 + 1)
    return (
        attempts.withColumn("gap", micros_between("previous", "ts"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("calls"),
            avg("gap").alias("period_us"),
            (F.max("gap") - F.min("gap")).alias("jitter_us"),
            is_regular.alias("is_beacon"),
        )
        .filter(col("calls") >= min_attempts)
    )


def detect_traffic_spikes(
    packets: DataFrame, min_packets: int = 20, lookback: int = 5
) -> DataFrame:
    """Find minutes in which a host received more packets than in the previous ``lookback`` minutes combined."""
    minute, count = col("minute"), col("packets")
    top_sender = F.min(when(isnotnull("src_ip"), struct(-count, "src_ip")))["src_ip"]
    minute_counts = (
        filter_and_select(
            packets, all_not_null("ts", "dst_ip"), "dst_ip", "src_ip", "ts"
        )
        .groupBy("dst_ip", period_index("ts", MINUTE).alias("minute"), "src_ip")
        .agg(F.count("*").alias("packets"))
        .groupBy("dst_ip", minute)
        .agg(F.sum(count).alias("packets"), top_sender.alias("top_sender"))
    )
    # Partition by host and day, replicating each day's last minutes into the next so the lookback spans midnight.
    event_day, last_partition_day = (
        floor_div(minute + offset, DAY // MINUTE) for offset in (0, lookback)
    )
    lookback_window = (
        Window.partitionBy("dst_ip", "day").orderBy(minute).rangeBetween(-lookback, -1)
    )
    return (
        minute_counts.withColumn(
            "day", explode(sequence(event_day, last_partition_day))
        )
        .withColumn(
            "previous_packets", zero_if_null(F.sum(count).over(lookback_window))
        )
        .filter(
            (col("day") == event_day)
            & (count >= min_packets)
            & (count > col("previous_packets"))
        )
        .select(
            "dst_ip",
            period_start(minute, MINUTE).alias("minute"),
            count,
            "previous_packets",
            "top_sender",
        )
    )


def detect_new_host_pairs(packets: DataFrame) -> DataFrame:
    """Find host-service pairs whose first connection attempt was on the latest capture date."""
    latest_day = lit(packets.agg(F.max("capture_date")).first()[0])
    is_latest_day = col("capture_date") == latest_day
    pairs = store(
        connection_attempts(packets, "capture_date", "packet_id")
        .groupBy(*_CONNECTION_KEYS)
        .agg(
            every(is_latest_day).alias("is_new"),
            F.min("ts").alias("first_seen"),
            count_distinct(when(is_latest_day, col("packet_id"))).alias("attempts"),
        )
    ).rows
    sources = store(pairs.groupBy("src_ip").agg(every("is_new").alias("new_source")))
    new_pairs = pairs.filter("is_new").drop("is_new")
    return lookup_join(new_pairs, sources, ["src_ip"]).select(
        *new_pairs.columns, "new_source"
    )
