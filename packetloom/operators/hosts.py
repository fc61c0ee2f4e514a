"""Summarize traffic by host, subnet and conversation, and sample conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from packetloom.functions.columns import all_not_null, zero_if_null
from packetloom.functions.packet_fields import conversation_endpoints, subnet
from packetloom.operators.packets import filter_and_select
from packetloom.plans.skew import lookup_join
from packetloom.storage.scratch import store

_SAMPLE_RESOLUTION = 1_000_000


def host_traffic_profile(packets: DataFrame) -> DataFrame:
    """Return one row per address with sent and received totals, peer count, and first and last seen timestamps."""
    directions = array(
        struct(
            col("src_ip").alias("host"),
            col("dst_ip").alias("peer"),
            lit(True).alias("sends"),
        ),
        struct(
            col("dst_ip").alias("host"),
            col("src_ip").alias("peer"),
            lit(False).alias("sends"),
        ),
    )
    is_sender = col("sends")
    length = col("length")
    metrics = {
        "packets_sent": count_if(is_sender),
        "bytes_sent": F.sum(when(is_sender, length)),
        "packets_received": count_if(~is_sender),
        "bytes_received": F.sum(when(~is_sender, length)),
    }
    return (
        filter_and_select(
            packets, all_not_null("src_ip", "dst_ip"), "src_ip", "dst_ip", "ts", length
        )
        .select(inline(directions), "ts", length)
        .groupBy("host", "peer")
        .agg(
            *(metric.alias(name) for name, metric in metrics.items()),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
        .groupBy("host")
        .agg(
            *(zero_if_null(F.sum(name)).alias(name) for name in metrics),
            count_if(col("peer") != col("host")).alias("peers"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def subnet_traffic_matrix(packets: DataFrame) -> DataFrame:
    """Aggregate daily packets and bytes by source and destination /24 subnet, with the share of that day's bytes."""
    subnets = subnet("src_ip").alias("src_subnet"), subnet("dst_ip").alias("dst_subnet")
    matrix = store(
        filter_and_select(
            packets,
            all_not_null("src_ip", "dst_ip"),
            "capture_date",
            *subnets,
            "length",
        )
        .groupBy("capture_date", "src_subnet", "dst_subnet")
        .agg(count("*").alias("packets"), zero_if_null(F.sum("length")).alias("bytes"))
    ).rows
    daily_totals = store(
        matrix.groupBy("capture_date").agg(F.sum("bytes").alias("day_bytes"))
    )
    share = try_divide("bytes", "day_bytes")
    return lookup_join(matrix, daily_totals, ["capture_date"]).select(
        *matrix.columns, share.alias("byte_share")
    )


def sample_conversations(records: DataFrame, fraction: float) -> DataFrame:
    """Sample a ``fraction`` of the conversations, keeping all records of each sampled conversation.

    Sampling uses a hash of the two endpoints, so it needs no shuffle and is deterministic across runs.
    """
    hash_bucket = pmod(xxhash64(*conversation_endpoints()), lit(_SAMPLE_RESOLUTION))
    return records.filter(
        all_not_null("source", "destination")
        & (hash_bucket < fraction * _SAMPLE_RESOLUTION)
    )


def conversation_sizes(records: DataFrame) -> DataFrame:
    """Count packets in both directions for each pair of endpoints."""
    valid_df = records.filter(all_not_null("source", "destination"))
    return valid_df.groupBy(*conversation_endpoints()).agg(count("*").alias("packets"))
