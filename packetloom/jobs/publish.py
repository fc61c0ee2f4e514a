"""Publish sensor packet lines and heartbeats to broker topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from packetloom.functions.clock import floor_time
from packetloom.operators.telemetry import format_heartbeat
from packetloom.sources.broker import (
    HEARTBEAT_TOPIC,
    PACKET_TOPIC,
    Broker,
    encode_messages,
)


def publish_packet_lines(
    lines: DataFrame, broker: Broker, topic_format: str = PACKET_TOPIC
) -> None:
    """Publish each sensor's deduplicated lines in arrival order, with ``line_id`` as the message key."""
    deduplicated_df = (
        lines.filter(isnotnull("line"))
        .select("line_id", "sensor", "received_at", "line")
        .distinct()
    )
    messages_df = encode_messages(
        deduplicated_df, topic_format, "received_at", "line_id", "line"
    )
    broker.publish(
        messages_df.drop("sensor", "received_at", "line"), ["timestamp", "line_id"]
    )


def publish_heartbeats(
    signs: DataFrame, broker: Broker, topic_format: str = HEARTBEAT_TOPIC
) -> None:
    """Publish one heartbeat per ``sensor`` for each second with activity, based on ``received_at``."""
    heartbeats_df = signs.select(
        "sensor", floor_time("received_at").alias("ts")
    ).distinct()
    messages_df = encode_messages(
        heartbeats_df, topic_format, "ts", "sensor", format_heartbeat("ts")
    )
    broker.publish(messages_df.drop("sensor", "ts"), ["timestamp"])
