"""Decode Ethernet, IPv4, TCP and UDP headers with native Spark expressions, so unused fields are pruned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    try_divide,
    when,
)

from packetloom.functions.columns import zero_if_null
from packetloom.functions.frames import (
    extract_bits,
    ipv4_address,
    frame_bytes,
    frame_uint,
    tcp_flags,
)
from packetloom.sources.pcap_records import FILE_HEADER, RECORD_HEADER
from packetloom.storage.scratch import store

# EtherType values and IP protocol numbers.
IPV4 = 0x0800
ARP = 0x0806
VLAN_TAG = 0x8100
IPV6 = 0x86DD
ICMP, TCP, UDP = 1, 6, 17
IPV6_HEADER = 40
SEQUENCE_SPACE = 2**32

PACKET_COLUMNS = (
    *("file_id", "record_no", "sensor", "ts", "wire_length", "ether_type", "protocol"),
    *("src_ip", "dst_ip", "src_port", "dst_port", "flags", "length"),
)


def decode_headers(frames: DataFrame) -> DataFrame:
    """Add the header fields of each frame. Fields that do not apply or were not captured are null.

    Besides ``PACKET_COLUMNS``, the output includes ``ip_length``, ``fragment``, ``seq`` and ``payload``, plus the
    offsets ``network_at`` and ``transport_at`` for reading additional fields.
    """
    captured_length = col("captured_length")
    network_at = col("network_at")
    transport_at = col("transport_at")
    protocol = col("protocol")
    ports = col("_ports")

    has_vlan_tag = frame_bytes(12, 2) == lit(VLAN_TAG.to_bytes(2, "big"))
    ip_header_len = extract_bits("_ip_start", 24, 4) * 4
    is_ipv4 = (
        (col("ether_type") == IPV4)
        & (extract_bits("_ip_start", 28, 4) == 4)
        & (ip_header_len >= 20)
    )
    ip_fields = {
        "ip_length": extract_bits("_ip_start", 0, 16),
        "fragment": frame_uint(network_at + 6, 2),
        "protocol": frame_uint(network_at + 9, 1).cast("int"),
        "_src": frame_uint(network_at + 12, 4),
        "_dst": frame_uint(network_at + 16, 4),
    }
    min_header_len = when(protocol == TCP, 20).when(protocol == UDP, 8)
    has_ports = (extract_bits("fragment", 0, 13) == 0) & (
        captured_length >= transport_at + min_header_len
    )
    is_tcp = ports.isNotNull() & (protocol == TCP)
    payload_at = transport_at + when(
        is_tcp, extract_bits("_control", 12, 4) * 4
    ).otherwise(8)
    payload_len = when(
        ports.isNotNull(), greatest(network_at + col("ip_length") - payload_at, lit(0))
    )
    return (
        frames.withColumn("network_at", when(has_vlan_tag, 18).otherwise(14))
        .withColumns(
            {
                "ether_type": when(
                    captured_length >= network_at,
                    frame_uint(network_at - 2, 2).cast("int"),
                ),
                "_ip_start": frame_uint(network_at, 4),
            }
        )
        .withColumn(
            "transport_at",
            when(
                is_ipv4 & (captured_length >= network_at + ip_header_len),
                network_at + ip_header_len,
            ),
        )
        .withColumns(
            {
                name: when(transport_at.isNotNull(), value)
                for name, value in ip_fields.items()
            }
        )
        .withColumn("_ports", when(has_ports, frame_uint(transport_at, 4)))
        .withColumn("_control", when(is_tcp, frame_uint(transport_at + 12, 2)))
        .withColumns(
            {
                "src_ip": ipv4_address("_src"),
                "dst_ip": ipv4_address("_dst"),
                "src_port": extract_bits(ports, 16, 16),
                "dst_port": extract_bits(ports, 0, 16),
                "flags": tcp_flags(extract_bits("_control", 0, 8)),
                "seq": when(is_tcp, frame_uint(transport_at + 4, 4)),
                "length": payload_len.cast("long"),
                "payload": frame_bytes(payload_at, payload_len),
            }
        )
        .drop("_ip_start", "_src", "_dst", "_ports", "_control")
    )


def decode_packets(frames: DataFrame) -> DataFrame:
    """Run :func:`decode_headers` after dropping the placeholder rows for files with no records."""
    return decode_headers(frames.filter(isnotnull("record_no")))


def audit_files(frames: DataFrame, key: str = "file_id") -> DataFrame:
    """Summarize each file. A readable file is ``truncated`` if bytes remain after its last complete record."""
    captured_bytes = zero_if_null(F.sum("captured_length"))
    parsed_bytes = FILE_HEADER + RECORD_HEADER * count("record_no") + captured_bytes
    status = col("file_status")
    return (
        frames.groupBy(key, status, "file_size")
        .agg(
            when((status == "ok") & (parsed_bytes < col("file_size")), "truncated")
            .otherwise(status)
            .alias("status"),
            count("record_no").alias("records"),
            count_if(col("captured_length") < col("wire_length")).alias("snapped"),
            captured_bytes.alias("captured_bytes"),
            zero_if_null(F.sum("wire_length")).alias("wire_bytes"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .drop("file_status", "file_size")
    )


def protocol_service_mix(packets: DataFrame) -> DataFrame:
    """Aggregate packets and wire bytes by EtherType, protocol and service port (assumed to be the lower port)."""
    by_service = packets.groupBy(
        "ether_type", "protocol", least("src_port", "dst_port").alias("service_port")
    )
    totals = store(
        by_service.agg(
            count("*").alias("packets"), F.sum("wire_length").alias("wire_bytes")
        )
    ).rows
    return totals.withColumn(
        "byte_share",
        try_divide("wire_bytes", totals.select(F.sum("wire_bytes")).scalar()),
    )
