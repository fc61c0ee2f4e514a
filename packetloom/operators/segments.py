"""Decode TCP headers over IPv4 and IPv6, formatting options and sequence numbers as in text captures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from packetloom.functions.columns import concat_parts, null_if_empty
from packetloom.functions.frames import (
    extract_bits,
    frame_bytes,
    frame_uint,
    hex_uint,
    ipv6_address,
    tcp_flags,
)
from packetloom.operators.frames import IPV6, IPV6_HEADER, SEQUENCE_SPACE, TCP
from packetloom.operators.packets import filter_and_select
from packetloom.plans.ordering import (
    max_before,
    min_before,
    position_block,
    with_running_aggregates,
)
from packetloom.storage.scratch import store

_TCP_FIXED_HEADER_BYTES = 20
# Matches the next hex-encoded option: EOL, NOP, or kind-length-value, where the length covers the whole option.
_TCP_OPTION_REGEX = (
    r"\G(?:00.*|01|..(?:"
    + "|".join(f"{size:02X}.{{{2 * size - 4}}}" for size in range(2, 41))
    + "))"
)


def tcp_options(transport_offset: Column) -> Column:
    """Format the TCP header's options, stopping at the first truncated or malformed one; null if there are none."""

    def format_option(option: Column) -> Column:
        timestamps = concat_parts(
            "TS val ", hex_uint(option, 2, 4), " ecr ", hex_uint(option, 6, 4)
        )
        return (
            when(option.startswith("00"), "eol")
            .when(option == "01", "nop")
            .when(
                option.startswith("0204"), concat_parts("mss ", hex_uint(option, 2, 2))
            )
            .when(
                option.startswith("0303"),
                concat_parts("wscale ", hex_uint(option, 2, 1)),
            )
            .when(option == "0402", "sackOK")
            .when(option.startswith("080A"), timestamps)
            .otherwise(concat_parts("unknown-", hex_uint(option, 0, 1)))
        )

    options_length = (
        extract_bits(frame_uint(transport_offset + 12, 1), 4, 4) * 4
        - _TCP_FIXED_HEADER_BYTES
    )
    options = regexp_extract_all(
        F.hex(frame_bytes(transport_offset + _TCP_FIXED_HEADER_BYTES, options_length)),
        lit(_TCP_OPTION_REGEX),
        0,
    )
    return null_if_empty(array_join(transform(options, format_option), ","))


def with_ipv6_tcp(packets: DataFrame) -> DataFrame:
    """Populate the address, port and TCP columns of decoded packets where TCP directly follows an IPv6 header."""
    network_offset = col("network_at")
    transport_offset = col("network_at") + IPV6_HEADER
    has_fixed_header = (
        col("captured_length") >= transport_offset + _TCP_FIXED_HEADER_BYTES
    )
    header_length = extract_bits(frame_uint(transport_offset + 12, 1), 4, 4) * 4
    payload_length = greatest(frame_uint(network_offset + 4, 2) - header_length, lit(0))
    fields = {
        "transport_at": transport_offset,
        "src_ip": ipv6_address(F.hex(frame_bytes(network_offset + 8, 16))),
        "dst_ip": ipv6_address(F.hex(frame_bytes(network_offset + 24, 16))),
        "src_port": frame_uint(transport_offset, 2).cast("int"),
        "dst_port": frame_uint(transport_offset + 2, 2).cast("int"),
        "seq": frame_uint(transport_offset + 4, 4),
        "flags": tcp_flags(frame_uint(transport_offset + 13, 1).cast("int")),
        "length": payload_length,
        "payload": frame_bytes(
            transport_offset + header_length, payload_length.cast("int")
        ),
    }
    return (
        packets.withColumn(
            "_ipv6",
            (col("ether_type") == IPV6)
            & has_fixed_header
            & (frame_uint(network_offset + 6, 1) == TCP),
        )
        .withColumns(
            {
                name: when(col("_ipv6"), value).otherwise(col(name))
                for name, value in fields.items()
            }
        )
        .drop("_ipv6")
    )


def tcp_segments(packets: DataFrame) -> DataFrame:
    """Extract TCP segments from decoded packets, which must have been read with their payload.

    For each file and endpoint pair, the first ACK segment and every SYN-ACK set the base sequence numbers of both
    directions. Later ACK segments report relative ``seq`` and ``ack`` values; all others keep the absolute values.
    """
    transport_offset, flags, seq, ack = (
        col(name) for name in ("transport_at", "flags", "seq", "ack")
    )
    source = col("source")
    destination = col("destination")
    segments = filter_and_select(
        with_ipv6_tcp(packets),
        flags.isNotNull(),
        *("file_id", "record_no"),
        concat_ws(".", "src_ip", "src_port").alias("source"),
        concat_ws(".", "dst_ip", "dst_port").alias("destination"),
        *(flags, seq),
        when(flags.contains("."), frame_uint(transport_offset + 8, 4)).alias("ack"),
        frame_uint(transport_offset + 14, 2).cast("int").alias("window"),
        when(flags.isNotNull(), tcp_options(transport_offset)).alias("options"),
        "length",
    )
    connection_key = struct(
        "file_id", least(source, destination), greatest(source, destination)
    )
    candidate_base = when(
        ack.isNotNull(),
        struct("record_no", source, seq.alias("own"), (ack - 1).alias("other")),
    )
    base_aggregates = {
        "first": min_before(candidate_base),
        "accepted": max_before(when(flags.contains("S"), candidate_base)),
    }
    keyed_segments = store(segments).rows.withColumn("connection", connection_key)
    segments_with_bases = with_running_aggregates(
        keyed_segments,
        ["connection"],
        ["record_no"],
        position_block("record_no"),
        **base_aggregates,
    )

    base = when(ack.isNotNull() & ~flags.contains("S"), coalesce("accepted", "first"))

    def to_relative(
        absolute_seq: Column, same_direction_field: str, reverse_direction_field: str
    ) -> Column:
        base_seq = when(base["source"] == source, base[same_direction_field]).otherwise(
            base[reverse_direction_field]
        )
        return pmod(absolute_seq - coalesce(base_seq, lit(0)), lit(SEQUENCE_SPACE))

    seq_end = when(col("length") > 0, (seq + col("length")) % SEQUENCE_SPACE).alias(
        "seq_end"
    )
    return segments_with_bases.withColumns(
        {
            "seq": to_relative(seq, "own", "other"),
            "ack": to_relative(ack, "other", "own"),
        }
    ).select(
        "file_id",
        "record_no",
        source,
        destination,
        flags,
        seq,
        seq_end,
        ack,
        "window",
        "options",
        "length",
    )
