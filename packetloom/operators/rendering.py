"""Render decoded frames as tcpdump text, so extraction rules can run on binary captures without a replay.

The format follows ``tcpdump -nn -S``: numeric addresses and absolute sequence numbers. It includes TCP options and,
if the frames were read with their payload, DNS messages and HTTP start lines. For IPv6, TCP is the only protocol
rendered in detail.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    create_map,
    decode,
    format_string,
    lit,
    lpad,
    pmod,
    regexp_replace,
    translate,
    try_element_at,
    try_validate_utf8,
    when,
)

from packetloom.functions.clock import MICROS_PER_SECOND, epoch_micros
from packetloom.functions.columns import regexp_extract_or_null, concat_parts
from packetloom.functions.frames import (
    extract_bits,
    ipv4_address,
    frame_bytes,
    frame_uint,
    ipv6_address,
)
from packetloom.operators.dns import parse_dns_message
from packetloom.operators.frames import (
    ARP,
    ICMP,
    IPV4,
    IPV6,
    IPV6_HEADER,
    SEQUENCE_SPACE,
    TCP,
    UDP,
)
from packetloom.operators.segments import tcp_options, with_ipv6_tcp
from packetloom.plans.projection import select_with_barrier

# Display names for protocol numbers, the two IP fragment flags and ICMP types.
_PROTOCOL_NAMES = {ICMP: "ICMP", TCP: "TCP", UDP: "UDP"}
_FRAGMENT_FLAGS = {0: "none", 1: "+", 2: "DF", 3: "+, DF"}
_ICMP_TYPES = {
    0: "echo reply",
    3: "unreachable",
    8: "echo request",
    11: "time exceeded",
}

_ARP_BYTES = 28
_HTTP_START_LINE = r"^([A-Z]+ [!-~]+ HTTP/1\.[01]|HTTP/1\.[01] \d{3}[ -~]*)"


def _lookup_name(code: Column, names: Mapping[int, str]) -> Column:
    lookup_map = create_map(*(lit(item) for pair in names.items() for item in pair))
    return try_element_at(lookup_map, code.cast("int"))


def _format_time_of_day() -> Column:
    micros = pmod(epoch_micros("ts"), lit(MICROS_PER_SECOND)).cast("string")
    return concat_parts(
        col("ts").cast("string").substr(12, 8), ".", lpad(micros, 6, "0")
    )


def _tcp_summary() -> Column:
    flags, seq, length, transport_at = (
        col(name) for name in ("flags", "seq", "length", "transport_at")
    )
    seq_range = concat_parts("seq ", seq, ":", (seq + length) % SEQUENCE_SPACE)
    http_summary = concat_parts(
        "HTTP: ",
        regexp_extract_or_null(decode("payload", "ISO-8859-1"), _HTTP_START_LINE),
    )
    parts = [
        concat_parts("Flags [", flags, "]"),
        when(length > 0, seq_range).when(
            flags.rlike("[SFR]"), concat_parts("seq ", seq)
        ),
        when(
            flags.contains("."), concat_parts("ack ", frame_uint(transport_at + 8, 4))
        ),
        concat_parts("win ", frame_uint(transport_at + 14, 2)),
        concat_parts("options [", tcp_options(transport_at), "]"),
        concat_ws(": ", concat_parts("length ", length), http_summary),
    ]
    return when(flags.isNotNull(), concat_ws(", ", *parts))


def _ipv4_summary() -> Column:
    protocol = col("protocol")
    transport_at = col("transport_at")
    ip_payload_len = col("ip_length") - (transport_at - col("network_at"))
    icmp_type = when(
        (protocol == ICMP) & (extract_bits("fragment", 0, 13) == 0),
        frame_uint(transport_at, 1),
    )
    summary = coalesce(
        col("_tcp"),
        parse_dns_message()["summary"],
        concat_parts("UDP, length ", col("length")),
        concat_parts(
            "ICMP ",
            coalesce(
                _lookup_name(icmp_type, _ICMP_TYPES), concat_parts("type-#", icmp_type)
            ),
            ", length ",
            ip_payload_len,
        ),
        concat_parts("ip-proto-", protocol),
    )
    return _prefix_with_endpoints(summary)


def _prefix_with_endpoints(summary: Column) -> Column:
    source, destination = (
        concat_ws(".", f"{side}_ip", f"{side}_port") for side in ("src", "dst")
    )
    return concat_parts(source, " > ", destination, ": ", summary)


def _ipv4_header() -> Column:
    network_at = col("network_at")
    protocol = col("protocol")
    return concat_parts(
        *("(tos 0x", format_string("%x", frame_uint(network_at + 1, 1))),
        *(", ttl ", frame_uint(network_at + 8, 1)),
        *(", id ", frame_uint(network_at + 4, 2)),
        *(", offset ", extract_bits("fragment", 0, 13) * 8),
        *(
            ", flags [",
            _lookup_name(extract_bits("fragment", 13, 2), _FRAGMENT_FLAGS),
            "]",
        ),
        *(
            ", proto ",
            coalesce(_lookup_name(protocol, _PROTOCOL_NAMES), lit("unknown")),
            " (",
            protocol,
            ")",
        ),
        *(", length ", col("ip_length"), ")"),
    )


def _other_summary() -> Column:
    ether_type = col("ether_type")
    network_at = col("network_at")
    available_bytes = col("captured_length") - network_at
    sender_ip, target_ip = (
        ipv4_address(frame_uint(network_at + offset, 4)) for offset in (14, 24)
    )
    sender_mac = translate(F.hex(frame_bytes(network_at + 8, 6)), "ABCDEF", "abcdef")
    arp = when(
        frame_uint(network_at + 6, 2) == 1,
        concat_parts("Request who-has ", target_ip, " tell ", sender_ip),
    ).otherwise(
        concat_parts(
            "Reply ",
            sender_ip,
            " is-at ",
            regexp_replace(sender_mac, r"(..)(?!\z)", "$1:"),
        )
    )
    source, destination = (
        ipv6_address(F.hex(frame_bytes(network_at + offset, 16))) for offset in (8, 24)
    )
    payload_summary = concat_parts(
        "ip-proto-", frame_uint(network_at + 6, 1), " ", frame_uint(network_at + 4, 2)
    )
    ipv6 = coalesce(
        _prefix_with_endpoints(col("_tcp")),
        concat_parts(source, " > ", destination, ": ", payload_summary),
    )
    return (
        when(
            (ether_type == ARP) & (available_bytes >= _ARP_BYTES),
            concat_parts("ARP, ", arp, f", length {_ARP_BYTES}"),
        )
        .when(
            (ether_type == IPV6) & (available_bytes >= IPV6_HEADER),
            concat_parts("IP6 ", ipv6),
        )
        .when(
            ether_type.isNotNull(),
            format_string("ethertype 0x%04x, %d bytes", ether_type, "wire_length"),
        )
        .otherwise("[|ether]")
    )


def _payload_lines() -> Column:
    """Render the payload as tab-indented lines if its first line is text. Non-printable characters become dots."""
    ascii_text = regexp_replace(
        decode("payload", "ISO-8859-1"), r"[^\x00-\x7f]", "\x7f"
    )
    text = coalesce(try_validate_utf8(col("payload").cast("string")), ascii_text)
    printable = regexp_replace(text, r"[\p{Cc}&&[^\t\r\n]]", ".")
    lines = regexp_replace(
        regexp_replace(printable, r"\r?\n\z", ""), r"\r\n|\r|\n", "\n\t"
    )
    return when(
        text.rlike(r"^[\P{Cc}\t]*+[\r\n]|^[\P{Cc}\t]++\z"), concat_parts("\n\t", lines)
    ).otherwise("")


def render_packets(packets: DataFrame) -> DataFrame:
    """Add the single-line (``line``) and multi-line (``verbose_text``) renderings of each packet."""
    time_of_day = col("_clock")
    ipv4 = col("_ipv4")
    other = col("_other")
    single_line = concat_parts(time_of_day, " IP ", ipv4)
    verbose = concat_parts(
        time_of_day, " IP ", _ipv4_header(), "\n    ", ipv4, _payload_lines()
    )
    summarized_df = (
        with_ipv6_tcp(packets)
        .withColumns({"_clock": _format_time_of_day(), "_tcp": _tcp_summary()})
        .withColumn("_ipv4", when(col("ether_type") == IPV4, _ipv4_summary()))
        .withColumn(
            "_other",
            when(ipv4.isNull(), concat_parts(time_of_day, " ", _other_summary())),
        )
    )
    text_columns = coalesce(other, single_line).alias("line"), coalesce(
        other, verbose
    ).alias("verbose_text")
    return select_with_barrier(summarized_df, *packets.columns, *text_columns)
