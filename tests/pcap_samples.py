"""Build pcap test files and compute their expected packets, flows and streams by brute force.

All frames, including the malformed ones, are synthetic.
"""

from __future__ import annotations

import hashlib
import ipaddress
import itertools
import random
import struct
from collections import defaultdict
from datetime import datetime, timedelta
from types import SimpleNamespace

START_EPOCH_SECONDS = 1_488_844_700
SYN, PSH, ACK = 2, 8, 16


def build_tcp_segment(
    src_port, dst_port, seq=0, flags=ACK, payload=b"", options=b"", ack=5
):
    header = struct.pack(
        ">HHIIBBHHH",
        src_port,
        dst_port,
        seq,
        ack,
        (5 + len(options) // 4) << 4,
        flags,
        500,
        0,
        0,
    )
    return header + options + payload


def build_udp_datagram(src_port, dst_port, payload=b""):
    return struct.pack(">HHHH", src_port, dst_port, 8 + len(payload), 0) + payload


def build_ipv4_packet(
    src, dst, protocol, body, options=b"", fragment=0x4000, total=None
):
    header_length = 20 + len(options)
    total = header_length + len(body) if total is None else total
    header_prefix = struct.pack(
        ">BBHHHBBH", 0x40 | header_length // 4, 0, total, 1, fragment, 64, protocol, 0
    )
    return (
        header_prefix
        + ipaddress.ip_address(src).packed
        + ipaddress.ip_address(dst).packed
        + options
        + body
    )


def build_ipv6_packet(src, dst, protocol, body):
    addresses = ipaddress.ip_address(src).packed + ipaddress.ip_address(dst).packed
    return struct.pack(">IHBB", 6 << 28, len(body), protocol, 64) + addresses + body


def build_ethernet_frame(body, ether_type=0x0800, tags=0):
    return (
        bytes(range(12))
        + b"\x81\x00\x00\x07" * tags
        + struct.pack(">H", ether_type)
        + body
    )


def build_pcap(records, byte_order="<", nanoseconds=False, link_type=1):
    """Serialize ``(microseconds after START_EPOCH_SECONDS, frame[, snaplen])`` records as a pcap file."""
    content = struct.pack(
        f"{byte_order}IHHiIII",
        0xA1B23C4D if nanoseconds else 0xA1B2C3D4,
        2,
        4,
        0,
        0,
        65535,
        link_type,
    )
    for micros, frame, *snaplen in records:
        captured = frame[: snaplen[0]] if snaplen else frame
        seconds, fraction = divmod(micros, 10**6)
        fraction = fraction * 1000 + 999 if nanoseconds else fraction
        content += (
            struct.pack(
                f"{byte_order}IIII",
                START_EPOCH_SECONDS + seconds,
                fraction,
                len(captured),
                len(frame),
            )
            + captured
        )
    return content


def make_edge_case_files() -> list[tuple]:
    """Build ``pcap_files`` rows with conflicting segments, sequence wraparound, truncated frames and corrupt files."""
    rng = random.Random(3)
    full_frame = build_ethernet_frame(
        build_ipv4_packet(
            "10.0.0.1",
            "10.0.0.2",
            6,
            build_tcp_segment(1, 2, 9, 0, b"abc", b"\1" * 8),
            b"\1" * 4,
        ),
        tags=1,
    )
    records = [(size, full_frame, size) for size in range(len(full_frame) + 1)]
    records += [
        (
            0,
            build_ethernet_frame(
                build_ipv4_packet(
                    "10.0.0.1",
                    "10.0.0.2",
                    6,
                    build_tcp_segment(1, 2, flags=255),
                    b"\1" * 40,
                ),
                tags=1,
            ),
        ),
        (
            0,
            build_ethernet_frame(
                build_ipv4_packet(
                    "10.0.0.1", "10.0.0.2", 17, build_udp_datagram(53, 53, b"abcd")
                ),
                tags=2,
            ),
        ),
        (
            0,
            build_ethernet_frame(
                build_ipv4_packet(
                    "10.0.0.1",
                    "10.0.0.1",
                    17,
                    build_udp_datagram(53, 53, b"abcd"),
                    fragment=0x2000,
                )
            ),
        ),
        (
            0,
            build_ethernet_frame(
                build_ipv4_packet(
                    "10.0.0.1",
                    "255.255.255.255",
                    17,
                    build_udp_datagram(53, 65535),
                    fragment=0x2010,
                )
            ),
        ),
        (
            0,
            build_ethernet_frame(
                build_ipv4_packet(
                    "10.0.0.1",
                    "10.0.0.2",
                    17,
                    build_udp_datagram(53, 65535, b"abcd"),
                    total=0,
                )
            ),
        ),
        (
            0,
            build_ethernet_frame(
                build_ipv4_packet("10.0.0.1", "10.0.0.2", 1, b"\x08" + bytes(15))
            ),
        ),
        *(
            (0, build_ethernet_frame(version_ihl + bytes(50)))
            for version_ihl in (b"\x44", b"\x65")
        ),
        *(
            (0, build_ethernet_frame(bytes(60), ether_type))
            for ether_type in (0x0806, 0x86DD, 0x88CC)
        ),
    ]
    for port in range(4000, 4024):
        initial_seq = rng.choice([0, 2**32 - 20, rng.randrange(2**32)])
        segments = [
            (initial_seq + rng.choice([0, 0, 0, 4]), SYN, b"in the SYN")
            for _ in range(port % 3)
        ]
        for _ in range(rng.choice([0, 6, 25, 25])):
            offset = rng.choice([0, 0, -1 if port % 5 == 0 else 0, *range(0, 70, 6)])
            segments.append(
                (initial_seq + 1 + offset, PSH | ACK, rng.randbytes(rng.randrange(26)))
            )
        for seq, flags, payload in segments:
            endpoints = [("10.0.0.9", port), ("10.0.0.10", 80)]
            (src, src_port), (dst, dst_port) = (
                endpoints if rng.random() < 0.9 else endpoints[::-1]
            )
            frame = (
                build_ethernet_frame(
                    build_ipv4_packet(
                        src,
                        dst,
                        6,
                        build_tcp_segment(
                            src_port, dst_port, seq % 2**32, flags, payload
                        ),
                    )
                )
                + b"pad"
            )
            records.append(
                (
                    rng.randrange(12) * 30 * 10**6 + rng.randrange(2),
                    frame,
                    rng.choice([999] * 8 + [60]),
                )
            )
    rng.shuffle(records)
    formats = itertools.product("<>", (False, True))
    contents = [
        build_pcap(records[index::4], *fmt) for index, fmt in enumerate(formats)
    ]
    contents += [
        contents[0][:-5],
        contents[1] + b"\0" * 7,
        contents[2][:30],
        build_pcap([]),
        build_pcap([])[:23],
    ]
    contents += [
        None,
        b"",
        b"not a capture file, only some text",
        build_pcap(records[:3], link_type=113),
    ]
    return [
        (n, "edge 1" if n == 4 else "core", f"ring-{n}.pcap", content)
        for n, content in enumerate(contents)
    ]


def read_records(content):
    """Return a pcap file's parse status and its complete records as ``(ts, wire_length, frame)`` tuples."""
    if not content:
        return "empty", []
    formats = [
        (byte_order, ticks_per_micro)
        for byte_order in "<>"
        for magic, ticks_per_micro in ((0xA1B2C3D4, 1), (0xA1B23C4D, 1000))
        if content.startswith(struct.pack(f"{byte_order}I", magic))
    ]
    if len(content) < 24 or not formats:
        return "not_pcap", []
    (byte_order, ticks_per_micro), remaining, records = formats[0], content[24:], []
    if content[20:24] != struct.pack(f"{byte_order}I", 1):
        return "other_link", []
    while len(remaining) >= 16:
        seconds, fraction, captured_length, wire_length = struct.unpack(
            f"{byte_order}IIII", remaining[:16]
        )
        if len(remaining) < 16 + captured_length:
            break
        ts = datetime(1970, 1, 1) + timedelta(
            seconds=seconds, microseconds=fraction // ticks_per_micro
        )
        records.append((ts, wire_length, remaining[16 : 16 + captured_length]))
        remaining = remaining[16 + captured_length :]
    return "truncated" if remaining else "ok", records


def _decode(frame, with_ipv6):
    field_names = (
        "ether_type",
        "protocol",
        "src_ip",
        "dst_ip",
        "src_port",
        "dst_port",
        "flags",
        "length",
    )
    fields = dict.fromkeys(field_names)
    frame = frame[16:] if frame[12:14] == b"\x81\x00" else frame[12:]
    if len(frame) >= 2:
        fields["ether_type"] = int.from_bytes(frame[:2], "big")
    datagram = frame[2:]
    if (
        with_ipv6
        and fields["ether_type"] == 0x86DD
        and len(datagram) >= 60
        and datagram[6] == 6
    ):
        src, dst = (
            str(ipaddress.ip_address(datagram[start : start + 16])) for start in (8, 24)
        )
        fields.update(
            _parse_transport(6, datagram[40:], int.from_bytes(datagram[4:6], "big")),
            src_ip=src,
            dst_ip=dst,
        )
    if (
        fields["ether_type"] != 0x0800
        or not datagram
        or not 0x45 <= datagram[0] <= 0x4F
    ):
        return fields
    ip_header_length = datagram[0] % 16 * 4
    if len(datagram) < ip_header_length:
        return fields
    total_length, fragment, protocol, src, dst = struct.unpack(
        ">2xH2xHxB2x4s4s", datagram[:20]
    )
    fields.update(
        protocol=protocol,
        src_ip=str(ipaddress.ip_address(src)),
        dst_ip=str(ipaddress.ip_address(dst)),
    )
    body = datagram[ip_header_length:]
    if fragment % 0x2000 == 0 and len(body) >= {6: 20, 17: 8}.get(protocol, 2**32):
        fields.update(_parse_transport(protocol, body, total_length - ip_header_length))
    return fields


def _parse_transport(protocol, body, ip_payload_length):
    header_length = body[12] // 16 * 4 if protocol == 6 else 8
    fields = dict(zip(("src_port", "dst_port", "seq"), struct.unpack(">HHI", body[:8])))
    fields["length"] = max(0, ip_payload_length - header_length)
    fields["payload"] = body[header_length:][: fields["length"]]
    if protocol == 6:
        fields["flags"] = (
            "".join(c for bit, c in enumerate("FSRP.UEW") if body[13] & 2**bit)
            or "none"
        )
        fields["ack"], fields["window"] = struct.unpack(">I2xH", body[8:16])
        fields["options"] = body[20:header_length]
    return fields


def parse_packets(files, ipv6=False) -> list[SimpleNamespace]:
    packets = [
        SimpleNamespace(
            file_id=file_id,
            record_no=n,
            sensor=sensor,
            ts=ts,
            wire_length=wire_length,
            frame=frame,
            **_decode(frame, ipv6),
        )
        for file_id, sensor, _, content in files
        for n, (ts, wire_length, frame) in enumerate(read_records(content)[1], 1)
    ]
    return sorted(
        packets, key=lambda packet: (packet.ts, packet.file_id, packet.record_no)
    )


def aggregate_flows(packets) -> list[tuple]:
    flows, active_flows = [], {}
    for p in (packet for packet in packets if packet.src_port is not None):
        key = (
            p.sensor,
            p.protocol,
            frozenset([(p.src_ip, p.src_port), (p.dst_ip, p.dst_port)]),
        )
        if key not in active_flows or p.ts - active_flows[key][-1].ts > timedelta(
            seconds=60
        ):
            active_flows[key] = []
            flows.append(active_flows[key])
        active_flows[key].append(p)
    rows = []
    for flow in flows:
        first = flow[0]
        forward_lengths = [
            p.length
            for p in flow
            if (p.src_ip, p.src_port) == (first.src_ip, first.src_port)
        ]
        total_bytes = sum(p.length for p in flow)
        duration_us = (flow[-1].ts - first.ts) // timedelta(microseconds=1)
        endpoints = first.src_ip, first.src_port, first.dst_ip, first.dst_port
        counters = (
            len(forward_lengths),
            len(flow) - len(forward_lengths),
            sum(forward_lengths),
            total_bytes - sum(forward_lengths),
        )
        bytes_per_second = total_bytes / (duration_us / 1e6) if duration_us else None
        rows.append(
            (
                first.sensor,
                first.protocol,
                *endpoints,
                first.ts,
                duration_us,
                *counters,
                bytes_per_second,
            )
        )
    return rows


def reassemble_streams(packets) -> dict[tuple, tuple[bytes, bool]]:
    """Reassemble TCP streams byte by byte and return ``(data, has_gap)`` for each direction."""
    segments_by_direction = defaultdict(list)
    for p in packets:
        if p.flags:
            segments_by_direction[
                p.sensor, p.src_ip, p.src_port, p.dst_ip, p.dst_port
            ].append(p)
    streams = {}
    for key, segments in segments_by_direction.items():
        initial_seqs, bytes_by_offset = [p.seq for p in segments if "S" in p.flags], {}
        if not initial_seqs:
            continue
        for p in (segment for segment in segments if "S" not in segment.flags):
            for offset, byte in enumerate(
                p.payload, (p.seq - initial_seqs[0] - 1) % 2**32
            ):
                bytes_by_offset.setdefault(offset, byte)
        data = bytes(
            bytes_by_offset[offset]
            for offset in itertools.takewhile(
                bytes_by_offset.__contains__, itertools.count()
            )
        )
        streams[key] = data, len(bytes_by_offset) > len(data)
    return streams


def stream_summaries(packets) -> list[tuple]:
    streams = reassemble_streams(packets).items()
    return [
        (*key, len(data), hashlib.sha256(data).hexdigest(), has_gap)
        for key, (data, has_gap) in streams
    ]
