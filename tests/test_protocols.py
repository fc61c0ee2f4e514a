"""Test TCP option, DNS and HTTP decoding in binary captures. All packets, including malformed ones, are synthetic."""

import hashlib
import ipaddress
import itertools
import random
import struct

import pytest
from pyspark.sql.functions import lit

from packetloom.jobs.extracts import extract_host
from packetloom.operators.extraction import extract_fields
from packetloom.operators.rules import valid_rule_sets
from packetloom.queries import captures
from packetloom.sources.pcap import split_frames
from packetloom.sources.tables import read_table
from tests import pcap_samples as samples
from tests.comparison import assert_same_rows
from tests.pcap_samples import (
    ACK,
    PSH,
    SYN,
    build_ethernet_frame,
    build_ipv4_packet,
    build_ipv6_packet,
    build_pcap,
    build_tcp_segment,
    build_udp_datagram,
)
from tests.tables import frame, write_tables

CLIENT, SERVER = "10.0.0.1", "192.0.2.10"
SYN_OPTIONS = bytes.fromhex("020405b4 0402 080affffffff00000000 01 030307")
DNS_QUESTION = b"\3www\4Kelo\4test\0\0\1\0\1"
IPV6_ADDRESSES = [
    "::",
    "::1",
    "1::",
    "1:0:0:2:0:0:0:3",
    "1:0:0:2:0:0:3:4",
    "1:0:2:3:4:5:6:70",
    "100:0:0:a0b::",
]


def build_dns_message(flags, question=DNS_QUESTION, answers=(), questions=1):
    return (
        struct.pack(">6H", 77, flags, questions, len(answers), 2, 0)
        + question
        + b"".join(answers)
    )


def build_dns_answer(record_type, rdata, name=b"\xc0\x0c"):
    return name + struct.pack(">HHIH", record_type, 1, 60, len(rdata)) + rdata


def over_udp(message, port=53):
    return build_ethernet_frame(
        build_ipv4_packet(CLIENT, SERVER, 17, build_udp_datagram(4000, port, message))
    )


def build_tcp_frame(*args, **kwargs):
    return build_ethernet_frame(
        build_ipv4_packet(
            CLIENT, SERVER, 6, build_tcp_segment(4000, 80, *args, **kwargs)
        )
    )


def make_edge_case_frames():
    rng = random.Random(1)
    answers = [
        build_dns_answer(1, bytes([198, 18, 0, 9])),
        build_dns_answer(5, b"\1a\xc0\x10"),
        build_dns_answer(1, b"odd", b"\1b\xc0\x3b"),
    ]
    answers += [
        build_dns_answer(28, ipaddress.ip_address(address).packed)
        for address in IPV6_ADDRESSES
    ]
    response = build_dns_message(0x8180, answers=answers)
    messages = [response[:size] for size in range(0, len(response), 3)]
    messages += [
        response,
        build_dns_message(0x0100),
        build_dns_message(0x8183),
        build_dns_message(0, questions=2),
    ]
    messages += [
        build_dns_message(0, name + b"\0\x0f\0\1")
        for name in (b"\0", b"\3a \xff\0", b"\xc0\x0c", b"\1a\xc0\x0c", b"\x40")
    ]
    messages += [
        build_dns_message(0, (b"\x3e" + b"a" * 62) * 4 + last_label + b"\0\0\1\0\1")
        for last_label in (b"\1b", b"\2bb")
    ]
    messages += [
        build_dns_message(0x8000, answers=[build_dns_answer(1, bytes(4), name)])
        for name in (b"\xc0\x20", b"\xc0\x0d", b"\0")
    ]
    frames = [*map(over_udp, messages), over_udp(response, 54)]

    option_choices = [
        SYN_OPTIONS,
        b"\0",
        b"\1",
        b"\2\3x",
        b"\5\x0a" + bytes(8),
        b"\x63\2",
        b"\3\1",
        b"\4\x28",
    ]
    for _ in range(150):
        options = (b"".join(rng.choices(option_choices, k=3)) + b"\1" * 40)[
            : 4 * rng.randrange(11)
        ]
        seq, ack = (rng.choice([0, 1, 2**32 - 2, 1000]) for _ in range(2))
        flags = rng.choice([SYN, SYN | ACK, ACK, ACK, PSH | ACK, 4])
        ports = rng.sample([1, 2], 2)
        segment = build_tcp_segment(
            *ports, seq, flags, b"x" * rng.choice([0, 5]), options, ack
        )
        address = rng.choice(IPV6_ADDRESSES)
        frames += [
            build_ethernet_frame(build_ipv4_packet(CLIENT, CLIENT, 6, segment)),
            build_ethernet_frame(
                build_ipv6_packet(address, address, 6, segment), 0x86DD
            ),
        ]
    return frames


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, spark, sample_data, tmp_path):
    if request.param == "sample":
        return str(sample_data / "sf0.01")
    request.getfixturevalue("as_at_scale")
    records = [
        (10**6 * n, data, 9999 if n % 7 else 60 + n % 30)
        for n, data in enumerate(make_edge_case_frames())
    ]
    files = [
        (90 + n, sensor, "a", build_pcap(records[n:], ">"))
        for n, sensor in enumerate(["", "a/b +", "a/b +"])
    ]
    return write_tables(
        tmp_path / "tables", pcap_files=samples.make_edge_case_files() + files
    )


def read_reference_packets(spark, data_dir, **options):
    return samples.parse_packets(
        read_table(spark, data_dir, "pcap_files").collect(), **options
    )


def reference_parse_tcp_options(data):
    option_formats = {
        (2, 4): ("mss {}", ">H"),
        (3, 3): ("wscale {}", "B"),
        (4, 2): ("sackOK", ""),
    }
    option_formats[8, 10] = "TS val {} ecr {}", ">II"
    while data:
        if data[0] < 2:
            yield ["eol", "nop"][data[0]]
            data = data[1:] if data[0] else b""
        elif len(data) > 1 and 2 <= data[1] <= len(data):
            template, struct_format = option_formats.get(
                (data[0], data[1]), (f"unknown-{data[0]}", "")
            )
            yield template.format(*struct.unpack_from(struct_format, data, 2))
            data = data[data[1] :]
        else:
            return


def test_tcp_segments_match_sequential_reference(spark, data_dir):
    base_seqs, expected = {}, []
    for p in sorted(
        read_reference_packets(spark, data_dir, ipv6=True),
        key=lambda p: (p.file_id, p.record_no),
    ):
        if not p.flags:
            continue
        source = f"{p.src_ip}.{p.src_port}"
        destination = f"{p.dst_ip}.{p.dst_port}"
        key = (p.file_id, frozenset([source, destination]))
        seq = p.seq
        ack = p.ack if "." in p.flags else None
        if ack is not None and ("S" in p.flags or key not in base_seqs):
            base_seqs[key] = {source: seq, destination: ack - 1}
        elif ack is not None:
            seq = (seq - base_seqs[key][source]) % 2**32
            ack = (ack - base_seqs[key][destination]) % 2**32
        tcp_fields = seq, (seq + p.length) % 2**32 if p.length else None, ack, p.window
        options = ",".join(reference_parse_tcp_options(p.options)) or None
        expected.append(
            (
                p.file_id,
                p.record_no,
                source,
                destination,
                p.flags,
                *tcp_fields,
                options,
                p.length,
            )
        )
    assert_same_rows(captures.pcap_tcp_segments(spark, data_dir), expected)


def reference_parse_dns_name(data, offset, remaining_bytes=255):
    """Return the labels of a DNS name and its end offset. Raise if the name is malformed."""
    if remaining_bytes <= 0 or 64 <= data[offset] < 192:
        raise ValueError
    if data[offset] >= 192:
        if (pointer := struct.unpack_from(">H", data, offset)[0] - 0xC000) >= offset:
            raise ValueError
        return reference_parse_dns_name(data, pointer, remaining_bytes)[0], offset + 2
    if not data[offset]:
        return [], offset + 1
    suffix_labels, end = reference_parse_dns_name(
        data, offset + 1 + data[offset], remaining_bytes - 1 - data[offset]
    )
    return [
        "".join(
            chr(byte) if 33 <= byte <= 126 else "?"
            for byte in data[offset + 1 : offset + 1 + data[offset]]
        ),
        *suffix_labels,
    ], end


def reference_parse_dns(data, length):
    def get_type_name(type_code):
        return {1: "A", 28: "AAAA"}.get(type_code, f"Type{type_code}")

    query_id, flags, question_count, *record_counts = struct.unpack_from(">6H", data)
    if question_count != 1:
        raise ValueError
    (labels, offset), answers = reference_parse_dns_name(data, 12), []
    query_type = struct.unpack_from(">HH", data, offset)[0]
    offset = offset + 4
    for _ in range(record_counts[0]):
        offset = reference_parse_dns_name(data, offset)[1] + 10
        record_type, rdlength = struct.unpack_from(">H6xH", data, offset - 10)
        (rdata,), offset = (
            struct.unpack_from(f"{rdlength}s", data, offset),
            offset + rdlength,
        )
        is_address = (record_type, rdlength) in ((1, 4), (28, 16))
        answers.append(
            get_type_name(record_type)
            + (f" {ipaddress.ip_address(rdata)}" if is_address else "")
        )
    parts = [
        f"{query_id}{'+' * (flags >> 8 & 1)}",
        f"{get_type_name(query_type)}?",
        ".".join(labels) + ".",
    ]
    if flags >> 15:
        parts = [
            str(query_id),
            "NXDomain" * (flags & 15 == 3),
            "/".join(map(str, record_counts)),
            ", ".join(answers),
        ]
    return ".".join(labels), answers, " ".join([*filter(None, parts), f"({length})"])


def test_dns_messages_match_reference_decoder(spark, data_dir):
    expected = []
    for p in read_reference_packets(spark, data_dir):
        if p.protocol == 17 and 53 in (p.src_port, p.dst_port):
            try:
                expected.append(
                    (
                        p.file_id,
                        p.record_no,
                        p.ts,
                        p.src_ip,
                        p.dst_ip,
                        *reference_parse_dns(p.payload, p.length),
                    )
                )
            except (ValueError, IndexError, struct.error):
                continue
    assert len(expected) > 10
    assert_same_rows(captures.pcap_dns_messages(spark, data_dir), expected)


def test_user_defined_rules_extract_values_from_rendered_text(
    spark, sample_data, tmp_path
):
    response = b"HTTP/1.1 404 Not Found\r\nContent-Encoding: gzip\r\n\r\n\x1f\x8b\x08ab"
    frames = [
        over_udp(build_dns_message(0x0100)),
        over_udp(
            build_dns_message(
                0x8180, answers=[build_dns_answer(1, bytes([198, 18, 0, 9]))]
            )
        ),
    ]
    frames += [
        build_tcp_frame(7, SYN, options=SYN_OPTIONS),
        build_tcp_frame(8, ACK, "POST /a?b HTTP/1.1\r\n\r\ngröße".encode()),
    ]
    frames.append(build_tcp_frame(2**32 - 1, ACK, response))
    data_dir = write_tables(
        tmp_path,
        pcap_files=[(1, "core", "a.pcap", build_pcap([(0, data) for data in frames]))],
    )
    rule_sets = valid_rule_sets(
        read_table(spark, str(sample_data / "sf0.001"), "extraction_rules")
    )
    rules = [
        rule for name in ("names", "web", "tcp_detail") for rule in rule_sets[name]
    ]
    rows = (
        extract_fields(captures.pcap_to_capture_text(spark, data_dir), rules)
        .orderBy("record_no")
        .collect()
    )
    assert [
        {rule.name: row[rule.name] for rule in rules if row[rule.name]} for row in rows
    ] == [
        {"query_name": "www.Kelo.test"},
        {"answer": "198.18.0.9"},
        {"seq_start": "7", "window": "500", "mss": "1460"},
        {"seq_start": "8", "ack": "5", "window": "500", "method": "POST", "path": "a"},
        {"seq_start": "4294967295", "ack": "5", "window": "500", "status": "404"},
    ]
    assert f"seq 4294967295:{len(response) - 1}," in rows[4].line
    assert rows[3].verbose_text.endswith("\n\t\n\tgröße")
    assert rows[4].verbose_text.endswith(
        "\n\tHTTP/1.1 404 Not Found\n\tContent-Encoding: gzip\n\t\n\t...ab"
    )


def test_host_extracts_contain_exactly_the_matching_packets(spark, data_dir, tmp_path):
    frames_df = split_frames(read_table(spark, data_dir, "pcap_files"), payload=True)
    extract_host(frames_df, CLIENT, str(tmp_path))
    manifest = sorted(extract_host(frames_df, SERVER, str(tmp_path)).collect())

    def get_file_key(packet):
        return packet.sensor, packet.ts.replace(minute=0, second=0, microsecond=0)

    host_packets = sorted(
        (
            p
            for p in read_reference_packets(spark, data_dir)
            if SERVER in (p.src_ip, p.dst_ip)
        ),
        key=get_file_key,
    )
    expected_files = [
        (key, list(packets))
        for key, packets in itertools.groupby(host_packets, get_file_key)
    ]
    assert (
        len(manifest)
        == len(expected_files)
        == len(list(tmp_path.glob("extracts/*/*.pcap")))
        > 1
    )
    for row, (key, packets) in zip(manifest, expected_files):
        content = (tmp_path / "extracts" / row.name).read_bytes()
        digest = hashlib.sha256()
        assert samples.read_records(content) == (
            "ok",
            [(p.ts, p.wire_length, p.frame) for p in packets],
        )
        digest.update(b"".join(p.frame for p in packets))
        assert row[:-1] == (
            *key,
            len(packets),
            packets[0].ts,
            packets[-1].ts,
            len(content),
            digest.hexdigest(),
        )


def test_high_volume_host_is_extracted_in_small_batches(spark, tmp_path):
    packet = build_ethernet_frame(
        build_ipv4_packet(CLIENT, SERVER, 17, build_udp_datagram(1, 2, bytes(50_000)))
    )
    content = build_pcap([(n, packet) for n in range(20)])
    file_count = 24
    columns = {"sensor": lit("core"), "content": lit(content)}
    files_df = (
        spark.range(file_count, numPartitions=1).toDF("file_id").withColumns(columns)
    )
    batch_count = spark.sparkContext.accumulator(0)
    original_conf = spark.conf.getAll

    def count_batches(batches):
        for batch in batches:
            batch_count.add(1)
            yield batch

    frames_df = split_frames(
        files_df.mapInArrow(count_batches, files_df.schema), payload=True
    )
    (manifest_row,) = extract_host(frames_df, SERVER, str(tmp_path)).collect()
    assert (manifest_row.records, manifest_row.frames_sha256) == (
        480,
        hashlib.sha256(packet * 480).hexdigest(),
    )
    assert batch_count.value >= file_count / 6
    assert spark.conf.getAll == original_conf


def test_host_without_packets_produces_no_extract(spark, tmp_path):
    frames_df = split_frames(
        frame(spark, "pcap_files", samples.make_edge_case_files()), payload=True
    )
    assert extract_host(frames_df, SERVER, str(tmp_path)).collect() == []
    assert spark.read.parquet(f"{tmp_path}/unreadable_files").count() == 5
