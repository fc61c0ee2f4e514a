import zlib
from collections import Counter, defaultdict
from operator import attrgetter

import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    input_file_name,
    isnotnull,
    regexp_extract,
    when,
)

from packetloom.functions.packet_fields import FLAG_GROUPS
from packetloom.jobs.captures import export_capture_text, export_tcp_streams
from packetloom.operators.connections import (
    DIRECTION_KEYS,
    reassemble_pages,
    summarize_streams,
)
from packetloom.operators.extraction import extract_fields
from packetloom.operators.frames import PACKET_COLUMNS, audit_files, decode_packets
from packetloom.operators.packets import parse_packet_fields
from packetloom.operators.verbose import (
    assemble_packets,
    assign_packet_numbers,
    parse_headers,
)
from packetloom.queries import captures
from packetloom.session import default_settings
from packetloom.sources import pcap_records
from packetloom.sources.pcap import read_pcap, split_frames
from packetloom.sources.tables import read_table
from packetloom.sources.text import read_verbose_captures
from packetloom.streaming.pcap import PcapIngest
from tests import pcap_samples as samples
from tests.comparison import assert_same_rows
from tests.memory import measure_peak_python_bytes
from tests.pcap_samples import (
    build_ethernet_frame,
    build_ipv4_packet,
    build_pcap,
    build_tcp_segment,
    build_udp_datagram,
)
from tests.tables import frame, write_files, write_tables

to_packet_row = attrgetter(*PACKET_COLUMNS)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, spark, sample_data, tmp_path):
    if request.param == "sample":
        return str(sample_data / "sf0.01")
    request.getfixturevalue("as_at_scale")
    return write_tables(tmp_path / "tables", pcap_files=samples.make_edge_case_files())


@pytest.fixture
def files(spark, data_dir):
    return read_table(spark, data_dir, "pcap_files").collect()


def write_pcap_files(folder, files):
    return write_files(
        folder,
        {f"{sensor}/{name}": content or b"" for _, sensor, name, content in files},
    )


def test_packets_are_decoded(spark, data_dir, files):
    decoded_df = decode_packets(split_frames(read_table(spark, data_dir, "pcap_files")))
    assert_same_rows(
        decoded_df.select(*PACKET_COLUMNS),
        map(to_packet_row, samples.parse_packets(files)),
    )


def test_audit_covers_every_file(spark, data_dir, files):
    expected = []
    for file in files:
        status, records = samples.read_records(file.content)
        timestamps, wire_lengths, frames = zip(*records) if records else ((), (), ())
        captured_lengths = list(map(len, frames))
        truncated_count = sum(
            captured_len < wire_len
            for captured_len, wire_len in zip(captured_lengths, wire_lengths)
        )
        bounds = min(timestamps, default=None), max(timestamps, default=None)
        expected.append(
            (
                file.file_id,
                status,
                len(records),
                truncated_count,
                sum(captured_lengths),
                sum(wire_lengths),
                *bounds,
            )
        )
    assert_same_rows(captures.pcap_file_audit(spark, data_dir), expected)


def test_protocol_mix(spark, data_dir, files):
    wire_lengths = defaultdict(list)
    for p in samples.parse_packets(files):
        service_port = None if p.src_port is None else min(p.src_port, p.dst_port)
        wire_lengths[p.ether_type, p.protocol, service_port].append(p.wire_length)
    total_bytes = sum(map(sum, wire_lengths.values()))
    expected = [
        (*key, len(lengths), sum(lengths), sum(lengths) / total_bytes)
        for key, lengths in wire_lengths.items()
    ]
    assert_same_rows(captures.protocol_service_mix(spark, data_dir), expected)


def test_bytes_by_second_and_flag_from_pcap(spark, data_dir, files):
    lengths = defaultdict(list)
    for p in samples.parse_packets(files):
        lengths[p.ts.replace(microsecond=0), FLAG_GROUPS.get(p.flags, p.flags)] += [
            p.length
        ] * (p.length is not None)
    expected = [
        (*key, sum(values) if values else None) for key, values in lengths.items()
    ]
    assert_same_rows(captures.pcap_bytes_by_second_and_flag(spark, data_dir), expected)


def test_flows_span_files(spark, data_dir, files):
    assert_same_rows(
        captures.packets_to_flows(spark, data_dir),
        samples.aggregate_flows(samples.parse_packets(files)),
    )


def test_streams_are_reassembled(spark, data_dir, files):
    expected = samples.stream_summaries(samples.parse_packets(files))
    assert_same_rows(captures.tcp_payload_reassembly(spark, data_dir), expected)


def test_reassembly_with_pages_smaller_than_segments(spark):
    files = samples.make_edge_case_files()
    packets_df = decode_packets(
        split_frames(frame(spark, "pcap_files", files), payload=True)
    )
    pages_df = reassemble_pages(packets_df, page_bytes=7)
    streams = defaultdict(bytes)
    for page in pages_df.orderBy("page").collect():
        streams[attrgetter(*DIRECTION_KEYS)(page)] += page.data
    assert streams == {
        key: data
        for key, (data, _) in samples.reassemble_streams(
            samples.parse_packets(files)
        ).items()
    }
    assert_same_rows(
        summarize_streams(pages_df),
        samples.stream_summaries(samples.parse_packets(files)),
    )


def test_standard_rules_extract_fields_from_rendered_lines(spark, data_dir, files):
    lines_df = captures.pcap_to_capture_text(spark, data_dir)
    parsed_df = parse_packet_fields(
        extract_fields(lines_df), col("ts").cast("date"), "time"
    )
    fields = [
        "file_id",
        "record_no",
        "ts",
        "src_ip",
        "src_port",
        "dst_ip",
        "dst_port",
        "flags",
    ]
    # DNS lines report their length in parentheses.
    length = coalesce(
        "length", regexp_extract("line", r"\((\d+)\)$", 1).try_cast("long")
    )
    actual_df = parsed_df.filter(~col("line").contains(" IP6 ")).select(
        *fields, when(isnotnull("src_port"), length)
    )
    ipv6_keys = {
        tuple(row)
        for row in lines_df.filter(col("line").contains(" IP6 "))
        .select(*fields[:2])
        .collect()
    }
    assert ipv6_keys == {
        (p.file_id, p.record_no)
        for p in samples.parse_packets(files)
        if p.ether_type == 0x86DD
    }
    non_ipv6_packets = (
        p for p in samples.parse_packets(files) if p.ether_type != 0x86DD
    )
    assert_same_rows(actual_df, map(attrgetter(*fields, "length"), non_ipv6_packets))


def test_verbose_dumps_round_trip(spark, data_dir, files, tmp_path):
    frames_df = split_frames(read_table(spark, data_dir, "pcap_files"), payload=True)
    lines_df, catalogue = read_verbose_captures(
        spark, export_capture_text(frames_df, str(tmp_path), verbose=True)
    )
    parsed_df = parse_headers(
        assemble_packets(assign_packet_numbers(lines_df)), catalogue
    )
    tcp_length = when(isnotnull("flags"), col("length"))
    expected = [
        (p.protocol, p.flags, p.length if p.flags else None)
        for p in samples.parse_packets(files, ipv6=True)
    ]
    assert_same_rows(parsed_df.select("protocol", "flags", tcp_length), expected)


def test_rendered_text(spark, tmp_path):
    request = build_tcp_segment(
        40000, 80, 1, samples.PSH | samples.ACK, b"GET / HTTP/1.1\r\nHost: a\r\n"
    )
    arp = bytes.fromhex("0001080006040001 02005e0000ab 0a000001 000000000000 0a000009")
    ipv6 = bytes.fromhex(
        "6000000000081140 20010db8000000000000000000000001 fd000000000100000000000000ab0100"
    )
    frames = [
        build_ethernet_frame(build_ipv4_packet("10.0.0.1", "192.0.2.10", 6, request)),
        build_ethernet_frame(arp, 0x0806),
        build_ethernet_frame(ipv6, 0x86DD),
    ]
    data_dir = write_tables(
        tmp_path,
        pcap_files=[
            (1, "core", "a.pcap", build_pcap([(200, data) for data in frames]))
        ],
    )
    rows = captures.pcap_to_capture_text(spark, data_dir).orderBy("record_no").collect()
    summary = "10.0.0.1.40000 > 192.0.2.10.80: Flags [P.], seq 1:26, ack 5, win 500, length 25: HTTP: GET / HTTP/1.1"
    assert [row.line for row in rows] == [
        f"23:58:20.000200 IP {summary}",
        "23:58:20.000200 ARP, Request who-has 10.0.0.9 tell 10.0.0.1, length 28",
        "23:58:20.000200 IP6 2001:db8::1 > fd00:0:1::ab:100: ip-proto-17 8",
    ]
    assert rows[0].verbose_text.split("\n") == [
        "23:58:20.000200 IP (tos 0x0, ttl 64, id 1, offset 0, flags [DF], proto TCP (6), length 65)",
        f"    {summary}",
        "\tGET / HTTP/1.1",
        "\tHost: a",
    ]


def make_small_packet_pcap(record_count):
    content = build_pcap(
        [
            (
                0,
                build_ethernet_frame(
                    build_ipv4_packet(
                        "10.0.0.1", "10.0.0.2", 17, build_udp_datagram(1, 2, bytes(100))
                    )
                ),
            )
        ]
    )
    return (
        content[: pcap_records.FILE_HEADER]
        + content[pcap_records.FILE_HEADER :] * record_count
    )


@pytest.mark.parametrize(("file_count", "records_each"), [(1, 200_000), (2000, 100)])
def test_split_records_has_low_memory_overhead(file_count, records_each):
    chunk = {
        "big_endian": False,
        "skip": pcap_records.FILE_HEADER,
        "content": make_small_packet_pcap(records_each),
    }
    batch = pa.RecordBatch.from_pylist(
        [{"origin": {"n": n}, "records_before": n, **chunk} for n in range(file_count)]
    )
    records = pa.Table.from_batches(pcap_records.split_records([batch], None))
    assert records["record_no"].to_pylist() == [
        n + 1 + i for n in range(file_count) for i in range(records_each)
    ]
    assert (
        measure_peak_python_bytes(pcap_records.split_records([batch], None))
        < batch.nbytes / 4
    )


def test_trace_splits_does_not_materialize_all_records():
    content = make_small_packet_pcap(200_000)
    splits = pa.RecordBatch.from_pylist([{"start": 0, "content": content + b"cut"}])
    (trace,) = pa.Table.from_batches(pcap_records.trace_splits([splits])).to_pylist()
    assert (trace["records"], trace["tail"]) == (200_000, b"cut")
    assert (
        measure_peak_python_bytes(pcap_records.trace_splits([splits]))
        < len(content) / 20
    )


def test_record_numbers_and_bytes_are_preserved_for_any_length(spark, tmp_path):
    sizes = [700_000, 0, 60, 2_500_000, 60, 900_000, 0]
    records = [(n, bytes([n]) * size) for n, size in enumerate(sizes)]
    contents = [
        build_pcap(records),
        None,
        build_pcap([]),
        build_pcap(records, ">")[:-20],
        build_pcap(records)[:30],
        build_pcap(records[1:3]),
    ]
    data_dir = write_tables(
        tmp_path,
        pcap_files=[(n, "core", "a.pcap", data) for n, data in enumerate(contents)],
    )
    frames_df = split_frames(read_table(spark, data_dir, "pcap_files"), payload=True)
    expected = []
    for file_id, content in enumerate(contents):
        numbered_records = enumerate(samples.read_records(content)[1], 1)
        expected += [
            (file_id, n, ts, zlib.crc32(data)) for n, (ts, _, data) in numbered_records
        ] or [(file_id, None, None, None)]
    assert_same_rows(
        frames_df.select("file_id", "record_no", "ts", crc32("frame")), expected
    )


def test_range_reads_ignore_record_headers_embedded_in_payloads(spark, tmp_path):
    """A capture of a pcap file transfer has record headers in its payloads that are not record boundaries."""
    small_frame = build_ethernet_frame(
        build_ipv4_packet("10.0.0.1", "10.0.0.2", 17, build_udp_datagram(1, 2))
    )
    frame_with_pcap = build_ethernet_frame(
        build_ipv4_packet(
            "10.0.0.3",
            "10.0.0.4",
            17,
            build_udp_datagram(3, 4, build_pcap([(0, small_frame)] * 80)),
        )
    )
    nested_pcap = build_pcap(
        [(n, frame_with_pcap if n % 20 == 5 else small_frame) for n in range(50)]
    )
    corrupt_pcap = nested_pcap[:32] + b"\xff" * 4 + nested_pcap[36:]
    files = [
        *samples.make_edge_case_files(),
        (20, "core", "ring-20.pcap", nested_pcap),
        (21, "core", "ring-21.pcap", corrupt_pcap),
    ]
    files.append((22, "core", "ring-22.pcap", b"large, but no capture " * 200))
    frames_df = read_pcap(
        spark, write_pcap_files(tmp_path, files), range_bytes=2000
    ).cache()
    assert_same_rows(
        decode_packets(frames_df).select(*PACKET_COLUMNS),
        map(to_packet_row, samples.parse_packets(files)),
    )
    statuses = [
        (file_id, samples.read_records(content)[0]) for file_id, _, _, content in files
    ]
    assert_same_rows(audit_files(frames_df).select("file_id", "status"), statuses)


@pytest.mark.parametrize("cut", [0, 1])
def test_range_reads_use_session_filesystem_config(spark, tmp_path, cut):
    """The mount exists only in the session config. The pcap has records longer than a split and a trailing newline."""
    payloads = [b"\n" * 40, b"line\n" * 150, b"x" * 900, b"\r\n\xff\n"] * 3
    records = [
        (
            n,
            build_ethernet_frame(
                build_ipv4_packet(
                    "10.0.0.1", "10.0.0.2", 17, build_udp_datagram(1, 2, data)
                )
            ),
        )
        for n, data in enumerate(payloads)
    ]
    files = [(1, "core [a]", "ring-1.pcap", build_pcap(records, ">")[: -cut or None])]
    files += [
        (2, "core", "ring-2.pcap", b"\xef\xbb\xbf" + build_pcap(records)),
        (3, "core", "ring-3.gz", bytes(900)),
    ]
    mount_conf = {
        f"fs.viewfs.mounttable.store{cut}.link./captures": f"file://{write_pcap_files(tmp_path, files)}"
    }
    with default_settings(spark, mount_conf):
        frames_df = read_pcap(
            spark, f"viewfs://store{cut}/captures", payload=True, range_bytes=300
        ).cache()
        actual_df = decode_packets(frames_df).select("record_no", "payload")
        assert_same_rows(actual_df, enumerate(payloads[: len(payloads) - cut], 1))
        statuses = [(1, "truncated" if cut else "ok"), (2, "not_pcap"), (3, "not_pcap")]
        assert_same_rows(audit_files(frames_df).select("file_id", "status"), statuses)


def test_long_tcp_stream_is_written_by_multiple_tasks(spark, tmp_path, as_at_scale):
    segments = [
        build_tcp_segment(1, 2, 0, samples.SYN),
        *(
            build_tcp_segment(1, 2, 1 + 1000 * n, payload=bytes([n]) * 1000)
            for n in range(250)
        ),
    ]
    content = build_pcap(
        [
            (
                n,
                build_ethernet_frame(
                    build_ipv4_packet("10.0.0.1", "10.0.0.2", 6, segment)
                ),
            )
            for n, segment in enumerate(segments)
        ]
    )
    files = [(1, "core", "a.pcap", content)]
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        summary_df = export_tcp_streams(
            split_frames(frame(spark, "pcap_files", files), payload=True), str(tmp_path)
        )
        assert_same_rows(
            summary_df, samples.stream_summaries(samples.parse_packets(files))
        )
    assert (
        spark.read.parquet(f"{tmp_path}/streams")
        .select(input_file_name())
        .distinct()
        .count()
        > 2
    )


def test_ingest_loads_each_file_once_and_reports_problem_files(spark, tmp_path):
    files = samples.make_edge_case_files()
    table_path = tmp_path / "table"
    for new_files in (files[:2], files[2:], []):
        job = PcapIngest(spark, str(table_path), range_bytes=len(files[0][3]))
        ingested_df = job.load(write_pcap_files(tmp_path / "captures", new_files))
    assert_same_rows(
        ingested_df.select(*PACKET_COLUMNS),
        map(to_packet_row, samples.parse_packets(files)),
    )
    status_counts = Counter(row.status for row in job.problem_files().collect())
    assert status_counts == {"truncated": 3, "not_pcap": 2, "empty": 2, "other_link": 1}
    assert {path.name for path in (table_path / "packets").iterdir()} == {
        "packet_date=2017-03-06",
        "packet_date=2017-03-07",
    }
