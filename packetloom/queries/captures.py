"""Reports over verbose captures (``verbose_lines``) and binary captures (``pcap_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from packetloom.functions.packet_fields import flag_group
from packetloom.jobs.captures import (
    export_flow_report,
    export_tcp_streams,
    ingest_verbose_captures,
)
from packetloom.jobs.extracts import extract_host
from packetloom.operators import dashboard, exchanges, frames
from packetloom.operators.dns import extract_dns_messages
from packetloom.operators.rendering import render_packets
from packetloom.operators.segments import tcp_segments
from packetloom.operators.verbose import (
    assemble_packets,
    assign_packet_numbers,
    parse_headers,
)
from packetloom.queries.common_sql import VERBOSE
from packetloom.sources.pcap import split_frames
from packetloom.sources.tables import read_table, stream_table
from packetloom.storage.scratch import scratch_folder
from packetloom.streaming.verbose import VerboseAssemblyStream

EXTRACTED_HOST = "192.0.2.10"


def _read_assembled_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    return assemble_packets(
        assign_packet_numbers(read_table(spark, data_dir, "verbose_lines"))
    )


def _read_frames(
    spark: SparkSession, data_dir: str, payload: bool = False
) -> DataFrame:
    return split_frames(
        read_table(spark, data_dir, "pcap_files").drop("file_name"), payload
    )


def verbose_packet_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble verbose captures into one record per packet, with separate header and payload columns."""
    return _read_assembled_packets(spark, data_dir).select(
        "capture_id", "packet_no", "line_count", "header", "payload"
    )


VERBOSE_PACKET_ASSEMBLY_SQL = f"""
WITH {VERBOSE}
SELECT capture_id, packet_no, line_count, header, payload FROM assembled"""


def stream_verbose_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a stream of verbose lines into packets."""
    job = VerboseAssemblyStream(spark, scratch_folder(spark, "verbose-stream"))
    return job.drain(stream_table(spark, data_dir, "verbose_lines"))


STREAM_VERBOSE_ASSEMBLY_SQL = f"""
WITH {VERBOSE}
SELECT capture_id, first_line_no, last_line_no, header, payload_lines FROM assembled"""


def verbose_capture_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest packets from the verbose captures with protocol number, IP length and payload length."""
    lines, captures = (
        read_table(spark, data_dir, name) for name in ("verbose_lines", "captures")
    )
    return ingest_verbose_captures(
        lines, captures, scratch_folder(spark, "verbose-packets")
    ).drop("payload")


VERBOSE_CAPTURE_INGEST_SQL = (
    f"WITH {VERBOSE} SELECT * EXCLUDE (payload) FROM verbose_packets"
)


def http_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HTTP requests in the verbose captures with host, response status and latency."""
    return exchanges.http_exchanges(
        parse_headers(
            _read_assembled_packets(spark, data_dir),
            read_table(spark, data_dir, "captures"),
        )
    )


HTTP_EXCHANGES_SQL = rf"""
WITH {VERBOSE},
http AS (
    SELECT *, split_part(payload, chr(10), 1) AS first_line,
           regexp_extract(first_line, '^([A-Z]+) (\S+) HTTP/1\.[01]$', ['method', 'target']) AS request,
           TRY_CAST(regexp_extract(first_line, '^HTTP/1\.[01] (\d{{3}})', 1) AS INTEGER) AS status,
           string_split(split_part(payload, chr(10) || chr(10), 1), chr(10)) AS head
    FROM verbose_packets WHERE source IS NOT NULL AND destination IS NOT NULL),
requests AS (
    SELECT *, lead(packet_no) OVER (PARTITION BY capture_id, source, destination ORDER BY packet_no) AS next_request
    FROM http WHERE request.method <> '')
SELECT q.capture_id, q.packet_no, q.request.method AS method, q.request.target AS target,
       lower(trim([text[6:] FOR text IN q.head IF text ILIKE 'host:%'][1], ' ')) AS host,
       r.status, epoch_us(r.ts) - epoch_us(q.ts) AS latency_us
FROM requests AS q LEFT JOIN http AS r
    ON (r.capture_id, r.source, r.destination) = (q.capture_id, q.destination, q.source) AND r.status IS NOT NULL
    AND r.packet_no > q.packet_no AND coalesce(r.packet_no < q.next_request, true)
QUALIFY row_number() OVER (PARTITION BY q.capture_id, q.packet_no ORDER BY r.packet_no) = 1"""


def pcap_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the status and contents of each binary capture file."""
    return frames.audit_files(_read_frames(spark, data_dir))


def pcap_to_capture_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each binary packet as both single-line and verbose capture text."""
    rendered = render_packets(
        frames.decode_packets(_read_frames(spark, data_dir, payload=True))
    )
    return rendered.select(
        "file_id", "record_no", "sensor", "ts", "line", "verbose_text"
    )


def pcap_tcp_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode TCP headers from the binary captures, including IPv6, with relative sequence numbers and options."""
    return tcp_segments(
        frames.decode_packets(_read_frames(spark, data_dir, payload=True))
    )


def pcap_dns_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract DNS queries and responses from the binary captures, with their answers and a one-line summary."""
    return extract_dns_messages(
        frames.decode_packets(_read_frames(spark, data_dir, payload=True))
    )


def pcap_host_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the web server's packets to one capture file per sensor and hour, and return the file metadata."""
    folder = scratch_folder(spark, "host-extract")
    return extract_host(
        _read_frames(spark, data_dir, payload=True), EXTRACTED_HOST, folder
    ).drop("name")


def pcap_bytes_by_second_and_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bytes per second and flag group (the dashboard's main chart) directly from the binary captures."""
    packets = frames.decode_packets(_read_frames(spark, data_dir))
    return dashboard.bytes_by_second_and_flag(
        packets.withColumn("flag_group", flag_group("flags"))
    )


def protocol_service_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate captured traffic by protocol and service port."""
    return frames.protocol_service_mix(
        frames.decode_packets(_read_frames(spark, data_dir))
    )


def packets_to_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a flow-level traffic report of the binary captures as CSV."""
    return export_flow_report(
        _read_frames(spark, data_dir), scratch_folder(spark, "flow-report")
    )


def tcp_payload_reassembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble and export the payload of each TCP connection, and return its size and hash."""
    return export_tcp_streams(
        _read_frames(spark, data_dir, payload=True),
        scratch_folder(spark, "tcp-streams"),
    )
