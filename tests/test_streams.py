"""Streaming results match batch results regardless of arrival order, batch boundaries, restarts and replays."""

import json
import random
import time
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from packetloom.models import flow_models
from packetloom.models.common import save_model
from packetloom.operators.rules import InvalidRules, Rule, save_rules
from packetloom.queries import captures, streams, telemetry
from packetloom.sources.broker import FolderBroker, encode_messages
from packetloom.sources.tables import read_table, stream_table
from packetloom.sources.text import read_capture_text
from packetloom.streaming.alerts import FloodAlertStream, UnansweredSynStream
from packetloom.streaming.enrichment import EnrichmentStream
from packetloom.streaming.job import BatchwiseJob, stop_gracefully
from packetloom.streaming.packets import PacketJsonStream, PacketTableStream
from packetloom.streaming.scoring import FlowScoringStream
from packetloom.streaming.telemetry import (
    CpuReportStream,
    SensorStatusStream,
    UptimeStream,
)
from packetloom.streaming.topics import TopicConsumer
from packetloom.streaming.traffic import (
    BytesBySecondStream,
    ConversationStream,
    TopEndpointsStream,
)
from packetloom.streaming.verbose import VerboseAssemblyStream
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.odd_tables import make_edge_case_tables
from tests.tables import frame, write_files, write_tables

NOON = datetime(2017, 3, 7, 12)
SYN_LINE = "12:00:00.000100 IP 10.0.0.1.40000 > 192.0.2.10.80: Flags [S], seq 10, win 500, length 0"
DNS_LINE = "12:00:01.100000 IP 10.0.0.1.40001 > 10.200.0.53.53: 77+ A? host.test. (27)"

STREAM_CASES = [
    (PacketTableStream, ["packet_lines"], streams.PACKET_TABLE_INGEST_SQL),
    (BytesBySecondStream, ["packet_lines"], streams.STREAM_BYTES_BY_SECOND_SQL),
    (TopEndpointsStream, ["packet_lines"], streams.STREAM_TOP_ENDPOINTS_SQL),
    (FloodAlertStream, ["packet_lines"], streams.STREAM_FLOOD_ALERTS_SQL),
    (ConversationStream, ["packet_lines"], streams.STREAM_CONVERSATIONS_SQL),
    (UnansweredSynStream, ["packet_lines"], streams.STREAM_UNANSWERED_SYNS_SQL),
    (VerboseAssemblyStream, ["verbose_lines"], captures.STREAM_VERBOSE_ASSEMBLY_SQL),
    (CpuReportStream, ["cpu_reports"], telemetry.CPU_REPORT_STREAM_SQL),
    (UptimeStream, ["heartbeats"], telemetry.HEARTBEAT_UPTIME_STREAM_SQL),
    (
        SensorStatusStream,
        ["heartbeats", "cpu_reports"],
        telemetry.STREAM_SENSOR_STATUS_SQL,
    ),
]


def inject_failure_before_each_commit(monkeypatch):
    """Fail once a batch is fully written but not yet committed, so that the next run replays it."""

    def failing_writer(job, *inputs):
        def process_then_fail(batch_df, batch_id):
            job.process(batch_df, batch_id)
            raise OSError("lost before the commit")

        return (
            job.prepare(*inputs)
            .writeStream.outputMode(job.output_mode)
            .foreachBatch(process_then_fail)
        )

    monkeypatch.setattr(BatchwiseJob, "writer", failing_writer)


def read_json_records(folder: Path) -> list[dict]:
    return [
        json.loads(line)
        for file in sorted(folder.glob("batch_no=*/part-*"))
        for line in file.open()
    ]


@pytest.mark.parametrize(
    "job, tables, sql",
    [pytest.param(*case, id=case[0].__name__) for case in STREAM_CASES],
)
def test_out_of_order_input_matches_batch_result_after_failure(
    spark, tmp_path, monkeypatch, job, tables, sql
):
    shuffled_rows = {
        name: random.Random(1).sample(rows, len(rows))
        for name, rows in make_edge_case_tables().items()
        if name in tables
    }

    def run_stream(chunk_index: int):
        data_dir = write_tables(
            tmp_path / "in",
            **{name: shuffled_rows[name][chunk_index::3] for name in tables},
        )
        inputs = (
            stream_table(spark, data_dir, name, files_per_batch=1) for name in tables
        )
        return job(spark, str(tmp_path / "out")).drain(*inputs)

    run_stream(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost before the commit"
    ):
        inject_failure_before_each_commit(patch)
        run_stream(1)
    assert_matches_sql(run_stream(2), sql, str(tmp_path / "in"))


@pytest.mark.parametrize(
    "job, table, order, sql",
    [
        (
            VerboseAssemblyStream,
            "verbose_lines",
            1,
            captures.STREAM_VERBOSE_ASSEMBLY_SQL,
        ),
        (ConversationStream, "packet_lines", 2, streams.STREAM_CONVERSATIONS_SQL),
        (UnansweredSynStream, "packet_lines", 2, streams.STREAM_UNANSWERED_SYNS_SQL),
    ],
    ids=["verbose", "conversations", "unanswered"],
)
def test_in_order_micro_batches_match_batch_result(
    spark, tmp_path, job, table, order, sql
):
    sorted_rows = sorted(make_edge_case_tables()[table], key=lambda row: row[order])
    stream = job(spark, str(tmp_path / "out"))
    batch_size = len(sorted_rows) // 4 + 1
    for start in range(0, len(sorted_rows), batch_size):
        data_dir = write_tables(
            tmp_path / "in", **{table: sorted_rows[start : start + batch_size]}
        )
        stream.drain(stream_table(spark, data_dir, table))
    assert_matches_sql(stream.result(), sql, data_dir)


def test_json_stream_runs_until_stopped_and_resumes(spark, tmp_path):
    displayed = []
    batch_counts = []
    output_dir = tmp_path / "out"
    capture_dir = write_files(tmp_path / "dumps", {"core/1.txt": f"{SYN_LINE}\n" * 12})
    job = PacketJsonStream(
        spark,
        str(output_dir),
        display=displayed.append,
        also=[lambda df, _: batch_counts.append(df.count())],
    )
    query = job.start(read_capture_text(spark, capture_dir, streaming=True))
    query.processAllAvailable()
    write_files(tmp_path / "dumps", {"core/2.txt": ""})
    query.processAllAvailable()
    stop_gracefully(query)
    assert [len(text.splitlines()) for text in displayed] == [11] and batch_counts == [
        12
    ]
    assert [path.name for path in (output_dir / "records").iterdir()] == ["batch_no=0"]

    write_files(tmp_path / "dumps", {"core/3.txt": DNS_LINE})
    PacketJsonStream(spark, str(output_dir), display=displayed.append).drain(
        read_capture_text(spark, capture_dir, streaming=True)
    )
    records = read_json_records(output_dir / "records")
    assert len(records) == 13 and records[0]["errors"] == []
    assert records[-1] == {
        "time": "12:00:01.100000",
        "source": "10.0.0.1.40001",
        "destination": "10.200.0.53.53",
        "flags": None,
        "length": None,
        "errors": [{"flags": "no match"}, {"length": "no match"}],
    }


def test_json_stream_validates_and_applies_custom_rules(spark, tmp_path):
    invalid_rules_path = save_rules(
        spark, str(tmp_path / "bad.json"), [Rule("window", r"win \d+")]
    )
    with pytest.raises(InvalidRules, match="no_group"):
        PacketJsonStream(spark, str(tmp_path / "out"), invalid_rules_path)
    valid_rules_path = save_rules(
        spark,
        str(tmp_path / "good.json"),
        [Rule("tcp.window", r"win (\d+)"), Rule("line", "(IP)")],
    )
    lines_df = read_capture_text(
        spark, write_files(tmp_path / "dumps", {"core/1.txt": SYN_LINE}), streaming=True
    )
    assert_same_rows(
        PacketJsonStream(spark, str(tmp_path / "out"), valid_rules_path).drain(
            lines_df
        ),
        [("500", "IP", [])],
    )


def test_late_and_malformed_rows_go_to_side_outputs(spark, tmp_path):
    late_row = (2, "core", NOON + timedelta(minutes=2), SYN_LINE)
    malformed_row = (3, "core", NOON, "no time here")
    data_dir = write_tables(
        tmp_path / "in",
        packet_lines=[
            (1, "core", NOON, SYN_LINE),
            late_row,
            late_row,
            malformed_row,
            malformed_row,
        ],
    )
    bytes_job = BytesBySecondStream(spark, str(tmp_path / "chart"))
    table_job = PacketTableStream(spark, str(tmp_path / "t"))
    assert_same_rows(
        bytes_job.drain(stream_table(spark, data_dir, "packet_lines")),
        [(NOON, "S", 1, 0)],
    )
    assert_same_rows(bytes_job.late.read().select("line_id"), [(2,)])
    table_job.drain(stream_table(spark, data_dir, "packet_lines"))
    assert_same_rows(table_job.quarantine.read(), [malformed_row])
    packets_df = spark.sql(
        f"SELECT line_id FROM parquet.`{tmp_path}/t/packets` WHERE packet_date = DATE '2017-03-07'"
    )
    assert_same_rows(packets_df, [(1,), (2,)])


def test_unanswered_syn_is_finalized_only_after_reply_window_closes(spark, tmp_path):
    job = UnansweredSynStream(spark, str(tmp_path / "out"))
    for line_id, minutes, expected_finalized in [
        (1, 0, []),
        (2, 1, []),
        (3, 2, [(1,)]),
    ]:
        syn_row = (
            line_id,
            "core",
            NOON + timedelta(minutes=minutes),
            SYN_LINE.replace("12:00", f"12:0{minutes}"),
        )
        unanswered_df = job.drain(
            stream_table(
                spark,
                write_tables(tmp_path / "in", packet_lines=[syn_row]),
                "packet_lines",
            )
        )
        assert unanswered_df.count() == line_id
        assert_same_rows(job.settled().select("line_id"), expected_finalized)


def test_telemetry_is_written_as_json_or_quarantined(spark, tmp_path):
    report_template = (
        "Linux (tap) 01/02/2024\n\n{0}  CPU  %usr  %idle\n{0}  all  12.50  85.00\n"
    )
    valid_reports = [
        (1, "core", NOON, report_template.format("01:02:03 PM")),
        (2, "core", NOON, report_template.format("13:02:05")),
    ]
    truncated_report = (3, "core", NOON, report_template[:40])
    invalid_heartbeat = (4, "scratch", NOON, "Tue Mar  7 12:00:00 UTC 2017: beep")
    data_dir = write_tables(
        tmp_path / "in",
        cpu_reports=[*valid_reports, truncated_report, truncated_report],
        heartbeats=[invalid_heartbeat, invalid_heartbeat],
    )
    cpu_job = CpuReportStream(spark, str(tmp_path / "cpu"))
    uptime_job = UptimeStream(spark, str(tmp_path / "uptime"))
    cpu_job.drain(stream_table(spark, data_dir, "cpu_reports"))
    common_fields = {
        "instance": "core",
        "date": "01/02/2024",
        "CPU": "all",
        "usr": "12.50",
        "idle": "85.00",
    }
    assert sorted(read_json_records(tmp_path / "cpu/json"), key=len) == [
        {**common_fields, "time": "13:02:05"},
        {**common_fields, "time": "01:02:03", "ampm": "PM"},
    ]
    assert_same_rows(cpu_job.quarantine.read(), [truncated_report])
    assert uptime_job.drain(stream_table(spark, data_dir, "heartbeats")).isEmpty()
    assert_same_rows(uptime_job.quarantine.read(), [invalid_heartbeat])


def test_consumer_finishes_current_batch_on_timeout_and_resumes(spark, tmp_path):
    broker = FolderBroker(spark, str(tmp_path / "broker"), files_per_batch=1)
    payloads = [None, "", " größe\t", "x"]
    for offset, payload in enumerate(payloads):
        lines_df = frame(
            spark,
            "packet_lines",
            [(offset, "core", NOON, payload), (offset, "other", NOON, payload)],
        )
        messages_df = encode_messages(
            lines_df, "%s-pcap", "received_at", "line_id", "line"
        ).coalesce(1)
        broker.mirror(messages_df.withColumnRenamed("line_id", "offset"))

    slow_consumer = TopicConsumer(
        spark, str(tmp_path / "out"), display=lambda _: time.sleep(1)
    )
    assert not slow_consumer.consume(broker, ["core-pcap"], seconds=0.1)
    assert 1 <= slow_consumer.result().count() < len(payloads)
    resumed_consumer = TopicConsumer(spark, str(tmp_path / "out"))
    assert resumed_consumer.consume(broker, ["core-pcap"], seconds=120)
    assert_same_rows(
        resumed_consumer.result(),
        [
            ("core-pcap", offset, NOON, payload)
            for offset, payload in enumerate(payloads)
        ],
    )


def test_enriches_packets_with_latest_log_and_ticket_for_source_host(spark, tmp_path):
    def timestamp_at(offset_seconds: float) -> datetime:
        return NOON + timedelta(seconds=offset_seconds)

    def make_packet(
        line_id: int, offset_seconds: float, host: str = "10.0.0.1"
    ) -> tuple:
        return (
            line_id,
            "core",
            timestamp_at(offset_seconds),
            f"{timestamp_at(offset_seconds):%H:%M:%S.%f} IP {host}.1 > 192.0.2.10.80: UDP, length 1",
        )

    log_entries = [
        (1, "10.0.0.1", -20, "old"),
        (2, " 10.0.0.1", -10, "new"),
        (3, None, -5, "nobody's"),
    ]
    log_entries = [
        (entry_id, host, timestamp_at(0), timestamp_at(offset_seconds), text)
        for entry_id, host, offset_seconds, text in log_entries
    ]
    input_batches = [
        {
            "packet_lines": [make_packet(1, -15), make_packet(2, -9.5)],
            "log_entries": log_entries,
            "tickets": [],
        },
        {
            "packet_lines": [
                *(make_packet(2, -9.5), make_packet(3, 290), make_packet(4, 291)),
                *(make_packet(5, 0, "10.0.0.2"), make_packet(6, 0, "unknown")),
            ],
            "tickets": [
                (1, "10.0.0.1", timestamp_at(290), timestamp_at(-3000), "slow network")
            ],
        },
    ]
    for tables in input_batches:
        data_dir = write_tables(tmp_path / "in", **tables)
        inputs = (
            stream_table(spark, data_dir, name)
            for name in ("packet_lines", "log_entries", "tickets")
        )
        enriched_df = EnrichmentStream(spark, str(tmp_path / "out")).drain(*inputs)
    assert_same_rows(
        enriched_df.select("line_id", "log_text", "ticket_id"),
        [
            (1, "old", None),
            (2, "old", None),
            (3, "new", 1),
            (4, None, 1),
            (5, None, None),
            (6, None, None),
        ],
    )


def test_resumed_scoring_scores_each_flow_once(spark, sample_data, tmp_path):
    flows_df = read_table(spark, str(sample_data / "sf0.001"), "flow_records")
    detector = flow_models.train_attack_detector(flow_models.featurize_flows(flows_df))
    job = FlowScoringStream(
        spark, str(tmp_path / "out"), save_model(spark, detector, str(tmp_path))
    )
    rows = flows_df.collect()
    for chunk in (rows[:100], rows[100:]):
        job.drain(
            stream_table(
                spark, write_tables(tmp_path / "in", flow_records=chunk), "flow_records"
            )
        )
    assert_same_rows(
        job.result(),
        flow_models.score_flows(detector, flow_models.featurize_flows(flows_df)).drop(
            "label"
        ),
    )
