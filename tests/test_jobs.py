"""Tests for batch jobs and their outputs. The truncated records and the corrupted file are synthetic."""

import re
from datetime import date, datetime

import pytest

from packetloom.jobs import archive, publish
from packetloom.jobs.captures import ingest_verbose_captures
from packetloom.jobs.rule_store import RuleStore
from packetloom.operators.rules import PACKET_RULES, InvalidRules, Rule
from packetloom.operators.telemetry import parse_heartbeats
from packetloom.queries.captures import VERBOSE_CAPTURE_INGEST_SQL
from packetloom.sources.broker import (
    FolderBroker,
    KafkaBroker,
    encode_messages,
    decode_messages,
    producer_slices,
)
from packetloom.sources.tables import read_table
from packetloom.sources.text import read_socket_lines
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.odd_tables import DST_GAP_TIMESTAMP
from tests.tables import frame

NINE_AM = datetime(2017, 2, 27, 9)
JSON_RECORD = '{"errors": [], "time": "09:00:00.5", "source": "a", "destination": "b", "flags": "P.", "length": "75"}'


def test_reloading_date_overwrites_only_its_partition(spark, tmp_path):
    def make_records_df(*rows):
        return frame(
            spark,
            "packet_records",
            [{"packet_id": n, "capture_date": date(2017, 3, day)} for n, day in rows],
        )

    table = archive.DatePartitionedPacketTable(spark, "days_under_test", str(tmp_path))
    table.store(make_records_df((1, 1), (2, 2)))
    assert table.sql("SELECT * FROM days_under_test").count() == 2
    table.store(make_records_df((3, 2), (4, 3)))
    assert_same_rows(
        table.sql("SELECT packet_id FROM days_under_test"), [(1,), (3,), (4,)]
    )

    for file in tmp_path.glob("*/capture_date=2017-03-01/*.parquet"):
        file.write_text("a report on another day must not open this")
    single_day_df = table.sql(
        "SELECT packet_id FROM IDENTIFIER(:table) WHERE capture_date = :day",
        day=date(2017, 3, 2),
    )
    assert_same_rows(single_day_df, [(3,)])


def test_new_rule_is_backfilled_once_and_only_where_missing(spark, tmp_path):
    def make_lines_df(*ids):
        return frame(
            spark,
            "line_id BIGINT, line STRING",
            [(n, f"win {n}, length 0") for n in ids],
        )

    RuleStore(spark, str(tmp_path), PACKET_RULES).append("old", make_lines_df(1, 1))
    extended_store = RuleStore(
        spark, str(tmp_path), [*PACKET_RULES, Rule("tcp_window", r"win (\d+)")]
    )
    for _ in range(2):
        extended_store.append("new", make_lines_df(1, 2))
    assert_same_rows(
        extended_store.read().select("line_id", "length", "tcp_window"),
        [(1, "0", None), (2, "0", "2")],
    )
    up_to_date_files = {
        file for file in extended_store.read().inputFiles() if "load_no=1" in file
    }
    assert [extended_store.backfill(), extended_store.backfill()] == [1, 0]
    assert_same_rows(
        extended_store.read().select("line_id", "length", "tcp_window"),
        [(1, "0", "1"), (2, "0", "2")],
    )
    assert up_to_date_files and up_to_date_files < set(
        extended_store.read().inputFiles()
    )
    with pytest.raises(InvalidRules):
        RuleStore(spark, str(tmp_path), [Rule("Line", "(.*)")])


def test_verbose_ingest_is_idempotent_and_reports_unassigned_lines(
    spark, odd_dir, tmp_path
):
    lines_df, captures_df = (
        read_table(spark, odd_dir, name) for name in ("verbose_lines", "captures")
    )
    ingest_verbose_captures(
        lines_df.filter("capture_id < 3"), captures_df, str(tmp_path)
    )
    stored_df = ingest_verbose_captures(lines_df, captures_df, str(tmp_path))
    assert_matches_sql(stored_df.drop("payload"), VERBOSE_CAPTURE_INGEST_SQL, odd_dir)
    unassigned_counts_df = (
        spark.read.parquet(str(tmp_path / "stray_lines")).groupBy("capture_id").count()
    )
    assert_same_rows(unassigned_counts_df, [(1, 1), (2, 2), (3, 3), (9, 1)])


def test_offsets_continue_across_publishes(spark, tmp_path):
    broker = FolderBroker(spark, str(tmp_path))
    for rows in (
        [(9, "a", NINE_AM, "x"), (8, "a", NINE_AM, "y")],
        [(1, "a", NINE_AM, "z"), (2, "b", NINE_AM, "")],
    ):
        publish.publish_packet_lines(
            frame(spark, "packet_lines", rows), broker, "tap.%s"
        )
    assert_same_rows(
        decode_messages(broker.messages()).drop("received_at", "message_partition"),
        [("tap.a", 0, "y"), ("tap.a", 1, "x"), ("tap.a", 2, "z"), ("tap.b", 0, "")],
    )


def test_published_heartbeats_round_trip(spark, tmp_path):
    heartbeats = [
        ("a", NINE_AM),
        ("b-heartbeat", DST_GAP_TIMESTAMP),
        ("a", datetime(1969, 12, 1, 23, 59, 59)),
    ]
    broker = FolderBroker(spark, str(tmp_path))
    sensor_events = [
        (sensor, ts.replace(microsecond=micros))
        for sensor, ts in heartbeats
        for micros in (1, 999_999)
    ]
    publish.publish_heartbeats(
        frame(spark, "sensor STRING, received_at TIMESTAMP_NTZ", sensor_events), broker
    )
    parsed_df = parse_heartbeats(
        decode_messages(broker.messages()).withColumnRenamed("line", "message")
    )
    assert_same_rows(parsed_df.select("sensor", "ts"), heartbeats)


def test_kafka_options_and_records(spark):
    broker = KafkaBroker(spark, "broker.test:9092")
    assert (
        broker.subscription(["a-pcap", "b-pcap"], "latest")["subscribe"]
        == "a-pcap,b-pcap"
    )
    pattern = broker.subscription("%s-pcap", "earliest")["subscribePattern"]
    assert [
        topic
        for topic in ("a-pcap", "a-pcap-old", "a-heartbeat")
        if re.match(pattern, topic)
    ] == ["a-pcap"]
    lines_df = frame(
        spark,
        "packet_lines",
        [(n, sensor, NINE_AM, "ü") for n, sensor in zip((3, 2, 1, 4), "aaab")],
    )
    batches = producer_slices(
        encode_messages(lines_df, "%s-pcap", "received_at", "line_id", "line"),
        ["line_id"],
        size=2,
    )
    actual = [
        sorted(batch_df.collect(), key=lambda record: record.topic)
        for batch_df in batches
    ]
    expected = [
        [("a-pcap", b"1"), ("a-pcap", b"2"), ("b-pcap", b"4")],
        [("a-pcap", b"3")],
    ]
    assert actual == [
        [(topic, 0, key, "ü".encode()) for topic, key in records]
        for records in expected
    ]


def test_socket_source_returns_streaming_dataframe_of_lines(spark):
    """The stream is never started, so no connection is opened."""
    lines_df = read_socket_lines(spark, "sensor.test", 4444)
    assert lines_df.isStreaming and lines_df.dtypes == [("line", "string")]
