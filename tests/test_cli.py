"""End-to-end tests that chain CLI commands as a user would."""

from datetime import datetime

import pytest

from packetloom.cli import main
from packetloom.jobs.archive import KeyedPacketTable, MinuteTotals
from packetloom.jobs.rule_store import RuleStore
from packetloom.operators.rules import PACKET_RULES
from packetloom.queries.streams import STREAM_BYTES_BY_SECOND_SQL
from packetloom.streaming.telemetry import UptimeStream
from packetloom.streaming.traffic import BytesBySecondStream
from tests import pcap_samples
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.tables import write_files, write_tables


@pytest.fixture
def run(spark, tmp_path, sample_data):
    """Return a CLI runner that expands ``{tmp}`` to a temporary directory and ``{data}`` to the smallest sample."""
    return lambda command, *extra_args: main(
        [
            *command.format(tmp=tmp_path, data=sample_data / "sf0.001").split(),
            *extra_args,
        ]
    )


def test_pcap_to_dashboard_pipeline(spark, run, tmp_path):
    datagram = pcap_samples.build_ipv4_packet(
        "10.0.0.1",
        "10.0.0.2",
        6,
        pcap_samples.build_tcp_segment(4000, 80, payload=b"hello"),
    )
    write_files(
        tmp_path / "pcap",
        {
            "core/1.pcap": pcap_samples.build_pcap(
                [(0, pcap_samples.build_ethernet_frame(datagram))] * 3
            )
        },
    )
    run("convert-pcap {tmp}/pcap {tmp}/text --to text")
    run("write-rules {tmp}/rules.json")
    run(
        "stream-to-json {tmp}/json --folder {tmp}/text/dumps --rules {tmp}/rules.json --once"
    )
    run("refresh-dashboard {tmp}/json/records {tmp}/board --capture-date 2017-03-06")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/board/sheets").select("sheet", "amount"),
        [("source", 3), ("destination", 3), ("pair", 3), ("length", 15)],
    )

    run("parse-dumps {tmp}/text/dumps {tmp}/parsed")
    run("ingest-pcap {tmp}/pcap {tmp}/binary")
    run("convert-pcap {tmp}/pcap {tmp}/text --to verbose-text")
    run("ingest-verbose {tmp}/text/dumps {tmp}/verbose --capture-date 2017-03-06")
    for table in ("parsed/values", "binary/packets", "verbose/packets"):
        assert spark.read.parquet(f"{tmp_path}/{table}").count() == 3

    run("extract-host {tmp}/pcap 10.0.0.2 {tmp}/host")
    (extract_path,) = tmp_path.glob("host/extracts/sensor=core/2017030623.pcap")
    assert len(pcap_samples.read_records(extract_path.read_bytes())[1]) == 3

    run("convert-pcap {tmp}/pcap {tmp}/tcp --to streams")
    assert spark.read.parquet(f"{tmp_path}/tcp/streams").isEmpty()
    run("convert-pcap {tmp}/pcap {tmp}/tcp --to flows")
    assert (
        spark.read.csv(f"{tmp_path}/tcp/flows", header=True).first().fwd_bytes == "15"
    )


def test_flow_throughput(run, tmp_path):
    write_files(
        tmp_path / "in",
        {
            "a.csv": "Flow ID,Timestamp,Flow Duration,Flow Bytes/s\nf,7/3/2017 9:00,500000,8\n"
        },
    )
    run(
        "flow-throughput {tmp}/in {tmp}/out --since 2017-03-07 --until 2017-03-07T09:30 --unit us --day-first"
    )
    (series_path,) = tmp_path.glob("out/series/*.csv")
    assert series_path.read_text() == "second,flow_bytes\n2017-03-07 09:00:00,4.0\n"


def test_publish_and_drain(spark, run, tmp_path):
    run("publish-topics packets {data} {tmp}/sent --message-folder {tmp}/topics --once")
    run("drain-topics {tmp}/out --message-folder {tmp}/topics --seconds 1")
    assert (
        spark.read.parquet(f"{tmp_path}/out/lines").count()
        == spark.read.parquet(f"{tmp_path}/topics").count()
    )
    run("ingest-topics {tmp}/table --message-folder {tmp}/topics --once")
    stored_count = sum(
        spark.read.parquet(f"{tmp_path}/table/{name}").count()
        for name in ("packets", "quarantine")
    )
    assert stored_count == spark.read.parquet(f"{tmp_path}/topics").count()


def test_streams_consume_topics(spark, run, tmp_path, sample_data):
    for kind in ("packets", "heartbeats"):
        run(
            f"publish-topics {kind} {{data}} {{tmp}}/sent-{kind} --message-folder {{tmp}}/topics --once"
        )
    run(
        "follow bytes-by-second {tmp}/no-tables {tmp}/chart --message-folder {tmp}/topics --once"
    )
    bytes_by_second_df = BytesBySecondStream(spark, f"{tmp_path}/chart").result()
    assert_matches_sql(
        bytes_by_second_df, STREAM_BYTES_BY_SECOND_SQL, str(sample_data / "sf0.001")
    )
    run(
        "follow uptime {tmp}/no-tables {tmp}/uptime --message-folder {tmp}/topics --once"
    )
    published_df = spark.read.parquet(f"{tmp_path}/topics").filter(
        "topic LIKE '%-heartbeat'"
    )
    assert (
        sum(
            span.beats
            for span in UptimeStream(spark, f"{tmp_path}/uptime").result().collect()
        )
        == published_df.count()
    )


def test_sql_queries_date_partitioned_table(spark, run, sample_data, capsys):
    run("store-days {data} {tmp}/days --name stored_here")
    run("sql {tmp}/days --name opened_there", "SELECT count(*) FROM opened_there")
    records_df = spark.read.parquet(str(sample_data / "sf0.001/packet_records.parquet"))
    assert f"|{records_df.count()} " in capsys.readouterr().out


def test_incremental_loads_update_tables(spark, run, tmp_path):
    loaded_at = datetime(2017, 3, 1, 12)
    record = (1, "core", loaded_at.date(), "09:00:00.5", "a", "b", "S", "7", loaded_at)
    write_tables(
        tmp_path / "in",
        packet_records=[record, record],
        packet_lines=[(1, "core", loaded_at, "length 7")],
    )
    run("merge-loads {tmp}/in {tmp}/merged")
    run("store-lines {tmp}/in {tmp}/lines --load first")
    assert_same_rows(
        KeyedPacketTable(spark, f"{tmp_path}/merged/current_packets").read(), [record]
    )
    assert (
        MinuteTotals(spark, f"{tmp_path}/merged/minute_totals").read().first().bytes
        == 14
    )
    assert (
        RuleStore(spark, f"{tmp_path}/lines", PACKET_RULES).read().first().length == "7"
    )


def test_maintenance_prints_previous_snapshot_paths(run, tmp_path, capsys):
    run("append-records {data} {tmp}/table")
    run("maintain-table {tmp}/table --keep-from 2020-01-01")
    assert capsys.readouterr().out.split() == [
        f"file:{tmp_path}/table/records/snapshot=1"
    ]


def test_train_and_score(spark, run, tmp_path, sample_data):
    run("train-detector {data} {tmp}/detector --before 2017-03-09")
    run("score-flows {tmp}/detector/model {data} {tmp}/scores --once")
    flows_df = spark.read.parquet(str(sample_data / "sf0.001/flow_records.parquet"))
    assert spark.read.parquet(f"{tmp_path}/scores/rows").count() == flows_df.count()


def test_runs_streams_and_reports_by_name(spark, run, tmp_path):
    run("follow cpu-reports {data} {tmp}/cpu --once")
    run("report cpu_report_stream {data} --output {tmp}/reports")
    streamed_df = spark.read.parquet(f"{tmp_path}/cpu/samples").drop("batch_no")
    assert_same_rows(
        streamed_df, spark.read.parquet(f"{tmp_path}/reports/cpu_report_stream")
    )


@pytest.mark.parametrize(
    "line", ["report nonsense {data}", "stream-to-json {tmp}", "drain-topics {tmp}"]
)
def test_invalid_arguments_exit_with_error_message(run, line):
    with pytest.raises(SystemExit, match="choose from|give either"):
        run(line)
