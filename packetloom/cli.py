"""Command-line interface: run ``python -m packetloom <command> --help``, or pass the arguments via ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import signal
import threading
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from packetloom.functions.clock import timestamp_ntz_literal
from packetloom.jobs import archive, captures, extracts, maintenance, publish, reports
from packetloom.jobs.rule_store import RuleStore
from packetloom.models import flow_models
from packetloom.models.common import save_model
from packetloom.operators.rules import load_rules, save_rules
from packetloom.queries.catalogue import all_reports
from packetloom.session import build_session
from packetloom.sources.broker import (
    HEARTBEAT_TOPIC,
    PACKET_TOPIC,
    Broker,
    FolderBroker,
    KafkaBroker,
    as_heartbeats,
    as_packet_lines,
)
from packetloom.sources.pcap import read_pcap
from packetloom.sources.tables import read_table, stream_table
from packetloom.sources.text import (
    read_capture_text,
    read_socket_lines,
    read_verbose_captures,
)
from packetloom.storage.exports import export_parquet
from packetloom.storage.scratch import scratch_scope
from packetloom.streaming import (
    alerts,
    enrichment,
    packets,
    pcap,
    scoring,
    telemetry,
    traffic,
    verbose,
)
from packetloom.streaming.job import StreamJob, stop_gracefully
from packetloom.streaming.topics import TopicConsumer, TopicPublisher

# Streaming jobs available to `follow`, with their input tables.
STREAMS = {
    "packet-table": (packets.PacketTableStream, ["packet_lines"]),
    "bytes-by-second": (traffic.BytesBySecondStream, ["packet_lines"]),
    "top-endpoints": (traffic.TopEndpointsStream, ["packet_lines"]),
    "conversations": (traffic.ConversationStream, ["packet_lines"]),
    "flood-alerts": (alerts.FloodAlertStream, ["packet_lines"]),
    "unanswered-syns": (alerts.UnansweredSynStream, ["packet_lines"]),
    "enrichment": (
        enrichment.EnrichmentStream,
        ["packet_lines", "log_entries", "tickets"],
    ),
    "verbose-assembly": (verbose.VerboseAssemblyStream, ["verbose_lines"]),
    "cpu-reports": (telemetry.CpuReportStream, ["cpu_reports"]),
    "uptime": (telemetry.UptimeStream, ["heartbeats"]),
    "sensor-status": (telemetry.SensorStatusStream, ["heartbeats", "cpu_reports"]),
}

COMMANDS: list[Callable[..., None]] = []


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a CLI subcommand. Its keyword-only parameters become options."""
    COMMANDS.append(function)
    return function


def _run_streams(
    spark: SparkSession,
    job: StreamJob | traffic.TopEndpointsStream,
    streams: Sequence[DataFrame],
    once: bool,
) -> None:
    """Process the available data if ``once``; otherwise run until Ctrl-C or SIGTERM, then finish the current batch."""
    if once:
        job.drain(*streams)
        return
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    job.start(*streams)
    while not stop_event.is_set() and not spark.streams.awaitAnyTermination(0.2):
        pass
    for query in spark.streams.active:
        stop_gracefully(query)


def _create_broker(
    spark: SparkSession, brokers: str | None, folder: str | None
) -> Broker:
    if (brokers is None) == (folder is None):
        raise SystemExit("give either --brokers or --message-folder")
    return KafkaBroker(spark, brokers) if brokers else FolderBroker(spark, folder)


@command
def stream_to_json(
    spark: SparkSession,
    output: str,
    *,
    host: str | None = None,
    port: int = 4444,
    folder: str | None = None,
    rules: str | None = None,
    once: bool = False,
) -> None:
    """Parse capture lines from a socket or folder into JSON records. With --once, exit after the available data."""
    if (host is None) == (folder is None):
        raise SystemExit("give either --host or --folder")
    job = packets.PacketJsonStream(spark, output, rules, source_replays=host is None)
    lines = (
        read_socket_lines(spark, host, port)
        if host
        else read_capture_text(spark, folder, streaming=True)
    )
    _run_streams(spark, job, [lines], once)


@command
def write_rules(spark: SparkSession, path: str) -> None:
    """Write the five standard rules to a new JSON file, to edit and pass as --rules."""
    save_rules(spark, path)


@command
def parse_dumps(
    spark: SparkSession, dumps: str, output: str, *, rules: str | None = None
) -> None:
    """Parse saved text dumps, one folder per sensor, into lists of field values."""
    export_parquet(reports.parse_dumps(spark, dumps, rules), output, "values")


@command
def refresh_dashboard(
    spark: SparkSession, records: str, output: str, *, capture_date: date | None = None
) -> None:
    """Rebuild the dashboard's four sheets from saved JSON records."""
    reports.refresh_dashboard(spark, records, output, capture_date)


@command
def flow_throughput(
    spark: SparkSession,
    flow_reports: str,
    output: str,
    *,
    since: datetime,
    until: datetime,
    unit: Literal["s", "ms", "us"] = "ms",
    day_first: bool = False,
) -> None:
    """Convert CSV flow reports to a gap-filled time series of bytes per second."""
    reports.report_throughput(
        spark, flow_reports, output, since, until, unit, day_first
    )


@command
def ingest_pcap(spark: SparkSession, pcap_folder: str, table: str) -> None:
    """Incrementally decode binary captures into a packet table."""
    pcap.PcapIngest(spark, table).load(pcap_folder)


@command
def convert_pcap(
    spark: SparkSession,
    pcap_folder: str,
    output: str,
    *,
    to: Literal["text", "verbose-text", "flows", "streams"],
) -> None:
    """Convert binary captures to capture text, a CSV flow report or reassembled TCP streams."""
    frames = read_pcap(spark, pcap_folder, payload=to != "flows")
    if to == "flows":
        captures.export_flow_report(frames, output)
    elif to == "streams":
        captures.export_tcp_streams(frames, output)
    else:
        captures.export_capture_text(frames, output, verbose=to == "verbose-text")


@command
def extract_host(spark: SparkSession, pcap_folder: str, host: str, output: str) -> None:
    """Extract one host's packets from binary captures into one pcap file per sensor and hour."""
    extracts.extract_host(read_pcap(spark, pcap_folder, payload=True), host, output)


@command
def ingest_verbose(
    spark: SparkSession, dumps: str, table: str, *, capture_date: date | None = None
) -> None:
    """Append packets from verbose text dumps, one capture per file, to a table."""
    captures.ingest_verbose_captures(
        *read_verbose_captures(spark, dumps, capture_date), table
    )


@command
def drain_topics(
    spark: SparkSession,
    output: str,
    *,
    brokers: str | None = None,
    message_folder: str | None = None,
    topics: str = "",
    start: str = "earliest",
    seconds: float = 5,
) -> None:
    """Consume comma-separated topics, or all packet topics, for --seconds. The next run resumes where this one ends."""
    subscription = topics.split(",") if topics else PACKET_TOPIC
    broker = _create_broker(spark, brokers, message_folder)
    TopicConsumer(spark, output).consume(
        broker, subscription, start, seconds, follow=True
    )


@command
def ingest_topics(
    spark: SparkSession,
    table: str,
    *,
    brokers: str | None = None,
    message_folder: str | None = None,
    topics: str = "",
    once: bool = False,
) -> None:
    """Ingest packets from comma-separated topics, or all packet topics, regardless of their partitions and keys."""
    messages = _create_broker(spark, brokers, message_folder).subscribe(
        topics.split(",") if topics else PACKET_TOPIC
    )
    _run_streams(spark, packets.TopicPacketStream(spark, table), [messages], once)


@command
def publish_topics(
    spark: SparkSession,
    kind: Literal["packets", "heartbeats"],
    data_dir: str,
    progress: str,
    *,
    brokers: str | None = None,
    message_folder: str | None = None,
    topic_format: str | None = None,
    once: bool = False,
) -> None:
    """Publish new capture lines or heartbeats to one topic per sensor. `progress` is the checkpoint folder."""
    table, publish_fn = {
        "packets": ("packet_lines", publish.publish_packet_lines),
        "heartbeats": ("cpu_reports", publish.publish_heartbeats),
    }[kind]
    topic_options = {"topic_format": topic_format} if topic_format else {}
    publish_fn = partial(
        publish_fn,
        broker=_create_broker(spark, brokers, message_folder),
        **topic_options,
    )
    _run_streams(
        spark,
        TopicPublisher(spark, progress, publish_fn),
        [stream_table(spark, data_dir, table)],
        once,
    )


@command
def follow(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str,
    *,
    brokers: str | None = None,
    message_folder: str | None = None,
    key_is_id: bool = False,
    files_per_batch: int | None = None,
    once: bool = False,
) -> None:
    """Run a streaming job over a folder of tables. With a broker, read packet lines and heartbeats from its topics."""
    topic_sources = {
        "packet_lines": (PACKET_TOPIC, partial(as_packet_lines, key_is_id=key_is_id)),
        "heartbeats": (HEARTBEAT_TOPIC, as_heartbeats),
    }

    def read_source(table: str) -> DataFrame:
        if table in topic_sources and (brokers or message_folder):
            topics, parse_messages = topic_sources[table]
            return parse_messages(
                _create_broker(spark, brokers, message_folder).subscribe(topics)
            )
        return stream_table(spark, data_dir, table, files_per_batch)

    job_class, tables = _get_option(STREAMS, name)
    _run_streams(spark, job_class(spark, output), list(map(read_source, tables)), once)


@command
def train_detector(
    spark: SparkSession, data_dir: str, output: str, *, before: datetime
) -> None:
    """Train an attack detector on labelled flows that start before a cutoff time, and print the saved model's path."""
    flows = flow_models.featurize_flows(read_table(spark, data_dir, "flow_records"))
    detector = flow_models.train_attack_detector(
        flows.filter(col("start_ts") < timestamp_ntz_literal(before))
    )
    print(save_model(spark, detector, output))


@command
def score_flows(
    spark: SparkSession, model: str, data_dir: str, output: str, *, once: bool = False
) -> None:
    """Score incoming flows with a saved detector."""
    flows = stream_table(spark, data_dir, "flow_records")
    _run_streams(spark, scoring.FlowScoringStream(spark, output, model), [flows], once)


@command
def store_days(
    spark: SparkSession, data_dir: str, table: str, *, name: str = "packets"
) -> None:
    """Write the archive to a date-partitioned table, overwriting only the dates present in the input."""
    archive.DatePartitionedPacketTable(spark, name, table).store(
        read_table(spark, data_dir, "packet_records")
    )


@command
def sql(
    spark: SparkSession,
    table: str,
    text: str,
    *,
    name: str = "packets",
    output: str | None = None,
) -> None:
    """Run SQL against the table written by store-days."""
    packet_table = archive.DatePartitionedPacketTable(spark, name, table)
    packet_table.register()
    _export_or_show(packet_table.sql(text), output, "result")


@command
def merge_loads(spark: SparkSession, data_dir: str, output: str) -> None:
    """Merge the archive's daily loads into the current packets table and the per-minute totals."""
    current_packets = archive.KeyedPacketTable(spark, f"{output}/current_packets")
    totals = archive.MinuteTotals(spark, f"{output}/minute_totals")
    for name, load in archive.split_daily_loads(
        read_table(spark, data_dir, "packet_records")
    ):
        current_packets.merge(load)
        totals.merge(name, load)


@command
def append_records(spark: SparkSession, data_dir: str, table: str) -> None:
    """Append packet records from a folder of tables to a table managed by maintain-table."""
    maintenance.MaintainedPacketTable(spark, table).append(
        read_table(spark, data_dir, "packet_records")
    )


@command
def maintain_table(
    spark: SparkSession,
    table: str,
    *,
    keep_from: date,
    file_bytes: int = maintenance.TARGET_FILE_BYTES,
) -> None:
    """Expire old date partitions, keeping their totals, and compact small files. Print the folders safe to delete."""
    for folder in maintenance.MaintainedPacketTable(spark, table).maintain(
        keep_from, file_bytes
    ):
        print(folder)


@command
def store_lines(
    spark: SparkSession,
    data_dir: str,
    table: str,
    *,
    load: str,
    rules: str | None = None,
) -> None:
    """Append a named load of capture lines to a rule store, and backfill older loads with the given rules."""
    rule_store = RuleStore(spark, table, load_rules(spark, rules))
    rule_store.append(load, read_table(spark, data_dir, "packet_lines"))
    rule_store.backfill()


@command
def report(
    spark: SparkSession, name: str, data_dir: str, *, output: str | None = None
) -> None:
    """Run a built-in report over a folder of tables. Without --output, show its first rows."""
    _export_or_show(_get_option(all_reports(), name)(spark, data_dir), output, name)


def _get_option(options: dict, name: str):
    if name not in options:
        raise SystemExit(
            f"unknown name {name!r}; choose from: {', '.join(sorted(options))}"
        )
    return options[name]


def _export_or_show(df: DataFrame, output: str | None, name: str) -> None:
    if output:
        export_parquet(df, output, name)
    else:
        df.show(truncate=False)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    type_args = typing.get_args(parameter.annotation)
    if typing.get_origin(parameter.annotation) is Literal:
        kwargs = {"choices": type_args}
    elif parameter.annotation is bool:
        kwargs = {"action": "store_true"}
    else:
        value_type = type_args[0] if type_args else parameter.annotation
        kwargs = {"type": getattr(value_type, "fromisoformat", value_type)}
    if parameter.kind is parameter.KEYWORD_ONLY:
        required = parameter.default is parameter.empty
        option = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            option, required=required, default=parameter.default, **kwargs
        )
    else:
        parser.add_argument(parameter.name, **kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="packetloom", description="Network traffic analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in COMMANDS:
        name = function.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.set_defaults(function=function)
        for parameter in list(
            inspect.signature(function, eval_str=True).parameters.values()
        )[1:]:
            _add_argument(subparser, parameter)
    args = vars(parser.parse_args(argv))
    with scratch_scope():
        args.pop("function")(build_session(), **args)
