"""Tests that incremental loads lose no data and their cost scales with batch size. Corrupted files are synthetic."""

import os
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, json_tuple, lit

from packetloom.jobs import archive, publish
from packetloom.jobs.captures import ingest_verbose_captures
from packetloom.jobs.maintenance import MaintainedPacketTable
from packetloom.jobs.rule_store import RuleStore
from packetloom.operators import extraction
from packetloom.operators.rules import PACKET_RULES, valid_rule_sets
from packetloom.sources.broker import (
    MESSAGE_SCHEMA,
    PACKET_TOPIC,
    FolderBroker,
    encode_messages,
    as_packet_lines,
)
from packetloom.sources.tables import read_table, stream_table
from packetloom.sources.text import read_capture_text
from packetloom.storage import tables
from packetloom.storage.scratch import SHARED_FOLDER_SETTING
from packetloom.streaming.packets import (
    PacketJsonStream,
    PacketTableStream,
    TopicPacketStream,
)
from packetloom.streaming.pcap import PcapIngest
from packetloom.streaming.telemetry import CpuReportStream, UptimeStream
from packetloom.streaming.traffic import BytesBySecondStream, ConversationStream
from packetloom.streaming.verbose import VerboseAssemblyStream
from tests.comparison import assert_same_rows
from tests.memory import count_stages_per_cache
from tests.pcap_samples import build_pcap
from tests.tables import frame, write_files, write_tables

NOON = datetime(2017, 3, 7, 12)


def timestamp_at(second):
    return NOON + timedelta(seconds=second)


def make_packet_line(line_id, second, arrival=None, port=1):
    text = f"{timestamp_at(second):%H:%M:%S.%f} IP 10.0.0.1.{port} > 192.0.2.10.80: Flags [S], length 3"
    return line_id, "core", timestamp_at(second if arrival is None else arrival), text


def list_files_recursively(folder):
    return {path for path in Path(folder).rglob("*") if path.is_file()}


def corrupt_files(files):
    assert files
    for file in files:
        file.write_text("an unrelated load must not open this")


@pytest.mark.parametrize("source", ["pcap", "text", "table", "broker"])
def test_file_with_old_mtime_is_loaded_exactly_once(spark, tmp_path, source):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    broker = FolderBroker(spark, str(input_dir))
    write_input, load = {
        "pcap": (
            lambda n: write_files(
                input_dir, {f"core/{n}.pcap": build_pcap([(0, bytes(60))])}
            ),
            lambda: PcapIngest(spark, output_dir).load(str(input_dir)),
        ),
        "text": (
            lambda n: write_files(input_dir, {f"core/{n}.txt": "length 1"}),
            lambda: PacketJsonStream(spark, output_dir).drain(
                read_capture_text(spark, str(input_dir), streaming=True)
            ),
        ),
        "table": (
            lambda n: write_tables(input_dir, packet_lines=[make_packet_line(n, 0)]),
            lambda: PacketTableStream(spark, output_dir).drain(
                stream_table(spark, str(input_dir), "packet_lines")
            ),
        ),
        "broker": (
            lambda n: publish.publish_packet_lines(
                frame(spark, "packet_lines", [make_packet_line(n, 0)]), broker
            ),
            lambda: TopicPacketStream(spark, output_dir).drain(
                broker.subscribe(PACKET_TOPIC)
            ),
        ),
    }[source]
    write_input(1)
    assert load().count() == 1
    existing_files = list_files_recursively(input_dir)
    write_input(2)
    for file in list_files_recursively(input_dir) - existing_files:
        os.utime(file, (10**9, 10**9))
    assert [load().count(), load().count()] == [2, 2]


def test_same_key_and_offset_in_different_partitions_are_not_duplicates(
    spark, tmp_path
):
    broker = FolderBroker(spark, str(tmp_path / "broker"))
    lines = [make_packet_line(n, 0) for n in range(10)]
    messages_df = encode_messages(
        frame(spark, "packet_lines", lines), PACKET_TOPIC, "received_at", lit(1), "line"
    )
    messages_df = messages_df.withColumns(
        {"partition": expr("int(line_id % 2)"), "offset": expr("line_id DIV 2")}
    )
    for _ in range(2):
        broker.mirror(messages_df)
        stored_df = PacketTableStream(spark, str(tmp_path / "a")).drain(
            as_packet_lines(broker.subscribe(PACKET_TOPIC))
        )
        assert stored_df.count() == 10
    assert as_packet_lines(messages_df, key_is_id=True).distinct().count() == 1


def test_non_replayable_source_appends_to_same_output_across_runs(spark, tmp_path):
    """Simulate a socket source, which resets its offsets on each run and cannot replay earlier lines."""
    for run in range(2):
        lines_df = read_capture_text(
            spark,
            write_files(tmp_path / f"in{run}", {"a/1": f"length {run}"}),
            streaming=True,
        )
        records_df = PacketJsonStream(
            spark, str(tmp_path / "out"), source_replays=False
        ).drain(lines_df)
    assert_same_rows(records_df.select("length"), [("0",), ("1",)])
    with pytest.raises(ValueError, match="cannot replay"):
        PacketJsonStream(spark, str(tmp_path / "out")).drain(lines_df)


def drain_in_batches(spark, job, folder, table, batches):
    for batch_no, rows in enumerate(batches):
        write_tables(folder, **{table: rows})
        os.utime(
            folder / f"{table}.parquet/part-{batch_no}.parquet", (10**9 + batch_no,) * 2
        )
    return job.drain(stream_table(spark, str(folder), table, files_per_batch=1))


def parametrize_batches(rows):
    return pytest.mark.parametrize(
        "batches",
        [[rows], [[row] for row in rows], [rows[4:], rows[:4]]],
        ids=["one", "eight", "replayed backwards"],
    )


@parametrize_batches(
    [
        *(
            make_packet_line(1, 0),
            make_packet_line(2, 3600, arrival=1),
            make_packet_line(3, 2),
            make_packet_line(4, 0.5, arrival=60.5),
        ),
        *(
            make_packet_line(5, 0.2, arrival=61),
            make_packet_line(1, 0),
            make_packet_line(6, 39),
            make_packet_line(7, 100),
        ),
    ]
)
def test_finalized_windows_are_independent_of_batching_and_clock_skew(
    spark, tmp_path, batches
):
    job = BytesBySecondStream(spark, str(tmp_path / "out"))
    drain_in_batches(spark, job, tmp_path / "in", "packet_lines", batches)
    finalized_rows = [(timestamp_at(0), "S", 2, 6), (timestamp_at(2), "S", 1, 3)]
    assert_same_rows(job.settled(), finalized_rows)
    assert_same_rows(
        job.result(),
        finalized_rows
        + [(timestamp_at(second), "S", 1, 3) for second in (39, 100, 3600)],
    )
    assert_same_rows(job.late.read().select("line_id"), [(5,)])


@parametrize_batches(
    [
        (
            message_id,
            f"{sensor}-heartbeat",
            timestamp_at(arrival),
            f"Tue Mar  7 {timestamp_at(second):%H:%M:%S} UTC 2017: beep",
        )
        for message_id, (sensor, second, arrival) in enumerate(
            [("a", 0, 0), ("fast", 3600, 1), ("a", 20, 20), ("a", 50, 50)]
            + [("a", 150, 150), ("a", 10, 160), ("a", 170, 170), ("a", 170, 230)]
        )
    ]
)
def test_finalized_uptime_spans_are_independent_of_batching_and_clock_skew(
    spark, tmp_path, batches
):
    job = UptimeStream(spark, str(tmp_path / "out"))
    drain_in_batches(spark, job, tmp_path / "in", "heartbeats", batches)
    finalized_spans = [
        ("a", timestamp_at(0), timestamp_at(20), 3),
        ("a", timestamp_at(50), timestamp_at(50), 1),
        ("a", timestamp_at(150), timestamp_at(150), 1),
    ]
    assert_same_rows(job.settled(), finalized_spans)
    assert_same_rows(
        job.result(),
        [
            *finalized_spans,
            ("a", timestamp_at(170), timestamp_at(170), 1),
            ("fast", timestamp_at(3600), timestamp_at(3600), 1),
        ],
    )


def count_parquet_rows(files):
    return sum(
        pq.read_metadata(file).num_rows for file in files if file.suffix == ".parquet"
    )


def track_batch_row_counts(monkeypatch, job):
    """Patch ``job`` to append (rows in scanned table files, rows written) to the returned list after each batch."""
    row_counts = []
    scanned_files = []
    original_scan = tables._FolderTable._scan
    original_process = job.process

    def tracked_scan(table, folders, change_column):
        scanned_files.extend(
            file
            for folder in folders
            for file in list_files_recursively(folder.removeprefix("file:"))
        )
        return original_scan(table, folders, change_column)

    def tracked_process(batch_df, batch_no):
        scanned_files.clear()
        existing_files = list_files_recursively(job.folder)
        original_process(batch_df, batch_no)
        row_counts.append(
            (
                count_parquet_rows(scanned_files),
                count_parquet_rows(list_files_recursively(job.folder) - existing_files),
            )
        )

    monkeypatch.setattr(tables._FolderTable, "_scan", tracked_scan)
    monkeypatch.setattr(job, "process", tracked_process)
    return row_counts


def test_batch_io_stays_constant_and_is_bounded_for_late_rows(
    spark, tmp_path, monkeypatch
):
    batches = [
        [
            make_packet_line(n, 6 * n, port=n)
            for n in range(5 * batch_no, 5 * batch_no + 5)
        ]
        for batch_no in range(20)
    ]
    job = ConversationStream(spark, str(tmp_path / "out"))
    row_counts = track_batch_row_counts(monkeypatch, job)
    result_df = drain_in_batches(
        spark,
        job,
        tmp_path / "in",
        "packet_lines",
        [*batches, [make_packet_line(999, 1, port=0)]],
    )
    assert row_counts[4:20] == row_counts[4:6] * 8
    open_row_count = count_parquet_rows(
        list_files_recursively(tmp_path / "out/open/snapshot=20")
    )
    assert open_row_count < 20 and row_counts[20] == (
        open_row_count + 10,
        open_row_count + 2,
    )
    assert_same_rows(result_df.groupBy("packets").count(), [(1, 99), (2, 1)])


def message(
    offset, partition=0, topic="core-pcap", second=0, text=make_packet_line(0, 0)[3]
):
    return topic, partition, offset, timestamp_at(second), b"1", text and text.encode()


def publish_and_drain(spark, job, folder, messages):
    broker = FolderBroker(spark, str(folder))
    broker.mirror(frame(spark, MESSAGE_SCHEMA, messages))
    return job.drain(broker.subscribe(PACKET_TOPIC))


def test_deduplicates_redelivered_messages_using_offset_ranges(
    spark, tmp_path, monkeypatch
):
    job = TopicPacketStream(spark, str(tmp_path / "out"))
    row_counts = track_batch_row_counts(monkeypatch, job)
    for offsets in (range(1000), [5, 500, 999, 1000]):
        stored_df = publish_and_drain(
            spark, job, tmp_path / "in", map(message, offsets)
        )
    assert 0 < row_counts[1][0] < 10
    assert_same_rows(
        stored_df.select("message_offset"), [(offset,) for offset in range(1001)]
    )


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("began_with_runs", [True, False])
def test_offset_range_deduplication_handles_gaps_and_edge_cases(
    spark, tmp_path, began_with_runs
):
    offsets = [-(2**63), -2, -1, 0, 1, 3, 6, 7, 126, 127, 128, 130, 2**63 - 1]
    null_id_messages = [message(None), message(1, partition=None)]
    first_batch = [
        *map(message, offsets),
        *null_id_messages,
        message(3, text=None),
        message(9, text="no time here"),
    ]
    gap_messages = [message(offset) for offset in (-3, 2, 4, 5, 8, 125, 129, 2**63 - 2)]
    same_offset_messages = [
        message(1, partition=1),
        message(1, topic="edge-pcap"),
        message(1, second=60),
    ]
    job = TopicPacketStream(spark, str(tmp_path / "out"))
    previous_job = type(
        "Earlier", (TopicPacketStream,), {"logs_runs": began_with_runs}
    )(spark, job.folder)
    publish_and_drain(spark, previous_job, tmp_path / "in", first_batch * 2)
    stored_df = publish_and_drain(
        spark, job, tmp_path / "in", first_batch + gap_messages + same_offset_messages
    )
    expected = [
        row[:3]
        for row in first_batch[:-2]
        + gap_messages
        + same_offset_messages
        + null_id_messages
    ]
    assert_same_rows(
        stored_df.select("topic", "message_partition", "message_offset"), expected
    )
    assert_same_rows(
        job.quarantine.read().select("message_offset", "line"),
        [(3, None), (9, "no time here")],
    )


def deliver_rows(spark, job, folder, table, rows):
    return job.drain(stream_table(spark, write_tables(folder, **{table: rows}), table))


def list_batch_partitions(folder):
    return sorted({path.name for path in folder.rglob("batch_no=*")})


@pytest.mark.usefixtures("as_at_scale")
def test_cached_batch_is_read_once_for_summary_and_once_per_output(spark, tmp_path):
    job = PacketTableStream(spark, str(tmp_path / "out"))

    def count_stages(name, line_id):
        lines = [
            make_packet_line(line_id, 0),
            (line_id + 1, "core", NOON, "no time here"),
        ]
        run_batch = partial(
            deliver_rows, spark, job, tmp_path / "in", "packet_lines", lines
        )
        return count_stages_per_cache(spark, tmp_path / name, run_batch)

    # One stage materializes each cache and one summarizes it. The rest run the join or write IDs, packets and quarantine.
    assert count_stages("first", 1) == [5]
    assert count_stages("later", 3) == [3, 5]
    assert count_stages("repeats", 3) == [3, 1]


def test_lines_are_stored_or_quarantined_regardless_of_batch_composition(
    spark, tmp_path
):
    malformed_line = (1, "core", NOON, "no time here")
    null_line = (2, None, NOON, None)
    empty_line_without_id = (None, "core", NOON, "")
    daily_lines = [make_packet_line(10 + day, 86_400 * day) for day in range(6)]
    same_id_line = make_packet_line(10, 0, port=2)
    null_id_line = make_packet_line(None, 0)
    batches = [
        [malformed_line, malformed_line],
        [],
        [malformed_line, *daily_lines, *daily_lines, same_id_line, null_id_line],
        [daily_lines[0], empty_line_without_id],
        [null_line, null_id_line],
    ]
    job = PacketTableStream(spark, str(tmp_path / "out"))
    stored_df = drain_in_batches(spark, job, tmp_path / "in", "packet_lines", batches)
    expected = [
        (line[0], line[2].date())
        for line in (*daily_lines, same_id_line, null_id_line, null_id_line)
    ]
    assert_same_rows(stored_df.select("line_id", "packet_date"), expected)
    assert_same_rows(
        job.quarantine.read(), [malformed_line, null_line, empty_line_without_id]
    )
    assert list_batch_partitions(tmp_path / "out/quarantine") == [
        "batch_no=0",
        "batch_no=3",
        "batch_no=4",
    ]


def make_cpu_report(report_id, sensor="core", idle="85.00"):
    # Synthetic report in mpstat's output format.
    return (
        report_id,
        sensor,
        NOON,
        f"Linux (tap) 03/07/2017\n\n12:00:00  CPU  %idle\n12:00:00  all  {idle}\n",
    )


@pytest.mark.usefixtures("as_at_scale")
def test_parsed_cpu_reports_are_cached_once_for_all_outputs(spark, tmp_path):
    job = CpuReportStream(spark, str(tmp_path / "out"))

    def count_stages(name, report_id):
        rows = [make_cpu_report(report_id), make_cpu_report(report_id + 1, idle="")]
        run_batch = partial(
            deliver_rows, spark, job, tmp_path / "in", "cpu_reports", rows
        )
        return count_stages_per_cache(spark, tmp_path / name, run_batch)

    # After a cache is materialized and summarized, the other stages run the join or write IDs, samples, JSON and quarantine.
    assert count_stages("first", 1) == [6]
    assert count_stages("later", 3) == [3, 6]


def test_edge_case_and_duplicate_cpu_reports_are_written_once_per_output(
    spark, tmp_path
):
    truncated_report = make_cpu_report(1, idle="")
    null_report = (2, "core", NOON, None)
    valid_reports = [
        make_cpu_report(3),
        make_cpu_report(3, idle="7.00"),
        make_cpu_report(4, sensor=None),
        make_cpu_report(None),
    ]
    job = CpuReportStream(spark, str(tmp_path / "out"))
    batches = [
        [],
        [truncated_report, truncated_report],
        [truncated_report, *valid_reports, *valid_reports],
        valid_reports[:2],
        [valid_reports[0], null_report],
    ]
    samples_df = drain_in_batches(spark, job, tmp_path / "in", "cpu_reports", batches)
    expected = [
        (3, "core", "85.00"),
        (3, "core", "7.00"),
        (4, None, "85.00"),
        (None, "core", "85.00"),
    ]
    assert_same_rows(
        samples_df.selectExpr("report_id", "sensor", "metric_values[1]"), expected
    )
    assert_same_rows(
        job.json.read().select(json_tuple("value", "instance", "idle")),
        [row[1:] for row in expected],
    )
    assert_same_rows(job.quarantine.read(), [truncated_report, null_report])
    assert list_batch_partitions(tmp_path / "out/samples") == ["batch_no=2"]
    assert list_batch_partitions(tmp_path / "out/json") == [
        "batch_no=1",
        "batch_no=2",
        "batch_no=4",
    ]


def test_idle_captures_are_evicted_from_state(spark, tmp_path, monkeypatch):
    lines = ["09:00:00.1 first", "    more", "09:00:00.2 second", "\tpayload"]
    batches = [
        [(capture_id, n, line) for n, line in enumerate(lines, 1)]
        for capture_id in range(7)
    ]
    job = VerboseAssemblyStream(spark, str(tmp_path / "out"), quiet_batches=2)
    row_counts = track_batch_row_counts(monkeypatch, job)
    result_df = drain_in_batches(
        spark,
        job,
        tmp_path / "in",
        "verbose_lines",
        [*batches, [(0, 5, "\tmuch later")]],
    )
    assert len(set(row_counts[2:7])) == 1 and row_counts[7] <= row_counts[6]
    assert_same_rows(
        result_df.groupBy("payload_lines").count(), [(0, 7), (1, 6), (2, 1)]
    )


def test_small_upsert_touches_only_affected_key_ranges(spark, tmp_path):
    def make_records_df(ids, length):
        return frame(
            spark,
            "packet_records",
            [{"packet_id": n, "length": length, "loaded_at": NOON} for n in ids],
        )

    archive.KeyedPacketTable(spark, str(tmp_path)).merge(
        make_records_df(range(10_000), "1")
    )
    corrupt_files(
        [
            file
            for file in tmp_path.rglob("*.parquet")
            if pq.read_table(file)["packet_id"].to_numpy().max() < 9_000
        ]
    )
    archive.KeyedPacketTable(spark, str(tmp_path)).merge(
        make_records_df(range(9_950, 10_023), "2")
    )
    assert (
        73
        <= count_parquet_rows(list_files_recursively(tmp_path / "snapshot=2"))
        < 1_000
    )


def test_loading_new_captures_and_lines_does_not_read_existing_files(spark, tmp_path):
    rule_store = RuleStore(spark, str(tmp_path / "lines"), PACKET_RULES)
    for day in (1, 2):
        if day == 2:
            corrupt_files(list(tmp_path.rglob("*.parquet")))
        lines_df = frame(
            spark, "verbose_lines", [(day, 1, "banner"), (day, 2, "09:00:00.1 IP")]
        )
        ingest_verbose_captures(
            lines_df,
            frame(spark, "captures", [(day, "a", date(2017, 3, day), None)]),
            str(tmp_path),
        )
        rule_store.append(
            str(day), frame(spark, "packet_lines", [make_packet_line(day, 0)])
        )
    assert (
        count_parquet_rows(
            list_files_recursively(tmp_path / "packets/capture_date=2017-03-02")
        )
        == 1
    )


def test_publishing_does_not_rescan_message_log(spark, tmp_path):
    for batch_no in range(3):
        if batch_no == 2:
            corrupt_files(list(tmp_path.glob("batch_no=0/*.parquet")))
        lines_df = frame(spark, "packet_lines", [make_packet_line(batch_no, 0)])
        publish.publish_packet_lines(lines_df, FolderBroker(spark, str(tmp_path)))
    assert spark.read.parquet(f"{tmp_path}/batch_no=2").first().offset == 2


def count_rows_per_file(folder):
    return [
        pq.read_metadata(file).num_rows for file in folder.glob("records/*/*/[!.]*")
    ]


def test_many_rule_sets_are_applied_in_chunks(spark, monkeypatch):
    rules = [(n, f"set {n}", 1, "digit", f"({n})") for n in range(10_050)]
    rule_sets = valid_rule_sets(frame(spark, "extraction_rules", rules))
    assert len(rule_sets) == len(rules)
    monkeypatch.setattr(extraction, "_RULES_PER_SCAN", 4)
    selected_rule_sets = {f"set {n}": rule_sets[f"set {n}"] for n in range(10)}
    extracted_df = extraction.extract_with_rule_sets(
        frame(spark, "line_id BIGINT, line STRING", [(1, "3 9")]), selected_rule_sets
    )
    expected = [(1, f"set {n}", [str(n) if n in (3, 9) else None]) for n in range(10)]
    assert_same_rows(extracted_df.drop("errors"), expected)
