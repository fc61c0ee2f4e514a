"""Streaming jobs that write packets from the live feed to JSON records or a typed table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from packetloom.functions.columns import named
from packetloom.operators.extraction import error_messages, extract_fields
from packetloom.operators.packets import parse_feed
from packetloom.operators.rules import ERRORS, load_rules
from packetloom.sources.broker import decode_messages
from packetloom.storage.paths import SharedPath
from packetloom.storage.tables import AppendTable
from packetloom.streaming.deliveries import DeduplicatingJob, filtered_writer
from packetloom.streaming.job import (
    BatchwiseJob,
    BatchWriter,
    Display,
    fan_out,
    preview,
)


class PacketJsonStream(BatchwiseJob):
    """Parse a stream of capture lines into JSON Lines under ``<folder>/records``.

    Each line produces one record. A failed rule yields a null field and an entry in ``errors``. ``carry`` is the
    schema of any passthrough columns, such as an id. ``also`` lists additional writers for the same records.
    Disable ``source_replays`` for a socket: each run then uses a new checkpoint and appends to the existing records.
    """

    interval = "1 second"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule_file: str | None = None,
        carry: str | None = None,
        display: Display = print,
        also: Sequence[BatchWriter] = (),
        source_replays: bool = True,
    ):
        super().__init__(spark, folder)
        self.source_replays = source_replays
        self._batches_before = 0
        self._rules = load_rules(spark, rule_file)
        self._display = display
        schema = StructType.fromDDL(carry) if carry else StructType()
        for rule in self._rules:
            schema.add(rule.name, StringType())
        schema.add(ERRORS, ArrayType(MapType(StringType(), StringType())))
        self._records = AppendTable(
            spark,
            f"{folder}/records",
            schema,
            file_format="json",
            options={"ignoreNullFields": "false"},
        )
        self._write = (
            fan_out(self._records.append, *also) if also else self._records.append
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        if not self.source_replays:
            self._batches_before = self._records.next_batch_no()
        elif SharedPath(self.spark, f"{self.folder}/runs").exists():
            raise ValueError(
                f"{self.folder} was filled from a source that cannot replay; use another folder"
            )
        records = extract_fields(lines, self._rules).withColumn(
            ERRORS, error_messages(self._rules)
        )
        return records.select(*map(named, self._records.schema.names))

    def process(self, batch: DataFrame, batch_no: int) -> None:
        if preview(batch, batch_no, self._display):
            self._write(batch, self._batches_before + batch_no)

    def result(self) -> DataFrame:
        return self._records.read()


class PacketTableStream(DeduplicatingJob):
    """Write the feed as typed packets to ``<folder>/packets``, partitioned by ``packet_date``.

    Lines without a valid timestamp are written to ``quarantine`` with their raw text.
    """

    routed_by = ("is_packet", "packet_date")
    QUARANTINE = "line_id BIGINT, sensor STRING, received_at TIMESTAMP_NTZ, line STRING"
    SCHEMA = """
        line_id BIGINT, sensor STRING, received_at TIMESTAMP_NTZ, packet_date DATE, ts TIMESTAMP_NTZ,
        source STRING, destination STRING, flags STRING, length BIGINT,
        src_ip STRING, src_port INT, dst_ip STRING, dst_port INT"""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.packets = AppendTable(
            spark, f"{folder}/packets", self.SCHEMA, "packet_date"
        )
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", self.QUARANTINE)

    def prepare(self, lines: DataFrame) -> DataFrame:
        fields = (name for name in self.packets.schema.names if name != "packet_date")
        return parse_feed(lines).select(
            *fields, when(isnull("ts"), col("line")).alias("line")
        )

    def complete(self, lines: DataFrame) -> DataFrame:
        # Fall back to the arrival date when there is no timestamp, as grouping by a null key uses more memory.
        packet_date = coalesce("ts", "received_at").cast("date")
        return lines.withColumns(
            {"is_packet": isnotnull("ts"), "packet_date": packet_date}
        )

    def outputs(self, last_arrival: int, summary: DataFrame) -> list[BatchWriter]:
        partitions = self.packets.partitions_of(summary.filter("is_packet").coalesce(1))
        return [
            partial(self._store, len(partitions)),
            filtered_writer(~col("is_packet"), self.quarantine, summary),
        ]

    def result(self) -> DataFrame:
        return self.packets.read()

    def _store(self, partition_count: int, lines: DataFrame, batch_no: int) -> None:
        if partition_count:
            self.packets.append(
                lines.filter("is_packet"), batch_no, partition_count=partition_count
            )


class TopicPacketStream(PacketTableStream):
    """Write broker messages as typed packets, deduplicated by topic, partition and offset, not by key or payload."""

    identity = "message_offset BIGINT, message_partition INT, topic STRING"
    logs_runs = True
    _ORIGIN = "topic STRING, message_partition INT, message_offset BIGINT, received_at TIMESTAMP_NTZ"
    QUARANTINE = f"{_ORIGIN}, line STRING"
    SCHEMA = f"""
        {_ORIGIN}, ts TIMESTAMP_NTZ, source STRING, destination STRING, flags STRING, length BIGINT,
        packet_date DATE"""

    def prepare(self, messages: DataFrame) -> DataFrame:
        return super().prepare(decode_messages(messages))
