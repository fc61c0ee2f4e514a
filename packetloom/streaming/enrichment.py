"""Enrich live packets with log entries and help desk tickets for their source hosts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from packetloom.functions.clock import HOUR, MINUTE, period_index, interval_seconds
from packetloom.functions.columns import all_not_null, null_if_empty, trim_whitespace
from packetloom.operators.packets import parse_feed_packets
from packetloom.plans.ordering import (
    max_before,
    position_block,
    with_running_aggregates,
)
from packetloom.storage.tables import AppendTable
from packetloom.streaming.deliveries import DeduplicatingJob, MinutePartitionedLog
from packetloom.streaming.job import BatchWriter

_ANNOTATION_KINDS = ("log", "ticket")
_ANNOTATION_SCHEMA = (
    "kind STRING, id BIGINT, host STRING, ts TIMESTAMP_NTZ, text STRING"
)
# A batch's annotations are stored as a backlog if they cover more distinct minutes than this.
_LIVE_MINUTES = 40


class EnrichmentStream(DeduplicatingJob):
    """Annotate each packet with the latest log entry and the latest ticket for its source host.

    An annotation is valid from the second after its timestamp, for ``log_age`` or ``ticket_age`` seconds. Packets are
    never buffered: each is written once, using the annotations received up to and including its own batch.
    Annotations without a host or a timestamp are ignored.
    """

    identity = "id BIGINT, kind STRING"
    SCHEMA = """
        line_id BIGINT, sensor STRING, ts TIMESTAMP_NTZ, source STRING, destination STRING, flags STRING,
        length BIGINT, log_id BIGINT, log_ts TIMESTAMP_NTZ, log_text STRING,
        ticket_id BIGINT, ticket_ts TIMESTAMP_NTZ, ticket_text STRING"""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        log_age: int = 5 * MINUTE,
        ticket_age: int = HOUR,
    ):
        super().__init__(spark, folder)
        self._ages = dict(zip(_ANNOTATION_KINDS, (log_age, ticket_age)))
        self._enriched = AppendTable(spark, f"{folder}/enriched", self.SCHEMA)
        self._notes = {
            kind: MinutePartitionedLog(
                spark, f"{folder}/{kind}_notes", _ANNOTATION_SCHEMA
            )
            for kind in _ANNOTATION_KINDS
        }

    def prepare(
        self, lines: DataFrame, log_entries: DataFrame, tickets: DataFrame
    ) -> DataFrame:
        packet = struct("sensor", "source", "destination", "flags", "length").alias(
            "packet"
        )
        kind = lit("packet").alias("kind")
        host = col("src_ip").alias("host")
        packets = parse_feed_packets(lines, kind, host, "received_at", packet)
        common_cols = ("host", "received_at", "ts")
        annotations_df = log_entries.selectExpr(
            "'log' AS kind", "entry_id AS id", *common_cols, "message AS text"
        ).union(tickets.selectExpr("'ticket'", "ticket_id", *common_cols, "subject"))
        annotations_df = annotations_df.withColumn(
            "host", null_if_empty(trim_whitespace("host"))
        ).filter(all_not_null("id", *common_cols))
        return packets.withColumnRenamed("line_id", "id").unionByName(
            annotations_df, allowMissingColumns=True
        )

    def outputs(self, last_arrival: int, summary: DataFrame) -> list[BatchWriter]:
        return [
            self._enrich,
            *(partial(self._file_notes, kind) for kind in _ANNOTATION_KINDS),
        ]

    def result(self) -> DataFrame:
        return self._enriched.read()

    def _file_notes(self, kind: str, batch: DataFrame, batch_no: int) -> None:
        annotations_df = batch.filter(col("kind") == kind).withColumn(
            "minute", period_index("ts", MINUTE)
        )
        if minute_count := annotations_df.select("minute").distinct().count():
            self._notes[kind].append(
                annotations_df,
                batch_no,
                is_backlog=minute_count > _LIVE_MINUTES or not batch_no,
            )

    def _with_earlier_notes(self, batch: DataFrame, batch_no: int) -> DataFrame:
        """Union the batch with stored annotations, reading only the minutes in its packets' lookback windows."""
        packets = batch.filter(col("kind") == "packet")
        minutes = [
            row[0]
            for row in packets.select(period_index("ts", MINUTE)).distinct().collect()
        ]
        for kind, max_age in self._ages.items():
            lookback_minutes = {
                minute - offset
                for minute in minutes
                for offset in range(max_age // MINUTE + 2)
            }
            batch = batch.unionByName(
                self._notes[kind].read(lookback_minutes, batch_no),
                allowMissingColumns=True,
            )
        return batch

    def _enrich(self, batch: DataFrame, batch_no: int) -> None:
        """Write enriched packets. Annotations are resolved per host and second to avoid join fan-out on busy hosts."""
        ts = col("ts")
        annotation = struct("ts", "id", "text")
        aggregates = (
            F.max(when(col("kind") == kind, annotation)).alias(f"new_{kind}")
            for kind in _ANNOTATION_KINDS
        )
        timeline = (
            (self._with_earlier_notes(batch, batch_no) if batch_no else batch)
            .filter(isnotnull("host"))
            .groupBy("host", period_index(ts).alias("second"))
            .agg(*aggregates)
        )
        latest_by_kind = {kind: max_before(f"new_{kind}") for kind in _ANNOTATION_KINDS}
        timeline = with_running_aggregates(
            timeline, ["host"], ["second"], position_block("second"), **latest_by_kind
        )
        annotation_cols = (
            when(
                col(f"{kind}.ts") + interval_seconds(max_age) >= ts,
                col(f"{kind}.{field}"),
            ).alias(f"{kind}_{field}")
            for kind, max_age in self._ages.items()
            for field in ("id", "ts", "text")
        )
        enriched_df = (
            batch.filter(col("kind") == "packet")
            .withColumn("second", period_index(ts))
            .join(timeline, ["host", "second"], "left")
            .select(col("id").alias("line_id"), ts, "packet.*", *annotation_cols)
        )
        self._enriched.append(enriched_df, batch_no)
