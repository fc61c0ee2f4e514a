"""Message topics backed by Kafka, or by a directory with the same schema when no broker is available.

A message has a ``timestamp`` and a binary ``key`` and ``value``, and is identified by ``topic``, ``partition`` and
``offset``. Reads support any number of partitions. Publishing writes only to partition 0 to keep each topic ordered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    regexp_replace,
    xxhash64,
)

from packetloom.functions.clock import from_timestamp_ltz, to_timestamp_ltz
from packetloom.functions.columns import ColumnOrName, as_column
from packetloom.plans.ordering import with_row_number
from packetloom.plans.skew import lookup_join
from packetloom.storage.scratch import MaterializedFrame, scratch_scope, store
from packetloom.storage.tables import AppendTable, SnapshotTable

MESSAGE_SCHEMA = "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP_LTZ, key BINARY, value BINARY"
PACKET_TOPIC = "%s-pcap"
HEARTBEAT_TOPIC = "%s-heartbeat"

# A list of topic names, or a format string such as PACKET_TOPIC to match every sensor's topic.
Topics = Sequence[str] | str


def _topic_regex(topic_format: str) -> str:
    return "^" + ".*".join(map(re.escape, topic_format.split("%s"))) + "$"


def encode_messages(
    df: DataFrame,
    topic_format: str,
    sent_at: ColumnOrName,
    key: ColumnOrName,
    value: ColumnOrName,
) -> DataFrame:
    """Add all message columns except the offset. ``%s`` in ``topic_format`` is replaced with the sensor name."""
    return df.withColumns(
        {
            "topic": format_string(topic_format, "sensor"),
            "partition": lit(0),
            "timestamp": to_timestamp_ltz(sent_at),
            "key": as_column(key).cast("string").cast("binary"),
            "value": as_column(value).cast("binary"),
        }
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode message values into text lines, preserving topic, partition, offset and timestamp."""
    return messages.select(
        "topic",
        col("partition").alias("message_partition"),
        col("offset").alias("message_offset"),
        from_timestamp_ltz("timestamp").alias("received_at"),
        col("value").cast("string").alias("line"),
    )


def as_packet_lines(messages: DataFrame, key_is_id: bool = False) -> DataFrame:
    """Convert packet messages to the ``packet_lines`` schema, hashing topic, partition and offset into ``line_id``.

    Set ``key_is_id`` only for topics written by ``publish_packet_lines``. The message key is then used as
    ``line_id``, so republished lines can be deduplicated.
    """
    line_id = xxhash64("topic", "partition", "offset")
    return messages.select(
        (
            coalesce(col("key").cast("string").try_cast("long"), line_id)
            if key_is_id
            else line_id
        ).alias("line_id"),
        regexp_replace("topic", PACKET_TOPIC % "" + r"\z", "").alias("sensor"),
        from_timestamp_ltz("timestamp").alias("received_at"),
        col("value").cast("string").alias("line"),
    )


def as_heartbeats(messages: DataFrame) -> DataFrame:
    """Convert heartbeat messages to the ``heartbeats`` schema."""
    return decode_messages(messages).select(
        xxhash64("topic", "message_partition", "message_offset").alias("message_id"),
        "topic",
        "received_at",
        col("line").alias("message"),
    )


@dataclass(frozen=True)
class KafkaBroker:
    """Kafka-backed broker. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    messages_per_batch: int = 10_000_000
    messages_per_task: int = 100_000
    messages_per_slice: int = 1_000_000

    def subscription(self, topics: Topics, starting_offsets: str) -> dict[str, str]:
        """Build the options for Spark's Kafka source."""
        topic_option = (
            {"subscribePattern": _topic_regex(topics)}
            if isinstance(topics, str)
            else {"subscribe": ",".join(topics)}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "startingOffsets": starting_offsets,
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
            # Lets multiple tasks read a hot partition in parallel.
            "maxRecordsPerPartition": str(self.messages_per_task),
            **topic_option,
        }

    def subscribe(
        self, topics: Topics, starting_offsets: str = "earliest"
    ) -> DataFrame:
        messages = self.spark.readStream.load(
            format="kafka", **self.subscription(topics, starting_offsets)
        )
        return messages.select(
            "topic", "partition", "offset", "timestamp", "key", "value"
        )

    @scratch_scope()
    def publish(self, messages: DataFrame, order_by: Sequence[ColumnOrName]) -> None:
        for slice_df in producer_slices(messages, order_by, self.messages_per_slice):
            slice_df.write.save(
                format="kafka",
                mode="append",
                **{"kafka.bootstrap.servers": self.servers},
            )


def producer_slices(
    messages: DataFrame, order_by: Sequence[ColumnOrName], size: int
) -> Iterator[DataFrame]:
    """Yield messages in ordered slices, since Kafka only guarantees ordering per producer and partition.

    Sorting and row numbering are distributed. Each slice holds the next ``size`` messages of every topic, with
    each topic in a single task, and must be written before the next slice.
    """
    record_cols = ("topic", "partition", "key", "value")
    row_number = col("_number")
    numbered_df = store(
        with_row_number(messages, ["topic"], order_by, "_number").select(
            *record_cols, row_number
        )
    ).rows
    for slice_start in range(
        0, numbered_df.agg(F.max(row_number)).first()[0] or 0, size
    ):
        slice_df = numbered_df.filter(
            row_number.between(slice_start + 1, slice_start + size)
        )
        yield slice_df.repartition("topic").sortWithinPartitions(
            "topic", row_number
        ).select(*record_cols)


class FolderBroker:
    """Parquet-backed broker. Offsets are stored with the messages, so tasks can write to a topic in parallel."""

    def __init__(self, spark: SparkSession, folder: str, files_per_batch: int = 1000):
        self._log = AppendTable(spark, folder, MESSAGE_SCHEMA)
        self._ends = SnapshotTable(
            spark, f"{folder}/_ends", "topic STRING, _last BIGINT"
        )
        self._files_per_batch = files_per_batch

    def subscribe(
        self, topics: Topics, starting_offsets: str = "earliest"
    ) -> DataFrame:
        if starting_offsets != "earliest":
            raise ValueError("a folder of messages can only be read from 'earliest'")
        topic = col("topic")
        topic_filter = (
            topic.rlike(_topic_regex(topics))
            if isinstance(topics, str)
            else topic.isin(list(topics))
        )
        return self._log.read_stream(self._files_per_batch).filter(topic_filter)

    @scratch_scope()
    def publish(self, messages: DataFrame, order_by: Sequence[ColumnOrName]) -> None:
        """Append messages to each topic, assigning the next contiguous offsets according to ``order_by``."""
        numbered_df = with_row_number(messages, ["topic"], order_by, "_number")
        last_offset = lit(-1)
        if batch_count := self._log.next_batch_no():
            numbered_df = lookup_join(
                numbered_df, self._last_offsets(batch_count), ["topic"], "left"
            )
            last_offset = coalesce("_last", last_offset)
        self.mirror(numbered_df.withColumn("offset", last_offset + col("_number")))

    def mirror(self, messages: DataFrame) -> None:
        """Append messages that already have their offsets."""
        self._log.append(messages)

    def messages(self) -> DataFrame:
        return self._log.read()

    def _last_offsets(self, batch_count: int) -> MaterializedFrame:
        """Update and return each topic's last offset, scanning only batches appended since the previous snapshot."""
        snapshot_df, metadata = self._ends.read_with_notes()
        appended_df = self._log.read_batches(
            range(metadata.get("batches", 0), batch_count)
        ).filter(col("partition") == 0)
        offsets_df = (
            snapshot_df.union(appended_df.select("topic", "offset"))
            .groupBy("topic")
            .agg(F.max("_last").alias("_last"))
        )
        materialized_offsets = store(offsets_df)
        self._ends.replace(materialized_offsets.rows, batches=batch_count)
        self._ends.discard_own_superseded()
        return materialized_offsets


Broker = KafkaBroker | FolderBroker
