"""Streaming jobs that consume from and publish to broker topics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from packetloom.sources.broker import PACKET_TOPIC, Broker, Topics, decode_messages
from packetloom.storage.tables import AppendTable
from packetloom.streaming.job import BatchwiseJob, Display, cached, preview


class TopicConsumer(BatchwiseJob):
    """Decode broker messages and write each to ``<folder>/lines`` exactly once."""

    interval = "1 second"
    SCHEMA = "topic STRING, message_partition INT, message_offset BIGINT, received_at TIMESTAMP_NTZ, line STRING"

    def __init__(self, spark: SparkSession, folder: str, display: Display = print):
        super().__init__(spark, folder)
        self._display = display
        self.lines = AppendTable(spark, f"{folder}/lines", self.SCHEMA)

    def consume(
        self,
        broker: Broker,
        topics: Topics = PACKET_TOPIC,
        starting_offsets: str = "earliest",
        seconds: float = 5,
        follow: bool = False,
    ) -> bool:
        """Consume for a limited time, resuming from the checkpoint. ``starting_offsets`` applies only to the first run.

        Returns whether the run caught up with the topics.
        """
        return self.run_for(
            seconds, broker.subscribe(topics, starting_offsets), follow=follow
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return decode_messages(messages)

    def process(self, batch: DataFrame, batch_no: int) -> None:
        if preview(batch, batch_no, self._display):
            self.lines.append(batch, batch_no)

    def result(self) -> DataFrame:
        """Return lines with their topic and offset. For multi-partition topics, read ``lines`` to get the partition."""
        return self.lines.read().drop("message_partition")


class TopicPublisher(BatchwiseJob):
    """Publish a stream with one of the functions in ``jobs.publish``.

    Delivery is at-least-once: a replayed batch is sent again. Consumers can deduplicate by message key.
    """

    def __init__(
        self, spark: SparkSession, folder: str, publish: Callable[[DataFrame], None]
    ):
        super().__init__(spark, folder)
        self._publish = publish
        self._sent = AppendTable(spark, f"{folder}/sent", "rows BIGINT")

    def process(self, batch: DataFrame, batch_no: int) -> None:
        with cached(batch):
            self._publish(batch)
            self._sent.append(batch.selectExpr("count(*) AS rows"), batch_no)

    def result(self) -> DataFrame:
        """Return the number of input ``rows`` per batch. The messages themselves are stored by the broker."""
        return self._sent.read()
