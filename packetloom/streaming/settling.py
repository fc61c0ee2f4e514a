"""Stateful aggregation that never drops late data and whose cost scales with batch size rather than history.

The watermark (``horizon``) lags the latest arrival by ``late_after`` seconds. It uses the collector's clock, so sensor
timestamps cannot advance it. Rows that an event after the watermark could still update are *open* and live in a small
table that each batch rewrites. All others are *finalized*: they are appended to a log once and no batch rereads them.

Events older than the watermark, such as those from replayed files, are *late* and are appended to a third table,
``stragglers``. They are merged on read with the rows that share their keys; all other rows pass through unchanged.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct

from packetloom.functions.clock import MICROS_PER_SECOND, epoch_micros
from packetloom.plans.parallel import run_concurrently
from packetloom.storage.tables import AppendTable, SnapshotTable
from packetloom.streaming.deliveries import DeduplicatingJob
from packetloom.streaming.job import BatchWriter, cached

# Snapshot retention: a run deletes its own open-state versions that are older than this many batches.
OPEN_VERSIONS = 100
_MIN_TIMESTAMP = -(2**63)


class WatermarkAggregationJob(DeduplicatingJob):
    """Aggregate prepared events, which must have ``ts``, into ``SCHEMA`` rows. Only rows with equal ``KEYS`` merge."""

    SCHEMA: str
    KEYS: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str, late_after: int):
        super().__init__(spark, folder)
        self.late_after = late_after
        self.log = AppendTable(spark, f"{folder}/settled", self.SCHEMA)
        self.stragglers = AppendTable(spark, f"{folder}/stragglers", self.SCHEMA)
        self._open = SnapshotTable(spark, f"{folder}/open", self.SCHEMA)

    @abstractmethod
    def rows_of(self, events: DataFrame) -> DataFrame:
        """Convert events to partial aggregates for ``combine``."""

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Merge partial aggregates. Merging in stages must give the same result as merging all at once."""

    @abstractmethod
    def open_until(self) -> Column:
        """Return the event time after which a row can no longer be updated."""

    def report(self, df: DataFrame) -> DataFrame:
        """Transform aggregated rows into the output returned to readers."""
        return df

    def outputs(self, last_arrival: int, summary: DataFrame) -> list[BatchWriter]:
        return [
            partial(self._advance, last_arrival - self.late_after * MICROS_PER_SECOND)
        ]

    def result(self) -> DataFrame:
        return self.report(self._all_rows()[0])

    def settled(self) -> DataFrame:
        """Return the finalized results, which on-time events can no longer change."""
        df, horizon = self._all_rows()
        return self.report(df.filter(epoch_micros(self.open_until()) < horizon))

    def _advance(self, horizon: int, events: DataFrame, batch_no: int) -> None:
        open_df, metadata = self._open.read_with_notes()
        if metadata.get("batch_no", -1) >= batch_no:
            return
        previous_horizon = metadata.get("horizon", _MIN_TIMESTAMP)
        horizon = max(horizon, previous_horizon)
        is_late = epoch_micros("ts") < previous_horizon
        is_final = epoch_micros(self.open_until()) < horizon

        def write_late_rows() -> None:
            if (
                metadata
                and not (late_df := self.rows_of(events.filter(is_late))).isEmpty()
            ):
                self.stragglers.append(self.combine(late_df), batch_no)

        with cached(
            self.combine(self.rows_of(events.filter(~is_late)).unionByName(open_df))
        ) as df:
            write_final_rows = partial(self.log.append, df.filter(is_final), batch_no)
            stage_open_rows = partial(
                self._open.prepare_replacement,
                df.filter(~is_final),
                batch_no=batch_no,
                horizon=horizon,
            )
            *_, commit_batch = run_concurrently(
                events.sparkSession, write_final_rows, write_late_rows, stage_open_rows
            )
        commit_batch()
        self._open.discard_own_superseded(OPEN_VERSIONS)

    def _all_rows(self) -> tuple[DataFrame, int]:
        open_df, metadata = self._open.read_with_notes()
        next_batch_no = metadata.get("batch_no", -1) + 1
        horizon = metadata.get("horizon", _MIN_TIMESTAMP)
        on_time_df = self.log.read(before_batch=next_batch_no).unionByName(open_df)
        if not self.stragglers.root.exists():
            return on_time_df, horizon
        late_df = self.stragglers.read(before_batch=next_batch_no)
        join_key = struct(*self.KEYS).alias("_key")
        matched_df, unmatched_df = (
            on_time_df.select("*", join_key)
            .join(late_df.select(join_key).distinct(), "_key", how)
            .drop("_key")
            for how in ("left_semi", "left_anti")
        )
        return (
            unmatched_df.unionByName(self.combine(matched_df.unionByName(late_df))),
            horizon,
        )
