"""Deduplicate messages across micro-batches, no matter how late a duplicate arrives.

Spark's ``dropDuplicates`` either keeps every id in executor state forever or, with a watermark, silently
drops late rows. Collectors backfill old files, so no watermark is safe here. Processed ids are instead stored
in a log partitioned by minute, and each batch reads only the minutes and id range that it covers.
"""

from __future__ import annotations

from abc import abstractmethod
from collections import Counter
from collections.abc import Collection, Sequence
from contextlib import ExitStack
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lag, lead, lit
from pyspark.sql.types import StructType

from packetloom.functions.clock import HOUR, MINUTE, epoch_micros, period_index
from packetloom.functions.columns import ColumnOrName, floor_div
from packetloom.plans.parallel import run_concurrently
from packetloom.storage.tables import AppendTable
from packetloom.streaming.job import BatchwiseJob, BatchWriter, cached

_MINUTES_PER_HOUR = HOUR // MINUTE
# A batch is treated as a backlog unless a single minute holds at least this fraction of its rows.
_LIVE_SHARE = 0.25
# Id ranges never cross a block boundary. This avoids skew from a busy sender and limits the ranges compared per id.
_IDS_PER_BLOCK = 128


class MinutePartitionedLog:
    """An append-only log that can be read by epoch ``minute`` without listing unrelated partitions.

    Live batches are partitioned by minute. Backlog batches are partitioned by hour to avoid many small files.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._live = AppendTable(
            spark, f"{folder}/by_minute", f"{schema}, minute BIGINT", "minute"
        )
        self._backlog = AppendTable(
            spark, f"{folder}/by_hour", f"{schema}, minute BIGINT, hour BIGINT", "hour"
        )

    def append(self, df: DataFrame, batch_no: int, is_backlog: bool) -> None:
        table = self._backlog if is_backlog else self._live
        table.append(
            df.withColumn("hour", floor_div("minute", _MINUTES_PER_HOUR)), batch_no
        )

    def read(self, minutes: Collection[int], before_batch: int) -> DataFrame:
        """Return the rows for the given minutes. Rows from minutes in between may also be included."""
        backlog_df = self._backlog.read(
            {minute // _MINUTES_PER_HOUR for minute in minutes}, before_batch
        ).drop("hour")
        in_range = col("minute").between(
            min(minutes, default=0), max(minutes, default=0)
        )
        return self._live.read(minutes, before_batch).union(backlog_df.filter(in_range))


class DeduplicatingJob(BatchwiseJob):
    """A job that deduplicates messages before passing them to its ``outputs``.

    Prepared rows must have ``received_at``. Rows with the same ``identity`` columns must also have the same
    ``identity_time``. The first identity column should increase over time, like a sequence number. If its values are
    mostly consecutive, set ``logs_runs`` to log one row per contiguous id range, ending at ``last_id``.
    """

    identity = "line_id BIGINT"
    identity_time = "received_at"
    logs_runs = False
    # Low-cardinality columns that the outputs use to route rows.
    routed_by: Sequence[str] = ()

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        log_schema = (
            f"{self.identity}, last_id BIGINT" if self.logs_runs else self.identity
        )
        self._delivered = MinutePartitionedLog(spark, f"{folder}/delivered", log_schema)
        self._key = [*StructType.fromDDL(self.identity).names, "minute"]

    @abstractmethod
    def outputs(self, last_arrival: int, summary: DataFrame) -> list[BatchWriter]:
        """Return the writers to run concurrently on a batch's new messages.

        ``last_arrival`` is the batch's latest ``received_at`` in epoch microseconds. ``summary`` has one row per
        combination of minute and ``routed_by`` values in the new messages. It is a local table, so querying it
        does not scan the batch.
        """

    def without_copies(self, batch: DataFrame) -> DataFrame:
        return batch.distinct()

    def complete(self, messages: DataFrame) -> DataFrame:
        """Add derived columns to the new messages. They are computed once for all outputs and never shuffled."""
        return messages

    def process(self, batch: DataFrame, batch_no: int) -> None:
        incoming_df = self.without_copies(batch).withColumn(
            "minute", period_index(self.identity_time, MINUTE)
        )
        with ExitStack() as stack:
            new_df, minute_stats = incoming_df, []
            if batch_no:
                minute_stats = self._summarize_minutes(
                    stack.enter_context(cached(incoming_df))
                ).collect()
                if not minute_stats:
                    return
                new_df = self._not_seen(incoming_df, minute_stats, batch_no)
            new_df = stack.enter_context(cached(self.complete(new_df)))
            # This also materializes the cache. Otherwise each writer would recompute the join.
            summary = _as_local_table(self._summarize_minutes(new_df, *self.routed_by))
            # In the first batch every message is new, so the summary covers the whole batch.
            if minute_stats := minute_stats or summary.collect():
                writers = self.outputs(
                    max(row.last_arrival for row in minute_stats), summary
                )
                if not summary.isEmpty():
                    writers = [
                        partial(self._remember, is_backlog=_is_backlog(minute_stats)),
                        *writers,
                    ]
                run_concurrently(
                    batch.sparkSession,
                    *(partial(write, new_df, batch_no) for write in writers),
                )

    def _summarize_minutes(self, df: DataFrame, *keys: str) -> DataFrame:
        aggregates = (
            count("*"),
            F.min(self._key[0]),
            F.max(self._key[0]),
            F.max(epoch_micros("received_at")),
        )
        return (
            df.groupBy("minute", *keys)
            .agg(*aggregates)
            .toDF("minute", *keys, "size", "low", "high", "last_arrival")
        )

    def _remember(self, new_df: DataFrame, batch_no: int, is_backlog: bool) -> None:
        self._delivered.append(
            _to_id_ranges(new_df, *self._key) if self.logs_runs else new_df,
            batch_no,
            is_backlog,
        )

    def _not_seen(
        self, incoming_df: DataFrame, minute_stats: list[Row], batch_no: int
    ) -> DataFrame:
        id_bounds = [
            bound
            for row in minute_stats
            for bound in (row.low, row.high)
            if bound is not None
        ]
        id_col = col(self._key[0])
        min_id = min(id_bounds, default=None)
        max_id = max(id_bounds, default=None)
        seen_df = self._delivered.read(
            [row.minute for row in minute_stats], before_batch=batch_no
        )
        if self.logs_runs:
            block_start = _block(lit(min_id)) * _IDS_PER_BLOCK
            return _exclude_id_ranges(
                incoming_df,
                seen_df.filter(id_col.between(block_start, max_id)),
                *self._key,
            )
        return incoming_df.join(
            seen_df.filter(id_col.between(min_id, max_id)), self._key, "left_anti"
        )


def _as_local_table(small_df: DataFrame) -> DataFrame:
    """Collect a small DataFrame into a local table that Spark can filter and collect without running a job."""
    rows = small_df.collect()
    table = pa.table({name: [row[name] for row in rows] for name in small_df.columns})
    return small_df.sparkSession.createDataFrame(table, small_df.schema)


def _is_backlog(minute_stats: list[Row]) -> bool:
    row_counts = Counter()
    for row in minute_stats:
        row_counts[row.minute] += row.size
    return max(row_counts.values()) < _LIVE_SHARE * row_counts.total()


def _block(id_col: ColumnOrName) -> Column:
    return floor_div(id_col, _IDS_PER_BLOCK)


def _to_id_ranges(df: DataFrame, id_col: str, *keys: str) -> DataFrame:
    """Collapse consecutive ids with the same ``keys`` and block into ranges from ``id_col`` to ``last_id``."""
    block_window = Window.partitionBy("_block", *keys).orderBy(id_col)
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.select(id_col, *keys, _block(id_col).alias("_block"))
        .withColumns(
            {
                "_previous": lag(id_col).over(block_window),
                "_highest": F.max(id_col).over(full_window),
            }
        )
        .filter(isnull("_previous") | (col(id_col) - col("_previous") > 1))
        .select(
            id_col,
            *keys,
            coalesce(lead("_previous").over(block_window), "_highest").alias("last_id"),
        )
    )


def _exclude_id_ranges(
    df: DataFrame, ranges_df: DataFrame, id_col: str, *keys: str
) -> DataFrame:
    """Drop rows whose id is in a range with the same ``keys``. A range with a null ``last_id`` is a single id."""
    first_id = ranges_df[id_col]
    last_id = coalesce(ranges_df["last_id"], ranges_df[id_col])
    same_block = [
        _block(df[id_col]) == _block(first_id),
        *(df[key] == ranges_df[key] for key in keys),
    ]
    return df.join(
        ranges_df, [*same_block, df[id_col].between(first_id, last_id)], "left_anti"
    )


def filtered_writer(
    condition: Column, table: AppendTable, summary: DataFrame | None = None
) -> BatchWriter:
    """Return a writer that appends the rows matching ``condition`` to ``table``, without creating empty files.

    If given, ``summary`` is checked for matches instead of the batch. It must have the columns used in ``condition``.
    """

    def write(batch: DataFrame, batch_no: int) -> None:
        if not (batch if summary is None else summary).filter(condition).isEmpty():
            table.append(batch.filter(condition), batch_no)

    return write
