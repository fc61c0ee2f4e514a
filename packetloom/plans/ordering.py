"""Skew-resistant row numbers and running aggregates within groups of any size.

A standard window function processes a whole group in one task. Here each group is split into *blocks*, contiguous
ranges of its sort order. Blocks are processed independently, and one summary row per block propagates the partial
result to later blocks. Keys must not be null; wrap a nullable key in a struct.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    isnull,
    least,
    monotonically_increasing_id,
    spark_partition_id,
)

from packetloom.functions.columns import (
    ColumnOrName,
    as_column,
    floor_div,
    zero_if_null,
)
from packetloom.plans.skew import fits_broadcast
from packetloom.storage.scratch import store

BLOCK = "_block"
_ROW = "_row"
_POSITIONS_PER_BLOCK = 1 << 16


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate that can be reapplied to its partial results, with a function to combine two partial results."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: zero_if_null(left) + zero_if_null(right)
    )


def max_before(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def min_before(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def position_block(position: ColumnOrName) -> Column:
    """Derive a block ID from an integer sort key with few duplicates per group, such as a line number."""
    return floor_div(position, _POSITIONS_PER_BLOCK)


def assign_balanced_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``BLOCK`` by range partitioning into similarly sized blocks, for sort keys of unknown distribution.

    The result is materialised because each evaluation would sample different range boundaries.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return store(partitioned_df.withColumn(BLOCK, spark_partition_id())).rows


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    block: ColumnOrName,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, excluding the current row.

    ``block`` must be non-decreasing when rows are sorted by ``order_by``.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_rows_window = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    preceding_blocks_window = (
        Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(*preceding_frame)
    )
    prefix_aggregates = {f"_carried_{name}": spec for name, spec in aggregates.items()}

    df_with_blocks = df.withColumn(BLOCK, as_column(block))
    block_prefixes = (
        df_with_blocks.groupBy(*keys, BLOCK)
        .agg(
            *(
                spec.aggregate(spec.value).alias(name)
                for name, spec in prefix_aggregates.items()
            )
        )
        .withColumns(
            {
                name: spec.aggregate(name).over(preceding_blocks_window)
                for name, spec in prefix_aggregates.items()
            }
        )
        .dropna(how="all", subset=list(prefix_aggregates))
    )
    partial_results = df_with_blocks.withColumns(
        {
            name: spec.aggregate(spec.value).over(preceding_rows_window)
            for name, spec in aggregates.items()
        }
    )
    combined_cols = (
        spec.combine(col(name), col(prefix_col)).alias(name)
        for name, (prefix_col, spec) in zip(aggregates, prefix_aggregates.items())
    )
    # The rows are already partitioned by block, so this join shuffles only the per-block prefix aggregates.
    return partial_results.join(block_prefixes, [*keys, BLOCK], "left").select(
        *df.columns, *combined_cols
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Number the rows of each group from 1, as ``row_number`` does. Without keys, all rows are one group."""
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    indexed_df = store(
        sorted_df.withColumns(
            {BLOCK: spark_partition_id(), _ROW: monotonically_increasing_id()}
        )
    ).rows
    # A group has one summary row per block, so even a global window is small.
    cumulative_window = Window.partitionBy(*(keys or [isnull(BLOCK)])).orderBy(BLOCK)
    offsets = store(
        indexed_df.groupBy(*keys, BLOCK)
        .agg(count("*").alias("_size"), F.max(_ROW).alias("_last"))
        .select(
            *keys,
            BLOCK,
            (F.sum("_size").over(cumulative_window) - col("_last")).alias("_offset"),
        )
    )
    # Blocks are balanced, so the join needs no salting even when the offsets are too large to broadcast.
    df_with_offsets = indexed_df.join(
        broadcast(offsets.rows) if fits_broadcast(offsets) else offsets.rows,
        [*keys, BLOCK],
    )
    return df_with_offsets.select(*df.columns, (col(_ROW) + col("_offset")).alias(name))
