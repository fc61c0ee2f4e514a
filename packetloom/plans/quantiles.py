"""Compute exact quantiles from a histogram, without sorting or collecting a group's raw rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from packetloom.functions.columns import ColumnOrName


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: ColumnOrName
) -> DataFrame:
    """Add the cumulative and total counts used by :func:`percentile`. Expects one row per group and distinct value."""
    group_window = Window.partitionBy(*keys)
    return histogram.withColumns(
        {
            "_at_or_below": F.sum(count_col).over(group_window.orderBy(value_col)),
            "_all": F.sum(count_col).over(group_window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return a nearest-rank percentile aggregate: the value at rank ceil(percent * n / 100) of n ascending values."""
    return F.min(
        when(col("_at_or_below") * 100 >= col("_all") * percent, col(value_col))
    )
