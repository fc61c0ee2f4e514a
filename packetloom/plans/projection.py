"""Predicate pushdown barriers that prevent expensive parsing from being re-evaluated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct

from packetloom.functions.columns import ColumnOrName


def select_with_barrier(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select columns and block predicate pushdown, so downstream filters use the computed values.

    Catalyst pushes a filter below a projection by inlining the projected expressions, so each predicate on a
    parsed field would rerun that field's regular expressions. Filters are not pushed through a generator, and this
    one emits exactly one row per input within the same codegen stage. Filter on raw columns before calling this.
    """
    return df.select(*columns).select(inline(array(struct("*"))))


def distinct_with_barrier(df: DataFrame) -> DataFrame:
    """Deduplicate rows and block predicate pushdown, so all downstream branches reuse the same shuffle.

    Otherwise each branch would push its own filters below the shuffle, and scan and parse the input again.
    """
    return select_with_barrier(df.distinct(), "*")
