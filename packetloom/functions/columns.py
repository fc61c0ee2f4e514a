"""General-purpose column helpers."""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    call_function,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    transform,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true if none of the columns is null."""
    return reduce(operator.and_, (isnotnull(column) for column in columns))


def zero_if_null(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def floor_div(value: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division by a positive divisor, rounding towards negative infinity."""
    value, divisor = as_column(value), lit(divisor)
    return call_function("div", value, divisor) - (value % divisor < 0).cast("long")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per branch and lambda."""
    return transform(array(value), func)[0]


def concat_parts(*parts: Column | str) -> Column:
    """Concatenate string literals and columns; null if any column is null."""
    return concat(
        *(lit(part) if isinstance(part, str) else part.cast("string") for part in parts)
    )


def null_if_empty(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def regexp_extract_or_null(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, or null if none. Use only for groups that cannot be empty."""
    return null_if_empty(regexp_extract(text, pattern, group))


def trim_whitespace(text: ColumnOrName) -> Column:
    """Trim ASCII whitespace; Spark's built-in ``trim`` removes only spaces."""
    return btrim(text, lit(" \t\n\x0b\x0c\r"))
