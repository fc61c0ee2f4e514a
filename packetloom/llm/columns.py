"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    from_json,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    transform,
    translate,
    xxhash64,
)

from packetloom.functions.columns import ColumnOrName, let, named

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(named(column).cast("string")), lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def array_literal(values: list[int] | list[float], element_type: str) -> Column:
    """Build a constant array of any length as a single plan node, which the optimiser folds into a literal."""
    return from_json(lit(json.dumps(values)), f"ARRAY<{element_type}>")


def hash_fraction(column: ColumnOrName, seed: int) -> Column:
    """Hash a column to a pseudorandom number in [0, 1) that is stable for equal values and across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), column), 11) / 2.0**53


def window_hashes(items: Column, size: int, seed: int = 0) -> Column:
    """Return a 64-bit hash per sliding window of ``size`` items. Shorter arrays give one hash; empty arrays, none."""

    def hash_windows(array: Column) -> Column:
        window_count = least(F.size(array), greatest(F.size(array) - size + 1, lit(1)))
        return transform(
            array_repeat(lit(seed), window_count),
            lambda seed, index: xxhash64(seed, F.slice(array, index + 1, size)),
        )

    return let(items, hash_windows)


def columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the columns of ``df`` that are not in ``names``, comparing case-insensitively as Spark does."""
    excluded = {name.lower() for name in names}
    return [column for column in df.columns if column.lower() not in excluded]


def explode_records(df: DataFrame, records: Column) -> DataFrame:
    """Explode an array of structs into rows, appending its fields as columns and replacing any with the same name."""
    fields = inline(records)
    return df.select(*map(named, columns_except(df, df.select(fields).columns)), fields)


def with_struct_fields(df: DataFrame, record: Column) -> DataFrame:
    """Add or replace a column for each field of a struct. Downstream filters do not re-evaluate the struct."""
    return explode_records(df, F.array(record))
