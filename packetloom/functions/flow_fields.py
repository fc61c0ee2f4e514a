"""Parse the string fields of a flow report into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_replace,
    replace,
    trim,
    when,
)

from packetloom.functions.columns import ColumnOrName, null_if_empty, trim_whitespace

# Replacements applied to a header name in order, after trimming and before lowercasing.
HEADER_REPLACEMENTS = {" ": "_", "/s": "_per_s"}

_YEAR = r"((?!0000)\d{4})"
_SLASH_TIMESTAMP_PATTERN = rf"(\d\d?)/(\d\d?)/{_YEAR} (\d\d?:\d\d(?::\d\d)?)"
_ISO_TIMESTAMP_PATTERN = rf"{_YEAR}-(\d\d)-(\d\d) (\d\d:\d\d:\d\d)"
_RATE = r"^(?:Infinity|[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\z"


def normalize_header(name: Column) -> Column:
    """Normalise a header name, e.g. ``' Flow Bytes/s'`` to ``'flow_bytes_per_s'``."""
    name = trim_whitespace(name)
    for old, new in HEADER_REPLACEMENTS.items():
        name = replace(name, lit(old), lit(new))
    return lower(name)


def parse_flow_time(text: ColumnOrName, day_first: bool = False) -> Column:
    """Parse ``M/d/yyyy H:mm[:ss]`` or ``yyyy-MM-dd HH:mm:ss``; null for anything else."""
    # A single regex pass rewrites either format as y-M-d. Other input is reduced to separators, which cast to null.
    replacement = "$3$5-$2$6-$1$7 $4$8" if day_first else "$3$5-$1$6-$2$7 $4$8"
    return regexp_replace(
        text,
        rf"(?s)^(?:{_SLASH_TIMESTAMP_PATTERN}|{_ISO_TIMESTAMP_PATTERN}|.*)\z",
        replacement,
    ).try_cast("timestamp_ntz")


def rate_is_missing(text: ColumnOrName) -> Column:
    """Return true if the rate is null, blank or ``NaN``. Malformed values do not count as missing."""
    return coalesce(trim(text), lit("")).isin("", "NaN")


def parse_rate(text: ColumnOrName) -> Column:
    """Parse a rate in bytes per second, possibly infinite; null if missing or malformed."""
    trimmed = trim(text)
    return when(trimmed.rlike(_RATE), trimmed.cast("double"))


def clean_label(label: ColumnOrName) -> Column:
    return null_if_empty(lower(trim(label)))
