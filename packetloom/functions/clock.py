"""Time arithmetic on ``TIMESTAMP_NTZ`` values interpreted as UTC.

``date_trunc``, ``timestampdiff`` and ``date_format`` convert through the session time zone and shift times that
fall into a daylight-saving gap. These expressions use interval arithmetic, which is independent of session settings.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    pmod,
    rpad,
    timestamp_add,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from packetloom.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_FLOOR_OFFSET_SECONDS = 10**11
_TIME_OF_DAY_PATTERN = r"^(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}\z"


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal; ``lit`` would interpret the value in the system time zone."""
    return lit(dt.isoformat()).cast("timestamp_ntz")


def interval_seconds(seconds: int) -> Column:
    return expr(f"INTERVAL '{seconds}' SECOND")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return call_function(
        "div", as_column(end) - as_column(start), expr("INTERVAL '0.000001' SECOND")
    )


def epoch_micros(ts: ColumnOrName) -> Column:
    return micros_between(expr(_EPOCH), ts)


def from_epoch_micros(micros: ColumnOrName) -> Column:
    return timestamp_add("MICROSECOND", micros, expr(_EPOCH))


def period_index(ts: ColumnOrName, period_seconds: int = 1) -> Column:
    """Return the index of the fixed-length period containing ``ts``, counted from the Unix epoch."""
    # Use an origin before all valid dates so that truncating division acts as floor division.
    offset_periods = _FLOOR_OFFSET_SECONDS // period_seconds
    origin = expr(f"{_EPOCH} - INTERVAL '{offset_periods * period_seconds}' SECOND")
    return (
        call_function("div", as_column(ts) - origin, interval_seconds(period_seconds))
        - offset_periods
    )


def period_start(index: ColumnOrName, period_seconds: int = 1) -> Column:
    return from_epoch_micros(as_column(index) * (period_seconds * MICROS_PER_SECOND))


def floor_time(ts: ColumnOrName, period_seconds: int = 1) -> Column:
    return period_start(period_index(ts, period_seconds), period_seconds)


def to_timestamp_ltz(ts: ColumnOrName) -> Column:
    """Return the same instant as a ``TIMESTAMP``, the type required by watermarks and brokers."""
    return timestamp_micros(epoch_micros(ts))


def from_timestamp_ltz(ts: ColumnOrName) -> Column:
    return from_epoch_micros(unix_micros(ts))


def parse_time_of_day_micros(text: ColumnOrName) -> Column:
    """Parse ``HH:MM:SS.f`` with 1 to 6 fractional digits into microseconds since midnight; null if invalid."""
    text = as_column(text)
    hour, minute, second = (
        text.substr(position, 2).cast("long") for position in (1, 4, 7)
    )
    micros = rpad(text.substr(10, 6), 6, "0").cast("long")
    total_seconds = hour * HOUR + minute * MINUTE + second
    return when(
        text.rlike(_TIME_OF_DAY_PATTERN), total_seconds * MICROS_PER_SECOND + micros
    )


def timestamp_on_date(date: ColumnOrName, time_of_day: ColumnOrName) -> Column:
    """Combine the capture date and a time of day into a timestamp, since capture text has no dates."""
    return from_epoch_micros(
        unix_date(date) * (DAY * MICROS_PER_SECOND)
        + parse_time_of_day_micros(time_of_day)
    )


def nearest_timestamp(arrival_ts: ColumnOrName, time_of_day: ColumnOrName) -> Column:
    """Return the timestamp with this time of day nearest to ``arrival_ts``, choosing the earlier on a tie.

    This infers the correct date for a live feed that crosses midnight.
    """
    half_day = DAY * MICROS_PER_SECOND // 2
    earliest = epoch_micros(arrival_ts) - half_day
    return from_epoch_micros(
        earliest
        + pmod(parse_time_of_day_micros(time_of_day) - earliest, lit(2 * half_day))
    )
