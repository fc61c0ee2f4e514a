"""Parse and aggregate sensor telemetry: heartbeat messages and ``mpstat`` CPU reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    arrays_zip,
    avg,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    dayname,
    format_string,
    get,
    isnotnull,
    lit,
    ltrim,
    map_from_entries,
    monthname,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    to_json,
    transform,
    try_element_at,
    when,
)

from packetloom.functions.clock import HOUR, MINUTE, period_index, period_start
from packetloom.functions.columns import (
    ColumnOrName,
    all_not_null,
    as_column,
    regexp_extract_or_null,
)
from packetloom.plans.projection import select_with_barrier
from packetloom.plans.sessions import merge_spans

# Sensors send a heartbeat every four seconds and are considered down after three intervals without one.
HEARTBEAT_TIMEOUT_SECONDS = 12

# A heartbeat is the output of `date` in the C locale followed by ": beep".
_WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
_MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]
_HEARTBEAT_REGEX = rf"^({'|'.join(_WEEKDAYS)}) ({'|'.join(_MONTHS)}) [ \d]\d \d\d:\d\d:\d\d UTC (?!0000)\d{{4}}: beep\z"
_HEARTBEAT_FORMAT = "%s %s %2d %s UTC %04d: beep"


def format_heartbeat(ts: ColumnOrName) -> Column:
    """Write a time as ``Tue Mar  7 23:58:04 UTC 2017: beep``."""
    time_of_day = substring_index(as_column(ts).cast("string"), " ", -1).substr(1, 8)
    return format_string(
        _HEARTBEAT_FORMAT,
        dayname(ts),
        monthname(ts),
        F.day(ts),
        time_of_day,
        F.year(ts),
    )


def parse_heartbeats(messages: DataFrame) -> DataFrame:
    """Add ``sensor`` from the topic and ``ts`` from the message. Each is null if it cannot be parsed."""
    message = col("message")
    month = array_position(lit(_MONTHS), message.substr(5, 3))
    day = ltrim(message.substr(9, 2))
    time_of_day = message.substr(12, 8)
    year = message.substr(25, 4)
    ts_string = when(
        message.rlike(_HEARTBEAT_REGEX),
        concat_ws(" ", concat_ws("-", year, month, day), time_of_day),
    )
    sensor = regexp_extract_or_null("topic", r"(?s)^(.+)-heartbeat\z")
    return select_with_barrier(
        messages,
        "*",
        sensor.alias("sensor"),
        ts_string.try_cast("timestamp_ntz").alias("ts"),
    )


def valid_heartbeats(messages: DataFrame) -> DataFrame:
    """Return ``sensor`` and ``ts`` for messages where both can be parsed, keeping duplicates."""
    return (
        parse_heartbeats(messages.select("topic", "message"))
        .filter(all_not_null("sensor", "ts"))
        .select("sensor", "ts")
    )


def uptime_spans(
    heartbeats: DataFrame, gap_seconds: int = HEARTBEAT_TIMEOUT_SECONDS
) -> DataFrame:
    """Sessionise deduplicated heartbeats into uptime spans, splitting on gaps longer than ``gap_seconds``."""
    return merge_uptime_spans(heartbeats_to_spans(heartbeats), gap_seconds)


def heartbeats_to_spans(heartbeats: DataFrame) -> DataFrame:
    return heartbeats.selectExpr(
        "sensor", "ts AS first_beat", "ts AS last_beat", "1L AS beats"
    )


def merge_uptime_spans(
    spans: DataFrame, gap_seconds: int = HEARTBEAT_TIMEOUT_SECONDS
) -> DataFrame:
    """Merge each sensor's spans that are at most ``gap_seconds`` apart. The spans must not share heartbeats."""
    spans = spans.withColumnsRenamed({"first_beat": "first_ts", "last_beat": "last_ts"})
    merged = merge_spans(spans, ["sensor"], gap_seconds, {"beats": F.sum}, stretch=HOUR)
    return merged.withColumnsRenamed({"first_ts": "first_beat", "last_ts": "last_beat"})


def parse_cpu_reports(reports: DataFrame) -> DataFrame:
    """Parse each ``report`` into string fields named by its own header, and add a ``parsed`` flag.

    A report has a banner with the date, an empty line, a header line and a value line. The time and its AM/PM
    marker appear in both of the last two lines; all other header tokens become ``metric_names``.
    """
    lines = col("_lines")
    names = col("_names")
    values = col("_values")
    pairs = arrays_zip(
        names.alias("name"), F.slice(values, 1, array_size(names)).alias("value")
    )

    def split_line(line_no: int) -> Column:
        return regexp_extract_all(get(lines, line_no), lit("[^ ]+"), 0)

    def is_time(pair: Column) -> Column:
        return pair["name"].contains(":")

    def is_ampm(pair: Column) -> Column:
        return ~is_time(pair) & pair["name"].contains("M")

    def get_last_value(matching_pairs: Column) -> Column:
        return try_element_at(matching_pairs, lit(-1))["value"]

    return (
        reports.withColumn("_lines", split("report", "\n"))
        .withColumns(
            {
                "date": regexp_extract_or_null(get(lines, 0), r"(\d\d/\d\d/\d{4})"),
                "_names": split_line(2),
                "_values": split_line(3),
            }
        )
        .withColumn("_pairs", pairs)
        .withColumn(
            "_metrics", F.filter("_pairs", lambda pair: ~is_time(pair) & ~is_ampm(pair))
        )
        .select(
            *reports.columns,
            (isnotnull("date") & (array_size(values) >= array_size(names)))
            .eqNullSafe(True)
            .alias("parsed"),
            "date",
            get_last_value(F.filter("_pairs", is_time)).alias("time"),
            get_last_value(F.filter("_pairs", is_ampm)).alias("ampm"),
            transform("_metrics", lambda pair: replace(pair["name"], lit("%"))).alias(
                "metric_names"
            ),
            col("_metrics.value").alias("metric_values"),
        )
    )


def cpu_reports_as_json(parsed_reports: DataFrame) -> DataFrame:
    """Serialise each parsed report to a flat JSON object in ``value``, keeping the first of any duplicate keys."""
    metadata_fields = {
        "instance": "sensor",
        "date": "date",
        "time": "time",
        "ampm": "ampm",
    }
    entries = F.filter(
        arrays_zip("keys", "values"),
        lambda entry, index: entry["values"].isNotNull()
        & (array_position("keys", entry["keys"]) == index + 1),
    )
    return parsed_reports.select(
        concat(lit(list(metadata_fields)), "metric_names").alias("keys"),
        concat(array(*metadata_fields.values()), "metric_values").alias("values"),
    ).select(to_json(map_from_entries(entries)).alias("value"))


def cpu_samples(reports: DataFrame) -> DataFrame:
    """Return ``report_id, sensor, ts, idle, busy`` for reports with a valid time and idle value, keeping duplicates."""
    idle_position = array_position("metric_names", "idle").cast("int")
    parsed_reports = select_with_barrier(
        parse_cpu_reports(reports),
        *("report_id", "sensor", "parsed", "date", "time", "ampm"),
        get("metric_values", idle_position - 1).alias("idle"),
    ).filter("parsed")

    date, time, ampm, idle = (col(name) for name in ("date", "time", "ampm", "idle"))
    raw_hour = when(time.rlike(r"^\d\d:\d\d:\d\d\z"), time.substr(1, 2).cast("int"))
    pm_offset = when(ampm == "AM", 0).when(ampm == "PM", 12)
    hour = when(ampm.isNull(), raw_hour).when(
        raw_hour.between(1, 12), raw_hour % 12 + pm_offset
    )
    iso_date = concat_ws("-", date.substr(7, 4), date.substr(1, 2), date.substr(4, 2))
    ts = concat(iso_date, lit(" "), hour.cast("string"), time.substr(3, 6)).try_cast(
        "timestamp_ntz"
    )
    idle_percent = when(idle.rlike(r"^\d+(?:\.\d+)?\z"), idle.cast("double"))
    return (
        select_with_barrier(
            parsed_reports,
            "report_id",
            "sensor",
            ts.alias("ts"),
            idle_percent.alias("idle"),
        )
        .filter((F.year("ts") > 0) & (idle <= 100))
        .withColumn("busy", 100 - idle)
    )


def cpu_minute_summary(samples: DataFrame, idle_threshold: float = 3.0) -> DataFrame:
    """Aggregate CPU load per sensor and minute. Samples at most ``idle_threshold`` percent idle are ``saturated``."""
    return (
        samples.distinct()
        .groupBy("sensor", period_index("ts", MINUTE).alias("minute"))
        .agg(
            count("*").alias("samples"),
            avg("busy").alias("avg_busy"),
            F.max("busy").alias("max_busy"),
            count_if(col("idle") <= idle_threshold).alias("saturated"),
        )
        .withColumn("minute", period_start("minute", MINUTE))
    )
