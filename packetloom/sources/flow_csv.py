"""Read CSV flow reports with per-file headers.

Spark's CSV reader applies one header to all files by position. Reports differ in which columns they include and in
their order and spelling, so each line is parsed using its own file's header. Fields are never quoted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    get,
    lit,
    size,
    split,
    transform,
    when,
)

from packetloom.functions.columns import null_if_empty
from packetloom.functions.flow_fields import normalize_header
from packetloom.plans.skew import lookup_join
from packetloom.sources.text import NumberedFiles
from packetloom.storage.scratch import store

# Maps each output column to its normalised source header.
FLOW_COLUMNS = {
    "flow_id": "flow_id",
    "source_ip": "source_ip",
    "flow_timestamp": "timestamp",
    "flow_duration": "flow_duration",
    "flow_bytes_per_s": "flow_bytes_per_s",
    "label": "label",
}
# A file needs these headers to contribute to a throughput series.
REQUIRED_HEADERS = ("flow_id", "timestamp", "flow_duration", "flow_bytes_per_s")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalise the column names of any DataFrame, such as one from Spark's CSV reader."""
    normalized_names = transform(lit(df.columns), normalize_header)
    return df.toDF(*df.sparkSession.range(1).select(normalized_names).first()[0])


class FlowReports:
    """Flow report parser for ``file_id, line_no, line`` rows. ``columns`` maps output columns to normalised headers.

    Pass each file's first line as ``headers_df`` to avoid a full scan for the headers.
    """

    def __init__(
        self,
        lines_df: DataFrame,
        columns: Mapping[str, str] = FLOW_COLUMNS,
        headers_df: DataFrame | None = None,
    ):
        self._lines = lines_df
        self._columns = columns
        if headers_df is None:
            headers_df = (
                lines_df.select("file_id")
                .distinct()
                .join(lines_df.filter(col("line_no") == 1), "file_id", "left")
            )
        header_names = transform(
            split(coalesce("line", lit("")), ","), normalize_header
        )
        positions = (
            array_position("names", header).cast("int") - 1
            for header in columns.values()
        )
        self._layouts = store(
            headers_df.withColumn("names", header_names).select(
                "file_id",
                array(*positions).alias("positions"),
                array_except(lit(list(REQUIRED_HEADERS)), "names").alias("missing"),
            )
        )

    def incomplete_files(self) -> DataFrame:
        """Return files that lack any of the ``REQUIRED_HEADERS``, listing those headers in ``missing``."""
        return self._layouts.rows.filter(size("missing") > 0).drop("positions")

    def flows(self) -> DataFrame:
        """Return one row per data line, with null for empty or missing fields.

        Values remain untrimmed strings, except for ``flow_duration``, which is a long (null if invalid).
        """
        data_lines_df = self._lines.filter((col("line_no") > 1) & (col("line") != ""))
        fields = {
            name: get("fields", col("positions")[index])
            for index, name in enumerate(self._columns)
        }
        values = {name: null_if_empty(field) for name, field in fields.items()}
        if (duration := fields.get("flow_duration")) is not None:
            values["flow_duration"] = when(
                duration.rlike(r"^-?\d{1,18}\z"), duration.cast("long")
            )
        return (
            lookup_join(data_lines_df, self._layouts, ["file_id"], "left")
            .withColumn("fields", split("line", ","))
            .select(
                "file_id",
                "line_no",
                *(value.alias(name) for name, value in values.items()),
            )
        )


def read_flows_csv(
    spark: SparkSession, path: str, columns: Mapping[str, str] = FLOW_COLUMNS
) -> DataFrame:
    """Read flow records from all CSV files under ``path``."""
    files = NumberedFiles(spark, path)
    return FlowReports(files.lines(), columns, files.first_lines()).flows()
