"""Read text lines from sockets and files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substring_index,
    try_url_decode,
    when,
    xxhash64,
)

from packetloom.functions.columns import ColumnOrName, regexp_extract_or_null
from packetloom.plans.skew import lookup_join
from packetloom.session import with_fixed_splits
from packetloom.sources.files import file_stream_reader
from packetloom.storage.scratch import store


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream the lines that a sensor serves over TCP. A socket cannot replay what a restart missed."""
    return spark.readStream.load(format="socket", host=host, port=port).toDF("line")


def folder_name(path: ColumnOrName) -> Column:
    """Extract the parent directory name from a file URI. For a ``key=value`` directory, return only the value."""

    def unescape(text: Column) -> Column:
        return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)

    name = unescape(substring_index(substring_index(path, "/", -2), "/", 1))
    partition_value = regexp_replace(
        name, r"^[^=]*=(?:__HIVE_DEFAULT_PARTITION__\z)?", ""
    )
    return when(name.contains("="), unescape(partition_value)).otherwise(name)


def resolve_capture_date(path: ColumnOrName, override: date | None = None) -> Column:
    """Return ``override`` if set, otherwise the last ``yyyy-MM-dd`` in the path. Captures record only time of day."""
    return (
        lit(override)
        if override
        else regexp_extract_or_null(path, r".*(\d{4}-\d{2}-\d{2})").try_cast("date")
    )


def read_capture_text(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read each text ``line`` under ``path``, with its ``file`` and its ``sensor`` (the parent directory name)."""
    reader = file_stream_reader(spark) if streaming else spark.read
    file_path = col("_metadata.file_path")
    return reader.text(path, recursiveFileLookup=True).select(
        file_path.alias("file"),
        folder_name(file_path).alias("sensor"),
        col("value").alias("line"),
    )


class NumberedFiles:
    """Read and number the lines of text files under ``path`` in parallel splits, using the file URI as ``file_id``.

    An initial scan counts the lines per split. Later scans derive line numbers from those counts, so no text is copied.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._scan = (
            with_fixed_splits(spark)
            .read.text(path, lineSep="\n", recursiveFileLookup=True)
            .select(
                col("_metadata.file_path").alias("file_id"),
                col("_metadata.file_block_start").alias("split_start"),
                monotonically_increasing_id().alias("row"),
                "value",
            )
        )
        cumulative_lines = F.sum("lines").over(
            Window.partitionBy("file_id").orderBy("split_start")
        )
        first_line = min_by(when(col("split_start") == 0, col("value")), "row")
        self._splits = store(
            self._scan.groupBy("file_id", "split_start")
            .agg(
                count("*").alias("lines"),
                F.max("row").alias("last_row"),
                first_line.alias("opening"),
            )
            .select(
                "file_id",
                "split_start",
                "opening",
                (cumulative_lines - col("last_row")).alias("shift"),
            )
        )

    def lines(self) -> DataFrame:
        """Return every ``line`` with its ``file_id`` and 1-based ``line_no``."""
        joined = lookup_join(
            self._scan, self._splits, ["file_id", "split_start"], "left"
        )
        return joined.select(
            "file_id",
            (col("row") + col("shift")).alias("line_no"),
            _strip_carriage_return("value"),
        )

    def first_lines(self) -> DataFrame:
        """Return each file's ``file_id`` and first ``line`` without rescanning the files."""
        return self._splits.rows.filter(col("split_start") == 0).select(
            "file_id", _strip_carriage_return("opening")
        )


def _strip_carriage_return(column_name: str) -> Column:
    return regexp_replace(column_name, r"\r\z", "").alias("line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every ``line`` under ``path`` with its file URI as ``file_id`` and a 1-based ``line_no``."""
    return NumberedFiles(spark, path).lines()


def read_verbose_captures(
    spark: SparkSession, path: str, capture_date: date | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read verbose dumps, one capture per file, and return their lines and capture metadata.

    ``capture_id`` is a hash of the file URI.
    """
    lines = read_numbered_lines(spark, path)
    capture_id = xxhash64("file_id").alias("capture_id")
    date_col = resolve_capture_date("file_id", capture_date).alias("capture_date")
    return lines.select(capture_id, "line_no", "line"), lines.filter(
        col("line_no") == 1
    ).select(capture_id, date_col)
