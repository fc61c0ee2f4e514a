"""Read frames from classic pcap files, in either byte order and with microsecond or nanosecond timestamps.

Every reader returns the file's metadata columns, its ``file_status`` and ``file_size``, and, for each complete record,
``record_no, ts, captured_length, wire_length, frame``. A file without records yields one row with null record
columns, so a single pass supports both packet extraction and file auditing.
"""

from __future__ import annotations

from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    isnotnull,
    length,
    lit,
    min_by,
    raise_error,
    regexp_replace,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from packetloom.functions.clock import MICROS_PER_SECOND, from_epoch_micros
from packetloom.functions.columns import regexp_extract_or_null, floor_div, zero_if_null
from packetloom.plans.skew import lookup_join
from packetloom.session import with_fixed_splits
from packetloom.sources import pcap_records
from packetloom.sources.files import file_stream_reader
from packetloom.sources.pcap_records import (
    FILE_HEADER,
    chain_splits,
    join_pieces,
    split_records,
    trace_splits,
)
from packetloom.sources.text import folder_name
from packetloom.storage.scratch import MaterializedFrame, store
from packetloom.storage.shipping import ship_package

# Files up to this size are read whole by one task; larger ones in splits of this size.
RANGE_BYTES = 64 * 1024 * 1024
# Ethernet with a VLAN tag, the longest IPv4 header and the fixed TCP header.
HEADER_BYTES = 18 + 60 + 20

# pcap magic numbers (the first four bytes of a file), by byte order and timestamp resolution.
_BIG_MICRO = "A1B2C3D4"
_BIG_NANO = "A1B23C4D"
_LITTLE_MICRO = "D4C3B2A1"
_LITTLE_NANO = "4D3CB2A1"
# Spark would automatically decompress files with these extensions, but their raw bytes are not valid pcap.
_COMPRESSED_SUFFIX_REGEX = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP_LTZ, length BIGINT, content BINARY"
)


def _parse_file_header() -> dict[str, Column]:
    """Derive the file status, byte order and timestamp resolution from the pcap header in ``content``."""
    size = zero_if_null(length("content"))
    magic = F.hex(substring("content", 1, 4))
    big_endian = magic.isin(_BIG_MICRO, _BIG_NANO).eqNullSafe(True)
    is_ethernet = F.hex(substring("content", 21, 4)) == when(
        big_endian, "00000001"
    ).otherwise("01000000")
    status = (
        when(size == 0, "empty")
        .when(
            (size < FILE_HEADER)
            | ~magic.isin(_BIG_MICRO, _BIG_NANO, _LITTLE_MICRO, _LITTLE_NANO),
            "not_pcap",
        )
        .when(~is_ethernet, "other_link")
        .otherwise("ok")
    )
    return {
        "file_status": status,
        "big_endian": big_endian,
        "nanoseconds": magic.isin(_BIG_NANO, _LITTLE_NANO),
    }


def _origin_struct(columns: list[str]) -> Column:
    return struct(*columns, "file_status", "file_size", "nanoseconds").alias("origin")


def _extract_frames(chunks_df: DataFrame, split_fn) -> DataFrame:
    schema = StructType(
        [chunks_df.schema["origin"], *from_arrow_schema(pcap_records.RECORD_SCHEMA)]
    )
    micros = when(col("nanoseconds"), floor_div("fraction", 1000)).otherwise(
        col("fraction")
    )
    return (
        chunks_df.mapInArrow(split_fn, schema)
        .select("origin.*", "*")
        .withColumn(
            "ts", from_epoch_micros(col("seconds") * MICROS_PER_SECOND + micros)
        )
        .drop("origin", "seconds", "fraction", "nanoseconds")
    )


def split_frames(files: DataFrame, payload: bool = False) -> DataFrame:
    """Extract frames from the file bytes in ``content``. Keep only frame headers unless ``payload`` is set."""
    ship_package(files.sparkSession)
    metadata_cols = [
        name for name in files.columns if name not in ("content", "file_size")
    ]
    chunks_df = files.withColumns(
        {
            **_parse_file_header(),
            "file_size": zero_if_null(length("content")).cast("long"),
        }
    ).select(
        _origin_struct(metadata_cols),
        "big_endian",
        lit(FILE_HEADER).alias("skip"),
        lit(0).alias("records_before"),
        when(col("file_status") == "ok", col("content"))
        .otherwise(lit(b""))
        .alias("content"),
    )
    return _extract_frames(
        chunks_df, partial(split_records, frame_bytes=None if payload else HEADER_BYTES)
    )


def split_large_files(
    files: DataFrame, payload: bool = False, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Extract frames from large files in parallel, given their ``file`` URI and ``file_size``.

    Uses Spark's text source, the only one that can split arbitrary bytes, so the session's file systems and
    credentials apply. pcap has no sync markers, so each task locates the first record of its split heuristically.
    These offsets are validated or corrected before any frame is returned.
    """
    ship_package(files.sparkSession)
    metadata_cols, files = [
        name for name in files.columns if name != "file_size"
    ], store(files)
    splits_df = _read_splits(
        files.rows.where(~col("file").rlike(_COMPRESSED_SUFFIX_REGEX)), range_bytes
    )
    traces_df = store(
        _trace_record_boundaries(
            splits_df.withColumns(
                {"entry": lit(None).cast("long"), "big_endian": lit(False)}
            )
        )
    ).rows

    scanned_files_df = traces_df.groupBy("file").agg(
        min_by("opening", "start").alias("content"), F.sum("size").alias("size")
    )
    # Bytes are missing if the text source mistook the leading bytes for a byte order mark and stripped them.
    content = when(col("size") >= col("file_size"), col("content")).otherwise(lit(b"?"))
    file_headers = (
        files.rows.join(scanned_files_df, "file", "left")
        .withColumn("content", content)
        .withColumns(_parse_file_header())
    )
    file_headers = store(
        file_headers.select("file", "file_size", _origin_struct(metadata_cols))
    )
    boundaries_df = _reconcile_split_boundaries(
        splits_df, traces_df, file_headers
    ).where(isnotnull("exit"))

    file_changed_error = raise_error(
        format_string("%s changed while it was read", "file")
    )
    body = when(
        length("content") == col("size"),
        substring("content", 1, col("exit").cast("int")),
    )
    read_plan = store(
        boundaries_df.select(
            "file", "start", "size", "entry", "exit", "big_endian", "records_before"
        )
    )
    chunks_df = (
        lookup_join(splits_df, read_plan, ["file", "start"])
        .select(
            "file",
            "big_endian",
            "records_before",
            col("entry").alias("skip"),
            body.otherwise(file_changed_error),
        )
        .union(
            boundaries_df.where("length(seam) > 0").selectExpr(
                "file", "big_endian", "records_before - 1", "0", "seam"
            )
        )
        .union(file_headers.rows.selectExpr("file", "false", "0", "0", "X''"))
        .toDF("file", "big_endian", "records_before", "skip", "content")
    )
    split_fn = partial(split_records, frame_bytes=None if payload else HEADER_BYTES)
    return _extract_frames(lookup_join(chunks_df, file_headers, ["file"]), split_fn)


def _read_splits(files: DataFrame, range_bytes: int) -> DataFrame:
    """Read splits as ``file, start, content`` rows. Collects at most one path per ``range_bytes`` of input."""
    paths = [unquote(row.file) for row in files.select("file").collect()]
    reader = with_fixed_splits(files.sparkSession, range_bytes).read.option(
        "__globPaths__", False
    )
    fragments_df = reader.text(
        paths, lineSep=pcap_records.SEPARATOR.decode(), recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        "CAST(value AS BINARY) AS piece",
    )
    return fragments_df.mapInArrow(
        join_pieces, "file STRING, start BIGINT, content BINARY"
    )


def _trace_record_boundaries(splits_df: DataFrame) -> DataFrame:
    return splits_df.mapInArrow(
        trace_splits, from_arrow_schema(pcap_records.TRACE_SCHEMA)
    )


def _reconcile_split_boundaries(
    splits_df: DataFrame, traces_df: DataFrame, file_headers: MaterializedFrame
) -> DataFrame:
    """Validate record boundaries across each readable file's splits, retracing misaligned splits until none remain."""
    while True:
        readable_df = (
            lookup_join(traces_df, file_headers, ["file"])
            .where(col("origin.file_status") == "ok")
            .drop("origin")
        )
        boundaries_df = store(
            readable_df.groupBy("file").applyInArrow(
                chain_splits, from_arrow_schema(pcap_records.CHAIN_SCHEMA)
            )
        ).rows
        if boundaries_df.where("is_wrong").isEmpty():
            return boundaries_df
        misaligned_splits = store(
            boundaries_df.where("is_wrong").select(
                "file", "start", "entry", "big_endian"
            )
        )
        retraced_df = _trace_record_boundaries(
            lookup_join(splits_df, misaligned_splits, ["file", "start"])
        )
        traces_df = (
            boundaries_df.where("is_wrong IS NOT TRUE")
            .select(traces_df.columns)
            .union(retraced_df)
        )


def _file_columns(uri: Column, size: Column) -> list[Column]:
    """Build file metadata columns: ``sensor`` is the parent directory, ``file_id`` any trailing rotation number."""
    return [
        uri.alias("file"),
        regexp_extract_or_null(uri, r"((?:(?<=/)-)?\d+)[^/\d]*\z")
        .try_cast("long")
        .alias("file_id"),
        folder_name(uri).alias("sensor"),
        size.cast("long").alias("file_size"),
    ]


def capture_files(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    range_bytes: int = RANGE_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return the files under ``path`` as two DataFrames: small files with ``content`` and large files without."""
    reader = file_stream_reader(spark) if streaming else spark.read
    files = reader.load(
        path, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    size = col("length")
    columns = _file_columns(col("_metadata.file_path"), size)
    return files.where(size <= range_bytes).select(*columns, "content"), files.where(
        size > range_bytes
    ).select(columns)


def find_empty_files(listed_df: DataFrame, scanned_df: DataFrame) -> DataFrame:
    """Return files in ``listed_df`` but not ``scanned_df``. Spark lists zero-byte files but emits no rows for them."""
    skipped_df = (
        listed_df.toDF("uri")
        .select(regexp_replace("uri", r"^(\w+):///", "$1:/"))
        .subtract(scanned_df)
        .toDF("uri")
    )
    return skipped_df.select(
        *_file_columns(col("uri"), lit(0)), lit(b"").alias("content")
    )


def _listed_files(scan_df: DataFrame) -> DataFrame:
    """Return the URIs Spark has already listed for a scan as a DataFrame, without copying them out of the JVM."""
    spark = scan_df.sparkSession
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    uris = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )


def read_pcap(
    spark: SparkSession,
    path: str,
    payload: bool = False,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read frames from all capture files under ``path``, regardless of file size."""
    small_files_df, large_files_df = capture_files(spark, path, range_bytes=range_bytes)
    empty_files_df = find_empty_files(
        _listed_files(small_files_df),
        small_files_df.select("file").union(large_files_df.select("file")),
    )
    frames_df = split_frames(small_files_df.union(empty_files_df), payload)
    return (
        frames_df
        if large_files_df.isEmpty()
        else frames_df.unionByName(
            split_large_files(large_files_df, payload, range_bytes)
        )
    )
