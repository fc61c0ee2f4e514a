"""Extract one host's packets from binary captures into new pcap files, for replay or desktop tools."""

from __future__ import annotations

import hashlib
import struct
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    least,
    lit,
    lpad,
    replace,
    translate,
    unhex,
    url_encode,
)

from packetloom.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    epoch_micros,
    floor_time,
    from_epoch_micros,
)
from packetloom.functions.columns import floor_div
from packetloom.operators.frames import decode_headers
from packetloom.operators.packets import matches_host, filter_and_select
from packetloom.plans.runs import Batches, consecutive_groups, concat_binary
from packetloom.session import default_settings
from packetloom.storage.exports import export_parquet, replace_output
from packetloom.storage.scratch import scratch_scope, store
from packetloom.storage.shipping import ship_package
from packetloom.storage.task_files import TaskFolder

# Big-endian pcap 2.4 with microsecond timestamps and Ethernet frames.
_FILE_HEADER = struct.pack(">IHHiIII", 0xA1B2C3D4, 2, 4, 0, 0, 262_144, 1)
_MAX_EPOCH_SECONDS = 2**32 - 1
# Cap the Arrow batch size (64 MB by default): tasks that read or write captures hold a few copies in memory.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
_CATALOGUE_SCHEMA = """
    name STRING, sensor STRING, records BIGINT, first_micros BIGINT, last_micros BIGINT, file_bytes BIGINT,
    frames_sha256 STRING"""


@scratch_scope()
def extract_host(frames: DataFrame, host: str, output_folder: str) -> DataFrame:
    """Overwrite ``<output_folder>/extracts`` with a time-ordered pcap file per sensor and hour, and return a manifest.

    The frames must have been read with their payload. Unreadable captures are listed in
    ``<output_folder>/unreadable_files``. Each file is written by a single task, which holds one batch at a time.
    """
    spark = frames.sparkSession
    file_cols = [name for name in ("file_id", "file") if name in frames.columns]
    ship_package(spark)
    is_unreadable = col("file_status") != "ok"
    with default_settings(spark, _SMALL_BATCH_CONF):
        filtered = store(
            filter_and_select(
                decode_headers(frames),
                matches_host(host) | is_unreadable,
                *frames.columns,
            )
        ).rows
    export_parquet(
        filtered.filter(is_unreadable).select(*file_cols, "file_status"),
        output_folder,
        "unreadable_files",
    )

    def write_extracts(folder: str) -> None:
        records = _records(filtered.filter(~is_unreadable), file_cols)
        entries = records.mapInArrow(
            partial(_write_files, folder=TaskFolder.of(spark, folder)),
            _CATALOGUE_SCHEMA,
        )
        with default_settings(spark, _SMALL_BATCH_CONF):
            entries.write.parquet(f"{folder}/_catalogue/files")

    folder = replace_output(spark, output_folder, "extracts", write_extracts)
    first_ts, last_ts = (
        from_epoch_micros(f"{prefix}_micros").alias(f"{prefix}_ts")
        for prefix in ("first", "last")
    )
    manifest = spark.read.schema(_CATALOGUE_SCHEMA).parquet(
        f"{folder}/_catalogue/files"
    )
    hour = floor_time(first_ts, HOUR).alias("hour")
    return manifest.select(
        "sensor",
        hour,
        "records",
        first_ts,
        last_ts,
        "file_bytes",
        "frames_sha256",
        "name",
    )


def _records(packets: DataFrame, file_cols: list[str]) -> DataFrame:
    """Build pcap records (``header`` and ``frame``), partitioned by output file ``name`` and time-ordered per file."""
    micros = epoch_micros("ts")
    epoch_seconds = least(floor_div(micros, MICROS_PER_SECOND), lit(_MAX_EPOCH_SECONDS))
    fields = (
        epoch_seconds,
        micros - epoch_seconds * MICROS_PER_SECOND,
        "captured_length",
        "wire_length",
    )
    header = unhex(concat(*(lpad(F.hex(field), 8, "0") for field in fields)))
    encoded_sensor = replace(url_encode("sensor"), lit("+"), lit("%20"))
    hour = translate(col("ts").cast("string").substr(1, 13), "- ", "")
    return (
        packets.withColumn(
            "name", format_string("sensor=%s/%s.pcap", encoded_sensor, hour)
        )
        .repartition("name")
        .sortWithinPartitions("name", "ts", *file_cols, "record_no")
        .select(
            "name", "sensor", micros.alias("micros"), header.alias("header"), "frame"
        )
    )


def _write_files(batches: Batches, folder: TaskFolder) -> Batches:
    for group_key, group_batches in consecutive_groups(batches, ["name", "sensor"]):
        digest = hashlib.sha256()
        entry = {**group_key, "records": 0}
        with folder.create(entry["name"]) as file:
            file.write(_FILE_HEADER)
            for batch in group_batches:
                file.write(
                    concat_binary(
                        pc.binary_join_element_wise(
                            batch["header"], batch["frame"], b""
                        )
                    )
                )
                digest.update(concat_binary(batch["frame"]))
                entry.setdefault("first_micros", batch["micros"][0].as_py())
                entry.update(
                    last_micros=batch["micros"][-1].as_py(),
                    records=entry["records"] + len(batch),
                )
            entry.update(file_bytes=file.tell(), frames_sha256=digest.hexdigest())
        yield pa.RecordBatch.from_pylist([entry])
