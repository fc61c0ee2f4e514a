"""Build flow records and reassemble TCP streams from decoded binary packets, across rotated capture files."""

from __future__ import annotations

import hashlib
import itertools

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    overlay,
    pmod,
    repeat,
    sequence,
    sort_array,
    struct,
    substring,
    try_divide,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from packetloom.functions.clock import MICROS_PER_SECOND, micros_between
from packetloom.functions.columns import floor_div, zero_if_null
from packetloom.operators.frames import SEQUENCE_SPACE
from packetloom.operators.packets import filter_and_select
from packetloom.plans.runs import Batches, consecutive_groups, concat_binary
from packetloom.plans.sessions import merge_spans
from packetloom.plans.skew import lookup_join
from packetloom.storage.scratch import store
from packetloom.storage.shipping import ship_package

DIRECTION_KEYS = ("sensor", "src_ip", "src_port", "dst_ip", "dst_port")
PAGE_BYTES = 16 * 1024

_CAPTURE_ORDER = ("ts", "file_id", "record_no")
_SUMMARIES_PER_BATCH = 10_000


def packets_to_flows(packets: DataFrame, timeout: int = 60) -> DataFrame:
    """Build bidirectional flows that end after ``timeout`` idle seconds. The first packet's sender is the source."""
    source, destination = (
        struct(col(f"{side}_ip").alias("ip"), col(f"{side}_port").alias("port"))
        for side in ("src", "dst")
    )
    # The initiator is not known yet, so identify each direction by the sort order of the two endpoints.
    is_low_to_high = col("upward")
    length = col("length")
    spans = (
        filter_and_select(
            packets,
            isnotnull("src_port"),
            *DIRECTION_KEYS,
            *_CAPTURE_ORDER,
            "protocol",
            length,
        )
        .withColumn("upward", source <= destination)
        .select(
            *("sensor", "protocol"),
            least(source, destination).alias("low"),
            greatest(source, destination).alias("high"),
            col("ts").alias("first_ts"),
            col("ts").alias("last_ts"),
            struct(*_CAPTURE_ORDER, is_low_to_high).alias("opener"),
            is_low_to_high.cast("long").alias("up_packets"),
            (~is_low_to_high).cast("long").alias("down_packets"),
            when(is_low_to_high, length).otherwise(0).alias("up_bytes"),
            when(is_low_to_high, 0).otherwise(length).alias("down_bytes"),
        )
    )
    sum_aggs = dict.fromkeys(
        ("up_packets", "down_packets", "up_bytes", "down_bytes"), F.sum
    )
    flows = merge_spans(
        spans,
        ["sensor", "protocol", "low", "high"],
        timeout,
        {"opener": F.min, **sum_aggs},
    )

    def select_by_direction(low_to_high_col: str, high_to_low_col: str) -> Column:
        return when(col("opener.upward"), col(low_to_high_col)).otherwise(
            col(high_to_low_col)
        )

    duration = micros_between("first_ts", "last_ts")
    return flows.select(
        *("sensor", "protocol"),
        select_by_direction("low.ip", "high.ip").alias("src_ip"),
        select_by_direction("low.port", "high.port").alias("src_port"),
        select_by_direction("high.ip", "low.ip").alias("dst_ip"),
        select_by_direction("high.port", "low.port").alias("dst_port"),
        col("first_ts").alias("start_ts"),
        duration.alias("duration_us"),
        select_by_direction("up_packets", "down_packets").alias("fwd_packets"),
        select_by_direction("down_packets", "up_packets").alias("bwd_packets"),
        select_by_direction("up_bytes", "down_bytes").alias("fwd_bytes"),
        select_by_direction("down_bytes", "up_bytes").alias("bwd_bytes"),
        try_divide(
            col("up_bytes") + col("down_bytes"), duration / MICROS_PER_SECOND
        ).alias("flow_bytes_per_s"),
    )


def reassemble_pages(packets: DataFrame, page_bytes: int = PAGE_BYTES) -> DataFrame:
    """Reassemble each TCP direction (``DIRECTION_KEYS``) that has a SYN into numbered pages, up to the first gap.

    Packets must have been read with their payload. Where segments overlap, the earliest captured takes precedence.
    Pages are reassembled independently, so a large transfer is parallelized across tasks.

    Each row has ``page``, its ``data``, and ``beyond_gap``, which is true if the page had bytes that were dropped
    because they follow a gap. The end of a stream is determined from page sizes alone.
    """
    chunks = _split_segments_into_pages(packets, page_bytes)
    latest_first = sort_array("pieces", asc=False)
    zeroed_page = unhex(repeat(lit("00"), col("extent")))
    page_data = aggregate(
        latest_first,
        zeroed_page,
        lambda page, chunk: overlay(page, chunk["data"], chunk["start"] + 1),
    )
    contiguous_length = aggregate(
        sort_array("extents"),
        lit(0),
        lambda acc, extent: when(
            extent["start"] <= acc, greatest(acc, extent["end"])
        ).otherwise(acc),
    )
    pages = store(
        # Deduplicate retransmissions before the shuffle, so a page collects each byte range only once.
        chunks.groupBy(*DIRECTION_KEYS, "page", "start", "end")
        .agg(F.min(struct(*_CAPTURE_ORDER, "start", "data")).alias("piece"))
        .groupBy(*DIRECTION_KEYS, "page")
        .agg(
            collect_list("piece").alias("pieces"),
            collect_list(struct("start", "end")).alias("extents"),
            F.max("end").alias("extent"),
        )
        .select(
            *DIRECTION_KEYS,
            "page",
            "extent",
            page_data.alias("data"),
            contiguous_length.alias("unbroken"),
        )
    ).rows
    preceding_window = (
        Window.partitionBy(*DIRECTION_KEYS)
        .orderBy("page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_contiguous = (
        zero_if_null(F.sum("unbroken").over(preceding_window))
        == col("page") * page_bytes
    )
    pages_after_gap = pages.select(
        *DIRECTION_KEYS, "page", is_contiguous.alias("connected")
    ).where("NOT connected")
    gaps = store(
        pages_after_gap.groupBy(*DIRECTION_KEYS).agg(
            F.min("page").alias("first_cut_off")
        )
    )
    valid_length = when(col("page") >= col("first_cut_off"), 0).otherwise(
        col("unbroken")
    )
    return lookup_join(pages, gaps, DIRECTION_KEYS, "left").select(
        *DIRECTION_KEYS,
        "page",
        substring("data", 1, valid_length).alias("data"),
        (col("extent") > valid_length).alias("beyond_gap"),
    )


def _split_segments_into_pages(packets: DataFrame, page_bytes: int) -> DataFrame:
    """Compute each segment's stream offset and split it at page boundaries. Every stream gets a page 0."""
    is_syn = col("flags").contains("S")
    is_syn_or_data = is_syn | (isnotnull("seq") & (F.length("payload") > 0))
    segments = store(
        filter_and_select(
            packets,
            is_syn_or_data,
            *DIRECTION_KEYS,
            *_CAPTURE_ORDER,
            "seq",
            "flags",
            "payload",
        )
    ).rows
    first_seq = min_by("seq", struct(*_CAPTURE_ORDER))
    initial_seqs = store(
        segments.where(is_syn).groupBy(*DIRECTION_KEYS).agg(first_seq.alias("origin"))
    )

    stream_offset = col("position")
    size = F.length("payload")
    page_offset = (stream_offset - col("page") * page_bytes).cast("int")
    start = greatest(page_offset, lit(0))
    end = least(page_offset + size, lit(page_bytes))
    page_numbers = sequence(
        floor_div(stream_offset, page_bytes),
        floor_div(stream_offset + size - 1, page_bytes),
    )
    chunks = (
        lookup_join(segments.where(~is_syn), initial_seqs, DIRECTION_KEYS)
        .withColumn(
            "position", pmod(col("seq") - col("origin") - 1, lit(SEQUENCE_SPACE))
        )
        .withColumn("page", explode(page_numbers))
        .select(
            *DIRECTION_KEYS,
            *_CAPTURE_ORDER,
            "page",
            start.alias("start"),
            end.alias("end"),
            substring("payload", start - page_offset + 1, end - start).alias("data"),
        )
    )
    empty_first_pages = initial_seqs.rows.selectExpr(
        *DIRECTION_KEYS, "0L AS page", "0 AS start", "0 AS end", "X'' AS data"
    )
    return chunks.unionByName(empty_first_pages, allowMissingColumns=True)


def summarize_streams(pages: DataFrame) -> DataFrame:
    """Return each reassembled stream's size and SHA-256, and whether any bytes were captured after a gap.

    SHA-256 cannot be parallelized, so one task hashes all of a stream's pages, holding one batch at a time.
    Sequence numbers limit a stream to 4 GiB.
    """
    ship_package(pages.sparkSession)
    summary_fields = StructType.fromDDL(
        "stream_bytes BIGINT, stream_sha256 STRING, has_gap BOOLEAN"
    )
    schema = StructType([*pages.select(*DIRECTION_KEYS).schema, *summary_fields])

    def summarize_partition(batches: Batches) -> Batches:
        summaries = itertools.starmap(
            _summarize_stream, consecutive_groups(batches, DIRECTION_KEYS)
        )
        while rows := list(itertools.islice(summaries, _SUMMARIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))

    return (
        pages.repartition(*DIRECTION_KEYS)
        .sortWithinPartitions(*DIRECTION_KEYS, "page")
        .mapInArrow(summarize_partition, schema)
    )


def _summarize_stream(direction: dict, pages: Batches) -> dict:
    digest, size, has_gap = hashlib.sha256(), 0, False
    for batch in pages:
        digest.update(content := concat_binary(batch["data"]))
        size = size + len(content)
        has_gap = has_gap or batch["beyond_gap"].true_count > 0
    return {
        **direction,
        "stream_bytes": size,
        "stream_sha256": digest.hexdigest(),
        "has_gap": has_gap,
    }
