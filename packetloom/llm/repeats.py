"""Exact substring deduplication across documents using suffix arrays (based on Lee et al., 2022).

A single index over the corpus would need one iteration per byte of the longest document. Instead, the corpus is split
into short fragments (see ``fragments``), which are partitioned by anchor into independent index shards of bounded
size, each built column by column (see ``suffix_index``). Documents are packed into compressed *blocks*, and each
block makes two rounds of requests:

1. Count the occurrences of its anchors. Most occur in only one document, so their fragments need not be shuffled.
2. Find the windows of its remaining fragments that also occur in a document with a smaller id.

Each request from a block to a counter or index shard is a single row, as is each response. Payloads are compressed
unless they are very small.
"""

from __future__ import annotations

import io
import tempfile
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from packetloom.functions.columns import named
from packetloom.llm.batches import (
    binary_array,
    flat_bytes,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    text_chunks,
)
from packetloom.llm.columns import columns_except, sanitize_text
from packetloom.llm.fragments import (
    HOT,
    ONCE,
    SHARED,
    WINDOW_BITS,
    WINDOW_SIZES,
    IndexRequest,
    TextBlock,
    WindowConfig,
    find_repeated_windows,
)
from packetloom.plans.runs import Batches
from packetloom.storage.scratch import MaterializedFrame, shared_root, store
from packetloom.storage.shipping import ship_package
from packetloom.storage.task_files import TaskFolder

_MESSAGE_SCHEMA = "block BIGINT, desk BIGINT, size BIGINT, content BINARY"
_CLEANED_SCHEMA = "text STRING, n_bytes BIGINT, kept_bytes BINARY, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
_ADDED_COLUMNS = ("n_bytes", "kept_bytes", "removed")
# Within a counter shard, 32 more bits are enough to distinguish anchors. A collision only shuffles an extra fragment.
_ANCHOR_COUNT = np.dtype([("anchor", "<u4"), ("count", "<u2")])
_INDEXES_PER_COUNTER = 4
_MIN_COMPRESSION_BYTES = 512
_MAX_ID = np.iinfo(np.int64).max


def _pack_blocks(batches: Batches, block_bytes: int) -> Batches:
    for batch in batches:
        for chunk in text_chunks(batch["text"], block_bytes):
            docs = batch[chunk].sort_by("id")
            buffer = io.BytesIO()
            with pa.ipc.new_stream(
                buffer, docs.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
            ) as stream:
                stream.write_batch(docs)
            yield pa.record_batch(
                {"text_bytes": [docs["text"].nbytes], "docs": [buffer.getvalue()]}
            )


def _recode_large(
    payloads: pa.Array, sizes: np.ndarray, codec_fn: Callable[[bytes, int], bytes]
) -> pa.Array:
    is_large = sizes >= _MIN_COMPRESSION_BYTES
    recoded = list(
        map(codec_fn, payloads.filter(is_large).to_pylist(), sizes[is_large].tolist())
    )
    return pc.replace_with_mask(payloads, is_large, pa.array(recoded, payloads.type))


def _encode_messages(
    block_ids: np.ndarray,
    shard_ids: np.ndarray,
    records: np.ndarray,
    bounds: np.ndarray,
) -> pa.Table:
    """Serialise the records between consecutive ``bounds`` as one message row each. ``desk`` holds the shard id."""
    offsets = bounds * records.itemsize
    sizes = np.diff(offsets)
    payloads = binary_array(records.view(np.uint8), offsets)
    payloads = _recode_large(
        payloads.cast(pa.binary()),
        sizes,
        lambda raw, _: pa.compress(raw, "zstd", asbytes=True),
    )
    return pa.table(
        {"block": block_ids, "desk": shard_ids, "size": sizes, "content": payloads}
    )


def _decode_messages(messages: pa.Table, dtype: np.dtype) -> np.ndarray:
    decompress = partial(pa.decompress, codec="zstd", asbytes=True)
    payloads = _recode_large(
        messages["content"].combine_chunks(), messages["size"].to_numpy(), decompress
    )
    return flat_bytes(payloads)[0].view(dtype)


def _build_requests(
    block: pa.Table, records: np.ndarray, anchors: np.ndarray, num_shards: int
) -> pa.Table:
    """Partition records into one request per counter or index shard. Records must be sorted by their ``anchors``."""
    shard_ids = ((anchors >> 32) * num_shards >> 32).astype(np.int64)
    starts = run_starts(shard_ids)
    block_ids = np.full(len(starts), block["block"][0].as_py())
    return _encode_messages(
        block_ids, shard_ids[starts], records, np.append(starts, len(records))
    )


def _build_responses(
    requests: pa.Table, dtype: np.dtype, handler: Callable[[np.ndarray], np.ndarray]
) -> pa.Table:
    """Apply ``handler`` to the records of all blocks at once, and respond to each block with one value per record."""
    values = handler(_decode_messages(requests, dtype))
    bounds = sizes_to_offsets(requests["size"].to_numpy() // dtype.itemsize)
    return _encode_messages(
        requests["block"].to_numpy(), requests["desk"].to_numpy(), values, bounds
    )


def _remove_repeated_spans(
    block: TextBlock, is_repeat_start: np.ndarray
) -> dict[str, pa.Array]:
    """Remove repeated windows, given a mask of their start bytes, and return the ``_CLEANED_SCHEMA`` columns."""
    edges = np.flatnonzero(np.diff(is_repeat_start, prepend=False, append=False))
    starts = edges[::2]
    ends = edges[1::2] + block.windows.size - 1
    doc_indices = block.document_at(starts)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    doc_indices = doc_indices[is_new_span]

    span_offsets = np.searchsorted(doc_indices, np.arange(len(block.offsets)))
    kept_data = np.delete(block.data, concat_ranges(starts, ends - starts))
    kept_bytes = binary_array(
        kept_data, block.offsets - sizes_to_offsets(ends - starts)[span_offsets]
    ).cast(pa.binary())
    spans = pa.StructArray.from_arrays(
        [starts - block.offsets[doc_indices], ends - block.offsets[doc_indices]],
        ["start", "end"],
    )
    return {
        "text": pa.array(
            [content.decode(errors="ignore") for content in kept_bytes.to_pylist()],
            pa.string(),
        ),
        "n_bytes": pa.array(np.diff(block.offsets)),
        "kept_bytes": kept_bytes,
        "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
    }


@dataclass(frozen=True)
class _RepeatSearch:
    """Executor-side stages of the deduplication, listed in execution order."""

    windows: WindowConfig
    indexes: int
    hot_fragments: int
    folder: TaskFolder

    def _open(self, block: pa.Table) -> tuple[pa.RecordBatch, TextBlock]:
        docs = pa.ipc.open_stream(block["docs"][0].as_buffer()).read_next_batch()
        return docs, TextBlock(docs["text"], docs["id"].to_numpy(), self.windows)

    def _new_file(self) -> BinaryIO:
        """Open an anonymous temp file in the shared folder. Object stores lack these, so use a memory buffer there."""
        return (
            tempfile.TemporaryFile(dir=self.folder.path)
            if self.folder.is_mounted
            else io.BytesIO()
        )

    def list_anchors(self, block: pa.Table) -> pa.Table:
        anchors, counts = self._open(block)[1].anchor_counts()
        records = np.empty(len(anchors), _ANCHOR_COUNT)
        records["anchor"], records["count"] = anchors, np.minimum(
            counts, np.iinfo(np.uint16).max
        )
        return _build_requests(
            block, records, anchors, -(-self.indexes // _INDEXES_PER_COUNTER)
        )

    def count_anchors(self, requests: pa.Table) -> pa.Table:
        def classify_frequencies(records: np.ndarray) -> np.ndarray:
            inverse = np.unique(records["anchor"], return_inverse=True)[1]
            totals = np.bincount(inverse, records["count"])
            return np.select(
                [totals == 1, totals <= self.hot_fragments], [ONCE, SHARED], HOT
            ).astype("u1")[inverse]

        return _build_responses(requests, _ANCHOR_COUNT, classify_frequencies)

    def list_fragments(self, block: pa.Table, frequencies: pa.Table) -> pa.Table:
        text_block = self._open(block)[1]
        fragments = IndexRequest(
            text_block, _decode_messages(frequencies.sort_by("desk"), np.uint8)
        ).sent
        return _build_requests(
            block, text_block.records(fragments), fragments.anchors, self.indexes
        )

    def index_fragments(self, requests: pa.Table) -> pa.Table:
        def find_repeats(records: np.ndarray) -> np.ndarray:
            return find_repeated_windows(records, self.windows.size, self._new_file)

        return _build_responses(requests, self.windows.record, find_repeats)

    def clean(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        (docs, text_block), responses = self._open(block), responses.sort_by("desk")
        from_index = responses["from_index"].to_numpy()
        request = IndexRequest(
            text_block, _decode_messages(responses.filter(~from_index), np.uint8)
        )
        is_repeat_start = request.repeated_windows(
            _decode_messages(responses.filter(from_index), WINDOW_BITS)
        )
        return pa.table(
            {"doc": docs["doc"], **_remove_repeated_spans(text_block, is_repeat_start)}
        )


def _apply_per_block(
    blocks: MaterializedFrame,
    responses: DataFrame,
    func: Callable,
    schema: StructType | str,
) -> DataFrame:
    # Each use needs its own scan in the query plan; Spark still shuffles the blocks only once.
    blocks_df = responses.sparkSession.read.schema(blocks.rows.schema).parquet(
        str(blocks.folder)
    )
    cogrouped = blocks_df.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, block_responses: func(block, block_responses), schema
    )


def _apply_per_shard(requests: DataFrame, func: Callable) -> DataFrame:
    return requests.groupBy("desk").applyInArrow(
        lambda shard_requests: func(shard_requests), _MESSAGE_SCHEMA
    )


def remove_repeated_passages(
    docs: DataFrame,
    window_bytes: int = 50,
    doc_id: str = "doc_id",
    text: str = "text",
    block_bytes: int = 4 << 20,
    hot_fragments: int = 50_000,
) -> DataFrame:
    """Remove every window of ``window_bytes`` bytes that also occurs in a document with a smaller id.

    All rows and columns are preserved. Adds or overwrites ``n_bytes`` (the original UTF-8 length), ``removed`` (the
    maximal removed byte ranges) and ``kept_bytes``. The text is replaced by the decoded ``kept_bytes``, dropping any
    partially removed character. Windows never span documents and are always matched against the original input.

    Null text is treated as empty and stays null. Repeats within a document or between rows with equal ids are
    ignored, and null ids sort last. ``block_bytes`` sets the size of blocks and index shards. Anchors with more than
    ``hot_fragments`` fragments are spread across all shards to limit skew. Neither setting affects the result.
    """
    if window_bytes not in WINDOW_SIZES:
        raise ValueError(
            f"window_bytes must be from {WINDOW_SIZES[0]} to {WINDOW_SIZES[-1]}"
        )
    spark = docs.sparkSession
    ship_package(spark)
    # Inside the ``doc`` struct, replace the text with a not-null flag.
    fields = [
        isnotnull(named(name)).alias(name) if name == text else named(name)
        for name in docs.columns
    ]
    non_null_id = coalesce(named(doc_id).cast("long"), lit(_MAX_ID))
    prepared = docs.select(
        struct(*fields).alias("doc"),
        non_null_id.alias("id"),
        sanitize_text(text).alias("text"),
    )
    packed = prepared.mapInArrow(
        lambda batches: _pack_blocks(batches, block_bytes),
        "text_bytes BIGINT, docs BINARY",
    )
    blocks = store(packed.withColumn("block", monotonically_increasing_id()), "none")

    num_shards = (
        1 + (blocks.rows.agg(F.sum("text_bytes")).first()[0] or 0) // block_bytes
    )
    search = _RepeatSearch(
        WindowConfig(window_bytes),
        num_shards,
        hot_fragments,
        TaskFolder.of(spark, str(shared_root(spark))),
    )

    def list_anchors(batches: Batches) -> Batches:
        for batch in batches:
            for i in range(len(batch)):
                yield from search.list_anchors(pa.table(batch[i : i + 1])).to_batches()

    frequencies = store(
        _apply_per_shard(
            blocks.rows.mapInArrow(list_anchors, _MESSAGE_SCHEMA), search.count_anchors
        )
    ).rows
    fragments = _apply_per_block(
        blocks, frequencies, search.list_fragments, _MESSAGE_SCHEMA
    )
    repeats = _apply_per_shard(fragments, search.index_fragments)
    responses = repeats.withColumn("from_index", lit(True)).union(
        frequencies.withColumn("from_index", lit(False))
    )
    schema = StructType([prepared.schema["doc"], *StructType.fromDDL(_CLEANED_SCHEMA)])
    doc_columns = {
        name: col("doc")[name] for name in columns_except(docs, _ADDED_COLUMNS)
    }
    doc_columns[text] = when(doc_columns[text], col("text"))
    cleaned = _apply_per_block(blocks, responses, search.clean, schema)
    return cleaned.select(
        *(column.alias(name) for name, column in doc_columns.items()), *_ADDED_COLUMNS
    )
