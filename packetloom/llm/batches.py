"""Arrow and NumPy helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from packetloom.llm.columns import sanitize_text
from packetloom.storage.shipping import ship_package


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes begin, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of ``range(start, start + size)`` for all pairs, one range after another."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map of unsigned 64-bit numbers in which every bit affects every other."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array, not copied, and the offsets of its values in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def chunk_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut consecutive items into ranges that reach ``limit`` in total size only with their last item."""
    starts = run_starts(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def text_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Slices of about ``chunk_bytes``, so that working memory follows the longest text and not the batch."""
    for start, end in chunk_bounds(np.diff(flat_bytes(texts)[1]) + 64, chunk_bytes):
        yield slice(start, end)


def apply_text_udf(
    rows: DataFrame,
    column: str,
    compute: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int,
) -> Column:
    """An expression that applies ``compute`` to the whole texts of a column, a chunk at a time. Null reads as empty."""

    def by_chunk(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[chunk]) for chunk in text_chunks(texts, chunk_bytes)]
        )

    ship_package(rows.sparkSession)
    return arrow_udf(by_chunk, result_type)(sanitize_text(column))
