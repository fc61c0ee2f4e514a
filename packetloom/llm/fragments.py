"""Split texts into short overlapping fragments so that duplicate byte windows can be found in independent indexes.

A *window* is a fixed-length byte string to check for duplicates. Its *anchor* is the minimum hash of the shorter
substrings inside it (a minimizer; Roberts et al., 2004), and a *fragment* spans consecutive windows with the same
anchor. Every window belongs to exactly one fragment, and equal windows have equal anchors. An index that holds all
fragments for its anchors therefore sees every duplicate of their windows. Hashes are used only to partition
fragments, never to determine a match.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from packetloom.llm.batches import (
    binary_array,
    flat_bytes,
    concat_ranges,
    run_starts,
    splitmix64,
)
from packetloom.llm.suffix_index import SENTINEL, MAX_STRING_LENGTH, sorted_suffixes

# Frequency classes for how often an anchor occurs in the corpus.
ONCE, SHARED, HOT = range(3)
# Bitmask with one bit per window of a fragment. Bit 0 is the last window.
WINDOW_BITS = np.dtype("<u4")
_MAX_WINDOWS = 32
WINDOW_SIZES = range(8, MAX_STRING_LENGTH - _MAX_WINDOWS + 2)
_WINDOWS_PER_BATCH = 1 << 15
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WindowConfig:
    """Anchor and fragment sizes derived from a window of ``size`` bytes."""

    size: int

    @property
    def anchor_bytes(self) -> int:
        return 8 * max(self.size // 16, 1)

    @property
    def per_fragment(self) -> int:
        return min(self.size - self.anchor_bytes + 1, _MAX_WINDOWS)

    @property
    def record(self) -> np.dtype:
        """The structured dtype of a fragment record sent to an index."""
        return np.dtype(
            [("text", np.uint8, self.size + self.per_fragment), ("doc_id", "<i8")]
        )

    def anchors(self, data: np.ndarray) -> np.ndarray:
        """Return the anchor hash of each window in ``data``. The hashes are always odd."""
        words = np.ndarray(len(data) - 7, "<u8", data, strides=1) * _HASH_FACTOR
        words ^= words >> 32
        min_hashes = np.zeros(len(data) - self.anchor_bytes + 1, np.uint64)
        for offset in range(0, self.anchor_bytes, 8):
            min_hashes += words[offset : offset + len(min_hashes)]
            min_hashes *= _HASH_FACTOR
        span = 1
        target_span = self.size - self.anchor_bytes + 1
        while shift := min(span, target_span - span):
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
            span = span + shift
        return min_hashes | 1


@dataclass(frozen=True)
class Fragments:
    """Parallel arrays holding each fragment's start offset, window count and anchor."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray

    def __getitem__(self, selection: np.ndarray) -> Fragments:
        return Fragments(
            self.starts[selection], self.counts[selection], self.anchors[selection]
        )

    def window_starts(self) -> np.ndarray:
        return concat_ranges(self.starts, self.counts)

    def split(self, max_windows: int) -> Fragments:
        split_counts = -(-self.counts // max_windows)
        parents = self[np.repeat(np.arange(len(split_counts)), split_counts)]
        offsets = concat_ranges(0 * split_counts, split_counts) * max_windows
        return Fragments(
            parents.starts + offsets,
            np.minimum(parents.counts - offsets, max_windows),
            parents.anchors,
        )


def first_occurrence_indices(texts: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each row of bytes."""
    rows = binary_array(
        np.ascontiguousarray(texts).ravel(), np.arange(len(texts) + 1) * texts.shape[1]
    )
    codes = rows.dictionary_encode().indices.to_numpy()
    return np.unique(codes, return_index=True)[1][codes]


class TextBlock:
    """Whole documents concatenated into one byte buffer, in ascending id order."""

    def __init__(
        self, texts: pa.Array, doc_ids: np.ndarray, window_config: WindowConfig
    ):
        self.data, self.offsets = flat_bytes(texts)
        self.doc_ids = doc_ids
        self.windows = window_config

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def fragments(self) -> Fragments:
        window_size = self.windows.size
        is_valid_start = np.ones(len(self.data), bool)
        tail_lengths = np.minimum(np.diff(self.offsets), window_size - 1)
        is_valid_start[concat_ranges(self.offsets[1:] - tail_lengths, tail_lengths)] = (
            False
        )
        starts = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        for batch_start in range(
            0, len(self.data) - window_size + 1, _WINDOWS_PER_BATCH
        ):
            batch_anchors = self.windows.anchors(
                self.data[
                    batch_start : batch_start + _WINDOWS_PER_BATCH + window_size - 1
                ]
            )
            batch_anchors[
                ~is_valid_start[batch_start : batch_start + len(batch_anchors)]
            ] = 0
            run_offsets = run_starts(batch_anchors)
            starts.append(batch_start + run_offsets)
            anchors.append(batch_anchors[run_offsets])
        starts = np.concatenate(starts)
        anchors = np.concatenate(anchors)
        runs = Fragments(
            starts,
            np.diff(starts, append=len(self.data) - window_size + 1),
            splitmix64(anchors),
        )
        return runs[anchors != 0].split(self.windows.per_fragment)

    def anchor_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct anchors and their fragment counts. Anchors in only one document count as 1."""
        fragments = self.fragments()
        fragments = fragments[np.argsort(fragments.anchors)]
        run_offsets = run_starts(fragments.anchors)
        counts = np.diff(run_offsets, append=len(fragments.anchors))
        repeated_indices = np.flatnonzero(counts > 1)
        min_starts, max_starts = (
            ufunc.reduceat(fragments.starts, run_offsets)[repeated_indices]
            for ufunc in (np.minimum, np.maximum)
        )
        counts[
            repeated_indices[
                self.document_at(min_starts) == self.document_at(max_starts)
            ]
        ] = 1
        return fragments.anchors[run_offsets], counts

    def records(self, fragments: Fragments) -> np.ndarray:
        records = np.empty(len(fragments.starts), self.windows.record)
        width = records["text"].shape[1]
        lengths = fragments.counts + self.windows.size - 1
        records["text"] = sliding_window_view(np.pad(self.data, (1, width)), width)[
            fragments.starts
        ]
        records["text"][:, 0] = records["text"][np.arange(width) > lengths[:, None]] = (
            SENTINEL
        )
        records["doc_id"] = self.doc_ids[self.document_at(fragments.starts)]
        return records


class IndexRequest:
    """The fragments a block sends to the indexes, and the mapping from the responses back to its windows.

    Fragments whose anchor occurs in only one document are skipped, and the rest are deduplicated, keeping the first.
    Fragments with a hot anchor are split into single windows, each partitioned by a hash of all its bytes.
    """

    def __init__(self, block: TextBlock, frequencies: np.ndarray):
        """``frequencies`` holds the frequency class of each distinct anchor in the block, in ascending anchor order."""
        self._block, self._copies = block, []
        fragments = block.fragments()
        fragment_frequencies = frequencies[
            np.unique(fragments.anchors, return_inverse=True)[1]
        ]
        shared_fragments = self._without_copies(
            fragments[fragment_frequencies == SHARED]
        )
        hot_windows = self._without_copies(
            self._without_copies(fragments[fragment_frequencies == HOT]).split(1)
        )
        hot_hashes = np.zeros(len(hot_windows.starts), np.uint64)
        for offset in range(block.windows.size):
            hot_hashes = (
                hot_hashes + block.data[hot_windows.starts + offset]
            ) * _HASH_FACTOR
        anchors = np.append(shared_fragments.anchors, splitmix64(hot_hashes))
        outgoing = Fragments(
            np.append(shared_fragments.starts, hot_windows.starts),
            np.append(shared_fragments.counts, hot_windows.counts),
            anchors,
        )
        self.sent = outgoing[np.argsort(anchors, kind="stable")]

    def _without_copies(self, fragments: Fragments) -> Fragments:
        first_indices = first_occurrence_indices(self._block.records(fragments)["text"])
        is_duplicate = first_indices != np.arange(len(first_indices))
        self._copies.append(
            (fragments[is_duplicate], fragments[first_indices[is_duplicate]])
        )
        return fragments[~is_duplicate]

    def repeated_windows(self, bitmasks: np.ndarray) -> np.ndarray:
        """Return a mask of the block's byte offsets whose window also occurs in a document with a smaller id."""
        block = self._block
        is_repeated = np.zeros(len(self._block.data), bool)
        for bit in range(block.windows.per_fragment):
            matches = self.sent[(bitmasks >> bit & 1 == 1) & (bit < self.sent.counts)]
            is_repeated[matches.starts + matches.counts - 1 - bit] = True
        for duplicates, originals in reversed(self._copies):
            is_later_doc = (
                block.doc_ids[block.document_at(duplicates.starts)]
                > block.doc_ids[block.document_at(originals.starts)]
            )
            is_repeated[duplicates.window_starts()] = is_repeated[
                originals.window_starts()
            ] | np.repeat(is_later_doc, duplicates.counts)
        return is_repeated


def find_repeated_windows(
    records: np.ndarray, window_size: int, file_factory: Callable[[], BinaryIO]
) -> np.ndarray:
    """Return a ``WINDOW_BITS`` mask per fragment, marking windows that also occur in a document with a smaller id.

    Suffixes starting with the same window are adjacent in the index, with a common prefix of at least ``window_size``.
    """
    unique_indices, inverse = np.unique(
        first_occurrence_indices(records["text"]), return_inverse=True
    )
    min_doc_ids = records["doc_id"][unique_indices]
    np.minimum.at(min_doc_ids, inverse, records["doc_id"])

    suffixes, is_run_start = [], []
    for page in sorted_suffixes(
        records["text"][unique_indices], window_size, file_factory
    ):
        has_full_window = page.suffixes & 0xFF >= window_size
        suffixes.append(page.suffixes[has_full_window])
        is_run_start.append(page.common[has_full_window] < window_size)
    suffixes = np.concatenate(suffixes)
    run_offsets = np.flatnonzero(np.concatenate(is_run_start))
    doc_ids = min_doc_ids[suffixes >> 8]
    repeated_suffixes = suffixes[
        doc_ids
        > np.repeat(
            np.minimum.reduceat(doc_ids, run_offsets),
            np.diff(run_offsets, append=len(doc_ids)),
        )
    ]

    bitmasks = np.zeros(len(unique_indices), WINDOW_BITS)
    np.add.at(
        bitmasks,
        repeated_suffixes >> 8,
        np.uint32(1) << (repeated_suffixes & 0xFF) - window_size,
    )
    return np.where(
        records["doc_id"] > min_doc_ids[inverse],
        np.iinfo(WINDOW_BITS).max,
        bitmasks[inverse],
    )
