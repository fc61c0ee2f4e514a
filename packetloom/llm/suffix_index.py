"""Build the suffix array of a string collection column by column (Bauer, Cox, Rosone and Sciortino, 2012).

The strings are the rows of a matrix. Each iteration processes one column, from right to left, and inserts one symbol
from every string long enough to reach it. Two files describe the suffixes inserted so far, in sorted order: one holds
the symbol preceding each suffix (the Burrows-Wheeler transform, BWT), the other the length of its longest common
prefix (LCP) with the previous suffix.

Each iteration streams both files into new ones in a single pass, page by page. During the pass, symbol counts give
the positions of the next suffixes and range minima give their LCP values. Strings are never compared directly.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from typing import BinaryIO, NamedTuple

import numpy as np

from packetloom.llm.batches import sizes_to_offsets

# Marks the start and end of a string. This byte never occurs in UTF-8.
SENTINEL = 0xFF
MAX_STRING_LENGTH = 254
_NO_LIMIT = 255
_SYMBOLS = np.arange(256, dtype=np.uint8)


class Page(NamedTuple):
    """Consecutive index entries: BWT symbols, LCP values, and suffixes encoded as ``string_index * 256 + length``."""

    symbols: np.ndarray
    common: np.ndarray
    suffixes: np.ndarray


class _Insertions(NamedTuple):
    """Entries to insert, sorted by position, with their LCP values against the previous and next entries."""

    positions: np.ndarray
    suffixes: np.ndarray
    common: np.ndarray
    common_with_next: np.ndarray


def _read(files: list[BinaryIO], count: int) -> list[np.ndarray]:
    return [np.frombuffer(file.read(count), np.uint8) for file in files]


def _range_minima(values: np.ndarray, *bounds: np.ndarray) -> np.ndarray:
    """Return the minima of ``values`` over the half-open ranges between consecutive ``bounds`` arrays."""
    # In reverse order, the gap between one row's bounds and the next row's is an empty range and costs nothing.
    indices = np.column_stack([bound[::-1] for bound in bounds])
    return (
        np.minimum.reduceat(values, indices.ravel()).reshape(indices.shape)[::-1, :-1].T
    )


class _Extension:
    """Scans one iteration's pages to compute each new suffix's position and LCP once its BWT symbol is prepended."""

    def __init__(self, count: int):
        self._rank = np.zeros(count, np.int64)
        # Existing entries have insertion id -1, so their writes go to a dummy slot at the end.
        self._with_previous, self._with_next = np.zeros((2, count + 1), np.uint8)
        # Per symbol: occurrence count, minimum LCP since the last occurrence, and that occurrence's insertion id.
        self._seen = np.zeros(256, np.int64)
        self._least_since = np.full(256, -1, np.int16)
        self._waiting = np.full(256, -1, np.int64)

    def follow(
        self,
        symbols: np.ndarray,
        lcp: np.ndarray,
        is_old: np.ndarray,
        new_ids: range,
        new_offsets: np.ndarray,
    ) -> None:
        """Update ranks and LCP values from a page that holds the insertions ``new_ids`` at ``new_offsets``."""
        order = np.argsort(symbols, kind="stable")
        lcp = np.append(lcp, np.uint8(_NO_LIMIT))
        bounds = np.append(np.searchsorted(symbols, _SYMBOLS, sorter=order), len(order))
        present_symbols = np.flatnonzero(np.diff(bounds))
        first_offsets = order[bounds[present_symbols]]
        last_offsets = order[bounds[present_symbols + 1] - 1]
        id_by_offset = np.empty(len(order), np.int32)
        id_by_offset[first_offsets] = id_by_offset[last_offsets] = -1
        id_by_offset[new_offsets] = np.arange(new_ids.start, new_ids.stop)

        # After prepending the same symbol to two suffixes, their LCP is the minimum LCP between them plus one.
        sorted_indices = np.flatnonzero(~is_old.take(order, mode="clip"))
        offsets = order[sorted_indices]
        ids = id_by_offset[offsets]
        neighbours = (
            order[sorted_indices - 1],
            offsets,
            order.take(sorted_indices + 1, mode="clip"),
        )
        self._rank[ids] = (self._seen - bounds[:-1])[symbols[offsets]] + sorted_indices
        self._with_previous[ids], self._with_next[ids] = (
            _range_minima(lcp[1:], *neighbours) + 1
        )

        # A symbol's first and last occurrences on this page have their outer neighbours, if any, on other pages.
        (leading_min,) = _range_minima(lcp, 0 * first_offsets, first_offsets + 1)
        (trailing_min,) = _range_minima(
            lcp, last_offsets + 1, 0 * last_offsets + len(order)
        )
        cross_page_lcp = np.minimum(self._least_since[present_symbols], leading_min) + 1
        self._with_previous[id_by_offset[first_offsets]] = self._with_next[
            self._waiting[present_symbols]
        ] = cross_page_lcp
        self._with_next[id_by_offset[last_offsets]] = 0
        self._seen += np.diff(bounds)
        self._waiting[present_symbols] = id_by_offset[last_offsets]
        np.minimum(self._least_since, lcp.min(), out=self._least_since)
        self._least_since[present_symbols] = trailing_min

    def extended(self, suffixes: np.ndarray, symbols: np.ndarray) -> _Insertions:
        """Extend the just-inserted suffixes by one symbol. Returned positions count non-empty suffixes only."""
        order = np.argsort(symbols, kind="stable")[
            : np.count_nonzero(symbols != SENTINEL)
        ]
        positions = sizes_to_offsets(self._seen)[symbols[order]] + self._rank[order]
        return _Insertions(
            positions,
            suffixes[order] + 1,
            self._with_previous[order],
            self._with_next[order],
        )


def _insert(
    source: list[BinaryIO],
    target: list[BinaryIO],
    inserts: _Insertions,
    new_symbols: np.ndarray,
    page_starts: range,
) -> _Insertions:
    extension = _Extension(len(new_symbols))
    for low in page_starts:
        high = min(low + page_starts.step, page_starts.stop)
        start, end, prev_start, prev_end = np.searchsorted(
            inserts.positions, [low, high, low - 1, high - 1]
        ).tolist()
        new_offsets = inserts.positions[start:end] - low
        is_old = np.ones(high - low, bool)
        is_old[new_offsets] = False
        symbols, lcp = page = np.empty((2, high - low), np.uint8)
        symbols[is_old], lcp[is_old] = _read(source, high - low - len(new_offsets))
        symbols[new_offsets], lcp[new_offsets] = (
            new_symbols[start:end],
            inserts.common[start:end],
        )
        lcp[inserts.positions[prev_start:prev_end] + 1 - low] = (
            inserts.common_with_next[prev_start:prev_end]
        )
        for file, values in zip(target, page):
            file.write(values.data)
        extension.follow(symbols, lcp, is_old, range(start, end), new_offsets)
    return extension.extended(inserts.suffixes, new_symbols)


def sorted_suffixes(
    strings: np.ndarray,
    min_length: int = 0,
    file_factory: Callable[[], BinaryIO] = io.BytesIO,
    page_size: int = 1 << 17,
) -> Iterator[Page]:
    """Yield index pages for all suffixes, including empty ones. Suffixes shorter than ``min_length`` are encoded as 0.

    Each row of ``strings`` is one ``SENTINEL`` followed by a string, right-padded with ``SENTINEL``. Ties between
    equal suffixes are broken by string length (longest first), then by row order.
    """
    if len(strings) >= 1 << 24 or strings.shape[1] > MAX_STRING_LENGTH + 1:
        raise ValueError("too many or too long strings for one index")
    columns = strings.T.copy()
    lengths = np.count_nonzero(strings != SENTINEL, axis=1)
    extended = _Extension(0).extended(np.zeros(0, np.uint32), np.zeros(0, np.uint8))
    tracked = extended.suffixes
    tracked_pos = extended.positions
    total = 0
    with ExitStack() as stack:
        source, target = (
            [stack.enter_context(file_factory()) for _ in range(2)] for _ in range(2)
        )
        for column in reversed(range(lengths.max(initial=0) + 1)):
            new_string_ids = np.flatnonzero(lengths == column).astype(np.uint32)
            num_active, zero_lcp = np.count_nonzero(lengths >= column), np.zeros(
                len(new_string_ids), np.uint8
            )
            empty_suffixes = _Insertions(
                np.arange(-len(new_string_ids), 0),
                new_string_ids << 8,
                zero_lcp,
                zero_lcp,
            )
            inserts = _Insertions(*map(np.concatenate, zip(empty_suffixes, extended)))
            inserts, total = inserts._replace(
                positions=num_active + inserts.positions
            ), total + len(inserts.positions)
            extended = _insert(
                source,
                target,
                inserts,
                columns[column][inserts.suffixes >> 8],
                range(0, total, page_size),
            )
            source, target = target, source
            for file in source + target:
                file.seek(0)

            indices = np.searchsorted(
                tracked_pos, inserts.positions - np.arange(len(inserts.positions))
            )
            tracked_pos = tracked_pos + np.repeat(
                np.arange(len(indices) + 1),
                np.diff(indices, prepend=0, append=len(tracked)),
            )
            is_tracked = inserts.suffixes & 0xFF >= min_length
            tracked = np.insert(
                tracked, indices[is_tracked], inserts.suffixes[is_tracked]
            )
            tracked_pos = np.insert(
                tracked_pos, indices[is_tracked], inserts.positions[is_tracked]
            )

        for low in range(0, total, page_size):
            symbols, lcp = _read(source, min(page_size, total - low))
            page_slice = slice(*np.searchsorted(tracked_pos, [low, low + page_size]))
            suffixes = np.zeros(len(symbols), np.uint32)
            suffixes[tracked_pos[page_slice] - low] = tracked[page_slice]
            yield Page(symbols, lcp, suffixes)
