"""The token file format: directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each token id is split into chunks, least significant bits first. Level 0 holds the first chunk of every id, level 1
the second chunk of the ids that need one, and so on. A level's bitmap marks which ids continue, and the rank of a
position (the number of set bits before it) is the id's position on the next level. A rank directory makes this
lookup constant-time, allowing random access to any token without decoding its neighbours.

A file is a sequence of little-endian 64-bit words:

    header: magic, document count, null document id count, level count, then per level: chunk width, chunk count
    document ids, with null-id documents first
    the offset of each document's first token, followed by the total token count
    per level: packed chunks and a padding word, then the bitmap and its rank directory (omitted on the last level)
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_MAGIC = int.from_bytes(b"DACTOK01", "little")
_WORD = np.dtype("<u8")
# Number of bitmap words covered by each rank directory entry.
_WORDS_PER_RANK = 8
_BITS_PER_RANK = 64 * _WORDS_PER_RANK
_VALUES_PER_BATCH = 1 << 16


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimise the encoded size, by dynamic programming over each level's start bit."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts_by_bit = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, max_bits)),
    ]
    flag_bits, best = 1 + 1 / _WORDS_PER_RANK, {}
    for start_bit in reversed(range(max_bits)):
        candidates = [
            (counts_by_bit[start_bit] * (max_bits - start_bit), [max_bits - start_bit])
        ]
        for end_bit in range(start_bit + 1, max_bits):
            size, widths = best[end_bit]
            candidates.append(
                (
                    counts_by_bit[start_bit] * (end_bit - start_bit + flag_bits) + size,
                    [end_bit - start_bit, *widths],
                )
            )
        best[start_bit] = min(candidates)
    return best[0][1]


def _chunk_words(count: int, width: int) -> int:
    return (count * width + 63) // 64 + 1


def _rank_entries(count: int) -> int:
    return count // _BITS_PER_RANK + 1


def _as_words(packed: np.ndarray, word_count: int) -> np.ndarray:
    return np.pad(packed, (0, 8 * word_count - len(packed))).view(_WORD)


def _pack_low_bits(values: np.ndarray, width: int) -> np.ndarray:
    value_bytes = values.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4)
    batches = np.split(
        value_bytes, range(_VALUES_PER_BATCH, len(value_bytes), _VALUES_PER_BATCH)
    )
    bit_batches = (
        np.unpackbits(batch, axis=1, count=width, bitorder="little")
        for batch in batches
    )
    packed = np.concatenate(
        [np.packbits(batch, bitorder="little") for batch in bit_batches]
    )
    return _as_words(packed, _chunk_words(len(values), width))


def encode(
    doc_ids: np.ndarray, null_id_count: int, offsets: np.ndarray, token_ids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the sections of a token file in order. The first ``null_id_count`` documents have no id."""
    widths = optimal_chunk_widths(token_ids)
    sections = []
    header = [_MAGIC, len(doc_ids), null_id_count, len(widths)]
    for level, width in enumerate(widths, 1):
        header += [width, len(token_ids)]
        sections.append(_pack_low_bits(token_ids, width))
        if level < len(widths):
            has_next_chunk = token_ids >= 1 << width
            entry_count = _rank_entries(len(token_ids))
            bitmap = _as_words(
                np.packbits(has_next_chunk, bitorder="little"),
                entry_count * _WORDS_PER_RANK,
            )
            popcounts = (
                np.bitwise_count(bitmap)
                .reshape(entry_count, -1)
                .sum(axis=1, dtype=np.int64)
            )
            sections += [bitmap, np.cumsum(popcounts) - popcounts]
            token_ids = token_ids[has_next_chunk] >> width
    for section in (np.array(header), doc_ids, offsets, *sections):
        yield section.astype(_WORD, copy=False)


@dataclass(frozen=True)
class _Level:
    width: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunk(self, positions: np.ndarray) -> np.ndarray:
        unaligned_words = np.ndarray(
            self.chunks.nbytes - 7, _WORD, self.chunks, strides=1
        )
        bit_offsets = positions * self.width
        return unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7).astype(
            _WORD
        ) & np.uint64((1 << self.width) - 1)

    def continues(self, positions: np.ndarray) -> np.ndarray:
        return self.bitmap.view(np.uint8)[positions >> 3] >> (positions & 7) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        entry_indices, bit_offsets = np.divmod(positions, _BITS_PER_RANK)
        prefix_lengths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_WORDS_PER_RANK), 0, 64
        )
        prefix_bits = self.bitmap.reshape(-1, _WORDS_PER_RANK)[entry_indices] << (
            64 - prefix_lengths
        ).astype(_WORD)
        return self.directory[entry_indices] + np.bitwise_count(prefix_bits).sum(
            axis=1, dtype=np.int64
        )


class TokenFile:
    """A view over a token file's bytes, which may be memory-mapped. Opening it reads only the header."""

    def __init__(self, content):
        self._unread = np.frombuffer(content, _WORD)
        magic, doc_count, self.unnamed, level_count = self._next(4).tolist()
        if magic != _MAGIC:
            raise ValueError("not a token file")
        level_headers = self._next(2 * level_count).reshape(-1, 2).tolist()
        self.doc_ids, self.offsets = self._next(doc_count).view("<i8"), self._next(
            doc_count + 1
        ).view("<i8")
        self._levels = []
        for level, (width, count) in enumerate(level_headers, 1):
            entry_count = _rank_entries(count) if level < level_count else 0
            chunks = self._next(_chunk_words(count, width))
            bitmap = self._next(entry_count * _WORDS_PER_RANK)
            self._levels.append(
                _Level(width, chunks, bitmap, self._next(entry_count).view("<i8"))
            )

    def _next(self, word_count: int) -> np.ndarray:
        if word_count > len(self._unread):
            raise ValueError("the token file is cut short")
        section, self._unread = self._unread[:word_count], self._unread[word_count:]
        return section

    def __len__(self) -> int:
        return int(self.offsets[-1])

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at ``positions``, which may be in any order."""
        return self._decode(np.asarray(positions, np.int64), consecutive=False)

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``. They are contiguous, so each level needs only one rank lookup."""
        return self._decode(np.arange(start, end), consecutive=True)

    def _decode(self, positions: np.ndarray, consecutive: bool) -> np.ndarray:
        if len(positions) and not 0 <= positions.min() <= positions.max() < len(self):
            raise IndexError("token position outside the file")
        token_ids = self._levels[0].chunk(positions)
        pending = np.arange(len(positions))
        shift = 0
        for prev_level, level in zip(self._levels, self._levels[1:]):
            continuing = np.flatnonzero(prev_level.continues(positions))
            pending = pending[continuing]
            positions = positions[continuing]
            shift = shift + prev_level.width
            positions = (
                prev_level.rank(positions[:1]) + np.arange(len(positions))
                if consecutive
                else prev_level.rank(positions)
            )
            token_ids[pending] |= level.chunk(positions) << shift
        return token_ids.astype("<u4")
