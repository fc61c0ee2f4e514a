"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

The library encodes about 1 MB/s per core. However, most tokenizers never merge across word boundaries, and most words
repeat. Texts are therefore split into pieces at those boundaries, and only pieces missing from the worker's cache are
passed to the library. If a self-check shows that splitting changes a tokenizer's output, texts are encoded unsplit.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import threading
import unicodedata
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from packetloom.llm.batches import (
    binary_array,
    flat_bytes,
    sizes_to_offsets,
    splitmix64,
)
from packetloom.storage.paths import SharedPath

TOKEN = np.dtype("<u4")
CHUNK_BYTES = 2 << 20
_REMEMBERED_PIECES = 1 << 20
# Capacity of a cache entry: key size (the piece's bytes plus a length byte) and maximum number of token ids.
_KEY_BYTES, _MOST_IDS = 32, 14
_PIECES_PER_CALL = 2_000
_IDLE_SECONDS = 3
# Every sequence of three of these is tokenised with and without splitting to check that the results match.
_PROBE_PARTS = (
    "the",
    " of",
    "It's",
    "'",
    " ",
    "\n",
    "\t",
    ".",
    ",",
    "!?",
    "42",
    "é",
    "\u0301",
    "語",
    "\u00a0",
)
_PUNCTUATION = '!"#$%&()*+,-./:;?'
# Bit flags for a byte pair. The last flag describes the first byte's character; the others describe the second's.
_ENDS_LETTER = 1
_ENDS_VISIBLE = 2
_IS_PUNCTUATION = 4
_IS_SPACE = 8
_BEGINS_VISIBLE = 16


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the local directory ``TOKENIZER_DIR``."""
    if not folder and not os.environ.get("TOKENIZER_DIR"):
        raise ValueError("name the folder of tokenizer files, or set TOKENIZER_DIR")
    return (
        f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    )


@cache
def _build_byte_pair_flags() -> np.ndarray:
    """Build the flag lookup table. Only ASCII and two-byte letters that remain letters when normalised get flags."""
    flags = np.zeros((256, 256), np.uint8)
    for char in map(chr, range(0x800)):
        is_letter = (
            unicodedata.normalize("NFC", char).lower().isalpha() and char.isalpha()
        )
        if not char.isascii():
            flags[tuple(char.encode())] |= is_letter * (
                _ENDS_LETTER | _ENDS_VISIBLE | _BEGINS_VISIBLE
            )
        elif "!" <= char <= "~":
            flags[:, ord(char)] |= (
                _ENDS_VISIBLE
                | is_letter * _ENDS_LETTER
                | (char in _PUNCTUATION) * _IS_PUNCTUATION
            )
            flags[ord(char)] |= _BEGINS_VISIBLE
        elif char in " \n":
            flags[:, ord(char)] |= _IS_SPACE
    return flags.ravel()


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which the texts can be split, including the final end offset.

    A piece starts at the beginning of each text, at whitespace after a visible character, at punctuation after a
    letter, and after a single newline between visible characters.
    """
    pairs = np.ndarray(len(data) + 1, ">u2", np.pad(data, 1), strides=1)
    flags = _build_byte_pair_flags().take(pairs, mode="clip")
    is_start = np.zeros(len(data) + 1, bool)
    for prev_flag, next_flag in (
        (_ENDS_LETTER, _IS_PUNCTUATION),
        (_ENDS_VISIBLE, _IS_SPACE),
    ):
        is_start[1:] |= (flags[:-1] & prev_flag > 0) & (flags[1:] & next_flag > 0)
    is_start[2:-1] |= (
        is_start[1:-2] & (data[1:-1] == ord("\n")) & (flags[3:] & _BEGINS_VISIBLE > 0)
    )
    is_start[offsets] = True
    return np.flatnonzero(is_start)


def _to_fixed_width(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the slices between ``offsets`` as rows, truncated or zero-padded to ``width``."""
    rows = sliding_window_view(np.pad(values, (0, width)), width)[offsets[:-1]]
    return rows * (np.arange(width) < np.diff(offsets)[:, None])


class PieceEncoder:
    """Encodes texts piece by piece, backed by a fixed-size, direct-mapped cache."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        id_dtype = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._keys = np.zeros((_REMEMBERED_PIECES, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((_REMEMBERED_PIECES, _MOST_IDS), id_dtype)
        self._counts = np.zeros(_REMEMBERED_PIECES, np.uint8)
        self.cuts_texts = True
        probes = [
            "a" + "".join(parts) + "b"
            for parts in itertools.product(_PROBE_PARTS, repeat=3)
        ]
        probes += [
            f"a {token.content} b"
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self.cuts_texts = self.encode(pa.array(probes))[0].tobytes() == b"".join(
            self._ask_library(probes)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of each text within it."""
        data, offsets = flat_bytes(texts)
        starts = piece_starts(data, offsets) if self.cuts_texts else np.unique(offsets)
        pieces = binary_array(data, starts).dictionary_encode()
        ids, piece_offsets = flat_bytes(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        return (
            ids.view(TOKEN),
            piece_offsets[np.searchsorted(starts, offsets)] // TOKEN.itemsize,
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each distinct piece as bytes, encoding and caching any cache misses."""
        data, offsets = flat_bytes(pieces)
        keys = _to_fixed_width(data, offsets, _KEY_BYTES)
        sizes = np.diff(offsets)
        keys[:, -1] = np.minimum(sizes, _KEY_BYTES)
        keys = keys.view(np.uint64)
        slots = splitmix64(
            reduce(lambda acc, word: splitmix64(acc) + word, keys.T)
        ) % len(self._keys)
        is_hit = (self._keys[slots] == keys).all(axis=1)

        counts = self._counts[slots[is_hit]]
        ids = self._ids[slots[is_hit]][np.arange(_MOST_IDS) < counts[:, None]].astype(
            TOKEN
        )
        encoded_hits = binary_array(ids, sizes_to_offsets(counts) * TOKEN.itemsize)
        misses = (
            pieces.filter(~is_hit)
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoded_misses = pa.array(self._ask_library(misses), pa.large_binary())
        # Don't evict entries that were hit in this batch.
        is_cacheable = (sizes < _KEY_BYTES) & ~np.isin(
            slots, slots[is_hit], kind="table"
        )
        self._remember(
            slots[~is_hit], keys[~is_hit], is_cacheable[~is_hit], encoded_misses
        )
        input_order = (
            np.where(is_hit, np.cumsum(is_hit), len(encoded_hits) + np.cumsum(~is_hit))
            - 1
        )
        return pa.concat_arrays([encoded_hits, encoded_misses]).take(input_order)

    def _remember(
        self,
        slots: np.ndarray,
        keys: np.ndarray,
        is_cacheable: np.ndarray,
        encoded: pa.Array,
    ) -> None:
        ids, offsets = flat_bytes(encoded)
        ids = ids.view(TOKEN)
        offsets = offsets // TOKEN.itemsize
        candidates = np.flatnonzero(is_cacheable & (np.diff(offsets) <= _MOST_IDS))
        unique_slots, first_indices = np.unique(slots[candidates], return_index=True)
        self._keys[unique_slots] = keys[candidates[first_indices]]
        self._ids[unique_slots] = _to_fixed_width(ids, offsets, _MOST_IDS)[
            candidates[first_indices]
        ]
        self._counts[unique_slots] = np.diff(offsets)[candidates[first_indices]]

    def _ask_library(self, texts: list[str]) -> list[bytes]:
        batches = (
            texts[start : start + _PIECES_PER_CALL]
            for start in range(0, len(texts), _PIECES_PER_CALL)
        )
        encodings = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return [
            array("I", encoding.ids).tobytes()
            for encoding in itertools.chain.from_iterable(encodings)
        ]


_idle_encoders: dict[str, tuple[PieceEncoder, threading.Timer]] = {}


@contextmanager
def _acquire_worker_encoder(
    digest: str, definition: Broadcast[str]
) -> Iterator[PieceEncoder]:
    """Yield an encoder reused across tasks. It expires when idle, because Spark reuses the worker for other jobs."""
    if cached := _idle_encoders.pop(digest, None):
        encoder, eviction_timer = cached
        eviction_timer.cancel()
    else:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        pa.default_memory_pool().release_unused()
        encoder = PieceEncoder(definition.value)
    yield encoder
    eviction_timer = threading.Timer(_IDLE_SECONDS, _idle_encoders.pop, (digest, None))
    eviction_timer.daemon = True
    _idle_encoders[digest] = encoder, eviction_timer
    eviction_timer.start()


@dataclass(frozen=True)
class DocumentTokenizer:
    """A picklable tokenizer for Spark tasks. Appends ``end_id`` to each document and adds no other special tokens."""

    definition: Broadcast[str]
    digest: str
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> DocumentTokenizer:
        """Read the tokenizer file once and broadcast it, so executors don't need a local copy."""
        definition = SharedPath(spark, path).read_text()
        return cls(
            spark.sparkContext.broadcast(definition),
            hashlib.sha256(definition.encode()).hexdigest(),
            end_id,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of each text within it."""
        with _acquire_worker_encoder(self.digest, self.definition) as encoder:
            ids, offsets = encoder.encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )
