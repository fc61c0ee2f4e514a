"""Shingling, MinHash signatures and candidate pair verification for the texts within a single task."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array

from packetloom.llm.batches import (
    binary_array,
    sizes_to_offsets,
    run_starts,
    splitmix64,
)

# Signatures store only one byte of each min-hash, so different min-hashes collide with this probability.
_COLLISION_PROBABILITY = 1 / 256
_PRODUCTS_PER_BATCH = 1 << 17


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return splitmix64(left) + right


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.unique(left << 32 | right, return_inverse=True)[1]


class Words:
    """A batch of texts tokenized on ASCII whitespace, with ASCII letters lowercased."""

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        self.counts = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        self._words = word_lists.flatten().dictionary_encode()

    def hashed_shingles(self, size: int) -> list[np.ndarray]:
        """Return each text's distinct shingles as 64-bit hashes that are stable across tasks."""
        hashes = hash_array(
            self._words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False),
            categorize=False,
        )
        return self._shingles(hashes[self._words.indices.to_numpy()], size, _hash_pairs)

    def numbered_shingles(self, size: int) -> list[np.ndarray]:
        """Return each text's distinct shingles as small, collision-free integer IDs, valid only within this batch."""
        return self._shingles(
            self._words.indices.to_numpy().astype(np.int64) + 1, size, _factorize_pairs
        )

    def _shingles(
        self, words: np.ndarray, size: int, combine: Callable
    ) -> list[np.ndarray]:
        # Pad non-empty texts shorter than ``size`` words to form one shingle; zero is the padding token.
        padding = np.where(self.counts > 0, np.maximum(size - self.counts, 0), 0)
        codes = words = np.insert(words, np.repeat(np.cumsum(self.counts), padding), 0)
        for shift in range(1, size):
            codes = combine(codes[:-1], words[shift:])
        starts = sizes_to_offsets(self.counts + padding).tolist()
        counts = np.maximum(self.counts + padding - size + 1, 0)
        sorted_shingles = (
            np.sort(codes[start : start + count])
            for start, count in zip(starts, counts.tolist())
        )
        return [shingles[run_starts(shingles)] for shingles in sorted_shingles]


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH near-duplicate detection with a configurable similarity threshold and false negative rate.

    Two texts match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least ``threshold``.
    ``miss_probability`` is the false negative rate at the threshold, split evenly between LSH banding and pruning;
    it drops sharply for more similar pairs. Candidates are verified exactly, so there are no false positives.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 2e-5
    band_size: int = 8
    batch_size: int = 64

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        if (
            min(self.shingle_words, self.band_size, self.batch_size) < 1
            or self.band_size > 8
        ):
            raise ValueError(
                "sizes must be positive, and a band holds at most 8 hashes"
            )

    @cached_property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_probability / 2)
            / math.log1p(-(self.threshold**self.band_size))
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            splitmix64(
                np.arange(1, self.bands * self.band_size + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """Minimum matches to avoid pruning, keyed by number of hashes compared (Satuluri and Parthasarathy, 2012).

        With a uniform prior and m matches among n hashes, the posterior probability of a match rate of at least t
        is P(Binomial(n + 1, t) <= m). A pair whose rate is exactly t falls below a posterior bound with probability
        at most bound / (1 - t), so the bound is scaled by (1 - t) to compensate.
        """
        num_hashes = len(self._multipliers)
        rate = self.threshold + (1 - self.threshold) * _COLLISION_PROBABILITY
        batch_ends = [*range(self.batch_size, num_hashes, self.batch_size), num_hashes]
        min_matches = {}
        bound = self.miss_probability / 2 / len(batch_ends) * (1 - rate)
        for n in batch_ends:
            matches = np.arange(1, n + 1)
            log_ratios = np.log((n + 2 - matches) / matches * rate / (1 - rate))
            posterior = np.cumsum(
                np.exp(
                    (n + 1) * math.log1p(-rate) + np.append(0, np.cumsum(log_ratios))
                )
            )
            min_matches[n] = int(np.searchsorted(posterior, bound))
        return min_matches

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute one uint8 signature row per set of shingle hashes. Empty sets get an all-zero signature."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        values = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        step = max(_PRODUCTS_PER_BATCH // max(len(values), 1), 1)
        groups = np.split(
            self._multipliers[:, None], range(step, len(self._multipliers), step)
        )
        min_hashes = np.concatenate(
            [np.minimum.reduceat(group * values, starts, axis=1) for group in groups]
        )
        signatures = np.zeros((len(shingle_sets), len(min_hashes)), np.uint8)
        signatures[sizes > 0] = splitmix64(min_hashes.T.astype(np.uint64)) >> 56
        return signatures

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's ``n_words``, ``n_shingles``, 128-bit shingle set ``digest`` and ``signature``."""
        words = Words(texts)
        shingle_sets = words.hashed_shingles(self.shingle_words)
        signatures = self.signatures(shingle_sets)
        columns = {
            "n_words": pa.array(words.counts),
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(
                [hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets],
                pa.binary(),
            ),
            "signature": binary_array(
                signatures, np.arange(len(shingle_sets) + 1) * signatures.shape[1]
            ).cast(pa.binary()),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    def survivors(
        self, signature: np.ndarray, signatures: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Compare signatures in batches, prune candidates unlikely to reach the threshold, and return the rest."""
        matches = np.zeros(len(candidates), np.int64)
        start = 0
        for end, min_matches in self.least_matches.items():
            if not len(candidates):
                break
            matches += np.count_nonzero(
                signatures[candidates, start:end] == signature[start:end], axis=1
            )
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
            start = end
        return candidates

    def merge_classes(self, texts: pa.Array, labels: np.ndarray) -> np.ndarray:
        """Merge clusters connected by near-duplicate pairs and return each text's smallest connected label.

        Candidate pairs share at least one LSH band. Pairs already in the same cluster are skipped, so a group of
        near-duplicates needs about one comparison per member.
        """
        words = Words(texts)
        labels = labels.copy()
        threshold = Fraction(self.threshold).limit_denominator()
        signatures = self.signatures(words.hashed_shingles(self.shingle_words))
        bands = signatures.reshape(len(labels), self.bands, self.band_size)
        bands = np.pad(bands, ((0, 0), (0, 0), (0, 8 - self.band_size))).view(
            np.uint64
        )[:, :, 0]
        shingle_sets = words.numbered_shingles(self.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        in_current_set = np.zeros(
            1 + max(shingles.max(initial=0) for shingles in shingle_sets), bool
        )

        for i in np.flatnonzero(sizes[:-1]):
            candidates = (
                i
                + 1
                + np.flatnonzero((labels[i + 1 :] != labels[i]) & (sizes[i + 1 :] > 0))
            )
            candidates = self.survivors(
                signatures[i],
                signatures,
                candidates[(bands[candidates] == bands[i]).any(axis=1)],
            )
            if not len(candidates):
                continue
            in_current_set[shingle_sets[i]] = True
            is_shared = in_current_set[
                np.concatenate([shingle_sets[j] for j in candidates])
            ]
            in_current_set[shingle_sets[i]] = False
            overlap = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                threshold.denominator * overlap
                >= threshold.numerator * (sizes[i] + sizes[candidates] - overlap)
            ]
            labels_to_merge = labels[np.append(matches, i)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels
