"""A log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts in a few bits per key.

Each count is quantised to a log-scale code, and its key is inserted once for each level up to that code. A lookup
probes successive levels until one is absent, so a code is never underestimated and only rarely overestimated. All
bits of an entry are stored in one 64-bit word, so a probe takes a single memory access. The filter is sharded by the
upper 32 bits of the key, and each shard is built independently.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from riskloom.llm.kernels import GOLDEN_RATIO_64, group_positions, mix

BITS_PER_ENTRY = 12
BITS_SET_PER_ENTRY = 5


class Quantiser:
    """Log-scale count quantiser. Each bucket's lower bound is ``base`` times the previous one, rounded up."""

    def __init__(self, base: float):
        if base <= 1:
            raise ValueError("The base of the quantiser must exceed 1.")
        lower_bounds = [1]
        while lower_bounds[-1] < 2**53:
            lower_bounds.append(math.ceil(lower_bounds[-1] * base))
        self.floors = np.array(lower_bounds[:-1], float)
        self.middles = np.append(
            0.0, np.sqrt(self.floors * (np.array(lower_bounds[1:], float) - 1))
        )

    def encode(self, counts: np.ndarray) -> np.ndarray:
        """Return the code for each count. Only a count of 0 maps to code 0."""
        return np.searchsorted(self.floors, counts, "right")

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Return the geometric midpoint of each code's count range."""
        return self.middles.take(codes, mode="clip")


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard id of each key. Keys are range-partitioned, so sorted keys give sorted shard ids."""
    return _scale_to_range(keys, np.uint64(n_shards))


def build_shard(keys: np.ndarray, codes: np.ndarray, n_reserved: int = 0) -> np.ndarray:
    """Build a shard's bit array from the keys, sized to maintain its error rate with ``n_reserved`` more entries."""
    return insert_keys(
        np.zeros((codes.sum() + n_reserved) * BITS_PER_ENTRY // 64 + 1, np.uint64),
        keys,
        codes,
    )


def insert_keys(words: np.ndarray, keys: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return a copy of a shard's bit array with the keys inserted."""
    key_indices, levels = group_positions(codes)
    words = words.copy()
    hashes = mix(keys[key_indices] + levels.astype(np.uint64) * GOLDEN_RATIO_64)
    np.bitwise_or.at(
        words, _scale_to_range(hashes, np.uint64(len(words))), _bit_masks(hashes)
    )
    return words


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A sharded filter, stored as the concatenated 64-bit ``words`` of all shards and the shard ``offsets``."""

    words: np.ndarray
    offsets: np.ndarray

    def codes(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of consecutive levels present for each key."""
        shards = assign_shards(keys, len(self.offsets) - 1)
        starts = self.offsets[shards]
        n_words = np.diff(self.offsets).astype(np.uint64)[shards]
        codes = np.zeros(len(keys), np.int64)
        active = np.arange(len(keys))
        while len(active):
            hashes = mix(keys)
            masks = _bit_masks(hashes)
            hits = np.flatnonzero(
                self.words.take(starts + _scale_to_range(hashes, n_words)) & masks
                == masks
            )
            active = active[hits]
            starts = starts[hits]
            n_words = n_words[hits]
            keys = keys[hits] + GOLDEN_RATIO_64
            codes[active] += 1
        return codes


def _scale_to_range(hashes: np.ndarray, size: np.ndarray) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * size >> np.uint64(32)).view(np.int64)


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    masks = np.zeros(len(hashes), np.uint64)
    for bit in range(BITS_SET_PER_ENTRY):
        masks |= np.uint64(1) << (hashes >> np.uint64(6 * bit) & np.uint64(63))
    return masks
