"""BagMinHash signatures (Ertl, 2018) and exact weighted Jaccard similarity for bags of word shingles.

An element's weight is its count, discretised into the unit levels 1, 2, 3 and so on. Each level of each element has
a rate-1 Poisson process whose points are assigned to random slots. A slot's value is the minimum arrival time over
the levels present in the bag, so two bags match in a slot with probability equal to their weighted Jaccard index.

Levels are not simulated individually. They are the leaves of a hierarchy whose upper nodes are the ranges (0, 1],
(1, 2], (2, 4], (4, 8] and so on. Each range has one process with the summed rate, and each point is assigned to a
uniformly random leaf. A process stops once it exceeds its bag's maximum slot value, as no later point can lower a slot.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from riskloom.llm.kernels import (
    CHUNK_ROWS,
    GOLDEN_RATIO_64,
    hash_windows,
    hash_words,
    group_positions,
    mix,
    run_starts,
)

_BAG_INDEX_BITS = CHUNK_ROWS.bit_length() - 1
_MAX_OVERLAP_CELLS = 1 << 21


@dataclass(frozen=True)
class Bags:
    """``n`` multisets stored as parallel arrays, with one entry per distinct element of each multiset."""

    n: int
    owner: np.ndarray
    element: np.ndarray
    weight: np.ndarray


def shingle_bags(texts: list[str], width: int) -> Bags:
    """Count the ``width``-word shingles in each of up to ``CHUNK_ROWS`` texts. A shorter text is a single shingle."""
    hashes, offsets = hash_words(texts)
    padded = np.insert(hashes, np.repeat(offsets[1:], width), 0)
    bag_idx, position = group_positions(np.maximum(np.diff(offsets) - width + 1, 1))
    shingles = hash_windows(padded, width)[
        offsets[bag_idx] + bag_idx * width + position
    ]

    element_bits = np.uint64(64 - _BAG_INDEX_BITS)
    keys = np.sort(
        bag_idx.astype(np.uint64) << element_bits
        | shingles >> np.uint64(_BAG_INDEX_BITS)
    )
    starts = run_starts(keys)
    return Bags(
        len(texts),
        bag_idx[starts],
        keys[starts] << np.uint64(_BAG_INDEX_BITS),
        np.diff(starts, append=len(keys)),
    )


def minhash_signatures(bags: Bags, n_slots: int) -> np.ndarray:
    """Compute one signature of ``n_slots`` values per bag. Each signature depends only on its own bag."""
    entry_idx, range_idx = group_positions(np.frexp(bags.weight - 1)[1] + 1)
    seed = mix(bags.element[entry_idx] + range_idx.astype(np.uint64))
    range_start = (1 << range_idx) >> 1
    bag_idx, n_levels, n_present = (
        bags.owner[entry_idx],
        np.maximum(range_start, 1),
        bags.weight[entry_idx] - range_start,
    )

    signatures = np.full((bags.n, n_slots), np.inf)
    elapsed, n_drawn = np.zeros(len(seed)), 0
    while len(seed):
        draw_idx = np.arange(n_drawn, n_drawn + 1 + n_drawn // 2, dtype=np.uint64)
        draws = mix(seed + (draw_idx[:, None] + np.uint64(1)) * GOLDEN_RATIO_64)
        interarrivals = (
            -np.log(((draws >> np.uint64(11)).view(np.int64) + 1) * 2.0**-53) / n_levels
        )
        times = elapsed + np.cumsum(interarrivals, axis=0)
        random_bits = mix(draws)
        slots = (random_bits >> np.uint64(32)).view(np.int64) * n_slots >> 32
        leaves = random_bits.view(np.int64) & (n_levels - 1)
        points = np.where(leaves < n_present, times, np.inf)
        np.minimum.at(
            signatures.reshape(-1),
            (bag_idx * n_slots + slots).reshape(-1),
            points.reshape(-1),
        )

        active = np.flatnonzero(times[-1] < signatures.max(axis=1)[bag_idx])
        seed, bag_idx, n_levels, n_present, elapsed = (
            x[active] for x in (seed, bag_idx, n_levels, n_present, times[-1])
        )
        n_drawn += len(draw_idx)
    return signatures


def band_keys(bags: Bags, n_bands: int, rows_per_band: int) -> np.ndarray:
    """Compute ``n_bands`` LSH band hashes per bag, each covering ``rows_per_band`` signature slots."""
    signatures = minhash_signatures(bags, n_bands * rows_per_band).view(np.uint64)
    return (
        mix(signatures)
        .reshape(bags.n, n_bands, rows_per_band)
        .sum(axis=2, dtype=np.uint64)
    )


def weighted_jaccard(chunks: list[Bags]) -> np.ndarray:
    """Compute the exact similarity matrix of all bags in ``chunks``: sum of min counts over sum of max counts.

    Each occurrence of an element is a column of a binary matrix, whose Gram matrix gives the intersection sizes.
    Columns unique to one bag are dropped, so a cluster of near duplicates needs about as many columns as one bag.
    """
    index_chunks, key_chunks, n = [], [], 0
    for bags in chunks:
        entry_idx, occurrence = group_positions(bags.weight)
        index_chunks.append(bags.owner[entry_idx] + n)
        key_chunks.append(
            bags.element[entry_idx] + occurrence.astype(np.uint64) * GOLDEN_RATIO_64
        )
        n += bags.n
    bag_idx = np.concatenate(index_chunks)
    keys = np.concatenate(key_chunks)
    sizes = np.bincount(bag_idx, minlength=n)
    order = np.argsort(keys)
    doc_freq = np.diff(run_starts(keys[order]), append=len(keys))
    row = bag_idx[order][np.repeat(doc_freq > 1, doc_freq)]
    column = group_positions(doc_freq[doc_freq > 1])[0]

    overlap = np.zeros((n, n))
    block_width = _MAX_OVERLAP_CELLS // n + 1
    for first_column in range(0, np.count_nonzero(doc_freq > 1), block_width):
        start, end = np.searchsorted(column, [first_column, first_column + block_width])
        block = np.zeros((n, column[end - 1] + 1 - first_column), np.float32)
        block[row[start:end], column[start:end] - first_column] = 1
        overlap += block @ block.T
    np.fill_diagonal(overlap, sizes)
    for size, intersection in zip(sizes, overlap, strict=True):
        intersection /= size + sizes - intersection
    return overlap
