"""Interpolated Kneser-Ney character models (Chen and Goodman, 1999), stored as sorted hash arrays.

Each n-gram is a row of code points. For every order, a model stores sorted n-gram hashes with their discounted
probabilities, and sorted context hashes with their backoff weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from riskloom.llm.kernels import (
    GOLDEN_RATIO_64,
    code_points,
    distinct,
    lookup_sorted,
    hash_windows,
    mix,
    translate,
)

# Unigrams back off to a uniform distribution over this many characters, regardless of language.
ALPHABET_SIZE = 1 << 16

_SPACE = ord(" ")


@dataclass(frozen=True)
class CharNgrams:
    """Dictionary-encoded character n-grams for a batch of texts.

    ``rows`` holds the distinct n-grams, and ``places`` holds the row index of the n-gram ending at each character.
    """

    rows: np.ndarray
    places: np.ndarray
    offsets: np.ndarray
    has_letter: np.ndarray


@dataclass(frozen=True)
class NgramTable:
    """Discounted probabilities and backoff weights for a single n-gram order."""

    gram_keys: np.ndarray
    discounted: np.ndarray
    context_keys: np.ndarray
    backoff: np.ndarray


def extract_char_ngrams(texts: list[str], order: int) -> CharNgrams:
    """Extract all character n-grams from the lowercased texts.

    Whitespace and non-letter ASCII characters carry little language signal, so each run is collapsed to one space.
    Each text is left-padded with spaces and ends with a single space.
    """
    points, offsets = code_points([text.lower() for text in texts])
    has_letter = np.logical_or.reduceat(translate(points, _is_letter), offsets[:-1])
    symbols = translate(points, _normalize_chars)
    keep_mask = symbols != _SPACE
    keep_mask |= np.roll(keep_mask, 1)
    keep_mask[offsets[1:][~has_letter] - 1] = True
    offsets = np.append(
        0, np.cumsum(np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64))
    )

    pad_positions = np.repeat(offsets[:-1], order - 1)
    padded = np.insert(symbols[keep_mask], pad_positions, _SPACE)
    starts = np.flatnonzero(
        np.insert(np.ones(offsets[-1], bool), pad_positions, False)[order - 1 :]
    )
    keys, inverse = distinct(hash_windows(padded, order)[starts])
    representative_starts = np.empty(len(keys), np.int64)
    representative_starts[inverse] = starts
    return CharNgrams(
        padded[representative_starts[:, None] + np.arange(order)],
        inverse,
        offsets,
        has_letter,
    )


def fit_kneser_ney(ngrams: np.ndarray, counts: np.ndarray) -> list[NgramTable]:
    """Fit a model from distinct n-grams of equal length and their counts, returning one table per order from 1 to n.

    Lower orders use continuation counts (the number of distinct characters preceding an n-gram). Each order's
    discount is estimated from its singleton and doubleton counts.
    """
    tables = []
    while ngrams.shape[1]:
        n_singletons = np.count_nonzero(counts == 1)
        n_doubletons = np.count_nonzero(counts == 2)
        discount = (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)
        context_keys, context_inverse, n_successors = np.unique(
            _hash_ngrams(ngrams[:, :-1]), return_inverse=True, return_counts=True
        )
        context_totals = np.bincount(context_inverse, counts)
        gram_keys, sort_indices = np.unique(_hash_ngrams(ngrams), return_index=True)
        discounted = ((counts - discount) / context_totals[context_inverse])[
            sort_indices
        ]
        tables.append(
            NgramTable(
                gram_keys,
                discounted,
                context_keys,
                discount * n_successors / context_totals,
            )
        )

        _, first_indices, counts = np.unique(
            _hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
        )
        ngrams = ngrams[first_indices, 1:]
    return tables[::-1]


def ngram_probabilities(
    models: list[list[NgramTable]], ngrams: np.ndarray
) -> np.ndarray:
    """Return the probability of each n-gram's last character given its context, under each model."""
    result = np.full((len(models), len(ngrams)), 1 / ALPHABET_SIZE)
    for order in range(1, ngrams.shape[1] + 1):
        gram_keys, gram_inverse = np.unique(
            _hash_ngrams(ngrams[:, -order:]), return_inverse=True
        )
        context_keys, context_inverse = np.unique(
            _hash_ngrams(ngrams[:, -order:-1]), return_inverse=True
        )
        for probabilities, model in zip(result, models, strict=True):
            table = model[order - 1]
            gram_indices = lookup_sorted(table.gram_keys, gram_keys)
            context_indices = lookup_sorted(table.context_keys, context_keys)
            probabilities *= np.where(
                context_indices >= 0, table.backoff[context_indices], 1.0
            )[context_inverse]
            probabilities += np.where(
                gram_indices >= 0, table.discounted[gram_indices], 0.0
            )[gram_inverse]
    return result


def cross_entropies(models: list[list[NgramTable]], ngrams: CharNgrams) -> np.ndarray:
    """Return cross-entropies in bits per character, with shape ``(n_texts, n_models)``."""
    total_bits = np.empty((len(ngrams.has_letter), len(models)))
    for model_index, surprisal in enumerate(
        -np.log2(ngram_probabilities(models, ngrams.rows))
    ):
        total_bits[:, model_index] = np.add.reduceat(
            surprisal.take(ngrams.places), ngrams.offsets[:-1]
        )
    return total_bits / np.diff(ngrams.offsets)[:, None]


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    keys = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        keys = keys * GOLDEN_RATIO_64 + column
    return mix(keys).view(np.int64)


def _is_letter(points: np.ndarray) -> np.ndarray:
    return np.strings.isalpha(points.view("U1"))


def _normalize_chars(points: np.ndarray) -> np.ndarray:
    return np.where(
        _is_letter(points) | ((points > 127) & ~np.strings.isspace(points.view("U1"))),
        points,
        _SPACE,
    )
