"""NumPy helpers that run inside Spark tasks on chunks of roughly 1 MB. Texts are never split across chunks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 12
# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
ROW_BYTES = CHUNK_BYTES // CHUNK_ROWS

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

Alphabet = Callable[[np.ndarray], np.ndarray]


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def chunk_slices(texts: pa.Array, n_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``n_bytes`` each. At the default size, each has at most ``CHUNK_ROWS`` texts."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    boundaries = [*run_starts((np.cumsum(sizes) - sizes) // n_bytes), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode to Python strings, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def chunked_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``kernel(texts, *other_columns)`` on one chunk at a time."""

    def run(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(*(column[chunk] for column in columns))
                for chunk in chunk_slices(columns[0])
            ]
        )

    return F.arrow_udf(run, return_type)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definition, so executors do not need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])
    )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given consecutive group sizes, return each element's group ID and its index within that group."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(sizes)[group_ids]


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode an array, returning its distinct values in first-seen order and the inverse indices."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def lookup_sorted(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with a newline after each text, and the text offsets."""
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    return points, sizes_to_offsets([len(text) + 1 for text in texts])


def translate(points: np.ndarray, alphabet: Alphabet) -> np.ndarray:
    """Compute ``alphabet(points)`` using a lookup table."""
    return alphabet(np.arange(points.max(initial=0) + 1, dtype=np.uint32)).take(points)


def visible_characters(points: np.ndarray) -> np.ndarray:
    """Encode code points with ASCII case folding, treating only ASCII whitespace as a word delimiter (0)."""
    lowercased = np.where(
        (points >= ord("A")) & (points <= ord("Z")), points + 32, points
    )
    return np.where(
        (points == 32) | ((points >= 9) & (points <= 13)), 0, lowercased + 1
    )


def letters_and_digits(points: np.ndarray) -> np.ndarray:
    """Keep Unicode alphanumeric code points and treat all others as word delimiters (0)."""
    return np.where(np.strings.isalnum(points.view("U1")), points, 0)


def hash_words(
    texts: list[str], alphabet: Alphabet = visible_characters
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word and each text's offset into the hash array.

    A word is a run of characters that ``alphabet`` maps to nonzero values. Polynomial hash terms are computed once
    for the whole chunk, then each word's sum is rescaled so that its hash is independent of its position.
    """
    points, text_offsets = code_points(texts)
    values = translate(points, alphabet)
    is_word_char = values != 0
    starts = np.flatnonzero(is_word_char & ~np.roll(is_word_char, 1))
    powers = np.cumprod(np.broadcast_to(GOLDEN_RATIO_64, len(values)))
    inverse_powers = powers[::-1][starts] * np.uint64(
        pow(int(GOLDEN_RATIO_64), -len(values), 1 << 64)
    )
    powers *= values
    return mix(np.add.reduceat(powers, starts) * inverse_powers), np.searchsorted(
        starts, text_offsets
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of each sliding window of ``width`` elements, indexed by start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += hashes[offset : offset + n_windows]
    return mix(window_hashes)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert 64-bit hashes to Arrow lists of signed integers, since Spark has no unsigned types."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values.view(np.int64)
    )


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values between consecutive offsets into bytes, so Spark transfers each group as a single value."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_array(column: pa.Array, dtype: type) -> np.ndarray:
    """Unpack a ``packed`` column into a flat NumPy array, in row order."""
    return np.frombuffer(b"".join(value.as_buffer() for value in column), dtype)
